"""Operations dashboard panels at one-minute resolution."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    lit,
    regexp_replace,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from tallyflow.functions.times import MINUTE
from tallyflow.monitoring.series import (
    LOOKBACK_MINUTES,
    compute_counter_rates,
    compute_gauge_values,
    label,
    select_metric,
)
from tallyflow.operators.frames import latest, union_all

# Job and metric names used when scraping the sales services.
API_SERVICE = "api-service"
SERVICES = ("ingestion-service", "processing-service", API_SERVICE)
UP = "up"
CPU_USAGE = "process_cpu_usage"
MEMORY_USED = "jvm_memory_used_bytes"
REQUEST_COUNT = "http_server_requests_seconds_count"

DASHBOARD_MINUTES = 30
_BYTES_PER_MB = 1024 * 1024


class Panels:
    """Panel queries over a samples table, evaluated up to `until` (default: the latest sample)."""

    def __init__(
        self,
        samples: DataFrame,
        services: Sequence[str] = SERVICES,
        until: Column | None = None,
    ):
        self._samples = samples
        self._is_service = label("job").isin(*services)
        self._until = latest(samples, "sampled_at") if until is None else until

    def availability(self) -> DataFrame:
        """Return each service's status. A service is up if at least one instance is healthy."""
        up_value = col("up_value")
        return (
            compute_gauge_values(self._select(UP, self._is_service), self._until)
            .groupBy(label("job"), "step_at")
            .agg(F.max("value").alias("up_value"))
            .withColumn("state", when(up_value == 1, "UP").when(up_value == 0, "DOWN"))
        )

    def api_traffic(self) -> DataFrame:
        """Return requests per minute for the ranking API's `/api/` endpoints."""
        is_api_call = (label("job") == API_SERVICE) & label("uri").startswith("/api/")
        return (
            compute_counter_rates(
                self._select(REQUEST_COUNT, is_api_call), 1, self._until
            )
            .groupBy("step_at")
            .agg(
                (60 * F.sum("value")).alias("requests_per_min"),
                count("*").alias("series"),
            )
        )

    def heap(self) -> DataFrame:
        """Return heap usage in megabytes per job, summed over its instances and memory pools."""
        return (
            compute_gauge_values(
                self._select(MEMORY_USED, label("area") == "heap"), self._until
            )
            .groupBy(label("job"), "step_at")
            .agg((F.sum("value") / _BYTES_PER_MB).alias("heap_mb"))
        )

    def cpu(self) -> DataFrame:
        """Return CPU usage per service instance, with series names built from the labels.

        Separators within labels are escaped to keep series names unique.
        """

        def escape(text: Column) -> Column:
            return regexp_replace(text, r"[\\,=]", r"\\$0")

        label_pairs = transform(
            "series",
            lambda entry: concat_ws("=", escape(entry["key"]), escape(entry["value"])),
        )
        return compute_gauge_values(
            self._select(CPU_USAGE, self._is_service), self._until
        ).select(
            array_join(label_pairs, ",").alias("series"),
            "step_at",
            label("job"),
            col("value").alias("cpu"),
        )

    def request_rates(self) -> DataFrame:
        """Return requests per second by service, method and status over a two-minute window."""
        return (
            compute_counter_rates(
                self._select(REQUEST_COUNT, self._is_service), 2, self._until
            )
            .groupBy(label("job"), label("method"), label("status"), "step_at")
            .agg(F.sum("value").alias("requests_per_s"))
        )

    def _select(self, metric: str, condition: Column) -> DataFrame:
        return select_metric(self._samples, metric).filter(condition)


def build_dashboard(samples: DataFrame, minutes: int = DASHBOARD_MINUTES) -> DataFrame:
    """Return each panel's last `minutes` steps as (`panel`, `legend`, `step_at`, `panel_value`).

    The time range is resolved first so that scans can skip older data.
    """
    latest_micros = samples.agg(unix_micros(F.max("sampled_at"))).first()[0] or 0
    cutoff_micros = latest_micros - latest_micros % MINUTE - minutes * MINUTE

    def to_timestamp(micros: int) -> Column:
        return timestamp_micros(lit(micros))

    in_scan_range = col("sampled_at") > to_timestamp(
        cutoff_micros - LOOKBACK_MINUTES * MINUTE
    )
    panels = Panels(samples.filter(in_scan_range), until=to_timestamp(latest_micros))
    empty_legend = lit("")
    request_legend = concat_ws(" ", "job", "method", "status")
    panel_dfs = {
        "service_up": panels.availability().select("job", "step_at", "up_value"),
        "api_requests_per_min": panels.api_traffic().select(
            empty_legend, "step_at", "requests_per_min"
        ),
        "heap_mb": panels.heap().select("job", "step_at", "heap_mb"),
        "cpu_usage": panels.cpu().select("series", "step_at", "cpu"),
        "http_request_rate": panels.request_rates().select(
            request_legend, "step_at", "requests_per_s"
        ),
    }
    labelled_dfs = [
        panel_df.select(lit(name), "*").toDF(
            "panel", "legend", "step_at", "panel_value"
        )
        for name, panel_df in panel_dfs.items()
    ]
    return union_all(*labelled_dfs).filter(col("step_at") > to_timestamp(cutoff_micros))
