"""Instance outage detection and CPU alerts for scaling services."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from tallyflow.functions.times import MINUTE, SECOND, elapsed, floor_time, period_index
from tallyflow.monitoring.panels import CPU_USAGE, UP
from tallyflow.monitoring.series import deduplicate_samples, label, select_metric
from tallyflow.operators.merge import prefilter_by_periods
from tallyflow.operators.ordered import OrderedGroups, last_before
from tallyflow.storage.lookup import KeyedTable, BucketedLog, hour_bucket
from tallyflow.streaming.jobs import StreamJob

SCALE_UP_THRESHOLD = 0.7

_JOB_MINUTE_KEYS = ("job", "minute_at")
_SAMPLE_SCHEMA = """
    minute bigint, series_labels map<string,string>, sampled_at timestamp, sample_value double"""
_ALERT_SCHEMA = (
    "job string, minute_at timestamp, samples bigint, mean_cpu double, scale_up boolean"
)


def detect_outages(samples: DataFrame) -> DataFrame:
    """Return one row per run of consecutive down samples for an instance, with its recovery time."""
    instance_keys = ("job", "instance")
    time = col("sampled_at")
    is_down = col("is_down")
    health_samples = select_metric(samples, UP).select(
        *map(label, instance_keys), time, "sample_value"
    )
    states = health_samples.groupBy(*instance_keys, time).agg(
        (F.max("sample_value") == 0).alias("is_down")
    )
    # An outage's down samples and its recovery sample share `last_up_at`, so it is the grouping key.
    timelines = OrderedGroups(instance_keys, [time], sized_by=health_samples)
    with_last_up = timelines.scan(states, last_up_at=last_before(when(~is_down, time)))
    return (
        with_last_up.groupBy(*instance_keys, "last_up_at")
        .agg(
            F.min(when(is_down, time)).alias("down_at"),
            F.max(when(~is_down, time)).alias("recovered_at"),
            count_if(is_down).alias("samples"),
        )
        .filter(col("samples") > 0)
        .withColumn("down_seconds", elapsed("down_at", "recovered_at", SECOND))
        .drop("last_up_at")
    )


def aggregate_cpu_by_minute(
    cpu_samples: DataFrame, threshold: float = SCALE_UP_THRESHOLD
) -> DataFrame:
    """Compute mean CPU usage per job and minute, setting `scale_up` if it exceeds `threshold`."""
    return (
        deduplicate_samples(cpu_samples)
        .groupBy(label("job"), floor_time("sampled_at", MINUTE).alias("minute_at"))
        .agg(count("*").alias("samples"), avg("sample_value").alias("mean_cpu"))
        # Round so that floating-point summation order cannot change the result at the threshold.
        .withColumn("scale_up", F.round("mean_cpu", 9) > threshold)
    )


class CpuAlertStream(StreamJob):
    """Maintains `aggregate_cpu_by_minute` results from a sample stream, with no lateness limit.

    A late sample can replace one that was already aggregated, so the minutes affected by a batch
    are recomputed from the stored samples rather than updated incrementally.
    """

    def __init__(
        self, spark: SparkSession, folder: str, threshold: float = SCALE_UP_THRESHOLD
    ):
        super().__init__(spark, folder)
        self._threshold = threshold
        self._samples = BucketedLog(
            spark, f"{folder}/cpu_samples", _SAMPLE_SCHEMA, hour_bucket()
        )
        self.alerts = KeyedTable(
            spark, f"{folder}/alerts", _ALERT_SCHEMA, _JOB_MINUTE_KEYS
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        minute = period_index("sampled_at", MINUTE)
        return select_metric(stream, CPU_USAGE).withColumn("minute", minute)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._samples.append(batch, batch_id)
        new_samples = self._samples.batches.read_batch(batch_id)
        affected_samples = prefilter_by_periods(
            self._samples.read(batch_id + 1, near=new_samples), new_samples, "minute"
        )
        self.alerts.upsert(
            aggregate_cpu_by_minute(affected_samples, self._threshold), batch_id
        )
