"""Monitoring reports over the recorded table `metric_samples` in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from tallyflow.monitoring import alerts
from tallyflow.monitoring.panels import Panels, build_dashboard
from tallyflow.sources.recorded import load
from tallyflow.storage.tables import store
from tallyflow.storage.workspace import resolve_work_folder
from tallyflow.streaming.replay import Replay


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the last 30 minutes of all panels as a new version of the dashboard table."""
    return store(
        build_dashboard(_samples(spark, data_dir)),
        f"{resolve_work_folder(spark, output)}/dashboard",
    )


def service_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's up/down status per minute."""
    return Panels(_samples(spark, data_dir)).availability()


def api_requests_per_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests per minute for the ranking API."""
    return Panels(_samples(spark, data_dir)).api_traffic()


def heap_mb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heap usage in megabytes per job."""
    return Panels(_samples(spark, data_dir)).heap()


def cpu_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CPU usage per service instance."""
    return Panels(_samples(spark, data_dir)).cpu()


def http_request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests per second by service, method and status."""
    return Panels(_samples(spark, data_dir)).request_rates()


def service_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each instance's outages with start time, recovery time and duration."""
    return alerts.detect_outages(_samples(spark, data_dir))


def stream_cpu_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the samples as a stream and flag the minutes in which a job should scale up."""
    folder = resolve_work_folder(spark, output)
    replay = Replay.evenly(_samples(spark, data_dir), folder, unix_micros("sampled_at"))
    return replay.play(alerts.CpuAlertStream(spark, folder)).alerts.read()


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "metric_samples")
