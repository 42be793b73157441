"""Publish a job's own metrics in the same format as scraped metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, current_timestamp, lit, map_from_arrays

from tallyflow.sources.recorded import SCHEMAS
from tallyflow.storage.tables import BatchTable


def get_metrics_table(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, path, SCHEMAS["metric_samples"])


def to_metric_samples(
    metrics_df: DataFrame, job: str, label_cols: Sequence[str]
) -> DataFrame:
    """Unpivot metrics into one sample per non-null value, labelled with `job` and `label_cols`.

    Timestamps come from the `sampled_at` column if present, otherwise from the current time.
    """
    if "sampled_at" not in metrics_df.columns:
        metrics_df = metrics_df.withColumn("sampled_at", current_timestamp())
    metric_cols = [
        name for name in metrics_df.columns if name not in (*label_cols, "sampled_at")
    ]
    label_values = array(lit(job), *[col(name).cast("string") for name in label_cols])
    labelled_df = metrics_df.select(
        "sampled_at",
        map_from_arrays(lit(["job", *label_cols]), label_values).alias("series_labels"),
        *[col(name).cast("double") for name in metric_cols],
    )
    samples = labelled_df.unpivot(
        ["sampled_at", "series_labels"], metric_cols, "metric", "sample_value"
    )
    return samples.dropna(subset="sample_value")
