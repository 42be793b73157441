"""Evaluate time series at steps aligned to UTC minute boundaries.

A series is a metric and its label set. Non-finite values are ignored, and duplicate timestamps
resolve to the maximum value. Each sample is exploded to the few steps whose lookback window
contains it, so the work is partitioned by series *and* step. This avoids a calendar table join,
and no task has to hold an entire series.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lag,
    map_entries,
    map_from_entries,
    sequence,
    sort_array,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from tallyflow.functions.text import empty_if_null
from tallyflow.functions.times import MINUTE, SECOND, floor_div

# A gauge sample is forward-filled for this long unless a newer one arrives.
LOOKBACK_MINUTES = 5


def select_metric(samples: DataFrame, metric: str) -> DataFrame:
    """Return the samples of `metric` that have finite values."""
    is_finite = F.abs("sample_value") < float("inf")
    return samples.filter((col("metric") == metric) & is_finite)


def label(name: str) -> Column:
    """Extract a label from `series_labels` as column `name`, using '' if it is missing or null."""
    return empty_if_null(col("series_labels")[name]).alias(name)


def series_key() -> Column:
    """Return the labels as an array sorted by name, since maps cannot be compared or grouped."""
    return sort_array(map_entries("series_labels")).alias("series")


def deduplicate_samples(samples: DataFrame) -> DataFrame:
    """Keep the maximum `sample_value` per `series` and `sampled_at`."""
    max_value = F.max("sample_value").alias("sample_value")
    return _with_labels(samples.groupBy(series_key(), "sampled_at").agg(max_value))


def compute_gauge_values(samples: DataFrame, until: Column) -> DataFrame:
    """Return each series' latest `value` in the lookback window of each `step_at` up to `until`."""
    latest_per_minute = samples.groupBy(
        series_key(), _ceil_to_step().alias("step")
    ).agg(F.max(struct("sampled_at", "sample_value")).alias("newest"))
    return _with_labels(
        _explode_to_steps(latest_per_minute, col("step"), LOOKBACK_MINUTES, until)
        .groupBy("series", "step_at")
        .agg(F.max("newest")["sample_value"].alias("value"))
    )


def compute_counter_rates(samples: DataFrame, minutes: int, until: Column) -> DataFrame:
    """Return each counter's per-second rate as `value`, over the `minutes` before each `step_at`.

    A decrease is treated as a counter reset to zero. The increase is divided by the time between
    the first and last sample, so a step needs at least two samples and nothing is extrapolated.
    """
    value = col("sample_value")
    previous = col("previous")
    time = unix_micros("sampled_at")
    step_window = Window.partitionBy("series", "step_at").orderBy("sampled_at")
    elapsed_seconds = (F.max(time) - F.min(time)) / SECOND
    return _with_labels(
        _explode_to_steps(deduplicate_samples(samples), _ceil_to_step(), minutes, until)
        .withColumn("previous", lag(value).over(step_window))
        .withColumn(
            "increase", when(value < previous, value).otherwise(value - previous)
        )
        .groupBy("series", "step_at")
        .agg(try_divide(F.sum("increase"), elapsed_seconds).alias("value"))
        .filter(col("value").isNotNull())
    )


def _ceil_to_step() -> Column:
    return floor_div(unix_micros("sampled_at") + (MINUTE - 1), MINUTE)


def _explode_to_steps(
    df: DataFrame, first_step: Column, n_steps: int, until: Column
) -> DataFrame:
    exploded = df.withColumn(
        "seen_at", explode(sequence(first_step, first_step + n_steps - 1))
    )
    timestamped = exploded.withColumn(
        "step_at", timestamp_micros(col("seen_at") * MINUTE)
    )
    return timestamped.filter(col("step_at") <= until)


def _with_labels(df: DataFrame) -> DataFrame:
    return df.withColumn("series_labels", map_from_entries("series"))
