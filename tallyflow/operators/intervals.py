"""Join points in time to the intervals that contain them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    sequence,
    unix_micros,
    when,
)

from tallyflow.functions.times import MINUTE
from tallyflow.operators.skew import salted_join
from tallyflow.storage.workspace import materialize

_BUCKETS_PER_INTERVAL = 64
# Bucket widths range from 15 minutes up to centuries.
_BUCKET_WIDTHS = [15 * MINUTE * _BUCKETS_PER_INTERVAL**level for level in range(5)]


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_col: str,
    point_id_col: str,
) -> DataFrame:
    """Join each distinct point to the intervals of its key where `since <= time_col < until`.

    Joining on the key alone would compare all of its points with all of its intervals, so a time
    bucket is added to the join key. Each interval uses the narrowest width that covers it with a
    few buckets, and each point is replicated once per width in use, normally just one.
    """
    since = unix_micros("since")
    until = unix_micros("until")
    candidate_widths = [
        when(until - since <= w * _BUCKETS_PER_INTERVAL, w) for w in _BUCKET_WIDTHS[:-1]
    ]
    width = coalesce(*candidate_widths, lit(_BUCKET_WIDTHS[-1]))
    intervals_with_width = materialize(
        intervals.filter(since < until).withColumn("_width", width)
    )
    used_widths = (
        intervals_with_width.agg(collect_set("_width")).first()[0] or _BUCKET_WIDTHS[:1]
    )

    def to_bucket(micros: Column) -> Column:
        return call_function("div", micros, col("_width"))

    bucketed_intervals = intervals_with_width.withColumn(
        "_bucket", explode(sequence(to_bucket(since), to_bucket(until)))
    )
    bucketed_points = points.withColumn(
        "_width", explode(lit(used_widths).cast("array<bigint>"))
    )
    bucketed_points = bucketed_points.withColumn(
        "_bucket", to_bucket(unix_micros(time_col))
    )
    join_keys = [*keys, "_width", "_bucket"]
    return (
        salted_join(
            bucketed_points.distinct(),
            bucketed_intervals,
            join_keys,
            spread_by=point_id_col,
            sized_by=bucketed_points,
        )
        .filter((col(time_col) >= col("since")) & (col(time_col) < col("until")))
        .drop("_width", "_bucket")
    )
