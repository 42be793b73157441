"""Batch operations for merging and comparing keyed tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnull,
    struct,
    to_json,
    when,
    xxhash64,
)

MAX_BROADCAST_ROWS = 100_000
MAX_LISTED_PERIODS = 10_000


def unseen(df: DataFrame, seen_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in `seen_df` (left anti join)."""
    return df.join(seen_df.select(*keys), list(keys), "left_anti").select(*df.columns)


def filter_by_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in `keys_df` (left semi join)."""
    return df.join(keys_df.select(*keys).distinct(), list(keys), "left_semi").select(
        *df.columns
    )


def prefilter_by_keys(
    df: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the rows whose key occurs in `batch`, without shuffling `df`.

    This avoids shuffling a large table for a small batch. If the batch is too large to broadcast,
    `df` is returned unfiltered, as the extra rows then add relatively little cost.
    """
    if batch.count() > MAX_BROADCAST_ROWS:
        return df
    return df.join(broadcast(batch.select(*keys)), list(keys), "left_semi")


def prefilter_by_periods(df: DataFrame, batch: DataFrame, period_col: str) -> DataFrame:
    """Return a superset of the rows whose integer period, e.g. a minute index, occurs in `batch`.

    The predicate is pushed down to the Parquet scan, which skips files from other periods. If the
    batch has more than `MAX_LISTED_PERIODS` periods, `df` is returned unfiltered.
    """
    batch_periods = (
        batch.select(period_col).dropna().distinct().take(MAX_LISTED_PERIODS + 1)
    )
    if len(batch_periods) > MAX_LISTED_PERIODS:
        return df
    in_list = ", ".join(f"{row[period_col]:d}" for row in batch_periods)
    return df.filter(f"{period_col} IN ({in_list})" if batch_periods else "false")


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `target_df` with matching rows replaced and new rows inserted from `updates_df`."""
    return unseen(target_df, updates_df, keys).unionByName(updates_df)


def have_same_rows(one: DataFrame, other: DataFrame) -> bool:
    """Check by count and checksum whether same-schema DataFrames hold the same multiset of rows."""
    checksum = F.sum(xxhash64(to_json(struct("*"))).cast("decimal(38, 0)"))
    return (
        one.agg(count("*"), checksum).first() == other.agg(count("*"), checksum).first()
    )


def diff_by_key(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare DataFrames by key, returning their non-key columns in the structs `old` and `new`.

    `status` is `equal`, `different`, `old_only` or `new_only`. Null values compare as equal.
    """
    values = struct(*[name for name in old_df.columns if name not in keys])
    status = (
        when(isnull("new"), "old_only")
        .when(isnull("old"), "new_only")
        .when(col("old") == col("new"), "equal")
        .otherwise("different")
    )
    return (
        old_df.select(*keys, values.alias("old"))
        .join(new_df.select(*keys, values.alias("new")), list(keys), "full")
        .withColumn("status", status)
    )
