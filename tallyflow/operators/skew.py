"""Hot key detection and salted joins for skewed data."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when

from tallyflow.functions.constants import look_up
from tallyflow.session import run_concurrently, get_shuffle_partitions

# A single task handles this many rows quickly, regardless of their share of the total.
MIN_HOT_ROWS = 25_000

_BUCKETS_PER_PARTITION = 64
_MAX_BUCKETS = 2**16
_SALTS_PER_FAIR_SHARE = 4


class HotKeys:
    """The keys of `df` that would overload a task. Falsy if there are none.

    Rows are counted by hash bucket instead of by key. That gives an upper bound on each key's size,
    takes one pass with minimal shuffle, and has a fixed-size result. For pre-aggregated input,
    `weight` names the column that holds the row counts.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], weight: str | None = None):
        self._keys = list(keys)
        num_partitions = get_shuffle_partitions(df.sparkSession)
        num_buckets = min(_BUCKETS_PER_PARTITION * num_partitions, _MAX_BUCKETS)
        # Cast so that equal keys hash identically in DataFrames whose column types differ.
        typed_keys = [col(key).cast(df.schema[key].dataType) for key in keys]
        self._bucket = pmod(F.hash(*typed_keys), lit(num_buckets))

        bucket_sizes = dict(
            df.groupBy(self._bucket).agg(F.sum(weight or lit(1))).collect()
        )
        hot_threshold = max(
            MIN_HOT_ROWS,
            sum(bucket_sizes.values()) / min(2 * num_partitions, num_buckets // 16),
        )
        self._salts = {
            bucket: math.ceil(_SALTS_PER_FAIR_SHARE * size / hot_threshold)
            for bucket, size in bucket_sizes.items()
            if size > hot_threshold
        }

    def __bool__(self) -> bool:
        return bool(self._salts)

    def salts(self) -> Column:
        """Return the number of salt values for each row's key."""
        is_hot = self._bucket.isin(list(self._salts))
        return when(is_hot, look_up(self._salts, self._bucket)).otherwise(1)

    def join(
        self, df: DataFrame, lookup_df: DataFrame, spread_by: str, how: str = "inner"
    ) -> DataFrame:
        """Run a salted join with these counts, reusable across iterations as the input shrinks."""
        salted_df, replicated_df, salt_columns = self.split(
            df, lookup_df, spread_by, "_salt"
        )
        return salted_df.join(replicated_df, [*self._keys, *salt_columns], how).drop(
            *salt_columns
        )

    def split(
        self, df: DataFrame, other: DataFrame, spread_by: str, salt_col: str
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Return `df` with hot keys salted, `other` with them replicated, and the salt columns."""
        if not self:
            return df, other, []
        num_salts = self.salts()
        salted_df = df.withColumn(salt_col, pmod(F.hash(spread_by), num_salts))
        return (
            salted_df,
            other.withColumn(salt_col, explode(sequence(lit(0), num_salts - 1))),
            [salt_col],
        )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    sized_by: DataFrame | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Join a skewed `df` to `lookup_df` with salting. Supports inner, left, semi and anti joins.

    Adaptive execution cannot split a skewed partition when the other side was just aggregated on
    the join key, which is how most lookups here are built. So each hot key is salted with a hash
    of `spread_by`, usually the row id, and replicated in `lookup_df`.

    The keys are counted eagerly. If `df` is expensive, pass as `sized_by` a cheaper DataFrame in
    which each key is at least as frequent, or which holds its frequency in the column `weight`.
    """
    hot_keys = HotKeys(df if sized_by is None else sized_by, keys, weight)
    return hot_keys.join(df, lookup_df, spread_by, how)


def many_to_many_join(
    left: DataFrame, right: DataFrame, key: str, spread_by: tuple[str, str]
) -> DataFrame:
    """Inner join with skew on either side. Keys hot on both sides are salted in two dimensions."""
    count_jobs = [partial(HotKeys, side, [key]) for side in (left, right)]
    hot_left, hot_right = run_concurrently(left.sparkSession, *count_jobs)
    left, right, left_salt_columns = hot_left.split(
        left, right, spread_by[0], "_grid_row"
    )
    right, left, right_salt_columns = hot_right.split(
        right, left, spread_by[1], "_grid_column"
    )
    return left.join(right, [key, *left_salt_columns, *right_salt_columns]).drop(
        *left_salt_columns, *right_salt_columns
    )
