"""Running sums, row numbers and lag/lead for groups of any size.

A plain window sends a whole group to one task, and a global ranking sends all rows to one task.
Here the rows are range-partitioned by key and order into evenly sized *slices*, so a hot key spans
many of them. Window functions run within each slice. The carryover between a key's slices is
computed from one summary row per key and slice, and combined with the result afterwards.

If a count shows that there are no hot keys, a plain window is used instead, as it is cheaper.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from tallyflow.operators.skew import HotKeys
from tallyflow.storage.workspace import materialize

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class Slices:
    """Range-partitioned rows with their slice id in `SLICE_COLUMN`; ids follow the sort order."""

    rows: DataFrame
    count: int

    def one_per_task(self, df: DataFrame) -> DataFrame:
        """Repartition by `SLICE_COLUMN` so that each task gets exactly one slice."""
        return df.repartitionById(self.count, SLICE_COLUMN)


def range_partition_into_slices(df: DataFrame, order: Sequence[Column | str]) -> Slices:
    """Range-partition the rows by `order` into consecutive slices of roughly equal size.

    Spark resamples the range boundaries on each execution, so the result is materialized:
    every later reader, and every task retried after a lost executor, sees the same slices.
    """
    sliced_df = materialize(
        df.repartitionByRange(*order).withColumn(SLICE_COLUMN, spark_partition_id())
    )
    return Slices(sliced_df, (sliced_df.agg(F.max(SLICE_COLUMN)).first()[0] or 0) + 1)


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed so that it can be evaluated per slice."""

    inside: Callable[[WindowSpec], Column]
    """Computes the partial result within a slice."""
    summary: Callable[[Column], Column]
    """Aggregates a whole slice, given the rows' sort key."""
    across: Callable[[Column, WindowSpec], Column]
    """Computes a slice's carryover from the summaries of the key's other slices."""
    combine: Callable[[Column, Column], Column]
    """Combines the partial result and the carryover into the final value."""


def running_sum(value: Column) -> WindowMeasure:
    """Compute the sum of a non-null value up to and including the current row."""
    return WindowMeasure(
        inside=lambda window: F.sum(value).over(
            _frame_ending_at(window, Window.currentRow)
        ),
        summary=lambda _: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(
            _frame_ending_at(window, -1)
        ),
        combine=_add_carryover,
    )


def running_max(value: Column) -> WindowMeasure:
    """Compute the maximum non-null value up to and including the current row."""
    return WindowMeasure(
        inside=lambda window: F.max(value).over(
            _frame_ending_at(window, Window.currentRow)
        ),
        summary=lambda _: F.max(value),
        across=lambda summary, window: F.max(summary).over(
            _frame_ending_at(window, -1)
        ),
        combine=greatest,
    )


def row_number() -> WindowMeasure:
    """Compute the 1-based row number within the group, as a bigint."""
    return running_sum(lit(1))


def group_sum(value: Column) -> WindowMeasure:
    """Compute the sum of a non-null value over the whole group."""
    end = Window.unboundedFollowing
    return WindowMeasure(
        inside=lambda window: F.sum(value).over(_frame_ending_at(window, end)),
        summary=lambda _: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(
            _frame_ending_at(window, end)
        )
        - summary,
        combine=_add_carryover,
    )


def group_min(value: Column) -> WindowMeasure:
    """Compute the minimum non-null value over the whole group."""
    end = Window.unboundedFollowing
    return WindowMeasure(
        inside=lambda window: F.min(value).over(_frame_ending_at(window, end)),
        summary=lambda _: F.min(value),
        across=lambda summary, window: F.min(summary).over(
            _frame_ending_at(window, end)
        ),
        combine=least,
    )


def last_before(value: Column) -> WindowMeasure:
    """Get the last non-null value before the current row, for use as a lag or in an as-of join."""
    return WindowMeasure(
        inside=lambda window: last(value, ignorenulls=True).over(
            _frame_ending_at(window, -1)
        ),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        across=lambda summary, window: last(summary, ignorenulls=True).over(
            _frame_ending_at(window, -1)
        ),
        combine=coalesce,
    )


def next_value(value: Column) -> WindowMeasure:
    """Get the next row's value (lead) of a non-null column; null in the group's last row."""
    return WindowMeasure(
        inside=lambda window: lead(value).over(window),
        summary=lambda sort_key: min_by(value, sort_key),
        across=lambda summary, window: lead(summary).over(window),
        combine=coalesce,
    )


class OrderedGroups:
    """Evaluates window measures over groups of `keys`, each sorted ascending by `order`.

    `order` must be unique within a key; negate a number to sort descending. `sized_by` is a cheap
    DataFrame in which each key is at least as frequent as in the rows to be scanned, or the
    `HotKeys` of such a DataFrame. Without it, the groups are assumed to be large.
    """

    def __init__(
        self,
        keys: Sequence[str],
        order: Sequence[Column | str],
        sized_by: DataFrame | HotKeys | None = None,
    ):
        self._keys = list(keys)
        self._order = list(order)
        hot_keys = (
            HotKeys(sized_by, keys) if isinstance(sized_by, DataFrame) else sized_by
        )
        self._fit_in_tasks = hot_keys is not None and not hot_keys

    def without_copies(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows, sharing the shuffle with a subsequent `scan` where that is safe."""
        return (df.repartition(*self._keys) if self._fit_in_tasks else df).distinct()

    def scan(self, df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure."""
        if self._fit_in_tasks:
            return df.withColumns(self._inside(self._keys, measures))

        slices = range_partition_into_slices(df, [*self._keys, *self._order])
        partial_columns = self._inside([SLICE_COLUMN, *self._keys], measures)
        result_df = slices.one_per_task(slices.rows).withColumns(partial_columns)
        if slices.count > 1:
            # Only a slice's first and last key can span slices: at most two rows per slice.
            carryover_df = broadcast(self._carried_over(slices.rows, measures))
            combined_columns = {
                name: measure.combine(col(name), col(f"_carried_{name}"))
                for name, measure in measures.items()
            }
            keyed_df = result_df.withColumn("_group", _group(self._keys))
            result_df = keyed_df.join(carryover_df, "_group", "left").withColumns(
                combined_columns
            )
        return result_df.select(*df.columns, *measures)

    def _inside(
        self, partition_by: list[str], measures: dict[str, WindowMeasure]
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_by).orderBy(*self._order)
        return {name: measure.inside(window) for name, measure in measures.items()}

    def _carried_over(
        self, sliced_df: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        sort_key = struct(*self._order)
        summaries = sliced_df.groupBy(SLICE_COLUMN, *self._keys).agg(
            *[
                measure.summary(sort_key).alias(name)
                for name, measure in measures.items()
            ]
        )
        window = Window.partitionBy(*self._keys).orderBy(SLICE_COLUMN)
        carryover_df = summaries.select(
            _group(self._keys).alias("_group"),
            F.count("*")
            .over(_frame_ending_at(window, Window.unboundedFollowing))
            .alias("_slices"),
            *[
                measure.across(col(name), window).alias(f"_carried_{name}")
                for name, measure in measures.items()
            ],
        )
        return carryover_df.filter(col("_slices") > 1).drop("_slices")


def numbered(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number with a single shuffle.

    Each sorted slice is numbered independently, then offset by the sizes of the preceding slices.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = materialize(
        sorted_df.withColumns(
            {
                SLICE_COLUMN: spark_partition_id(),
                output_col: monotonically_increasing_id(),
            }
        )
    )
    slice_stats = sorted(
        indexed_df.groupBy(SLICE_COLUMN).agg(F.min(output_col), F.count("*")).collect()
    )
    offsets = [0] * (slice_stats[-1][SLICE_COLUMN] + 1 if slice_stats else 1)
    next_row_number = 1
    for slice_id, first_id, size in slice_stats:
        offsets[slice_id] = next_row_number - first_id
        next_row_number += size
    offset = lit(offsets).cast("array<bigint>")[col(SLICE_COLUMN)]
    return indexed_df.withColumn(output_col, col(output_col) + offset).drop(
        SLICE_COLUMN
    )


def _group(keys: Sequence[str]) -> Column:
    # Structs compare null fields as equal, which makes this join key null-safe.
    return struct(SLICE_COLUMN, *keys)


def _frame_ending_at(window: WindowSpec, end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


def _add_carryover(inside: Column, carried: Column) -> Column:
    return inside + coalesce(carried, lit(0))
