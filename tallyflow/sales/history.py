"""Compute running totals and leader changes per (salesman, source) pair, in event log order."""

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    explode,
    lead,
    lit,
    max_by,
    replace,
    sequence,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyflow.functions.amounts import ROUNDED_TOTAL_TYPE, round_to_cents
from tallyflow.operators.frames import iter_batch_rows, union_all
from tallyflow.operators.ordered import (
    SLICE_COLUMN,
    OrderedGroups,
    range_partition_into_slices,
    running_max,
    running_sum,
)
from tallyflow.operators.skew import HotKeys
from tallyflow.sales.rankings import CITY_SALESMAN_SOURCE_KEYS, SALESMAN_SOURCE_KEYS
from tallyflow.storage.workspace import materialize

_COLUMNS = ("log_offset", *CITY_SALESMAN_SOURCE_KEYS, "amount")
_CHANGE_SCHEMA = (
    "log_offset bigint, city string, salesman string, source string, cents string"
)


def compute_running_totals(sales: DataFrame) -> DataFrame:
    """Return each sale with its pair's city and overall running totals, including that sale."""
    cumulative_amount = running_sum(col("amount"))
    materialized = materialize(sales.select(*_COLUMNS))
    overall, per_city = (
        OrderedGroups(keys, ["log_offset"], materialized)
        for keys in (SALESMAN_SOURCE_KEYS, CITY_SALESMAN_SOURCE_KEYS)
    )
    rows = per_city.scan(
        overall.scan(materialized, salesman_total=cumulative_amount),
        city_total=cumulative_amount,
    )
    totals = [
        round_to_cents(col(name)).alias(name)
        for name in ("city_total", "salesman_total")
    ]
    return rows.select("log_offset", *CITY_SALESMAN_SOURCE_KEYS, *totals)


def find_leader_changes(sales: DataFrame) -> DataFrame:
    """Find the sales that change a city's leader, with the new leader and its total.

    Refunds decrease totals, so a running maximum cannot identify the leader; the few candidate
    sales must be replayed in order. To parallelize this, each city's candidates are range
    partitioned into slices. Each slice is initialized with only the totals that can affect it:
    those of the pairs with sales in the slice, and that of the top pair without any.
    """
    slices = range_partition_into_slices(
        _filter_leader_candidates(sales), ["city", "log_offset"]
    )
    rows = slices.rows
    if slices.count > 1:
        rows = union_all(rows, _compute_opening_totals(slices.rows))

    # Serialize totals as strings of whole cents: Python's integers have arbitrary precision and
    # are much faster than its decimals.
    cents = replace(col("total").cast("string"), lit(".")).alias("cents")
    total_amount = (
        concat("cents", lit("e-2")).cast(ROUNDED_TOTAL_TYPE).alias("total_amount")
    )
    schema = StructType.fromDDL(_CHANGE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    return (
        slices.one_per_task(rows)
        .sortWithinPartitions(SLICE_COLUMN, "city", col("log_offset").asc_nulls_first())
        .select(SLICE_COLUMN, "log_offset", *CITY_SALESMAN_SOURCE_KEYS, cents)
        .mapInArrow(lambda batches: _replay_sales(batches, arrow_schema), schema)
        .select("log_offset", *CITY_SALESMAN_SOURCE_KEYS, total_amount)
    )


def _filter_leader_candidates(sales: DataFrame) -> DataFrame:
    """Return the sales that could change a leader, each with its pair's updated `total`.

    The minimum of a pair's current and later totals is a lower bound on the city leader's total
    from then on. A sale is a candidate only if its pair's total before or after the sale is at
    least the highest such bound so far.
    """
    materialized = materialize(sales.select(*_COLUMNS))
    offset = col("log_offset")
    hot_keys = HotKeys(materialized, CITY_SALESMAN_SOURCE_KEYS)
    amount = col("amount")
    exact_total = col("exact")
    rows = OrderedGroups(CITY_SALESMAN_SOURCE_KEYS, [offset], hot_keys).scan(
        materialized, exact=running_sum(amount)
    )
    rows = rows.withColumns(
        {
            "total": round_to_cents(exact_total),
            "before": round_to_cents(exact_total - amount),
        }
    )
    descending_groups = OrderedGroups(
        CITY_SALESMAN_SOURCE_KEYS, [bitwise_not(offset)], hot_keys
    )
    rows = descending_groups.scan(rows, deepest=running_max(-col("total")))
    rows = OrderedGroups(["city"], [offset], materialized).scan(
        rows, bar=running_max(-col("deepest"))
    )
    return rows.where("greatest(total, before) >= bar").select(
        offset, *CITY_SALESMAN_SOURCE_KEYS, "total"
    )


def _compute_opening_totals(sliced_sales: DataFrame) -> DataFrame:
    """Return the opening totals for each slice of a city, as rows without an offset."""
    slice_ranges = sliced_sales.groupBy("city").agg(
        F.min(SLICE_COLUMN).alias("first"), F.max(SLICE_COLUMN).alias("last")
    )
    # Small enough to broadcast: at most one city crosses each slice boundary.
    split_cities = broadcast(slice_ranges.where(col("first") < col("last")))
    pair_window = Window.partitionBy(*CITY_SALESMAN_SOURCE_KEYS).orderBy(SLICE_COLUMN)
    closing_totals = (
        sliced_sales.join(split_cities, "city")
        .groupBy(*CITY_SALESMAN_SOURCE_KEYS, SLICE_COLUMN, "last")
        .agg(max_by("total", "log_offset").alias("total"))
        .withColumn("next", lead(SLICE_COLUMN).over(pair_window))
    )
    carried_forward = closing_totals.where(col("next").isNotNull()).withColumn(
        SLICE_COLUMN, col("next")
    )
    return union_all(
        carried_forward.select(SLICE_COLUMN, *CITY_SALESMAN_SOURCE_KEYS, "total"),
        _find_top_inactive_pairs(closing_totals),
    )


def _find_top_inactive_pairs(closing_totals: DataFrame) -> DataFrame:
    """For each city and slice, find the top pair that has earlier sales but none in the slice."""
    rank_key = struct((-col("total")).alias("behind"), *SALESMAN_SOURCE_KEYS, "total")
    inactive_until = coalesce(col("next") - 1, "last").alias("until")
    inactive_intervals = (
        closing_totals.groupBy("city", col(SLICE_COLUMN).alias("after"), inactive_until)
        .agg(F.min(rank_key).alias("best"))
        .where(col("until") > col("after"))
    )
    # Among intervals with the same start, a longer one contains the shorter ones. Assigning each
    # only the slices beyond the next shorter one keeps the exploded row count independent of the
    # number of pairs.
    longest_first = Window.partitionBy("city", "after").orderBy(desc("until"))
    trimmed_intervals = inactive_intervals.select(
        "city",
        F.min("best").over(longest_first).alias("best"),
        (coalesce(lead("until").over(longest_first), "after") + 1).alias("since"),
        "until",
    )
    return (
        trimmed_intervals.withColumn(SLICE_COLUMN, explode(sequence("since", "until")))
        .groupBy(SLICE_COLUMN, "city")
        .agg(F.min("best").alias("best"))
        .select(SLICE_COLUMN, "city", "best.salesman", "best.source", "best.total")
    )


class _LeaderHeap:
    """A max-heap of totals with lazy deletion, tracking one city's leader within one slice."""

    def __init__(self) -> None:
        self._current: dict[tuple[str, str], tuple] = {}
        self._heap: list[tuple] = []

    def update(self, pair: tuple[str, str], cents: int) -> tuple[tuple[str, str], int]:
        """Set a pair's total and return the current leader with its total."""
        entry = self._current[pair] = (-cents, pair)
        heapq.heappush(self._heap, entry)
        if len(self._heap) > 8 * len(self._current):
            self._heap = sorted(self._current.values())
        while self._current[self._heap[0][1]] is not self._heap[0]:
            heapq.heappop(self._heap)
        negated_cents, leader = self._heap[0]
        return leader, -negated_cents


def _replay_sales(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    group_key = None
    heap = _LeaderHeap()
    leader = None
    for batch in batches:
        changes = []
        for slice_no, offset, city, salesman, source, total in iter_batch_rows(batch):
            if (slice_no, city) != group_key:
                group_key = (slice_no, city)
                heap = _LeaderHeap()
                leader = None
            previous_leader = leader
            leader, cents = heap.update((salesman, source), int(total))
            if leader != previous_leader and offset is not None:
                changes.append((offset, city, *leader, str(cents)))
        if changes:
            yield pa.record_batch(
                [list(column) for column in zip(*changes)], schema=schema
            )
