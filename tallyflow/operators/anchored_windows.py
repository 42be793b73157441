"""Fixed-length windows anchored to an event instead of aligned to the clock.

A key's first event opens a window, and so does the first event after a window has closed. Each
window start therefore depends on all earlier ones, but the work can still be range-partitioned
into time slices:

1. For each key and slice, compute the end of the last window as a function of the end of the
   window carried over from earlier slices. This transition is a small step function.
2. Chain the transitions, one row per slice, to find each slice's actual carryover window.
3. Assign each slice's events to windows, starting from its carryover window.

Spark sorts the slices, and they stream through these steps one Arrow batch at a time.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, timestamp_micros, unix_micros

from tallyflow.operators.ordered import SLICE_COLUMN, range_partition_into_slices

# Placeholder window start before a key's first event, early enough that the window is closed.
_NO_WINDOW_SENTINEL = -(2**62)


def compute_anchored_windows(
    events: DataFrame, key: str, time_col: str, length_us: int
) -> DataFrame:
    """Return (`key`, `opened_at`, `events`) for windows of `length_us` microseconds.

    The key must be a string column.
    """
    event_counts = events.groupBy(
        col(key).alias("key"), unix_micros(time_col).alias("at")
    ).count()
    slices = range_partition_into_slices(event_counts, ["key", "at"])
    df = slices.one_per_task(slices.rows)
    if slices.count > 1:
        # Safe to broadcast: at most one key continues from one slice into the next.
        carryover_df = broadcast(_find_carryover_windows(df, length_us))
        df = df.join(carryover_df, [SLICE_COLUMN, "key"], "left").fillna(
            {"open_since": _NO_WINDOW_SENTINEL}
        )
    else:
        df = df.withColumn("open_since", lit(_NO_WINDOW_SENTINEL))

    return (
        df.sortWithinPartitions(SLICE_COLUMN, "key", "at")
        .mapInPandas(
            lambda batches: _compute_partial_windows(batches, length_us),
            "key string, at bigint, count bigint",
        )
        .groupBy(col("key").alias(key), timestamp_micros("at").alias("opened_at"))
        .agg(F.sum("count").alias("events"))
    )


def _find_carryover_windows(df: DataFrame, length_us: int) -> DataFrame:
    id_schema = f"{SLICE_COLUMN} int, key string"
    transitions = df.sortWithinPartitions(SLICE_COLUMN, "key", "at").mapInPandas(
        lambda batches: _compute_slice_transitions(batches, length_us),
        f"{id_schema}, first array<bigint>, last array<bigint>",
    )
    return transitions.groupBy("key").applyInPandas(
        lambda pdf: _chain_slice_transitions(pdf, length_us),
        f"{id_schema}, open_since bigint",
    )


def _parts(batches: Iterable[pd.DataFrame]) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """Yield each batch's rows grouped by slice and key."""
    for batch in batches:
        yield from batch.groupby([SLICE_COLUMN, "key"], sort=False)


def _compute_slice_transitions(
    batches: Iterable[pd.DataFrame], length_us: int
) -> Iterator[pd.DataFrame]:
    """Map each candidate `first` window start in a slice to the resulting `last` window start."""
    for (slice_id, key), chunks in groupby(_parts(batches), itemgetter(0)):
        first = last = np.empty(0, np.int64)
        for _, chunk in chunks:
            times = chunk["at"].to_numpy()
            last_starts = _compute_last_window_starts(times, length_us)
            next_indices = np.searchsorted(times, last + length_us)
            last = np.where(
                next_indices < len(times),
                last_starts.take(next_indices, mode="clip"),
                last,
            )
            if not len(first):
                max_carryover_end = times[0] + length_us
            if not len(first) or first[-1] < max_carryover_end:
                count = np.searchsorted(times, max_carryover_end) + 1
                first = np.append(first, times[:count])
                last = np.append(last, last_starts[:count])
            # Adjacent candidates soon converge on the same last window; keep only the latest one.
            is_run_end = np.append(np.diff(last) != 0, True)
            first, last = first[is_run_end], last[is_run_end]
        yield pd.DataFrame(
            {SLICE_COLUMN: slice_id, "key": key, "first": [first], "last": [last]}
        )


def _compute_last_window_starts(times: np.ndarray, length_us: int) -> np.ndarray:
    """For each sorted timestamp, return the last window's start if a window opened at that time."""
    next_indices = np.searchsorted(times, times + length_us)
    last_indices = np.where(
        next_indices < len(times), next_indices, np.arange(len(times))
    )
    while not np.array_equal(
        jumped_indices := last_indices[last_indices], last_indices
    ):
        last_indices = jumped_indices
    return times[last_indices]


def _chain_slice_transitions(transitions: pd.DataFrame, length_us: int) -> pd.DataFrame:
    """Return the start of the carryover window for each of a key's slices after the first."""
    transitions = transitions.sort_values(SLICE_COLUMN)
    open_since = [_NO_WINDOW_SENTINEL]
    for first, last in zip(transitions["first"], transitions["last"]):
        index = np.searchsorted(first, open_since[-1] + length_us)
        open_since.append(last[index] if index < len(last) else open_since[-1])
    return (
        transitions[[SLICE_COLUMN, "key"]].assign(open_since=open_since[:-1]).iloc[1:]
    )


def _compute_partial_windows(
    batches: Iterable[pd.DataFrame], length_us: int
) -> Iterator[pd.DataFrame]:
    """Yield partial event counts per window for each batch."""
    current_group, starts = None, []
    for (slice_id, key), chunk in _parts(batches):
        starts = (
            starts[-1:]
            if current_group == (slice_id, key)
            else [chunk["open_since"].iat[0]]
        )
        current_group = (slice_id, key)
        times = chunk["at"].to_numpy()
        while (index := times.searchsorted(starts[-1] + length_us)) < len(times):
            starts.append(times[index])
        windows = chunk.assign(
            at=np.take(starts, np.searchsorted(starts, times, side="right") - 1)
        )
        yield windows.groupby("at", as_index=False)["count"].sum().assign(key=key)
