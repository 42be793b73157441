"""Find repeated byte windows across text segments by merging Burrows-Wheeler transforms (BWTs).

Each task sorts the suffixes of its own segments and writes one BWT, a *shard*, per key bucket. Only
the BWTs are shuffled. A bucket's shards are merged without re-sorting their suffixes, and repeats
are the suffix intervals whose longest common prefix (LCP) is long enough.

A symbol is eight bytes. Equal windows have their minimizer at the same offset, so aligning every
segment to its minimizer splits them into the same symbols. A window then consists of a run of whole
symbols, compared during the merge, and eight boundary bytes split across its two ends, compared as
a single integer.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tallyflow.llm import bwt
from tallyflow.llm.arrays import (
    counts_to_offsets,
    is_run_start,
    concat_ranges,
    build_struct_lists,
)
from tallyflow.llm.batches import Texts, split_batches, map_batches

SYMBOL_BYTES = 8
BUCKET_BYTES = 2**20

_SHARD_SCHEMA = """
    bucket bigint, transform binary,
    segments array<struct<segment_id binary, copies bigint, padding bigint, length bigint>>"""


def find_repeated_windows(
    segments: DataFrame, window: int, n_buckets: int
) -> DataFrame:
    """Return (`segment_id`, `start`, `end`) ranges of offsets at which a repeated window starts.

    `segments` has the columns `segment_id`, `text`, `copies` (occurrences in the corpus), and the
    `key` and offset (`anchor`) of the minimizer shared by all of the segment's windows.
    """
    bucketed = segments.withColumn("bucket", pmod(xxhash64("key"), lit(n_buckets)))
    shards = map_batches(bucketed, _build_shards, _SHARD_SCHEMA)
    return shards.groupBy("bucket").applyInArrow(
        lambda table: _merge_shards(table, window),
        "segment_id binary, start int, end int",
    )


def _compute_string_bounds(padding: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return string offsets in symbols. Each string ends with a partial symbol and `END_SENTINEL`."""
    return counts_to_offsets((padding + lengths) // SYMBOL_BYTES + 2)


def _build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, 2 * BUCKET_BYTES):
        batch = chunk.sort_by("bucket")
        texts = Texts.of(batch["text"])
        lengths = np.diff(texts.bounds)
        padding = -batch["anchor"].to_numpy() % SYMBOL_BYTES
        bounds = _compute_string_bounds(padding, lengths)
        padded = np.zeros(bounds[-1] * SYMBOL_BYTES, np.uint8)
        padded[concat_ranges(bounds[:-1] * SYMBOL_BYTES + padding, lengths)] = (
            texts.data
        )
        # UTF-8 never contains the byte 0xFF, so no inverted symbol collides with `END_SENTINEL`.
        symbols = ~padded.view("<u8")
        symbols[bounds[1:] - 1] = bwt.END_SENTINEL

        is_shard_start = is_run_start(batch["bucket"].to_numpy())
        shard_bounds = bounds[np.append(is_shard_start, True)]
        bwt_bytes = bwt.transform(symbols, np.diff(shard_bounds)).view(np.uint8)
        segment_fields = {name: batch[name] for name in ("segment_id", "copies")}
        yield pa.record_batch(
            {
                "bucket": batch["bucket"].filter(is_shard_start),
                "transform": Texts(bwt_bytes, shard_bounds * SYMBOL_BYTES).to_arrow(
                    pa.binary()
                ),
                "segments": build_struct_lists(
                    np.cumsum(is_shard_start) - 1,
                    is_shard_start.sum(),
                    **segment_fields,
                    padding=padding,
                    length=lengths
                ),
            }
        )


def _merge_shards(table: pa.Table, window: int) -> pa.Table:
    transforms = Texts.of(table["transform"].combine_chunks())
    shards = bwt.BwtShards(
        transforms.data.view("<u8"), np.diff(transforms.bounds) // SYMBOL_BYTES
    )
    depth = window // SYMBOL_BYTES - 1
    merged_order, lcp = shards.merge(depth)
    interval_ids = np.empty_like(merged_order)
    interval_ids[merged_order] = np.cumsum(lcp < depth)

    segments = table["segments"].combine_chunks().flatten()
    copies, padding, lengths = (
        segments.field(name).to_numpy() for name in ("copies", "padding", "length")
    )
    bounds = _compute_string_bounds(padding, lengths)
    row_by_offset = shards.rows_by_place(bounds)

    n_windows = lengths - window + 1
    segment_idx = np.repeat(np.arange(len(lengths)), n_windows)
    starts = concat_ranges(0, n_windows)
    symbol_idx, byte_offset = np.divmod(
        starts + (bounds[:-1] * SYMBOL_BYTES + padding)[segment_idx], SYMBOL_BYTES
    )
    interior_rows = row_by_offset[symbol_idx + 1]
    tail_rows = row_by_offset[symbol_idx + depth + 2]
    tail_mask = ((1 << 8 * byte_offset) - 1).view(np.uint64)
    boundary_bytes = (
        shards.symbols[interior_rows] & ~tail_mask
        | shards.symbols[tail_rows] & tail_mask
    )
    window_keys = (
        interval_ids[interior_rows] * SYMBOL_BYTES + byte_offset
    ) << 32 | bwt.dense_ranks(boundary_bytes)
    window_keys = bwt.dense_ranks(window_keys)
    is_repeated = np.bincount(window_keys, copies[segment_idx])[window_keys] > 1

    segment_idx = segment_idx[is_repeated]
    starts = starts[is_repeated].astype(np.int32)
    run_starts = np.flatnonzero(
        is_run_start(segment_idx, starts - np.arange(len(starts)))
    )
    return pa.table(
        {
            "segment_id": segments.field("segment_id").take(segment_idx[run_starts]),
            "start": starts[run_starts],
            "end": np.maximum.reduceat(starts, run_starts) + 1,
        }
    )
