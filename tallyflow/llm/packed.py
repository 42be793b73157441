"""Group large numbers of small entries by a 64-bit hash, at a few bytes and nanoseconds per entry.

A corpus has several fingerprints per line of text. As Spark rows they would be larger than the text
itself, so each task pre-aggregates its entries and packs them into one binary `cell` per hash
bucket. Spark shuffles the cells, and the bucket count scales with the input so that each bucket
fits in memory.

Partitioning a batch into millions of buckets at once would leave about one entry per cell. Instead,
each shuffle resolves one digit of the bucket id, in a radix of at most `MAX_FAN_OUT`, and entries
are re-aggregated and repacked between shuffles. 100 TB of input needs three shuffles.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tallyflow.llm.arrays import mix64, is_run_start
from tallyflow.llm.batches import map_batches
from tallyflow.session import get_shuffle_partitions

ENTRIES_AT_ONCE = 2**17
MAX_FAN_OUT = 1024

EntrySource = Callable[[Iterable[pa.RecordBatch]], Iterable[np.ndarray]]


def make_entry_dtype(**fields: type) -> np.dtype:
    """Build a structured dtype with a hash `key`, a `shared` flag (initially false) and `fields`."""
    return np.dtype([("key", np.uint64), ("shared", bool), *fields.items()])


def make_entries(entry_dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    entries = np.zeros(len(fields["key"]), entry_dtype)
    for name, values in fields.items():
        entries[name] = values
    return entries


def flag_repeated_keys(entries: np.ndarray) -> np.ndarray:
    """Set `shared` on entries with a duplicate key. `entries` must be sorted by key."""
    same_as_next = entries["key"][1:] == entries["key"][:-1]
    entries["shared"][1:] |= same_as_next
    entries["shared"][:-1] |= same_as_next
    return entries


def find_shared_entries(
    df: DataFrame,
    generate_entries: EntrySource,
    entry_dtype: np.dtype,
    expected: float,
    combine: Callable[[np.ndarray], np.ndarray] = flag_repeated_keys,
) -> DataFrame:
    """Return the entries that `combine` flags as shared, out of an estimated `expected` in total.

    `combine` receives entries sorted by key, before and after each shuffle, and may merge or flag
    those with equal keys. Only one entry per key and batch is routed to the key's bucket. The rest
    are already flagged and are salted across buckets, so hot keys do not cause skew.

    Each partition of `df` is sorted by `doc_id` so that a task retried after executor loss produces
    identical cells.
    """
    n_buckets = max(
        expected / ENTRIES_AT_ONCE, 2 * get_shuffle_partitions(df.sparkSession)
    )
    n_shuffles = math.ceil(math.log(n_buckets, MAX_FAN_OUT))
    radix = math.ceil(n_buckets ** (1 / n_shuffles))

    def partition_entries(
        entries: np.ndarray, source_bucket: int, stage: int
    ) -> pa.RecordBatch:
        salts = np.arange(len(entries), dtype=np.uint64) * ~is_run_start(entries["key"])
        stride = radix ** (stage - 1)
        digit = (mix64(entries["key"] + salts) // stride % radix).view(np.int64)
        return _pack_by_bucket(
            entries, source_bucket + (digit - source_bucket // stride % radix) * stride
        )

    def combine_cells(cells: pa.Table) -> np.ndarray:
        byte_planes = [
            np.frombuffer(cell, np.uint8).reshape(entry_dtype.itemsize, -1)
            for cell in sorted(cells["cell"].to_pylist())
        ]
        entries = (
            np.ascontiguousarray(np.hstack(byte_planes).T).view(entry_dtype).ravel()
        )
        return combine(_sort_by_key(entries))

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry_batch in _rebatch_entries(generate_entries(batches)):
            initial_bucket = int(entry_batch["key"].sum()) % radix**n_shuffles
            yield partition_entries(
                combine(_sort_by_key(entry_batch)), initial_bucket, stage=1
            )

    def make_repartition_fn(stage: int) -> Callable[[pa.Table], pa.Table]:
        return lambda cells: pa.table(
            partition_entries(combine_cells(cells), cells["bucket"][0].as_py(), stage)
        )

    def unpack(cells: pa.Table) -> pa.Table:
        entries = combine_cells(cells)
        return _to_arrow_table(entries.compress(entries["shared"]))

    cells = map_batches(
        df.sortWithinPartitions("doc_id"), pack, "bucket bigint, cell binary"
    )
    for stage in range(2, n_shuffles + 1):
        cells = cells.groupBy("bucket").applyInArrow(
            make_repartition_fn(stage), cells.schema
        )
    schema = from_arrow_schema(_to_arrow_table(np.zeros(0, entry_dtype)).schema)
    return cells.groupBy("bucket").applyInArrow(unpack, schema)


def _rebatch_entries(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        count += len(chunk)
        if count >= ENTRIES_AT_ONCE:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)


def _sort_by_key(entries: np.ndarray) -> np.ndarray:
    return entries.take(np.argsort(entries["key"]))


def _pack_by_bucket(entries: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(bucket_ids)
    bucket_ids = bucket_ids[order]
    starts = np.flatnonzero(is_run_start(bucket_ids))
    # Transpose into byte planes so the unused high bytes of ids and offsets compress away.
    byte_planes = entries.take(order).view(np.uint8).reshape(len(entries), -1).T
    cells = [
        byte_planes[:, start:end].tobytes()
        for start, end in pairwise([*starts, len(entries)])
    ]
    return pa.record_batch({"bucket": bucket_ids[starts], "cell": cells})


def _to_arrow_table(entries: np.ndarray) -> pa.Table:
    columns = {
        name: entries[name].copy() for name in entries.dtype.names if name != "shared"
    }
    return pa.table(columns | {"key": columns["key"].view(np.int64)})
