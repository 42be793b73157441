"""Represent text batches as flat byte and offset arrays, avoiding a Python object per word."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyflow.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    sliding_uint64,
    mix64,
    is_run_start,
    concat_ranges,
)

# Intermediate arrays use about 50 times as much memory as the input text.
CHUNK_BYTES = 2**19
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Call `df.mapInArrow`, limiting batches to a few chunks unless the session sets a limit.

    By default a document batch can reach 64 MB, and both the executor and its Python workers
    keep several such buffers. Spark reads the limit when the job runs, so it has to stay set.
    """
    conf = df.sparkSession.conf
    if conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        conf.set(_MAX_BATCH_BYTES_KEY, 4 * CHUNK_BYTES)
    return df.mapInArrow(func, schema)


def split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks whose `text` column exceeds `chunk_bytes` by at most one row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        chunk_starts = np.flatnonzero(
            is_run_start(counts_to_offsets(sizes)[:-1] // chunk_bytes)
        )
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)


class Texts(NamedTuple):
    """Texts in one contiguous byte buffer: text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Wrap the UTF-8 bytes of a string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def lower_ascii(self) -> "Texts":
        is_upper = self.data - ord("A") < 26
        return self._replace(data=self.data | (is_upper.view(np.uint8) << 5))

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> list[memoryview]:
        view = memoryview(self.data)
        return [view[start:end] for start, end in zip(starts.tolist(), ends.tolist())]

    def without(
        self, row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> "Texts":
        """Remove sorted, disjoint byte ranges of `data`; `row_indices` gives each range's text."""
        retained_slices = self.slices(
            np.append(0, ends), np.append(starts, len(self.data))
        )
        removed_bytes = np.bincount(
            row_indices, ends - starts, len(self.bounds) - 1
        ).astype(np.int64)
        return Texts(
            np.frombuffer(b"".join(retained_slices), np.uint8),
            self.bounds - counts_to_offsets(removed_bytes),
        )

    def to_arrow(self, data_type: pa.DataType) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(data_type, len(self.bounds) - 1, buffers)


class Words(NamedTuple):
    """Word `j` is `data[starts[j]:ends[j]]`; text `i` has words `bounds[i]` to `bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts, word_mask: np.ndarray | None = None) -> "Words":
        """Split texts into maximal runs of bytes in `word_mask` (non-whitespace by default)."""
        data = texts.data
        if word_mask is None:
            word_mask = (data != 0x20) & (data - 0x09 > 0x0D - 0x09)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = word_mask[:-1] & word_mask[1:]
        continues_word[texts.bounds] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, texts.bounds))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        lengths = self.ends - self.starts
        counts = (lengths + 7) >> 3
        bounds = counts_to_offsets(counts)
        offsets = concat_ranges(0, counts) << 3
        chunks = sliding_uint64(self.data)[np.repeat(self.starts, counts) + offsets]
        chunks[bounds[1:] - 1] <<= ((-lengths & 7) << 3).view(np.uint64)
        prefix_sums = np.cumsum(
            mix64(chunks + (offsets + 1).view(np.uint64) * GOLDEN_GAMMA)
        )[bounds[1:] - 1]
        return mix64(
            np.diff(prefix_sums, prepend=np.uint64(0)) + lengths.view(np.uint64)
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each `width`-word window within a text."""
        counts = np.maximum(np.diff(self.bounds) - width + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )

    def spaced(self) -> tuple[Texts, np.ndarray]:
        """Return the texts with exactly one space after each word, and the new word offsets."""
        sizes = self.ends - self.starts + 1
        word_bounds = counts_to_offsets(sizes)
        data = self.data.take(concat_ranges(self.starts, sizes), mode="clip")
        data[word_bounds[1:] - 1] = ord(" ")
        return Texts(data, word_bounds[self.bounds]), word_bounds
