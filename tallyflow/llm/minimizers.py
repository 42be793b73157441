"""Minimizer-based prefilter that discards most unique windows of a corpus before indexing.

A window's minimizer is the shorter n-gram inside it with the smallest hash (Roberts et al.:
Reducing storage requirements for biological sequence comparison, 2004). Equal windows have equal
minimizers and adjacent windows usually share one, so a few keys cover all windows: if a key occurs
only once, every window in its segment is unique. The filter has no false negatives.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from tallyflow.llm.arrays import sliding_argmin, is_run_start
from tallyflow.llm.batches import Texts, split_batches
from tallyflow.llm.packed import make_entry_dtype, make_entries, find_shared_entries

_SEGMENT_DTYPE = make_entry_dtype(doc_id=np.int64, start=np.int32, end=np.int32)


class MinimizerSegments(NamedTuple):
    """Runs of consecutive windows that share a minimizer. Offsets are relative to the batch."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    """The offset of the minimizer."""
    keys: np.ndarray
    """The hash of the minimizer."""


def segment_by_minimizer(
    gram_hashes: np.ndarray, bounds: np.ndarray, gram: int, window: int
) -> MinimizerSegments:
    """Group the windows of each text, delimited by `bounds`, into minimizer segments."""
    anchors = sliding_argmin(gram_hashes, window - gram + 1)
    window_ends = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    split_points = np.sort(
        np.concatenate([np.flatnonzero(is_run_start(anchors)), bounds, window_ends])
    )
    starts, ends = split_points[:-1], split_points[1:]
    rows = np.searchsorted(bounds[:-1], starts, side="right") - 1
    is_valid = (starts < ends) & (starts < window_ends[rows])
    anchors = anchors[starts[is_valid]].astype(np.int64)
    return MinimizerSegments(
        rows[is_valid], starts[is_valid], ends[is_valid], anchors, gram_hashes[anchors]
    )


def find_candidate_windows(
    texts: DataFrame,
    segment_fn: Callable[[Texts], tuple[MinimizerSegments, np.ndarray]],
    expected: float,
) -> DataFrame:
    """Return documents that may contain a repeated window, with the candidate offsets in `spans`.

    `segment_fn` returns a batch's segments and text bounds. `expected` is the estimated total
    number of segments.
    """

    def generate_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in split_batches(batches):
            segments, bounds = segment_fn(Texts.of(batch["text"]))
            yield make_entries(
                _SEGMENT_DTYPE,
                key=segments.keys,
                doc_id=batch["doc_id"].to_numpy()[segments.rows],
                start=segments.starts - bounds[segments.rows],
                end=segments.ends - bounds[segments.rows],
            )

    shared_segments = find_shared_entries(
        texts, generate_entries, _SEGMENT_DTYPE, expected
    )
    return with_spans(texts, shared_segments.drop("key"))


def with_spans(texts: DataFrame, spans: DataFrame, how: str = "inner") -> DataFrame:
    """Attach each document's `spans` as an array column, bounded in size by the document length."""
    span = struct(*[name for name in spans.columns if name != "doc_id"])
    spans_by_doc = (
        spans.repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list(span).alias("spans"))
    )
    return texts.join(spans_by_doc, "doc_id", how)
