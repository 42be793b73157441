"""Deduplicate word sequences across documents using a compacted de Bruijn graph.

Each window of k words is an edge from its first k - 1 words to its last k - 1. Edges shared by
multiple documents are compacted into *unitigs*: non-branching paths, where any text containing the
first edge contains the whole path. A single lookup of that edge therefore finds an entire repeated
span, which is verified against the unitig's source (its first occurrence in the corpus).
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lead, lit, when

from tallyflow.llm.arrays import (
    flatten_struct_lists,
    merge_spans,
    is_run_start,
    build_struct_lists,
    window_hashes,
)
from tallyflow.llm.batches import Texts, Words, split_batches, map_batches
from tallyflow.llm.minimizers import (
    MinimizerSegments,
    find_candidate_windows,
    segment_by_minimizer,
    with_spans,
)
from tallyflow.llm.packed import make_entry_dtype, make_entries, find_shared_entries
from tallyflow.llm.tables import count_text_bytes, stored, select_texts
from tallyflow.operators.skew import salted_join

_BYTES_PER_WORD = 5
# `follower` is an odd-valued hash of the next word if all occurrences agree, otherwise `_BRANCH`.
_EDGE = make_entry_dtype(
    doc_id=np.int64, start=np.int32, follower=np.int32, copies=np.int64
)
_BRANCH = 0

_UNITIG_SCHEMA = """
    key bigint, copies bigint, source_doc_id bigint, source_start int, length int, digest bigint"""
_RESULT_SCHEMA = """
    doc_id bigint, n_words bigint, n_removed bigint, text string,
    repeats array<struct<start int, end int, source_doc_id bigint, source_start int>>"""


def remove_repeated_substrings(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove each run of `window` words that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared without normalization. All windows are matched
    against the original input, and repeats within a single document are kept. Returns one row per
    document: `doc_id`, `n_words`, `n_removed`, `text` (the remaining words joined by spaces) and
    `repeats` (the removed word spans, zero-based and end-exclusive, with their first occurrences).

    Null and empty texts have no words; long texts are not truncated. Null and duplicate IDs are
    handled by `deduplicate_by_doc_id`. Other columns are ignored, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = select_texts(docs)
    passages = stored(_find_candidate_passages(texts, window))
    edges = stored(_find_shared_edges(passages, window))
    source_texts = with_spans(texts, _build_unitigs(edges, window))
    unitigs = stored(map_batches(source_texts, _add_source_digests, _UNITIG_SCHEMA))
    duplicates = stored(_later_copies(passages, unitigs, window))
    return with_spans(texts, duplicates, "left").mapInArrow(
        _remove_verified_spans, _RESULT_SCHEMA
    )


def _find_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return the passages that may contain a shared edge, as (`doc_id`, `offset`, `text`)."""
    gram = min(window, max(5, window // 3))

    def segment_texts(batch: Texts) -> tuple[MinimizerSegments, np.ndarray]:
        words = Words.of(batch)
        gram_hashes = window_hashes(words.hashes(), gram)
        return (
            segment_by_minimizer(gram_hashes, words.bounds, gram, window),
            words.bounds,
        )

    def extract_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            full_texts = Texts.of(batch["text"])
            words = Words.of(full_texts)
            rows, starts, ends = flatten_struct_lists(batch["spans"], "start", "end")
            starts, ends, rows = merge_spans(starts, ends, rows)
            first = words.bounds[rows] + starts
            last = words.bounds[rows] + ends + window - 2
            slices = pa.array(
                full_texts.slices(words.starts[first], words.ends[last]), pa.binary()
            )
            doc_ids = batch["doc_id"].take(rows)
            yield pa.record_batch({"doc_id": doc_ids, "offset": starts, "text": slices})

    expected_segments = (
        count_text_bytes(texts) / _BYTES_PER_WORD * 2 / (window - gram + 2)
    )
    candidates = find_candidate_windows(texts, segment_texts, expected_segments)
    return map_batches(
        candidates, extract_passages, "doc_id bigint, offset int, text binary"
    )


def _extract_edges(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Yield arrays with one edge entry per window in the passages."""
    for batch in split_batches(batches):
        words = Words.of(Texts.of(batch["text"]))
        hashes = words.hashes()
        rows, positions = words.windows(window)
        next_hashes = hashes.take(positions + window, mode="clip").astype(np.int32) | 1
        yield make_entries(
            _EDGE,
            key=window_hashes(hashes, window)[positions],
            doc_id=batch["doc_id"].to_numpy()[rows],
            start=positions + (batch["offset"].to_numpy() - words.bounds[:-1])[rows],
            follower=np.where(
                positions + window < words.bounds[rows + 1], next_hashes, _BRANCH
            ),
            copies=1,
        )


def _merge_duplicate_edges(entries: np.ndarray) -> np.ndarray:
    is_group_start = is_run_start(entries["key"])
    group_starts = np.flatnonzero(is_group_start)
    group_ids = np.cumsum(is_group_start) - 1
    source_ids = np.minimum.reduceat(entries["doc_id"], group_starts)
    is_other_doc = entries["doc_id"] != source_ids[group_ids]
    starts = np.where(is_other_doc, np.iinfo(np.int32).max, entries["start"])
    next_hashes = entries["follower"][group_starts]
    is_branch = np.logical_or.reduceat(
        entries["follower"] != next_hashes[group_ids], group_starts
    )
    return make_entries(
        _EDGE,
        key=entries["key"][group_starts],
        shared=np.logical_or.reduceat(entries["shared"] | is_other_doc, group_starts),
        doc_id=source_ids,
        start=np.minimum.reduceat(starts, group_starts),
        follower=np.where(is_branch, _BRANCH, next_hashes),
        copies=np.add.reduceat(entries["copies"], group_starts),
    )


def _find_shared_edges(passages: DataFrame, window: int) -> DataFrame:
    """Return the distinct edges found in at least two documents, with their source positions."""
    expected_edges = count_text_bytes(passages) / _BYTES_PER_WORD
    return find_shared_entries(
        passages,
        partial(_extract_edges, window),
        _EDGE,
        expected_edges,
        _merge_duplicate_edges,
    )


def _build_unitigs(edges: DataFrame, window: int) -> DataFrame:
    """Return the first edge of each unitig, with the unitig's `length` in words.

    A path continues through a node if the incoming edge has a single successor that occurs nowhere
    else. Two such edges are adjacent in their source document, so nodes are keyed by source
    position. A single join then finds all junctions, regardless of the path length between them.
    """
    incoming_edges = edges.select(
        "doc_id",
        (col("start") + 1).alias("start"),
        when(col("follower") != _BRANCH, col("copies")).alias("passed_on"),
    )
    nodes = edges.drop("follower").join(incoming_edges, ["doc_id", "start"], "full")
    junctions = nodes.filter(coalesce(col("passed_on") != col("copies"), lit(True)))
    next_junction = lead("start").over(Window.partitionBy("doc_id").orderBy("start"))
    length = (next_junction - col("start") + (window - 1)).alias("length")
    return junctions.select("doc_id", "start", "key", "copies", length).dropna(
        subset="key"
    )


def _compute_digests(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    digests = map(xxhash.xxh3_64_intdigest, texts.slices(starts, ends))
    return np.fromiter(digests, np.uint64, len(starts)).view(np.int64)


def _add_source_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add a digest of the source words to each unitig."""
    for batch in split_batches(batches):
        words = Words.of(Texts.of(batch["text"]))
        normalized, word_bounds = words.spaced()
        fields = ("start", "length", "key", "copies")
        rows, starts, lengths, keys, copies = flatten_struct_lists(
            batch["spans"], *fields
        )
        first = words.bounds[rows] + starts
        yield pa.record_batch(
            {
                "key": keys,
                "copies": copies,
                "source_doc_id": batch["doc_id"].take(rows),
                "source_start": starts,
                "length": lengths,
                "digest": _compute_digests(
                    normalized, word_bounds[first], word_bounds[first + lengths]
                ),
            }
        )


def _later_copies(passages: DataFrame, unitigs: DataFrame, window: int) -> DataFrame:
    """Find occurrences of each unitig's first edge in documents later than its source."""

    def extract_edge_positions(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for edges in _extract_edges(window, batches):
            keys = edges["key"].astype(np.int64)
            yield pa.record_batch(
                {"key": keys, "doc_id": edges["doc_id"], "start": edges["start"]}
            )

    positions = map_batches(
        passages, extract_edge_positions, "key bigint, doc_id bigint, start int"
    )
    matches = salted_join(
        positions, unitigs, ["key"], "doc_id", sized_by=unitigs, weight="copies"
    )
    return matches.filter(col("doc_id") > col("source_doc_id")).drop("key", "copies")


def _remove_verified_spans(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words.of(Texts.of(batch["text"]))
        normalized, word_bounds = words.spaced()
        n_words = np.diff(words.bounds)
        fields = ("start", "length", "digest", "source_doc_id", "source_start")
        rows, starts, lengths, digests, source_ids, source_starts = (
            flatten_struct_lists(batch["spans"], *fields)
        )
        ends = np.minimum(starts + lengths, n_words[rows]).astype(np.int32)
        base = words.bounds[rows]
        is_match = (
            _compute_digests(
                normalized, word_bounds[base + starts], word_bounds[base + ends]
            )
            == digests
        )

        # Merge unitigs that are consecutive in both this document and the source into one repeat.
        verified = (
            column[is_match]
            for column in (starts, ends, rows, source_ids, source_starts - starts)
        )
        starts, ends, rows, source_ids, shifts = merge_spans(*verified)
        spans = dict(
            start=starts,
            end=ends,
            source_doc_id=source_ids,
            source_start=starts + shifts,
        )
        repeats = build_struct_lists(rows, len(batch), **spans)

        starts, ends, rows = merge_spans(starts, ends, rows)
        base = words.bounds[rows]
        deduplicated = normalized.without(
            rows, word_bounds[base + starts], word_bounds[base + ends]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": n_words,
                "n_removed": np.bincount(rows, ends - starts, len(batch)).astype(
                    np.int64
                ),
                "text": pc.ascii_rtrim(deduplicated.to_arrow(pa.string()), " "),
                "repeats": repeats,
            }
        )
