"""Remove long repeated byte sequences using merged suffix arrays.

Texts are split into overlapping *segments*, one per run of windows with the same minimizer, so all
occurrences of a window fall in segments with the same key. Text with a unique minimizer is not
indexed, and identical segments are indexed once with their count. `segment_index` then builds
Burrows-Wheeler transforms per shard and merges those that cover the same keys.

A passage that appears in many documents with different surrounding text creates a hot key with many
distinct segments. These are split again with longer minimizers until every key fits in one task.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, make_valid_utf8, octet_length, struct

from tallyflow.llm import segment_index
from tallyflow.llm.arrays import (
    sliding_uint64,
    flatten_struct_lists,
    merge_spans,
    mix64,
    build_struct_lists,
    window_hashes,
)
from tallyflow.llm.batches import CHUNK_BYTES, Texts, split_batches, map_batches
from tallyflow.llm.minimizers import (
    MinimizerSegments,
    find_candidate_windows,
    segment_by_minimizer,
    with_spans,
)
from tallyflow.llm.segment_index import BUCKET_BYTES, SYMBOL_BYTES
from tallyflow.llm.tables import count_text_bytes, stored, select_texts
from tallyflow.operators.skew import salted_join
from tallyflow.session import get_shuffle_partitions

_RESULT_SCHEMA = """
    doc_id bigint, n_bytes bigint, kept binary, removed array<struct<start int, end int>>"""


def remove_repeated_bytes(
    docs: DataFrame, window: int = 400, max_key_bytes: int = 2 * BUCKET_BYTES
) -> DataFrame:
    """Remove each run of `window` bytes that occurs more than once in the corpus.

    Texts are treated as UTF-8. All occurrences are removed, including the first; they may overlap
    or be in the same document, but never span two documents. Returns one row per document:
    `doc_id`, `n_bytes`, `removed` (maximal spans, zero-based and end-exclusive) and `kept` (the
    remaining bytes, as binary because a span may end mid-character). `max_key_bytes` limits the
    text size per key in a single merge and does not affect the result.

    Null texts are treated as empty; long texts are not truncated. Null and duplicate IDs are
    handled by `deduplicate_by_doc_id`. Other columns are ignored, and empty input returns no rows.
    """
    if window % SYMBOL_BYTES or window < 3 * SYMBOL_BYTES:
        raise ValueError(
            f"the window must be at least three whole symbols of {SYMBOL_BYTES} bytes"
        )
    gram_sizes = sorted(
        {window // 3, window - window // 8, window - window // 64, window}
    )
    texts = select_texts(docs).withColumn(
        "text", make_valid_utf8("text").cast("binary")
    )
    candidates = _find_candidate_spans(texts, gram_sizes[0], window)
    repeats = stored(
        _find_repeated_spans(candidates, gram_sizes, window, max_key_bytes)
    )
    texts_with_spans = with_spans(
        texts, repeats.withColumnRenamed("owner", "doc_id"), "left"
    )
    return map_batches(texts_with_spans, partial(_remove_spans, window), _RESULT_SCHEMA)


def _compute_stretches(texts: Texts, gram: int, window: int) -> MinimizerSegments:
    hashes = window_hashes(mix64(sliding_uint64(texts.data).copy()), gram, covered=8)
    return segment_by_minimizer(hashes, texts.bounds, gram, window)


def _find_candidate_spans(texts: DataFrame, gram: int, window: int) -> DataFrame:
    """Return texts with the `spans` of potentially repeated windows; `owner` is the document ID."""
    candidates = find_candidate_windows(
        texts,
        lambda batch: (_compute_stretches(batch, gram, window), batch.bounds),
        expected=count_text_bytes(texts) * 2 / (window - gram + 2),
    )
    return candidates.withColumnRenamed("doc_id", "owner").withColumn("copies", lit(1))


def _find_repeated_spans(
    candidates: DataFrame, gram_sizes: Sequence[int], window: int, max_key_bytes: int
) -> DataFrame:
    """Return the ranges of start positions of repeated windows, as (`owner`, `start`, `end`)."""
    schema = f"""
        owner {dict(candidates.dtypes)["owner"]}, offset int, key bigint, anchor bigint,
        length bigint, segment_id binary, copies bigint, text binary"""
    segments = stored(
        map_batches(
            candidates, partial(_split_into_segments, gram_sizes[0], window), schema
        )
    )
    partial_counts = segments.filter(col("copies") > 0)
    distinct_segments = partial_counts.groupBy(
        "key", "segment_id", "anchor", "text"
    ).agg(F.sum("copies").alias("copies"))
    lengths = partial_counts.select("key", "segment_id", "length").distinct()
    key_sizes = stored(lengths.groupBy("key").agg(F.sum("length").alias("n_bytes")))
    total_bytes, largest_key_bytes = (
        n or 0 for n in key_sizes.agg(F.sum("n_bytes"), F.max("n_bytes")).first()
    )
    n_buckets = max(
        math.ceil(total_bytes / BUCKET_BYTES),
        get_shuffle_partitions(candidates.sparkSession),
    )

    if largest_key_bytes <= max_key_bytes or len(gram_sizes) == 1:
        repeats = segment_index.find_repeated_windows(
            distinct_segments, window, n_buckets
        )
    else:
        with_sizes = stored(
            salted_join(
                distinct_segments,
                key_sizes,
                ["key"],
                "segment_id",
                sized_by=partial_counts,
            )
        )
        within_limit = col("n_bytes") <= max_key_bytes
        n_windows = octet_length("text") - (window - 1)
        full_span = array(struct(lit(0).alias("start"), n_windows.alias("end")))
        hot_key_segments = with_sizes.filter(~within_limit).select(
            col("segment_id").alias("owner"), "text", full_span.alias("spans"), "copies"
        )
        repeats = segment_index.find_repeated_windows(
            with_sizes.filter(within_limit), window, n_buckets
        ).union(
            _find_repeated_spans(
                hot_key_segments, gram_sizes[1:], window, max_key_bytes
            )
        )

    positions = segments.select(
        "owner", "offset", "segment_id", F.hash("owner", "offset").alias("at")
    )
    return salted_join(positions, repeats, ["segment_id"], spread_by="at").select(
        "owner", *[(col("offset") + col(name)).alias(name) for name in ("start", "end")]
    )


def _copy_slices(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """Copy slices to bytes. `pa.array` never releases views, so workers would leak every batch."""
    return [bytes(view) for view in texts.slices(starts, ends)]


def _extract_passages(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the passages covered by the windows in each text's `spans`, with their `offset`."""
    for batch in split_batches(batches):
        full_texts = Texts.of(batch["text"])
        rows, starts, ends = flatten_struct_lists(batch["spans"], "start", "end")
        starts, ends, rows = merge_spans(starts, ends, rows)
        base = full_texts.bounds[rows]
        slices = _copy_slices(full_texts, base + starts, base + ends + window - 1)
        passthrough = {name: batch[name].take(rows) for name in ("owner", "copies")}
        yield pa.record_batch(
            passthrough | {"offset": starts, "text": pa.array(slices, pa.binary())}
        )


def _split_into_segments(
    gram: int, window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per segment. Only its first occurrence in a batch has the text and total count."""
    # Run inline: a separate Spark step would double the number of Python workers per executor.
    passages = _extract_passages(window, batches)
    # Scale down the batch size: fewer windows per segment means more overlap and larger output.
    for batch in split_batches(passages, CHUNK_BYTES * (window - gram + 1) // window):
        texts = Texts.of(batch["text"])
        segments = _compute_stretches(texts, gram, window)
        lengths = segments.ends - segments.starts + window - 1
        slices = _copy_slices(texts, segments.starts, segments.starts + lengths)
        segment_ids = [xxhash.xxh3_128_digest(text) for text in slices]
        totals = Counter()
        for segment_id, count in zip(
            segment_ids, batch["copies"].to_numpy()[segments.rows].tolist()
        ):
            totals[segment_id] += count
        copies = [totals.pop(segment_id, 0) for segment_id in segment_ids]
        shifts = batch["offset"].to_numpy() - texts.bounds[:-1]
        yield pa.record_batch(
            {
                "owner": batch["owner"].take(segments.rows),
                "offset": (segments.starts + shifts[segments.rows]).astype(np.int32),
                "key": segments.keys.view(np.int64),
                "anchor": segments.anchors - segments.starts,
                "length": lengths,
                "segment_id": pa.array(segment_ids, pa.binary()),
                "copies": pa.array(copies, pa.int64()),
                "text": pa.array(
                    [text if n else None for text, n in zip(slices, copies)],
                    pa.binary(),
                ),
            }
        )


def _remove_spans(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts = Texts.of(batch["text"])
        rows, starts, ends = flatten_struct_lists(batch["spans"], "start", "end")
        starts, ends, rows = merge_spans(starts, ends + (window - 1), rows)
        deduplicated = texts.without(
            rows, texts.bounds[rows] + starts, texts.bounds[rows] + ends
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(texts.bounds),
                "kept": deduplicated.to_arrow(pa.binary()),
                "removed": build_struct_lists(rows, len(batch), start=starts, end=ends),
            }
        )
