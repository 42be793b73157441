"""Detect benchmark contamination in training documents, allowing for word substitutions.

A spaced seed hashes the words at a mask's 1 positions and ignores those at its 0 positions (Ma,
Tromp and Li: PatternHunter, faster and more sensitive homology search, 2002). Training seeds are
joined with benchmark seeds, and each hit is verified using the context words stored with the seed.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    flatten,
    lit,
    make_valid_utf8,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
)

from tallyflow.functions.text import empty_if_null
from tallyflow.llm.arrays import GOLDEN_GAMMA
from tallyflow.llm.batches import Texts, Words, split_batches, map_batches
from tallyflow.llm.tables import stored, select_texts
from tallyflow.operators.frames import compute_once
from tallyflow.operators.skew import salted_join

# Sentinel word hash for positions before the start or past the end of the text.
_PADDING_HASH = 0


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds that define a benchmark overlap, and seed masks guaranteed to detect one."""

    words: int = 13
    substitutions: int = 2
    min_item_words: int = 8
    """Minimum item length in words. Items shorter than `words` must match exactly and in full."""
    masks: tuple[str, ...] = ("1111111", "1110010111", "10101110011")

    def __post_init__(self):
        if not self.min_item_words <= self.words <= 31:
            raise ValueError("an overlap has from min_item_words to 31 words")
        substitution_sets = combinations(range(self.words), self.substitutions)
        cases = [
            (self.min_item_words, ()),
            *((self.words, changed) for changed in substitution_sets),
        ]
        for length, changed in cases:
            if not self._is_seeded(length, changed):
                raise ValueError(
                    f"the masks miss {length} words with substitutions at {changed}"
                )

    @property
    def lead(self) -> int:
        """Maximum number of words by which an overlap can start before one of its seeds."""
        return self.words - min(map(len, self.masks))

    def _is_seeded(self, length: int, changed: tuple[int, ...]) -> bool:
        return any(
            all(start + offset not in changed for offset in _mask_offsets(mask))
            for mask in self.masks
            for start in range(length - len(mask) + 1)
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    filter_bits: int = 26,
) -> DataFrame:
    """Flag documents that contain text from the `benchmark` items (`item_id`, `text`).

    Matching ignores case and punctuation. Returns one row per document with `doc_id`,
    `contaminated`, `overlaps` (merged word spans, zero-based, `end` exclusive), `n_overlap_words`
    and `item_ids`. If several items share a passage, only the smallest id is reported.

    A bitmap of 2^`filter_bits` bits filters out most training seeds before the join. It has no
    false negatives and works best with on the order of a hundred bits per benchmark word. The
    benchmark can be any size.

    Null and empty texts never match, and long texts are not truncated. Duplicate items count once.
    Items with a null id are matched but omitted from `item_ids`. Null and duplicate document ids
    are handled by `deduplicate_by_doc_id`, and other columns are ignored. Empty `docs` produces no
    rows, and an empty `benchmark` produces no matches.
    """
    items = benchmark.select(
        col("item_id").alias("owner"), empty_if_null("text").alias("text")
    )
    is_whole_item = (col("start") == 0) & col("n_words").between(
        config.min_item_words, config.words - 1
    )
    benchmark_seeds = stored(
        _extract_seeds(items, config, lambda seeds: np.arange(len(seeds)))
        .groupBy(
            "seed",
            col("around").alias("expected"),
            is_whole_item.alias("is_whole_item"),
        )
        .agg(F.min("owner").alias("item_id"))
    )
    texts = select_texts(docs).withColumnRenamed("doc_id", "owner")
    doc_seeds = stored(
        _extract_seeds(
            texts, config, _build_seed_filter(benchmark_seeds, filter_bits)
        ).drop("n_words")
    )
    hits = salted_join(
        doc_seeds.withColumnRenamed("owner", "doc_id"),
        benchmark_seeds,
        ["seed"],
        "doc_id",
    )

    doc_overlaps = _aggregate_spans_by_document(_verify_hits(hits, config))
    report = texts.select(col("owner").alias("doc_id")).join(
        doc_overlaps, "doc_id", "left"
    )
    return report.select(
        "doc_id",
        col("overlaps").isNotNull().alias("contaminated"),
        coalesce("n_overlap_words", lit(0)).alias("n_overlap_words"),
        *[coalesce(name, array()).alias(name) for name in ("overlaps", "item_ids")],
    )


def _normalize_words(column: pa.Array) -> Words:
    texts = Texts.of(pc.utf8_lower(column))
    data = texts.data
    is_word_byte = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
    # Also split on the UTF-8 no-break space and the typographic spaces, dashes and quotes (U+2000+).
    for first_byte, second_byte, length in ((0xC2, 0xA0, 2), (0xE2, 0x80, 3)):
        starts = np.flatnonzero((data[:-1] == first_byte) & (data[1:] == second_byte))
        is_word_byte[starts[:, None] + np.arange(length)] = False
    return Words.of(texts, is_word_byte)


def _extract_seeds(
    texts: DataFrame,
    config: OverlapConfig,
    seed_filter: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Extract the seeds at the indices `seed_filter` returns, with context hashes in `around`."""

    def generate_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = _normalize_words(batch["text"])
            hashes = words.hashes()
            for mask_index, mask in enumerate(config.masks):
                seeds = np.full(
                    max(len(hashes) - len(mask) + 1, 0), mask_index, np.uint64
                )
                for offset in _mask_offsets(mask):
                    seeds ^= hashes[offset : offset + len(seeds)]
                    seeds *= GOLDEN_GAMMA
                positions = seed_filter(seeds)
                rows = np.searchsorted(words.bounds, positions, side="right") - 1
                fits_in_row = positions + len(mask) <= words.bounds[rows + 1]
                positions = positions[fits_in_row]
                rows = rows[fits_in_row]
                row_starts = words.bounds[rows]
                row_ends = words.bounds[rows + 1]
                context_indices = positions[:, None] + np.arange(
                    -config.lead, config.words
                )
                in_bounds = (row_starts[:, None] <= context_indices) & (
                    context_indices < row_ends[:, None]
                )
                context = np.where(
                    in_bounds,
                    hashes.take(context_indices, mode="clip").view(np.int64),
                    _PADDING_HASH,
                )
                context_offsets = (
                    np.arange(len(positions) + 1) * context_indices.shape[1]
                )
                yield pa.record_batch(
                    {
                        "owner": batch["owner"].take(rows),
                        "n_words": row_ends - row_starts,
                        "start": positions - row_starts,
                        "seed": seeds[positions].view(np.int64),
                        "around": pa.ListArray.from_arrays(
                            context_offsets, context.ravel()
                        ),
                    }
                )

    owner_type = dict(texts.dtypes)["owner"]
    schema = f"owner {owner_type}, n_words bigint, start bigint, seed bigint, around array<bigint>"
    return map_batches(
        texts.withColumn("text", make_valid_utf8("text")), generate_seeds, schema
    )


def _build_seed_filter(
    benchmark_seeds: DataFrame, filter_bits: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a bitmap filter on benchmark seed prefixes. Its size depends only on `filter_bits`."""
    slots = benchmark_seeds.select(
        shiftrightunsigned("seed", 64 - filter_bits).alias("slot")
    )
    sparse_bitmap = slots.groupBy(shiftright("slot", 6).alias("index")).agg(
        bit_or(expr("shiftleft(1L, int(slot % 64))")).alias("bits")
    )
    sparse_bitmap = sparse_bitmap.toArrow()
    bitmap = np.zeros(max(2**filter_bits // 64, 1), "<i8")
    bitmap[sparse_bitmap["index"].to_numpy()] = sparse_bitmap["bits"].to_numpy()
    broadcast_bitmap = benchmark_seeds.sparkSession.sparkContext.broadcast(
        bitmap.view(np.uint8)
    )

    def find_candidate_indices(seeds: np.ndarray) -> np.ndarray:
        slot = (seeds >> (64 - filter_bits)).view(np.int64)
        return np.flatnonzero(
            broadcast_bitmap.value[slot >> 3] >> (slot.astype(np.uint8) & 7) & 1
        )

    return find_candidate_indices


def _verify_hits(hits: DataFrame, config: OverlapConfig) -> DataFrame:
    """Verify seed hits and return the confirmed overlaps (`doc_id`, `item_id`, `start`, `end`)."""

    def build_bitmap(predicate: Callable[[Column, Column], Column]) -> Column:
        bits = [
            shiftleft(predicate(col("around")[i], col("expected")[i]).cast("bigint"), i)
            for i in range(config.lead + config.words)
        ]
        return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

    bitmaps = {
        "in_item": build_bitmap(lambda _, expected: expected != _PADDING_HASH),
        "in_text": build_bitmap(lambda word, _: word != _PADDING_HASH),
        "equal": build_bitmap(lambda word, expected: word == expected),
    }
    hits_with_bitmaps = compute_once(
        hits.withColumns(bitmaps).drop("around", "expected"), *bitmaps
    )

    def count_window_bits(offset: int, bits: Column) -> Column:
        return bit_count(bits.bitwiseAND((2**config.words - 1) << offset))

    in_item, equal = col("in_item"), col("equal")
    starts = [
        when(
            (
                count_window_bits(offset, in_item.bitwiseAND(col("in_text")))
                == config.words
            )
            & (count_window_bits(offset, equal) >= config.words - config.substitutions),
            col("start") + (offset - config.lead),
        )
        for offset in range(config.lead + 1)
    ]
    whole_item_start = when(
        col("is_whole_item") & (equal.bitwiseAND(in_item) == in_item), col("start")
    )
    first_start = array_min(array(*starts))
    last_start = array_max(array(*starts))
    return hits_with_bitmaps.select(
        "doc_id",
        "item_id",
        coalesce(first_start, whole_item_start).alias("start"),
        coalesce(
            last_start + config.words, whole_item_start + bit_count(in_item)
        ).alias("end"),
    ).dropna(subset="start")


def _aggregate_spans_by_document(spans: DataFrame) -> DataFrame:
    window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn("opens", col("start") > prev_max_end)
    merged = (
        flagged.withColumn("run", count_if("opens").over(window))
        .groupBy("doc_id", "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            collect_set("item_id").alias("items"),
        )
    )
    return merged.groupBy("doc_id").agg(
        F.sum(col("end") - col("start")).alias("n_overlap_words"),
        sort_array(collect_list(struct("start", "end"))).alias("overlaps"),
        sort_array(array_distinct(flatten(collect_list("items")))).alias("item_ids"),
    )
