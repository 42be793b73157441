"""Word shingling and MinHash sketches for tensored LSH banding.

Standard banding computes independent minhashes for every hash table. Tensoring computes two small
collections of half keys and uses each (left, right) pair as the key of one table, so m * m tables
need only as many minhashes as m standard tables (Christiani: Fast locality-sensitive hashing
frameworks for approximate near neighbor search, 2019).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tallyflow.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    combine_hashes,
    mix64,
    is_run_start,
    concat_ranges,
    window_hashes,
)
from tallyflow.llm.batches import Texts, Words, split_batches, map_batches

PARITY_WORDS = 16


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters. The defaults miss 1 in 19,000 pairs at similarity 0.8, 1 in 10^9 at 0.9."""

    halves: int = 20
    """Number of half keys in each of the left and right collections."""
    minhashes_per_half: int = 4
    seed: int = 0

    def collision_chance(self, similarity: float) -> float:
        """Return the probability that two sets of this similarity collide in at least one table."""
        return (1 - (1 - similarity**self.minhashes_per_half) ** self.halves) ** 2

    def half_keys(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the left and then right half keys of each non-empty set, given its start offset."""
        n_minhashes = 2 * self.halves * self.minhashes_per_half
        hash_seeds = (
            np.arange(1, n_minhashes + 1, dtype=np.uint64) * GOLDEN_GAMMA
            + self.seed % 2**64
        )
        permuted = np.empty_like(shingles)
        minhashes = np.array(
            [
                np.minimum.reduceat(
                    np.multiply(shingles, multiplier, out=permuted), starts
                )
                for multiplier in mix64(hash_seeds) | 1
            ]
        )
        keys = np.zeros((2 * self.halves, len(starts)), np.uint64)
        for chunk in np.split(minhashes, self.minhashes_per_half):
            keys = combine_hashes(keys, chunk)
        return keys.T


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct `width`-word shingles. Shorter text gives one, or none without words."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def shingle_hashes(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of each text's `shingle_set`, concatenated, and the set sizes."""
    words = Words.of(Texts.of(column).lower_ascii())
    hashes = words.hashes()
    n_words = np.diff(words.bounds)
    counts = np.maximum(n_words - width + 1, n_words > 0)
    hashes_by_start = np.zeros_like(hashes)
    full_width_hashes = window_hashes(hashes, width)
    hashes_by_start[: len(full_width_hashes)] = full_width_hashes
    for length in np.unique(n_words[(0 < n_words) & (n_words < width)]):
        text_starts = words.bounds[:-1][n_words == length]
        hashes_by_start[text_starts] = window_hashes(hashes, length)[text_starts]

    shingles = mix64(hashes_by_start[concat_ranges(words.bounds[:-1], counts)])
    for start, end in pairwise(counts_to_offsets(counts).tolist()):
        shingles[start:end].sort()
    rows = np.repeat(np.arange(len(counts)), counts)
    distinct_mask = is_run_start(rows, shingles)
    return shingles[distinct_mask], np.bincount(
        rows[distinct_mask], minlength=len(counts)
    )


def compute_sketches(texts: DataFrame, width: int, banding: LshBanding) -> DataFrame:
    """Compute each document's `n_shingles`, 128-bit shingle set `fingerprint` and LSH `halves`.

    Each shingle also flips one bit of the `parity` bitmap, so the Hamming distance between two
    bitmaps is a lower bound on the size of the sets' symmetric difference (Sandes, Teodoro and
    Melo: Bitmap filter, 2017).
    """

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, sizes = shingle_hashes(batch["text"], width)
            offsets = counts_to_offsets(sizes)
            keys = banding.half_keys(shingles, offsets[:-1][sizes > 0])
            key_offsets = counts_to_offsets((sizes > 0) * keys.shape[1])
            shingle_sets = np.split(shingles, offsets[1:-1])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "fingerprint": [
                        xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets
                    ],
                    "halves": pa.ListArray.from_arrays(
                        key_offsets, keys.ravel().view(np.int64)
                    ),
                    "parity": _compute_parity_bitmaps(shingles, sizes),
                }
            )

    schema = """
        doc_id bigint, n_shingles bigint, fingerprint binary, halves array<bigint>,
        parity array<bigint>"""
    return map_batches(texts, sketch_batches, schema)


def _compute_parity_bitmaps(shingles: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(sizes) + 1) * PARITY_WORDS
    bitmap_words = np.zeros(offsets[-1], np.uint64)
    word_indices = np.repeat(offsets[:-1], sizes) + (
        (shingles >> 6) & (PARITY_WORDS - 1)
    ).view(np.int64)
    np.bitwise_xor.at(bitmap_words, word_indices, 1 << (shingles & 63))
    return pa.ListArray.from_arrays(offsets, bitmap_words.view(np.int64))
