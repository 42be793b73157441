"""Build multi-string Burrows-Wheeler transforms (BWTs) and merge them by interleave refinement.

Symbols are unsigned integers. Every string ends with `END_SENTINEL`, which sorts before all other
symbols and never matches any symbol, including itself. A shard's BWT lists the symbol preceding
each suffix, in suffix order. The merge follows Holt and McMillan (Merging of multi-string BWTs with
applications, 2014) and also computes longest common prefix (LCP) lengths, as shown by Egidi and
Manzini (Lightweight BWT and LCP merging via the Gap algorithm, 2017).
"""

import numpy as np

from tallyflow.llm.arrays import is_run_start

END_SENTINEL = 0


def transform(symbols: np.ndarray, shard_sizes: np.ndarray) -> np.ndarray:
    """Compute the BWT of each shard of sentinel-terminated strings, concatenated in shard order."""
    size = len(symbols)
    shard_ids = np.repeat(np.arange(len(shard_sizes)), shard_sizes)
    symbol_ranks = np.where(
        symbols == END_SENTINEL, np.arange(size), size + dense_ranks(symbols)
    )
    ranks = dense_ranks(shard_ids << 32 | symbol_ranks)
    depth = 1
    while ranks.max() < size - 1:
        ranks = dense_ranks(ranks << 32 | np.roll(ranks, -depth))
        depth *= 2
    transformed = np.empty_like(symbols)
    transformed[ranks] = np.roll(symbols, 1)
    return transformed


def dense_ranks(values: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each value."""
    return np.unique(values, return_inverse=True)[1]


class BwtShards:
    """Concatenated per-shard BWTs. A *row* is one suffix of one shard."""

    def __init__(self, symbols: np.ndarray, shard_sizes: np.ndarray):
        self.symbols = symbols
        self._letters = dense_ranks(symbols)
        shard_ids = np.repeat(np.arange(len(shard_sizes)), shard_sizes)
        rows_by_symbol = _stable_sort_by_key(np.arange(len(symbols)), self._letters)
        # `_shorter` (psi) maps a suffix to the row with its first symbol removed.
        # `_longer` (the LF mapping) maps it to the row with its preceding symbol prepended.
        self._shorter = _stable_sort_by_key(rows_by_symbol, shard_ids[rows_by_symbol])
        self._longer = np.empty_like(self._shorter)
        self._longer[self._shorter] = np.arange(len(symbols))

    def merge(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all rows sorted by their first `depth` symbols, and the LCPs of adjacent rows.

        The order within each shard is preserved; only the interleave is refined. Given an
        interleave sorted by h symbols, scanning the BWTs in that order and bucketing rows by BWT
        symbol sorts it by h + 1. Adjacent rows first split by that pass have an LCP of h.
        Rows in singleton blocks are in their final position and are skipped in later passes.
        """
        first_symbols = self._letters[self._shorter]
        interleave = _stable_sort_by_key(np.arange(len(first_symbols)), first_symbols)
        sorted_symbols = first_symbols[interleave]
        is_block_start = np.append(
            is_run_start(sorted_symbols) | (sorted_symbols == END_SENTINEL), True
        )
        lcp = np.where(is_block_start[:-1], 0, depth)
        active = np.arange(len(interleave))
        for prefix_length in range(1, depth):
            active = active[~(is_block_start[active] & is_block_start[active + 1])]
            should_scan = np.zeros(len(interleave), bool)
            should_scan[self._shorter[interleave[active]]] = True
            positions = np.flatnonzero(should_scan[interleave])
            positions = _stable_sort_by_key(
                positions, self._letters[interleave[positions]]
            )
            block_ids = np.cumsum(is_block_start, dtype=np.int32)[positions]
            interleave[active] = self._longer[interleave[positions]]
            new_boundaries = active[is_run_start(block_ids) & ~is_block_start[active]]
            if not len(new_boundaries):
                break
            is_block_start[new_boundaries] = True
            lcp[new_boundaries] = prefix_length
        return interleave, lcp

    def rows_by_place(self, string_bounds: np.ndarray) -> np.ndarray:
        """Build the inverse suffix array (text position to row) by following the LF mapping."""
        inverse_suffix_array = np.empty(len(self.symbols), np.int64)
        rows = np.flatnonzero(self.symbols[self._shorter] == END_SENTINEL)
        positions = string_bounds[1:] - 1
        while len(rows):
            inverse_suffix_array[positions] = rows
            has_previous = self.symbols[rows] != END_SENTINEL
            rows = self._longer[rows[has_previous]]
            positions = positions[has_previous] - 1
        return inverse_suffix_array


def _stable_sort_by_key(items: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return items[np.sort(keys << 32 | np.arange(len(keys))) & 0xFFFFFFFF]
