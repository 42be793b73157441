"""Hashing and run finding on flat numpy arrays, for use inside tasks."""

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio: the usual odd multiplier for spreading bits.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the finalizer of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The hashes of ordered pairs of hashes."""
    chained = first >> 32
    chained ^= first
    chained *= GOLDEN_GAMMA
    chained += second
    return chained


def window_hashes(hashes: np.ndarray, width: int, covered: int = 1) -> np.ndarray:
    """The hash of each window of `width` places, given that of each window of `covered` places."""
    while covered < width:
        step = min(covered, width - covered)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each window of `width` hashes, the place of the first whose upper half is least."""
    tagged = hashes & 0xFFFFFFFF00000000
    tagged |= np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        tagged = np.minimum(tagged[:-step], tagged[step:])
        covered += step
    return tagged.astype(np.uint32)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each byte, the little-endian number that starts there; zeros follow the last byte."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of consecutive groups of these sizes starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """`counts[i]` consecutive numbers from each `starts[i]`, all in one array."""
    bounds = counts_to_offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first or differs in any column from the one before."""
    opens = np.zeros(len(columns[0]), bool)
    opens[:1] = True
    for column in columns:
        opens[1:] |= column[1:] != column[:-1]
    return opens


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, *groups: np.ndarray
) -> list[np.ndarray]:
    """Join the spans of one group that touch or overlap; the result is sorted by group and start.

    The result has the same columns as the arguments. Places must be below 2^31.
    """
    order = np.lexsort([starts, *reversed(groups)])
    starts, ends, *groups = (column[order] for column in (starts, ends, *groups))
    shift = np.cumsum(is_run_start(*groups)) << 32
    opens = np.ones(len(starts), bool)
    opens[1:] = (starts + shift)[1:] > np.maximum.accumulate(ends + shift)[:-1]
    firsts = np.flatnonzero(opens)
    return [
        starts[firsts],
        np.maximum.reduceat(ends, firsts),
        *(g[firsts] for g in groups),
    ]


def build_struct_lists(
    rows: np.ndarray, n_rows: int, **fields: np.ndarray
) -> pa.ListArray:
    """A list of structs for each of `n_rows` rows; `rows` says, ascending, whose each struct is."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        counts_to_offsets(np.bincount(rows, minlength=n_rows)), structs
    )


def flatten_struct_lists(lists: pa.ListArray, *fields: str) -> list[np.ndarray]:
    """The reverse of `struct_lists`: each struct's row, then its fields. Null lists are empty."""
    counts = lists.value_lengths().fill_null(0).to_numpy()
    structs = lists.flatten()
    rows = np.repeat(np.arange(len(lists)), counts)
    return [rows, *(structs.field(name).to_numpy() for name in fields)]
