"""Property-based tests of the executor-side helpers against plain Python implementations."""

from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyflow.llm import bwt
from tallyflow.llm.arrays import counts_to_offsets, merge_spans, window_hashes
from tallyflow.llm.batches import Texts, Words
from tallyflow.llm.minhash import shingle_hashes, shingle_set
from tallyflow.llm.minimizers import segment_by_minimizer
from tests.llm import brute_force

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
texts = st.lists(st.text("aAbé😀\x00 \n\x0b", max_size=60), min_size=1, max_size=6)


@deterministic_settings
@given(texts)
def test_word_hashes_match_iff_words_are_equal(batch):
    words = Words.of(Texts.of(pa.array(["skipped", *batch]).slice(1)))
    expected = [word for text in batch for word in brute_force.words(text)]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )
    spaced = words.spaced()[0].to_arrow(pa.string()).to_pylist()
    assert spaced == [
        "".join(f"{word} " for word in brute_force.words(text)) for text in batch
    ]


@deterministic_settings
@given(texts, st.integers(1, 5))
def test_hashed_shingle_counts_match_exact_counts(batch, width):
    sizes = shingle_hashes(pa.array(batch), width)[1]
    assert sizes.tolist() == [len(shingle_set(text.encode(), width)) for text in batch]


@deterministic_settings
@given(st.lists(st.text("ab", max_size=30).map(" ".join), min_size=1, max_size=5))
def test_each_window_has_one_key_shared_by_equal_windows(batch):
    words = Words.of(Texts.of(pa.array(batch)))
    segments = segment_by_minimizer(
        window_hashes(words.hashes(), 2), words.bounds, gram=2, window=5
    )
    letters = "".join(batch).replace(" ", "")
    keys = {}
    positions = []
    for start, end, anchor, key in zip(
        segments.starts, segments.ends, segments.anchors, segments.keys
    ):
        for pos in range(start, end):
            assert keys.setdefault(letters[pos : pos + 5], (key, anchor - pos)) == (
                key,
                anchor - pos,
            )
            positions.append(pos)
    assert positions == words.windows(5)[1].tolist()


@deterministic_settings
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 8), st.integers(0, 1))))
def test_merged_spans_cover_same_positions(spans):
    starts, lengths, groups = np.array(spans, np.int32).reshape(-1, 3).T
    merged = list(zip(*merge_spans(starts, starts + lengths, groups)))
    covered = [
        {start + n for start, size, g in spans if g == group for n in range(size)}
        for group in (0, 1)
    ]
    assert merged == [
        (*span, group)
        for group in (0, 1)
        for span in brute_force.positions_to_spans(covered[group])
    ]


strings = st.lists(st.integers(1, 3), min_size=1, max_size=12)


@deterministic_settings
@given(st.lists(st.lists(strings, min_size=1, max_size=3), min_size=1, max_size=4))
def test_merged_bwt_shards_match_global_suffix_sort(shards):
    terminated = [[*string, bwt.END_SENTINEL] for shard in shards for string in shard]
    sizes = np.array([sum(len(string) + 1 for string in shard) for shard in shards])
    symbols = np.concatenate(terminated).astype(np.uint64)
    index = bwt.BwtShards(bwt.transform(symbols, sizes), sizes)
    merged, lcp = index.merge(depth=14)

    suffixes = [
        (string[pos:-1], string[pos - 1])
        for string in terminated
        for pos in range(len(string))
    ]
    order = sorted(range(len(suffixes)), key=lambda pos: suffixes[pos][0])
    assert index.symbols[merged].tolist() == [suffixes[pos][1] for pos in order]
    assert lcp[1:].tolist() == [
        len(commonprefix([suffixes[a][0], suffixes[b][0]]))
        for a, b in zip(order, order[1:])
    ]
    bounds = counts_to_offsets(np.array([len(string) for string in terminated]))
    assert index.rows_by_place(bounds)[order].tolist() == merged.tolist()
