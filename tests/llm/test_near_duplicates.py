import numpy as np
import pyarrow as pa
import pytest

from tallyflow.llm import near_duplicates, queries
from tallyflow.llm.arrays import counts_to_offsets
from tallyflow.llm.minhash import LshBanding, shingle_hashes
from tallyflow.llm.near_duplicates import group_near_duplicates
from tests.llm import brute_force
from tests.llm.corpus import documents, replace_random_words, numbered, generate_text
from tests.support import collect_sorted_rows


def test_groups_match_all_pairs_comparison(spark, rng):
    base, long, chain_source, short = (
        generate_text(rng, n) for n in (100, 60_000, 200, 11)
    )
    borderline = [
        replace_random_words(rng, base, rng.randrange(3, 8)) for _ in range(40)
    ]
    chain = [
        " ".join(chain_source.split()[start : start + 100])
        for start in range(0, 100, 9)
    ]
    # Sharing eight of ten bigrams just meets the similarity threshold; seven of ten does not.
    boundary_cases = [short, " ".join(short.split()[:9]), " ".join(short.split()[3:])]
    reformatted = base.replace("w", "W").replace(" ", "\t\n")
    duplicates = [base, base, reformatted, long, replace_random_words(rng, long, 900)]
    texts = numbered(rng, duplicates + borderline + chain + boundary_cases)
    groups_df = group_near_duplicates(documents(spark, texts), shingle_words=2)
    assert collect_sorted_rows(groups_df) == brute_force.find_near_duplicates(texts, 2)


def test_large_groups_need_few_comparisons(spark, rng, many_slices, monkeypatch):
    base = generate_text(rng, 150)
    passage = generate_text(rng, 85)
    variants = [replace_random_words(rng, base, 1 if n % 10 else 6) for n in range(150)]
    overlapping = [f"{passage} {generate_text(rng, 15)}" for _ in range(150)]
    texts = numbered(
        rng,
        [base] * 150
        + variants
        + overlapping
        + [replace_random_words(rng, overlapping[0], 1)],
    )

    comparison_counts = []
    original_confirmed = near_duplicates._confirmed

    def count_comparisons(*args):
        comparison_counts.append(args[-1].count())
        return original_confirmed(*args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_comparisons)
    groups_df = group_near_duplicates(documents(spark, texts))
    assert collect_sorted_rows(groups_df) == brute_force.find_near_duplicates(texts, 5)
    assert sum(comparison_counts) < len(texts)


@pytest.mark.parametrize(("common", "own"), [(40, 30), (80, 10)])
def test_lsh_collision_rate_matches_predicted_probability(rng, common, own):
    shared_texts = [generate_text(rng, common, 10**9) for _ in range(2_000)]
    pairs = [
        f"{words} {generate_text(rng, own, 10**9)}"
        for words in shared_texts
        for _ in range(2)
    ]
    hashes, sizes = shingle_hashes(pa.array(pairs), 1)
    keys = LshBanding().half_keys(hashes, counts_to_offsets(sizes)[:-1])
    left_matches, right_matches = np.hsplit(keys[::2] == keys[1::2], 2)
    rate = np.mean(left_matches.any(axis=1) & right_matches.any(axis=1))
    probability = LshBanding().collision_chance(common / 100)
    assert abs(rate - probability) <= 4 * np.sqrt(
        probability * (1 - probability) / len(shared_texts)
    )


def test_empty_input(spark):
    assert collect_sorted_rows(group_near_duplicates(documents(spark, {}))) == []


def test_matches_brute_force_on_recorded_documents(spark, small_tables, recorded_texts):
    groups_df = queries.near_duplicate_groups(spark, small_tables)
    assert collect_sorted_rows(groups_df) == brute_force.find_near_duplicates(
        recorded_texts, 2
    )
