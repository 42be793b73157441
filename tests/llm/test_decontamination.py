from itertools import combinations

import pytest

from tallyflow.llm import queries
from tallyflow.llm.decontamination import OverlapConfig, find_contamination
from tallyflow.llm.tables import SCHEMAS, load
from tallyflow.operators.frames import create_literal_df
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    replace_random_words,
    numbered,
    generate_text,
    spans,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows


def benchmark(spark, items):
    return with_clashing_columns(create_literal_df(spark, items, SCHEMAS["benchmark"]))


@pytest.mark.parametrize("filter_bits", [6, 26], ids=["full filter", "sparse filter"])
def test_finds_all_overlaps_with_up_to_two_substitutions(
    spark, rng, many_slices, filter_bits
):
    exact, long, short, tiny, null_id_text = (
        generate_text(rng, n) for n in (13, 50, 9, 7, 20)
    )
    items = [
        (1, exact),
        (2, long),
        (2, long),
        (3, short),
        (4, tiny),
        (5, None),
        (6, ""),
    ]
    items += [(7, f"{generate_text(rng, 5)} {exact}"), (None, null_id_text)]
    substituted = [
        " ".join(
            "other" if pos in positions else word
            for pos, word in enumerate(exact.split())
        )
        for count in (2, 3)
        for positions in combinations(range(13), count)
    ]
    quotes = [replace_random_words(rng, long, n) for n in range(25)] + [
        short,
        replace_random_words(rng, short, 1),
        tiny,
    ]
    texts = numbered(
        rng,
        [
            *substituted,
            *(
                f"{generate_text(rng, 8)} {quote} {generate_text(rng, 8)}"
                for quote in quotes
            ),
            *(exact.partition(" ")[2], short, short.rpartition(" ")[0], null_id_text),
            "“" + exact.upper().replace(" ", ",\n") + "”",
            f"{long} {generate_text(rng, 20_000)} {exact}",
        ],
    )
    docs_df = documents(spark, texts)
    rows = collect_sorted_rows(
        find_contamination(docs_df, benchmark(spark, items), filter_bits=filter_bits)
    )
    assert [row[0] for row in rows] == sorted(texts)
    for doc_id, contaminated, n_words, overlaps, item_ids in rows:
        expected = brute_force.find_benchmark_overlaps(
            texts[doc_id], [text for _, text in items]
        )
        assert spans(overlaps) == expected
        assert (contaminated, n_words) == (
            bool(expected),
            sum(end - start for start, end in expected),
        )
        assert item_ids == {short: [3], null_id_text: []}.get(texts[doc_id], item_ids)


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="miss"):
        OverlapConfig(masks=("1111111",))


def test_empty_tables(spark, rng):
    text = generate_text(rng, 20)
    assert (
        collect_sorted_rows(
            find_contamination(documents(spark, {}), benchmark(spark, [(1, text)]))
        )
        == []
    )
    unmatched_df = find_contamination(documents(spark, {1: text}), benchmark(spark, []))
    assert collect_sorted_rows(unmatched_df) == [(1, False, 0, [], [])]


def test_matches_brute_force_on_recorded_documents(spark, small_tables, recorded_texts):
    items = [
        text
        for (text,) in collect_sorted_rows(
            load(spark, small_tables, "benchmark"), "text"
        )
    ]
    report_df = queries.benchmark_contamination(spark, small_tables)
    assert collect_sorted_rows(report_df, "doc_id", "contaminated") == [
        (doc_id, bool(brute_force.find_benchmark_overlaps(text, items)))
        for doc_id, text in recorded_texts.items()
    ]
