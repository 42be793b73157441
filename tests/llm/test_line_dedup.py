from os.path import commonprefix

import corpus_pipeline
from tallyflow.llm import queries
from tallyflow.llm.line_dedup import remove_repeated_line_runs
from tallyflow.llm.suffix_array import SuffixArray
from tallyflow.operators.frames import create_literal_df
from tests.llm import brute_force
from tests.llm.corpus import documents, numbered, generate_text
from tests.support import collect_sorted_rows

COLUMNS = ("doc_id", "n_removed_lines", "text")


def test_suffix_array_and_lcp_match_brute_force(spark, rng, many_slices):
    sequences = [rng.choices([-5, 0, 3], k=rng.randrange(1, 14)) for _ in range(20)] + [
        [3] * 15
    ]
    rows = [
        (doc_id, pos, symbol, len(sequence) - pos)
        for doc_id, sequence in enumerate(sequences)
        for pos, symbol in enumerate(sequence)
    ]
    schema = "doc_id bigint, place int, symbol bigint, remaining int"
    index = SuffixArray.of(create_literal_df(spark, rows, schema))

    ranked = collect_sorted_rows(index.suffixes, "rank", "doc_id", "place")
    actual = sorted(
        {(rank, tuple(sequences[doc_id][pos:])) for rank, doc_id, pos in ranked}
    )
    expected = sorted({tuple(sequences[doc_id][pos:]) for doc_id, pos, *_ in rows})
    assert [suffix for _, suffix in actual] == expected
    lcp = [length for _, length in collect_sorted_rows(index.common_prefixes())]
    assert lcp == [len(commonprefix(pair)) for pair in zip([(), *expected], expected)]


def test_removes_later_occurrences_of_line_runs(spark, rng):
    lines = ["a", "b", " b\r", "c", "", " "]
    long_text = generate_text(rng, 30_000, 10**9).replace(" ", "\n")
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(9))) for _ in range(80)]
    texts += [
        "x\nx\nx\nx\nx",
        "p\nq\nr\nbetween\np\nq\nr",
        f"a\nb\nc\n{long_text}\na\nb\nc",
    ]
    texts = numbered(rng, texts)
    deduped_df = remove_repeated_line_runs(documents(spark, texts), min_lines=3)
    assert collect_sorted_rows(deduped_df, *COLUMNS, "rank") == [
        (*row, "clash") for row in brute_force.without_repeated_line_runs(texts, 3)
    ]


def test_removes_duplicate_single_line_passages_and_documents(spark, rng, folder):
    passage = generate_text(rng, 60)
    full_text = generate_text(rng, 30)
    texts = {
        1: f"a\n{passage}\nb",
        2: f"c\n{passage}\nd",
        3: full_text,
        4: full_text,
        5: "e\nf\ne",
    }
    deduped_df = corpus_pipeline.line_dedup(spark, documents(spark, texts), folder)
    expected = [(1, texts[1]), (2, "c\nd"), (3, full_text), (5, "e\nf")]
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == expected


def test_empty_input(spark):
    assert collect_sorted_rows(remove_repeated_line_runs(documents(spark, {}))) == []


def test_matches_brute_force_on_recorded_documents(spark, small_tables, recorded_texts):
    actual = collect_sorted_rows(
        queries.repeated_line_runs(spark, small_tables), *COLUMNS
    )
    assert actual == brute_force.without_repeated_line_runs(recorded_texts, 1)
