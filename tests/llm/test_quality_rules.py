import re

from tallyflow.llm import queries
from tallyflow.llm.quality_rules import (
    STATISTIC_FIELDS,
    QualityThresholds,
    apply_quality_rules,
)
from tests.llm import brute_force
from tests.llm.corpus import documents, numbered, generate_text
from tests.support import get_query_plan, collect_sorted_rows

BASE_COLUMNS = ("doc_id", *STATISTIC_FIELDS, "base_failed")


def expected_statistics(texts):
    return [
        (doc_id, *brute_force.compute_text_statistics(texts[doc_id]))
        for doc_id in sorted(texts)
    ]


def test_computes_statistics_for_edge_case_texts(spark, rng):
    five_gram = generate_text(rng, 5)
    # Ten repeated words out of 50 are within the threshold; ten out of 49 exceed it.
    boundary_cases = [
        f"{five_gram} {generate_text(rng, n)} {five_gram}" for n in (39, 40)
    ]
    texts = [generate_text(rng, n, vocabulary=3) for n in range(40)] + [
        generate_text(rng, 50_000, vocabulary=12)
    ]
    texts += [
        *boundary_cases,
        "a\na\n\n\n \n \na \na",
        "#*$%&|<> @!",
        generate_text(rng, 9),
        generate_text(rng, 10),
    ]
    texts = numbered(rng, texts)
    rows = collect_sorted_rows(
        apply_quality_rules(documents(spark, texts)), *BASE_COLUMNS, "kept", "text"
    )
    assert [row[:-2] for row in rows] == expected_statistics(texts)
    assert not any(failed and kept for *_, failed, kept, _ in rows)
    assert {row[0]: row[-1] for row in rows}[1001] is None


def test_lines_are_counted_by_document_and_host(spark, rng, many_slices):
    bodies = {doc_id: generate_text(rng, 20) for doc_id in range(60)}
    menu = "Home Shop Help Jobs News Blog Press Legal Terms Privacy page {}"
    texts = {n: f"{menu.format(n)}\n{bodies[n]}\n\n42" for n in range(40)}
    texts[1] = f" {menu.upper().format(1)}\r\n{bodies[1]}\n{menu.format(2)}\n\n42"
    texts[2] = f"{menu.format(2)}\nToo little."
    texts |= {n: f"Share this\n{bodies[n]}\nShare this" for n in range(50, 55)}
    sources = {n: "busy" for n in range(29)} | {n: "quiet" for n in range(29, 34)}

    result_df = apply_quality_rules(documents(spark, texts, sources))
    stripped = {n: f"{bodies[n]}\n\n42" for n in range(40) if sources.get(n) != "quiet"}
    expected = texts | stripped | {2: "Too little."}
    assert collect_sorted_rows(result_df, "doc_id", "text", "kept", "line") == [
        (doc_id, text, doc_id != 2, "clash") for doc_id, text in expected.items()
    ]


def test_keeps_repeated_lines_below_host_share_threshold(spark, rng):
    texts = {
        n: f"{'Often' if n < 11 else 'Seldom'}\n{generate_text(rng, 20)}"
        for n in range(20)
    }
    result_df = apply_quality_rules(
        documents(spark, texts), limits=QualityThresholds(max_line_share=0.5)
    )
    assert collect_sorted_rows(
        result_df.where("size(removed_lines) = 1"), "doc_id"
    ) == [(n,) for n in range(11)]


def test_removes_high_frequency_lines_regardless_of_host_size(spark):
    # Both lines are in less than 0.5% of the documents. Digit-only lines are never boilerplate.
    texts = {n: str(n) for n in range(6_000)}
    texts |= {n: f"Often\n{n}" for n in range(21)} | {
        n: f"Seldom\n{n}" for n in range(21, 41)
    }
    stripped_df = apply_quality_rules(documents(spark, texts)).where(
        "size(removed_lines) > 0"
    )
    expected = [(n, str(n), True) for n in range(21)]
    assert collect_sorted_rows(stripped_df, "doc_id", "text", "depleted") == expected


def test_empty_input(spark):
    assert collect_sorted_rows(apply_quality_rules(documents(spark, {}))) == []


def test_matches_brute_force_on_recorded_documents(spark, small_tables, recorded_texts):
    result_df = queries.quality_verdicts(spark, small_tables)
    plan = get_query_plan(result_df)
    assert not re.search("Python|Arrow|Pandas", plan)
    assert not re.search(r"Exchange\nInput .*\btext#", plan)
    assert collect_sorted_rows(result_df, *BASE_COLUMNS) == expected_statistics(
        recorded_texts
    )
    assert result_df.where("NOT base_failed AND NOT kept").count() < 0.03 * len(
        recorded_texts
    )
