import re

import pytest

from tallyflow.llm import queries
from tallyflow.llm.license_templates import NOTICE_TEMPLATES, LicenseTemplate
from tallyflow.llm.licenses import scan_licenses
from tests.llm import brute_force
from tests.llm.corpus import documents, numbered, generate_text
from tests.support import get_query_plan, collect_sorted_rows

BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")


def expected_license_names(texts):
    return [
        (doc_id, *brute_force.find_license_names(texts[doc_id]))
        for doc_id in sorted(texts)
    ]


def test_license_names_require_exact_word_match(spark, rng, folder):
    words = "gnu general public license apache cc by mit".split()
    texts = [" ".join(rng.choices(words, k=n)) for n in range(60)]
    texts += [
        "CC-BY_cc.by",
        "GNU General\nPublic License",
        "gnu general x public license",
    ]
    texts += [
        "MİT license",
        "mit licenseé",
        "cc\u00a0by",
        f"{generate_text(rng, 60_000)} (MIT License)",
    ]
    texts = numbered(rng, texts)
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")

    rows = collect_sorted_rows(queries.license_labels(spark, folder))
    assert [row[:-2] for row in rows] == expected_license_names(texts)
    for *_, base_labels, labels, score in rows:
        assert (labels, score) == (base_labels, float(bool(labels)))


def test_finds_edited_notices_on_adjacent_diagonals(spark, rng):
    notice = generate_text(rng, 40).split()
    texts = {
        1: ["before", *notice, "after"],
        2: [*notice[:20], "two", "more", *notice[20:]],
        3: notice[:18] + notice[20:],
        4: notice + notice,
        5: notice[:27],
        6: [*notice[:20], generate_text(rng, 30), *notice[20:]],
        7: notice[20:] + notice[:20],
    }
    docs_df = documents(
        spark, {doc_id: " ".join(words) for doc_id, words in texts.items()}
    )
    rows = collect_sorted_rows(
        scan_licenses(docs_df, [LicenseTemplate("made-up", " ".join(notice))])
    )
    assert [
        [(m["start"], m["end"], m["score"]) for m in matches] for *_, matches in rows
    ] == [
        [(1, 41, 1.0)],
        [(0, 42, 40 / 42)],
        [(0, 38, 38 / 40)],
        [(0, 40, 1.0), (40, 80, 1.0)],
        *[[]] * 3,
    ]


def test_labels_each_standard_notice(spark):
    docs_df = documents(
        spark, {n: notice.text.upper() for n, notice in enumerate(NOTICE_TEMPLATES)}
    )
    for notice, (*_, matches) in zip(
        NOTICE_TEMPLATES, collect_sorted_rows(scan_licenses(docs_df)), strict=True
    ):
        assert (notice.label, 1.0) in [
            (match["label"], match["score"]) for match in matches
        ]


def test_rejects_template_with_too_few_words(spark):
    with pytest.raises(ValueError, match="fewer than 2 words"):
        scan_licenses(
            documents(spark, {}), [LicenseTemplate("x", "word", is_exact=True)]
        )


def test_empty_input(spark):
    assert collect_sorted_rows(scan_licenses(documents(spark, {}))) == []


def test_matches_brute_force_on_recorded_documents(spark, small_tables, recorded_texts):
    labelled_df = queries.license_labels(spark, small_tables)
    assert not re.search("Python|Arrow|Pandas", get_query_plan(labelled_df))
    assert collect_sorted_rows(labelled_df, *BASE_COLUMNS) == expected_license_names(
        recorded_texts
    )
