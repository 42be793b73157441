from hashlib import sha256

from pyspark.sql.functions import lit

from tallyflow.llm import queries, substring_dedup
from tallyflow.llm.substring_dedup import remove_repeated_substrings
from tests.llm import brute_force
from tests.llm.corpus import documents, replace_random_words, numbered, generate_text
from tests.support import collect_sorted_rows

COLUMNS = ("doc_id", "n_words", "n_removed", "text")


def test_handles_branches_cycles_and_high_frequency_passages(spark, rng, many_slices):
    base, passage, long_text, intra_doc_repeat = (
        generate_text(rng, n) for n in (120, 13, 80_000, 20)
    )
    texts = numbered(
        rng,
        [
            *(replace_random_words(rng, base, n % 5) for n in range(30)),
            *(
                f"{generate_text(rng, n % 9)}\n{passage}\t{generate_text(rng, n % 4)}"
                for n in range(100)
            ),
            *(generate_text(rng, 90, vocabulary=2) for _ in range(30)),
            *("la " * n for n in (12, 13, 14, 40)),
            passage.rpartition(" ")[0],
            passage.upper(),
            f"{intra_doc_repeat} {intra_doc_repeat}",
            long_text,
            replace_random_words(rng, long_text, 50),
        ],
    )
    rows = collect_sorted_rows(
        remove_repeated_substrings(documents(spark, texts)), *COLUMNS, "repeats"
    )
    assert [row[:-1] for row in rows] == brute_force.without_repeated_substrings(
        texts, 13
    )

    words = {doc_id: brute_force.words(text) for doc_id, text in texts.items()}
    for doc_id, *_, repeats in rows:
        for start, end, source_id, source_start in (
            repeat.values() for repeat in repeats
        ):
            assert source_id < doc_id
            assert (
                words[doc_id][start:end]
                == words[source_id][source_start : source_start + end - start]
            )


def test_duplicate_forms_one_unitig_and_hash_collisions_are_not_removed(
    spark, rng, monkeypatch
):
    text = generate_text(rng, 500)
    original_later_copies = substring_dedup._later_copies

    def inject_hash_collision(*args):
        duplicates_df = original_later_copies(*args)
        assert collect_sorted_rows(duplicates_df, "doc_id", "start", "length") == [
            (2, 0, 500)
        ]
        return duplicates_df.union(duplicates_df.withColumn("doc_id", lit(3)))

    monkeypatch.setattr(substring_dedup, "_later_copies", inject_hash_collision)
    docs_df = documents(spark, {1: text, 2: text, 3: generate_text(rng, 30)})
    deduped_df = remove_repeated_substrings(docs_df, window=4)
    assert collect_sorted_rows(deduped_df, "doc_id", "n_removed") == [
        (1, 0),
        (2, 500),
        (3, 0),
    ]


def test_empty_input(spark):
    assert collect_sorted_rows(remove_repeated_substrings(documents(spark, {}))) == []


def test_matches_brute_force_on_recorded_documents(spark, small_tables, recorded_texts):
    expected = brute_force.without_repeated_substrings(recorded_texts, 13)
    assert collect_sorted_rows(queries.repeated_substrings(spark, small_tables)) == [
        (*counts, sha256(deduped_text.encode()).hexdigest())
        for *counts, deduped_text in expected
    ]
