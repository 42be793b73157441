from hashlib import sha256

import pyarrow as pa

from tallyflow.llm import queries, suffix_dedup
from tallyflow.llm.suffix_dedup import remove_repeated_bytes
from tallyflow.llm.tables import stored
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    replace_random_words,
    numbered,
    generate_text,
    spans,
)
from tests.support import get_query_plan, collect_sorted_rows


def assert_matches_brute_force(spark, texts, window, **options):
    rows = collect_sorted_rows(
        remove_repeated_bytes(documents(spark, texts), window, **options)
    )
    actual = [(*values, spans(removed_spans)) for *values, removed_spans in rows]
    assert actual == brute_force.without_repeated_bytes(texts, window)


def test_removes_repeats_at_exact_byte_offsets(spark, rng):
    long_text = generate_text(rng, 20_000)
    repeated_text = generate_text(rng, 60)
    text_to_split = rng.randbytes(200).hex()
    boundary_cases = [rng.randbytes(size).hex()[:size] for size in range(392, 410)]
    texts = [
        *(f"{'é' * (len(passage) % 5)}{passage}è" for passage in boundary_cases),
        *(f"{generate_text(rng, 3)}©{passage}é" for passage in boundary_cases),
        *(
            "a" * 400,
            "b" * 401,
            "xyz" * 3_000,
            f"{repeated_text} and {repeated_text}",
            "\x00" * 399,
            "\x00" * 400,
        ),
        long_text,
        replace_random_words(rng, long_text, 400),
    ]
    split_texts = {
        2001: text_to_split[:200],
        2002: text_to_split[200:],
        2003: text_to_split,
    }
    assert_matches_brute_force(spark, numbered(rng, texts) | split_texts, 400)


def test_splitting_skewed_keys_preserves_results(spark, rng, many_slices):
    def generate_noise(length):
        return "".join(rng.choices("ab", k=length))

    passage = rng.randbytes(27).hex()
    texts = [
        f"{generate_noise(rng.randrange(30))}{passage}{generate_noise(rng.randrange(30))}"
        for _ in range(120)
    ]
    assert_matches_brute_force(
        spark, numbered(rng, texts + texts[:1] * 60), 64, max_key_bytes=400
    )


def test_segmentation_does_not_retain_batches_in_memory(rng):
    def generate_batches():
        for owner in range(20):
            text = generate_text(rng, 1_000).encode()
            full_text_spans = [{"start": 0, "end": len(text) - 399}]
            yield pa.record_batch(
                {
                    "owner": [owner],
                    "text": [text],
                    "spans": [full_text_spans],
                    "copies": [1],
                }
            )

    allocated_before = pa.total_allocated_bytes()
    owners = {
        batch["owner"][0].as_py()
        for batch in suffix_dedup._split_into_segments(133, 400, generate_batches())
    }
    assert owners == set(range(20))
    assert pa.total_allocated_bytes() <= allocated_before


def test_each_task_needs_at_most_one_python_worker(spark, rng, monkeypatch):
    plans = []

    def store_and_record_plan(df):
        plans.append(get_query_plan(df))
        return stored(df)

    monkeypatch.setattr(suffix_dedup, "stored", store_and_record_plan)
    result_df = remove_repeated_bytes(
        documents(spark, numbered(rng, [generate_text(rng, 100)] * 2))
    )

    plan_trees = [
        plan.partition("\n\n")[0] for plan in [*plans, get_query_plan(result_df)]
    ]
    stages = [stage for tree in plan_trees for stage in tree.split("Exchange")]
    assert max(stage.count("InArrow") for stage in stages) == 1


def test_empty_input(spark):
    assert collect_sorted_rows(remove_repeated_bytes(documents(spark, {}))) == []


def test_matches_brute_force_on_recorded_documents(spark, small_tables, recorded_texts):
    expected = brute_force.without_repeated_bytes(recorded_texts, 400)
    assert collect_sorted_rows(queries.repeated_bytes(spark, small_tables)) == [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(removed_spans),
            sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, deduped_bytes, removed_spans in expected
    ]
