from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from tallyflow.llm import queries
from tallyflow.llm.mixing import MixtureLevel, allocate_token_budgets, mix_to_weights
from tallyflow.operators.frames import create_literal_df
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_text
from tests.support import collect_sorted_rows

LEVELS = (
    MixtureLevel("domain", {"web": 1, "books": 1, "spam": 0}),
    MixtureLevel("lang", {"en": 3, "fr": 1}),
    MixtureLevel("source"),
)
LEAVES = {
    ("books", "en", "novels"): 10,
    ("books", "en", "plays"): 200,
    ("books", "fr", "poems"): 150,
    ("web", "en", "blogs"): 5_000,
    ("spam", "en", "mail"): 5_000,
}


@pytest.mark.parametrize(
    ("total", "novels", "plays", "poems", "blogs"),
    [
        pytest.param(800, 20, 280, 100, 400, id="a sibling makes up the shortage"),
        pytest.param(1_200, 20, 400, 180, 600, id="then another language"),
        pytest.param(2_000, 20, 400, 300, 1_280, id="then another domain"),
        pytest.param(10**15, 20, 400, 300, 10_000, id="until nothing is left"),
    ],
)
def test_token_shortfall_propagates_to_parent_levels(
    spark, total, novels, plays, poems, blogs
):
    leaves_df = create_literal_df(
        spark, LEAVES.items(), "path array<string>, leaf_tokens bigint"
    )
    budgets = collect_sorted_rows(
        allocate_token_budgets(leaves_df, LEVELS, total, max_epochs=2)
    )
    assert [budget for _, budget in budgets] == [novels, plays, poems, blogs]


def test_allocates_exact_budget_across_many_siblings(spark, many_slices):
    sizes = [([f"host{n:03}"], n) for n in range(1, 101)]
    leaves_df = create_literal_df(
        spark, sizes, "path array<string>, leaf_tokens bigint"
    )
    budgets = [
        n
        for _, n in collect_sorted_rows(
            allocate_token_budgets(
                leaves_df, [MixtureLevel("source")], 3_800, max_epochs=1
            )
        )
    ]
    assert budgets[:50] == list(range(1, 51))
    assert Counter(budgets[50:]) == {50: 25, 51: 25}


def test_each_leaf_samples_in_seeded_order_until_budget_is_met(spark, rng, many_slices):
    texts = {n: generate_text(rng, 10) for n in range(104)} | {
        200: None,
        201: "",
        300: generate_text(rng, 50_000),
    }
    sources = {n: "large" for n in [*range(100), 200, 201]} | {300: "long"}
    docs_df = documents(spark, texts, sources)
    mixed_df = mix_to_weights(
        docs_df,
        [MixtureLevel("lang"), MixtureLevel("source")],
        285,
        max_epochs=3,
        seed=5,
    )

    hashed_df = mixed_df.withColumn(
        "lot", xxhash64(lit(5), col("epoch").cast("bigint"), "doc_id")
    )
    samples = collect_sorted_rows(
        hashed_df, "source", "epoch", "lot", "n_tokens_taken", "doc_id", "text", "path"
    )
    assert [
        (source, epoch, n_tokens) for source, epoch, _, n_tokens, *_ in samples
    ] == [
        *[(None, 0, 10)] * 4,
        *[(None, 1, 10)] * 4,
        *[(None, 2, 10), (None, 2, 5)],
        *[("large", 0, 10)] * 9,
        *[("large", 0, 5), ("long", 0, 95)],
    ]
    assert all(
        text == texts[doc_id] and path == "clash" for *_, doc_id, text, path in samples
    )
    first_epoch_df = spark.range(100).orderBy(
        xxhash64(lit(5), lit(0).cast("bigint"), "id")
    )
    assert [sample[4] for sample in samples[10:20]] == [
        row.id for row in first_epoch_df.take(10)
    ]


def test_empty_input(spark):
    assert (
        collect_sorted_rows(
            mix_to_weights(documents(spark, {}), [MixtureLevel("source")])
        )
        == []
    )


def test_domain_shares_match_weights_on_recorded_documents(
    spark, small_tables, recorded_texts
):
    domain_tokens_df = (
        queries.training_mix(spark, small_tables)
        .groupBy("domain")
        .sum("n_tokens_taken")
    )
    total = sum(len(brute_force.words(text)) for text in recorded_texts.values())
    shares = {
        domain: tokens / total
        for domain, tokens in collect_sorted_rows(domain_tokens_df)
    }
    expected = {"web": 0.45, "books": 0.25, "news": 0.2, "forums": 0.1}
    assert shares == pytest.approx(expected, abs=1 / total)
