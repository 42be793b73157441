import corpus_pipeline
from tallyflow.llm.tables import SCHEMAS, stored
from tallyflow.operators.frames import create_literal_df
from tests.llm.corpus import documents, replace_random_words, generate_text
from tests.support import collect_sorted_rows


def write_benchmark(spark, data_dir, text):
    benchmark_df = create_literal_df(spark, [(0, text)], SCHEMAS["benchmark"])
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")


def test_pipeline_applies_every_stage(spark, rng, folder, monkeypatch):
    question, original, ending = (generate_text(rng, n) for n in (20, 200, 30))
    two_lines = f"{generate_text(rng, 30)}\n{generate_text(rng, 30)}"
    bodies = {n: generate_text(rng, 40) for n in range(10, 20)}
    texts = {
        1: two_lines,
        2: two_lines,
        3: f"{two_lines}\n{ending}",
        4: original,
        5: replace_random_words(rng, original, 2),
        6: f"{generate_text(rng, 50)} {replace_random_words(rng, question, 1)}",
        7: "buy now " * 30,
        8: None,
    } | {n: f"Skip to content\n{body}" for n, body in bodies.items()}
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    write_benchmark(spark, folder, question)

    doc_ids_by_stage = []

    def store_and_record_doc_ids(docs_df):
        stored_df = stored(docs_df)
        doc_ids_by_stage.append(
            {doc_id for (doc_id,) in collect_sorted_rows(stored_df, "doc_id")}
            - set(bodies)
        )
        return stored_df

    monkeypatch.setattr(corpus_pipeline, "stored", store_and_record_doc_ids)
    mixed_df = corpus_pipeline.run(spark, folder)
    assert doc_ids_by_stage == [
        {1, 2, 3, 4, 5, 6},
        {1, 3, 4, 5, 6},
        {1, 3, 4, 6},
        {1, 3, 4},
        {1, 3, 4},
    ]
    expected = {1: two_lines, 3: ending, 4: original} | bodies
    assert collect_sorted_rows(mixed_df, "doc_id", "text", "n_chars") == [
        (n, t, len(t)) for n, t in expected.items()
    ]


def test_each_stage_handles_edge_case_rows_and_empty_input(spark, rng, folder):
    write_benchmark(spark, folder, generate_text(rng, 20))
    docs_df = documents(spark, {1: generate_text(rng, 40_000), 2: None, 3: "", 4: ""})
    expected = {"quality_rules": [1], "mix_sources": [1]}
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, folder)
        assert [n for (n,) in collect_sorted_rows(result_df, "doc_id")] == expected.get(
            name, [1, 2, 3, 4]
        )
        assert name == "mix_sources" or result_df.dtypes == docs_df.dtypes[:5]
        assert stage(spark, docs_df.limit(0), folder).isEmpty()
