"""Check that sketches stay within their error bounds and models beat baselines on held-out data."""

import statistics
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, count, length, lit, sha2, when

from tallyflow.delivery import eta
from tallyflow.delivery.queries import delivery_eta_model
from tallyflow.edge import bots
from tallyflow.edge.queries import approx_latency_percentiles
from tallyflow.functions.sketches import estimate_distinct
from tallyflow.sales.queries import approx_city_profile
from tallyflow.sources.recorded import load
from tallyflow.voting.queries import approx_turnout
from tests.support import query, collect_sorted_rows


def assert_approx_equal(estimate, exact):
    assert abs(estimate - exact) <= max(0.05 * exact, 2)


def assert_is_quantile(value, values, quantile, tolerance):
    if not values:
        assert value is None
        return
    assert value in values
    assert sum(x < value for x in values) / len(values) <= quantile + tolerance
    assert sum(x <= value for x in values) / len(values) >= quantile - tolerance


def test_distinct_count_estimates_on_large_sets(spark):
    grouped = spark.range(2_000_000).groupBy(length(col("id").cast("string")))
    for _, exact, estimate in collect_sorted_rows(
        grouped.agg(count("*"), estimate_distinct(col("id")))
    ):
        assert_approx_equal(estimate, exact)


def test_city_profile_is_within_error_bounds(spark, data_dir):
    statement = "SELECT city, count(DISTINCT salesman), list(amount) FROM sales_source GROUP BY ALL"
    exact_rows = query(statement, data_dir)
    profiles = collect_sorted_rows(approx_city_profile(spark, data_dir))
    for profile, (city, salesman_count, amounts) in zip(
        profiles, exact_rows, strict=True
    ):
        assert profile[:2] == (city, len(amounts))
        assert_approx_equal(profile[2], salesman_count)
        assert_is_quantile(profile[3], amounts, 0.5, 0.01)
        assert_is_quantile(profile[4], amounts, 0.95, 0.01)


def test_latency_percentiles_are_within_error_bounds(spark, data_dir):
    statement = """
        SELECT coalesce(target, ''), date_trunc('hour', requested_at), count(*),
            list(latency_ms) FILTER (latency_ms IS NOT NULL),
            count(DISTINCT nullif(remote_addr, ''))
        FROM (SELECT DISTINCT ON (request_id) * FROM edge_requests) GROUP BY ALL"""
    hourly_rows = collect_sorted_rows(approx_latency_percentiles(spark, data_dir))
    exact_rows = query(statement, data_dir)
    for row, (*keys_and_count, latencies, address_count) in zip(
        hourly_rows, exact_rows, strict=True
    ):
        assert list(row[:3]) == keys_and_count
        for value, quantile in zip(row[3:6], (0.5, 0.95, 0.99)):
            assert_is_quantile(value, latencies, quantile, 0.005)
        assert_approx_equal(row[6], address_count)


def test_turnout_is_within_error_bounds(spark, data_dir):
    statement = """
        SELECT DISTINCT election_id, submitted_at::DATE AS day,
            count(*) OVER (PARTITION BY election_id, day),
            count(DISTINCT voter_id) OVER (PARTITION BY election_id ORDER BY day)
        FROM (SELECT DISTINCT * FROM vote_attempts)
        WHERE election_id IS NOT NULL AND voter_id IS NOT NULL"""
    daily_rows = collect_sorted_rows(approx_turnout(spark, data_dir))
    for row, exact_row in zip(daily_rows, query(statement, data_dir), strict=True):
        assert row[:3] == exact_row[:3]
        assert_approx_equal(row[3], exact_row[3])


def test_bot_scores_rank_held_out_bots_higher_without_label_leakage(spark, data_root):
    requests_df = load(spark, str(data_root / "sf0.1"), "edge_requests")
    scored_rows = collect_sorted_rows(bots.score_addresses(requests_df))
    bot_scores, human_scores = (
        [
            score
            for _, _, label, held_out, score in scored_rows
            if held_out and label is target_label
        ]
        for target_label in (True, False)
    )
    assert (
        statistics.fmean(bot > human for bot in bot_scores for human in human_scores)
        > 0.8
    )
    assert all(0 <= score <= 1 for *_, score in scored_rows)

    is_held_out = sha2("remote_addr", 256).rlike("^[0-3]")
    flipped_labels_df = requests_df.withColumn(
        "reviewed_bot", col("reviewed_bot") != is_held_out
    )
    rescored_rows = collect_sorted_rows(bots.score_addresses(flipped_labels_df))
    assert [row[-1] for row in rescored_rows] == pytest.approx(
        [row[-1] for row in scored_rows]
    )


def test_bot_scores_cover_every_address(spark, odd_tables):
    statement = """
        SELECT remote_addr, count(DISTINCT request_id), bool_or(reviewed_bot),
            sha256(remote_addr)[1] IN ('0', '1', '2', '3')
        FROM edge_requests WHERE remote_addr <> '' GROUP BY ALL"""
    requests_df = load(spark, odd_tables, "edge_requests")
    assert collect_sorted_rows(
        bots.score_addresses(requests_df).dropna(subset="score").drop("score")
    ) == query(statement, odd_tables)
    single_class_df = bots.score_addresses(
        requests_df.withColumn("reviewed_bot", lit(False))
    )
    assert set(collect_sorted_rows(single_class_df, "score")) == {(0.5,)}


def test_eta_model_beats_median_baseline(spark, data_root, folder):
    orders = collect_sorted_rows(
        delivery_eta_model(spark, str(data_root / "sf0.01"), folder).dropna()
    )
    train_median = statistics.median(
        actual for _, held_out, actual, _ in orders if not held_out
    )
    held_out_pairs = [
        (actual, predicted) for _, held_out, actual, predicted in orders if held_out
    ]
    mae = statistics.fmean(
        abs(actual - predicted) for actual, predicted in held_out_pairs
    )
    assert mae < 0.8 * statistics.fmean(
        abs(actual - train_median) for actual, _ in held_out_pairs
    )
    assert spark.read.parquet(
        f"{folder}/eta_error"
    ).first().mean_error_s == pytest.approx(mae)


def test_held_out_deliveries_do_not_influence_predictions(spark, odd_tables, tmp_path):
    def train_and_predict(events_df, model_name):
        model = eta.EtaModel(spark, str(tmp_path / model_name))
        examples_df = eta.build_examples(events_df)
        model.train(examples_df)
        return [row[-1] for row in collect_sorted_rows(model.predict(examples_df))]

    events_df = load(spark, odd_tables, "delivery_events")
    is_delivery = col("event_type") == "order.delivered"
    event_time = col("event_time")
    delayed_time = when(
        is_delivery & (col("order_id") % 5 == 0), event_time + timedelta(days=1)
    )
    original_predictions = train_and_predict(events_df, "original")
    assert all(0 <= seconds < 86_400 for seconds in original_predictions)
    delayed_df = events_df.withColumn("event_time", delayed_time.otherwise(event_time))
    assert train_and_predict(delayed_df, "changed") == pytest.approx(
        original_predictions
    )
    assert set(train_and_predict(events_df.filter(~is_delivery), "untrained")) == {0}
