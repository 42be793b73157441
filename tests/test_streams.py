"""Test that streams match batch results despite out-of-order input, restarts and redelivery."""

import pytest
from pyspark.sql.functions import col, unix_micros

from tallyflow.delivery import sql as delivery_sql
from tallyflow.delivery.fulfilment import FulfilmentStream
from tallyflow.delivery.tracking import PositionStream
from tallyflow.edge import limits
from tallyflow.edge import sql as edge_sql
from tallyflow.lineage import runs
from tallyflow.lineage import sql as lineage_sql
from tallyflow.monitoring import sql as monitoring_sql
from tallyflow.monitoring.alerts import CpuAlertStream
from tallyflow.plans.queries import stream_progress_metrics
from tallyflow.sources.recorded import load
from tallyflow.stores import patches
from tallyflow.stores import sql as stores_sql
from tallyflow.streaming.replay import Replay
from tallyflow.voting import identities
from tallyflow.voting import sql as voting_sql
from tallyflow.voting.intake import VoteIntake
from tests.support import assert_matches_sql, at, collect_sorted_rows, table

ORDER_INDEPENDENT_JOBS = {
    "open runs": (
        "lineage_events",
        runs.run_tracker,
        lambda job: runs.find_open_runs(job.table.read()),
        lineage_sql.STREAM_OPEN_RUNS,
    ),
    "cpu alerts": (
        "metric_samples",
        CpuAlertStream,
        lambda job: job.alerts.read(),
        monitoring_sql.STREAM_CPU_ALERTS,
    ),
    "offenders": (
        "edge_requests",
        limits.offender_tracker,
        lambda job: job.table.read(),
        edge_sql.STREAM_OVER_LIMIT_REQUESTS,
    ),
    "products": (
        "store_ops",
        patches.ProductStream,
        lambda job: patches.filter_patched_fields(job.fields.read()),
        stores_sql.STREAM_PRODUCT_UPSERTS,
    ),
    "positions": (
        "delivery_events",
        PositionStream,
        PositionStream.positions,
        delivery_sql.STREAM_LATEST_POSITIONS,
    ),
    "fulfilment": (
        "delivery_events",
        FulfilmentStream,
        FulfilmentStream.offers,
        delivery_sql.STREAM_ORDER_FULFILMENT,
    ),
}


def replay_with_crash(replay, job_factory):
    """Fail the job after it writes its second batch but before Spark commits it, then restart."""
    job = job_factory()
    apply_batch = job.apply_batch

    def apply_and_crash(batch, batch_id):
        apply_batch(batch, batch_id)
        if batch_id == 1:
            raise OSError("lost the connection")

    job.apply_batch = apply_and_crash
    with pytest.raises(Exception, match="lost the connection"):
        replay.play(job)
    return replay.play(job_factory())


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_JOBS)
def test_stream_handles_out_of_order_and_duplicate_rows(
    spark, odd_tables, folder, name
):
    table_name, job_factory, get_result, expected_sql = ORDER_INDEPENDENT_JOBS[name]
    unordered = load(spark, odd_tables, table_name).withColumn(
        "row", col("_metadata.row_index")
    )
    replay = Replay.evenly(unordered, folder, col("row"))
    job = replay_with_crash(replay, lambda: job_factory(spark, folder))
    assert_matches_sql(get_result(job), expected_sql, odd_tables)


def test_vote_intake_deduplicates_redelivered_votes(spark, odd_tables, folder):
    attempts = load(spark, odd_tables, "vote_attempts")
    on_time = attempts.withColumn("arrival", unix_micros("submitted_at"))
    redelivered = on_time.withColumn("arrival", col("arrival") + 20_000_000)
    replay = Replay.evenly(on_time.union(redelivered), folder, col("arrival"))
    elections = load(spark, odd_tables, "elections")
    voters = identities.get_voter_ids(load(spark, odd_tables, "signups"))

    job = replay_with_crash(
        replay, lambda: VoteIntake(spark, folder, elections, voters)
    )
    assert_matches_sql(job.counts(), voting_sql.STREAM_VOTE_INTAKE, odd_tables)
    accepted_sql = f"{voting_sql.WITH_VOTES} SELECT vote_id FROM accepted"
    stored_count = assert_matches_sql(
        job.votes.read().select("vote_id"), accepted_sql, odd_tables
    )
    assert stored_count + job.quarantine.read().count() == attempts.distinct().count()


def test_late_events_update_an_offer(spark, folder):
    order_location = {"lat": 10.0, "lon": 10.0}
    distant_location = {"lat": 0.0, "lon": 0.0}
    batches = [
        [
            {
                "event_type": "order.created",
                "order_id": 1,
                "event_time": at(1_000),
                **order_location,
            },
            {"event_type": "payment.completed", "order_id": 1, "event_time": at(1_100)},
            {
                "event_type": "courier.location",
                "courier_id": 7,
                "event_time": at(801),
                **order_location,
            },
        ],
        [
            {
                "event_type": "courier.location",
                "courier_id": 7,
                "event_time": at(802),
                **distant_location,
            }
        ],
        [
            {
                "event_type": "order.created",
                "order_id": 1,
                "event_time": at(0),
                **order_location,
            }
        ],
    ]
    events = [
        {**event, "event_id": 10 * batch_index + n, "received_at": at(2_000)}
        for batch_index, batch in enumerate(batches)
        for n, event in enumerate(batch)
    ]
    replay = Replay(
        table(spark, "delivery_events", events), folder, col("event_id"), [9, 19]
    )
    offers = [
        collect_sorted_rows(replay.play(FulfilmentStream(spark, folder), [i]).offers())
        for i in range(3)
    ]
    assert offers == [[(1, at(1_100), 7, 0)], [(1, at(1_100), None, None)], []]


def test_max_delay_drops_late_requests(spark, folder):
    seconds = [0, 1, 9_000, 9_001, 2]
    requests = [
        {"request_id": n, "remote_addr": "192.0.2.1", "requested_at": at(second)}
        for n, second in enumerate(seconds)
    ]
    replay = Replay(
        table(spark, "edge_requests", requests), folder, col("request_id"), [2, 3]
    )
    job = replay.play(
        limits.offender_tracker(spark, folder, limit=1, max_delay="1 hour")
    )
    assert collect_sorted_rows(job.table.read(), "minute_at", "requests") == [
        (at(0), 2),
        (at(9_000), 2),
    ]


def test_request_state_is_deduplicated_and_stored_in_rocksdb(spark, folder):
    requests = [
        {"request_id": n, "remote_addr": "a", "requested_at": at(0)}
        for n in (1, 2, 2, 3)
    ]
    replay = Replay(
        table(spark, "edge_requests", requests), folder, col("request_id"), []
    )
    replay.release(0)
    with limits.offender_tracker(spark, folder).running(replay.stream()) as query:
        query.processAllAvailable()
    state_operators = query.recentProgress[0].stateOperators
    assert sorted(operator.numRowsTotal for operator in state_operators) == [1, 3]
    assert all(
        "rocksdbGetCount" in operator.customMetrics for operator in state_operators
    )


def test_progress_metrics_account_for_every_row(spark, odd_tables):
    samples = collect_sorted_rows(stream_progress_metrics(spark, odd_tables))

    def get_metric_values(name):
        return [value for _, _, metric, value in samples if metric == name]

    cumulative_rows = get_metric_values("stream_rows_read_total")
    assert sum(get_metric_values("stream_input_rows")) == cumulative_rows[-1] == 600
    assert get_metric_values("stream_backlog_rows") == [
        600 - rows_read for rows_read in cumulative_rows
    ]
    assert get_metric_values("up") == [1, 1, 1]
    for name in (
        "rows_per_second",
        "batch_duration_seconds",
        "state_rows",
        "state_bytes",
    ):
        assert min(get_metric_values(f"stream_{name}")) > 0
