"""Check that producers sharing an event log publish each record exactly once."""

import pytest
from pyspark.sql.functions import col, lit

from tallyflow.plans import queries as plans
from tallyflow.plans import sql as plans_sql
from tallyflow.plans.intake_streams import FeedStream, InboxStream
from tallyflow.sales import queries as sales
from tallyflow.sales import sql as sales_sql
from tallyflow.sales.publishing import publish_oldest
from tallyflow.sources.event_log import FileEventLog
from tallyflow.streaming.replay import Replay
from tests.shop import FEED_SALES, Shop, to_json_array, make_pending_sales_df
from tests.support import assert_matches_sql, collect_sorted_rows, table


@pytest.fixture
def log(spark, folder):
    return FileEventLog(spark, f"{folder}/event_log")


def fail(*_):
    raise OSError("lost the connection")


def test_publish_skips_only_exact_duplicate_batches(spark, log):
    sales_df = make_pending_sales_df(spark)
    for producer in ("north", "south", "north"):
        log.publish(sales_df, producer, 0)
    with pytest.raises(FileExistsError, match="north"):
        log.publish(sales_df.withColumn("city", lit("Elsewhere")), "north", 0)
    assert collect_sorted_rows(log.read_sales().groupBy("producer").count()) == [
        ("north", 6),
        ("south", 6),
    ]


def test_outbox_ingestion_and_salvage_share_one_event_log(
    spark, data_root, folder, log
):
    small_dir, large_dir = (str(data_root / name) for name in ("sf0.001", "sf0.01"))
    sales.outbox_publish_oldest(spark, small_dir, folder)
    ingested_df = plans.ingest_cycle(spark, small_dir, folder)
    ingested_count = assert_matches_sql(ingested_df, plans_sql.INGEST_CYCLE, small_dir)

    salvaged_rows = set()
    for data_dir in (small_dir, large_dir, large_dir):
        salvaged_df = sales.csv_salvage(spark, data_dir, folder)
        assert_matches_sql(salvaged_df, sales_sql.CSV_SALVAGE, data_dir)
        salvaged_rows.update(collect_sorted_rows(salvaged_df))
        assert log.size() == ingested_count + len(salvaged_rows)


def test_streams_mark_records_seen_only_after_publishing(
    spark, tmp_path, log, monkeypatch
):
    inbox = Shop(spark, tmp_path).sources.inbox
    InboxStream(spark, str(tmp_path / "files"), log, inbox).catch_up(inbox.watch())
    poll = {"poll_id": 1, "status": 200, "body": to_json_array(FEED_SALES)}
    replay = Replay(
        table(spark, "feed_polls", [poll]), str(tmp_path), col("poll_id"), []
    )
    feed = FeedStream(spark, str(tmp_path / "feed"), log)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="lost the connection"
    ):
        patch.setattr(log, "publish", fail)
        replay.play(feed)
    assert feed.seen.read().isEmpty()
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="lost the connection"
    ):
        patch.setattr(feed.seen, "append", fail)
        replay.play(feed)

    assert collect_sorted_rows(replay.play(feed).seen.read()) == [("w1",), ("w2",)]
    assert collect_sorted_rows(log.read_sales().groupBy("producer").count()) == [
        ("feed", 2),
        ("inbox", 8),
    ]


def test_outbox_recovers_from_failure_before_marking_published(
    spark, tmp_path, log, monkeypatch
):
    outbox = Shop(spark, tmp_path).outbox
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(outbox, "mark_published", fail)
        publish_oldest(outbox, log, batch_size=4)
    assert collect_sorted_rows(
        publish_oldest(outbox, log, batch_size=4), "sale_id"
    ) == [("t5",), ("t6",)]
    assert log.size() == 6 and outbox.pending().isEmpty()


def test_reusing_directory_with_different_input_raises(spark, data_root, folder):
    input_df = spark.range(9)
    for _ in range(2):
        Replay(input_df, folder, col("id"), [4]).release(0)
    with pytest.raises(FileExistsError):
        Replay(spark.range(10), folder, col("id"), [4])
    for job in (
        sales.upsert_city_totals,
        sales.upsert_salesman_totals,
        sales.refresh_city_leaders,
    ):
        with pytest.raises(FileExistsError):
            job(spark, str(data_root / "sf0.001"), folder)
