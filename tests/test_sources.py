"""Test the source connectors. JDBC tests use an in-memory Derby database embedded in the JVM."""

import base64
import os
import random
import uuid
from functools import partial

import pytest

from tallyflow.plans.ingestion import Sources
from tallyflow.plans.intake_streams import InboxStream
from tallyflow.plans.sales_flow import SalesFlow
from tallyflow.sales import queries, serving
from tallyflow.sales.inbox_rules import file_records
from tallyflow.sales.table_rules import get_pending_sales
from tallyflow.sources import files as plain_files
from tallyflow.sources.event_log import FileEventLog
from tallyflow.sources.feed import HttpFeed
from tallyflow.sources.inbox import FolderInbox
from tallyflow.sources.jdbc import Database, JdbcOutbox
from tallyflow.sources.outbox import ParquetOutbox
from tests.shop import CSV_FILE, make_pending_sales_df
from tests.support import at, get_query_plan, collect_sorted_rows, table


@pytest.fixture
def database(spark):
    spark._jvm.System.setProperty("derby.stream.error.file", os.devnull)
    database = Database(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=2
    )
    database.create_tables()
    return database


def test_folder_inbox_reads_every_top_level_sales_file(spark, tmp_path):
    contents = {
        "_a.csv": b"1",
        ".b.json": b"2",
        "empty.csv": b"",
        "é :%*.csv": b"3",
        "bad.csv": b"\xff",
    }
    for name, content in {
        **contents,
        "seen.csv": b"",
        "upper.CSV": b"",
        "a.txt": b"",
    }.items():
        (tmp_path / name).write_bytes(content)
        os.utime(tmp_path / name, (at(1.5).timestamp(),) * 2)
    (tmp_path / "folder.csv").mkdir()
    (tmp_path / "folder.csv" / "nested.csv").write_text("")

    processed_files = table(spark, "inbox_files", [{"file_name": "seen.csv"}])
    files = FolderInbox(spark, str(tmp_path)).new_files(processed_files)
    actual = files.csv.union(files.json).selectExpr(
        "file_name", "modified_at", "binary(content)"
    )
    assert collect_sorted_rows(actual) == [
        (name, at(1.5), data) for name, data in sorted(contents.items())
    ]


def test_list_files_yields_batches(tmp_path, monkeypatch):
    monkeypatch.setattr(plain_files, "_FILES_PER_BATCH", 4)
    for number in range(10):
        (tmp_path / f"{number}.csv").touch()
    assert [len(batch) for batch in plain_files.list_files(str(tmp_path))] == [4, 4, 2]


def test_chunked_csv_read_matches_whole_file_read(spark, tmp_path):
    rng = random.Random(3)
    lines = [
        f"s{n},Évry,Ada,{'bad' if n in (200, 250) else n},x" for n in range(1, 301)
    ]
    lines[9], lines[19] = "short", "a" * 200
    line_endings = rng.choices(["\n", "\r", "\r\n"], k=len(lines))
    (tmp_path / "long.csv").write_bytes(
        "".join(map(str.__add__, lines, line_endings)).encode()
    )

    chunked = FolderInbox(spark, str(tmp_path), chunk_bytes=37).new_files()
    assert chunked.csv.count() > 100
    records = file_records(chunked)
    assert collect_sorted_rows(records) == collect_sorted_rows(
        file_records(FolderInbox(spark, str(tmp_path)).new_files())
    )
    reasons = {10: "short", 20: "short", 200: "bad_amount"}
    assert collect_sorted_rows(records, "record_no", "reason", "raw") == [
        (n, "abandoned" if n > 200 else reasons.get(n), lines[n - 1])
        for n in range(2, 301)
    ]


def test_non_utf8_files_are_quarantined_with_raw_bytes(spark, tmp_path):
    # Deliberately written in the wrong encoding.
    contents = {
        "old.csv": CSV_FILE.encode("latin-1"),
        "old.json": '["É"]'.encode("latin-1"),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    records = file_records(
        FolderInbox(spark, str(tmp_path), chunk_bytes=64).new_files()
    )
    quarantined_bytes = dict.fromkeys(contents, b"")
    for name, _, reason, raw in collect_sorted_rows(
        records, "origin", "record_no", "reason", "raw"
    ):
        assert reason == "not_utf8"
        quarantined_bytes[name] += base64.b64decode(raw)
    assert quarantined_bytes == contents


def test_missing_inbox_reads_as_empty(spark, folder):
    assert all(
        files.isEmpty() for files in FolderInbox(spark, f"{folder}/missing").new_files()
    )
    assert queries.inbox_scan(spark, f"{folder}/missing", output=folder).isEmpty()


def test_inbox_stream_ingests_each_file_once(spark, tmp_path):
    inbox_dir = tmp_path / "inbox"
    log = FileEventLog(spark, str(tmp_path / "log"))
    inbox_dir.mkdir()
    inbox = FolderInbox(spark, str(inbox_dir))
    for names in (
        ["day end+1.csv", "empty.csv"],
        ["day end+1.csv", "empty.csv", "_copy.csv"],
    ):
        for name in names:
            is_empty = name == "empty.csv" and not (inbox_dir / name).exists()
            (inbox_dir / name).write_bytes(b"" if is_empty else CSV_FILE.encode())
        job = InboxStream(spark, str(tmp_path / "state"), log, inbox)
        job.catch_up(inbox.watch())
    sales_by_file = collect_sorted_rows(log.read_sales().groupBy("origin").count())
    assert sales_by_file == [("_copy.csv", 5), ("day end+1.csv", 5)]
    assert collect_sorted_rows(job.quarantine.read(), "origin", "reason") == [
        ("empty.csv", "no_records")
    ]


def test_feed_polls_in_order_and_tolerates_unreachable_urls(spark, tmp_path):
    (tmp_path / "feed").write_text("[]")
    feed = HttpFeed(spark, [(tmp_path / name).as_uri() for name in ("feed", "missing")])
    polls = feed.responses().union(feed.responses())
    responses = [
        response
        for _, *response in collect_sorted_rows(polls, "poll_id", "status", "body")
    ]
    assert responses == [[200, "[]"], [None, None]] * 2


def test_feed_accepts_custom_fetch_function(spark):
    feed = HttpFeed(spark, ["https://feed.example"], fetch=lambda url: (503, url))
    assert collect_sorted_rows(feed.responses(), "status", "body") == [
        (503, "https://feed.example")
    ]


@pytest.mark.parametrize("compact_after", [2, 16])
def test_parquet_outbox(spark, folder, compact_after):
    outbox = ParquetOutbox(spark, folder, compact_after)
    sales = make_pending_sales_df(spark)
    outbox.insert_new(sales.filter("sale_id < 't3'"))
    for _ in range(2):
        outbox.mark_published(get_pending_sales(sales, oldest=1))
        outbox.insert_new(sales)
    expected = sales.withColumn("published", sales.sale_id == "t1")
    assert collect_sorted_rows(outbox.read()) == collect_sorted_rows(expected)
    assert "LeftSemi" not in get_query_plan(get_pending_sales(outbox.read()))

    outbox.reset(source=None)
    assert collect_sorted_rows(
        ParquetOutbox.working_copy(sales.limit(0), folder).read()
    ) == collect_sorted_rows(sales)


def test_jdbc_outbox(spark, database):
    outbox = JdbcOutbox(database)
    sales = make_pending_sales_df(spark)
    assert outbox.read().isEmpty()
    outbox.insert_new(sales.union(sales))
    outbox.insert_new(
        make_pending_sales_df(spark, [("t1", "Elsewhere", "Bo", "1", "DB")])
    )
    database.execute("DROP TABLE salesman_totals")
    database.create_tables()
    assert database.read("salesman_totals").isEmpty()
    assert collect_sorted_rows(outbox.read()) == collect_sorted_rows(sales)

    outbox.mark_published(get_pending_sales(sales, oldest=3))
    oldest = outbox.pending(oldest=2)
    assert collect_sorted_rows(oldest, "sale_id") == [("t4",), ("t5",)]
    assert not any(
        operator in get_query_plan(oldest)
        for operator in ("Sort", "Limit", "TakeOrdered")
    )
    pending = get_pending_sales(outbox.read())
    assert collect_sorted_rows(pending, "sale_id") == [("t4",), ("t5",), ("t6",)]
    assert "*Not(EqualTo(PUBLISHED,true))" in get_query_plan(pending)

    outbox.reset("it's")
    assert (
        collect_sorted_rows(outbox.read(), "source", "published")
        == [("it's", False)] * 6
    )


def test_results_are_mirrored_to_the_database(spark, database, folder):
    outbox = JdbcOutbox(database)
    mirror = partial(serving.mirror_batch, database)
    flow = SalesFlow(
        spark, Sources(outbox), f"{folder}/out", f"{folder}/state", after_batch=mirror
    )
    database.execute("INSERT INTO top_sales_per_city VALUES ('Stale', 'Bo', 'DB', 1)")
    for sales in (
        make_pending_sales_df(spark),
        make_pending_sales_df(spark, [("t7", "Reed", "Bo", "-12.50", "DB")]),
    ):
        outbox.insert_new(sales)
        leaderboards = flow.run()

    assert collect_sorted_rows(database.read("top_salesman_country")) == [
        (1, "Ada", "DB", 83.75)
    ]
    for name, result_table in leaderboards.tables.items():
        assert collect_sorted_rows(database.read(name)) == collect_sorted_rows(
            result_table.read().drop("exact_total")
        )
