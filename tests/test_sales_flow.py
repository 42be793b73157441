"""End-to-end tests of the sales jobs on live sources, covering failures, reruns and backfills."""

import json
from pathlib import Path

import pytest

from tallyflow.lineage.recorder import Dataset, LineageRecorder, LineageSettings
from tallyflow.lineage.runs import build_run_history
from tallyflow.plans.ingestion import Ingestion, IngestionCounts, Sources
from tallyflow.plans.processing import ProcessingJob
from tallyflow.plans.sales_flow import SalesFlow, get_served_leaderboards
from tallyflow.sales import serving
from tallyflow.sales.leaderboards import Leaderboards
from tallyflow.sources.event_log import FileEventLog
from tallyflow.sources.inbox import FolderInbox
from tests.shop import (
    CITY_LEADERS,
    COUNTRY_LEADER,
    CSV_FILE,
    TOTAL_AMOUNT,
    Shop,
    to_json_array,
    make_pending_sales_df,
)
from tests.support import collect_sorted_rows


@pytest.fixture
def shop(spark, tmp_path):
    return Shop(spark, tmp_path)


@pytest.fixture
def log(spark, folder):
    return FileEventLog(spark, f"{folder}/log")


def fail(*_):
    raise OSError("lost the connection")


def read_exported_records(folder, generation, ranking):
    batch_dirs = Path(folder, f"out/generation={generation}/exports", ranking).glob(
        "batch=*"
    )
    files = sorted(max(batch_dirs).glob("part-*"))
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def test_run_rerun_and_backfill(spark, shop, folder):
    flow = SalesFlow(spark, shop.sources, f"{folder}/out", f"{folder}/state")
    leaderboards = flow.run()
    assert collect_sorted_rows(leaderboards.city_leaders.read()) == CITY_LEADERS
    assert collect_sorted_rows(leaderboards.country_leader.read()) == [COUNTRY_LEADER]
    assert read_exported_records(folder, 0, "top_sales_per_city") == [
        dict(zip(("city", "salesman", "source", "totalAmount"), leader))
        for leader in CITY_LEADERS
    ]
    assert collect_sorted_rows(
        build_run_history(flow.lineage.events()), "job_name", "state"
    ) == [
        ("ingestion-cycle", "COMPLETE"),
        ("processing-stream", "COMPLETE"),
    ]

    # An incremental run ignores changes to already ingested records, but a backfill reads them.
    (shop.inbox / "workshop.csv").write_bytes(
        CSV_FILE.replace("64.00", "1.00").encode()
    )
    shop.feed.write_text(to_json_array([("w2", "Évry", "Cy", 5000)]))
    files_before_rerun = set(Path(folder, "out").rglob("*"))
    flow.run()
    assert set(Path(folder, "out").rglob("*")) == files_before_rerun

    flow.backfill()
    rebuilt_leaderboards = get_served_leaderboards(spark, f"{folder}/out")
    leaders = set(collect_sorted_rows(rebuilt_leaderboards.city_leaders.read()))
    assert {("Reed", "Cy", "DB", 19.75), ("Fort", "Eli", "FS", 64)} < leaders
    assert rebuilt_leaderboards.city_totals.read().count() == 10
    assert read_exported_records(folder, 1, "top_salesman_country") == [
        {"salesman": "Cy", "source": "WS", "totalAmount": 5000}
    ]
    assert (
        collect_sorted_rows(shop.outbox.read(), "source", "published")
        == [("DB", True)] * 6
    )


def test_exports_default_leader_when_there_are_no_sales(spark, folder):
    sources = Sources(inbox=FolderInbox(spark, f"{folder}/missing"))
    SalesFlow(spark, sources, f"{folder}/out", f"{folder}/state").run()
    assert read_exported_records(folder, 0, "top_sales_per_city") == []
    assert read_exported_records(folder, 0, "top_salesman_country") == [
        {"salesman": "", "source": "", "totalAmount": 0}
    ]


def test_interrupted_backfill_blocks_incremental_runs(spark, shop, folder, monkeypatch):
    flow = SalesFlow(spark, shop.sources, f"{folder}/out", f"{folder}/state")
    monkeypatch.setattr(shop.outbox, "reset", fail)
    with pytest.raises(OSError):
        flow.backfill()
    with pytest.raises(RuntimeError, match="backfill"):
        flow.run()


@pytest.mark.parametrize("failing_step", ["publish", "mark_published"])
def test_interrupted_cycle_resumes_with_same_records(
    spark, shop, log, folder, monkeypatch, failing_step
):
    def make_ingestion():
        return Ingestion(spark, shop.sources, log, f"{folder}/state")

    (shop.inbox / "cut.json").write_text("[{")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            log if failing_step == "publish" else shop.outbox, failing_step, fail
        )
        make_ingestion().run_cycle()
    assert shop.outbox.read().filter("published").isEmpty()

    shop.outbox.insert_new(
        make_pending_sales_df(spark, [("t7", "Fort", "Eli", "1", "DB")])
    )
    shop.feed.write_text(
        to_json_array([("w2", "Évry", "Cy", 1), ("t7", "Fort", "Eli", 1)])
    )
    assert make_ingestion().run_cycle() == {
        "db": IngestionCounts(6, 0),
        "file": IngestionCounts(8, 1),
        "http": IngestionCounts(2, 0),
    }
    assert collect_sorted_rows(
        shop.outbox.read().filter("NOT published"), "sale_id"
    ) == [("t7",)]
    assert make_ingestion().run_cycle() == {
        "db": IngestionCounts(1, 0),
        "file": IngestionCounts(0, 0),
        "http": IngestionCounts(1, 0),
    }

    assert collect_sorted_rows(log.read_sales().groupBy("batch").sum("amount")) == [
        (1, TOTAL_AMOUNT),
        (2, 2),
    ]
    assert collect_sorted_rows(
        make_ingestion().quarantine.read(), "origin", "reason"
    ) == [("cut.json", "not_array")]
    events_df = make_ingestion().lineage.events()
    assert events_df.filter("event_type = 'FAIL'").count() == 1
    assert (
        collect_sorted_rows(build_run_history(events_df), "state")
        == [("COMPLETE",)] * 2
    )


def test_row_limited_cycle_ingests_oldest_rows_first(spark, shop, log, folder):
    Ingestion(
        spark, Sources(shop.outbox), log, f"{folder}/state", max_table_rows=4
    ).drain()
    published = collect_sorted_rows(log.read_sales(), "batch", "sale_id")
    assert published == [
        (1, "t1"),
        (1, "t2"),
        (1, "t3"),
        (1, "t4"),
        (2, "t5"),
        (2, "t6"),
    ]


def test_partially_written_batch_is_applied_exactly_once(
    spark, log, folder, monkeypatch
):
    def make_job():
        return ProcessingJob(spark, f"{folder}/state", log.dataset)

    sales = [
        ("a", "X", "Ada", "100", "DB"),
        ("b", "X", "Bo", "80", "DB"),
        ("c", "Y", "Cy", "1", "DB"),
    ]
    log.publish(make_pending_sales_df(spark, sales), "till", 0)
    make_job().catch_up(log.stream())

    log.publish(
        make_pending_sales_df(spark, [("refund", "X", "Ada", "-50", "DB")]), "till", 1
    )
    failing_job = make_job()
    monkeypatch.setattr(failing_job.boards.city_leaders, "upsert", fail)
    with pytest.raises(Exception, match="lost the connection"):
        failing_job.catch_up(log.stream())
    job = make_job()
    job.catch_up(log.stream())

    assert collect_sorted_rows(job.boards.city_leaders.read()) == [
        ("X", "Bo", "DB", 80),
        ("Y", "Cy", "DB", 1),
    ]
    assert collect_sorted_rows(job.boards.country_leader.read()) == [
        (1, "Bo", "DB", 80)
    ]
    assert collect_sorted_rows(job.boards.city_totals.written_in(1)) == [
        ("X", "Ada", "DB", 50, 50)
    ]
    assert collect_sorted_rows(job.boards.city_leaders.written_in(1), "city") == [
        ("X",)
    ]
    states = collect_sorted_rows(build_run_history(job.lineage.events()), "state")
    assert states == [("COMPLETE",), ("COMPLETE",), ("FAIL",)]


def test_fractional_cents_accumulate_across_batches(spark, folder):
    leaderboards = Leaderboards(spark, folder)
    sale_df = spark.sql("SELECT 'Ada' AS salesman, 'DB' AS source, 0.002 AS amount")
    for batch_id in range(3):
        leaderboards.add_to_country(sale_df, batch_id)
    served_df = serving.build_country_record(leaderboards.country_leader.read())
    assert collect_sorted_rows(served_df, "total_amount") == [(0.01,)]


def test_lineage_ignores_write_errors_and_can_be_disabled(spark, tmp_path):
    (tmp_path / "file").write_text("")
    unwritable = LineageRecorder(spark, str(tmp_path / "file" / "lineage"))
    disabled = LineageRecorder(
        spark, str(tmp_path / "lineage"), LineageSettings(enabled=False)
    )
    for recorder in (unwritable, disabled):
        with recorder.run("job", [Dataset("db", "in")], []):
            pass
    assert [path.name for path in tmp_path.iterdir()] == ["file"]
