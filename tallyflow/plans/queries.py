"""End-to-end sales jobs that run against the recorded tables in `data_dir`.

Each job stores its logs, state and tables under `output`, or in a new folder on shared storage.
"""

from contextlib import suppress
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyflow.functions.amounts import ROUNDED_TOTAL_TYPE, exact_sum, round_to_cents
from tallyflow.lineage.recorder import Dataset
from tallyflow.operators.frames import create_literal_df, union_all
from tallyflow.plans import processing
from tallyflow.plans.ingestion import Ingestion, Sources
from tallyflow.plans.intake_streams import FeedStream, InboxStream
from tallyflow.plans.processing import ProcessingJob
from tallyflow.plans.rehearsal import prepare_sources
from tallyflow.plans.sales_flow import SalesFlow
from tallyflow.plans.stages import measure_stages
from tallyflow.sales import publishing, rankings, serving
from tallyflow.sales.csv_lines import parse_csv_records
from tallyflow.sales.events import SALE_COLUMNS, logged_sales
from tallyflow.sales.rankings import CITY_SALESMAN_SOURCE_KEYS, SALESMAN_SOURCE_KEYS
from tallyflow.sales.records import CHANNELS
from tallyflow.session import run_concurrently
from tallyflow.sources.event_log import FileEventLog
from tallyflow.sources.feed import RecordedFeed
from tallyflow.sources.inbox import RecordedInbox, RestoredInbox
from tallyflow.sources.outbox import ParquetOutbox
from tallyflow.sources.recorded import load, load_repartitioned
from tallyflow.storage.workspace import resolve_empty_work_folder, resolve_work_folder
from tallyflow.streaming.jobs import AggregateJob
from tallyflow.streaming.progress import ProgressMonitor
from tallyflow.streaming.replay import Replay, compute_batch_bounds, compute_midpoint

_RECORDED_LOG = Dataset("recorded", "sales_log")


class _InjectedFailure(Exception):
    """Raised to simulate a job crash at the worst-case point for recovery."""


def ingest_cycle(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the table, inbox and feed, and return the events published to the log."""
    folder = resolve_work_folder(spark, output)
    log = FileEventLog(spark, f"{folder}/event_log")
    Ingestion(
        spark, prepare_sources(spark, data_dir, folder), log, f"{folder}/ingestion"
    ).drain()
    return log.read_sales().select(
        "channel", "origin", "record_no", "given_id", *SALE_COLUMNS
    )


def ingest_resume(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_cycle_until: datetime = datetime(2026, 6, 20, tzinfo=UTC),
) -> DataFrame:
    """Simulate crash recovery and return event counts and amounts by ingestion cycle and channel.

    The first cycle reads the earlier part of each source. The second reads the rest, fails after
    publishing to the log but before committing, and is retried. The third finds no new records.
    Each run uses a new job instance that relies only on persisted state.
    """
    folder = resolve_empty_work_folder(spark, output)
    table = load(spark, data_dir, "sales_source")
    files = load(spark, data_dir, "inbox_files")
    polls = load_repartitioned(spark, data_dir, "feed_polls")
    log = FileEventLog(spark, f"{folder}/event_log")
    is_before_cutoff = col("event_time") < first_cycle_until
    outbox = ParquetOutbox.working_copy(
        table.filter(is_before_cutoff), f"{folder}/sales_source"
    )

    def build_job(files: DataFrame, polls: DataFrame) -> Ingestion:
        sources = Sources(outbox, RecordedInbox(files), RecordedFeed(polls))
        return Ingestion(spark, sources, log, f"{folder}/ingestion")

    build_job(
        _filter_first_half(files, "file_id"), _filter_first_half(polls, "poll_id")
    ).run_cycle()
    outbox.insert_new(table.filter(~is_before_cutoff))
    with suppress(_InjectedFailure):
        build_job(files, polls).run_cycle(after_publish=_inject_failure)
    build_job(files, polls).run_cycle()
    build_job(files, polls).run_cycle()

    cycle_channels = [
        (cycle_no, channel) for cycle_no in (1, 2, 3) for channel in CHANNELS
    ]
    return (
        union_all(
            log.read_sales(),
            create_literal_df(spark, cycle_channels, "batch bigint, channel string"),
        )
        .groupBy(col("batch").cast("int").alias("cycle_no"), "channel")
        .agg(count("verdict").alias("events"), exact_sum("amount").alias("amount"))
    )


def shared_event_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate five producers sharing one event log, and aggregate the events each published.

    The inbox and feed cycles are interleaved. The inbox, feed and recovered-sales producers start
    with half of their input. The inbox job fails after publishing but before committing, and the
    feed job continues.
    """
    folder = resolve_work_folder(spark, output)
    files = load(spark, data_dir, "inbox_files")
    polls = load_repartitioned(spark, data_dir, "feed_polls")
    log = FileEventLog(spark, f"{folder}/event_log")

    def build_job(producer: str, sources: Sources) -> Ingestion:
        return Ingestion(spark, sources, log, f"{folder}/{producer}", producer=producer)

    def publish_table() -> None:
        table = load(spark, data_dir, "sales_source")
        outbox = ParquetOutbox.working_copy(table, f"{folder}/sales_source")
        publishing.publish_oldest(outbox, log)
        build_job("table", Sources(outbox)).drain()

    def publish_files_and_feed() -> None:
        inbox_sources = Sources(inbox=inboxes[0])
        feed = RecordedFeed(_filter_first_half(polls, "poll_id"))
        with suppress(_InjectedFailure):
            build_job("inbox", inbox_sources).run_cycle(after_publish=_inject_failure)
        build_job("feed", Sources(feed=feed)).run_cycle()
        build_job("inbox", inbox_sources).run_cycle()
        build_job("inbox", Sources(inbox=inboxes[1])).run_cycle()
        build_job("feed", Sources(feed=RecordedFeed(polls))).run_cycle()

    def publish_recovered() -> None:
        for inbox in inboxes:
            publishing.publish_recovered_sales(
                parse_csv_records(inbox.new_files().csv), log
            )

    inboxes = [
        RecordedInbox(_filter_first_half(files, "file_id")),
        RecordedInbox(files),
    ]
    run_concurrently(spark, publish_table, publish_files_and_feed, publish_recovered)
    return (
        log.read_sales()
        .groupBy("producer", *CITY_SALESMAN_SOURCE_KEYS)
        .agg(count("*").alias("events"), exact_sum("amount").alias("amount"))
    )


def sales_end_to_end(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline from the three sources to the exports, and return both leaderboards."""
    leaderboards = _build_sales_flow(
        spark, data_dir, resolve_work_folder(spark, output)
    ).run()
    city_leaders = leaderboards.city_leaders.read().select(
        lit("city").alias("board"), "*"
    )
    country_leader = serving.get_leader_or_default(leaderboards.country_leader.read())
    return union_all(
        city_leaders,
        country_leader.withColumns({"board": lit("country"), "city": lit("")}),
    )


def reprocess_all(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill all four result tables from scratch, ignoring earlier results under `output`."""
    return (
        _build_sales_flow(spark, data_dir, resolve_work_folder(spark, output))
        .backfill()
        .read_all()
    )


def stage_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish and return input and output metrics for each stage."""
    return measure_stages(
        load(spark, data_dir, "sales_source"),
        load(spark, data_dir, "inbox_files"),
        load_repartitioned(spark, data_dir, "feed_polls"),
        load_repartitioned(spark, data_dir, "sales_log"),
        resolve_work_folder(spark, output),
    )


def stream_leaderboards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the event log through the processing job and return the four result tables."""
    folder = resolve_work_folder(spark, output)
    replay = Replay.evenly(
        load(spark, data_dir, "sales_log"), folder, col("log_offset")
    )
    return replay.play(ProcessingJob(spark, folder, _RECORDED_LOG)).boards.read_all()


def stream_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate a restart and return the halfway and final totals per salesman and source.

    The last completed batch is redelivered to the restarted job, as happens when a stream stops
    after writing its tables but before committing its checkpoint.
    """
    folder = resolve_empty_work_folder(spark, output)
    log = load(spark, data_dir, "sales_log")
    offset = col("log_offset")
    midpoint = compute_midpoint(log, "log_offset")
    replay = Replay(log, folder, offset, [midpoint])

    stopped_job = replay.play(ProcessingJob(spark, folder, _RECORDED_LOG), waves=[0])
    last_batch_id = stopped_job.boards.salesman_totals.last_batch_id()
    restarted_job = ProcessingJob(spark, folder, _RECORDED_LOG)
    if last_batch_id >= 0:
        restarted_job.apply_batch(log.filter(offset <= midpoint), last_batch_id)
    totals = replay.play(restarted_job, waves=[1]).boards.salesman_totals

    totals_at_stop = totals.read(before=last_batch_id + 1)
    totals_at_stop = totals_at_stop.select(
        *SALESMAN_SOURCE_KEYS, col("total_amount").alias("total_at_stop")
    )
    joined_totals = totals.read().join(
        totals_at_stop, list(SALESMAN_SOURCE_KEYS), "left"
    )
    return joined_totals.select(*SALESMAN_SOURCE_KEYS, "total_at_stop", "total_amount")


def stream_city_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute totals per city, salesman and source with a streaming aggregation over the log."""
    folder = resolve_work_folder(spark, output)
    replay = _build_log_replay(spark, data_dir, folder)
    return replay.play(
        _build_totals_job(spark, folder, CITY_SALESMAN_SOURCE_KEYS)
    ).table.read()


def stream_salesman_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute totals per salesman and source with a streaming aggregation, across a restart."""
    folder = resolve_work_folder(spark, output)
    replay = _build_log_replay(spark, data_dir, folder)
    return replay.play_with_restart(
        lambda: _build_totals_job(spark, folder, SALESMAN_SOURCE_KEYS)
    ).table.read()


def stream_progress_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sample the processing job's health, throughput, batch duration, state size and backlog."""
    folder = resolve_work_folder(spark, output)
    log = load(spark, data_dir, "sales_log")
    replay = Replay.evenly(log, folder, col("log_offset"))
    log_size = log.count()
    job = ProcessingJob(spark, folder, _RECORDED_LOG)
    state_size = job.boards.state_size
    monitor = ProgressMonitor(
        spark, f"{folder}/progress", processing.JOB_NAME, state_size
    )
    with job.running(replay.stream()) as query:
        for batch_index in replay.waves:
            replay.release(batch_index)
            query.processAllAvailable()
            monitor.sample(query, log_size)
    job_label = col("series_labels")["job"].alias("job")
    return monitor.table.read().select(
        "sampled_at", job_label, "metric", "sample_value"
    )


def stream_files_once(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream inbox files from a watched folder and return the sale count and amount per file name.

    Files arrive in three batches: before the job starts, while it runs, and while it is stopped
    before a restart. Later versions overwrite earlier ones.
    """
    folder = resolve_work_folder(spark, output)
    log = FileEventLog(spark, f"{folder}/event_log")
    file_versions = load(spark, data_dir, "inbox_files")
    file_id = col("file_id")
    inbox = RestoredInbox(file_versions)
    first_bound, second_bound = compute_batch_bounds(file_versions, file_id, waves=3)
    job = InboxStream(spark, folder, log, inbox.unpack(file_id <= first_bound))
    with job.running(inbox.watch()) as query:
        query.processAllAvailable()
        inbox.unpack(file_id.between(first_bound + 1, second_bound))
        query.processAllAvailable()
    InboxStream(spark, folder, log, inbox.unpack(file_id > second_bound)).catch_up(
        inbox.watch()
    )

    processed_files = file_versions.select("file_name", file_id).join(
        job.seen.read(), "file_name", "left_semi"
    )
    published_sales = log.read_sales().select(
        col("origin").alias("file_name"), "amount"
    )
    return (
        union_all(processed_files, published_sales)
        .groupBy("file_name")
        .agg(
            F.min("file_id").alias("file_id"),
            count("amount").alias("sales"),
            exact_sum("amount").alias("amount"),
        )
    )


def stream_dedup_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream overlapping feed polls across a restart, and aggregate sales deduplicated by id."""
    folder = resolve_work_folder(spark, output)
    log = FileEventLog(spark, f"{folder}/event_log")
    replay = Replay.evenly(load(spark, data_dir, "feed_polls"), folder, col("poll_id"))
    replay.play_with_restart(lambda: FeedStream(spark, folder, log))
    return (
        log.read_sales()
        .groupBy(*CITY_SALESMAN_SOURCE_KEYS)
        .agg(
            count("*").alias("sales"),
            round_to_cents(F.sum("amount")).alias("total_amount"),
        )
    )


def _inject_failure() -> None:
    raise _InjectedFailure


def _build_sales_flow(spark: SparkSession, data_dir: str, folder: str) -> SalesFlow:
    sources = prepare_sources(spark, data_dir, folder)
    return SalesFlow(spark, sources, output=f"{folder}/output", state=f"{folder}/state")


def _filter_first_half(df: DataFrame, id_column: str) -> DataFrame:
    return df.filter(col(id_column) <= compute_midpoint(df, id_column))


def _build_log_replay(spark: SparkSession, data_dir: str, folder: str) -> Replay:
    return Replay.evenly(
        load_repartitioned(spark, data_dir, "sales_log"), folder, col("log_offset")
    )


def _build_totals_job(
    spark: SparkSession, folder: str, keys: tuple[str, ...]
) -> AggregateJob:
    schema = ", ".join(
        [*(f"{key} string" for key in keys), f"total_amount {ROUNDED_TOTAL_TYPE}"]
    )
    return AggregateJob(
        spark,
        folder,
        lambda log: rankings.aggregate_totals(logged_sales(log), keys),
        schema,
        keys,
    )
