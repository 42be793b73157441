"""Sales jobs and reports over the recorded tables in `data_dir`.

Jobs that write tables store them under `output`, or in a new folder in shared storage by default.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, explode, lit, row_number, size, struct, when

from tallyflow.operators.frames import union_all
from tallyflow.operators.merge import diff_by_key
from tallyflow.operators.ordered import numbered
from tallyflow.sales import (
    audits,
    cities,
    csv_lines,
    feed_rules,
    history,
    inbox_rules,
    publishing,
    rankings,
    serving,
    table_rules,
)
from tallyflow.sales.events import (
    SALE_COLUMNS,
    decode_events,
    is_accepted,
    logged_sales,
    fill_missing_keys,
)
from tallyflow.sales.json_arrays import parse_json_files
from tallyflow.sales.leaderboards import Leaderboards, upsert_totals
from tallyflow.sales.loading import load_sales
from tallyflow.sales.rankings import CITY_SALESMAN_SOURCE_KEYS, SALESMAN_SOURCE_KEYS
from tallyflow.sales.records import (
    SALE_VALUE_COLUMNS,
    filter_rejects,
    filter_valid_sales,
)
from tallyflow.session import run_concurrently
from tallyflow.sources.event_log import FileEventLog
from tallyflow.sources.feed import RecordedFeed
from tallyflow.sources.inbox import RecordedInbox, RestoredInbox
from tallyflow.sources.outbox import ParquetOutbox
from tallyflow.sources.recorded import load, load_or_empty, load_repartitioned
from tallyflow.storage.tables import store
from tallyflow.storage.workspace import (
    materialize,
    resolve_empty_work_folder,
    resolve_work_folder,
)

# Rankings


def top_sales_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top (salesman, source) pair in each city by all-time total."""
    return rankings.city_leaders(
        rankings.aggregate_totals(
            _load_table_sales(spark, data_dir), CITY_SALESMAN_SOURCE_KEYS
        )
    )


def top_salesman_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top (salesman, source) pair across all sales."""
    return rankings.country_leader(
        rankings.aggregate_totals(
            _load_table_sales(spark, data_dir), SALESMAN_SOURCE_KEYS
        )
    )


def city_sales_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the table of all-time totals per city, salesman and source."""
    totals = rankings.aggregate_totals(
        _load_table_sales(spark, data_dir), CITY_SALESMAN_SOURCE_KEYS
    )
    return store(totals, f"{resolve_work_folder(spark, output)}/city_sales_totals")


def salesman_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the table of all-time totals per salesman and source."""
    totals = rankings.aggregate_totals(
        _load_table_sales(spark, data_dir), SALESMAN_SOURCE_KEYS
    )
    return store(totals, f"{resolve_work_folder(spark, output)}/salesman_totals")


def salesman_ranking_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank salesmen by their total across sources, which the leaderboards keep separate."""
    return rankings.rank_across_sources(_load_table_sales(spark, data_dir))


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that the rankings treat as separate cities."""
    return cities.find_spelling_variants(load(spark, data_dir, "sales_source"))


def approx_city_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct salesman count and amount percentiles for each city."""
    return cities.compute_approximate_profile(load(spark, data_dir, "sales_source"))


# Stored result tables. These jobs load the published sales (batch 0) and then merge the pending
# sales (batch 1), so `output` must be empty.


def upsert_city_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert pending sales into the city totals, replay the upsert, and report the changes."""
    published, pending = _load_published_and_pending(spark, data_dir)
    table = Leaderboards(spark, resolve_empty_work_folder(spark, output)).city_totals
    upsert_totals(table, published, 0)
    upsert_totals(table, pending, 1)
    table.upsert(table.written_in(1))

    action = (
        when(col("before").isNull(), "inserted")
        .when(col("written"), "updated")
        .otherwise("kept")
    )
    return table.effect_since(1).select(
        *CITY_SALESMAN_SOURCE_KEYS,
        col("before.total_amount").alias("previous_total"),
        "after.total_amount",
        action.alias("action"),
    )


def upsert_salesman_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert pending sales into the salesman totals, refresh the leader, and replay the upsert."""
    published, pending = _load_published_and_pending(spark, data_dir)
    boards = Leaderboards(spark, resolve_empty_work_folder(spark, output))
    boards.add_to_country(published, 0)
    boards.add_to_country(pending, 1)
    boards.salesman_totals.upsert(boards.salesman_totals.written_in(1))

    salesman_source_key = struct(*SALESMAN_SOURCE_KEYS)
    old_leader = (
        boards.country_leader.read(before=1).select(salesman_source_key).scalar()
    )
    new_leader = boards.country_leader.read().select(salesman_source_key).scalar()
    return boards.salesman_totals.effect_since(1).select(
        *SALESMAN_SOURCE_KEYS,
        col("before.total_amount").alias("previous_total"),
        "after.total_amount",
        salesman_source_key.eqNullSafe(old_leader).alias("was_leader"),
        salesman_source_key.eqNullSafe(new_leader).alias("is_leader"),
    )


def refresh_city_leaders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Re-rank only the cities with pending sales, and return the old and new leaders."""
    published, pending = _load_published_and_pending(spark, data_dir)
    boards = Leaderboards(spark, resolve_empty_work_folder(spark, output))
    boards.add_to_cities(published, 0)
    boards.add_to_cities(pending, 1)
    return boards.city_leaders.effect_since(1).selectExpr(
        "city",
        "written AS touched",
        "after.*",
        "before.salesman AS previous_salesman",
        "before.source AS previous_source",
    )


def serve_city_leaders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute city leaders from the event log and export them as JSON records sorted by city."""
    folder = resolve_work_folder(spark, output)
    boards = Leaderboards(spark, f"{folder}/tables")
    totals = rankings.aggregate_totals(
        _load_logged_sales(spark, data_dir), CITY_SALESMAN_SOURCE_KEYS
    )
    boards.city_leaders.replace(rankings.city_leaders(totals))
    records = serving.build_city_records(boards.city_leaders.read())
    _, numbered_records = run_concurrently(
        spark,
        lambda: serving.export_city_ranking(boards, f"{folder}/exports"),
        lambda: numbered(records, ["city"], "row_no"),
    )
    return numbered_records.select(
        "city", "row_no", *SALESMAN_SOURCE_KEYS, "total_amount", "record_json"
    )


def serve_country_leader(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the event log's top (salesman, source) pair as one JSON record."""
    folder = resolve_work_folder(spark, output)
    boards = Leaderboards(spark, f"{folder}/tables")
    totals = rankings.aggregate_totals(
        _load_logged_sales(spark, data_dir), SALESMAN_SOURCE_KEYS
    )
    boards.country_leader.replace(rankings.country_leader(totals))
    serving.export_country_ranking(boards, f"{folder}/exports")
    return serving.build_country_record(boards.country_leader.read())


# Inbox ingestion


def inbox_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify each file version as CSV, JSON or skipped."""
    versions = load_or_empty(spark, data_dir, "inbox_files")
    handled_files = (
        versions.filter(~inbox_rules.is_nested()).select("file_name").distinct()
    )
    store(handled_files, f"{resolve_work_folder(spark, output)}/handled_files")
    return inbox_rules.classify_file_versions(versions)


def csv_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the inbox's CSV files into sales and quarantine rejected lines."""
    versions = load(spark, data_dir, "inbox_files").filter(inbox_rules.is_csv())
    files = RestoredInbox(versions).unpack().new_files()
    sales = _quarantine_rejects(
        csv_lines.parse_csv_records(files.csv), resolve_work_folder(spark, output)
    )
    return _select_with_file_position(sales, "line_no", "given_id", *SALE_COLUMNS)


def json_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the inbox's JSON files into sales and quarantine invalid records."""
    versions = load(spark, data_dir, "inbox_files").filter(inbox_rules.is_json())
    files = RestoredInbox(versions).unpack().new_files()
    sales = _quarantine_rejects(
        parse_json_files(files.json), resolve_work_folder(spark, output)
    )
    return _select_with_file_position(sales, "element_no", "given_id", *SALE_COLUMNS)


def csv_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine every rejected CSV line with its raw text, partitioned by reason."""
    rejects = filter_rejects(_load_csv_records(spark, data_dir)).filter(
        col("record_no") > 0
    )
    lines = _select_with_file_position(
        rejects, "line_no", "reason", "raw"
    ).withColumnRenamed("raw", "raw_line")
    return store(
        lines,
        f"{resolve_work_folder(spark, output)}/quarantine",
        partition_by=["reason"],
    )


def csv_salvage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the valid sales that ingestion skipped after a line with an invalid amount."""
    log = FileEventLog(spark, f"{resolve_work_folder(spark, output)}/event_log")
    sales = publishing.publish_recovered_sales(_load_csv_records(spark, data_dir), log)
    return _select_with_file_position(sales, "line_no", "given_id", *SALE_VALUE_COLUMNS)


# HTTP feed ingestion


def http_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate feed sales by id, keeping the first, and quarantine invalid records."""
    feed = RecordedFeed(load_repartitioned(spark, data_dir, "feed_polls"))
    records = feed_rules.get_deduplicated_records(feed.responses())
    return _quarantine_rejects(records, resolve_work_folder(spark, output)).select(
        "sale_id",
        feed_rules.poll_id(),
        col("record_no").alias("element_no"),
        *SALE_VALUE_COLUMNS,
    )


def feed_poll_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome and element counts of each feed poll."""
    return feed_rules.audit_polls(load_repartitioned(spark, data_dir, "feed_polls"))


def feed_ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed sales that were corrected after being included in the totals."""
    return feed_rules.find_ignored_corrections(
        load_repartitioned(spark, data_dir, "feed_polls")
    )


# Cross-source queries


def normalize_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the table, file and feed sales under a common schema, without publishing them."""
    records = union_all(
        table_rules.to_ingestion_records(_load_table_sales(spark, data_dir)),
        inbox_rules.file_records(_load_recorded_files(spark, data_dir)),
        feed_rules.get_deduplicated_records(
            load_repartitioned(spark, data_dir, "feed_polls")
        ),
    )
    return filter_valid_sales(records).select(
        "channel", "origin", "record_no", "given_id", *SALE_COLUMNS
    )


def cross_source_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sale ids in the combined table, file and feed sales."""
    return audits.find_duplicate_ids(normalize_sales(spark, data_dir))


# Sales table


def outbox_publish_oldest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_size: int = table_rules.OUTBOX_BATCH_SIZE,
) -> DataFrame:
    """Publish one batch of the oldest pending sales, then mark only those rows as published."""
    folder = resolve_work_folder(spark, output)
    table = load(spark, data_dir, "sales_source")
    outbox = ParquetOutbox.working_copy(table, f"{folder}/sales_source")
    log = FileEventLog(spark, f"{folder}/event_log")
    sales = _cast_to_stored_amount(publishing.publish_oldest(outbox, log, batch_size))
    batch_window = Window.partitionBy("channel").orderBy(*table_rules.OUTBOX_ORDER)
    return sales.select(
        "sale_id", row_number().over(batch_window).alias("send_no"), *SALE_VALUE_COLUMNS
    )


def outbox_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the pending backlog into publish batches and compute control totals for each."""
    return table_rules.summarize_backlog_batches(load(spark, data_dir, "sales_source"))


def event_log_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the whole sales table to an event log and read it back."""
    log = FileEventLog(spark, f"{resolve_work_folder(spark, output)}/event_log")
    log.publish(_load_table_sales(spark, data_dir), producer="export", batch_id=0)
    return _cast_to_stored_amount(log.read_sales()).select(
        "event_key", "event_value", *SALE_VALUE_COLUMNS
    )


def load_source_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert logged sales that have a new id and satisfy the sales table's column constraints."""
    folder = resolve_work_folder(spark, output)
    table = load(spark, data_dir, "sales_source")
    outbox = ParquetOutbox.working_copy(table, f"{folder}/sales_source")
    existing = outbox.read()
    load_sales(
        outbox,
        _load_decoded_sales(spark, data_dir),
        "log_offset",
        f"{folder}/quarantine",
    )
    return union_all(
        existing.withColumn("inserted", lit(False)),
        outbox.last_inserted().withColumn("inserted", lit(True)),
    )


def check_constraints(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate logged sales against the sales table's constraints and return the violations."""
    folder = resolve_work_folder(spark, output)
    sales = materialize(_load_decoded_sales(spark, data_dir))
    checked_sales = table_rules.with_constraint_violations(sales, order="log_offset")
    outcome = when(size("broken_rules") == 0, "valid").otherwise("violation")
    stored = store(
        checked_sales.withColumn("outcome", outcome), f"{folder}/checked", ["outcome"]
    )
    violations = stored.filter(col("outcome") == "violation")
    return violations.select(
        "log_offset", explode("broken_rules").alias("rule"), "sale_id"
    )


# Event log


def decode_sale_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode and validate every event in the log, and quarantine rejected events."""
    decoded = fill_missing_keys(
        decode_events(load_repartitioned(spark, data_dir, "sales_log"))
    )
    routed_events = decoded.select(
        "log_offset",
        "verdict",
        *SALE_COLUMNS,
        when(~is_accepted(), col("event_value")).alias("event_value"),
        when(is_accepted(), "sales").otherwise("quarantine").alias("destination"),
    )
    stored = store(
        routed_events,
        f"{resolve_work_folder(spark, output)}/decoded",
        partition_by=["destination"],
    )
    return stored.drop("event_value", "destination")


def running_totals_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city-level and country-level running totals after each logged sale."""
    return history.compute_running_totals(_load_logged_sales(spark, data_dir))


def city_leader_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every city leader change, including those caused by the leader's own refunds."""
    return history.find_leader_changes(_load_logged_sales(spark, data_dir))


def reconcile_outbox_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lost events, sent rows not marked as published, mismatches and log-only events."""
    table = load(spark, data_dir, "sales_source")
    return audits.reconcile_table_with_log(
        table, load_repartitioned(spark, data_dir, "sales_log")
    )


def reconcile_city_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the totals of the table's published rows (old) with those of the event log (new)."""
    published, _ = _load_published_and_pending(spark, data_dir)
    datasets = (published, _load_logged_sales(spark, data_dir))
    return diff_by_key(
        *[
            rankings.aggregate_totals(sales, CITY_SALESMAN_SOURCE_KEYS)
            for sales in datasets
        ],
        CITY_SALESMAN_SOURCE_KEYS,
    ).selectExpr(
        *CITY_SALESMAN_SOURCE_KEYS,
        "old.total_amount AS table_total",
        "new.total_amount AS log_total",
        "status",
    )


def redelivery_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much at-least-once delivery inflates each total."""
    return audits.compute_redelivery_overcount(load(spark, data_dir, "sales_log"))


def sales_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag between event time and log append time, per source and day."""
    return audits.compute_arrival_lag(_load_logged_sales(spark, data_dir))


def _load_table_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_rules.table_sales(load(spark, data_dir, "sales_source"))


def _load_published_and_pending(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    table = load(spark, data_dir, "sales_source")
    return table_rules.get_published_sales(table), table_rules.get_pending_sales(table)


def _load_logged_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return logged_sales(load_repartitioned(spark, data_dir, "sales_log"))


def _load_decoded_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accepted sales from the event log, leaving missing fields null."""
    decoded = decode_events(load_repartitioned(spark, data_dir, "sales_log"))
    return decoded.filter(is_accepted()).select("log_offset", *SALE_COLUMNS)


def _load_recorded_files(spark: SparkSession, data_dir: str) -> inbox_rules.SalesFiles:
    return RecordedInbox(load(spark, data_dir, "inbox_files")).new_files()


def _load_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_lines.parse_csv_records(_load_recorded_files(spark, data_dir).csv)


def _quarantine_rejects(records: DataFrame, folder: str) -> DataFrame:
    """Write sales and rejects to separate partitions in one pass, and return the sales."""
    destination = when(col("reason").isNull(), "sales").otherwise("quarantine")
    routed_records = records.withColumn("destination", destination)
    stored = store(routed_records, f"{folder}/records", partition_by=["destination"])
    return stored.filter(col("destination") == "sales")


def _select_with_file_position(
    records: DataFrame, position_alias: str, *columns: str
) -> DataFrame:
    return records.selectExpr(
        "origin AS file_name", f"record_no AS {position_alias}", *columns
    )


def _cast_to_stored_amount(sales: DataFrame) -> DataFrame:
    return sales.withColumn(
        "amount", col("amount").cast(table_rules.STORED_AMOUNT_TYPE)
    )
