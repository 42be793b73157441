"""Command-line interface. See `python -m tallyflow --help`."""

import argparse
import inspect
import json
import logging
import os
import time
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession

from tallyflow import catalog
from tallyflow.lineage.recorder import LineageRecorder, LineageSettings
from tallyflow.plans import ingestion, processing
from tallyflow.plans.ingestion import Ingestion, Sources
from tallyflow.plans.processing import ProcessingJob
from tallyflow.plans.sales_flow import SalesFlow, get_served_leaderboards
from tallyflow.sales import serving
from tallyflow.sales.loading import load_sales
from tallyflow.sales.records import TABLE_SOURCE
from tallyflow.session import build_session
from tallyflow.sources.event_log import EventLog, FileEventLog, KafkaEventLog
from tallyflow.sources.feed import HttpFeed
from tallyflow.sources.inbox import FolderInbox
from tallyflow.sources.jdbc import Database, JdbcOutbox
from tallyflow.sources.outbox import Outbox, ParquetOutbox
from tallyflow.streaming.progress import ProgressMonitor

_CREDENTIAL_ENV_VARS = {
    "user": "TALLYFLOW_DB_USER",
    "password": "TALLYFLOW_DB_PASSWORD",
}

_log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "inbox" in args and not (args.table or args.inbox or args.feed):
        parser.error("give at least one of --table, --inbox and --feed")
    if args.command == "list":
        for name, entry in catalog.discover_queries().items():
            print(f"{entry.area:<11}{name:<30}{entry.summary}")
        return
    spark = SparkSession.getActiveSession() or build_session(
        f"tallyflow {args.command}"
    )
    args.handler(spark, args)


def _build_parser() -> argparse.ArgumentParser:
    sources = argparse.ArgumentParser(add_help=False)
    sources.add_argument(
        "--table", help="the sales table: a JDBC URL or a folder made by `load`"
    )
    sources.add_argument(
        "--inbox", help="the folder into which CSV and JSON files are dropped"
    )
    sources.add_argument(
        "--feed", action="append", help="a feed's URL; may be repeated"
    )
    sources.add_argument(
        "--max-table-rows", type=int, help="table rows per cycle (default: all)"
    )
    state = argparse.ArgumentParser(add_help=False)
    state.add_argument(
        "--state", required=True, help="the folder for progress and lineage"
    )
    state.add_argument(
        "--no-lineage", action="store_true", help="record no lineage events"
    )
    defaults = LineageSettings()
    state.add_argument(
        "--lineage-namespace", default=defaults.namespace, help="this site's name"
    )
    state.add_argument(
        "--lineage-producer", default=defaults.producer, help="a URI for this sender"
    )
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output", required=True, help="the folder of the result tables"
    )
    mirror = argparse.ArgumentParser(add_help=False)
    mirror.add_argument(
        "--results-db", help="a JDBC URL to keep the result tables in as well"
    )
    log = argparse.ArgumentParser(add_help=False)
    log.add_argument(
        "--log", required=True, help="the event log's folder, or its Kafka topic"
    )
    log.add_argument("--kafka", help="Kafka's bootstrap servers")
    schedule = argparse.ArgumentParser(add_help=False)
    schedule.add_argument(
        "--every", type=int, help="keep running, with so many seconds in between"
    )

    parser = argparse.ArgumentParser(prog="tallyflow")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(handler=handler)
        return subparser

    add_command("run", _run, sources, state, output, mirror, schedule)
    backfill = add_command("backfill", _backfill, sources, state, output, mirror)
    backfill.add_argument(
        "--keep-sources", action="store_true", help="keep the table's own tags"
    )
    add_command("ingest", _ingest, sources, state, log, schedule).add_argument(
        "--producer",
        default=ingestion.DEFAULT_PRODUCER,
        help="this job's name in a shared log",
    )
    add_command("process", _process, state, log, output, mirror, schedule)
    add_command("create-tables", _create_tables).add_argument("url", help="a JDBC URL")
    load = add_command("load", _load)
    load.add_argument("sales", help="Parquet files with the six columns of a sale")
    load.add_argument(
        "--table", required=True, help="the sales table: a JDBC URL or a folder"
    )
    load.add_argument(
        "--quarantine", required=True, help="the folder for sales that do not fit"
    )
    add_command("top-sales-per-city", _print_city_ranking, output)
    add_command("top-salesman-country", _print_country_ranking, output)
    report = add_command("report", _report)
    report.add_argument(
        "name", choices=catalog.discover_queries(), metavar="NAME", help="see `list`"
    )
    report.add_argument(
        "--data", required=True, help="the folder of the recorded tables"
    )
    report.add_argument("--set", action="append", default=[], metavar="PARAMETER=VALUE")
    report.add_argument(
        "--save", help="a new folder for the result (default: show its first rows)"
    )
    subparsers.add_parser("list", help="List the reports.")
    return parser


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest, process and export."""
    _run_periodically(_build_sales_flow(spark, args).run, args.every)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild all outputs of `run` from the sources."""
    _build_sales_flow(spark, args).backfill(None if args.keep_sources else TABLE_SOURCE)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run ingestion only: write new sales from the sources to the event log."""
    job = Ingestion(
        spark,
        _sources(spark, args),
        _build_event_log(spark, args),
        f"{args.state}/ingestion",
        _build_lineage_recorder(spark, args),
        args.max_table_rows,
        args.producer,
    )
    _run_periodically(job.run_cycle, args.every)


def _process(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run processing only: update the result tables from the event log."""
    log = _build_event_log(spark, args)
    leaderboards = get_served_leaderboards(spark, args.output)
    folder = f"{args.state}/processing"
    lineage = _build_lineage_recorder(spark, args)
    job = ProcessingJob(
        spark,
        folder,
        log.dataset,
        leaderboards,
        lineage,
        _build_mirror_callback(spark, args),
    )
    monitor = ProgressMonitor(
        spark, f"{folder}/progress", processing.JOB_NAME, leaderboards.state_size
    )
    with job.running(
        log.stream(), f"{args.every} seconds" if args.every else None
    ) as query:
        monitor.watch(query, log.size)


def _create_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the sales and result tables in the database if they do not exist."""
    _database(spark, args.url).create_tables()


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Insert new sales into the sales table; a folder-backed table is created if missing."""
    sales = spark.read.parquet(args.sales)
    load_sales(_build_outbox(spark, args.table), sales, "event_time", args.quarantine)


def _print_city_ranking(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print each city's leader as a line of JSON."""
    records = serving.build_city_records(
        get_served_leaderboards(spark, args.output).city_leaders.read()
    )
    for row in records.orderBy("city").select("record_json").toLocalIterator():
        print(row.record_json)


def _print_country_ranking(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the overall leader as JSON."""
    leader = get_served_leaderboards(spark, args.output).country_leader.read()
    print(serving.build_country_record(leader).first().record_json)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one job or report over recorded tables."""
    run_query = catalog.discover_queries()[args.name].run
    parameters = inspect.signature(run_query).parameters
    converters = {int: int, bool: json.loads, datetime: datetime.fromisoformat}
    kwargs = {}
    for name, _, raw_value in (setting.partition("=") for setting in args.set):
        if name not in parameters:
            raise SystemExit(f"{args.name} has no parameter {name!r}")
        kwargs[name] = converters.get(parameters[name].annotation, str)(raw_value)
    result = run_query(spark, args.data, **kwargs)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)


def _run_periodically(
    run_once: Callable[[], object], interval_seconds: int | None
) -> None:
    if not interval_seconds:
        run_once()
        return
    while True:
        try:
            run_once()
        except Exception:
            _log.exception("the run failed; the next one will pick up where it stopped")
        time.sleep(interval_seconds)


def _build_sales_flow(spark: SparkSession, args: argparse.Namespace) -> SalesFlow:
    return SalesFlow(
        spark,
        _sources(spark, args),
        args.output,
        args.state,
        args.max_table_rows,
        _build_lineage_settings(args),
        after_batch=_build_mirror_callback(spark, args),
    )


def _sources(spark: SparkSession, args: argparse.Namespace) -> Sources:
    outbox = _build_outbox(spark, args.table) if args.table else None
    inbox = FolderInbox(spark, args.inbox) if args.inbox else None
    return Sources(outbox, inbox, HttpFeed(spark, args.feed) if args.feed else None)


def _build_outbox(spark: SparkSession, location: str) -> Outbox:
    if location.startswith("jdbc:"):
        return JdbcOutbox(_database(spark, location))
    return ParquetOutbox(spark, location)


def _build_event_log(spark: SparkSession, args: argparse.Namespace) -> EventLog:
    if args.kafka:
        return KafkaEventLog(spark, args.kafka, topic=args.log)
    return FileEventLog(spark, args.log)


def _build_lineage_recorder(
    spark: SparkSession, args: argparse.Namespace
) -> LineageRecorder:
    return LineageRecorder(
        spark, f"{args.state}/lineage", _build_lineage_settings(args)
    )


def _build_lineage_settings(args: argparse.Namespace) -> LineageSettings:
    return LineageSettings(
        args.lineage_namespace, args.lineage_producer, not args.no_lineage
    )


def _build_mirror_callback(
    spark: SparkSession, args: argparse.Namespace
) -> Callable | None:
    if not args.results_db:
        return None
    return partial(serving.mirror_batch, _database(spark, args.results_db))


def _database(spark: SparkSession, url: str) -> Database:
    credentials = {
        key: os.environ[env_var]
        for key, env_var in _CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    return Database(spark, url, credentials)
