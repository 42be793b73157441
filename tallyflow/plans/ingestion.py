"""Ingestion job that publishes sales from a table, an inbox and feeds to a single event log.

Each cycle first writes its input to a write-ahead journal, which all later steps read from:

    sources -> journal -> event log -> published flags, dedup state, quarantine, metrics -> commit

Every step is an idempotent write, so the next call resumes an interrupted cycle with the same
records, even if the sources have since changed.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull

from tallyflow.lineage.recorder import Dataset, LineageRecorder
from tallyflow.monitoring.publishing import to_metric_samples, get_metrics_table
from tallyflow.operators.frames import create_literal_df, union_all
from tallyflow.sales import feed_rules
from tallyflow.sales.inbox_rules import file_records
from tallyflow.sales.records import (
    CHANNELS,
    RECORD_SCHEMA,
    REJECT_SCHEMA,
    filter_rejects,
    filter_valid_sales,
)
from tallyflow.sales.table_rules import to_ingestion_records
from tallyflow.session import run_concurrently
from tallyflow.sources.event_log import EventLog
from tallyflow.sources.feed import Feed
from tallyflow.sources.inbox import Inbox
from tallyflow.sources.outbox import Outbox
from tallyflow.storage.folders import Folder
from tallyflow.storage.lookup import BucketedLog, hash_bucket
from tallyflow.storage.tables import BatchTable

JOB_NAME = "ingestion-cycle"
DEFAULT_PRODUCER = "ingestion"


@dataclass(frozen=True)
class Sources:
    """The sales sources to ingest. Each is optional, but at least one is required."""

    outbox: Outbox | None = None
    inbox: Inbox | None = None
    feed: Feed | None = None

    def __post_init__(self) -> None:
        if not self.channels():
            raise ValueError("ingestion needs at least one source")

    def channels(self) -> list[str]:
        sources = (self.outbox, self.inbox, self.feed)
        return [channel for channel, source in zip(CHANNELS, sources) if source]

    def datasets(self) -> list[Dataset]:
        non_feed_datasets = [
            source.dataset for source in (self.outbox, self.inbox) if source
        ]
        return [*non_feed_datasets, *(self.feed.datasets if self.feed else [])]


class IngestionCounts(NamedTuple):
    """Valid and rejected record counts for one channel in one cycle."""

    sales: int = 0
    rejects: int = 0


class Ingestion:
    """Publishes new sales from the sources to the event log, storing all state under `folder`.

    `max_table_rows` caps the pending table rows read per cycle, oldest first, to limit database
    load. If unset, a cycle reads all of them. Jobs that share a log need distinct `producer` names.
    """

    def __init__(
        self,
        spark: SparkSession,
        sources: Sources,
        log: EventLog,
        folder: str,
        lineage: LineageRecorder | None = None,
        max_table_rows: int | None = None,
        producer: str = DEFAULT_PRODUCER,
    ):
        if max_table_rows is not None and max_table_rows < 1:
            raise ValueError("max_table_rows must be positive")
        self._spark = spark
        self._sources = sources
        self._log = log
        self._producer = producer
        self._max_table_rows = max_table_rows
        self._finished = Folder(spark, f"{folder}/finished")
        self.lineage = lineage or LineageRecorder(spark, f"{folder}/lineage")
        self._journals = {
            channel: BatchTable(spark, f"{folder}/journal/{channel}", RECORD_SCHEMA)
            for channel in sources.channels()
        }
        self.quarantine = BatchTable(spark, f"{folder}/quarantine", REJECT_SCHEMA)
        self.seen_files, self.seen_polls, self.seen_ids = (
            BucketedLog(
                spark, f"{folder}/seen/{key}", f"{key} {data_type}", hash_bucket(key)
            )
            for key, data_type in (
                ("file_name", "string"),
                ("poll_id", "bigint"),
                ("sale_id", "string"),
            )
        )
        self.metrics = get_metrics_table(spark, f"{folder}/metrics")

    def run_cycle(
        self, after_publish: Callable[[], None] | None = None
    ) -> dict[str, IngestionCounts]:
        """Run the next cycle, or resume an interrupted one, and return record counts by channel.

        `after_publish` is called as soon as the events are in the log, to notify consumers.
        """
        cycle_no = max(self._finished.numbers("cycle"), default=0) + 1
        run_id = str(
            uuid.uuid5(uuid.NAMESPACE_URL, f"{self._finished.path}#{cycle_no}")
        )
        inputs = self._sources.datasets()
        with self.lineage.run(JOB_NAME, inputs, [self._log.dataset], run_id) as outcome:
            read_tasks = [
                partial(self._journalled, channel, cycle_no)
                for channel in self._journals
            ]
            records_by_channel = dict(
                zip(self._journals, run_concurrently(self._spark, *read_tasks))
            )
            records = union_all(*records_by_channel.values())
            counts_by_channel = _count_by_channel(records)
            outcome.sales = sum(counts.sales for counts in counts_by_channel.values())
            if outcome.sales:
                self._log.publish(filter_valid_sales(records), self._producer, cycle_no)
            if after_publish:
                after_publish()
            self._settle(records_by_channel, counts_by_channel, cycle_no)
            self._finished.publish_text(f"cycle={cycle_no}", run_id)
        return counts_by_channel

    def drain(self) -> None:
        """Run cycles until the table has no pending rows."""
        while self.run_cycle()["db"].sales == self._max_table_rows:
            pass

    def _journalled(self, channel: str, cycle_no: int) -> DataFrame:
        """Return a channel's records for the cycle, reading the source only if not yet journaled."""
        journal = self._journals[channel]
        if cycle_no not in journal.batch_ids():
            journal.append(self._new_records(channel), cycle_no)
        return journal.read_batch(cycle_no)

    def _new_records(self, channel: str) -> DataFrame:
        if channel == "db":
            return to_ingestion_records(
                self._sources.outbox.pending(self._max_table_rows)
            )
        if channel == "file":
            return file_records(self._sources.inbox.new_files(self.seen_files.read()))
        responses = self.seen_polls.unseen(self._sources.feed.responses(), ["poll_id"])
        return self.seen_ids.unseen(
            feed_rules.get_deduplicated_records(responses), ["sale_id"]
        )

    def _settle(
        self,
        records_by_channel: dict[str, DataFrame],
        counts_by_channel: dict[str, IngestionCounts],
        cycle_no: int,
    ) -> None:
        """Write metrics and rejects, and mark the input as processed. The writes are independent."""
        metrics_df = create_literal_df(
            self._spark,
            [(channel, *counts) for channel, counts in counts_by_channel.items()],
            "channel string, sales_published bigint, records_rejected bigint",
        )
        appends = {self.metrics: to_metric_samples(metrics_df, JOB_NAME, ["channel"])}
        if any(counts.rejects for counts in counts_by_channel.values()):
            appends[self.quarantine] = filter_rejects(
                union_all(*records_by_channel.values())
            )
        if any(counts_by_channel["file"]):
            appends[self.seen_files] = (
                records_by_channel["file"].selectExpr("origin AS file_name").distinct()
            )
        if any(counts_by_channel["http"]):
            appends[self.seen_polls] = (
                records_by_channel["http"].select(feed_rules.poll_id()).distinct()
            )
            appends[self.seen_ids] = filter_valid_sales(records_by_channel["http"])
        write_tasks = [
            partial(table.append, df, cycle_no) for table, df in appends.items()
        ]
        if counts_by_channel["db"].sales:
            published_ids = records_by_channel["db"].select("sale_id")
            write_tasks.append(
                partial(self._sources.outbox.mark_published, published_ids)
            )
        run_concurrently(self._spark, *write_tasks)


def _count_by_channel(records: DataFrame) -> dict[str, IngestionCounts]:
    counts_df = records.groupBy("channel").agg(
        count_if(isnull("reason")), count("reason")
    )
    counts = {
        channel: IngestionCounts(sales, rejects)
        for channel, sales, rejects in counts_df.collect()
    }
    return {channel: counts.get(channel, IngestionCounts()) for channel in CHANNELS}
