"""Streaming ingestion from a watched folder or from pushed feed responses."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession

from tallyflow.operators.frames import repartition_scan
from tallyflow.sales.feed_rules import get_deduplicated_records
from tallyflow.sales.inbox_rules import file_records
from tallyflow.sales.records import (
    RECORD_SCHEMA,
    REJECT_SCHEMA,
    filter_rejects,
    filter_valid_sales,
)
from tallyflow.session import run_concurrently
from tallyflow.sources.event_log import EventLog
from tallyflow.sources.inbox import FolderInbox
from tallyflow.storage.lookup import BucketedLog, hash_bucket
from tallyflow.storage.tables import BatchTable
from tallyflow.streaming.jobs import StreamJob


class _IngestionStream(StreamJob):
    """Publishes a batch's new records before adding their keys to non-expiring deduplication state.

    New records are journaled first, so a retried batch publishes the same records.
    """

    def __init__(
        self, spark: SparkSession, folder: str, log: EventLog, producer: str, key: str
    ):
        super().__init__(spark, folder)
        self._log = log
        self._producer = producer
        self._journal = BatchTable(spark, f"{folder}/journal", RECORD_SCHEMA)
        self.seen = BucketedLog(
            spark, f"{folder}/seen", f"{key} string", hash_bucket(key)
        )
        self.quarantine = BatchTable(spark, f"{folder}/quarantine", REJECT_SCHEMA)

    @abstractmethod
    def new_records(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's records that were not seen in an earlier batch."""

    @abstractmethod
    def seen_in(self, records: DataFrame) -> DataFrame:
        """Return the rows to add to the deduplication state for `records`."""

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id not in self._journal.batch_ids():
            self._journal.append(self.new_records(batch_df, batch_id), batch_id)
        records = self._journal.read_batch(batch_id)
        self._log.publish(filter_valid_sales(records), self._producer, batch_id)
        run_concurrently(
            self.spark,
            lambda: self.quarantine.append(filter_rejects(records), batch_id),
            lambda: self.seen.append(self.seen_in(records), batch_id),
        )


class InboxStream(_IngestionStream):
    """Ingests files from `inbox.watch()`, deduplicated by name. Later modifications are ignored."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        log: EventLog,
        inbox: FolderInbox,
        producer: str = "inbox",
    ):
        super().__init__(spark, folder, log, producer, key="file_name")
        self._inbox = inbox

    def new_records(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return file_records(
            self._inbox.new_files(self.seen.read(batch_id), listing=batch_df)
        )

    def seen_in(self, records: DataFrame) -> DataFrame:
        return records.selectExpr("origin AS file_name").distinct()


class FeedStream(_IngestionStream):
    """Publishes the first record for each sale id from a stream of feed responses in poll order."""

    def __init__(
        self, spark: SparkSession, folder: str, log: EventLog, producer: str = "feed"
    ):
        super().__init__(spark, folder, log, producer, key="sale_id")

    def new_records(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return self.seen.unseen(
            get_deduplicated_records(repartition_scan(batch_df)),
            ["sale_id"],
            before=batch_id,
        )

    def seen_in(self, records: DataFrame) -> DataFrame:
        return filter_valid_sales(records)
