"""The sale event log, which links ingestion to processing."""

import re
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, struct

from tallyflow.lineage.recorder import Dataset
from tallyflow.operators.frames import repartition_scan, union_all
from tallyflow.operators.merge import have_same_rows
from tallyflow.sales.events import decode_events, encode_events
from tallyflow.sales.records import PROVENANCE_SCHEMA
from tallyflow.storage.folders import Folder
from tallyflow.storage.tables import BATCH, BatchTable


class EventLog(Protocol):
    dataset: Dataset

    def publish(self, sales_df: DataFrame, producer: str, batch_id: int) -> None:
        """Append the sales as JSON events keyed by sale id, raising on failure."""

    def stream(self) -> DataFrame:
        """Stream `event_key` and `event_value` from the beginning of the log."""

    def size(self) -> int | None:
        """Return the event count, or None if it cannot be computed cheaply."""


class FileEventLog:
    """An event log of Parquet batches, partitioned by producer so that producers can share it.

    Each batch is identified by producer and batch id and is written only once, giving exactly-once
    delivery. In addition to its key and value, an event stores the provenance of its sale, if
    available.
    """

    SCHEMA = (
        f"event_key string, event_value string, {PROVENANCE_SCHEMA}, given_id string"
    )

    def __init__(
        self, spark: SparkSession, path: str, max_files_per_batch: int = 10_000
    ):
        self.dataset = Dataset.at_path(path)
        self._spark = spark
        self._folder = Folder(spark, path)
        self._max_files_per_batch = max_files_per_batch

    def sent_by(self, producer: str) -> BatchTable:
        if not re.fullmatch(r"[\w-]+", producer, re.ASCII):
            raise ValueError(f"{producer!r} is not a name of letters, digits, - and _")
        return BatchTable(
            self._spark, self._folder.child(f"producer={producer}"), self.SCHEMA
        )

    def publish(self, sales_df: DataFrame, producer: str, batch_id: int) -> None:
        """Publish a batch idempotently; raise if the producer reuses its id for different sales."""
        table = self.sent_by(producer)
        events_df = encode_events(sales_df).to(table.schema)
        if not table.append(events_df, batch_id) and not have_same_rows(
            events_df, table.read_batch(batch_id)
        ):
            raise FileExistsError(
                f"{producer} has already sent other sales as batch {batch_id}"
            )

    def read_sales(self) -> DataFrame:
        """Return every event with its decoded sale, `producer` and `batch`."""
        return decode_events(repartition_scan(self._events()))

    def stream(self) -> DataFrame:
        return (
            self._spark.readStream.schema(self.SCHEMA)
            .option("maxFilesPerTrigger", self._max_files_per_batch)
            .parquet(self._folder.child(f"producer=*/{BATCH}=*"))
        )

    def size(self) -> int | None:
        return self._events().count()

    def _events(self) -> DataFrame:
        producer_dfs = []
        for producer in self._folder.values("producer") or ["none"]:
            table = self.sent_by(producer)
            events_df = table.read_numbered(table.batch_ids())
            producer_dfs.append(events_df.withColumn("producer", lit(producer)))
        return union_all(*producer_dfs)


class KafkaEventLog:
    """An event log backed by a Kafka topic. Requires Spark's Kafka connector.

    A cycle that fails while publishing resends its events, so delivery is at-least-once.
    """

    def __init__(self, spark: SparkSession, bootstrap_servers: str, topic: str):
        self.dataset = Dataset("kafka", topic)
        self._spark = spark
        self._topic = topic
        self._options = {"kafka.bootstrap.servers": bootstrap_servers}

    def publish(self, sales_df: DataFrame, producer: str, batch_id: int) -> None:
        header = struct(
            lit("producer").alias("key"), lit(producer.encode()).alias("value")
        )
        messages_df = encode_events(sales_df).selectExpr(
            "event_key AS key", "event_value AS value"
        )
        messages_df = messages_df.withColumn("headers", array(header))
        messages_df.write.format("kafka").options(
            topic=self._topic, **self._options
        ).save()

    def stream(self) -> DataFrame:
        reader = self._spark.readStream.format("kafka").options(**self._options)
        return reader.load(subscribe=self._topic, startingOffsets="earliest").select(
            col("offset").alias("log_offset"),
            col("key").cast("string").alias("event_key"),
            col("value").cast("string").alias("event_value"),
        )

    def size(self) -> int | None:
        return None
