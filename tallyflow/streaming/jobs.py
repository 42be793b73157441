"""Streaming jobs that update tables incrementally, one micro-batch at a time."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyflow.session import is_local, get_shuffle_partitions, temporary_settings
from tallyflow.storage.lookup import KeyedTable

DEFAULT_TRIGGER_INTERVAL = "0 seconds"

# Unbounded state outgrows the heap, so store it in RocksDB. With changelog checkpointing, each
# batch uploads only its changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that keeps its checkpoint and tables in one folder and resumes on restart.

    Spark redelivers a batch if the job stopped before committing it, so `apply_batch` must be
    idempotent: it must tag writes with the batch ID and read its own tables' pre-batch state.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream_df

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @contextmanager
    def running(
        self, stream_df: DataFrame, every: str | None = DEFAULT_TRIGGER_INTERVAL
    ) -> Iterator[StreamingQuery]:
        """Run the job until the context exits. `every=None` uses the `availableNow` trigger."""
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self.apply_batch)
        )
        with temporary_settings(self.spark, _stream_settings(self.spark)):
            query = writer.start()
        try:
            yield query
        finally:
            query.stop()
        if error := query.exception():
            raise error

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        with self.running(stream_df, every=None) as query:
            query.awaitTermination()


class AggregateJob(StreamJob):
    """Keeps a keyed table in sync with a streaming aggregation.

    Aggregation state is held in Spark's state store, so a batch's cost scales with the number of
    keys it updates. Late rows are always included unless the aggregation sets a watermark.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        aggregate: Callable[[DataFrame], DataFrame],
        schema: str,
        keys: Sequence[str],
    ):
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/table", schema, keys)
        self._aggregate = aggregate

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return self._aggregate(stream_df)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.table.upsert(batch_df, batch_id):
            # The batch is already written, but must be evaluated for the state store to commit.
            batch_df.write.format("noop").mode("append").save()


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return the settings for a streaming query to inherit from the session at startup.

    Each state store partition commits a file per batch, and adaptive query execution cannot
    coalesce these partitions. In local mode, having more partitions than cores only adds overhead.
    """
    if not is_local(spark):
        return _STATE_SETTINGS
    num_partitions = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return _STATE_SETTINGS | {"spark.sql.shuffle.partitions": str(num_partitions)}
