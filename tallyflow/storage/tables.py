"""Parquet tables written in numbered batches.

Each batch is a `batch=N` folder that is committed atomically and never modified or deleted. Writing
an existing batch ID is a no-op, so a job that uses its cycle or micro-batch number as the ID is
idempotent and can be retried at any point. Each table has a single writer.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyflow.operators.frames import create_empty_df
from tallyflow.storage.folders import Folder

BATCH = "batch"


class BatchTable:
    """An append-only table of batches, such as a log or a quarantine table."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self._partition_by = list(partition_by) or None
        self._folder = Folder(spark, path)

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return [n for n in self._folder.numbers(BATCH) if before is None or n < before]

    def next_batch_id(self) -> int:
        return max(self.batch_ids(), default=-1) + 1

    def append(self, df: DataFrame, batch_id: int | None = None) -> bool:
        """Write `df` as one batch. Return False if the batch already exists.

        Columns are matched by name: extra columns are dropped and missing ones are set to null.
        """
        target_id = self.next_batch_id() if batch_id is None else batch_id
        return self._folder.publish(
            f"{BATCH}={target_id}",
            lambda path: df.to(self.schema).write.parquet(
                path, partitionBy=self._partition_by
            ),
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those written before the given batch."""
        return self.read_numbered(self.batch_ids(before)).drop(BATCH)

    def read_after(self, batch_id: int) -> DataFrame:
        return self.read_numbered([n for n in self.batch_ids() if n > batch_id]).drop(
            BATCH
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        return self.read_numbered([batch_id]).drop(BATCH)

    def read_latest(self, before: int | None = None) -> DataFrame:
        """Read only the latest batch, for tables where each batch is a full snapshot."""
        return self.read_numbered(self.batch_ids(before)[-1:]).drop(BATCH)

    def read_numbered(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including each row's batch ID in the `batch` column."""
        schema = StructType(list(self.schema)).add(BATCH, "long")
        if not batch_ids:
            return create_empty_df(self.spark, schema)
        paths = [self._folder.child(f"{BATCH}={batch_id}") for batch_id in batch_ids]
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*schema.names)


def store(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` as the latest version of the table at `path` and read it back."""
    table = BatchTable(df.sparkSession, path, df.schema, partition_by)
    table.append(df)
    return table.read_latest()


def export_lines(
    df: DataFrame, column: str, path: str, batch_id: int | None = None
) -> str:
    """Write one column as text files, preserving row order, and return the output folder."""
    folder = Folder(df.sparkSession, path)
    target_id = (
        max(folder.numbers(BATCH), default=-1) + 1 if batch_id is None else batch_id
    )
    folder.publish(f"{BATCH}={target_id}", df.select(col(column)).write.text)
    return folder.child(f"{BATCH}={target_id}")
