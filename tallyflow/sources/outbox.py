"""The sales table as an outbox: a row is pending until it is marked as published."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyflow.lineage.recorder import Dataset
from tallyflow.operators.merge import filter_by_keys, unseen
from tallyflow.sales.table_rules import get_pending_sales
from tallyflow.sources.recorded import SCHEMAS
from tallyflow.storage.tables import BatchTable


class Outbox(Protocol):
    dataset: Dataset

    def read(self) -> DataFrame:
        """Return all rows with their `published` flag."""

    def pending(self, oldest: int | None = None) -> DataFrame:
        """Return unpublished sales, optionally limited to the `oldest` N."""

    def insert_new(self, df: DataFrame) -> None:
        """Insert new rows, leaving existing ones unchanged. `df` must be unique by id."""

    def mark_published(self, sale_ids_df: DataFrame) -> None:
        """Idempotently mark rows as published. The given ids must exist."""

    def reset(self, source: str | None) -> None:
        """Reset every row to pending, and overwrite its source unless `source` is None."""


class ParquetOutbox:
    """A Parquet-backed outbox, stored as a snapshot plus deltas of inserts and published ids.

    Marking rows as published therefore writes only ids and reads nothing. Every `compact_after`
    writes are compacted into a new snapshot, where scans for pending rows can skip published ones.
    """

    def __init__(self, spark: SparkSession, path: str, compact_after: int = 16):
        self.dataset = Dataset.at_path(path)
        self._snapshots = BatchTable(
            spark, f"{path}/snapshots", SCHEMAS["sales_source"]
        )
        self._inserts = BatchTable(spark, f"{path}/inserts", self._snapshots.schema)
        self._flags = BatchTable(spark, f"{path}/flags", "sale_id string")
        self._compact_after = compact_after

    @classmethod
    def working_copy(cls, df: DataFrame, path: str) -> "ParquetOutbox":
        """Open or create the outbox at `path` and insert any missing rows from `df`."""
        outbox = cls(df.sparkSession, path)
        if outbox.version() == 0:
            outbox._snapshots.append(df, 0)
        else:
            outbox.insert_new(df)
        return outbox

    def version(self) -> int:
        """Return the next batch id in the sequence shared by snapshots, inserts and flags."""
        return max(
            table.next_batch_id()
            for table in (self._snapshots, self._inserts, self._flags)
        )

    def read(self) -> DataFrame:
        df, flags_df = self._rows_and_flags()
        # Filtering for pending rows lets the optimizer prune this entire branch of the plan.
        published_df = filter_by_keys(df, flags_df, ["sale_id"]).withColumn(
            "published", lit(True)
        )
        return unseen(df, flags_df, ["sale_id"]).unionByName(published_df)

    def pending(self, oldest: int | None = None) -> DataFrame:
        return get_pending_sales(self.read(), oldest)

    def last_inserted(self) -> DataFrame:
        """Return the rows added by the latest `insert_new` call."""
        return self._inserts.read_latest()

    def insert_new(self, df: DataFrame) -> None:
        existing_df, _ = self._rows_and_flags()
        self._write(self._inserts, unseen(df, existing_df, ["sale_id"]))

    def mark_published(self, sale_ids_df: DataFrame) -> None:
        self._write(self._flags, sale_ids_df)

    def reset(self, source: str | None) -> None:
        df, _ = self._rows_and_flags()
        df = df.withColumn("published", lit(False))
        if source is not None:
            df = df.withColumn("source", lit(source))
        self._snapshots.append(df, self.version())

    def _rows_and_flags(self) -> tuple[DataFrame, DataFrame]:
        snapshot_id = self._snapshots.next_batch_id() - 1
        snapshot_df = self._snapshots.read_latest(before=snapshot_id + 1)
        df = snapshot_df.unionByName(self._inserts.read_after(snapshot_id))
        return df, self._flags.read_after(snapshot_id)

    def _write(self, table: BatchTable, df: DataFrame) -> None:
        batch_id = self.version()
        table.append(df, batch_id)
        if batch_id + 1 - self._snapshots.next_batch_id() >= self._compact_after:
            self._snapshots.append(self.read(), batch_id + 1)
