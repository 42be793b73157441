"""Tables that a streaming job both appends to and queries in every micro-batch.

Lookup cost must scale with the batch size, not the table's history. Rows are therefore assigned a
*bucket*, such as a key hash or an hour, and old batches are compacted into a few *runs* partitioned
by bucket. A lookup reads the uncompacted batches and only the matching buckets of each run.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tallyflow.operators.groups import last_per_key
from tallyflow.operators.merge import diff_by_key, prefilter_by_keys, unseen, upsert
from tallyflow.storage.folders import Folder
from tallyflow.storage.tables import BATCH, BatchTable
from tallyflow.storage.workspace import materialize

HASH_BUCKETS = 64
COMPACTION_THRESHOLD = 8


def hash_bucket(*keys: str) -> Column:
    return pmod(xxhash64(*keys), lit(HASH_BUCKETS))


def hour_bucket() -> Column:
    """Return an hourly bucket derived from the integer `minute` column."""
    return expr("minute div 60")


class BucketedLog:
    """An append-only log of batches, bucketed by the low-cardinality integer expression `bucket`.

    Compaction merges a new run with preceding runs that span no more batches than it does, so n
    batches produce at most log2(n) runs and each row is rewritten at most log2(n) times. `squash`
    is applied to each new run and may drop rows, for example to deduplicate.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        bucket: Column,
        merge_after: int = COMPACTION_THRESHOLD,
        squash: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.batches = BatchTable(spark, f"{path}/batches", schema)
        self._spark = spark
        self._runs = Folder(spark, f"{path}/runs")
        self._bucket = bucket
        self._merge_after = merge_after
        self._squash = squash

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Append one batch and compact if needed. Return False if the batch already exists."""
        is_new = self.batches.append(df, batch_id)
        runs, recent_ids = self._parts(batch_id + 1)
        if len(recent_ids) >= self._merge_after:
            start = runs[-1].stop if runs else 0
            to_merge = []
            while runs and len(runs[-1]) <= batch_id + 1 - start:
                to_merge.append(runs.pop())
                start = to_merge[-1].start
            run_df = self._squash(self._read(to_merge, recent_ids)).withColumn(
                "bucket", self._bucket
            )
            writer = run_df.hint("rebalance", "bucket").write.partitionBy("bucket")
            self._runs.publish(f"run={start}_{batch_id + 1}", writer.parquet)
        return is_new

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the rows written before the given batch.

        If `near` is given, compacted runs are pruned to that DataFrame's buckets. The result may
        still include rows from other buckets.
        """
        return self.read_numbered(before, near).drop(BATCH)

    def read_numbered(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Like `read`, but include each row's batch ID in the `batch` column."""
        return self._read(*self._parts(before), near)

    def unseen(
        self, df: DataFrame, keys: Sequence[str], before: int | None = None
    ) -> DataFrame:
        """Return the rows whose key is not yet in the log. `df` is evaluated only once."""
        if not self.batches.batch_ids(before):
            return df
        df = materialize(df)
        return unseen(df, prefilter_by_keys(self.read(before, near=df), df, keys), keys)

    def _parts(self, before: int | None) -> tuple[list[range], list[int]]:
        """Return the longest contiguous runs from batch 0 and the uncompacted batch IDs."""
        stop_by_start = {}
        for start, stop in sorted(
            tuple(map(int, n.split("_"))) for n in self._runs.values("run")
        ):
            if before is None or stop <= before:
                stop_by_start[start] = stop
        runs, next_id = [], 0
        while next_id in stop_by_start:
            runs.append(range(next_id, stop_by_start[next_id]))
            next_id = stop_by_start[next_id]
        return runs, [n for n in self.batches.batch_ids(before) if n >= next_id]

    def _read(
        self, runs: list[range], recent_ids: list[int], near: DataFrame | None = None
    ) -> DataFrame:
        recent_df = self.batches.read_numbered(recent_ids)
        paths = [self._runs.child(f"run={run.start}_{run.stop}") for run in runs]
        if paths and near is not None:
            buckets = {
                bucket for (bucket,) in near.select(self._bucket).distinct().collect()
            }
            paths = [
                f"{path}/bucket={bucket}"
                for path in paths
                for bucket in buckets.intersection(
                    Folder(self._spark, path).numbers("bucket")
                )
            ]
        reader = self._spark.read.schema(recent_df.schema).option(
            "recursiveFileLookup", True
        )
        return recent_df.union(reader.parquet(*paths)) if paths else recent_df


class KeyedTable:
    """A table with one row per key, maintained by upserts. Keys must not be null.

    An upsert writes only the changed keys, and reads resolve each key to its latest version. Rows
    are bucketed by the `bucket_by` columns, which default to all key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
        bucket_by: Sequence[str] = (),
        merge_after: int = COMPACTION_THRESHOLD,
    ):
        self.path = path
        self.keys = list(keys)
        self._snapshots = BatchTable(spark, f"{path}/snapshots", schema)
        self._changes = BucketedLog(
            spark,
            f"{path}/changes",
            self._snapshots.schema,
            hash_bucket(*(bucket_by or keys)),
            merge_after,
            squash=self.newest,
        )

    def last_batch_id(self) -> int:
        """Return the batch ID of the latest write, or -1 if nothing has been written."""
        return (
            max(self._snapshots.next_batch_id(), self._changes.batches.next_batch_id())
            - 1
        )

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> bool:
        """Upsert `df`, which must be unique by key. Return False if already applied."""
        return self._write(self._changes, df, batch_id)

    def replace(self, df: DataFrame, batch_id: int | None = None) -> bool:
        """Overwrite the table's contents with `df`. Return False if already applied."""
        return self._write(self._snapshots, df, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the table's state before the given batch."""
        snapshot_df = self._snapshots.read_latest(before)
        num_upserts = len(self._changes.batches.batch_ids(before))
        if not num_upserts:
            return snapshot_df
        changes_df = self._changes_since_snapshot(before)
        changes_df = self.newest(changes_df) if num_upserts > 1 else changes_df
        return upsert(snapshot_df, changes_df.drop(BATCH), self.keys)

    def versions(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Return the row versions that `read` would merge.

        If `near` is given, rows outside that DataFrame's buckets may be pruned.
        """
        snapshot_df = self._snapshots.read_numbered(
            self._snapshots.batch_ids(before)[-1:]
        )
        return snapshot_df.unionByName(self._changes_since_snapshot(before, near))

    def newest(self, versions_df: DataFrame) -> DataFrame:
        """Return the row with the highest `batch` for each key."""
        return last_per_key(versions_df, self.keys, [BATCH])

    def written_in(self, batch_id: int) -> DataFrame:
        """Return the rows written in one batch, for propagating changes downstream."""
        is_snapshot = batch_id in self._snapshots.batch_ids()
        return (self._snapshots if is_snapshot else self._changes.batches).read_batch(
            batch_id
        )

    def effect_since(self, batch_id: int) -> DataFrame:
        """Return each key's values `before` the given upsert and `after` all upserts.

        The `written` column flags keys written in that batch or a later one.
        """
        written_df = self.newest(self.versions().filter(col(BATCH) >= batch_id)).drop(
            BATCH
        )
        return diff_by_key(self.read(before=batch_id), written_df, self.keys).select(
            *self.keys,
            col("old").alias("before"),
            coalesce("new", "old").alias("after"),
            col("new").isNotNull().alias("written"),
        )

    def _write(
        self, target: BatchTable | BucketedLog, df: DataFrame, batch_id: int | None
    ) -> bool:
        last_id = self.last_batch_id()
        batch_id = last_id + 1 if batch_id is None else batch_id
        return batch_id > last_id and target.append(df, batch_id)

    def _changes_since_snapshot(
        self, before: int | None, near: DataFrame | None = None
    ) -> DataFrame:
        changes_df = self._changes.read_numbered(before, near)
        snapshot_ids = self._snapshots.batch_ids(before)
        return (
            changes_df.filter(col(BATCH) > snapshot_ids[-1])
            if snapshot_ids
            else changes_df
        )
