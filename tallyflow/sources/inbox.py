"""The inbox: a landing folder for CSV and JSON files from branches."""

import math
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, when

from tallyflow.lineage.recorder import Dataset
from tallyflow.operators.merge import unseen
from tallyflow.sales.inbox_rules import (
    SalesFiles,
    split_by_format,
    get_first_versions,
    is_sales_file,
)
from tallyflow.sources import files
from tallyflow.storage.folders import Folder
from tallyflow.storage.workspace import materialize, resolve_work_folder

CHUNK_BYTES = 1 << 20
# Estimated cost of opening a file, expressed in bytes read.
_FILE_OPEN_COST_BYTES = 1 << 10
_MIN_BYTES_PER_TASK = 1 << 20
_MAX_BYTES_PER_TASK = 128 << 20


class Inbox(Protocol):
    dataset: Dataset

    def new_files(self, seen_df: DataFrame | None = None) -> SalesFiles:
        """Return the sales files whose `file_name` is not in `seen_df`."""


class RecordedInbox:
    """An inbox backed by a table of all recorded file versions."""

    def __init__(self, versions_df: DataFrame, name: str = "inbox_files"):
        self.dataset = Dataset("recorded", name)
        self._versions = versions_df

    def new_files(self, seen_df: DataFrame | None = None) -> SalesFiles:
        return split_by_format(
            _exclude_seen_files(get_first_versions(self._versions), seen_df)
        )


class FolderInbox:
    """An inbox backed by a folder's top-level files. A missing folder is treated as empty.

    New files are detected by name; previously seen files are never opened. CSV files can be any
    size because they are read in chunks of about `chunk_bytes` and distributed across tasks.
    """

    def __init__(
        self, spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
    ):
        self.dataset = Dataset.at_path(folder)
        self._spark = spark
        self._folder = Folder(spark, folder).absolute_path()
        self._chunk_bytes = chunk_bytes

    def watch(self) -> DataFrame:
        """Stream folder listings, with a micro-batch whenever a file is added or removed."""
        self._spark.dataSource.register(files.FolderListingSource)
        return self._spark.readStream.format(files.FolderListingSource.name()).load(
            self._folder
        )

    def new_files(
        self, seen_df: DataFrame | None = None, listing: DataFrame | None = None
    ) -> SalesFiles:
        """Read new sales files from `listing` (a `watch` batch), or list the folder if omitted."""
        folder = self._folder
        if listing is None:
            seed_df = self._spark.range(1, numPartitions=1)
            listing = seed_df.mapInArrow(
                lambda _: files.list_files(folder), files.LISTING_SCHEMA
            )
        unread_df = materialize(
            _exclude_seen_files(self._named(listing).filter(is_sales_file()), seen_df)
        )
        total_bytes, max_file_bytes = unread_df.agg(
            F.sum(col("size") + _FILE_OPEN_COST_BYTES), F.max("size")
        ).first()
        num_cores = self._spark.sparkContext.defaultParallelism
        total_bytes = total_bytes or 1
        num_tasks = math.ceil(
            max(
                min(total_bytes / _MIN_BYTES_PER_TASK, num_cores),
                total_bytes / _MAX_BYTES_PER_TASK,
            )
        )

        csv_df, json_df = split_by_format(unread_df)
        chunks_df = self._with_content(csv_df, num_tasks, self._chunk_bytes)
        if (max_file_bytes or 0) > self._chunk_bytes:
            chunks_df = chunks_df.repartition(num_tasks, "file_name", "first_line")
        # Materialize the chunks: they are scanned twice, and a file could change between scans.
        return SalesFiles(
            materialize(chunks_df),
            self._with_content(json_df, num_tasks, chunk_bytes=None),
        )

    def _named(self, listing: DataFrame) -> DataFrame:
        return listing.withColumn("file_name", col("stored_as"))

    def _with_content(
        self, listing: DataFrame, num_tasks: int, chunk_bytes: int | None
    ) -> DataFrame:
        folder = self._folder
        schema = (
            "file_name string, modified_at timestamp, first_line int, content binary"
        )
        return (
            listing.select("file_name", "modified_at", "stored_as")
            .repartition(num_tasks, "stored_as")
            .mapInArrow(
                lambda batches: files.read_files(folder, batches, chunk_bytes), schema
            )
            .withColumn("content", col("content").cast("string"))
        )


class RestoredInbox(FolderInbox):
    """A recorded inbox, restored to a new folder so that it can be ingested like a live one.

    Shared storage cannot backdate files and does not support every file name, so modification
    times come from the recording and non-portable names are replaced by their hash.
    """

    def __init__(self, versions_df: DataFrame):
        super().__init__(
            versions_df.sparkSession,
            f"{resolve_work_folder(versions_df.sparkSession)}/inbox",
        )
        self._versions = versions_df
        self._is_complete = False

    def unpack(self, condition: Column | None = None) -> "RestoredInbox":
        """Write each file's first version among those matching `condition` (default: all)."""
        selected_df = (
            self._versions if condition is None else self._versions.filter(condition)
        )
        contents_df = get_first_versions(selected_df).select(
            _storage_name(), col("content").cast("binary")
        )
        written_df = contents_df.mapInArrow(
            partial(files.write_files, self._folder), "stored_as string"
        )
        written_df.write.format("noop").mode("append").save()
        self._is_complete |= condition is None
        return self

    def _named(self, listing: DataFrame) -> DataFrame:
        metadata_df = get_first_versions(self._versions.drop("content")).select(
            "*", _storage_name()
        )
        # Use a sort-merge join: Spark estimates the listing at one row and would always broadcast it.
        listed_df = listing.drop("modified_at").hint("merge")
        # The outer join makes a missing file fail the read instead of being skipped.
        return listed_df.join(
            metadata_df, "stored_as", "right" if self._is_complete else "inner"
        )


def _storage_name() -> Column:
    name = col("file_name")
    is_portable = name.rlike(r"\A[\w .()+,=-]{1,200}\z")
    return when(is_portable, name).otherwise(sha2(name, 256)).alias("stored_as")


def _exclude_seen_files(files_df: DataFrame, seen_df: DataFrame | None) -> DataFrame:
    return files_df if seen_df is None else unseen(files_df, seen_df, ["file_name"])
