"""Simulated live sources for running the production jobs against recorded tables."""

from pyspark.sql import SparkSession

from tallyflow.plans.ingestion import Sources
from tallyflow.session import run_concurrently
from tallyflow.sources.feed import RecordedFeed
from tallyflow.sources.inbox import RestoredInbox
from tallyflow.sources.outbox import ParquetOutbox
from tallyflow.sources.recorded import load, load_repartitioned


def prepare_sources(spark: SparkSession, data_dir: str, folder: str) -> Sources:
    """Create a writable outbox table under `folder`, a file-backed inbox and a recorded feed."""
    table = load(spark, data_dir, "sales_source")
    files = load(spark, data_dir, "inbox_files")
    outbox, inbox = run_concurrently(
        spark,
        lambda: ParquetOutbox.working_copy(table, f"{folder}/sales_source"),
        RestoredInbox(files).unpack,
    )
    return Sources(
        outbox, inbox, RecordedFeed(load_repartitioned(spark, data_dir, "feed_polls"))
    )
