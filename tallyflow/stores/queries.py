"""Jobs over the recorded operation log `store_ops` in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.session import run_concurrently
from tallyflow.sources.recorded import load
from tallyflow.storage.tables import store
from tallyflow.storage.workspace import resolve_work_folder
from tallyflow.stores import caches, patches, queues
from tallyflow.streaming.replay import Replay


def apply_patches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge all patches into the product table and quarantine the invalid ones."""
    folder = resolve_work_folder(spark, output)
    ops_df = _load_ops(spark, data_dir)
    products_df, _ = run_concurrently(
        spark,
        lambda: store(
            patches.products(patches.get_latest_fields(ops_df)), f"{folder}/products"
        ),
        lambda: store(patches.get_rejected_patches(ops_df), f"{folder}/quarantine"),
    )
    return products_df


def stream_product_upserts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert product fields from a stream of out-of-order patches, across a job restart."""
    folder = resolve_work_folder(spark, output)
    replay = Replay.evenly(_load_ops(spark, data_dir), folder, F.hash("seq"))
    job = replay.play_with_restart(lambda: patches.ProductStream(spark, folder))
    return patches.filter_patched_fields(job.fields.read())


def cache_log_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each cache's hits, misses, writes, invalidations and hit ratio."""
    return caches.compute_cache_stats(_load_ops(spark, data_dir))


def cache_live_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each cache's live entries as of the end of the log."""
    return caches.get_live_entries(_load_ops(spark, data_dir))


def stale_cache_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hits that served an expired, invalidated or outdated product."""
    return caches.find_stale_hits(_load_ops(spark, data_dir))


def message_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each message's status, attempt count and queue position."""
    return queues.get_message_states(_load_ops(spark, data_dir))


def queue_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each queue's queued and in-flight messages over time."""
    return queues.compute_depth_by_minute(_load_ops(spark, data_dir))


def _load_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "store_ops")
