"""Lineage reports over the recorded table `lineage_events` in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from tallyflow.lineage import datasets, runs
from tallyflow.sources.recorded import load
from tallyflow.storage.tables import export_lines
from tallyflow.storage.workspace import resolve_work_folder
from tallyflow.streaming.replay import Replay


def lineage_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the start time, end time, state and duration of every job run."""
    return runs.build_run_history(_events(spark, data_dir))


def lineage_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the jobs with their run counts, latest run and last success."""
    return runs.summarize_jobs(_events(spark, data_dir))


def lineage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the datasets that each job reads and writes."""
    return datasets.build_job_edges(_events(spark, data_dir))


def lineage_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all datasets downstream of each dataset, at any depth."""
    return datasets.find_downstream_datasets(_events(spark, data_dir))


def lineage_failure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find datasets that may be stale because an upstream job's last finished run failed."""
    return datasets.find_impacted_datasets(_events(spark, data_dir))


def lineage_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the events as JSON Lines for ingestion by a lineage catalog."""
    payloads = runs.build_openlineage_payloads(_events(spark, data_dir))
    export_lines(
        payloads, "payload", f"{resolve_work_folder(spark, output)}/lineage_payloads"
    )
    return payloads


def stream_open_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the events as a stream, including a restart, and return the unfinished runs."""
    folder = resolve_work_folder(spark, output)
    replay = Replay.evenly(_events(spark, data_dir), folder, unix_micros("event_time"))
    tracker = replay.play_with_restart(lambda: runs.run_tracker(spark, folder))
    return runs.find_open_runs(tracker.table.read())


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "lineage_events")
