"""Reconstruct run and job state from lineage events that may be duplicated, late or missing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    size,
    struct,
    when,
)

from tallyflow.functions import strict_json
from tallyflow.functions.times import MILLISECOND, SECOND, elapsed
from tallyflow.operators.frames import latest
from tallyflow.streaming.jobs import AggregateJob

JOB_KEY = ("job_namespace", "job_name")
RUN_KEY = (*JOB_KEY, "run_id")

_RUN_TIMES_SCHEMA = """
    job_namespace string, job_name string, run_id string, started_at timestamp,
    completed_at timestamp, failed_at timestamp, first_event_at timestamp,
    last_event_at timestamp"""


def event_times(events: DataFrame, keys: tuple[str, ...] = RUN_KEY) -> DataFrame:
    """Aggregate lifecycle timestamps per run or job. Duplicates and event order have no effect."""
    event_time = col("event_time")

    def time_for_type(event_type: str) -> Column:
        return when(col("event_type") == event_type, event_time)

    return events.groupBy(*keys).agg(
        F.min(time_for_type("START")).alias("started_at"),
        F.max(time_for_type("COMPLETE")).alias("completed_at"),
        F.max(time_for_type("FAIL")).alias("failed_at"),
        F.min(event_time).alias("first_event_at"),
        F.max(event_time).alias("last_event_at"),
    )


def ended_at() -> Column:
    return greatest("completed_at", "failed_at")


def state() -> Column:
    """Return the latest terminal event type (FAIL on a tie), or RUNNING if there is none."""
    return (
        when(ended_at().isNull(), "RUNNING")
        .when(ended_at() == col("failed_at"), "FAIL")
        .otherwise("COMPLETE")
    )


def build_run_history(events: DataFrame) -> DataFrame:
    """Return each run's start time, end time, state and duration."""
    return event_times(events).select(
        *RUN_KEY,
        "started_at",
        ended_at().alias("ended_at"),
        state().alias("state"),
        elapsed("started_at", ended_at(), MILLISECOND).alias("duration_ms"),
    )


def summarize_jobs(events: DataFrame) -> DataFrame:
    """Return each job's run counts by state, most recently started run and last success time."""
    run_state = col("state")
    latest_run = F.max(struct("first_event_at", "run_id", "state"))
    return (
        event_times(events)
        .withColumn("state", state())
        .groupBy(*JOB_KEY)
        .agg(
            count("*").alias("runs"),
            count_if(run_state == "COMPLETE").alias("completed"),
            count_if(run_state == "FAIL").alias("failed"),
            count_if(run_state == "RUNNING").alias("running"),
            latest_run["run_id"].alias("latest_run_id"),
            latest_run["state"].alias("latest_state"),
            F.max(when(run_state == "COMPLETE", col("completed_at"))).alias(
                "last_success_at"
            ),
        )
    )


def run_tracker(spark: SparkSession, folder: str) -> AggregateJob:
    """Create a streaming job that keeps a table of `event_times` aggregates up to date."""
    return AggregateJob(spark, folder, event_times, _RUN_TIMES_SCHEMA, RUN_KEY)


def find_open_runs(run_times: DataFrame) -> DataFrame:
    """Return started but unfinished runs, with their age as of the latest event across all runs."""
    age = elapsed("started_at", latest(run_times, "last_event_at"), SECOND)
    open_runs = run_times.filter(col("started_at").isNotNull() & ended_at().isNull())
    return open_runs.select(*RUN_KEY, "started_at", age.alias("open_seconds"))


def build_openlineage_payloads(events: DataFrame) -> DataFrame:
    """Deduplicate events and serialize each as an OpenLineage run event in `payload`."""
    payload = struct(
        col("event_type").alias("eventType"),
        col("event_time").alias("eventTime"),
        struct(col("run_id").alias("runId")).alias("run"),
        expr("struct(job_namespace AS namespace, job_name AS name)").alias("job"),
        "producer",
        "inputs",
        "outputs",
    )
    return events.distinct().select(
        "run_id",
        "event_type",
        "event_time",
        *JOB_KEY,
        size("inputs").alias("input_count"),
        size("outputs").alias("output_count"),
        strict_json.render(payload).alias("payload"),
    )
