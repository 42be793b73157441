"""Build and traverse the lineage graph of datasets and jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, inline, struct

from tallyflow.lineage.runs import JOB_KEY, event_times, state
from tallyflow.operators.graph import find_reachable_nodes, shortest_paths
from tallyflow.storage.workspace import materialize

_DATASET_KEY = ("dataset_namespace", "dataset_name")


def build_job_edges(events: DataFrame) -> DataFrame:
    """Return each job's input and output edges with their run count and last-seen time."""
    return (
        _explode_datasets(events)
        .groupBy(*JOB_KEY, "direction", *_DATASET_KEY)
        .agg(
            count_distinct("run_id").alias("runs"),
            F.max("event_time").alias("last_seen_at"),
        )
    )


def find_downstream_datasets(events: DataFrame) -> DataFrame:
    """Return all upstream-downstream dataset pairs with the minimum number of jobs between them."""
    return shortest_paths(*_split_edges_by_direction(events)).selectExpr(
        "start.dataset_namespace AS from_namespace",
        "start.dataset_name AS from_name",
        "end.dataset_namespace AS to_namespace",
        "end.dataset_name AS to_name",
        "hops",
    )


def find_impacted_datasets(events: DataFrame) -> DataFrame:
    """Return the outputs and downstream datasets of jobs whose latest terminal event is FAIL."""
    inputs, outputs = _split_edges_by_direction(events)
    failed_jobs = (
        event_times(events, JOB_KEY)
        .filter(state() == "FAIL")
        .select(struct(*JOB_KEY).alias("link"))
    )
    stale_outputs = (
        outputs.join(failed_jobs, "link").select("link", "node").toDF("start", "end")
    )
    return (
        find_reachable_nodes(stale_outputs, inputs, outputs)
        .select("end.*", "start", "hops")
        .groupBy(*_DATASET_KEY)
        .agg(F.min("hops").alias("hops"), count("*").alias("failing_jobs"))
    )


def _explode_datasets(events: DataFrame) -> DataFrame:
    """Explode each event's inputs and outputs, dropping datasets with a null namespace or name."""
    unpivoted = events.selectExpr(
        "*", "stack(2, 'input', inputs, 'output', outputs) AS (direction, datasets)"
    )
    exploded = unpivoted.select(
        *JOB_KEY, "run_id", "event_time", "direction", inline("datasets")
    )
    renamed = exploded.withColumnsRenamed(
        dict(zip(("namespace", "name"), _DATASET_KEY))
    )
    return renamed.dropna(subset=_DATASET_KEY)


def _split_edges_by_direction(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    distinct_edges = (
        _explode_datasets(events)
        .select("direction", *JOB_KEY, *_DATASET_KEY)
        .distinct()
    )
    job = struct(*JOB_KEY).alias("link")
    dataset = struct(*_DATASET_KEY).alias("node")
    edges = materialize(distinct_edges.select("direction", job, dataset))
    is_input = col("direction") == "input"
    return edges.filter(is_input), edges.filter(~is_input)
