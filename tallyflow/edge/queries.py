"""Reports over the recorded access log `edge_requests` in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyflow.edge import audits, bots, limits, rollout, routing
from tallyflow.edge.requests import deduplicate_requests, with_subject
from tallyflow.sources.recorded import load
from tallyflow.storage.workspace import resolve_work_folder
from tallyflow.streaming.replay import Replay


def request_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute every request to a user by header, cookie, query parameter or address."""
    return deduplicate_requests(
        with_subject(_log(spark, data_dir)), "subject", "found_in"
    )


def rollout_cohorts(
    spark: SparkSession,
    data_dir: str,
    percentage: int = 25,
    new_for_everyone: bool = False,
    allow_override: bool = True,
) -> DataFrame:
    """Assign every request to the new or the legacy backend, with the reason."""
    config = rollout.RolloutConfig(percentage, new_for_everyone, allow_override)
    return rollout.assign_backends(_log(spark, data_dir), config)


def rollout_ramp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests and users each rollout percentage would route to the new backend."""
    return rollout.simulate_ramp(_log(spark, data_dir))


def weighted_assignment(
    spark: SparkSession, data_dir: str, policies: str | None = None
) -> DataFrame:
    """Assign every request a destination using its host's routing policy.

    `policies` is the path to a Parquet policy table. Defaults to the example shop's policies.
    """
    if policies:
        policy_table = spark.read.schema(routing.POLICY_SCHEMA).parquet(policies)
    else:
        policy_table = routing.build_shop_policies(spark)
    return routing.assign_destinations(_log(spark, data_dir), policy_table)


def response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each backend's requests by outcome."""
    return audits.count_response_outcomes(_log(spark, data_dir))


def over_limit_requests(
    spark: SparkSession, data_dir: str, limit: int = limits.ADDRESS_REQUESTS_PER_MINUTE
) -> DataFrame:
    """Find (address, minute) pairs that exceed the rate limit, in batch mode."""
    return limits.offenders(_log(spark, data_dir), limit)


def stream_over_limit_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the log as a stream, with a restart, to find addresses that exceed the rate limit."""
    folder = resolve_work_folder(spark, output)
    log = _log(spark, data_dir).select("request_id", "remote_addr", "requested_at")
    replay = Replay.evenly(log, folder, col("request_id"))
    return replay.play_with_restart(
        lambda: limits.offender_tracker(spark, folder)
    ).table.read()


def backend_limit_windows(
    spark: SparkSession, data_dir: str, limit: int = limits.BACKEND_REQUESTS_PER_SECOND
) -> DataFrame:
    """Audit each backend's traffic against its rate limit per one-second window."""
    return limits.compute_backend_windows(_log(spark, data_dir), limit)


def cacheability_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report edge-cacheable responses and their TTLs."""
    return audits.audit_cacheability(_log(spark, data_dir))


def gateway_access_audit(
    spark: SparkSession, data_dir: str, api_key: str = "sample-key"
) -> DataFrame:
    """Check each address's requests against the gateway's path and API key rules."""
    return audits.audit_gateway_access(_log(spark, data_dir), api_key)


def shadow_traffic_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare shadow traffic responses with the original responses."""
    return audits.compare_shadow_responses(_log(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly latency percentiles and distinct client addresses per backend."""
    return audits.estimate_hourly_latency(_log(spark, data_dir))


def bot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a bot classifier on labelled client addresses and score every address."""
    return bots.score_addresses(_log(spark, data_dir))


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "edge_requests")
