"""Rate limit checks: per-second backend limits and per-minute client address limits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, greatest, lit, window

from tallyflow.edge.requests import has_address, deduplicate_requests
from tallyflow.functions.times import SECOND
from tallyflow.operators.anchored_windows import compute_anchored_windows
from tallyflow.streaming.jobs import AggregateJob

BACKEND_REQUESTS_PER_SECOND = 100
ADDRESS_REQUESTS_PER_MINUTE = 200

_OVER_LIMIT_SCHEMA = (
    "remote_addr string, minute_at timestamp, requests bigint, excess bigint"
)


def compute_backend_windows(
    log: DataFrame, limit: int = BACKEND_REQUESTS_PER_SECOND
) -> DataFrame:
    """Reconstruct each backend's one-second rate limit windows, anchored at their first request."""
    requests = deduplicate_requests(
        log.filter(col("target").isNotNull()), "target", "requested_at"
    )
    return compute_anchored_windows(requests, "target", "requested_at", SECOND).select(
        "target",
        "opened_at",
        col("events").alias("requests"),
        greatest(col("events") - limit, lit(0)).alias("over_limit"),
    )


def offenders(
    log: DataFrame,
    limit: int = ADDRESS_REQUESTS_PER_MINUTE,
    max_delay: str | None = None,
) -> DataFrame:
    """Return (address, minute) pairs with more than `limit` requests, in batch or streaming mode.

    A stream keeps every request id in state, so duplicates are dropped however late they arrive.
    Setting `max_delay` (e.g. "1 hour") adds a watermark that drops late rows and evicts old ids.
    """
    requests = log.filter(has_address()).select(
        "request_id", "remote_addr", "requested_at"
    )
    if max_delay:
        requests = requests.withWatermark("requested_at", max_delay)
    return (
        requests.distinct()
        .groupBy("remote_addr", window("requested_at", "1 minute"))
        .agg(count("*").alias("requests"))
        .filter(col("requests") > limit)
        .select(
            "remote_addr",
            col("window.start").alias("minute_at"),
            "requests",
            (col("requests") - limit).alias("excess"),
        )
    )


def offender_tracker(
    spark: SparkSession,
    folder: str,
    limit: int = ADDRESS_REQUESTS_PER_MINUTE,
    max_delay: str | None = None,
) -> AggregateJob:
    """Create a streaming job that maintains the `offenders` table from the access log."""
    return AggregateJob(
        spark,
        folder,
        lambda log: offenders(log, limit, max_delay),
        _OVER_LIMIT_SCHEMA,
        ["remote_addr", "minute_at"],
    )
