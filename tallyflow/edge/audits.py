"""Access log audits: response outcomes, latency, caching, gateway access and shadow traffic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    nullifzero,
    percentile_approx,
    struct,
    when,
)

from tallyflow.edge.requests import header, deduplicate_requests
from tallyflow.functions.http import shared_cache_lifetime
from tallyflow.functions.sketches import estimate_distinct
from tallyflow.functions.text import empty_if_null, null_if_empty
from tallyflow.functions.times import HOUR, floor_time
from tallyflow.operators.skew import salted_join

# Edge cache TTL for responses that specify none, and the gateway's path prefix and API key header.
DEFAULT_TTL_SECONDS = 10
API_PREFIX = "/api/"
API_KEY_HEADER = "x-api-key"

_PERCENTILES = (50, 95, 99)
_PERCENTILE_ACCURACY = 2_000


def count_response_outcomes(log: DataFrame) -> DataFrame:
    """Count requests per backend by outcome: OK, rate-limited, other status or no response."""
    status = col("status")
    return (
        deduplicate_requests(log, empty_if_null("target").alias("target"), status)
        .groupBy("target")
        .agg(
            count("*").alias("sent"),
            count_if(status == 200).alias("ok"),
            count_if(status == 429).alias("limited"),
            count_if(~status.isin(200, 429)).alias("other"),
            count_if(status.isNull()).alias("errors"),
        )
    )


def estimate_hourly_latency(log: DataFrame) -> DataFrame:
    """Estimate latency percentiles and distinct client addresses per backend and hour."""
    quantiles = [percent / 100 for percent in _PERCENTILES]
    latencies = percentile_approx("latency_ms", quantiles, _PERCENTILE_ACCURACY)
    target = empty_if_null("target").alias("target")
    hour_at = floor_time("requested_at", HOUR).alias("hour_at")
    return (
        deduplicate_requests(log, target, hour_at, "latency_ms", "remote_addr")
        .groupBy("target", "hour_at")
        .agg(
            count("*").alias("requests"),
            *[
                latencies[i].alias(f"p{percent}_ms")
                for i, percent in enumerate(_PERCENTILES)
            ],
            estimate_distinct(null_if_empty("remote_addr")).alias("addresses"),
        )
    )


def audit_cacheability(
    log: DataFrame, default_ttl: int = DEFAULT_TTL_SECONDS
) -> DataFrame:
    """Count edge-cacheable responses and report their TTL range per method and URL."""
    is_eligible = col("method").isin("GET", "HEAD") & (col("status") == 200)
    lifetime = when(
        is_eligible, shared_cache_lifetime(col("cache_control"), default_ttl)
    )
    ttl = nullifzero("lifetime")
    return (
        deduplicate_requests(log, "method", "url", lifetime.alias("lifetime"))
        .groupBy("method", "url")
        .agg(
            count("*").alias("requests"),
            count(ttl).alias("cacheable"),
            F.min(ttl).alias("min_ttl_s"),
            F.max(ttl).alias("max_ttl_s"),
        )
    )


def audit_gateway_access(log: DataFrame, api_key: str) -> DataFrame:
    """Count gateway authorization outcomes and distinct invalid API keys per client address."""
    key = header(API_KEY_HEADER)
    verdict = col("verdict")
    classified = log.withColumn(
        "verdict",
        when(~col("url").startswith(API_PREFIX), "off_route")
        .when(key == api_key, "authorized")
        .otherwise("unauthorized"),
    )
    wrong_key = when((verdict == "unauthorized") & (key != ""), key).alias("wrong_key")
    verdicts = ("off_route", "unauthorized", "authorized")
    return (
        deduplicate_requests(
            classified,
            empty_if_null("remote_addr").alias("remote_addr"),
            verdict,
            wrong_key,
        )
        .groupBy("remote_addr")
        .agg(
            *[count_if(verdict == name).alias(name) for name in verdicts],
            count_distinct("wrong_key").alias("keys_tried"),
        )
    )


def compare_shadow_responses(log: DataFrame) -> DataFrame:
    """Compare each shadow request's status, body hash and latency with its original's."""
    response_cols = ("status", "body_hash", "latency_ms")
    shadows = deduplicate_requests(
        log.filter(col("shadow_of").isNotNull()), "shadow_of", *response_cols
    )
    originals = deduplicate_requests(log, *response_cols).select(
        col("request_id").alias("shadow_of"), struct(*response_cols).alias("original")
    )
    original = col("original")
    outcome = (
        when(original.isNull(), "no_original")
        .when(~original["status"].eqNullSafe(col("status")), "status_differs")
        .when(~original["body_hash"].eqNullSafe(col("body_hash")), "body_differs")
        .otherwise("equal")
    )
    delta = col("latency_ms").cast("bigint") - original["latency_ms"]
    return salted_join(
        shadows, originals, ["shadow_of"], "request_id", how="left"
    ).select(
        "request_id",
        "shadow_of",
        outcome.alias("outcome"),
        delta.alias("latency_delta_ms"),
    )
