"""Percentage-based rollout from the legacy backend to the new one."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lit,
    sequence,
    stack,
    when,
    zeroifnull,
)

from tallyflow.edge.requests import header, deduplicate_requests, with_subject
from tallyflow.functions.http import percent_decode, raw_cookie
from tallyflow.functions.text import polynomial_hash
from tallyflow.operators.frames import union_all

# Backend names, and the header and cookie that override the backend assignment.
NEW, LEGACY = "new", "legacy"
OVERRIDE_HEADER = "x-backend-target"
OVERRIDE_COOKIE = "backend"


@dataclass(frozen=True)
class RolloutConfig:
    """Rollout percentage and feature flags for a backend migration."""

    percentage: int = 25
    new_for_everyone: bool = False
    allow_override: bool = True

    def __post_init__(self) -> None:
        if not 0 <= self.percentage <= 100:
            raise ValueError("percentage must lie between 0 and 100")


def assign_backends(
    log: DataFrame, config: RolloutConfig = RolloutConfig()
) -> DataFrame:
    """Assign each request a backend and reason: override, else feature flag, bucket or default."""
    override = when(lit(config.allow_override), col("override"))
    flag_enabled = lit(config.new_for_everyone)
    in_cohort = col("bucket") < config.percentage
    backend = coalesce(override, when(flag_enabled | in_cohort, NEW).otherwise(LEGACY))
    reason = (
        when(override.isNotNull(), "explicit override")
        .when(flag_enabled, "feature flag")
        .when(in_cohort, f"percentage rollout {config.percentage}%")
        .otherwise("default legacy route")
    )
    return _with_bucket(_extract_overrides(log)).select(
        "request_id",
        "subject",
        "bucket",
        backend.alias("backend"),
        reason.alias("reason"),
    )


def simulate_ramp(log: DataFrame) -> DataFrame:
    """Count the requests and subjects routed to the new backend at each percentage from 0 to 100.

    Each subject is counted once, at the lowest percentage that routes it to the new backend. Only
    these aggregates (at most 101 rows) are then exploded across the higher percentages.
    """
    forced, eligible = col("forced"), col("free")
    subjects = (
        _extract_overrides(log)
        .groupBy("subject")
        .agg(
            count_if(col("override") == NEW).alias("forced"),
            count_if(col("override").isNull()).alias("free"),
        )
    )
    forced_row = (lit(0), forced, forced > 0)
    cohort_row = (col("bucket") + 1, eligible, (forced == 0) & (eligible > 0))
    increments = (
        _with_bucket(subjects)
        .select(
            stack(lit(2), *forced_row, *cohort_row).alias(
                "since", "requests", "is_first"
            )
        )
        .groupBy("since")
        .agg(
            F.sum("requests").alias("requests"), count_if("is_first").alias("subjects")
        )
        .withColumn("percentage", explode(sequence("since", lit(100))))
    )
    percentages = log.sparkSession.range(101).select(
        col("id").cast("int").alias("percentage")
    )
    return (
        union_all(increments, percentages)
        .groupBy("percentage")
        .agg(
            *[
                zeroifnull(F.sum(name)).alias(f"new_{name}")
                for name in ("requests", "subjects")
            ]
        )
    )


def _extract_overrides(log: DataFrame) -> DataFrame:
    """Return each request's `subject` and its backend `override`, if any."""
    header_value = header(OVERRIDE_HEADER)
    requested = when(header_value != "", header_value).otherwise(
        percent_decode(col("cookie"))
    )
    enriched = (
        with_subject(log)
        .withColumn("cookie", raw_cookie(header("cookie"), OVERRIDE_COOKIE))
        .withColumn("wish", requested)
    )
    override = when(col("wish").isin(NEW, LEGACY), col("wish"))
    return deduplicate_requests(enriched, "subject", override.alias("override"))


def _with_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("bucket", (polynomial_hash(col("subject")) % 100).cast("int"))
