"""Host-based request routing with simple, failover and weighted policies."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, pmod, when, xxhash64

from tallyflow.edge.requests import deduplicate_requests
from tallyflow.operators.frames import create_literal_df

POLICY_SCHEMA = """
    host string, policy string, position int, destination string, weight int, healthy boolean"""

_SHOP_POLICIES = (
    ("static.shop.example", "simple", 1, "origin", None, True),
    ("api.shop.example", "failover", 1, "primary", None, False),
    ("api.shop.example", "failover", 2, "secondary", None, True),
    ("web.shop.example", "weighted", 1, "blue", 80, True),
    ("web.shop.example", "weighted", 2, "green", 20, True),
)


def build_shop_policies(spark: SparkSession) -> DataFrame:
    """Build the example shop's policy table, in which the primary API is unhealthy."""
    return create_literal_df(spark, _SHOP_POLICIES, POLICY_SCHEMA)


def assign_destinations(log: DataFrame, policies: DataFrame) -> DataFrame:
    """Assign each request a policy and destination; both are null if its host has no usable policy.

    Weighted routing hashes the request id, so it is deterministic across reruns and task retries.
    The policy table is configuration data, small enough for Spark to auto-broadcast by size.
    """
    weight_ranges = _compute_weight_ranges(policies)
    requests = deduplicate_requests(log, "host")
    bucket = pmod(xxhash64("request_id"), col("total"))
    join_cond = (col("host") == col("for_host")) & bucket.between(
        col("low"), col("high")
    )
    return requests.join(weight_ranges, join_cond, "left").select(
        "request_id", "policy", "destination"
    )


def _compute_weight_ranges(policies: DataFrame) -> DataFrame:
    """Compute each destination's range of hash buckets from its weight.

    Non-weighted policies give all the weight to one destination: the first healthy one, or the
    last one if none is healthy.
    """
    by_host = Window.partitionBy("host")
    position = col("position")
    preferred = coalesce(
        F.min(when(col("healthy"), position)).over(by_host),
        F.max(position).over(by_host),
    )
    weight = when(col("policy") == "weighted", col("weight")).when(
        position == preferred, 1
    )
    cumulative_weight = F.sum("share").over(by_host.orderBy(position, "destination"))
    return (
        policies.withColumn("share", weight)
        .filter(col("share") > 0)
        .select(
            col("host").alias("for_host"),
            "policy",
            "destination",
            (cumulative_weight - col("share")).alias("low"),
            (cumulative_weight - 1).alias("high"),
            F.sum("share").over(by_host).alias("total"),
        )
    )
