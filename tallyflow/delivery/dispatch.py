"""Nearest-courier search and order-to-courier matching."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, timestamp_micros, unix_micros

from tallyflow.delivery.events import (
    EVENT_ORDER,
    orders,
    event_location,
    get_valid_pings,
)
from tallyflow.delivery.tracking import interval_contains, build_position_intervals
from tallyflow.functions.times import MINUTE, period_index
from tallyflow.operators.frames import union_all
from tallyflow.operators.groups import last_per_key
from tallyflow.operators.matching import greedy_matching
from tallyflow.operators.merge import unseen
from tallyflow.operators.proximity import (
    find_nearest_neighbours,
    join_within_radius,
    compute_search_radii,
)
from tallyflow.session import run_concurrently
from tallyflow.storage.workspace import materialize

SEARCH_RADIUS_M = 3_000
DISPATCH_INTERVAL = 5 * MINUTE


def find_nearest_couriers(
    requests: DataFrame,
    pings: DataFrame,
    time_col: str,
    k: int,
    radius_m: int = SEARCH_RADIUS_M,
) -> DataFrame:
    """Return the `k` couriers nearest to each order's `place` as of `time_col`, with a `rank`."""
    query_points = requests.dropna(subset=["place", time_col]).select(
        "order_id", "place", time_col, period_index(time_col, MINUTE).alias("period")
    )
    radii = compute_search_radii(
        pings.withColumn("period", period_index("event_time", MINUTE)), radius_m
    )
    couriers = build_position_intervals(pings)
    if len(radii) > 1:
        query_points = materialize(query_points)
        couriers = materialize(_prune_colocated_couriers(couriers, k))
    return find_nearest_neighbours(
        query_points,
        couriers,
        ("order_id", "courier_id"),
        k,
        radii,
        interval_contains(time_col),
    )


def _prune_colocated_couriers(couriers: DataFrame, k: int) -> DataFrame:
    """Drop couriers that cannot be among the `k` nearest for any order.

    Reducing the radius cannot separate couriers with identical coordinates, such as at a depot.
    But if `k` of them stay there for a full minute, those with higher IDs lose every tie-break in
    that minute and can be pruned.
    """
    location_keys = ["period", "place"]
    rank_window = Window.partitionBy(*location_keys).orderBy("courier_id")
    id_cutoffs = (
        couriers.groupBy(*location_keys, "courier_id")
        .agg(F.sum(unix_micros("until") - unix_micros("since")).alias("stay"))
        .filter(col("stay") == MINUTE)
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") == k)
        .select(*location_keys, col("courier_id").alias("last_id"))
    )
    # Materialize the lookup so that AQE can broadcast it or split skewed partitions.
    with_cutoffs = couriers.join(materialize(id_cutoffs), location_keys, "left")
    is_eligible = col("last_id").isNull() | (col("courier_id") <= col("last_id"))
    return with_cutoffs.filter(is_eligible).drop("last_id")


def match_orders(events: DataFrame, radius_m: int = SEARCH_RADIUS_M) -> DataFrame:
    """Match orders to couriers every five minutes, closest pairs first and one order per courier.

    Each order is considered once, at the end of the interval in which it was placed, against the
    couriers that pinged in that interval. Because matching is greedy by distance, the search radius
    can grow incrementally, with each wider search limited to unmatched orders and couriers.
    """
    placed_orders = orders(events, event_location()).withColumn(
        "period", period_index("created_at", DISPATCH_INTERVAL)
    )
    pings = get_valid_pings(events).withColumn(
        "period", period_index("event_time", DISPATCH_INTERVAL)
    )
    latest_pings = last_per_key(pings, ["period", "courier_id"], EVENT_ORDER)

    site = col("place").cast("string").alias("site")
    pending_orders, available_couriers = run_concurrently(
        events.sparkSession,
        lambda: materialize(
            placed_orders.select("period", "place", site, col("order_id").alias("id"))
        ),
        lambda: materialize(
            latest_pings.select("period", "place", site, col("courier_id").alias("id"))
        ),
    )
    dispatch_time = timestamp_micros((col("period") + 1) * DISPATCH_INTERVAL)
    scheduled_orders = pending_orders.select(
        col("id").alias("order_id"), dispatch_time.alias("round_at")
    )
    pending_orders = pending_orders.dropna(subset="place")

    def get_distinct_sites(df: DataFrame, site_col: str) -> DataFrame:
        return df.select("period", "place", col("site").alias(site_col)).distinct()

    matches = []
    for radius in compute_search_radii(available_couriers, radius_m):
        candidate_pairs = join_within_radius(
            get_distinct_sites(pending_orders, "left_site"),
            get_distinct_sites(available_couriers, "right_site"),
            radius,
        )
        new_matches = greedy_matching(
            pending_orders,
            available_couriers,
            candidate_pairs.withColumnRenamed("distance_m", "cost"),
        )
        if radius < radius_m:
            new_matches = materialize(new_matches)
            pending_orders = unseen(
                pending_orders, new_matches.withColumnRenamed("left_id", "id"), ["id"]
            )
            available_couriers = unseen(
                available_couriers,
                new_matches.withColumnRenamed("right_id", "id"),
                ["period", "id"],
            )
        matches.append(new_matches.select("left_id", "right_id", "cost"))

    assignments = union_all(*matches).toDF("order_id", "courier_id", "distance_m")
    return scheduled_orders.join(assignments, "order_id", "left")
