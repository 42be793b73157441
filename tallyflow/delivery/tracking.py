"""Courier position tracking and per-order tracking feeds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    sequence,
    struct,
    timestamp_micros,
    when,
)

from tallyflow.delivery.events import (
    COURIER_ASSIGNED,
    COURIER_LOCATION,
    EVENT_ORDER,
    ORDER_CANCELLED,
    ORDER_CREATED,
    ORDER_DELIVERED,
    destination,
    is_event_type,
    is_valid_position,
    filter_order_events,
    get_valid_pings,
)
from tallyflow.functions.geo import distance_m
from tallyflow.functions.times import MINUTE, period_index, shift_time
from tallyflow.operators.frames import latest, union_all
from tallyflow.operators.groups import last_per_key
from tallyflow.operators.intervals import interval_join
from tallyflow.operators.ordered import OrderedGroups, next_value
from tallyflow.storage.tables import BatchTable
from tallyflow.storage.workspace import materialize
from tallyflow.streaming.jobs import StreamJob

# How long a position stays valid, unless a newer one supersedes it.
POSITION_TTL_MINUTES = 5
POSITION_TTL = POSITION_TTL_MINUTES * MINUTE

_POSITION_SCHEMA = """
    courier_id bigint, event_time timestamp, event_id bigint, lat double, lon double,
    received_at timestamp"""


def get_current_positions(events: DataFrame) -> DataFrame:
    """Return each courier's latest position, unless expired as of the latest `received_at`."""
    is_fresh = col("event_time") > shift_time(
        latest(events, "received_at"), -POSITION_TTL
    )
    latest_pings = last_per_key(
        get_valid_pings(events).filter(is_fresh), ["courier_id"], EVENT_ORDER
    )
    return latest_pings.select("courier_id", "event_time", "place.*")


def build_position_intervals(pings: DataFrame) -> DataFrame:
    """Return each position's validity interval [`since`, `until`), split by minute (`period`)."""
    time = col("event_time")
    period = col("period")
    tracks = OrderedGroups(["courier_id"], EVENT_ORDER, sized_by=pings)
    intervals = (
        tracks.scan(tracks.without_copies(pings), next_at=next_value(time))
        .withColumn("until", least("next_at", shift_time(time, POSITION_TTL)))
        .filter(col("until") > time)
    )
    minutes = sequence(
        period_index(time, MINUTE), period_index(shift_time("until", -1), MINUTE)
    )
    return intervals.withColumn("period", explode(minutes)).select(
        "courier_id",
        period,
        "place",
        greatest(time, timestamp_micros(period * MINUTE)).alias("since"),
        least("until", timestamp_micros((period + 1) * MINUTE)).alias("until"),
    )


def interval_contains(time_col: str) -> Column:
    """Check whether `time_col` falls within an interval from `build_position_intervals`."""
    return (col(time_col) >= col("since")) & (col(time_col) < col("until"))


def build_tracking_feed(events: DataFrame) -> DataFrame:
    """Return the positions of each order's last assigned courier, from assignment to order end."""
    is_assignment = is_event_type(COURIER_ASSIGNED) & col("courier_id").isNotNull()
    is_creation = is_event_type(ORDER_CREATED)
    is_end = is_event_type(ORDER_DELIVERED, ORDER_CANCELLED)
    end_of_log = shift_time(latest(events, "event_time"), 1)
    trips = (
        filter_order_events(
            events, ORDER_CREATED, COURIER_ASSIGNED, ORDER_DELIVERED, ORDER_CANCELLED
        )
        .groupBy("order_id")
        .agg(
            F.min(when(is_creation, struct(*EVENT_ORDER, destination()))).alias(
                "order"
            ),
            F.max(when(is_assignment, struct(*EVENT_ORDER, "courier_id"))).alias(
                "assigned"
            ),
            F.min(when(is_end, col("event_time"))).alias("ended_at"),
        )
        .dropna(subset=["order", "assigned"])
        .select(
            "order_id",
            "order.destination",
            "assigned.courier_id",
            col("assigned.event_time").alias("since"),
            coalesce("ended_at", end_of_log).alias("until"),
        )
    )
    updates = interval_join(
        get_valid_pings(events), trips, ["courier_id"], "event_time", "event_id"
    )
    remaining = distance_m(col("place"), col("destination")).alias("remaining_m")
    return updates.select(
        "order_id", "event_id", "courier_id", "event_time", "place.*", remaining
    )


class PositionStream(StreamJob):
    """Streaming job that maintains each courier's latest position and evicts expired ones.

    Expiry is measured against a high watermark, the latest `received_at` of any event. It never
    decreases, so an evicted position cannot become valid again, and the table size is bounded by
    the number of active couriers. A row with a null `courier_id` persists the watermark even when
    no position carries it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = BatchTable(spark, f"{folder}/positions", _POSITION_SCHEMA)

    def positions(self) -> DataFrame:
        current = self._table.read_latest().dropna(subset="courier_id")
        return current.select("courier_id", "event_time", "lat", "lon")

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_position = is_event_type(COURIER_LOCATION) & is_valid_position()
        keyed = stream.withColumn("courier_id", when(is_position, col("courier_id")))
        return keyed.select(*self._table.schema.names)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        merged = materialize(
            batch.unionByName(self._table.read_latest(before=batch_id))
            .groupBy("courier_id")
            .agg(
                F.max(struct(*EVENT_ORDER, "lat", "lon")).alias("position"),
                F.max("received_at").alias("received_at"),
            )
            .select("courier_id", "position.*", "received_at")
        )
        high_watermark = merged.agg(F.max("received_at").alias("received_at"))
        is_fresh = shift_time("event_time", POSITION_TTL) > high_watermark.scalar()
        current = merged.filter(col("courier_id").isNotNull() & is_fresh)
        self._table.append(union_all(current, high_watermark), batch_id)
