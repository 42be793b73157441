"""Event types and the order and position helpers shared by all delivery jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyflow.functions.geo import place
from tallyflow.operators.groups import first_per_key

ORDER_CREATED = "order.created"
PAYMENT_COMPLETED = "payment.completed"
PAYMENT_FAILED = "payment.failed"
COURIER_ASSIGNED = "courier.assigned"
COURIER_LOCATION = "courier.location"
ORDER_DELIVERED = "order.delivered"
ORDER_CANCELLED = "order.cancelled"

# Events are ordered by event time (the producer's clock), with the event ID as a tiebreaker.
EVENT_ORDER = ("event_time", "event_id")


def is_event_type(*event_types: str) -> Column:
    return col("event_type").isin(*event_types)


def filter_order_events(events: DataFrame, *event_types: str) -> DataFrame:
    """Return events of the given types that have a non-null `order_id`."""
    return events.filter(is_event_type(*event_types) & col("order_id").isNotNull())


def orders(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Return `order_id`, `created_at` and `columns` from each order's earliest creation event."""
    creation_events = filter_order_events(events, ORDER_CREATED).select(
        "order_id", *EVENT_ORDER, *columns
    )
    earliest_events = first_per_key(creation_events, ["order_id"], EVENT_ORDER)
    return earliest_events.withColumnRenamed("event_time", "created_at").drop(
        "event_id"
    )


def event_location() -> Column:
    """Return the courier's location, or the restaurant's for an order event."""
    return place("lat", "lon").alias("place")


def destination() -> Column:
    return place("dest_lat", "dest_lon").alias("destination")


def is_valid_position() -> Column:
    return col("courier_id").isNotNull() & event_location().isNotNull()


def get_valid_pings(events: DataFrame) -> DataFrame:
    """Return valid courier location pings, including duplicates."""
    pings = events.filter(is_event_type(COURIER_LOCATION) & is_valid_position())
    return pings.select("courier_id", *EVENT_ORDER, event_location())
