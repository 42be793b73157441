"""Streaming order fulfilment: confirm an order on payment and offer it to the nearest courier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence

from tallyflow.delivery.dispatch import find_nearest_couriers
from tallyflow.delivery.events import (
    COURIER_LOCATION,
    ORDER_CREATED,
    PAYMENT_COMPLETED,
    is_event_type,
    is_valid_position,
    filter_order_events,
    event_location,
    get_valid_pings,
)
from tallyflow.delivery.orders import get_payment_outcomes
from tallyflow.delivery.tracking import POSITION_TTL_MINUTES
from tallyflow.functions.times import MINUTE, period_index
from tallyflow.operators.merge import prefilter_by_periods
from tallyflow.operators.skew import salted_join
from tallyflow.session import run_concurrently
from tallyflow.sources.recorded import SCHEMAS
from tallyflow.storage.lookup import KeyedTable, BucketedLog, hash_bucket, hour_bucket
from tallyflow.storage.tables import BatchTable
from tallyflow.storage.workspace import materialize
from tallyflow.streaming.jobs import StreamJob

_EVENT_FIELDS = "event_id bigint, event_time timestamp"
_LOCATION_FIELD = "place struct<lat double, lon double>"
_ORDER_EVENT_SCHEMA = (
    f"order_id bigint, event_type string, {_EVENT_FIELDS}, {_LOCATION_FIELD}"
)
_PING_SCHEMA = f"courier_id bigint, {_EVENT_FIELDS}, {_LOCATION_FIELD}, minute bigint"
_OFFER_SCHEMA = f"""
    order_id bigint, confirmed_at timestamp, {_LOCATION_FIELD}, courier_id bigint, distance_m bigint"""
_REQUEST_COLUMNS = ("order_id", "confirmed_at", "place")


class FulfilmentStream(StreamJob):
    """Maintains one confirmation and offer per order, regardless of event arrival order.

    Events may arrive out of order: a late creation event can retract a confirmation, and a late
    ping can change the nearest courier. Each batch therefore recomputes the orders that have new
    events and those confirmed within the TTL of one of its pings. All other offers are unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        by_order = hash_bucket("order_id")
        by_hour = hour_bucket()
        self._steps = BucketedLog(
            spark, f"{folder}/order_steps", _ORDER_EVENT_SCHEMA, by_order
        )
        self._pings = BucketedLog(spark, f"{folder}/positions", _PING_SCHEMA, by_hour)
        self._confirmations = BucketedLog(
            spark, f"{folder}/confirmations", "order_id bigint, minute bigint", by_hour
        )
        self._offers = KeyedTable(
            spark, f"{folder}/offers", _OFFER_SCHEMA, ["order_id"]
        )
        self.quarantine = BatchTable(
            spark, f"{folder}/quarantine", SCHEMAS["delivery_events"]
        )

    def offers(self) -> DataFrame:
        """Return each confirmed order with the courier it is offered to, if one was in range."""
        return self._offers.read().dropna(subset="confirmed_at").drop("place")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        order_events = filter_order_events(
            batch, ORDER_CREATED, PAYMENT_COMPLETED
        ).select("*", event_location())
        valid_pings = get_valid_pings(batch).withColumn(
            "minute", period_index("event_time", MINUTE)
        )
        invalid_pings = batch.filter(
            is_event_type(COURIER_LOCATION) & ~is_valid_position()
        )
        run_concurrently(
            self.spark,
            lambda: self._steps.append(
                order_events.to(self._steps.batches.schema).distinct(), batch_id
            ),
            lambda: self._pings.append(valid_pings, batch_id),
            lambda: self.quarantine.append(invalid_pings, batch_id),
        )

        requests = materialize(self._orders_to_revisit(batch_id))
        confirmed_minute = period_index("confirmed_at", MINUTE)
        lookback_minutes = sequence(
            confirmed_minute - POSITION_TTL_MINUTES, confirmed_minute
        )
        minutes = requests.select(explode(lookback_minutes).alias("minute"))
        candidate_pings = prefilter_by_periods(
            self._pings.read(batch_id + 1, near=minutes), minutes, "minute"
        )
        couriers = find_nearest_couriers(
            requests, candidate_pings.drop("minute"), "confirmed_at", k=1
        )
        confirmations = requests.select(
            "order_id", confirmed_minute.alias("minute")
        ).dropna()
        run_concurrently(
            self.spark,
            lambda: self._offers.upsert(
                requests.join(couriers, "order_id", "left"), batch_id
            ),
            lambda: self._confirmations.append(confirmations, batch_id),
        )

    def _orders_to_revisit(self, batch_id: int) -> DataFrame:
        minute = col("minute")
        minutes_in_ttl = explode(sequence(minute, minute + POSITION_TTL_MINUTES)).alias(
            "minute"
        )
        minutes = self._pings.batches.read_batch(batch_id).select(minutes_in_ttl)
        confirmations = self._confirmations.read(batch_id, near=minutes)
        ids_from_pings = prefilter_by_periods(confirmations, minutes, "minute").select(
            "order_id"
        )
        ids_from_events = self._steps.batches.read_batch(batch_id).select("order_id")
        affected_ids = ids_from_events.union(ids_from_pings).distinct()
        order_events = self._steps.read(batch_id + 1, near=affected_ids)
        histories = salted_join(
            order_events,
            affected_ids,
            ["order_id"],
            spread_by="event_id",
            how="left_semi",
        )
        return get_payment_outcomes(histories, "place").select(*_REQUEST_COLUMNS)
