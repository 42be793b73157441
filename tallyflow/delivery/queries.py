"""Delivery jobs over the recorded table `delivery_events` in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from tallyflow.delivery import dispatch, eta, events, orders, tracking
from tallyflow.delivery.fulfilment import FulfilmentStream
from tallyflow.sources.recorded import load
from tallyflow.storage.tables import store
from tallyflow.storage.workspace import materialize, resolve_work_folder
from tallyflow.streaming.replay import Replay


def confirm_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each order was paid within its payment window."""
    return orders.get_confirmation_status(_log(spark, data_dir))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unpaid orders, duplicate charges, amount mismatches and orphaned payments."""
    return orders.reconcile_payments(_log(spark, data_dir))


def order_lifecycle(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the order status history table, flagging invalid transitions."""
    history = orders.build_status_history(_log(spark, data_dir))
    return store(history, f"{resolve_work_folder(spark, output)}/order_status_history")


def latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each courier's latest unexpired position in batch mode."""
    return tracking.get_current_positions(_log(spark, data_dir))


def nearby_couriers(
    spark: SparkSession,
    data_dir: str,
    couriers: int = 5,
    radius_m: int = dispatch.SEARCH_RADIUS_M,
) -> DataFrame:
    """Find the couriers nearest to each order at the time it was placed."""
    event_log = _log(spark, data_dir)
    placed_orders = events.orders(event_log, events.event_location())
    nearest_couriers = dispatch.find_nearest_couriers(
        placed_orders,
        events.get_valid_pings(event_log),
        "created_at",
        couriers,
        radius_m,
    )
    return nearest_couriers.select(
        "order_id", col("rank").alias("place"), "courier_id", "distance_m"
    )


def dispatch_couriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match orders to nearby couriers every five minutes, closest pairs first."""
    return dispatch.match_orders(_log(spark, data_dir))


def order_tracking_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join courier positions to the orders being delivered, with the remaining distance."""
    return tracking.build_tracking_feed(_log(spark, data_dir))


def delivery_eta_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a delivery ETA model, record its holdout error and return its predictions."""
    folder = resolve_work_folder(spark, output)
    examples = materialize(eta.build_examples(_log(spark, data_dir)))
    model = eta.EtaModel(spark, f"{folder}/eta_model")
    model.train(examples)
    predictions = model.predict(examples)
    store(eta.compute_holdout_error(predictions), f"{folder}/eta_error")
    return predictions


def stream_latest_positions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each courier's latest unexpired position in streaming mode, across a restart."""
    folder = resolve_work_folder(spark, output)
    replay = _build_replay(spark, data_dir, folder)
    return replay.play_with_restart(
        lambda: tracking.PositionStream(spark, folder)
    ).positions()


def stream_order_fulfilment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Confirm orders and offer each to the nearest courier in streaming mode, across a restart."""
    folder = resolve_work_folder(spark, output)
    replay = _build_replay(spark, data_dir, folder)
    return replay.play_with_restart(lambda: FulfilmentStream(spark, folder)).offers()


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "delivery_events")


def _build_replay(spark: SparkSession, data_dir: str, folder: str) -> Replay:
    return Replay.evenly(_log(spark, data_dir), folder, unix_micros("received_at"))
