"""Order confirmation, payment reconciliation and state transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count_if,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallyflow.delivery.events import (
    COURIER_ASSIGNED,
    EVENT_ORDER,
    ORDER_CANCELLED,
    ORDER_CREATED,
    ORDER_DELIVERED,
    PAYMENT_COMPLETED,
    PAYMENT_FAILED,
    is_event_type,
    filter_order_events,
)
from tallyflow.functions.amounts import round_to_cents
from tallyflow.functions.constants import look_up
from tallyflow.functions.times import MINUTE, shift_time
from tallyflow.operators.frames import latest
from tallyflow.operators.ordered import (
    OrderedGroups,
    group_min,
    last_before,
    next_value,
    row_number,
)

PAYMENT_WINDOW = 15 * MINUTE

STATE_BY_EVENT_TYPE = {
    ORDER_CREATED: "created",
    PAYMENT_COMPLETED: "paid",
    COURIER_ASSIGNED: "assigned",
    ORDER_DELIVERED: "delivered",
    ORDER_CANCELLED: "cancelled",
}
# The valid predecessors of each state; '' means no previous state.
VALID_PREVIOUS_STATES = {
    "created": [""],
    "paid": ["created"],
    "assigned": ["paid"],
    "delivered": ["assigned"],
    "cancelled": ["created", "paid", "assigned"],
}


def get_payment_outcomes(events: DataFrame, *order_columns: str) -> DataFrame:
    """Return each order's first completed payment time and failure count in its payment window."""
    order_events = filter_order_events(
        events, ORDER_CREATED, PAYMENT_COMPLETED, PAYMENT_FAILED
    )
    order_events = order_events.select(
        "order_id", "event_type", *EVENT_ORDER, *order_columns
    )
    histories = OrderedGroups(["order_id"], EVENT_ORDER, sized_by=order_events)
    creation = when(is_event_type(ORDER_CREATED), struct(*EVENT_ORDER, *order_columns))

    order = col("order")
    event_time = col("event_time")
    created_at = order["event_time"].alias("created_at")
    in_window = event_time.between(created_at, shift_time(created_at, PAYMENT_WINDOW))
    return (
        histories.scan(
            histories.without_copies(order_events), order=group_min(creation)
        )
        .filter(order.isNotNull())
        .groupBy(
            "order_id", created_at, *[order[name].alias(name) for name in order_columns]
        )
        .agg(
            F.min(when(in_window & is_event_type(PAYMENT_COMPLETED), event_time)).alias(
                "confirmed_at"
            ),
            count_if(in_window & is_event_type(PAYMENT_FAILED)).alias(
                "failed_payments"
            ),
        )
    )


def get_confirmation_status(events: DataFrame) -> DataFrame:
    """Classify each order as `confirmed`, `waiting` or `expired` as of the end of the log."""
    status = (
        when(col("confirmed_at").isNotNull(), "confirmed")
        .when(
            shift_time("created_at", PAYMENT_WINDOW) > latest(events, "received_at"),
            "waiting",
        )
        .otherwise("expired")
    )
    return get_payment_outcomes(events).select(
        "order_id",
        "created_at",
        status.alias("status"),
        "confirmed_at",
        "failed_payments",
    )


def reconcile_payments(events: DataFrame) -> DataFrame:
    """Reconcile each order's price with its completed payments, regardless of payment time."""
    is_creation = is_event_type(ORDER_CREATED)
    is_payment = is_event_type(PAYMENT_COMPLETED)
    payment_totals = (
        filter_order_events(events, ORDER_CREATED, PAYMENT_COMPLETED)
        .select("order_id", "event_type", *EVENT_ORDER, "amount")
        .distinct()
        .groupBy("order_id")
        .agg(
            F.min(when(is_creation, struct(*EVENT_ORDER, "amount"))).alias("creation"),
            count_if(is_payment).alias("payments"),
            F.sum(when(is_payment, col("amount"))).alias("paid"),
        )
    )
    price = col("creation.amount")
    payment_count = col("payments")
    status = (
        when(col("creation").isNull(), "no_order")
        .when(payment_count == 0, "unpaid")
        .when(payment_count > 1, "charged_again")
        .when(col("paid") == price, "matched")
        .otherwise("wrong_amount")
    )
    paid_amount = round_to_cents(zeroifnull("paid")).alias("paid")
    return payment_totals.select(
        "order_id",
        price.alias("price"),
        payment_count,
        paid_amount,
        status.alias("status"),
    )


def build_status_history(events: DataFrame) -> DataFrame:
    """Return one row per order state transition, with entry and exit times and a validity flag."""
    state = col("state")
    previous_state = coalesce("previous", lit(""))
    states = filter_order_events(events, *STATE_BY_EVENT_TYPE).select(
        "order_id",
        *EVENT_ORDER,
        look_up(STATE_BY_EVENT_TYPE, col("event_type")).alias("state")
    )
    histories = OrderedGroups(["order_id"], EVENT_ORDER, sized_by=states)
    with_previous = histories.scan(
        histories.without_copies(states), previous=last_before(state)
    )
    transitions = histories.scan(
        with_previous.filter(state != previous_state),
        step_no=row_number(),
        left_at=next_value(col("event_time")),
    )
    return transitions.select(
        "order_id",
        col("step_no").cast("int"),
        state,
        col("event_time").alias("entered_at"),
        "left_at",
        array_contains(look_up(VALID_PREVIOUS_STATES, state), previous_state).alias(
            "expected"
        ),
    )
