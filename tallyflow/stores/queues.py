"""Message queue state. A message's lifecycle runs from its first `create` to the next `ack`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, max_by, min_by, struct, when

from tallyflow.functions.constants import look_up
from tallyflow.functions.times import MINUTE, floor_time
from tallyflow.operators.frames import union_all
from tallyflow.operators.ordered import (
    OrderedGroups,
    group_min,
    last_before,
    row_number,
    running_sum,
)
from tallyflow.storage.workspace import materialize

# A message's status after each operation.
STATUS_BY_OP = {
    "create": "queued",
    "take": "processing",
    "retry": "queued",
    "ack": "acknowledged",
}

_MESSAGE_KEY = ("store", "item_key")


def get_status_transitions(ops_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return the operations in each message's lifecycle, with `status` and `previous_status`."""
    op = col("op")
    seq = col("seq")
    created_seq = col("created_seq")
    events_df = _filter_queue_ops(ops_df).select(
        *_MESSAGE_KEY, seq, op, "logged_at", *extra_cols
    )
    message_groups = OrderedGroups(_MESSAGE_KEY, [seq], sized_by=events_df)
    scanned_df = message_groups.scan(
        message_groups.without_copies(events_df),
        created_seq=group_min(when(op == "create", seq)),
        ack_seq=last_before(when(op == "ack", seq)),
        handled=last_before(when(op != "create", struct(seq, op))),
    )
    is_first_create = seq == created_seq
    is_active = (seq > created_seq) & (greatest("ack_seq", created_seq) == created_seq)
    last_event = col("handled")
    previous_op = when(last_event["seq"] > created_seq, last_event["op"]).otherwise(
        "create"
    )
    return scanned_df.filter(is_first_create | ((op != "create") & is_active)).select(
        *events_df.columns,
        look_up(STATUS_BY_OP, op).alias("status"),
        when(~is_first_create, look_up(STATUS_BY_OP, previous_op)).alias(
            "previous_status"
        ),
    )


def get_message_states(ops_df: DataFrame) -> DataFrame:
    """Return each message's final status, attempt count and, if queued, its queue position.

    Positions follow creation order, so a retried message returns to its original position.
    """
    is_create = col("op") == "create"
    messages_df = materialize(
        get_status_transitions(ops_df, when(is_create, col("body")).alias("payload"))
        .groupBy("store", col("item_key").alias("message_id"))
        .agg(
            max_by("status", "seq").alias("status"),
            count_if(col("op") == "take").alias("attempts"),
            min_by("logged_at", "seq").alias("created_at"),
            F.max("payload").alias("payload"),
            F.min("seq").alias("created_seq"),
        )
    )
    is_queued = col("status") == "queued"
    queue_groups = OrderedGroups(["store"], ["created_seq"])
    ranked_df = queue_groups.scan(
        messages_df.filter(is_queued), queue_place=row_number()
    )
    return union_all(ranked_df, messages_df.filter(~is_queued)).drop("created_seq")


def compute_depth_by_minute(ops_df: DataFrame) -> DataFrame:
    """Compute each queue's throughput and depth for every minute with activity.

    Counts the messages created and acknowledged in the minute, and those queued or in flight at
    the end of it.
    """

    def net_change(status: str) -> Column:
        enters, leaves = (
            col(name).eqNullSafe(status) for name in ("status", "previous_status")
        )
        return enters.cast("int") - leaves.cast("int")

    active_statuses = ("queued", "processing")
    changes_df = get_status_transitions(ops_df).select(
        "store",
        "seq",
        "op",
        floor_time("logged_at", MINUTE).alias("minute_at"),
        *[net_change(status).alias(f"{status}_change") for status in active_statuses],
    )
    running_totals = {
        status: running_sum(col(f"{status}_change")) for status in active_statuses
    }
    return (
        OrderedGroups(["store"], ["seq"], sized_by=_filter_queue_ops(ops_df))
        .scan(changes_df, **running_totals)
        .groupBy("store", "minute_at")
        .agg(
            count_if(col("op") == "create").alias("created"),
            count_if(col("op") == "ack").alias("acknowledged"),
            *[max_by(status, "seq").alias(status) for status in active_statuses],
        )
    )


def _filter_queue_ops(ops_df: DataFrame) -> DataFrame:
    return ops_df.filter(col("op").isin(*STATUS_BY_OP) & col("item_key").isNotNull())
