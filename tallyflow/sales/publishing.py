"""Stateless producers that recover their progress from the event log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyflow.operators.merge import unseen
from tallyflow.sales.csv_lines import salvage
from tallyflow.sales.events import decode_events, encode_events
from tallyflow.sales.table_rules import OUTBOX_BATCH_SIZE, to_ingestion_records
from tallyflow.sources.event_log import FileEventLog
from tallyflow.sources.outbox import Outbox
from tallyflow.storage.workspace import materialize

_LINE_KEYS = ["origin", "record_no"]


def publish_oldest(
    outbox: Outbox,
    log: FileEventLog,
    batch_size: int = OUTBOX_BATCH_SIZE,
    producer: str = "outbox",
) -> DataFrame:
    """Publish the oldest pending sales, mark only those as published, and return the decoded events.

    The previous run may have stopped before marking its rows, so they are marked again first.
    """
    producer_log = log.sent_by(producer)
    batch_id = producer_log.next_batch_id()
    sale_id = col("event_key").alias("sale_id")
    if batch_id:
        outbox.mark_published(producer_log.read_latest().select(sale_id))
    log.publish(
        to_ingestion_records(outbox.pending(oldest=batch_size)), producer, batch_id
    )
    outbox.mark_published(producer_log.read_batch(batch_id).select(sale_id))
    return decode_events(producer_log.read_batch(batch_id))


def publish_recovered_sales(
    records: DataFrame, log: FileEventLog, producer: str = "salvage"
) -> DataFrame:
    """Return the valid sales among `abandoned` CSV records and publish those not yet in the log."""
    producer_log = log.sent_by(producer)
    sales = materialize(salvage(records))
    unpublished = unseen(
        encode_events(sales), producer_log.read(), [*_LINE_KEYS, "event_value"]
    )
    log.publish(
        sales.join(unpublished, _LINE_KEYS, "left_semi"),
        producer,
        producer_log.next_batch_id(),
    )
    return sales
