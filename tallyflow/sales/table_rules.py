"""Default source, outbox ordering and constraints for the relational sales table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    expr,
    length,
    lit,
    struct,
    when,
)

from tallyflow.functions.amounts import round_to_cents
from tallyflow.functions.text import is_blank
from tallyflow.operators.groups import with_is_first
from tallyflow.operators.ordered import numbered
from tallyflow.sales.events import SALE_COLUMNS
from tallyflow.sales.records import TABLE_SOURCE

OUTBOX_BATCH_SIZE = 500
OUTBOX_ORDER = ("event_time", "sale_id")

# Column size limits; lengths are in code points.
STORED_AMOUNT_TYPE = "decimal(12,2)"
MAX_ID_LENGTH = 64
MAX_NAME_LENGTH = 120
MAX_SOURCE_LENGTH = 32


def table_sales(table: DataFrame) -> DataFrame:
    """Select the sale columns, replacing a blank source with the default."""
    source = col("source")
    source_or_default = when(~is_blank(source), source).otherwise(TABLE_SOURCE)
    return table.withColumn("source", source_or_default).select(*SALE_COLUMNS)


def get_published_sales(table: DataFrame) -> DataFrame:
    return table_sales(table.filter(col("published")))


def get_pending_sales(table: DataFrame, oldest: int | None = None) -> DataFrame:
    """Return sales not yet published to the event log, optionally limited to the `oldest` N."""
    pending_df = table_sales(table.filter(~col("published")))
    return (
        pending_df
        if oldest is None
        else pending_df.orderBy(*OUTBOX_ORDER).limit(oldest)
    )


def to_ingestion_records(sales_df: DataFrame) -> DataFrame:
    """Convert sales from the table to ingestion records by adding provenance columns."""
    sale_id = col("sale_id")
    return sales_df.withColumns(
        {
            "channel": lit("db"),
            "origin": sale_id,
            "record_no": lit(0),
            "given_id": sale_id,
        }
    )


def summarize_backlog_batches(
    table: DataFrame, batch_size: int = OUTBOX_BATCH_SIZE
) -> DataFrame:
    """Compute control totals for each batch of pending sales, batched oldest first."""
    pending_df = get_pending_sales(table).select(*OUTBOX_ORDER, "amount")
    sort_key = struct(*OUTBOX_ORDER)
    return (
        numbered(pending_df, OUTBOX_ORDER, "send_no")
        .groupBy(expr(f"(send_no - 1) DIV {batch_size:d} + 1").alias("batch_no"))
        .agg(
            count("*").cast("int").alias("sales"),
            round_to_cents(F.sum("amount")).alias("total_amount"),
            F.min(sort_key).alias("head"),
            F.max(sort_key).alias("tail"),
        )
        .selectExpr(
            "batch_no",
            "sales",
            "total_amount",
            "head.sale_id AS first_sale_id",
            "tail.sale_id AS last_sale_id",
            "head.event_time AS first_event_time",
            "tail.event_time AS last_event_time",
        )
    )


def get_constraint_violations() -> Column:
    """Return an array naming the null, length and range constraints that a sale violates."""
    rules = {
        "null_id": col("sale_id").isNull(),
        "null_city": col("city").isNull(),
        "null_salesman": col("salesman").isNull(),
        "null_time": col("event_time").isNull(),
        "long_id": length("sale_id") > MAX_ID_LENGTH,
        "long_city": length("city") > MAX_NAME_LENGTH,
        "long_salesman": length("salesman") > MAX_NAME_LENGTH,
        "long_source": length("source") > MAX_SOURCE_LENGTH,
        "amount_range": col("amount").try_cast(STORED_AMOUNT_TYPE).isNull(),
    }
    names = array(
        *[when(violated, name).otherwise("") for name, violated in rules.items()]
    )
    return array_remove(names, "")


def with_constraint_violations(sales_df: DataFrame, order: str) -> DataFrame:
    """Add `broken_rules`: column violations, plus `repeated_id` after an id's first occurrence."""
    is_duplicate = col("sale_id").isNotNull() & ~col("is_first")
    key_violation = when(is_duplicate, array(lit("repeated_id"))).otherwise(array())
    return with_is_first(sales_df, ["sale_id"], [order], "is_first").select(
        *sales_df.columns,
        concat(get_constraint_violations(), key_violation).alias("broken_rules"),
    )


def to_table_rows(sales_df: DataFrame) -> DataFrame:
    """Convert sales that already satisfy the column constraints to unpublished table rows."""
    return sales_df.select(*SALE_COLUMNS).withColumns(
        {
            "amount": col("amount").cast(STORED_AMOUNT_TYPE),
            "source": coalesce("source", lit(TABLE_SOURCE)),
            "published": lit(False),
        }
    )
