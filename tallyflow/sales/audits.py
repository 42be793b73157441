"""Data quality audits for sales totals: duplicates, missing events and late arrivals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    min_by,
    struct,
    when,
    zeroifnull,
)

from tallyflow.functions.amounts import exact_sum, round_to_cents
from tallyflow.functions.times import SECOND, elapsed, utc_day
from tallyflow.operators.ordered import OrderedGroups, group_sum, running_sum
from tallyflow.sales.events import logged_sales
from tallyflow.sales.rankings import SALESMAN_SOURCE_KEYS
from tallyflow.sales.records import CHANNELS


def find_duplicate_ids(sales: DataFrame) -> DataFrame:
    """Return source-provided ids shared by multiple ingested sales, with counts by channel."""
    sale_fields = struct("city", "salesman", "amount")
    return (
        sales.filter(col("given_id") != "")
        .groupBy(col("given_id").alias("sale_id"))
        .agg(
            count("*").alias("records"),
            *[
                count_if(col("channel") == name).alias(f"{name}_records")
                for name in CHANNELS
            ],
            exact_sum("amount").alias("total_amount"),
            (F.min(sale_fields) != F.max(sale_fields)).alias("conflicting"),
        )
        .filter(col("records") > 1)
        .drop("records")
    )


def reconcile_table_with_log(table: DataFrame, log: DataFrame) -> DataFrame:
    """Compare the sales table with the log for every id that was logged or flagged as published."""
    first_sale = min_by(struct("city", "salesman", "amount"), "log_offset")
    log_summary = (
        logged_sales(log)
        .filter(col("sale_id").isNotNull())
        .groupBy("sale_id")
        .agg(count("*").alias("events"), first_sale.alias("logged"))
    )
    is_logged = col("events").isNotNull()
    is_published = col("published")
    fields_match = expr(
        "logged.city = city AND logged.salesman = salesman AND logged.amount = amount"
    )
    status = (
        when(~is_logged, "lost")
        .when(is_published.isNull(), "log_only")
        .when(~is_published, "unflagged")
        .when(~fields_match, "different")
        .otherwise("equal")
    )
    return (
        table.join(log_summary, "sale_id", "full")
        .filter(is_logged | is_published)
        .select(
            "sale_id",
            status.alias("status"),
            zeroifnull("events").alias("events"),
            col("amount").alias("table_amount"),
            col("logged.amount").alias("log_amount"),
        )
    )


def compute_redelivery_overcount(log: DataFrame) -> DataFrame:
    """Return totals per salesman and source, before and after deduplicating identical events."""
    distinct_events = log.groupBy("event_value").agg(count("*").alias("copies"))
    # Casting to 19 digits keeps the product within Spark's decimal precision limit, so it is exact.
    amount_with_duplicates = col("amount") * col("copies").cast("decimal(19,0)")
    return (
        logged_sales(distinct_events)
        .groupBy(*SALESMAN_SOURCE_KEYS)
        .agg(
            F.sum("copies").alias("events"),
            F.sum(col("copies") - 1).alias("repeats"),
            round_to_cents(F.sum(amount_with_duplicates)).alias("total_amount"),
            round_to_cents(F.sum("amount")).alias("total_once"),
        )
    )


def compute_arrival_lag(sales: DataFrame) -> DataFrame:
    """Compute the exact median, p95 and maximum sale-to-log lag in seconds, by source and day.

    Percentiles come from a cumulative histogram to avoid collecting a group's lag values.
    """
    group_keys = ("source", "log_day")
    histogram = sales.groupBy(
        "source",
        utc_day("appended_at").alias("log_day"),
        elapsed("event_time", "appended_at", SECOND).alias("lag"),
    ).agg(count("*").alias("sales"))
    non_null_lag_count = when(col("lag").isNotNull(), col("sales")).otherwise(0)
    cumulative_histogram = OrderedGroups(group_keys, ["lag"]).scan(
        histogram,
        so_far=running_sum(non_null_lag_count),
        timed=group_sum(non_null_lag_count),
    )

    def lag_percentile(percent: int) -> Column:
        return F.min(when(col("so_far") * 100 >= col("timed") * percent, col("lag")))

    return cumulative_histogram.groupBy(*group_keys).agg(
        F.sum("sales").alias("events"),
        F.sum(col("sales") - non_null_lag_count).alias("untimed"),
        lag_percentile(50).alias("median_lag_s"),
        lag_percentile(95).alias("p95_lag_s"),
        F.max("lag").alias("max_lag_s"),
    )
