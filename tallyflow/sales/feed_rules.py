"""Deduplicate and audit feed responses.

Feeds resend their recent sales in every response, so only the first record per sale id is kept.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    struct,
    when,
)

from tallyflow.operators.groups import first_per_key
from tallyflow.sales.json_arrays import parse_responses
from tallyflow.sales.records import filter_valid_sales
from tallyflow.storage.workspace import materialize


def poll_id() -> Column:
    """Return the id of the poll that a feed record came from."""
    return col("origin").cast("bigint").alias("poll_id")


def get_deduplicated_records(responses: DataFrame) -> DataFrame:
    """Return the first sale for each `sale_id`, along with all rejected records."""
    # Give each reject a unique key so sales and rejects share a single pass over the bodies.
    reject_key = concat_ws(":", lit("reject"), "origin", "record_no")
    sale_key = concat(lit("sale:"), "sale_id")
    records = parse_responses(responses).withColumn(
        "identity", coalesce(sale_key, reject_key)
    )
    return first_per_key(records, ["identity"], [poll_id(), "record_no"]).drop(
        "identity"
    )


def audit_polls(responses: DataFrame) -> DataFrame:
    """Report each response's rejection reason or its invalid, new and duplicate element counts."""
    records = materialize(
        parse_responses(responses).select(poll_id(), "record_no", "reason", "sale_id")
    )
    is_element = col("record_no") > 0
    reason = col("reason")
    response_error = when(~is_element & (reason != "no_records"), reason)
    polls = records.groupBy(
        "poll_id", coalesce(response_error, lit("read")).alias("outcome")
    ).agg(
        count_if(is_element).alias("elements"),
        count_if(is_element & reason.isNotNull()).alias("unusable"),
    )
    first_polls = (
        filter_valid_sales(records)
        .groupBy("sale_id")
        .agg(F.min("poll_id").alias("poll_id"))
    )
    new_sale_counts = first_polls.groupBy("poll_id").agg(count("*").alias("fresh"))
    return (
        polls.join(new_sale_counts, "poll_id", "left")
        .fillna({"fresh": 0})
        .withColumn("repeated", col("elements") - col("unusable") - col("fresh"))
    )


def find_ignored_corrections(responses: DataFrame) -> DataFrame:
    """Find sales whose latest version differs from the counted one in city, salesman or amount."""
    content = struct("city", "salesman", "amount").alias("sale")
    version = struct(poll_id(), "record_no", content)
    return (
        filter_valid_sales(parse_responses(responses))
        .groupBy("sale_id")
        .agg(
            count("*").alias("versions"),
            F.min(version).alias("kept"),
            F.max(version).alias("latest"),
        )
        .filter(col("kept.sale") != col("latest.sale"))
        .selectExpr(
            "sale_id",
            "versions",
            "kept.poll_id AS kept_poll_id",
            "kept.sale.amount AS kept_amount",
            "latest.poll_id AS latest_poll_id",
            "latest.sale.amount AS latest_amount",
            "latest.sale.city AS latest_city",
            "latest.sale.salesman AS latest_salesman",
        )
    )
