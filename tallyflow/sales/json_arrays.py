"""Parse sales from the JSON arrays in inbox files and feed responses.

The array must be strict JSON, but its elements are parsed leniently: fields are matched by name,
any scalar is accepted as a string, and a non-numeric amount is coerced to 0 (`true` to 1).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    is_valid_utf8,
    lit,
    posexplode,
    size,
    when,
)

from tallyflow.functions import strict_json
from tallyflow.functions.amounts import AMOUNT_TYPE, is_decimal_number, parse_amount
from tallyflow.functions.text import empty_if_null, is_blank
from tallyflow.functions.times import parse_instant
from tallyflow.operators.frames import compute_once
from tallyflow.sales.events import SALE_COLUMNS, extract_marked_fields
from tallyflow.sales.records import (
    FEED_SOURCE,
    FILE_SOURCE,
    given_or_generated_id,
    encode_raw_bytes,
)


def parse_json_files(files: DataFrame) -> DataFrame:
    """Parse each file (`file_name`, `modified_at`, `content`) into one record per array element.

    Elements are rejected only for `amount_range`. A file with no parsable elements yields a single
    reject: `not_utf8`, `not_array` or `no_records`.
    """
    is_invalid_utf8 = ~is_valid_utf8("content")
    documents = files.select(
        lit("file").alias("channel"),
        col("file_name").alias("origin"),
        col("modified_at").alias("received_at"),
        when(is_invalid_utf8, "not_utf8").alias("refusal"),
        when(is_invalid_utf8, encode_raw_bytes("content"))
        .otherwise(col("content"))
        .alias("text"),
    )
    return (
        _parse_array_records(documents, FILE_SOURCE, id_required=False)
        .withColumn("given_id", strict_json.as_optional_text(col("marked_id")))
        .withColumn("sale_id", given_or_generated_id())
        .drop("marked_id")
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse responses (`poll_id`, `polled_at`, `status`, `body`) into one record per array element.

    Elements are rejected for `blank_id` or `amount_range`. A failed, invalid or empty response
    yields a single reject: `no_response`, `bad_status`, `not_array` or `no_records`.
    """
    status = col("status")
    response_error = when(status.isNull(), "no_response").when(
        ~status.between(200, 299), "bad_status"
    )
    documents = responses.select(
        lit("http").alias("channel"),
        col("poll_id").cast("string").alias("origin"),
        col("polled_at").alias("received_at"),
        response_error.alias("refusal"),
        col("body").alias("text"),
    )
    sale_id = when(col("reason").isNull(), strict_json.as_text(col("marked_id")))
    return (
        _parse_array_records(documents, FEED_SOURCE, id_required=True)
        .withColumns({"given_id": sale_id, "sale_id": sale_id})
        .drop("marked_id")
    )


def _parse_array_records(
    documents: DataFrame, default_source: str, id_required: bool
) -> DataFrame:
    parsed = (
        _explode_elements(documents)
        .withColumn(
            "members", strict_json.get_members(when(_is_element(), col("element")))
        )
        .withColumns(extract_marked_fields(col("members")))
        .withColumn("amount", _parse_amount_leniently(col("amount")))
    )
    is_missing_id = is_blank(_parse_text_leniently("sale_id")) & lit(id_required)
    element_error = when(is_missing_id, "blank_id").when(
        col("amount").isNull(), "amount_range"
    )
    element = col("element")
    raw_time = col("event_time")
    raw = when(_is_element(), strict_json.as_json(element)).otherwise(element)
    event_time = when(strict_json.is_absent(raw_time), col("received_at")).otherwise(
        parse_instant(strict_json.as_text(raw_time))
    )
    source = coalesce(strict_json.as_optional_text(col("source")), lit(default_source))
    validated = parsed.withColumn("reason", coalesce("refusal", element_error))
    return compute_once(validated, "refusal", "reason", *SALE_COLUMNS).select(
        "channel",
        "origin",
        when(_is_element(), col("position") + 1).otherwise(0).alias("record_no"),
        "reason",
        when(col("reason").isNotNull(), raw).alias("raw"),
        col("sale_id").alias("marked_id"),
        _parse_text_leniently("city").alias("city"),
        _parse_text_leniently("salesman").alias("salesman"),
        "amount",
        event_time.alias("event_time"),
        source.alias("source"),
    )


def _explode_elements(documents: DataFrame) -> DataFrame:
    """Return one row per marked `element`, or a single row of raw text for a rejected document."""
    elements = col("elements")
    array_error = when(elements.isNull(), "not_array").when(
        size(elements) == 0, "no_records"
    )
    elements_or_raw = when(_is_element(), elements).otherwise(array("text"))
    return (
        documents.withColumn("elements", strict_json.parse_array(col("text")))
        .withColumn("refusal", coalesce("refusal", array_error))
        .select("*", posexplode(elements_or_raw).alias("position", "element"))
        .drop("text", "elements")
    )


def _is_element() -> Column:
    return col("refusal").isNull()


def _parse_text_leniently(column: str) -> Column:
    return empty_if_null(strict_json.as_text(col(column)))


def _parse_amount_leniently(value: Column) -> Column:
    text = strict_json.as_text(value)
    return (
        when(is_decimal_number(text), parse_amount(text))
        .when(strict_json.is_true(value), 1)
        .otherwise(0)
        .cast(AMOUNT_TYPE)
    )
