"""Encode and decode sale events: six-field JSON objects keyed by sale id."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import btrim, coalesce, col, lit, split, struct, when

from tallyflow.functions import strict_json
from tallyflow.functions.amounts import parse_amount
from tallyflow.functions.times import parse_instant
from tallyflow.operators.frames import compute_once

# Maps column names to the field names used in JSON files, feeds and the event log.
WIRE_NAMES = {
    "sale_id": "saleId",
    "city": "city",
    "salesman": "salesman",
    "amount": "amount",
    "event_time": "eventTime",
    "source": "source",
}
SALE_COLUMNS = tuple(WIRE_NAMES)
ACCEPTED = "accepted"

# Fast path: matches the output of `encode_events` when no string needs escaping. Nearly all events
# match, and splitting them on quotes costs a third as much as parsing the JSON.
_PLAIN_TEXT_PATTERN = r'"[^"\\\x00-\x1f]*+"'
_PLAIN_EVENT_PATTERN = (
    rf'\A\{{"saleId":{_PLAIN_TEXT_PATTERN},"city":{_PLAIN_TEXT_PATTERN},"salesman":{_PLAIN_TEXT_PATTERN},'
    rf'"amount":-?(?:0|[1-9]\d*+)(?:\.\d++)?,"eventTime":{_PLAIN_TEXT_PATTERN},"source":{_PLAIN_TEXT_PATTERN}\}}\z'
)
_PLAIN_FIELD_POSITIONS = dict(zip(SALE_COLUMNS, (3, 7, 11, 14, 17, 21)))


def encode_events(sales: DataFrame) -> DataFrame:
    """Replace the sale columns with `event_key` and `event_value`, keeping all other columns."""
    record = struct(*[col(column).alias(field) for column, field in WIRE_NAMES.items()])
    return sales.withColumns(
        {"event_key": col("sale_id"), "event_value": strict_json.render(record)}
    ).drop(*SALE_COLUMNS)


def decode_events(log: DataFrame) -> DataFrame:
    """Parse and validate `event_value`, adding `verdict` and, if accepted, the sale columns.

    `verdict` is the first that applies: `malformed` (not exactly one JSON object),
    `unknown_field`, `bad_value` (a nested value, or a non-numeric or out-of-range amount),
    otherwise `accepted`. Missing and null fields become null, except amount, which defaults to 0.
    """
    parsed = _extract_text_fields(log).withColumn(
        "amount", parse_amount(coalesce("amount", lit("0")))
    )
    amount_status = when(col("amount").isNull(), "bad_value").otherwise(ACCEPTED)
    validated = parsed.withColumn("verdict", coalesce("_flaw", amount_status))

    accepted = is_accepted()
    values = {column: col(column) for column in SALE_COLUMNS}
    values["event_time"] = parse_instant(values["event_time"])
    return compute_once(validated, "verdict", *SALE_COLUMNS).select(
        *log.columns,
        "verdict",
        *[when(accepted, value).alias(column) for column, value in values.items()],
    )


def _extract_text_fields(log: DataFrame) -> DataFrame:
    """Extract each sale column as a string and record any structural error in `_flaw`."""
    value = col("event_value")
    tokens = col("_pieces")
    members = col("_members")
    is_plain = tokens.isNotNull()
    parsed = (
        log.withColumn(
            "_pieces", when(value.rlike(_PLAIN_EVENT_PATTERN), split(value, '"'))
        )
        .withColumn("_members", when(~is_plain, strict_json.parse_object(value)))
        .withColumns(extract_marked_fields(members))
    )
    plain_fields = {
        column: tokens[position] for column, position in _PLAIN_FIELD_POSITIONS.items()
    }
    plain_fields["amount"] = btrim(plain_fields["amount"], lit(":,"))
    has_nested_value = reduce(
        operator.or_, (strict_json.is_container(col(c)) for c in SALE_COLUMNS)
    )
    structure_error = (
        when(is_plain, None)
        .when(members.isNull(), "malformed")
        .when(
            ~strict_json.has_only_fields(members, WIRE_NAMES.values()), "unknown_field"
        )
        .when(has_nested_value, "bad_value")
    )
    return parsed.select(
        *log.columns,
        structure_error.alias("_flaw"),
        *[
            coalesce(plain_fields[c], strict_json.as_optional_text(col(c))).alias(c)
            for c in SALE_COLUMNS
        ],
    )


def extract_marked_fields(members: Column) -> dict[str, Column]:
    """Map each sale column to its marked JSON value (see `strict_json`)."""
    return {
        column: strict_json.get_member(members, field)
        for column, field in WIRE_NAMES.items()
    }


def is_accepted() -> Column:
    return col("verdict") == ACCEPTED


def fill_missing_keys(decoded: DataFrame) -> DataFrame:
    """Fill a missing city, salesman or source in accepted sales with the string `null`."""
    placeholder = when(is_accepted(), "null")
    return decoded.withColumns(
        {key: coalesce(key, placeholder) for key in ("city", "salesman", "source")}
    )


def logged_sales(log: DataFrame) -> DataFrame:
    """Return the sales that count toward the totals: all accepted events, including duplicates."""
    return fill_missing_keys(decode_events(log).filter(is_accepted()))
