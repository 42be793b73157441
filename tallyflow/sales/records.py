"""Common schema for ingested records, covering both valid sales and rejects.

`channel`, `origin` and `record_no` identify a record's source and position. `reason` is null for
a valid sale. For a reject it holds the rejection reason, and `raw` preserves the text for repair.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    base64,
    coalesce,
    col,
    concat,
    concat_ws,
    left,
    lit,
    sha2,
    translate,
)

from tallyflow.functions.amounts import AMOUNT_TYPE

CHANNELS = ("db", "file", "http")

# Default tags for sales with no source: relational table, file system and web service.
TABLE_SOURCE = "DB"
FILE_SOURCE = "FS"
FEED_SOURCE = "WS"

PROVENANCE_SCHEMA = "channel string, origin string, record_no int"
REJECT_SCHEMA = f"{PROVENANCE_SCHEMA}, reason string, raw string"
RECORD_SCHEMA = f"""
    {REJECT_SCHEMA}, given_id string, sale_id string, city string, salesman string,
    amount {AMOUNT_TYPE}, event_time timestamp, source string"""

SALE_VALUE_COLUMNS = ("city", "salesman", "amount", "event_time", "source")


def filter_valid_sales(records: DataFrame) -> DataFrame:
    return records.filter(col("reason").isNull()).drop("reason", "raw")


def filter_rejects(records: DataFrame) -> DataFrame:
    rejected = records.filter(col("reason").isNotNull())
    return rejected.select("channel", "origin", "record_no", "reason", "raw")


def encode_raw_bytes(content_column: str) -> Column:
    """Encode the column's bytes as single-line Base64, the `raw` value of a `not_utf8` reject."""
    return translate(base64(col(content_column).cast("binary")), "\r\n", "")


def given_or_generated_id() -> Column:
    """Return `given_id`, or an id hashed from `record_no` and `origin` (stable across reruns)."""
    digest = sha2(concat_ws(":", "record_no", "origin"), 256)
    return coalesce("given_id", concat(lit("gen-"), left(digest, lit(32))))
