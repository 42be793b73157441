"""Parse sales from CSV files with positional fields `saleId,city,salesman,amount,eventTime[,source]`.

The branch file format has no quoting, always starts with a header line, and aborts a file at its
first invalid amount. Spark's CSV reader exposes neither line numbers nor raw lines, so the text is
exploded into lines and each file's first invalid line is found as the minimum invalid line number.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    is_valid_utf8,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    size,
    split,
    when,
)

from tallyflow.functions.amounts import parse_amount
from tallyflow.functions.text import null_if_empty, trim_controls
from tallyflow.functions.times import parse_instant
from tallyflow.operators.frames import compute_once
from tallyflow.sales.records import FILE_SOURCE, given_or_generated_id, encode_raw_bytes
from tallyflow.storage.workspace import materialize_as_table

REQUIRED_FIELDS = 5
_ID, _CITY, _SALESMAN, _AMOUNT, _TIME, _SOURCE = range(6)


def parse_csv_records(files: DataFrame) -> DataFrame:
    """Parse each file (`file_name`, `content`) into one record per line, skipping the header.

    A file may be split into chunks of whole lines, one per row, with the starting line number in
    `first_line`. A line is rejected as `short`, as the file's first `bad_amount`, or as `abandoned`
    if it follows that line. Abandoned lines keep their values, and have an amount if they are
    otherwise valid. A file with no data lines yields a single `no_records` reject, and each chunk
    of a file that is not valid UTF-8 yields a `not_utf8` reject.
    """
    chunks = (
        files
        if "first_line" in files.columns
        else files.withColumn("first_line", lit(1))
    )
    chunks = chunks.select("file_name", "first_line", "content")
    line_no = col("line_no")
    first_bad_line = col("first_bad")
    has_bad_amount = (
        (line_no > 1) & (size("fields") >= REQUIRED_FIELDS) & isnull("amount")
    )
    file_stats = (
        _parse_lines(chunks.withColumn("is_garbled", ~is_valid_utf8("content")))
        .groupBy("file_name")
        .agg(
            F.min(when(has_bad_amount, line_no)).alias("first_bad"),
            F.max(line_no).alias("last_line"),
            F.max("is_garbled").alias("is_garbled"),
        )
    )

    is_invalid_utf8 = col("is_garbled")
    is_header_only = col("last_line") == 1
    # Materialize the stats so Spark knows their size and can either broadcast them or split the
    # skewed partition of a large file.
    lines = _parse_lines(chunks.join(materialize_as_table(file_stats), "file_name"))
    reason = (
        when(is_invalid_utf8, "not_utf8")
        .when(is_header_only, "no_records")
        .when(line_no == first_bad_line, "bad_amount")
        .when(line_no > first_bad_line, "abandoned")
        .when(isnull("amount"), "short")
    )
    records = lines.filter((line_no > 1) | is_header_only | is_invalid_utf8).select(
        lit("file").alias("channel"),
        col("file_name").alias("origin"),
        when(line_no > 1, line_no).otherwise(0).alias("record_no"),
        reason.alias("reason"),
        when((line_no > 1) | is_invalid_utf8, col("raw")).alias("raw"),
        null_if_empty(_get_field(_ID)).alias("given_id"),
        _get_field(_CITY).alias("city"),
        _get_field(_SALESMAN).alias("salesman"),
        when(line_no > 1, col("amount")).alias("amount"),
        parse_instant(_get_field(_TIME)).alias("event_time"),
        coalesce(null_if_empty(_get_field(_SOURCE)), lit(FILE_SOURCE)).alias("source"),
    )
    return records.withColumn("sale_id", given_or_generated_id())


def salvage(records: DataFrame) -> DataFrame:
    """Return the sales that were rejected only because an earlier line in the file was invalid."""
    is_recoverable = (col("reason") == "abandoned") & col("amount").isNotNull()
    return records.filter(is_recoverable).drop("reason", "raw")


def _parse_lines(chunks: DataFrame) -> DataFrame:
    """Explode chunks into `raw` lines with their `line_no`, `fields` and `amount`.

    A chunk flagged as invalid UTF-8 is treated as a single line.
    """
    text = when(col("is_garbled"), encode_raw_bytes("content")).otherwise(
        col("content")
    )
    split_chunks = chunks.withColumn("content", split(text, r"\r\n|\r|\n"))
    raw_lines = split_chunks.withColumn("n_pieces", size("content"))
    raw_lines = raw_lines.select(
        "*", posexplode("content").alias("position", "raw")
    ).drop("content")
    position, raw = col("position"), col("raw")
    is_trailing_empty = (raw == "") & (position > 0) & (position == col("n_pieces") - 1)
    without_trailing_commas = when(
        raw.endswith(","), regexp_replace(raw, r"(?<!,),++\z", "")
    )
    lines = raw_lines.filter(~is_trailing_empty).withColumns(
        {
            "line_no": col("first_line") + position,
            "fields": split(coalesce(without_trailing_commas, raw), ","),
        }
    )
    amount = parse_amount(when(size("fields") >= REQUIRED_FIELDS, _get_field(_AMOUNT)))
    return compute_once(lines.withColumn("amount", amount), "fields", "amount")


def _get_field(index: int) -> Column:
    return trim_controls(get("fields", index))
