"""Inbox ingestion rules: read each top-level file name once and parse it by its exact extension."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length, when

from tallyflow.operators.groups import first_per_key, with_is_first
from tallyflow.sales.csv_lines import parse_csv_records
from tallyflow.sales.json_arrays import parse_json_files


class SalesFiles(NamedTuple):
    """Sales files split by format, each with `file_name`, `modified_at` and `content`."""

    csv: DataFrame
    json: DataFrame


def is_nested() -> Column:
    return col("file_name").contains("/")


def is_csv() -> Column:
    return col("file_name").endswith(".csv")


def is_json() -> Column:
    return col("file_name").endswith(".json")


def is_sales_file() -> Column:
    return ~is_nested() & (is_csv() | is_json())


def get_first_versions(versions: DataFrame) -> DataFrame:
    """Return the first discovered version of each sales file, ignoring later modifications."""
    return first_per_key(versions.filter(is_sales_file()), ["file_name"], ["file_id"])


def split_by_format(files: DataFrame) -> SalesFiles:
    return SalesFiles(files.filter(is_csv()), files.filter(is_json()))


def file_records(files: SalesFiles) -> DataFrame:
    """Parse the files into sales and rejected records. Every file yields at least one record."""
    return parse_csv_records(files.csv).unionByName(parse_json_files(files.json))


def classify_file_versions(versions: DataFrame) -> DataFrame:
    """Classify each file version as `nested`, `seen`, `csv`, `json` or `ignored`."""
    file_sizes = versions.select(
        "file_id",
        "file_name",
        octet_length("content").cast("bigint").alias("size_bytes"),
    )
    disposition = (
        when(is_nested(), "nested")
        .when(~col("is_first"), "seen")
        .when(is_csv(), "csv")
        .when(is_json(), "json")
        .otherwise("ignored")
    )
    return with_is_first(file_sizes, ["file_name"], ["file_id"], "is_first").select(
        "file_id", "file_name", disposition.alias("disposition"), "size_bytes"
    )
