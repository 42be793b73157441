"""Corpus table schemas and shared helpers to prepare input and materialize intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, octet_length, struct, to_json

from tallyflow.functions.text import empty_if_null
from tallyflow.session import temporary_settings
from tallyflow.storage.workspace import materialize_as_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<table>.parquet` from `data_dir` with its predefined schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Materialize an intermediate result to shared storage and let Spark clean up its shuffle files.

    Downstream steps read from the table, so losing an executor recomputes at most the current step.
    """
    with temporary_settings(df.sparkSession, _STEP_SETTINGS):
        return materialize_as_table(df)


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return exactly one row per `doc_id`, since all results reference documents by that ID.

    Rows with a null ID are dropped. Among duplicates, the row whose text sorts last is kept.
    The check for duplicates shuffles only the IDs.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    if not docs.groupBy("doc_id").count().filter(col("count") > 1).count():
        return docs
    rows = docs.select("doc_id", struct("*").alias("row"))
    max_row = max_by("row", struct("row.text", to_json("row")))
    return rows.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def select_texts(docs: DataFrame) -> DataFrame:
    """Return each document's `doc_id` as a bigint and its `text`, with null text replaced by ''."""
    texts = docs.select(
        col("doc_id").cast("bigint"), empty_if_null("text").alias("text")
    )
    return deduplicate_by_doc_id(texts)


def count_text_bytes(texts: DataFrame) -> int:
    """Return the total size of the `text` column in bytes."""
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0
