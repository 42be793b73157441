"""Build product documents from a log of partial updates.

A patch overwrites the top-level fields it contains, so each field takes its value from the patch
with the highest `seq` that sets it. This aggregation is unaffected by duplicates or arrival order.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    isnull,
    lit,
    max_by,
    parse_json,
    posexplode,
    sort_array,
    struct,
    when,
)

from tallyflow.functions import strict_json
from tallyflow.functions.text import null_if_empty
from tallyflow.operators.frames import compute_once, union_all
from tallyflow.operators.groups import last_per_key
from tallyflow.operators.merge import prefilter_by_keys
from tallyflow.session import run_concurrently
from tallyflow.storage.lookup import KeyedTable
from tallyflow.storage.tables import BATCH, BatchTable
from tallyflow.streaming.jobs import StreamJob

# Fields managed by the catalog; patches cannot change them.
ID_FIELD = "id"
UPDATED_FIELD = "updatedAt"

_FIELD_KEY = ("product_id", "field")
_FIELD_SCHEMA = """
    product_id string, field string, seq bigint, set_at timestamp, kind string, value_json string"""
_REJECT_SCHEMA = """
    seq bigint, logged_at timestamp, store string, item_key string, body string, reason string"""


def get_rejected_patches(ops_df: DataFrame) -> DataFrame:
    """Return puts with a null product key (`no_product`) or a non-object body (`not_object`)."""
    rejected_df = _parse_puts(ops_df).filter(col("reason").isNotNull())
    return rejected_df.select(
        "seq", "logged_at", "store", "item_key", "body", "reason"
    ).distinct()


def get_latest_fields(ops_df: DataFrame) -> DataFrame:
    """Return each product field's latest value and source patch, including `updatedAt`."""
    name = col("entry.name")
    value = col("entry.value")
    # Every patch also sets `updatedAt`. Append it last so it overrides any value in the patch.
    updated_at = struct(
        lit(UPDATED_FIELD).alias("name"), lit(None).cast("string").alias("value")
    )
    entries = array_append(strict_json.get_entries(col("members")), updated_at)
    updates_df = (
        _parse_puts(ops_df)
        .filter(col("reason").isNull())
        .select(
            "item_key",
            "seq",
            "logged_at",
            posexplode(entries).alias("position", "entry"),
        )
        .filter(name != ID_FIELD)
        .select("item_key", name, "seq", "position", "logged_at", value)
    )
    value = col("value")
    timestamp_json = strict_json.render_scalar(col("logged_at"))
    return last_per_key(updates_df, ["item_key", "name"], ["seq", "position"]).select(
        col("item_key").alias("product_id"),
        col("name").alias("field"),
        "seq",
        col("logged_at").alias("set_at"),
        coalesce(strict_json.get_json_type(value), lit("string")).alias("kind"),
        coalesce(strict_json.as_json(value), timestamp_json).alias("value_json"),
    )


def filter_patched_fields(fields_df: DataFrame) -> DataFrame:
    """Keep only the fields set by patches, dropping the generated `updatedAt`."""
    return fields_df.filter(col("field") != UPDATED_FIELD)


def products(fields_df: DataFrame) -> DataFrame:
    """Aggregate the output of `get_latest_fields` into one row per product.

    Each row has typed columns for the well-known fields and the full JSON document.
    """
    field = col("field")
    value_json = col("value_json")

    def get_field_value(name: str, json_type: str) -> Column:
        return F.max(when((field == name) & (col("kind") == json_type), value_json))

    def render_member(name: Column, value: Column) -> Column:
        return concat(strict_json.render_scalar(name), lit(":"), value)

    id_member = render_member(
        lit(ID_FIELD), strict_json.render_scalar(col("product_id"))
    )
    members = sort_array(collect_list(render_member(field, value_json)))
    return fields_df.groupBy("product_id").agg(
        parse_json(get_field_value("name", "string")).cast("string").alias("name"),
        get_field_value("price", "number").cast("double").alias("price"),
        get_field_value("stock", "number").cast("double").alias("stock"),
        sort_array(collect_list(when(field != UPDATED_FIELD, field))).alias("fields"),
        max_by("set_at", "seq").alias("updated_at"),
        concat(lit("{"), concat_ws(",", id_member, members), lit("}")).alias(
            "document"
        ),
    )


class ProductStream(StreamJob):
    """Maintains the latest product fields from possibly late, duplicate or out-of-order patches."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.fields = KeyedTable(
            spark,
            f"{folder}/product_fields",
            _FIELD_SCHEMA,
            _FIELD_KEY,
            bucket_by=["product_id"],
        )
        self.quarantine = BatchTable(spark, f"{folder}/quarantine", _REJECT_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(col("op") == "put")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        keys_df = batch_df.select(col("item_key").alias("product_id"))
        stored_df = prefilter_by_keys(
            self.fields.versions(batch_id, near=keys_df), keys_df, ["product_id"]
        )
        # Incoming rows have a null batch ID, so the stored row takes precedence over a duplicate.
        latest_df = last_per_key(
            union_all(get_latest_fields(batch_df), stored_df),
            _FIELD_KEY,
            ["seq", BATCH],
        )
        updates_df = latest_df.filter(col(BATCH).isNull())
        run_concurrently(
            self.spark,
            lambda: self.fields.upsert(updates_df, batch_id),
            lambda: self.quarantine.append(get_rejected_patches(batch_df), batch_id),
        )


def _parse_puts(ops_df: DataFrame) -> DataFrame:
    body = coalesce(null_if_empty("body"), lit("{}"))
    puts_df = ops_df.filter(col("op") == "put").withColumn(
        "members", strict_json.parse_object(body)
    )
    reason = when(isnull("item_key"), "no_product").when(
        isnull("members"), "not_object"
    )
    return compute_once(puts_df, "members").withColumn("reason", reason)
