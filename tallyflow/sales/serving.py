"""Serve the stored rankings to applications as JSON records or database tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, zeroifnull

from tallyflow.functions import strict_json
from tallyflow.functions.text import empty_if_null
from tallyflow.sales.leaderboards import Leaderboards
from tallyflow.sales.rankings import (
    CITY_SALESMAN_SOURCE_KEYS,
    COUNTRY_ROW_ID,
    SALESMAN_SOURCE_KEYS,
)
from tallyflow.sources.jdbc import Database
from tallyflow.storage.tables import export_lines


def build_city_records(leaders: DataFrame) -> DataFrame:
    """Return each city's leader with a serialized `record_json` column."""
    records = leaders.select(
        *CITY_SALESMAN_SOURCE_KEYS, col("total_amount").cast("double")
    )
    return records.withColumn(
        "record_json", _render_record_json(*CITY_SALESMAN_SOURCE_KEYS)
    )


def get_leader_or_default(leader: DataFrame) -> DataFrame:
    """Return exactly one row: the country leader, or empty strings and 0 if there are no sales."""
    return leader.filter(col("id") == COUNTRY_ROW_ID).agg(
        *[empty_if_null(F.max(key)).alias(key) for key in SALESMAN_SOURCE_KEYS],
        zeroifnull(F.max("total_amount")).alias("total_amount"),
    )


def build_country_record(leader: DataFrame) -> DataFrame:
    """Return the row from `get_leader_or_default` with a serialized `record_json` column."""
    record = get_leader_or_default(leader).select(
        *SALESMAN_SOURCE_KEYS, col("total_amount").cast("double")
    )
    return record.withColumn("record_json", _render_record_json(*SALESMAN_SOURCE_KEYS))


def export_city_ranking(boards: Leaderboards, folder: str) -> str:
    """Write the city leaders as JSON lines sorted by city, unless this version already exists."""
    records = build_city_records(boards.city_leaders.read()).orderBy("city")
    version = boards.city_leaders.last_batch_id() + 1
    return export_lines(records, "record_json", f"{folder}/top_sales_per_city", version)


def export_country_ranking(boards: Leaderboards, folder: str) -> str:
    """Write the country leader as one JSON line, unless this version already exists."""
    record = build_country_record(boards.country_leader.read())
    version = boards.country_leader.last_batch_id() + 1
    return export_lines(
        record, "record_json", f"{folder}/top_salesman_country", version
    )


def mirror_batch(database: Database, boards: Leaderboards, batch_id: int) -> None:
    """Upsert one batch's changes into the four database tables with matching names.

    The first batch overwrites the tables so that a backfill leaves no stale rows.
    """
    for name, table in boards.tables.items():
        changes = table.written_in(batch_id).drop("exact_total")
        database.upsert(name, changes, table.keys, drop_others=batch_id == 0)


def _render_record_json(*columns: str) -> Column:
    return strict_json.render(
        struct(*columns, col("total_amount").alias("totalAmount"))
    )
