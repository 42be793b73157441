"""Incrementally update the four leaderboard tables from batches of sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, max_by, struct, zeroifnull

from tallyflow.functions.amounts import (
    EXACT_TOTAL_TYPE,
    ROUNDED_TOTAL_TYPE,
    round_to_cents,
)
from tallyflow.functions.text import empty_if_null
from tallyflow.operators.frames import union_all
from tallyflow.operators.merge import MAX_BROADCAST_ROWS, prefilter_by_keys
from tallyflow.operators.skew import salted_join
from tallyflow.sales import rankings
from tallyflow.sales.rankings import CITY_SALESMAN_SOURCE_KEYS, SALESMAN_SOURCE_KEYS
from tallyflow.session import run_concurrently
from tallyflow.storage.folders import Folder
from tallyflow.storage.lookup import KeyedTable
from tallyflow.storage.tables import BATCH

_LEADER_SCHEMA = f"salesman string, source string, total_amount {ROUNDED_TOTAL_TYPE}"
_TOTALS_SCHEMA = f"{_LEADER_SCHEMA}, exact_total {EXACT_TOTAL_TYPE}"
# Each table's schema, key columns and, if different from the key, bucketing columns.
_TABLE_LAYOUTS = {
    "city_sales_totals": (
        f"city string, {_TOTALS_SCHEMA}",
        CITY_SALESMAN_SOURCE_KEYS,
        ["city"],
    ),
    "salesman_totals": (_TOTALS_SCHEMA, SALESMAN_SOURCE_KEYS),
    "top_sales_per_city": (f"city string, {_LEADER_SCHEMA}", ["city"]),
    "top_salesman_country": (f"id int, {_LEADER_SCHEMA}", ["id"]),
}


class Leaderboards:
    """Two totals tables and two leader tables under one base path.

    The totals tables store unrounded sums, so a stream needs no other state. Updates are
    idempotent: each step reads the tables as of the previous batch and writes absolute totals, so
    a replayed batch is never double-counted, even after a failure between two table writes.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.tables = {
            name: KeyedTable(spark, f"{base_path}/{name}", *layout)
            for name, layout in _TABLE_LAYOUTS.items()
        }
        self.city_totals = self.tables["city_sales_totals"]
        self.salesman_totals = self.tables["salesman_totals"]
        self.city_leaders = self.tables["top_sales_per_city"]
        self.country_leader = self.tables["top_salesman_country"]

    def add(self, sales: DataFrame, batch_id: int) -> None:
        """Update all four tables. Pre-aggregate and materialize `sales`; it is read repeatedly."""
        run_concurrently(
            self.spark,
            lambda: self.add_to_cities(sales, batch_id),
            lambda: self.add_to_country(sales, batch_id),
        )

    def add_to_cities(self, sales: DataFrame, batch_id: int) -> None:
        """Update the city totals and re-rank the cities that have a sale in the batch.

        Each affected city is ranked over all its stored totals, because after a refund the new
        leader may be a (salesman, source) pair that is not in the batch.
        """
        upsert_totals(self.city_totals, sales, batch_id)
        totals = self.totals_in_cities_of(sales, before=batch_id + 1)
        self.city_leaders.upsert(rankings.city_leaders(totals), batch_id)

    def totals_in_cities_of(
        self, sales: DataFrame, before: int | None = None
    ) -> DataFrame:
        """Return the totals for the cities in `sales`, reading and merging only their buckets."""
        cities = sales.select("city").distinct()
        versions = self.city_totals.versions(before, near=cities)
        if cities.count() <= MAX_BROADCAST_ROWS:
            matched_versions = versions.join(broadcast(cities), "city", "left_semi")
        else:
            matched_versions = salted_join(
                versions, cities, ["city"], "salesman", how="left_semi"
            )
        return self.city_totals.newest(matched_versions)

    def add_to_country(self, sales: DataFrame, batch_id: int) -> None:
        """Update the salesman totals and replace the country's leader.

        All totals are re-ranked only if the leader's total has decreased. Otherwise only pairs
        with a sale in this batch can have overtaken the leader.
        """
        upsert_totals(self.salesman_totals, sales, batch_id)
        updated_totals = self.salesman_totals.written_in(batch_id).select(
            *SALESMAN_SOURCE_KEYS, "total_amount"
        )
        candidates = updated_totals
        for leader in self.country_leader.read(before=batch_id).collect():
            is_leader = struct(*SALESMAN_SOURCE_KEYS) == struct(
                *[lit(leader[key]).alias(key) for key in SALESMAN_SOURCE_KEYS]
            )
            leader_updates = updated_totals.filter(is_leader).collect()
            if not leader_updates:
                candidates = union_all(
                    updated_totals, self.country_leader.read(before=batch_id)
                )
            elif leader_updates[0].total_amount < leader.total_amount:
                candidates = self.salesman_totals.read(before=batch_id + 1)
        self.country_leader.replace(rankings.country_leader(candidates), batch_id)

    def state_size(self) -> tuple[int, int]:
        """Return the number of unmerged row versions and the byte size of the two totals tables."""
        tables = (self.city_totals, self.salesman_totals)
        n_rows = union_all(*[table.versions() for table in tables]).count()
        return n_rows, sum(Folder(self.spark, table.path).size() for table in tables)

    def read_all(self) -> DataFrame:
        """Union all four tables, tagged with `table_name`; `city` is '' for tables without it."""
        tagged_dfs = [
            t.read().withColumn("table_name", lit(name))
            for name, t in self.tables.items()
        ]
        return union_all(*tagged_dfs).select(
            "table_name",
            empty_if_null("city").alias("city"),
            *SALESMAN_SOURCE_KEYS,
            "total_amount",
        )


def upsert_totals(table: KeyedTable, sales: DataFrame, batch_id: int) -> None:
    """Upsert new absolute totals for only the keys present in `sales`."""
    last_batch_id = table.last_batch_id()
    if batch_id <= last_batch_id:
        return
    existing_totals = table.versions(near=sales)
    if last_batch_id >= 0:
        existing_totals = prefilter_by_keys(existing_totals, sales, table.keys)
    total = F.sum("amount") + zeroifnull(max_by("exact_total", BATCH))
    totals = (
        union_all(sales.select(*table.keys, "amount"), existing_totals)
        .groupBy(*table.keys)
        .agg(total.cast(EXACT_TOTAL_TYPE).alias("exact_total"))
        .dropna(subset="exact_total")
    )
    table.upsert(
        totals.withColumn("total_amount", round_to_cents(col("exact_total"))), batch_id
    )
