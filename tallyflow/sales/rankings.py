"""All-time totals and the city and country leaderboards.

Both leaderboards rank (salesman, source) pairs, not salesmen. Amounts are summed exactly and
rounded to cents before ranking by total descending, then by salesman and source ascending.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct

from tallyflow.functions.amounts import round_to_cents
from tallyflow.operators.groups import first_per_key
from tallyflow.operators.ordered import numbered

SALESMAN_SOURCE_KEYS = ("salesman", "source")
CITY_SALESMAN_SOURCE_KEYS = ("city", *SALESMAN_SOURCE_KEYS)
COUNTRY_ROW_ID = 1


def aggregate_totals(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum amounts per key. Streaming update mode emits each changed key's cumulative total."""
    return sales.groupBy(*keys).agg(
        round_to_cents(F.sum("amount")).alias("total_amount")
    )


def city_leaders(city_totals: DataFrame) -> DataFrame:
    """Return the top (salesman, source) pair in each city."""
    return first_per_key(
        city_totals.select(*CITY_SALESMAN_SOURCE_KEYS, "total_amount"),
        ["city"],
        _ranking_order(),
    )


def country_leader(salesman_totals: DataFrame) -> DataFrame:
    """Return the top (salesman, source) pair with id 1, or no rows if there are no sales."""
    leader = salesman_totals.orderBy(*_ranking_order()).limit(1)
    return leader.select(
        lit(COUNTRY_ROW_ID).alias("id"), *SALESMAN_SOURCE_KEYS, "total_amount"
    )


def rank_across_sources(sales: DataFrame) -> DataFrame:
    """Rank salesmen by their total across all sources, and include each one's top source."""
    amount = col("amount")
    salesman_totals = (
        sales.groupBy(*SALESMAN_SOURCE_KEYS)
        .agg(F.sum(amount).alias("amount"))
        .groupBy("salesman")
        .agg(
            round_to_cents(F.sum(amount)).alias("total_amount"),
            count("*").alias("sources"),
            min_by("source", struct(-round_to_cents(amount), "source")).alias(
                "best_source"
            ),
            round_to_cents(F.max(amount)).alias("best_source_total"),
        )
    )
    ranked = numbered(salesman_totals, [-col("total_amount"), "salesman"], "place")
    return ranked.select("salesman", "place", *salesman_totals.columns[1:])


def _ranking_order() -> list[Column | str]:
    return [-col("total_amount"), *SALESMAN_SOURCE_KEYS]
