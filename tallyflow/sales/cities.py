"""Data profiling of sales by city."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, percentile_approx, struct

from tallyflow.functions.amounts import round_to_cents
from tallyflow.functions.sketches import estimate_distinct
from tallyflow.functions.text import fold_spelling
from tallyflow.storage.workspace import materialize

_QUANTILE_ACCURACY = 1_000


def find_spelling_variants(sales: DataFrame) -> DataFrame:
    """Find city names that differ from each other only in accents, case or surrounding spaces.

    Rankings group by exact name, so they treat each variant as a separate city. `usual_city` is
    the most frequent spelling, and `merged_total` is the combined total across all variants.
    """
    spelling_totals = materialize(
        sales.groupBy("city")
        .agg(count("*").alias("sales"), F.sum("amount").alias("amount"))
        .withColumn("folded", fold_spelling(col("city")))
    )
    cities_with_variants = (
        spelling_totals.groupBy("folded")
        .agg(
            count("*").alias("spellings"),
            min_by("city", struct(-col("sales"), "city")).alias("usual_city"),
            round_to_cents(F.sum("amount")).alias("merged_total"),
        )
        .filter(col("spellings") > 1)
    )
    total_amount = round_to_cents(col("amount")).alias("total_amount")
    return spelling_totals.join(cities_with_variants, "folded").select(
        "city", "usual_city", "sales", total_amount, "merged_total"
    )


def compute_approximate_profile(sales: DataFrame) -> DataFrame:
    """Count sales and estimate distinct salesmen, median and p95 amount per city in one pass."""
    quantiles = percentile_approx("amount", [0.5, 0.95], _QUANTILE_ACCURACY)
    return sales.groupBy("city").agg(
        count("*").alias("sales"),
        estimate_distinct(col("salesman")).alias("salesmen"),
        quantiles[0].alias("median_amount"),
        quantiles[1].alias("p95_amount"),
    )
