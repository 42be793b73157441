"""Homomorphic tallying of encrypted ballots, without decrypting any individual ballot.

A ballot has one mark per option, 1 if chosen and 0 otherwise, encrypted with exponential ElGamal:
(a, b) = (BASE^r, BASE^mark * a^secret) modulo `PRIME`. The product of the ciphertexts encrypts the
sum of the marks, so only one product per option is decrypted (Cramer, Gennaro and Schoenmakers: A
secure and optimally efficient multi-authority election scheme, 1997). An election's secret key is
the sum of its trustees' key shares. The key is never reconstructed, and the shares are passed as
table rows, so they do not appear in query plans.

Ballots carry no validity proof. A forged ballot is detected only if it makes its election's counts
inconsistent, and it is not traced, because that would require decrypting individual ballots.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    every,
    explode,
    forall,
    getbit,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
)

from tallyflow.operators.skew import salted_join
from tallyflow.storage.workspace import materialize_as_table

# ElGamal group parameters for ballot encryption.
PRIME = 2**61 - 2373
BASE = 4

_OPTION = ["election_id", "option_no"]
_MARKS_PER_PRODUCT = 4096


class PrivacyThresholds(NamedTuple):
    """Thresholds below which an election's counts are withheld to protect individual voters."""

    min_ballots: int = 5
    min_dissent: int = 2
    """Minimum number of ballots not cast for the winner. A unanimous result reveals every voter's
    choice publicly, and a result with one dissenter reveals every choice to that voter."""


def tally(
    votes: DataFrame,
    sealed_ballots: DataFrame,
    election_options: DataFrame,
    key_shares: DataFrame,
    thresholds: PrivacyThresholds = PrivacyThresholds(),
) -> DataFrame:
    """Compute the result of each election present in `votes` (`vote_id`, `election_id`).

    The other DataFrames follow the `sealed_ballots`, `election_options` and `trustee_keys` schemas.
    A `counted` election has one row per 1-based `option_no`, with its `choice` and `votes`. Any
    other election has a single row with nulls in those columns and a `status` of `no_options`,
    `no_key` (a key share is missing), `withheld` (see `PrivacyThresholds`) or `inconsistent` (the
    counts do not sum to the number of ballots).

    Each row also has its election's `accepted` and `uncounted` vote totals. In a counted election,
    votes with missing or malformed marks are uncounted; in any other election, all votes are.
    """
    ballots = materialize_as_table(
        _validate_ballots(votes, sealed_ballots, election_options)
    )
    elections = materialize_as_table(
        _elections(ballots, election_options, key_shares, thresholds)
    )
    max_ballots = elections.agg(F.max("ballots")).first()[0] or 1
    decryptable = elections.filter(isnull("obstacle")).select("election_id", "ballots")
    totals = materialize_as_table(
        _compute_encrypted_totals(ballots, max_ballots).join(decryptable, "election_id")
    )
    counts = _solve_discrete_logs(
        materialize_as_table(_decrypt_totals(totals, key_shares)), max_ballots
    )

    results = counts.groupBy("election_id").agg(
        collect_list(struct("option_no", "votes")).alias("counts"),
        F.sum("votes").alias("total"),
        F.max("votes").alias("most"),
    )
    is_consistent = (size("counts") == size("options")) & (
        col("total") == col("ballots")
    )
    below_min_dissent = col("total") - col("most") < thresholds.min_dissent
    tally_status = when(
        is_consistent, when(below_min_dissent, "withheld").otherwise("counted")
    )
    classified = elections.join(results, "election_id", "left").withColumn(
        "status", coalesce("obstacle", tally_status, lit("inconsistent"))
    )
    is_counted = col("status") == "counted"
    return classified.select("*", inline_outer(when(is_counted, col("counts")))).select(
        *_OPTION,
        element_at("options", col("option_no")).alias("choice"),
        "votes",
        "status",
        "accepted",
        (col("accepted") - when(is_counted, col("ballots")).otherwise(0)).alias(
            "uncounted"
        ),
    )


def _validate_ballots(
    votes: DataFrame, sealed_ballots: DataFrame, election_options: DataFrame
) -> DataFrame:
    """Return each vote with its `marks`, or null unless every option has an in-range ciphertext."""

    def is_in_range(mark: Column) -> Column:
        return mark["a"].between(1, PRIME - 1) & mark["b"].between(1, PRIME - 1)

    votes = materialize_as_table(votes.select("vote_id", "election_id"))
    option_counts = election_options.select(
        "election_id", size("options").alias("n_options")
    )
    enriched = salted_join(votes, option_counts, ["election_id"], "vote_id", how="left")
    is_well_formed = (size("marks") == col("n_options")) & forall("marks", is_in_range)
    return enriched.join(sealed_ballots.distinct(), "vote_id", "left").select(
        "vote_id", "election_id", when(is_well_formed, col("marks")).alias("marks")
    )


def _elections(
    ballots: DataFrame,
    election_options: DataFrame,
    key_shares: DataFrame,
    thresholds: PrivacyThresholds,
) -> DataFrame:
    """Return each election's counts, `options` and any reason to skip decryption (`obstacle`)."""
    ballot_counts = ballots.groupBy("election_id").agg(
        count("*").alias("accepted"), count("marks").alias("ballots")
    )
    key_status = key_shares.groupBy("election_id").agg(
        every(isnotnull("key_share")).alias("has_key")
    )
    skip_reason = (
        when(isnull("options"), "no_options")
        .when(~col("has_key").eqNullSafe(True), "no_key")
        .when(col("ballots") < thresholds.min_ballots, "withheld")
    )
    elections = ballot_counts.join(election_options, "election_id", "left").join(
        key_status, "election_id", "left"
    )
    return elections.withColumn("obstacle", skip_reason)


def _compute_encrypted_totals(ballots: DataFrame, max_factors: int) -> DataFrame:
    """Multiply each option's ciphertexts using a tree aggregation with bounded fan-in."""
    marks = ballots.select(
        "election_id", "vote_id", posexplode("marks").alias("at", "mark")
    )
    products = marks.selectExpr(
        "election_id", "at + 1 AS option_no", "xxhash64(vote_id) AS part", "mark.*"
    )
    while True:
        max_factors = math.ceil(max_factors / _MARKS_PER_PRODUCT)
        products = products.groupBy(
            *_OPTION, pmod("part", lit(max_factors)).alias("part")
        ).agg(*[_mod_product(collect_list(name)).alias(name) for name in "ab"])
        if max_factors == 1:
            return products.drop("part")


def _decrypt_totals(totals: DataFrame, key_shares: DataFrame) -> DataFrame:
    """Decrypt each total to `power` = BASE^votes by combining the trustees' partial decryptions."""
    exponent = PRIME - 1 - pmod("key_share", lit(PRIME - 1))
    partial_decryptions = totals.join(key_shares, "election_id").withColumn(
        "factor", _mod_pow(col("a"), exponent)
    )
    return partial_decryptions.groupBy(*_OPTION, "ballots").agg(
        _mod_multiply(F.min("b"), _mod_product(collect_list("factor"))).alias("power")
    )


def _solve_discrete_logs(powers: DataFrame, max_ballots: int) -> DataFrame:
    """Recover `votes` by baby-step giant-step, dropping powers with no solution in range."""
    stride = math.isqrt(max_ballots) + 1
    base = lit(BASE)
    baby_steps = powers.sparkSession.range(stride).withColumn(
        "power", _mod_pow(base, col("id"))
    )
    offsets = sequence(lit(0).cast("bigint"), "ballots", lit(stride).cast("bigint"))
    giant_steps = powers.withColumn("taken", explode(offsets)).withColumn(
        "power", _mod_multiply(col("power"), _mod_pow(base, PRIME - 1 - col("taken")))
    )
    return giant_steps.join(baby_steps, "power").selectExpr(
        *_OPTION, "taken + id AS votes"
    )


def _mod_multiply(one: Column, other: Column) -> Column:
    decimal_type = "decimal(19, 0)"
    return (one.cast(decimal_type) * other.cast(decimal_type) % PRIME).cast("bigint")


def _mod_product(factors: Column) -> Column:
    return aggregate(factors, lit(1).cast("bigint"), _mod_multiply)


def _mod_pow(base: Column, exponent: Column) -> Column:
    def square_and_multiply(acc: Column, bit: Column) -> Column:
        return _mod_multiply(
            _mod_multiply(acc, acc), when(getbit(exponent, bit) == 1, base).otherwise(1)
        )

    bit_positions = sequence(lit(PRIME.bit_length() - 1), lit(0))
    return aggregate(bit_positions, lit(1).cast("bigint"), square_and_multiply)
