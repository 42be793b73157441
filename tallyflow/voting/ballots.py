"""Ballot validation and deduplication: accept each voter's first valid ballot per election."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tallyflow.operators.groups import first_per_key
from tallyflow.operators.merge import unseen
from tallyflow.operators.ordered import OrderedGroups, group_min
from tallyflow.operators.skew import salted_join

SUBMISSION_ORDER = ("submitted_at", "vote_id")
VOTE_DEDUP_KEY = ("election_id", "voter_id")
VALIDATION_FLAGS = (
    "unknown_election",
    "outside_dates",
    "unknown_voter",
    "null_payload",
    "expired_token",
    "repeated_receipt",
)
VOTE_COLUMNS = (
    "vote_id",
    *VOTE_DEDUP_KEY,
    "vote_payload",
    "submitted_at",
    "receipt_hash",
)
VOTE_SCHEMA = """
    vote_id string, election_id string, voter_id string, vote_payload string,
    submitted_at timestamp, receipt_hash string"""


def validate_attempts(
    attempts: DataFrame,
    elections: DataFrame,
    voters: DataFrame,
    used_receipts: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate attempts and add the `VALIDATION_FLAGS` columns and `valid` (no flag is set).

    `voters` must be unique on `voter_id`. A receipt belongs to the first attempt that uses it, even
    if that attempt is invalid, unless its `receipt_hash` is already in `used_receipts`.
    """
    attempts = attempts.select(*VOTE_COLUMNS, "token_expires_at")
    receipt_uses = attempts.select("receipt_hash", *SUBMISSION_ORDER)
    receipt_owners = first_per_key(receipt_uses, ["receipt_hash"], SUBMISSION_ORDER)
    if used_receipts is not None:
        receipt_owners = unseen(
            receipt_owners,
            used_receipts.select("receipt_hash").distinct(),
            ["receipt_hash"],
        )
    # Join back on vote_id so that a heavily reused receipt cannot skew the join.
    receipt_owners = receipt_owners.select("vote_id", lit(True).alias("owns_receipt"))
    enriched = attempts.dropDuplicates(["vote_id"]).join(
        receipt_owners, "vote_id", "left"
    )
    registered = voters.select("voter_id", lit(True).alias("is_registered"))
    enriched = salted_join(
        enriched, registered, ["voter_id"], "vote_id", how="left", sized_by=attempts
    )
    checks = {
        **_build_row_checks(),
        "unknown_voter": col("is_registered").isNull(),
        "repeated_receipt": col("receipt_hash").isNotNull()
        & col("owns_receipt").isNull(),
    }
    flagged = _with_election_dates(enriched, elections).select(
        *attempts.columns, *[checks[flag].alias(flag) for flag in VALIDATION_FLAGS]
    )
    return flagged.withColumn(
        "valid", ~reduce(operator.or_, map(col, VALIDATION_FLAGS))
    )


def resolve_outcomes(
    attempts: DataFrame, elections: DataFrame, voters: DataFrame
) -> DataFrame:
    """Return each valid attempt's `outcome` (`accepted` or `already_voted`) and counted vote ID."""
    valid_attempts = OrderedGroups(
        VOTE_DEDUP_KEY, SUBMISSION_ORDER, sized_by=attempts
    ).scan(
        validate_attempts(attempts, elections, voters)
        .filter("valid")
        .select(*VOTE_DEDUP_KEY, *SUBMISSION_ORDER),
        counted=group_min(struct(*SUBMISSION_ORDER)),
    )
    counted_vote_id = col("counted.vote_id")
    outcome = when(col("vote_id") == counted_vote_id, "accepted").otherwise(
        "already_voted"
    )
    return valid_attempts.select(
        "vote_id",
        *VOTE_DEDUP_KEY,
        outcome.alias("outcome"),
        counted_vote_id.alias("counted_vote_id")
    )


def get_accepted_votes(
    attempts: DataFrame, elections: DataFrame, voters: DataFrame
) -> DataFrame:
    """Return the accepted votes without classifying the rejected attempts.

    This avoids joining back to the attempts. Two aggregations drop duplicates, reused receipts and
    repeat votes, leaving at most one row per voter and election to look up in the voter register.
    """
    receipt = col("receipt_hash")
    receipt_uses = attempts.withColumn(
        "own_claim", when(receipt.isNull(), col("vote_id"))
    )
    receipt_owners = first_per_key(
        receipt_uses, ["receipt_hash", "own_claim"], SUBMISSION_ORDER
    )
    eligible = _with_election_dates(receipt_owners, elections).filter(
        ~reduce(operator.or_, _build_row_checks().values())
    )
    first_votes = first_per_key(
        eligible.select(*VOTE_COLUMNS), VOTE_DEDUP_KEY, SUBMISSION_ORDER
    )
    return first_votes.join(voters, "voter_id", "left_semi").select(*VOTE_COLUMNS)


def _with_election_dates(attempts: DataFrame, elections: DataFrame) -> DataFrame:
    # Spark broadcasts the elections if their files are small, and otherwise splits skewed partitions.
    dates = elections.select(
        "election_id", "starts_at", "ends_at", lit(True).alias("is_held")
    )
    return attempts.join(dates, "election_id", "left")


def _build_row_checks() -> dict[str, Column]:
    """Build the checks that need only the attempt and its election. A null date is unbounded."""
    submitted_at = col("submitted_at")
    return {
        "unknown_election": col("is_held").isNull(),
        "outside_dates": _is_true(
            (submitted_at < col("starts_at")) | (submitted_at >= col("ends_at"))
        ),
        "null_payload": col("vote_payload").isNull(),
        "expired_token": ~_is_true(col("token_expires_at") > submitted_at),
    }


def _is_true(condition: Column) -> Column:
    return condition.eqNullSafe(True)
