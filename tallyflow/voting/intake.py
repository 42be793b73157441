"""Streaming ballot ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, xxhash64, zeroifnull

from tallyflow.operators.frames import union_all
from tallyflow.operators.groups import first_per_key
from tallyflow.operators.merge import prefilter_by_keys, unseen
from tallyflow.session import run_concurrently
from tallyflow.storage.lookup import KeyedTable, BucketedLog, hash_bucket
from tallyflow.storage.tables import BatchTable
from tallyflow.storage.workspace import materialize
from tallyflow.streaming.jobs import StreamJob
from tallyflow.voting import ballots
from tallyflow.voting.ballots import (
    VALIDATION_FLAGS,
    VOTE_DEDUP_KEY,
    SUBMISSION_ORDER,
    VOTE_COLUMNS,
    VOTE_SCHEMA,
)

_COUNTERS = ("accepted", "already_voted", "invalid")
_COUNT_SCHEMA = """
    election_id string, accepted bigint, already_voted bigint, invalid bigint,
    last_vote_at timestamp"""
_CLAIM_SCHEMA = """
    claim bigint, vote_id string, receipt_hash string, election_id string, voter_id string"""


class VoteIntake(StreamJob):
    """Stores one vote per voter and election, and maintains running counts.

    Stored votes are final, so batches must arrive in submission order. Deduplication state is kept
    as *claims*: the vote IDs, receipts and (election, voter) pairs that have already been used.
    """

    def __init__(
        self, spark: SparkSession, folder: str, elections: DataFrame, voters: DataFrame
    ):
        super().__init__(spark, folder)
        self._elections = elections
        self._voters = voters
        self.votes = BatchTable(spark, f"{folder}/votes", VOTE_SCHEMA)
        self.quarantine = BatchTable(
            spark, f"{folder}/quarantine", f"{VOTE_SCHEMA}, reason string"
        )
        self._counts = KeyedTable(
            spark, f"{folder}/counts", _COUNT_SCHEMA, ["election_id"]
        )
        self._claims = BucketedLog(
            spark, f"{folder}/claims", _CLAIM_SCHEMA, hash_bucket("claim")
        )

    def counts(self) -> DataFrame:
        """Return each election's attempt counts by outcome and the time of its latest vote."""
        elections = self._elections.select("election_id")
        return elections.join(self._counts.read(), "election_id", "left").fillna(
            0, _COUNTERS
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        classified = self._decide(batch, batch_id)
        is_accepted = col("reason").isNull()
        run_concurrently(
            self.spark,
            lambda: self.votes.append(classified.filter(is_accepted), batch_id),
            lambda: self.quarantine.append(classified.filter(~is_accepted), batch_id),
            lambda: self._claims.append(
                _claims(classified, classified.filter(is_accepted)), batch_id
            ),
            lambda: self._counts.replace(
                self._new_counts(classified, batch_id), batch_id
            ),
        )

    def _decide(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's new attempts with a rejection `reason`, which is null if accepted.

        Only the batch's first use of each receipt and first valid ballot per voter and election are
        checked against earlier batches. Those keys are unique, so joins with history are not skewed.
        """
        seen_ids, used_receipts, prior_votes = self._history_of(batch, batch_id)
        validated = ballots.validate_attempts(
            batch, self._elections, self._voters, used_receipts=used_receipts
        )
        validated = materialize(unseen(validated, seen_ids, ["vote_id"]))

        valid_attempts = validated.filter("valid").select(
            *VOTE_DEDUP_KEY, *SUBMISSION_ORDER
        )
        accepted = unseen(
            first_per_key(valid_attempts, VOTE_DEDUP_KEY, SUBMISSION_ORDER),
            prior_votes,
            VOTE_DEDUP_KEY,
        )
        accepted_ids = accepted.select("vote_id", lit(True).alias("counts"))
        reason = coalesce(
            *[when(col(flag), flag) for flag in VALIDATION_FLAGS],
            when(col("counts").isNull(), "already_voted"),
        )
        classified = validated.join(accepted_ids, "vote_id", "left")
        return materialize(classified.select(*VOTE_COLUMNS, reason.alias("reason")))

    def _history_of(self, batch: DataFrame, batch_id: int) -> list[DataFrame]:
        """Look up prior claims on the batch's vote IDs, receipts and (election, voter) pairs."""
        lookup_keys = _claims(batch, batch)
        prior_claims = self._claims.read(batch_id, near=lookup_keys)
        matches = materialize(prefilter_by_keys(prior_claims, lookup_keys, ["claim"]))
        return [
            matches.dropna(subset=key)
            for key in ("vote_id", "receipt_hash", "voter_id")
        ]

    def _new_counts(self, classified: DataFrame, batch_id: int) -> DataFrame:
        reason = col("reason")
        outcomes = (
            reason.isNull(),
            reason == "already_voted",
            reason != "already_voted",
        )
        increments = classified.join(
            self._elections, "election_id", "left_semi"
        ).select(
            "election_id",
            *[
                outcome.cast("bigint").alias(name)
                for name, outcome in zip(_COUNTERS, outcomes)
            ],
            when(reason.isNull(), col("submitted_at")).alias("last_vote_at"),
        )
        return (
            increments.unionByName(self._counts.read(before=batch_id))
            .groupBy("election_id")
            .agg(
                *[zeroifnull(F.sum(name)).alias(name) for name in _COUNTERS],
                F.max("last_vote_at").alias("last_vote_at"),
            )
        )


def _claims(attempts: DataFrame, votes: DataFrame) -> DataFrame:
    """Build a row per deduplication key, with that key's columns set and their hash as `claim`."""
    receipts = attempts.select("receipt_hash").dropna().distinct()
    claims = union_all(
        attempts.select("vote_id"), receipts, votes.select(*VOTE_DEDUP_KEY)
    )
    return claims.withColumn("claim", xxhash64(*claims.columns))
