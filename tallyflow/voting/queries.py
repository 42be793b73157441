"""Voting jobs over the recorded sign-in, election and ballot tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from tallyflow.sources.recorded import load
from tallyflow.storage.tables import store
from tallyflow.storage.workspace import materialize, resolve_work_folder
from tallyflow.streaming.replay import Replay
from tallyflow.voting import ballots, identities, results, sealed
from tallyflow.voting.archive import VoteArchive
from tallyflow.voting.ballots import VALIDATION_FLAGS
from tallyflow.voting.intake import VoteIntake


def resolve_identities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Get or create the user and voter for each sign-in."""
    signups = load(spark, data_dir, "signups")
    registry = identities.IdentityRegistry(spark, resolve_work_folder(spark, output))
    registry.enrol(signups)
    return registry.resolve(signups)


def pseudonymize_voters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    salt: str = "sample-salt",
) -> DataFrame:
    """Publish a voter register that contains no personal data.

    The default salt is only a placeholder; use a secret salt in production.
    """
    register = identities.build_pseudonymous_register(
        load(spark, data_dir, "signups"), salt
    )
    return store(register, f"{resolve_work_folder(spark, output)}/public_register")


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts linked directly or transitively by a shared identity, email or phone."""
    return identities.cluster_linked_accounts(load(spark, data_dir, "signups"))


def vote_integrity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag and quarantine ballots that fail validation."""
    validated = materialize(
        ballots.validate_attempts(*_load_ballot_tables(spark, data_dir))
    )
    store(
        validated.filter(~col("valid")),
        f"{resolve_work_folder(spark, output)}/quarantine",
    )
    return validated.select("vote_id", *VALIDATION_FLAGS, "valid")


def first_vote_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept each voter's first valid ballot per election and reject later ones."""
    return ballots.resolve_outcomes(*_load_ballot_tables(spark, data_dir))


def election_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accepted votes per election and choice, and flag the leading choices."""
    return results.tally(_load_accepted_votes(spark, data_dir))


def election_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the voters that each pair of elections has in common."""
    return results.shared_voters(_load_accepted_votes(spark, data_dir))


def approx_turnout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each election's cumulative turnout by day, from unvalidated attempts."""
    return results.estimate_cumulative_turnout(load(spark, data_dir, "vote_attempts"))


def partition_votes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    election_id: str | None = None,
    export_to: str | None = None,
) -> DataFrame:
    """Archive the accepted votes, partitioned by election and voter hash, and read them back.

    If `election_id` is set, only that election is overwritten and read; other partitions are left
    unchanged. If `export_to` is set, the returned votes are also exported to that new directory.
    """
    archive = VoteArchive(spark, f"{resolve_work_folder(spark, output)}/votes")
    votes = _load_accepted_votes(spark, data_dir)
    if election_id is not None:
        votes = votes.filter(col("election_id") == election_id)
    archive.write(votes)
    if export_to:
        archive.export(election_id, export_to)
    return archive.read(election_id).select(
        "vote_id",
        "election_id",
        "bucket",
        "voter_id",
        "vote_payload",
        "submitted_at",
        "receipt_hash",
    )


def sealed_ballot_tally(
    spark: SparkSession,
    data_dir: str,
    min_ballots: int = sealed.PrivacyThresholds().min_ballots,
    min_dissent: int = sealed.PrivacyThresholds().min_dissent,
) -> DataFrame:
    """Tally the encrypted ballots of accepted votes without revealing any voter's choice."""
    table_names = ("sealed_ballots", "election_options", "trustee_keys")
    tables = [load(spark, data_dir, name) for name in table_names]
    thresholds = sealed.PrivacyThresholds(min_ballots, min_dissent)
    return sealed.tally(_load_accepted_votes(spark, data_dir), *tables, thresholds)


def stream_vote_intake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the ballots as a stream, including a restart, and return each election's counts."""
    folder = resolve_work_folder(spark, output)
    attempts, elections, voters = _load_ballot_tables(spark, data_dir)
    register = store(voters, f"{folder}/voter_register")
    replay = Replay.evenly(attempts, folder, unix_micros("submitted_at"))
    return replay.play_with_restart(
        lambda: VoteIntake(spark, folder, elections, register)
    ).counts()


def _load_ballot_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    voters = identities.get_voter_ids(load(spark, data_dir, "signups"))
    return (
        load(spark, data_dir, "vote_attempts"),
        load(spark, data_dir, "elections"),
        voters,
    )


def _load_accepted_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ballots.get_accepted_votes(*_load_ballot_tables(spark, data_dir))
