"""Test storage of voter identities and votes. The salts are dummy test values."""

from pathlib import Path

from pyspark.sql.functions import col

from tallyflow.sources.recorded import load
from tallyflow.voting import queries, sql
from tallyflow.voting.archive import VoteArchive
from tallyflow.voting.ballots import VOTE_COLUMNS
from tallyflow.voting.identities import IdentityRegistry, build_pseudonymous_register
from tests.support import (
    assert_matches_sql,
    at,
    get_query_plan,
    collect_sorted_rows,
    table,
)


def test_incremental_enrolment_preserves_existing_users_and_voters(
    spark, odd_tables, folder
):
    signups = load(spark, odd_tables, "signups")
    registry = IdentityRegistry(spark, folder)
    for batch in (signups.filter(col("created_at") < at(4)), signups, signups):
        registry.enrol(batch)

    assert_matches_sql(registry.resolve(signups), sql.RESOLVE_IDENTITIES, odd_tables)
    assert (
        registry.users.read_latest().isEmpty()
        and registry.voters.read_latest().isEmpty()
    )
    assert (
        registry.voters.read()
        .join(registry.users.read(), "user_id", "left_anti")
        .isEmpty()
    )


def test_salt_changes_pseudonyms_and_is_not_stored(spark, odd_tables, tmp_path):
    def get_pseudonyms(salt):
        register = queries.pseudonymize_voters(spark, odd_tables, str(tmp_path), salt)
        return set(collect_sorted_rows(register, "pseudonym"))

    pseudonyms_1 = get_pseudonyms("made-up-salt-1")
    pseudonyms_2 = get_pseudonyms("made-up-salt-2")
    assert len(pseudonyms_1) == len(pseudonyms_2) and not pseudonyms_1 & pseudonyms_2
    assert not any(
        b"made-up-salt" in f.read_bytes() for f in tmp_path.rglob("*") if f.is_file()
    )
    register = build_pseudonymous_register(
        load(spark, odd_tables, "signups"), "made-up-salt-3"
    )
    assert collect_sorted_rows(register) and "made-up-salt" not in get_query_plan(
        register
    )


def test_archive_returns_accepted_votes(spark, odd_tables):
    archived = queries.partition_votes(spark, odd_tables)
    expected_sql = f"{sql.WITH_VOTES} SELECT {', '.join(VOTE_COLUMNS)} FROM accepted"
    assert_matches_sql(archived.drop("bucket"), expected_sql, odd_tables)
    voter_buckets = set(collect_sorted_rows(archived, "voter_id", "bucket"))
    assert len(voter_buckets) == len(dict(voter_buckets))


def test_election_partitions_are_read_and_overwritten_independently(spark, folder):
    def make_votes_df(election_id, count):
        rows = [{"election_id": election_id, "voter_id": f"v{n}"} for n in range(count)]
        return table(spark, "vote_attempts", rows)

    archive = VoteArchive(spark, f"{folder}/votes")
    archive.write(make_votes_df("large", 800).union(make_votes_df("other", 3)))
    bucket_sizes = dict(
        collect_sorted_rows(archive.read("large").groupBy("bucket").count())
    )
    assert set(bucket_sizes) == set(range(16)) and max(bucket_sizes.values()) <= 100
    other_election_files = set(archive.read("other").inputFiles())
    assert not other_election_files & set(archive.read("large").inputFiles())

    archive.write(make_votes_df("large", 1))
    assert collect_sorted_rows(archive.read().groupBy("election_id").count()) == [
        ("large", 1),
        ("other", 3),
    ]
    assert set(archive.read("other").inputFiles()) == other_election_files
    assert archive.read("unknown").isEmpty()
    archive.export("other", f"{folder}/export")
    assert Path(folder, "export", "_SUCCESS").exists()
    assert (
        collect_sorted_rows(spark.read.parquet(f"{folder}/export"), "election_id")
        == [("other",)] * 3
    )
