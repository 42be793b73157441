"""Test the homomorphic tally against per-ballot decryption. Keys and ballots are synthetic."""

import random
from collections import Counter, defaultdict

from tallyflow.voting import queries, sealed, sql
from tallyflow.voting.sealed import BASE, PRIME
from tests.support import query, collect_sorted_rows, table

KEY_SHARES = (PRIME - 7, 2**60, 12_345)


def encrypt_marks(rng, marks):
    """Encrypt marks with exponential ElGamal, using the sum of `KEY_SHARES` as the secret key."""
    ephemeral_keys = [pow(BASE, rng.randrange(PRIME), PRIME) for _ in marks]
    return [
        {"a": a, "b": pow(BASE, mark, PRIME) * pow(a, sum(KEY_SHARES), PRIME) % PRIME}
        for a, mark in zip(ephemeral_keys, marks)
    ]


def test_tally_accounts_for_every_vote_and_preserves_secrecy(spark, monkeypatch):
    monkeypatch.setattr(sealed, "_MARKS_PER_PRODUCT", 8)
    rng = random.Random(8)
    yes = (1, 0, 0)
    no = (0, 1, 0)
    mixed_votes = [yes] * 3 + [no] * 2
    votes_by_election = {
        "large": [yes] * 300 + [no] * 99 + [(1, 0)],
        "just enough": mixed_votes,
        "too few": mixed_votes[1:],
        "unanimous": [yes] * 50,
        "one dissenter": [yes] * 50 + [no],
        "marked twice": [*mixed_votes, (1, 1, 0)],
        "damaged": [*mixed_votes, (10**9, 0, 0)],
        "lost key": mixed_votes,
        "no paper": mixed_votes,
    }
    ballots = [
        (name, encrypt_marks(rng, marks))
        for name, votes in votes_by_election.items()
        for marks in votes
    ]
    malformed = (
        None,
        [],
        [None] * 3,
        [{"a": 1, "b": None}] * 3,
        [{"a": PRIME, "b": 1}] * 3,
    )
    ballots += [("large", marks) for marks in malformed]
    rows = [
        {"vote_id": str(n), "election_id": name, "marks": marks}
        for n, (name, marks) in enumerate(ballots)
    ]
    election_options = [
        {"election_id": name, "options": ["yes", "no", "blank"]}
        for name in votes_by_election
    ]
    trustee_keys = [
        {"election_id": name, "key_share": share}
        for name in votes_by_election
        for share in KEY_SHARES
    ]

    result = sealed.tally(
        table(
            spark,
            "vote_attempts",
            [*rows, {"vote_id": "unsealed", "election_id": "large"}],
        ),
        table(
            spark, "sealed_ballots", [*rows, rows[0], rows[0] | {"vote_id": "refused"}]
        ),
        table(spark, "election_options", election_options[:-1]),
        table(spark, "trustee_keys", [*trustee_keys, {"election_id": "lost key"}]),
    )
    null_tally = (None, None, None)
    assert collect_sorted_rows(result) == [
        ("damaged", *null_tally, "inconsistent", 6, 6),
        ("just enough", 1, "yes", 3, "counted", 5, 0),
        ("just enough", 2, "no", 2, "counted", 5, 0),
        ("just enough", 3, "blank", 0, "counted", 5, 0),
        ("large", 1, "yes", 300, "counted", 406, 7),
        ("large", 2, "no", 99, "counted", 406, 7),
        ("large", 3, "blank", 0, "counted", 406, 7),
        ("lost key", *null_tally, "no_key", 5, 5),
        ("marked twice", *null_tally, "inconsistent", 6, 6),
        ("no paper", *null_tally, "no_options", 5, 5),
        ("one dissenter", *null_tally, "withheld", 51, 51),
        ("too few", *null_tally, "withheld", 4, 4),
        ("unanimous", *null_tally, "withheld", 50, 50),
    ]


def test_tally_matches_per_ballot_decryption_on_recorded_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    result = queries.sealed_ballot_tally(spark, data_dir)
    actual_counts = collect_sorted_rows(
        result.filter("votes > 0"), "election_id", "option_no", "votes"
    )

    expected_counts = defaultdict(Counter)
    statement = f"""{sql.WITH_VOTES}
        SELECT DISTINCT vote_id, election_id, secret, marks
        FROM accepted JOIN sealed_ballots USING (vote_id) JOIN election_options USING (election_id)
        JOIN (SELECT election_id, sum(key_share)::TEXT AS secret FROM trustee_keys GROUP BY ALL)
            USING (election_id)
        WHERE len(marks) = len(options)"""
    for _, election, secret, marks in query(statement, data_dir):
        if all(
            mark and all(n and 0 < n < PRIME for n in mark.values()) for mark in marks
        ):
            powers = [
                mark["b"] * pow(mark["a"], -int(secret), PRIME) % PRIME
                for mark in marks
            ]
            expected_counts[election].update(
                n for n, power in enumerate(powers, 1) if power == BASE
            )
    elections = {election for election, *_ in actual_counts}
    assert len(elections) > 10
    assert actual_counts == sorted(
        (name, *count) for name in elections for count in expected_counts[name].items()
    )
