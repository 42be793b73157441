"""DuckDB SQL equivalents of the voting jobs, each named after its function in `queries`."""

# Shared CTEs for voters, validated attempts and accepted votes.
WITH_VOTES = """
WITH voters AS (
    SELECT * FROM signups WHERE identity_hash IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY identity_hash ORDER BY created_at, user_id) = 1
),
judged AS (
    SELECT *, NOT (unknown_election OR outside_dates OR unknown_voter OR null_payload
        OR expired_token OR repeated_receipt) AS valid
    FROM (
        SELECT attempts.*, status IS NULL AS unknown_election,
            (submitted_at < starts_at OR submitted_at >= ends_at) IS TRUE AS outside_dates,
            (voter_id IN (SELECT voter_id FROM voters)) IS NOT TRUE AS unknown_voter,
            vote_payload IS NULL AS null_payload,
            (token_expires_at > submitted_at) IS NOT TRUE AS expired_token,
            receipt_hash IS NOT NULL AND row_number() OVER (
                PARTITION BY receipt_hash ORDER BY submitted_at, vote_id) > 1 AS repeated_receipt
        FROM (SELECT DISTINCT * FROM vote_attempts) attempts
        LEFT JOIN elections USING (election_id))
),
answered AS (
    SELECT *, first(vote_id) OVER (
        PARTITION BY election_id, voter_id ORDER BY submitted_at, vote_id) AS counted_vote_id
    FROM judged WHERE valid
),
accepted AS (
    SELECT *, if(json_type(ballot, '$.choice') = 'VARCHAR', ballot ->> '$.choice', NULL) AS choice
    FROM (SELECT *, try_cast(vote_payload AS JSON) AS ballot FROM answered)
    WHERE vote_id = counted_vote_id
)"""

RESOLVE_IDENTITIES = """
SELECT attempt.user_id AS attempt_id, first(attempt.user_id) OVER account AS user_id,
    row_number() OVER account = 1 AS new_user,
    if(identity_hash IS NULL, NULL, first(attempt.voter_id) OVER person) AS voter_id,
    identity_hash IS NOT NULL AND row_number() OVER person = 1 AS new_voter
FROM (SELECT DISTINCT * FROM signups) attempt
WINDOW
    account AS (PARTITION BY auth_provider, auth_provider_id ORDER BY created_at, attempt.user_id),
    person AS (PARTITION BY identity_hash ORDER BY created_at, attempt.user_id)"""

PSEUDONYMIZE_VOTERS = f"""{WITH_VOTES}
SELECT sha256('sample-salt:' || identity_hash) AS pseudonym, voter_id, created_at AS registered_at
FROM voters"""

IDENTITY_CLUSTERS = """
WITH RECURSIVE attempts AS (
    SELECT *, min(user_id) OVER (PARTITION BY auth_provider, auth_provider_id) AS account
    FROM signups
),
uses AS (
    SELECT DISTINCT account, unnest(['identity:' || nullif(identity_hash, ''),
        'phone:' || nullif(phone, ''), 'email:' || nullif(lower(trim(email, ' ')), '')]) AS contact
    FROM attempts
),
labels(account, cluster_id) USING KEY (account) AS (
    SELECT DISTINCT account, account FROM attempts
    UNION ALL
    SELECT uses.account, min(offers.cluster_id)
    FROM (SELECT contact, min(cluster_id) AS cluster_id FROM labels JOIN uses USING (account)
        GROUP BY contact) offers
    JOIN uses USING (contact) JOIN recurring.labels known ON known.account = uses.account
    WHERE offers.cluster_id < known.cluster_id GROUP BY uses.account
)
SELECT DISTINCT auth_provider, auth_provider_id, cluster_id,
    count(DISTINCT account) OVER (PARTITION BY cluster_id) AS accounts,
    count(DISTINCT nullif(identity_hash, '')) OVER (PARTITION BY cluster_id) AS identities
FROM attempts JOIN labels USING (account)"""

VOTE_INTEGRITY = f"""{WITH_VOTES}
SELECT vote_id, unknown_election, outside_dates, unknown_voter, null_payload, expired_token,
    repeated_receipt, valid
FROM judged"""

FIRST_VOTE_ONLY = f"""{WITH_VOTES}
SELECT vote_id, election_id, voter_id,
    if(vote_id = counted_vote_id, 'accepted', 'already_voted') AS outcome, counted_vote_id
FROM answered"""

ELECTION_TALLY = f"""{WITH_VOTES}
SELECT *, readable AND votes = max(votes) OVER (PARTITION BY election_id, readable) AS is_leading
FROM (
    SELECT election_id, accepted.choice IS NOT NULL AS readable,
        coalesce(accepted.choice, '') AS choice, count(*) AS votes
    FROM accepted GROUP BY ALL)"""

ELECTION_OVERLAP = f"""{WITH_VOTES},
sized AS (SELECT *, count(*) OVER (PARTITION BY election_id) AS turnout FROM accepted)
SELECT a.election_id AS election_a, b.election_id AS election_b, count(*) AS shared_voters,
    max(a.turnout + b.turnout) - count(*) AS either_voters
FROM sized a JOIN sized b ON a.voter_id = b.voter_id AND a.election_id < b.election_id
GROUP BY ALL"""

STREAM_VOTE_INTAKE = f"""{WITH_VOTES}
SELECT elections.election_id, count(*) FILTER (vote_id = counted_vote_id) AS accepted,
    count(*) FILTER (vote_id <> counted_vote_id) AS already_voted,
    count(*) FILTER (NOT judged.valid) AS invalid,
    max(judged.submitted_at) FILTER (vote_id = counted_vote_id) AS last_vote_at
FROM elections LEFT JOIN judged ON judged.election_id = elections.election_id
LEFT JOIN answered USING (vote_id)
GROUP BY ALL"""
