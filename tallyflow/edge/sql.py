"""DuckDB SQL equivalents of the access log reports, each named after its function in `queries`."""


def _url_decode(value: str, escaped: str | None = None) -> str:
    return f"""coalesce(
        if(regexp_full_match({value}, '([^%]|%[0-9A-Fa-f]{{2}})*'),
            try(url_decode({escaped or value})), NULL),
        {value})"""


def _cookie(name: str) -> str:
    return f"[item FOR item IN cookies IF starts_with(item, '{name}=')][-1][{len(name) + 2}:]"


_WITH_REQUESTS = (
    "WITH RECURSIVE requests AS (SELECT DISTINCT ON (request_id) * FROM edge_requests)"
)

_WITH_SUBJECTS = rf"""{_WITH_REQUESTS},
items AS (
    SELECT *,
        [regexp_replace(item, '^\s+|\s+$', '', 'g')
            FOR item IN string_split(headers['cookie'], ';')] AS cookies,
        string_split(regexp_extract(split_part(url, '#', 1), '(?s)\?(.*)', 1), '&') AS parameters
    FROM requests
),
written AS (
    SELECT *, {_cookie("userId")} AS user_cookie, {_cookie("backend")} AS backend_cookie,
        [item FOR item IN parameters IF split_part(item, '=', 1) = 'userId'][1][8:] AS parameter
    FROM items
),
subjects AS (
    SELECT request_id,
        CASE WHEN headers['x-user-id'] <> '' THEN 'header' WHEN user_cookie <> '' THEN 'cookie'
            WHEN parameter <> '' THEN 'query' WHEN remote_addr <> '' THEN 'address'
            ELSE 'none' END AS found_in,
        CASE found_in WHEN 'header' THEN headers['x-user-id']
            WHEN 'cookie' THEN {_url_decode("user_cookie")}
            WHEN 'query' THEN {_url_decode("parameter", "replace(parameter, '+', ' ')")}
            WHEN 'address' THEN remote_addr ELSE 'anonymous' END AS subject,
        coalesce(nullif(headers['x-backend-target'], ''), {_url_decode("backend_cookie")}, '') AS wish
    FROM written
),
cohorts AS (
    SELECT *, wish IN ('new', 'legacy') AS overridden,
        (list_reduce(units, lambda hash, unit: (31 * hash + unit) % 4294967296) % 100)::INT
            AS bucket
    FROM (
        SELECT *, flatten([
            if(point < 65536, [point], [55232 + point // 1024, 56320 + point % 1024])
            FOR point IN [unicode(letter)::BIGINT FOR letter IN string_split(subject, '')]
        ]) AS units
        FROM subjects)
)"""

REQUEST_SUBJECTS = (
    f"{_WITH_SUBJECTS} SELECT request_id, subject, found_in FROM subjects"
)

ROLLOUT_COHORTS = f"""{_WITH_SUBJECTS}
SELECT request_id, subject, bucket,
    CASE WHEN overridden THEN wish WHEN bucket < 25 THEN 'new' ELSE 'legacy' END AS backend,
    CASE WHEN overridden THEN 'explicit override' WHEN bucket < 25 THEN 'percentage rollout 25%'
        ELSE 'default legacy route' END AS reason
FROM cohorts"""

ROLLOUT_RAMP = f"""{_WITH_SUBJECTS}
SELECT percentage::INT AS percentage, count(subject) AS new_requests,
    count(DISTINCT subject) AS new_subjects
FROM range(101) AS scale(percentage)
LEFT JOIN cohorts ON percentage > CASE WHEN wish = 'new' THEN -1 WHEN NOT overridden THEN bucket END
GROUP BY ALL"""

RESPONSE_OUTCOMES = f"""{_WITH_REQUESTS}
SELECT coalesce(target, '') AS target, count(*) AS sent, count(*) FILTER (status = 200) AS ok,
    count(*) FILTER (status = 429) AS limited, count(*) FILTER (status NOT IN (200, 429)) AS other,
    count(*) FILTER (status IS NULL) AS errors
FROM requests GROUP BY ALL"""

OVER_LIMIT_REQUESTS = f"""{_WITH_REQUESTS}
SELECT remote_addr, date_trunc('minute', requested_at) AS minute_at, count(*) AS requests,
    count(*) - 200 AS excess
FROM requests WHERE remote_addr <> '' GROUP BY ALL HAVING count(*) > 200"""

STREAM_OVER_LIMIT_REQUESTS = OVER_LIMIT_REQUESTS

BACKEND_LIMIT_WINDOWS = f"""{_WITH_REQUESTS},
instants AS (SELECT target, requested_at, count(*) AS copies FROM requests GROUP BY ALL),
successors AS MATERIALIZED (
    SELECT this.target, this.requested_at AS opened_at, later.requested_at AS next_at
    FROM instants this ASOF JOIN instants later
        ON later.target = this.target
        AND this.requested_at + INTERVAL 1 SECOND <= later.requested_at
),
openings AS (
    SELECT target, min(requested_at) AS opened_at FROM instants GROUP BY target
    UNION ALL SELECT target, next_at FROM openings JOIN successors USING (target, opened_at)
)
SELECT openings.target, opened_at, sum(copies)::BIGINT AS requests,
    greatest(sum(copies) - 100, 0)::BIGINT AS over_limit
FROM instants ASOF JOIN openings ON openings.target = instants.target AND requested_at >= opened_at
GROUP BY ALL"""

CACHEABILITY_AUDIT = rf"""{_WITH_REQUESTS},
lifetimes AS (
    SELECT method, url, status, lower(cache_control) AS header,
        if(contains(header, 'no-store'), 0, least(2147483647, coalesce(
            try_cast(regexp_extract(header, '(^|,)\s*s-maxage=([0-9]+)', 2) AS DOUBLE),
            try_cast(regexp_extract(header, '(^|,)\s*max-age=([0-9]+)', 2) AS DOUBLE),
            10)))::INT AS lifetime,
        if(method IN ('GET', 'HEAD') AND status = 200 AND lifetime > 0, lifetime, NULL) AS ttl
    FROM requests
)
SELECT method, url, count(*) AS requests, count(ttl) AS cacheable, min(ttl) AS min_ttl_s,
    max(ttl) AS max_ttl_s
FROM lifetimes GROUP BY ALL"""

GATEWAY_ACCESS_AUDIT = f"""{_WITH_REQUESTS}
SELECT coalesce(remote_addr, '') AS remote_addr, count(*) FILTER (NOT on_route) AS off_route,
    count(*) FILTER (on_route AND key <> 'sample-key') AS unauthorized,
    count(*) FILTER (on_route AND key = 'sample-key') AS authorized,
    count(DISTINCT key) FILTER (on_route AND key NOT IN ('', 'sample-key')) AS keys_tried
FROM (
    SELECT remote_addr, starts_with(url, '/api/') AS on_route,
        coalesce(headers['x-api-key'], '') AS key
    FROM requests)
GROUP BY ALL"""

SHADOW_TRAFFIC_DIFF = f"""{_WITH_REQUESTS}
SELECT mirror.request_id, mirror.shadow_of,
    CASE WHEN original.request_id IS NULL THEN 'no_original'
        WHEN mirror.status IS DISTINCT FROM original.status THEN 'status_differs'
        WHEN mirror.body_hash IS DISTINCT FROM original.body_hash THEN 'body_differs'
        ELSE 'equal' END AS outcome,
    mirror.latency_ms::BIGINT - original.latency_ms AS latency_delta_ms
FROM requests mirror LEFT JOIN requests original ON original.request_id = mirror.shadow_of
WHERE mirror.shadow_of IS NOT NULL"""
