"""DuckDB SQL equivalents of the operation log jobs, named after the functions in `queries`."""

_WITH_OPS = "WITH ops AS (SELECT DISTINCT * FROM store_ops)"

_WITH_FIELDS = f"""{_WITH_OPS},
patches AS (
    SELECT item_key AS product_id, seq, logged_at,
        try_cast(coalesce(nullif(body, ''), '{{}}') AS JSON) AS patch
    FROM ops WHERE op = 'put' AND item_key IS NOT NULL AND json_type(patch) = 'OBJECT'
),
fields AS (
    SELECT product_id, entry.key AS field, seq, logged_at AS set_at,
        CASE WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN entry.type = 'VARCHAR' THEN 'string' ELSE lower(entry.type) END AS kind,
        coalesce(entry.value::VARCHAR, 'null') AS value_json
    FROM patches, json_each(patch) AS entry WHERE entry.key NOT IN ('id', 'updatedAt')
    QUALIFY row_number() OVER (PARTITION BY product_id, field ORDER BY seq DESC, entry.id DESC) = 1
)"""

STREAM_PRODUCT_UPSERTS = f"{_WITH_FIELDS} SELECT * FROM fields"

APPLY_PATCHES = f"""{_WITH_FIELDS}
SELECT product_id,
    max(value_json ->> '$') FILTER (field = 'name' AND kind = 'string') AS name,
    (max(value_json) FILTER (field = 'price' AND kind = 'number'))::DOUBLE AS price,
    (max(value_json) FILTER (field = 'stock' AND kind = 'number'))::DOUBLE AS stock,
    coalesce(list(field ORDER BY field) FILTER (field IS NOT NULL), []) AS fields, updated_at,
    '{{' || concat_ws(',', '"id":' || to_json(product_id),
        strftime(updated_at AT TIME ZONE 'UTC', '"updatedAt":"%Y-%m-%dT%H:%M:%S.%fZ"'),
        string_agg(to_json(field) || ':' || value_json)) || '}}' AS document
FROM (SELECT product_id, arg_max(logged_at, seq) AS updated_at FROM patches GROUP BY ALL)
LEFT JOIN fields USING (product_id)
GROUP BY product_id, updated_at"""

CACHE_LOG_STATS = f"""{_WITH_OPS}
SELECT *, (coalesce((2000 * hits + hits + misses) // nullif(2 * (hits + misses), 0), 0) * 0.001)
    ::DECIMAL(4,3) AS hit_ratio
FROM (
    SELECT store, count(*) FILTER (op = 'hit') AS hits, count(*) FILTER (op = 'miss') AS misses,
        count(*) FILTER (op = 'write') AS writes,
        sum(if(op IN ('delete', 'clear') AND removed > 0, removed, 0))::BIGINT AS invalidations
    FROM ops WHERE op IN ('hit', 'miss', 'write', 'delete', 'clear') GROUP BY store)"""

CACHE_LIVE_ENTRIES = f"""{_WITH_OPS},
entries AS (
    SELECT store, item_key, max(seq) AS write_seq,
        arg_max(logged_at, seq) + INTERVAL 20 SECONDS AS expires_at
    FROM ops WHERE op = 'write' AND item_key IS NOT NULL GROUP BY ALL
)
SELECT * FROM entries
WHERE expires_at > (SELECT max(logged_at) FROM ops) AND NOT EXISTS (
    SELECT * FROM ops WHERE ops.store = entries.store AND seq > write_seq
        AND (op = 'clear' OR op = 'delete' AND ops.item_key = entries.item_key))"""

STALE_CACHE_HITS = f"""{_WITH_OPS},
hits AS (
    SELECT hit.*, fill.seq AS write_seq, fill.logged_at AS written_at
    FROM (SELECT * FROM ops WHERE op = 'hit' AND item_key IS NOT NULL) hit
    ASOF LEFT JOIN (SELECT * FROM ops WHERE op = 'write') fill
        ON fill.store = hit.store AND fill.item_key = hit.item_key AND hit.seq > fill.seq
)
SELECT * FROM (
    SELECT seq, store, item_key, write_seq, CASE
        WHEN write_seq IS NULL THEN 'never_written'
        WHEN EXISTS (
            SELECT * FROM (SELECT * FROM ops WHERE op IN ('clear', 'delete')) removal
            WHERE removal.store = hits.store AND removal.seq BETWEEN hits.write_seq AND hits.seq
                AND (removal.op = 'clear' OR removal.item_key = hits.item_key)) THEN 'invalidated'
        WHEN logged_at >= written_at + INTERVAL 20 SECONDS THEN 'expired'
        WHEN EXISTS (
            SELECT * FROM ops put
            WHERE put.op = 'put' AND 'products:' || put.item_key = hits.item_key
                AND put.seq BETWEEN hits.write_seq AND hits.seq) THEN 'outdated'
        END AS reason
    FROM hits)
WHERE reason IS NOT NULL"""

_WITH_LIFECYCLES = f"""{_WITH_OPS},
since_creation AS (
    SELECT *, min(seq) FILTER (op = 'create') OVER (PARTITION BY store, item_key) AS created_seq
    FROM ops WHERE item_key IS NOT NULL
    QUALIFY seq = created_seq OR seq > created_seq AND op IN ('take', 'retry', 'ack')
),
lives AS (
    SELECT * FROM since_creation
    QUALIFY seq <= coalesce(min(seq) FILTER (op = 'ack') OVER (PARTITION BY store, item_key), seq)
)"""

MESSAGE_BACKLOG = f"""{_WITH_LIFECYCLES}
SELECT * EXCLUDE (created_seq), if(status = 'queued',
    row_number() OVER (PARTITION BY store, status ORDER BY created_seq), NULL) AS queue_place
FROM (
    SELECT store, item_key AS message_id,
        CASE arg_max(op, seq) WHEN 'ack' THEN 'acknowledged' WHEN 'take' THEN 'processing'
            ELSE 'queued' END AS status,
        count(*) FILTER (op = 'take') AS attempts, arg_min(logged_at, seq) AS created_at,
        first(body ORDER BY seq) AS payload, created_seq
    FROM lives GROUP BY ALL)"""

QUEUE_DEPTH = f"""{_WITH_LIFECYCLES},
minutes AS (
    SELECT store, date_trunc('minute', logged_at) AS minute_at, max(seq) AS last_seq,
        count(*) FILTER (op = 'create') AS created, count(*) FILTER (op = 'ack') AS acknowledged
    FROM lives GROUP BY ALL
),
states AS (
    SELECT *, lead(seq) OVER (PARTITION BY store, item_key ORDER BY seq) AS next_seq FROM lives
)
SELECT store, minute_at, created, acknowledged,
    count(*) FILTER (op IN ('create', 'retry')) AS queued,
    count(*) FILTER (op = 'take') AS processing
FROM minutes JOIN states USING (store)
WHERE seq <= last_seq AND (next_seq IS NULL OR next_seq > last_seq)
GROUP BY ALL"""
