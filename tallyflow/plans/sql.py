"""DuckDB reference queries that compute the sales jobs' expected results from the recorded tables.

Each public constant is named after the corresponding function in `queries`.
"""

from tallyflow.sales import sql as sales

_PENDING = "(SELECT * FROM all_sales WHERE NOT published)"
_RETAGGED = (
    "(SELECT * REPLACE (if(channel = 'db', 'DB', source) AS source) FROM all_sales)"
)

_RESULT_TABLES_UNION = """
SELECT 'city_sales_totals' AS table_name, * FROM by_city
UNION ALL SELECT 'salesman_totals', '', * FROM by_pair
UNION ALL SELECT 'top_sales_per_city', * FROM city_leaders
UNION ALL SELECT 'top_salesman_country', '', * FROM country_leader"""

INGEST_CYCLE = f"{sales.NORMALIZE_SALES} WHERE NOT published"

INGEST_RESUME = f"""{sales.WITH_SALES},
taken AS (
    SELECT channel, amount, if(CASE channel
        WHEN 'db' THEN event_time < TIMESTAMPTZ '2026-06-20 00:00:00+00'
        WHEN 'file' THEN 2 * arrival_id <= (SELECT min(file_id) + max(file_id) FROM inbox_files)
        ELSE 2 * arrival_id <= (SELECT min(poll_id) + max(poll_id) FROM feed_polls)
        END, 1, 2) AS cycle_no
    FROM {_PENDING}
),
cells AS (
    SELECT cycle_no, unnest(['db', 'file', 'http']) AS channel
    FROM (SELECT unnest([1, 2, 3]) AS cycle_no)
)
SELECT cycle_no, channel, count(amount) AS events,
    coalesce(sum(amount), 0)::DECIMAL(28,6) AS amount
FROM cells LEFT JOIN taken USING (cycle_no, channel) GROUP BY ALL"""

SHARED_EVENT_LOG = f"""{sales.WITH_SALES},
sent AS (
    SELECT city, salesman, source, amount, CASE
        WHEN channel = 'file' THEN 'inbox'
        WHEN channel = 'http' THEN 'feed'
        WHEN row_number() OVER (PARTITION BY channel ORDER BY event_time, origin) <= 500
            THEN 'outbox'
        ELSE 'table' END AS producer
    FROM {_PENDING}
    UNION ALL
    SELECT city, salesman, source, amount, 'salvage'
    FROM csv_judged WHERE reason = 'abandoned' AND amount IS NOT NULL
)
SELECT producer, city, salesman, source, count(*) AS events, sum(amount)::DECIMAL(28,6) AS amount
FROM sent GROUP BY ALL"""

SALES_END_TO_END = f"""{sales.with_leaderboards(_PENDING)}
SELECT 'city' AS board, * FROM city_leaders UNION ALL SELECT 'country', '', * FROM served_leader"""

REPROCESS_ALL = sales.with_leaderboards(_RETAGGED) + _RESULT_TABLES_UNION

_OUTPUT_METRICS = (
    "count(*) AS sales_out, coalesce(sum(amount), 0)::DECIMAL(28,6) AS amount_out"
)

STAGE_METRICS = f"""{sales.WITH_SALES}
SELECT 'table' AS stage, count(*) AS units_read, {_OUTPUT_METRICS} FROM table_sales WHERE NOT published
UNION ALL
SELECT 'csv', (SELECT count(*) FROM read_files WHERE ends_with(file_name, '.csv')), {_OUTPUT_METRICS}
FROM csv_kept
UNION ALL
SELECT 'json', (SELECT count(*) FROM read_files WHERE ends_with(file_name, '.json')), {_OUTPUT_METRICS}
FROM json_kept
UNION ALL SELECT 'feed', (SELECT count(*) FROM feed_polls), {_OUTPUT_METRICS} FROM feed_kept
UNION ALL SELECT 'decode', (SELECT count(*) FROM sales_log), {_OUTPUT_METRICS} FROM logged"""

STREAM_LEADERBOARDS = sales.with_leaderboards("logged") + _RESULT_TABLES_UNION

STREAM_CITY_TOTALS = f"{sales.with_leaderboards('logged')} SELECT * FROM by_city"

STREAM_SALESMAN_TOTALS = f"{sales.with_leaderboards('logged')} SELECT * FROM by_pair"

STREAM_RESUME = f"""{sales.WITH_SALES}
SELECT salesman, source,
    round(sum(amount) FILTER (early), 2)::DECIMAL(24,2) AS total_at_stop,
    round(sum(amount), 2)::DECIMAL(24,2) AS total_amount
FROM (
    SELECT *, 2 * log_offset <= (SELECT min(log_offset) + max(log_offset) FROM sales_log) AS early
    FROM logged)
GROUP BY ALL"""

STREAM_FILES_ONCE = f"""{sales.WITH_SALES}
SELECT file_name, file_id, count(amount) AS sales,
    coalesce(sum(amount), 0)::DECIMAL(28,6) AS amount
FROM read_files LEFT JOIN (SELECT * FROM all_sales WHERE channel = 'file') ON origin = file_name
GROUP BY ALL"""

STREAM_DEDUP_SALES = f"""{sales.WITH_SALES}
SELECT city, salesman, source, count(*) AS sales,
    round(sum(amount), 2)::DECIMAL(24,2) AS total_amount
FROM feed_kept GROUP BY ALL"""
