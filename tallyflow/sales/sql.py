"""DuckDB SQL reference implementations for testing the sales queries over the recorded tables.

Each query constant is named after the corresponding function in `queries`. JSON with no fixed
formatting is compared by value.
"""

_NUMBER_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_TIMESTAMP_PATTERN = r"'\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)'"
_BLANK_PATTERN = r"'[ \t\n\v\f\r]*'"
_RANKING_ORDER = "total_amount DESC, salesman, source"


def _amount_sql(text: str) -> str:
    return f"if(regexp_full_match({text}, {_NUMBER_PATTERN}), try_cast({text} AS DECIMAL(18,6)), NULL)"


def _timestamp_sql(text: str) -> str:
    return f"if(regexp_full_match({text}, {_TIMESTAMP_PATTERN}), try_cast({text} AS TIMESTAMPTZ), NULL)"


def _element_text_sql(field: str) -> str:
    return f"""CASE coalesce(json_type(element, '$.{field}'), 'OBJECT')
        WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN ''
        ELSE element ->> '$.{field}' END"""


def _element_values_sql(received_at: str, default_source: str) -> str:
    return f"""
        {_element_text_sql("city")} AS city,
        {_element_text_sql("salesman")} AS salesman,
        CASE WHEN regexp_full_match(element ->> '$.amount', {_NUMBER_PATTERN})
                THEN try_cast(element ->> '$.amount' AS DECIMAL(18,6))
            WHEN (element -> '$.amount')::VARCHAR = 'true' THEN 1 ELSE 0 END AS amount,
        if((element ->> '$.eventTime') IS NULL, {received_at},
            {_timestamp_sql("element ->> '$.eventTime'")}) AS event_time,
        coalesce(element ->> '$.source', '{default_source}') AS source"""


def _array_elements_sql(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN json_extract({text}, '$[*]') END"


# Common table expressions for the sales from each source and from the event log.
WITH_SALES = rf"""
WITH table_sales AS (
    SELECT * REPLACE (if(regexp_full_match(source, {_BLANK_PATTERN}), 'DB', source) AS source)
    FROM sales_source
),
read_files AS (
    SELECT * FROM inbox_files
    WHERE NOT contains(file_name, '/') AND regexp_matches(file_name, '\.(csv|json)\z')
    QUALIFY file_id = min(file_id) OVER (PARTITION BY file_name)
),
csv_lines AS (
    SELECT file_id, file_name, unnest(lines) AS raw_line,
        generate_subscripts(lines, 1)::INT AS line_no
    FROM (
        SELECT *, string_split_regex(
            regexp_replace(content, '(\r\n|\r|\n)\z', ''), '\r\n|\r|\n') AS lines
        FROM read_files WHERE ends_with(file_name, '.csv'))
),
csv_values AS (
    SELECT file_id, file_name, line_no, raw_line, len(fields) < 5 AS short,
        nullif(fields[1], '') AS given_id, fields[2] AS city, fields[3] AS salesman,
        if(len(fields) >= 5, {_amount_sql("fields[4]")}, NULL) AS amount,
        {_timestamp_sql("fields[5]")} AS event_time, coalesce(nullif(fields[6], ''), 'FS') AS source
    FROM (
        SELECT *, [regexp_replace(field, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g')
            FOR field IN string_split(rtrim(raw_line, ','), ',')] AS fields
        FROM csv_lines WHERE line_no > 1)
),
csv_judged AS (
    SELECT *, CASE WHEN line_no = first_bad THEN 'bad_amount'
        WHEN line_no > first_bad THEN 'abandoned' WHEN short THEN 'short' END AS reason
    FROM (
        SELECT *, min(line_no) FILTER (NOT short AND amount IS NULL)
            OVER (PARTITION BY file_name) AS first_bad
        FROM csv_values)
),
csv_kept AS (SELECT * FROM csv_judged WHERE reason IS NULL),
json_kept AS (
    SELECT * FROM (
        SELECT file_id, file_name, element_no, element ->> '$.saleId' AS given_id,
            {_element_values_sql("modified_at", "FS")}
        FROM (
            SELECT file_id, file_name, modified_at, unnest(elements) AS element,
                generate_subscripts(elements, 1)::INT AS element_no
            FROM (
                SELECT *, {_array_elements_sql("content")} AS elements
                FROM read_files WHERE ends_with(file_name, '.json'))))
    WHERE amount IS NOT NULL
),
feed_elements AS (
    SELECT *, amount IS NOT NULL AND NOT regexp_full_match(sale_id, {_BLANK_PATTERN}) AS usable
    FROM (
        SELECT poll_id, element_no, {_element_text_sql("saleId")} AS sale_id,
            {_element_values_sql("polled_at", "WS")}
        FROM (
            SELECT poll_id, polled_at, unnest(elements) AS element,
                generate_subscripts(elements, 1)::INT AS element_no
            FROM (
                SELECT *, {_array_elements_sql("body")} AS elements
                FROM feed_polls WHERE status BETWEEN 200 AND 299)))
),
feed_versions AS (
    SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY poll_id, element_no) AS version,
        count(*) OVER (PARTITION BY sale_id) AS versions
    FROM feed_elements WHERE usable
),
feed_kept AS (SELECT * FROM feed_versions WHERE version = 1),
all_sales AS (
    SELECT 'db' AS channel, sale_id AS origin, 0 AS record_no, sale_id AS given_id,
        city, salesman, amount::DECIMAL(18,6) AS amount, event_time, source,
        published, NULL::BIGINT AS arrival_id
    FROM table_sales
    UNION ALL
    SELECT 'file', file_name, line_no, given_id,
        city, salesman, amount, event_time, source, false, file_id
    FROM csv_kept
    UNION ALL
    SELECT 'file', file_name, element_no, given_id,
        city, salesman, amount, event_time, source, false, file_id
    FROM json_kept
    UNION ALL
    SELECT 'http', poll_id::VARCHAR, element_no, sale_id,
        city, salesman, amount, event_time, source, false, poll_id
    FROM feed_kept
),
events AS (
    SELECT *, CASE
        WHEN json_type(event) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN NOT list_has_all(['saleId', 'city', 'salesman', 'amount', 'eventTime', 'source'],
            json_keys(event)) THEN 'unknown_field'
        WHEN list_has_any(json_type(event, '$.*'), ['OBJECT', 'ARRAY']) OR amount IS NULL
            THEN 'bad_value'
        ELSE 'accepted' END AS verdict
    FROM (
        SELECT *, {_amount_sql("coalesce(event ->> '$.amount', '0')")} AS amount
        FROM (SELECT *, try_cast(event_value AS JSON) AS event FROM sales_log))
),
decoded AS (
    SELECT log_offset, appended_at, event_value, event ->> '$.saleId' AS sale_id,
        event ->> '$.city' AS city, event ->> '$.salesman' AS salesman, amount,
        {_timestamp_sql("event ->> '$.eventTime'")} AS event_time, event ->> '$.source' AS source
    FROM events WHERE verdict = 'accepted'
),
logged AS (
    SELECT * REPLACE (coalesce(city, 'null') AS city, coalesce(salesman, 'null') AS salesman,
        coalesce(source, 'null') AS source)
    FROM decoded
)"""


def with_leaderboards(sales: str) -> str:
    """Extend `WITH_SALES` with CTEs for the four result tables over the given relation."""
    return f"""{WITH_SALES},
by_city AS (
    SELECT city, salesman, source, round(sum(amount), 2)::DECIMAL(24,2) AS total_amount
    FROM {sales} GROUP BY ALL
),
by_pair AS (
    SELECT salesman, source, round(sum(amount), 2)::DECIMAL(24,2) AS total_amount
    FROM {sales} GROUP BY ALL
),
city_leaders AS (
    SELECT * FROM by_city QUALIFY row_number() OVER (PARTITION BY city ORDER BY {_RANKING_ORDER}) = 1
),
country_leader AS (SELECT * FROM by_pair ORDER BY {_RANKING_ORDER} LIMIT 1),
served_leader AS (
    SELECT * FROM country_leader
    UNION ALL SELECT '', '', 0 WHERE NOT EXISTS (SELECT * FROM country_leader)
)"""


TOP_SALES_PER_CITY = f"{with_leaderboards('table_sales')} SELECT * FROM city_leaders"

TOP_SALESMAN_COUNTRY = (
    f"{with_leaderboards('table_sales')} SELECT 1 AS id, * FROM country_leader"
)

CITY_SALES_TOTALS = f"{with_leaderboards('table_sales')} SELECT * FROM by_city"

SALESMAN_TOTALS = f"{with_leaderboards('table_sales')} SELECT * FROM by_pair"

SALESMAN_RANKING_ALL_SOURCES = f"""{with_leaderboards("table_sales")}
SELECT salesman, row_number() OVER (ORDER BY sum(total_amount) DESC, salesman) AS place,
    sum(total_amount)::DECIMAL(24,2) AS total_amount, count(*) AS sources,
    first(source ORDER BY by_pair.total_amount DESC, source) AS best_source,
    max(by_pair.total_amount) AS best_source_total
FROM by_pair GROUP BY salesman"""

CITY_SPELLING_VARIANTS = """
WITH spellings AS (
    SELECT city, count(*) AS sales, sum(amount)::DECIMAL(24,2) AS total_amount,
        trim(lower(strip_accents(city)), ' ') AS folded
    FROM sales_source GROUP BY city
)
SELECT city, first(city) OVER (PARTITION BY folded ORDER BY sales DESC, city) AS usual_city,
    sales, total_amount,
    (sum(total_amount) OVER (PARTITION BY folded))::DECIMAL(24,2) AS merged_total
FROM spellings QUALIFY count(*) OVER (PARTITION BY folded) > 1"""

_OLD_AND_NEW_TOTAL = """
    (sum(amount) FILTER (published))::DECIMAL(24,2) AS previous_total,
    sum(amount)::DECIMAL(24,2) AS total_amount"""

UPSERT_CITY_TOTALS = f"""{WITH_SALES}
SELECT city, salesman, source, {_OLD_AND_NEW_TOTAL},
    CASE WHEN bool_and(published) THEN 'kept' WHEN bool_or(published) THEN 'updated'
        ELSE 'inserted' END AS action
FROM table_sales GROUP BY ALL"""

UPSERT_SALESMAN_TOTALS = f"""{WITH_SALES}
SELECT *,
    previous_total IS NOT NULL AND row_number()
        OVER (ORDER BY previous_total DESC NULLS LAST, salesman, source) = 1 AS was_leader,
    row_number() OVER (ORDER BY {_RANKING_ORDER}) = 1 AS is_leader
FROM (SELECT salesman, source, {_OLD_AND_NEW_TOTAL} FROM table_sales GROUP BY ALL)"""

REFRESH_CITY_LEADERS = f"""{with_leaderboards("table_sales")},
previous AS (
    SELECT city, salesman AS previous_salesman, source AS previous_source
    FROM table_sales WHERE published GROUP BY city, salesman, source
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY sum(amount) DESC, salesman, source) = 1
)
SELECT city, city IN (SELECT city FROM table_sales WHERE NOT published) AS touched,
    salesman, source, total_amount, previous_salesman, previous_source
FROM city_leaders LEFT JOIN previous USING (city)"""

SERVE_CITY_LEADERS = f"""{with_leaderboards("logged")}
SELECT city, row_number() OVER (ORDER BY city) AS row_no, salesman, source,
    total_amount::DOUBLE AS total_amount,
    json_object('city', city, 'salesman', salesman, 'source', source,
        'totalAmount', total_amount::DOUBLE)::VARCHAR AS record_json
FROM city_leaders"""

SERVE_COUNTRY_LEADER = f"""{with_leaderboards("logged")}
SELECT salesman, source, total_amount::DOUBLE AS total_amount,
    json_object('salesman', salesman, 'source', source,
        'totalAmount', total_amount::DOUBLE)::VARCHAR AS record_json
FROM served_leader"""

INBOX_SCAN = """
SELECT file_id, file_name,
    CASE WHEN contains(file_name, '/') THEN 'nested'
        WHEN file_id > min(file_id) OVER (PARTITION BY file_name) THEN 'seen'
        WHEN ends_with(file_name, '.csv') THEN 'csv'
        WHEN ends_with(file_name, '.json') THEN 'json' ELSE 'ignored' END AS disposition,
    strlen(content) AS size_bytes
FROM inbox_files"""


def sale_id(origin: str, record_no: str) -> str:
    """Return SQL for `given_id`, falling back to an id hashed from `record_no` and `origin`."""
    return f"coalesce(given_id, 'gen-' || left(sha256({record_no} || ':' || {origin}), 32))"


CSV_SALES = f"""{WITH_SALES}
SELECT file_name, line_no, given_id, {sale_id("file_name", "line_no")} AS sale_id,
    city, salesman, amount, event_time, source
FROM csv_kept"""

JSON_SALES = f"""{WITH_SALES}
SELECT file_name, element_no, given_id, {sale_id("file_name", "element_no")} AS sale_id,
    city, salesman, amount, event_time, source
FROM json_kept"""

CSV_REJECTS = f"""{WITH_SALES}
SELECT file_name, line_no, reason, raw_line FROM csv_judged WHERE reason IS NOT NULL"""

CSV_SALVAGE = f"""{WITH_SALES}
SELECT file_name, line_no, given_id, city, salesman, amount, event_time, source
FROM csv_judged WHERE reason = 'abandoned' AND amount IS NOT NULL"""

HTTP_SALES = f"""{WITH_SALES}
SELECT sale_id, poll_id, element_no, city, salesman, amount, event_time, source FROM feed_kept"""

FEED_POLL_AUDIT = f"""{WITH_SALES}
SELECT poll_id,
    CASE WHEN status IS NULL THEN 'no_response'
        WHEN status NOT BETWEEN 200 AND 299 THEN 'bad_status'
        WHEN json_type(try_cast(body AS JSON)) IS DISTINCT FROM 'ARRAY' THEN 'not_array'
        ELSE 'read' END AS outcome,
    coalesce(elements, 0) AS elements, coalesce(unusable, 0) AS unusable,
    coalesce(fresh, 0) AS fresh, coalesce(repeated, 0) AS repeated
FROM feed_polls
LEFT JOIN (
    SELECT poll_id, count(*) AS elements, count(*) FILTER (NOT usable) AS unusable
    FROM feed_elements GROUP BY ALL) USING (poll_id)
LEFT JOIN (
    SELECT poll_id, count(*) FILTER (version = 1) AS fresh,
        count(*) FILTER (version > 1) AS repeated
    FROM feed_versions GROUP BY ALL) USING (poll_id)"""

FEED_IGNORED_CORRECTIONS = f"""{WITH_SALES}
SELECT sale_id, kept.versions, kept.poll_id AS kept_poll_id, kept.amount AS kept_amount,
    latest.poll_id AS latest_poll_id, latest.amount AS latest_amount,
    latest.city AS latest_city, latest.salesman AS latest_salesman
FROM feed_kept kept JOIN feed_versions latest USING (sale_id)
WHERE latest.version = latest.versions
    AND (kept.city, kept.salesman, kept.amount) <> (latest.city, latest.salesman, latest.amount)"""

NORMALIZE_SALES = f"""{WITH_SALES}
SELECT channel, origin, record_no, given_id, {sale_id("origin", "record_no")} AS sale_id,
    city, salesman, amount, event_time, source
FROM all_sales"""

CROSS_SOURCE_DUPLICATES = f"""{WITH_SALES}
SELECT given_id AS sale_id, count(*) FILTER (channel = 'db') AS db_records,
    count(*) FILTER (channel = 'file') AS file_records,
    count(*) FILTER (channel = 'http') AS http_records,
    sum(amount)::DECIMAL(28,6) AS total_amount,
    count(DISTINCT (city, salesman, amount)) > 1 AS conflicting
FROM all_sales WHERE given_id <> '' GROUP BY given_id HAVING count(*) > 1"""

_WITH_BACKLOG = f"""{WITH_SALES},
backlog AS (
    SELECT *, row_number() OVER (ORDER BY event_time, sale_id) AS send_no
    FROM table_sales WHERE NOT published
)"""

OUTBOX_PUBLISH_OLDEST = f"""{_WITH_BACKLOG}
SELECT sale_id, send_no::INT AS send_no, city, salesman, amount, event_time, source
FROM backlog WHERE send_no <= 500"""

OUTBOX_BATCHES = f"""{_WITH_BACKLOG}
SELECT (send_no + 499) // 500 AS batch_no, count(*)::INT AS sales,
    sum(amount)::DECIMAL(24,2) AS total_amount,
    arg_min(sale_id, send_no) AS first_sale_id, arg_max(sale_id, send_no) AS last_sale_id,
    min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM backlog GROUP BY ALL"""

EVENT_LOG_PUBLISH = f"""{WITH_SALES}
SELECT sale_id AS event_key,
    '{{"saleId":' || to_json(sale_id) || ',"city":' || to_json(city)
        || ',"salesman":' || to_json(salesman) || ',"amount":' || amount || ',"eventTime":"'
        || strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ')
        || '","source":' || to_json(source) || '}}' AS event_value,
    city, salesman, amount, event_time, source
FROM table_sales"""

_WITH_COLUMN_RULES = f"""{WITH_SALES},
judged AS (
    SELECT *, list_filter([
        if(sale_id IS NULL, 'null_id', NULL), if(city IS NULL, 'null_city', NULL),
        if(salesman IS NULL, 'null_salesman', NULL), if(event_time IS NULL, 'null_time', NULL),
        if(length(sale_id) > 64, 'long_id', NULL), if(length(city) > 120, 'long_city', NULL),
        if(length(salesman) > 120, 'long_salesman', NULL),
        if(length(source) > 32, 'long_source', NULL),
        if(abs(round(amount, 2)) >= 10000000000, 'amount_range', NULL)
    ], lambda rule: rule IS NOT NULL) AS rules
    FROM decoded
)"""

LOAD_SOURCE_TABLE = f"""{_WITH_COLUMN_RULES}
SELECT *, false AS inserted FROM sales_source
UNION ALL
SELECT sale_id, city, salesman, round(amount, 2)::DECIMAL(12,2), event_time,
    coalesce(source, 'DB'), false, true
FROM judged ANTI JOIN sales_source USING (sale_id) WHERE len(rules) = 0
QUALIFY log_offset = min(log_offset) OVER (PARTITION BY sale_id)"""

CHECK_CONSTRAINTS = f"""{_WITH_COLUMN_RULES}
SELECT log_offset, unnest(rules) AS rule, sale_id FROM judged
UNION ALL
SELECT log_offset, 'repeated_id', sale_id FROM judged WHERE sale_id IS NOT NULL
QUALIFY log_offset > min(log_offset) OVER (PARTITION BY sale_id)"""

DECODE_SALE_EVENTS = f"""{WITH_SALES}
SELECT log_offset, verdict, sale_id, city, salesman, logged.amount, event_time, source
FROM events LEFT JOIN logged USING (log_offset)"""

_WITH_RUNNING_TOTALS = f"""{WITH_SALES},
running AS (
    SELECT log_offset, city, salesman, source,
        round(sum(amount) OVER in_city, 2)::DECIMAL(24,2) AS city_total,
        round(sum(amount) OVER overall, 2)::DECIMAL(24,2) AS salesman_total,
        lead(log_offset) OVER in_city AS next_offset
    FROM logged
    WINDOW in_city AS (PARTITION BY city, salesman, source ORDER BY log_offset),
        overall AS (PARTITION BY salesman, source ORDER BY log_offset)
)"""

RUNNING_TOTALS_CHANGELOG = (
    f"{_WITH_RUNNING_TOTALS} SELECT * EXCLUDE (next_offset) FROM running"
)

CITY_LEADER_HISTORY = f"""{_WITH_RUNNING_TOTALS},
leaders AS (
    SELECT sale.log_offset, sale.city, min(struct_pack(
        behind := -pair.city_total, salesman := pair.salesman, source := pair.source)) AS best
    FROM running sale JOIN running pair
        ON pair.city = sale.city AND pair.log_offset <= sale.log_offset
        AND (pair.next_offset IS NULL OR pair.next_offset > sale.log_offset)
    GROUP BY ALL
)
SELECT log_offset, city, best.salesman AS salesman, best.source AS source,
    -best.behind AS total_amount
FROM leaders
QUALIFY [best.salesman, best.source] IS DISTINCT FROM
    lag([best.salesman, best.source]) OVER (PARTITION BY city ORDER BY log_offset)"""

RECONCILE_OUTBOX_LOG = f"""{WITH_SALES},
sent AS (
    SELECT *, count(*) OVER (PARTITION BY sale_id) AS events FROM logged WHERE sale_id IS NOT NULL
    QUALIFY log_offset = min(log_offset) OVER (PARTITION BY sale_id)
)
SELECT sale_id,
    CASE WHEN events IS NULL THEN 'lost' WHEN published IS NULL THEN 'log_only'
        WHEN NOT published THEN 'unflagged'
        WHEN sent.city <> stored.city OR sent.salesman <> stored.salesman
            OR sent.amount <> stored.amount THEN 'different'
        ELSE 'equal' END AS status,
    coalesce(events, 0) AS events, stored.amount AS table_amount, sent.amount AS log_amount
FROM sales_source stored FULL JOIN sent USING (sale_id)
WHERE published OR events IS NOT NULL"""

RECONCILE_CITY_TOTALS = f"""{with_leaderboards("logged")}
SELECT city, salesman, source, table_total, total_amount AS log_total,
    CASE WHEN total_amount IS NULL THEN 'old_only' WHEN table_total IS NULL THEN 'new_only'
        WHEN table_total = total_amount THEN 'equal' ELSE 'different' END AS status
FROM by_city FULL JOIN (
    SELECT city, salesman, source, sum(amount)::DECIMAL(24,2) AS table_total
    FROM table_sales WHERE published GROUP BY ALL
) USING (city, salesman, source)"""

REDELIVERY_OVERCOUNT = f"""{WITH_SALES}
SELECT salesman, source, count(*) AS events, count(*) FILTER (copy_no > 1) AS repeats,
    round(sum(amount), 2)::DECIMAL(24,2) AS total_amount,
    round(sum(amount) FILTER (copy_no = 1), 2)::DECIMAL(24,2) AS total_once
FROM (SELECT *, row_number() OVER (PARTITION BY event_value) AS copy_no FROM logged)
GROUP BY ALL"""

SALES_ARRIVAL_LAG = f"""{WITH_SALES},
days AS (
    SELECT source, log_day, count(*) AS events, count(lag) AS timed,
        list(lag ORDER BY lag) FILTER (lag IS NOT NULL) AS lags
    FROM (
        SELECT source, (appended_at AT TIME ZONE 'UTC')::DATE AS log_day,
            floor((epoch_us(appended_at) - epoch_us(event_time)) / 1e6)::BIGINT AS lag
        FROM logged)
    GROUP BY ALL
)
SELECT source, log_day, events, events - timed AS untimed, lags[(timed + 1) // 2] AS median_lag_s,
    lags[(19 * timed + 19) // 20] AS p95_lag_s, lags[timed] AS max_lag_s
FROM days"""
