"""DuckDB SQL equivalents of the monitoring reports, each named after its function in `queries`."""

_WITH_PANELS = r"""
WITH samples AS (
    SELECT metric, list_sort(map_entries(series_labels)) AS labels,
        coalesce(series_labels['job'], '') AS job, sampled_at, max(sample_value) AS value
    FROM metric_samples WHERE isfinite(sample_value) GROUP BY ALL
),
services AS (SELECT unnest(['ingestion-service', 'processing-service', 'api-service']) AS job),
visible AS (
    SELECT *, epoch(step_at - sampled_at) AS age FROM (
        SELECT *, date_trunc('minute', sampled_at) + to_minutes(unnest(range(6))) AS step_at
        FROM samples)
    WHERE step_at BETWEEN sampled_at AND (SELECT max(sampled_at) FROM metric_samples)
),
gauges AS (
    SELECT metric, labels, job, step_at, arg_max(value, sampled_at) AS value
    FROM visible WHERE age < 300 GROUP BY ALL
),
increases AS (
    SELECT *, if(value < lag(value) OVER earlier, value, value - lag(value) OVER earlier) AS rise
    FROM (SELECT *, unnest([60, 120]) AS span FROM visible)
    WHERE metric = 'http_server_requests_seconds_count' AND age < span
    WINDOW earlier AS (PARTITION BY labels, step_at, span ORDER BY sampled_at)
),
rates AS (
    SELECT map_from_entries(labels) AS label, job, step_at, span,
        sum(rise) / epoch(max(sampled_at) - min(sampled_at)) AS rate
    FROM increases GROUP BY labels, job, step_at, span HAVING count(*) > 1
),
up_panel AS (
    SELECT job, step_at, max(value) AS up_value,
        CASE max(value) WHEN 1 THEN 'UP' WHEN 0 THEN 'DOWN' END AS state
    FROM gauges SEMI JOIN services USING (job) WHERE metric = 'up' GROUP BY ALL
),
api_panel AS (
    SELECT step_at, 60 * sum(rate) AS requests_per_min, count(*) AS series FROM rates
    WHERE span = 60 AND job = 'api-service' AND starts_with(label['uri'], '/api/') GROUP BY ALL
),
heap_panel AS (
    SELECT job, step_at, sum(value) / 1048576 AS heap_mb FROM gauges
    WHERE metric = 'jvm_memory_used_bytes' AND map_from_entries(labels)['area'] = 'heap'
    GROUP BY ALL
),
cpu_panel AS (
    SELECT array_to_string([
            concat_ws('=', regexp_replace(pair.key, '[\\,=]', '\\\0', 'g'),
                regexp_replace(pair.value, '[\\,=]', '\\\0', 'g'))
            FOR pair IN labels], ',')
        AS series, step_at, job, value AS cpu
    FROM gauges SEMI JOIN services USING (job) WHERE metric = 'process_cpu_usage'
),
rate_panel AS (
    SELECT job, coalesce(label['method'], '') AS method, coalesce(label['status'], '') AS status,
        step_at, sum(rate) AS requests_per_s
    FROM rates SEMI JOIN services USING (job) WHERE span = 120 GROUP BY ALL
)"""

SERVICE_UP = f"{_WITH_PANELS} SELECT * FROM up_panel"

API_REQUESTS_PER_MIN = f"{_WITH_PANELS} SELECT * FROM api_panel"

HEAP_MB = f"{_WITH_PANELS} SELECT * FROM heap_panel"

CPU_USAGE = f"{_WITH_PANELS} SELECT * FROM cpu_panel"

HTTP_REQUEST_RATE = f"{_WITH_PANELS} SELECT * FROM rate_panel"

DASHBOARD_REFRESH = f"""{_WITH_PANELS}
SELECT * FROM (
    SELECT 'service_up' AS panel, job AS legend, step_at, up_value AS panel_value FROM up_panel
    UNION ALL SELECT 'api_requests_per_min', '', step_at, requests_per_min FROM api_panel
    UNION ALL SELECT 'heap_mb', job, step_at, heap_mb FROM heap_panel
    UNION ALL SELECT 'cpu_usage', series, step_at, cpu FROM cpu_panel
    UNION ALL
    SELECT 'http_request_rate', concat_ws(' ', job, method, status), step_at, requests_per_s
    FROM rate_panel)
WHERE step_at + INTERVAL 29 MINUTES
    >= (SELECT date_trunc('minute', max(sampled_at)) FROM metric_samples)"""

SERVICE_OUTAGES = """
WITH states AS (
    SELECT coalesce(series_labels['job'], '') AS job,
        coalesce(series_labels['instance'], '') AS instance, sampled_at,
        max(sample_value) = 0 AS down
    FROM metric_samples WHERE metric = 'up' AND isfinite(sample_value) GROUP BY ALL
),
spells AS (
    SELECT *, count(*) FILTER (NOT down) OVER timeline AS spell,
        lead(sampled_at) OVER timeline AS next_at
    FROM states WINDOW timeline AS (PARTITION BY job, instance ORDER BY sampled_at)
)
SELECT job, instance, min(sampled_at) AS down_at,
    last(next_at ORDER BY sampled_at) AS recovered_at, count(*) AS samples,
    (epoch_us(recovered_at) - epoch_us(down_at)) // 1000000 AS down_seconds
FROM spells WHERE down GROUP BY job, instance, spell"""

STREAM_CPU_ALERTS = f"""{_WITH_PANELS}
SELECT job, date_trunc('minute', sampled_at) AS minute_at, count(*) AS samples,
    avg(value) AS mean_cpu, round(avg(value), 9) > 0.7 AS scale_up
FROM samples WHERE metric = 'process_cpu_usage' GROUP BY ALL"""
