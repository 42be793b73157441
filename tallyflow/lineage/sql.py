"""DuckDB SQL equivalents of the lineage reports, each named after its function in `queries`."""

_WITH_LINEAGE = """
WITH RECURSIVE runs AS (
    SELECT job_namespace, job_name, run_id, min(event_time) AS first_event_at,
        min(event_time) FILTER (event_type = 'START') AS started_at,
        max(event_time) FILTER (event_type IN ('COMPLETE', 'FAIL')) AS ended_at,
        coalesce(last(event_type ORDER BY event_time, event_type)
            FILTER (event_type IN ('COMPLETE', 'FAIL')), 'RUNNING') AS state
    FROM lineage_events GROUP BY ALL
),
mentions AS (
    SELECT * FROM (
        SELECT *, 'input' AS direction, unnest(inputs) AS dataset FROM lineage_events
        UNION ALL SELECT *, 'output', unnest(outputs) FROM lineage_events)
    WHERE dataset.namespace IS NOT NULL AND dataset.name IS NOT NULL
),
links AS (SELECT DISTINCT job_namespace, job_name, direction, dataset FROM mentions),
steps AS (
    SELECT DISTINCT input.dataset AS upstream, output.dataset AS downstream
    FROM links input JOIN links output USING (job_namespace, job_name)
    WHERE input.direction = 'input' AND output.direction = 'output'
),
reach(origin, dataset, hops) USING KEY (origin, dataset) AS (
    SELECT DISTINCT dataset, dataset, 0 FROM links
    UNION ALL
    SELECT DISTINCT reach.origin, steps.downstream, reach.hops + 1
    FROM reach JOIN steps ON steps.upstream = reach.dataset
    ANTI JOIN recurring.reach known
        ON known.origin = reach.origin AND known.dataset = steps.downstream
)"""

LINEAGE_RUNS = f"""{_WITH_LINEAGE}
SELECT * EXCLUDE (first_event_at),
    floor((epoch_us(ended_at) - epoch_us(started_at)) / 1e3)::BIGINT AS duration_ms
FROM runs"""

LINEAGE_JOBS = f"""{_WITH_LINEAGE}
SELECT job_namespace, job_name, count(*) AS runs,
    count(*) FILTER (state = 'COMPLETE') AS completed, count(*) FILTER (state = 'FAIL') AS failed,
    count(*) FILTER (state = 'RUNNING') AS running,
    last(run_id ORDER BY first_event_at, run_id) AS latest_run_id,
    last(state ORDER BY first_event_at, run_id) AS latest_state,
    max(ended_at) FILTER (state = 'COMPLETE') AS last_success_at
FROM runs GROUP BY ALL"""

LINEAGE_EDGES = f"""{_WITH_LINEAGE}
SELECT job_namespace, job_name, direction, dataset.namespace AS dataset_namespace,
    dataset.name AS dataset_name, count(DISTINCT run_id) AS runs, max(event_time) AS last_seen_at
FROM mentions GROUP BY ALL"""

LINEAGE_REACH = f"""{_WITH_LINEAGE}
SELECT origin.namespace AS from_namespace, origin.name AS from_name,
    dataset.namespace AS to_namespace, dataset.name AS to_name, hops
FROM reach WHERE hops > 0"""

LINEAGE_FAILURE_IMPACT = f"""{_WITH_LINEAGE},
failing AS (
    SELECT job_namespace, job_name FROM lineage_events WHERE event_type IN ('COMPLETE', 'FAIL')
    GROUP BY ALL HAVING last(event_type ORDER BY event_time, event_type) = 'FAIL'
)
SELECT reach.dataset.namespace AS dataset_namespace, reach.dataset.name AS dataset_name,
    min(hops) AS hops, count(DISTINCT (job_namespace, job_name)) AS failing_jobs
FROM failing JOIN links USING (job_namespace, job_name) JOIN reach ON origin = links.dataset
WHERE direction = 'output' GROUP BY ALL"""

LINEAGE_EXPORT = """
SELECT run_id, event_type, event_time, job_namespace, job_name,
    len(inputs)::INT AS input_count, len(outputs)::INT AS output_count,
    to_json({
        eventType: event_type,
        eventTime: strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ'),
        run: {runId: run_id}, job: {namespace: job_namespace, name: job_name},
        producer: producer, inputs: inputs, outputs: outputs})::VARCHAR AS payload
FROM (SELECT DISTINCT * FROM lineage_events)"""

STREAM_OPEN_RUNS = f"""{_WITH_LINEAGE}
SELECT job_namespace, job_name, run_id, started_at,
    ((SELECT epoch_us(max(event_time)) FROM lineage_events) - epoch_us(started_at)) // 1000000
        AS open_seconds
FROM runs WHERE started_at IS NOT NULL AND ended_at IS NULL"""
