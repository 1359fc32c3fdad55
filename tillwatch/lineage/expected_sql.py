"""Reference DuckDB SQL that defines the expected results for the lineage query tests."""

from tillwatch.catalog.expected_sql import SCHEMA_CHANGES
from tillwatch.logs.expected_sql import json_text, json_time


def _datasets_subquery(field: str) -> str:
    return f"""(
    SELECT DISTINCT event_id,
           {json_text("entry", "$.namespace")} || '.' || {json_text("entry", "$.name")} AS dataset
    FROM (SELECT event_id, unnest(json_extract(body, '$.{field}[*]')) AS entry FROM run_events)
    WHERE dataset IS NOT NULL)"""


_GRAPH_CTE = f"""
WITH RECURSIVE run_events AS (
    SELECT *, {json_text("body", "$.eventType")} AS event_type,
           {json_time("body", "$.eventTime")} AS event_time,
           {json_text("body", "$.run.runId")} AS run_id,
           {json_text("body", "$.job.name")} AS job_name
    FROM (SELECT event_id, if(json_valid(payload), payload, NULL) AS body FROM lineage_events)
    WHERE event_type || run_id || job_name IS NOT NULL AND event_time IS NOT NULL),
inputs AS {_datasets_subquery("inputs")},
outputs AS {_datasets_subquery("outputs")},
sightings AS (
    SELECT run_events.*, inputs.dataset AS upstream, outputs.dataset AS downstream
    FROM run_events JOIN inputs USING (event_id) JOIN outputs USING (event_id)
    WHERE event_type = 'COMPLETE' AND upstream != downstream),
edges AS (SELECT DISTINCT upstream, downstream FROM sightings),
paths (upstream, downstream, depth) USING KEY (upstream, downstream) AS (
    SELECT *, 1 FROM edges
    UNION ALL
    SELECT DISTINCT p.upstream, e.downstream, p.depth + 1
    FROM paths p JOIN edges e ON e.upstream = p.downstream AND e.downstream != p.upstream
    ANTI JOIN recurring.paths known
           ON known.upstream = p.upstream AND known.downstream = e.downstream)"""

EDGE_HISTORY = f"""{_GRAPH_CTE}
SELECT upstream, downstream, count(DISTINCT run_id) AS runs, min(event_time) AS first_seen,
       max(event_time) AS last_seen, last(job_name ORDER BY event_time, event_id) AS last_job
FROM sightings GROUP BY ALL"""

CURRENT_EDGES = f"""{_GRAPH_CTE}
SELECT job_name, upstream, downstream, event_time AS as_of FROM sightings
WHERE event_id IN (SELECT last(event_id ORDER BY event_time, event_id) FROM run_events
                   WHERE event_type = 'COMPLETE' GROUP BY job_name)"""

RUN_STATES = f"""{_GRAPH_CTE}
SELECT run_id, last(job_name ORDER BY event_time, event_id) AS job_name,
       min(event_time) FILTER (event_type = 'START') AS started_at,
       max(event_time) FILTER (is_end) AS ended_at,
       coalesce(last(event_type ORDER BY event_time, event_id) FILTER (is_end), 'OPEN')
           AS run_state,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds,
       count(DISTINCT (event_type, event_time))::int AS events
FROM (SELECT *, event_type IN ('COMPLETE', 'FAIL', 'ABORT') AS is_end FROM run_events)
GROUP BY run_id"""

CLOSURE = f"""{_GRAPH_CTE}
SELECT *, upstream NOT IN (SELECT downstream FROM edges) AS from_root FROM paths"""

COMPONENTS = f"""{_GRAPH_CTE},
links (here, there) AS (FROM edges UNION SELECT downstream, upstream FROM edges),
least_known (dataset, component) USING KEY (dataset) AS (
    SELECT DISTINCT here, here FROM links
    UNION ALL
    SELECT there, min(news.component)
    FROM least_known news JOIN links ON here = news.dataset
    JOIN recurring.least_known known ON known.dataset = there AND news.component < known.component
    GROUP BY there)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM least_known"""

CYCLES = f"""{_GRAPH_CTE}
SELECT upstream AS dataset, least(upstream, min(downstream)) AS cycle_id, count(*) + 1 AS cycle_size
FROM (SELECT upstream, downstream FROM paths INTERSECT SELECT downstream, upstream FROM paths)
GROUP BY upstream"""

FAILURE_IMPACT = f"""{_GRAPH_CTE},
broken AS (
    SELECT dataset FROM run_events JOIN outputs USING (event_id)
    WHERE event_type IN ('COMPLETE', 'FAIL', 'ABORT')
    GROUP BY dataset HAVING last(event_type ORDER BY event_time, event_id) != 'COMPLETE')
SELECT downstream AS dataset, min(depth) AS distance,
       first(upstream ORDER BY depth, upstream) AS nearest_broken,
       count(*) FILTER (upstream != downstream) AS broken_upstream
FROM (FROM paths WHERE upstream IN (FROM broken) UNION ALL SELECT dataset, dataset, 0 FROM broken)
GROUP BY downstream"""

DECLARED_VS_OBSERVED = f"""{_GRAPH_CTE},
observed AS (SELECT upstream, downstream, count(DISTINCT run_id) AS n FROM sightings GROUP BY ALL),
declared AS (
    SELECT DISTINCT unnest(depends_on) AS upstream, table_fqn AS downstream, true AS is_declared
    FROM model_nodes)
SELECT upstream, downstream,
       CASE WHEN n IS NULL THEN 'declared_only' WHEN is_declared THEN 'confirmed'
            ELSE 'observed_only' END AS status, coalesce(n, 0) AS runs
FROM observed FULL JOIN declared USING (upstream, downstream) WHERE upstream != downstream"""

FRESHNESS = f"""{_GRAPH_CTE},
built AS (
    SELECT dataset, max(event_time) AS last_built FROM run_events JOIN outputs USING (event_id)
    WHERE event_type = 'COMPLETE' GROUP BY ALL),
aged AS (
    SELECT *, (epoch_us((SELECT max(received_at) FROM lineage_events)) - epoch_us(last_built))
              / 3.6e9 AS age_hours
    FROM built)
SELECT *, age_hours > 24 AS overdue,
       (SELECT count(*) FROM edges JOIN built ON built.dataset = upstream
        WHERE downstream = aged.dataset AND built.last_built > aged.last_built)::int AS newer_inputs
FROM aged"""

CHANGE_IMPACT = f"""{_GRAPH_CTE},
changed AS (
    SELECT table_fqn, max(scanned_at) AS changed_at
    FROM ({SCHEMA_CHANGES}) WHERE change_kind IN ('dropped', 'retyped') GROUP BY ALL),
affected AS (
    SELECT downstream, min(depth) AS distance,
           first(upstream ORDER BY depth, upstream) AS table_fqn,
           count(*) FILTER (upstream != downstream) AS changed_upstream
    FROM (FROM paths WHERE upstream IN (SELECT table_fqn FROM changed)
          UNION ALL SELECT table_fqn, table_fqn, 0 FROM changed)
    GROUP BY downstream)
SELECT downstream AS dataset, distance, table_fqn AS nearest_changed, changed_upstream, changed_at,
       EXISTS (FROM run_events JOIN outputs USING (event_id)
               WHERE event_type = 'COMPLETE' AND outputs.dataset = downstream
                 AND event_time > changed_at) AS rebuilt_since
FROM affected JOIN changed USING (table_fqn)"""
