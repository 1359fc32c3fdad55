"""Reference DuckDB SQL that defines the expected results of the log queries in tests."""

from tillwatch.alerts.expected_sql import EPISODES
from tillwatch.logs.collecting import CONTAINER_ALLOWLIST


def json_text(document: str, path: str) -> str:
    """Return SQL that extracts a JSON string field, or NULL for any other type."""
    return f"if(json_type({document}, '{path}') = 'VARCHAR', {document} ->> '{path}', NULL)"


def json_time(document: str, path: str) -> str:
    """Return SQL that parses a JSON field as an RFC 3339 timestamp, or NULL if invalid."""
    pattern = r"^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(?:(\.\d{1,6})\d*)?(Z|[+-]\d\d:\d\d)$"
    matched = f"regexp_extract(upper({document} ->> '{path}'), '{pattern}')"
    return rf"try_cast(regexp_replace({matched}, '{pattern}', '\1\2\3') AS timestamptz)"


_LINES = f"""
WITH parsed AS (
    SELECT *, regexp_matches(container_name, '{"|".join(CONTAINER_ALLOWLIST)}') AS listed,
           {json_text("body", "$.log")} AS line, {json_time("body", "$.time")} AS log_time,
           nullif(regexp_extract(line, '(?i)ERROR|WARN|INFO|DEBUG|FATAL|CRITICAL'), '') AS level
    FROM (SELECT *, if(json_valid(envelope), envelope, NULL) AS body, count(*) AS copies
          FROM container_logs GROUP BY ALL)),
judged AS (
    SELECT *, CASE WHEN NOT listed THEN 'not_listed'
                   WHEN line IS NULL OR log_time IS NULL THEN 'unreadable'
                   WHEN level = 'DEBUG' THEN 'debug_log_filtered'
                   WHEN log_time < received_at - INTERVAL 168 HOUR THEN 'too_old'
                   ELSE 'stored' END AS outcome
    FROM parsed),
stored AS (
    SELECT *, timezone('UTC', log_time)::date AS log_date,
           regexp_replace(container_name, '^/', '') AS container,
           CASE WHEN container_name LIKE '/fmcg-%' THEN 'project-a'
                WHEN container_name LIKE '/gov-%' THEN 'project-b' END AS project,
           if(project IS NULL, NULL, regexp_replace(container_name, '^/[a-z]+-', '')) AS service,
           body ->> '$.stream' AS stream, (SELECT max(received_at) FROM container_logs) AS now
    FROM judged WHERE outcome = 'stored')"""

_WATCHED = "('fmcg-clickhouse', 'fmcg-kafka', 'gov-airflow-scheduler', 'gov-openmetadata-server')"
_ALARMING = "level IN ('ERROR', 'WARN', 'CRITICAL', 'FATAL')"


def _at_eval_times(seconds: int, step: int) -> str:
    first_eval = f"(epoch_us(log_time) + {step * 10**6 - 1}) // {step * 10**6} * {step}"
    eval_times = f"unnest(range({first_eval}, {first_eval} + {seconds}, {step}))"
    return f"(SELECT *, to_timestamp({eval_times}) AS eval_time FROM stored)"


STORED_LINES = f"""{_LINES}
SELECT log_id, log_time, log_date, container, project, service, compose_project, compose_service,
       stream, level, line
FROM stored"""

DROP_COUNTS = f"""{_LINES}
SELECT container_name, outcome, count(*) AS lines, sum(copies - 1)::bigint AS extra_copies,
       coalesce(sum(strlen(envelope)), 0)::bigint AS envelope_bytes
FROM judged GROUP BY ALL"""

VOLUME_BY_PROJECT = f"""{_LINES}
SELECT eval_time, project, count(*) AS lines, count(*) / 300 AS lines_per_second
FROM {_at_eval_times(300, 60)} WHERE project IS NOT NULL GROUP BY ALL"""

LINES_AND_ERRORS_BY_PROJECT = f"""{_LINES}
SELECT eval_time, project, count(*) AS lines, count(*) FILTER (level = 'ERROR') AS errors
FROM {_at_eval_times(300, 60)} WHERE project IS NOT NULL GROUP BY ALL"""

ERROR_RATE_BY_SERVICE = f"""{_LINES}
SELECT eval_time, coalesce(service, '') AS service, count(*) AS errors,
       count(*) / 300 AS errors_per_second
FROM {_at_eval_times(300, 60)} WHERE level = 'ERROR' GROUP BY 1, 2"""

LEVEL_DISTRIBUTION = f"""{_LINES}
SELECT eval_time, coalesce(level, '') AS level, count(*) AS lines,
       count(*) / sum(count(*)) OVER (PARTITION BY eval_time) AS share
FROM {_at_eval_times(3600, 300)} WHERE project IS NOT NULL GROUP BY 1, 2"""

TOP_CONTAINERS = f"""{_LINES}
SELECT eval_time,
       rank() OVER (PARTITION BY eval_time ORDER BY count(*) DESC, container)::int AS position,
       container, count(*) AS lines
FROM {_at_eval_times(3600, 300)} WHERE project IS NOT NULL GROUP BY eval_time, container
QUALIFY position <= 10"""

ERROR_STREAM = f"""{_LINES}
SELECT rank() OVER (ORDER BY log_time DESC, log_id DESC)::int AS position, log_id, log_time, level,
       '[' || container || '] ' || line AS formatted
FROM stored WHERE {_ALARMING} QUALIFY position <= 1000"""

CONTAINER_TAILS = f"""{_LINES}
SELECT container,
       rank() OVER (PARTITION BY container ORDER BY log_time DESC, log_id DESC)::int AS position,
       log_id, log_time, level, line
FROM stored WHERE container IN {_WATCHED} QUALIFY position <= 1000"""

LABEL_VALUES = f"""{_LINES}
SELECT label, within_project, label_value, count(*) AS lines
FROM (SELECT unnest(['project', 'service', 'level']) AS label,
             unnest(['', project, '']) AS within_project,
             unnest([project, service, level]) AS label_value FROM stored)
WHERE label_value != '' GROUP BY ALL"""

DASHBOARD_FIGURES = f"""{_LINES},
of_hour AS (FROM stored WHERE log_time > now - INTERVAL 1 HOUR AND log_time <= now),
recent AS (FROM of_hour WHERE log_time > now - INTERVAL 5 MINUTE)
SELECT 'volume_by_project' AS panel, project AS label, count(*) / 300 AS amount
FROM recent WHERE project IS NOT NULL GROUP BY 2
UNION ALL SELECT 'error_rate_by_service', coalesce(service, ''), count(*) / 300
FROM recent WHERE level = 'ERROR' GROUP BY 2
UNION ALL SELECT 'level_distribution', coalesce(level, ''), count(*)
FROM of_hour WHERE project IS NOT NULL GROUP BY 2
UNION ALL (SELECT 'top_containers', container, count(*)
           FROM of_hour WHERE project IS NOT NULL GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 10)
UNION ALL SELECT 'error_stream', '', least(count(*), 1000)
FROM of_hour WHERE {_ALARMING} HAVING count(*) > 0
UNION ALL SELECT 'container_tail', container, least(count(*), 1000)
FROM of_hour WHERE container IN {_WATCHED} GROUP BY 2"""

TIMEOUTS_AND_REFUSALS = f"""{_LINES}
SELECT log_id, log_time, service, level, line FROM stored
WHERE project = 'project-a' AND regexp_full_match(service, 'kafka.*|clickhouse')
  AND regexp_matches(line, 'timeout|refused')
  AND log_time > now - INTERVAL 721 HOUR AND log_time <= now"""

RETENTION_BY_DAY = f"""{_LINES}
SELECT log_date, count(*) AS lines_before, count(*) FILTER (expired) AS lines_deleted,
       count(*) FILTER (NOT expired) AS lines_kept,
       min(log_time) FILTER (NOT expired) AS oldest_kept
FROM (SELECT *, log_time < now - INTERVAL 336 HOUR AS expired FROM stored) GROUP BY ALL"""

LEVEL_AUDIT = rf"""{_LINES}
SELECT coalesce(level, '') AS level,
       replace(upper(regexp_extract(line,
                                    '(?i)\b(ERROR|WARN|WARNING|INFO|DEBUG|FATAL|CRITICAL)\b')),
               'ING', '') AS word_level,
       count(*) AS lines, count(DISTINCT container_name) AS containers, min(log_id) AS first_log_id
FROM judged WHERE outcome NOT IN ('not_listed', 'unreadable') GROUP BY 1, 2"""

ERRORS_BEFORE_ALERTS = f"""{_LINES}
SELECT alertname, subject, starts_at, sum(n)::bigint AS error_lines,
       first(container_name ORDER BY n DESC, container_name) AS top_container
FROM (
    SELECT alertname, subject, starts_at, container_name, count(log_id) AS n
    FROM (FROM ({EPISODES}) WHERE severity = 'critical')
    LEFT JOIN (FROM stored WHERE level = 'ERROR')
      ON log_time > starts_at - INTERVAL 5 MINUTE AND log_time <= starts_at
    GROUP BY ALL)
GROUP BY ALL"""

FAILED_ATTEMPT_EVIDENCE = rf"""{_LINES}
SELECT attempt_id, dag_id, task_id, count(log_id) AS lines,
       count(*) FILTER (level = 'ERROR') AS error_lines,
       first(log_id ORDER BY log_time, log_id) FILTER (level = 'ERROR') AS first_error_log_id
FROM task_runs LEFT JOIN stored
  ON regexp_extract(line, 'dag_id=(\w*)', 1) = dag_id AND contains(line, 'dag_id=')
 AND log_time BETWEEN started_at AND ended_at + INTERVAL 60 SECOND
WHERE task_state = 'failed' GROUP BY ALL"""

RATE_SERIES = f"""{_LINES},
labelled AS (
    SELECT 'volume_by_project' AS panel, project AS label, log_time, now
    FROM stored WHERE project IS NOT NULL
    UNION ALL SELECT 'error_rate_by_service', coalesce(service, ''), log_time, now
    FROM stored WHERE level = 'ERROR'),
points AS (
    SELECT *, to_timestamp(unnest(range(epoch_us(log_time) // 1000000 // step * step,
                                        epoch_us(log_time) // 1000000 + 301, step))) AS eval_time
    FROM labelled, (VALUES (1, 15), (721, 1200)) AS requests(range_hours, step))
SELECT range_hours, panel, label, eval_time, count(*) / 300 AS lines_per_second
FROM points
WHERE log_time <= eval_time AND log_time > eval_time - INTERVAL 5 MINUTE
  AND eval_time <= now AND eval_time > now - to_hours(range_hours)
GROUP BY ALL"""
