"""DuckDB reference SQL for testing the workflow queries."""

_ATTEMPTS = """(
    SELECT *, try_number = max(try_number) OVER (PARTITION BY dag_id, run_id, task_id) AS is_last
    FROM task_runs)"""

RUN_SLO_REPORT = f"""
WITH runs AS (
    SELECT dag_id, run_id,
           CASE WHEN count(*) FILTER (is_last AND task_state IN ('failed', 'upstream_failed')) > 0
                    THEN 'failed'
                WHEN count(*) FILTER (is_last AND task_state IS DISTINCT FROM 'success') = 0
                    THEN 'success'
                ELSE 'running' END AS run_state,
           min(started_at) AS started_at, max(ended_at) AS last_end,
           timezone('UTC', min(scheduled_at)) AS scheduled
    FROM {_ATTEMPTS} GROUP BY ALL)
SELECT dag_id, run_id, run_state, started_at, if(run_state = 'running', NULL, last_end) AS ended_at,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds,
       coalesce(duration_seconds > 300, false) AS over_limit,
       timezone('UTC', scheduled::date + if(hour(scheduled) < 6, 0, 1) + TIME '06:00') AS deadline,
       coalesce(run_state = 'success' AND ended_at < deadline, false) AS met_deadline
FROM runs"""

RETRY_REPORT = f"""
SELECT dag_id, task_id, count(DISTINCT run_id) AS runs, count(*) AS attempts,
       count(*) FILTER (task_state = 'failed') AS failed_attempts,
       count(*) FILTER (is_last AND task_state = 'success' AND ever_failed) AS recovered_runs,
       count(*) FILTER (is_last AND task_state = 'failed' AND try_number >= 3) AS exhausted_runs,
       coalesce(sum(epoch_us(ended_at) - epoch_us(started_at))
                    FILTER (task_state = 'failed' AND ended_at >= started_at), 0) / 1e6
           AS lost_seconds
FROM (SELECT *, bool_or(task_state = 'failed') OVER (PARTITION BY dag_id, run_id, task_id)
                    AS ever_failed
      FROM {_ATTEMPTS} WHERE try_number >= 1)
GROUP BY ALL"""

ALERT_LATENCY = f"""
WITH failures AS (
    SELECT dag_id, run_id, min(ended_at) AS failed_at FROM {_ATTEMPTS}
    WHERE is_last AND task_state = 'failed' AND ended_at IS NOT NULL GROUP BY ALL)
SELECT *, (epoch_us(alerted_at) - epoch_us(failed_at)) / 1e6 AS latency_seconds,
       CASE WHEN latency_seconds <= 30 THEN 'on_time' WHEN latency_seconds > 30 THEN 'late'
            ELSE 'missed' END AS verdict
FROM (
    SELECT dag_id, run_id, failed_at, min(received_at) AS alerted_at
    FROM failures LEFT JOIN alert_posts
      ON subject = dag_id AND alertname = 'AirflowDagFailed' AND post_status = 'firing'
     AND received_at BETWEEN failed_at AND failed_at + INTERVAL 5 MINUTE
    GROUP BY ALL)"""

SLO_ATTAINMENT = f"""
WITH finished AS (
    SELECT *, timezone('UTC', deadline)::date AS due_date, met_deadline AND NOT over_limit AS good
    FROM ({RUN_SLO_REPORT}) WHERE run_state != 'running'),
days AS (
    SELECT dag_id, due_date, count(*) AS runs,
           count(*) FILTER (run_state = 'failed') AS failed_runs,
           count(*) FILTER (over_limit) AS slow_runs, count(*) FILTER (good) AS good_runs
    FROM finished GROUP BY ALL)
SELECT *, (SELECT avg(good::int) FROM finished
           WHERE dag_id = days.dag_id AND days.due_date - due_date BETWEEN 0 AND 6) AS attainment
FROM days"""
