"""Reference DuckDB SQL that computes the expected results of the alert queries for tests."""

from tillwatch.metrics.expected_sql import WELL_FORMED_LINES, samples_in_range

_RULES_CTE = """
rules (alertname, severity, hold) AS (
    VALUES ('AirflowDagFailed', 'critical', 0), ('PipelineSLOViolated', 'warning', 60),
           ('AirflowSchedulerDown', 'critical', 120), ('HighDagTaskFailureRate', 'warning', 300))"""

_SAMPLE_BREACHES_CTE = f"""
WITH {_RULES_CTE},
short AS (
    SELECT target_name, scrape_job, dag_id, t,
           sum(step) FILTER (metric = 'airflow_dagrun_duration_failed_count') AS failed_runs,
           arg_max(sample_value, us) FILTER (metric = 'airflow_dagrun_duration_success_sum')
           / nullif(arg_max(sample_value, us)
                        FILTER (metric = 'airflow_dagrun_duration_success_count'), 0) AS mean,
           arg_max(sample_value, us) FILTER (metric = 'up' AND scrape_job = 'airflow-statsd') AS up
    FROM ({samples_in_range("true", 300)}) GROUP BY ALL),
long AS (
    SELECT target_name, scrape_job, dag_id, t,
           sum(step) FILTER (metric = 'airflow_ti_failures') AS f,
           sum(step) FILTER (metric = 'airflow_ti_successes') AS s
    FROM ({samples_in_range("metric LIKE 'airflow_ti_%'", 900)}) GROUP BY ALL),
instants (alertname, target_name, scrape_job, dag_id, t, rule_value, holds) AS (
    SELECT 'AirflowDagFailed', target_name, scrape_job, dag_id, t, failed_runs, failed_runs > 0
    FROM short
    UNION ALL
    SELECT 'PipelineSLOViolated', target_name, scrape_job, dag_id, t, mean, mean > 300 FROM short
    UNION ALL
    SELECT 'AirflowSchedulerDown', target_name, scrape_job, dag_id, t, up, up = 0 FROM short
    UNION ALL
    SELECT 'HighDagTaskFailureRate', target_name, scrape_job, dag_id, t,
           f / nullif(f + s, 0), f / nullif(f + s, 0) > 0.2 FROM long),
breaches AS (
    SELECT alertname, severity, target_name, scrape_job, dag_id, hold, min(t) AS first_t,
           max(t) AS last_t, list(rule_value ORDER BY t) AS rule_values
    FROM (SELECT *, t - 30 * row_number() OVER (
                        PARTITION BY alertname, target_name, scrape_job, dag_id ORDER BY t) AS run
          FROM instants WHERE holds) JOIN rules USING (alertname)
    GROUP BY alertname, severity, target_name, scrape_job, dag_id, hold, run)"""

FIRED_ALERTS = f"""{_SAMPLE_BREACHES_CTE}
SELECT alertname, severity, target_name, scrape_job, dag_id, to_timestamp(first_t) AS active_at,
       to_timestamp(first_t + hold) AS fired_at, to_timestamp(last_t + 30) AS resolved_at,
       rule_values[hold // 30 + 1] AS fired_value
FROM breaches WHERE last_t >= first_t + hold"""

STATE_CHANGES = f"""{_SAMPLE_BREACHES_CTE}
SELECT alertname, target_name, scrape_job, dag_id, to_timestamp(t) AS changed_at, new_state
FROM (SELECT *, first_t AS t, 'pending' AS new_state FROM breaches WHERE hold > 0
      UNION ALL SELECT *, first_t + hold, 'firing' FROM breaches WHERE last_t >= first_t + hold
      UNION ALL SELECT *, last_t + 30, 'inactive' FROM breaches)"""

WARNING_TIMELINE = f"""{_SAMPLE_BREACHES_CTE}
SELECT alertname, target_name, scrape_job, dag_id, to_timestamp(t) AS eval_time, rule_value,
       CASE WHEN count(*) FILTER (holds) OVER (
                     PARTITION BY alertname, target_name, scrape_job, dag_id ORDER BY t
                     RANGE hold PRECEDING) = hold // 30 + 1 THEN 'firing'
            WHEN holds THEN 'pending' ELSE 'inactive' END AS alert_state
FROM instants JOIN rules USING (alertname) WHERE severity = 'warning' AND rule_value IS NOT NULL"""

ALERTS_FROM_LINES = rf"""
WITH {_RULES_CTE},
lines AS (
    SELECT *, split_part(raw_name, '.', 5) AS dag_id,
           (epoch_us(received_at) + 29999999) // 30000000 * 30 AS first_t,
           epoch_us(received_at) // 1000000 AS second,
           max(epoch_us(received_at) // 1000000) OVER (PARTITION BY exporter) + 300 AS horizon
    FROM ({WELL_FORMED_LINES})),
instants (alertname, exporter, dag_id, t) AS (
    SELECT DISTINCT 'AirflowDagFailed', exporter, dag_id,
           unnest(generate_series(first_t, second + 300, 30))
    FROM lines
    WHERE kind = 'ms' AND regexp_full_match(raw_name, 'airflow\.dagrun\.duration\.failed\.[^.]+')
    UNION ALL
    SELECT 'PipelineSLOViolated', exporter, dag_id, t
    FROM (SELECT exporter, dag_id, number, unnest(generate_series(first_t, horizon, 30)) AS t
          FROM lines WHERE kind = 'ms'
           AND regexp_full_match(raw_name, 'airflow\.dagrun\.duration\.success\.[^.]+'))
    GROUP BY ALL HAVING avg(number) > 300000
    UNION ALL
    SELECT 'HighDagTaskFailureRate', exporter, '', t
    FROM (SELECT *, unnest(generate_series(first_t, least(second + 900, horizon), 30)) AS t
          FROM lines
          WHERE kind = 'c' AND raw_name IN ('airflow.ti.failures', 'airflow.ti.successes'))
    GROUP BY ALL
    HAVING sum(number) FILTER (raw_name = 'airflow.ti.failures') / nullif(sum(number), 0) > 0.2)
SELECT alertname, severity, exporter, dag_id, to_timestamp(min(t)) AS active_at,
       to_timestamp(min(t) + hold) AS fired_at, to_timestamp(max(t) + 30) AS resolved_at
FROM (SELECT *, t - 30 * row_number() OVER (PARTITION BY alertname, exporter, dag_id ORDER BY t)
                    AS run FROM instants) JOIN rules USING (alertname)
GROUP BY alertname, severity, exporter, dag_id, hold, run HAVING max(t) >= min(t) + hold"""

_EPISODES_CTE = """
WITH posts AS (SELECT * REPLACE (coalesce(severity, '') AS severity) FROM alert_posts),
periods AS (
    SELECT alertname, severity, subject, received_at AS opens,
           least(lead(received_at) OVER (PARTITION BY alertname, severity, subject
                                         ORDER BY received_at, post_id),
                 received_at + INTERVAL 5 MINUTE) AS closes
    FROM posts QUALIFY post_status = 'firing' AND closes > opens),
episodes AS (
    SELECT alertname, severity, subject, opens AS starts_at, closes AS ends_at
    FROM (SELECT * EXCLUDE (closes) FROM periods EXCEPT SELECT * EXCLUDE (opens) FROM periods)
    JOIN (SELECT * EXCLUDE (opens) FROM periods EXCEPT SELECT * EXCLUDE (closes) FROM periods)
         USING (alertname, severity, subject)
    WHERE closes > opens
    QUALIFY closes = min(closes) OVER (PARTITION BY alertname, severity, subject, opens))"""

EPISODES = f"""{_EPISODES_CTE}
SELECT alertname, severity, subject, starts_at, ends_at,
       if(bool_or(received_at = ends_at AND post_status != 'firing'), 'resolved', 'timeout')
           AS ended_by,
       count(*) FILTER (received_at < ends_at AND post_status = 'firing') AS firing_posts
FROM episodes JOIN posts USING (alertname, severity, subject)
WHERE received_at BETWEEN starts_at AND ends_at GROUP BY ALL"""

INHIBITION = f"""{_EPISODES_CTE},
critical AS (FROM episodes WHERE severity = 'critical'),
cuts AS (
    SELECT DISTINCT w.*, unnest([w.starts_at, w.ends_at, greatest(c.starts_at, w.starts_at),
                                 least(c.ends_at, w.ends_at)]) AS cut
    FROM episodes w LEFT JOIN critical c
      ON c.alertname = w.alertname AND c.starts_at < w.ends_at AND c.ends_at > w.starts_at
    WHERE w.severity = 'warning'),
pieces AS (
    SELECT *, epoch_us(lead(cut) OVER (PARTITION BY alertname, subject, starts_at ORDER BY cut))
              - epoch_us(cut) AS micros,
           EXISTS (FROM critical c WHERE c.alertname = cuts.alertname
                                     AND c.starts_at <= cut AND cut < c.ends_at) AS inhibited
    FROM cuts)
SELECT alertname, subject, starts_at, ends_at,
       coalesce(sum(micros) FILTER (inhibited), 0) / 1e6 AS inhibited_seconds,
       CASE WHEN bool_and(inhibited) THEN 'full' WHEN bool_or(inhibited) THEN 'some' ELSE 'none' END
           AS inhibition,
       min(cut) FILTER (NOT inhibited) AS first_free_at
FROM pieces WHERE micros > 0 GROUP BY ALL"""

ACTIVE_GROUPS = f"""{_EPISODES_CTE}
SELECT to_timestamp(t) AS eval_time, alertname, severity, count(*)::int AS alerts,
       string_agg(subject, ',' ORDER BY subject) AS subjects,
       if(severity = 'critical', 'slack-critical', 'slack-alerts') AS receiver,
       CASE severity WHEN 'critical' THEN 10 WHEN 'warning' THEN 60 ELSE 30 END AS wait_seconds,
       if(severity = 'critical', 3600, 14400) AS repeat_seconds
FROM (SELECT *, (epoch_us(opens) + 299999999) // 300000000 * 300 AS t FROM periods)
WHERE to_timestamp(t) < closes GROUP BY ALL"""

MESSAGE_BODIES = f"""{_EPISODES_CTE}
SELECT alertname, severity, subject, starts_at, status,
       concat('*Alert:* ', annotations.summary, chr(10), '*Severity:* `', severity, '`', chr(10),
              '*Project:* ', project, chr(10), '*Description:*', chr(10),
              annotations.description, chr(10),
              if(annotations.runbook != '', '*Runbook:* ' || annotations.runbook || chr(10), ''),
              if(annotations.dashboard != '',
                 '*Dashboard:* ' || annotations.dashboard || chr(10), ''),
              strftime(timezone('UTC', starts_at), '*Started:* %Y-%m-%d %H:%M:%S UTC'), chr(10),
              if(status = 'firing', '',
                 strftime(timezone('UTC', ends_at), '*Resolved:* %Y-%m-%d %H:%M:%S UTC')
                 || chr(10)),
              '---') AS body
FROM (SELECT *, unnest(['firing', 'resolved']) AS status FROM episodes)
JOIN posts USING (alertname, severity, subject) WHERE received_at = starts_at
QUALIFY post_id = max(post_id) OVER (PARTITION BY alertname, severity, subject, starts_at)"""

GROUP_MEMBERS = f"""
SELECT to_timestamp(unnest(range((epoch_us(starts_at) + 299999999) // 300000000,
                                 (epoch_us(ends_at) + 299999999) // 300000000)) * 300) AS eval_time,
       alertname, severity, subject,
       if(severity = 'critical', 'slack-critical', 'slack-alerts') AS receiver
FROM ({EPISODES})"""
