"""Reference DuckDB SQL that defines the expected results of the metric queries in tests."""

WELL_FORMED_LINES = r"""
    SELECT line_id, exporter, received_at, split_part(raw_line, ':', 1) AS raw_name,
           try_cast(regexp_extract(raw_line, ':(.*)\|', 1) AS double) AS number,
           split_part(raw_line, '|', 2) AS kind
    FROM statsd_lines WHERE regexp_full_match(raw_line, '[^:|]+:[0-9]+(\.[0-9]+)?\|(c|g|ms)')"""

_MAPPED = rf"""
WITH well_formed AS ({WELL_FORMED_LINES}),
names AS (
    SELECT raw_name, metric, buckets,
           coalesce(array_to_string(list_transform(label_names,
               lambda label, n: label || '=' || string_split(raw_name, '.')[stars[n]]), ','), '')
               AS labels
    FROM (SELECT DISTINCT raw_name FROM well_formed)
    JOIN (SELECT *, string_split(name_pattern, '.') AS parts,
                 list_filter(range(1, len(parts) + 1), lambda n: parts[n] = '*') AS stars
          FROM metric_mappings)
      ON regexp_full_match(raw_name, replace(regexp_escape(name_pattern), '\*', '[^.]+'))
    QUALIFY rule_order = min(rule_order) OVER (PARTITION BY raw_name)),
mapped AS (FROM well_formed JOIN names USING (raw_name))"""

OBSERVATIONS = f"""{_MAPPED}
SELECT line_id, exporter, received_at, metric, labels, kind,
       if(kind = 'ms', number / 1000, number) AS observed
FROM mapped"""

CURRENT_SERIES = f"""{_MAPPED}
SELECT exporter, metric, labels, kind, count(*) AS observations,
       CASE kind WHEN 'g' THEN last(number ORDER BY received_at, line_id)
                 WHEN 'c' THEN sum(number) ELSE sum(number) / 1000 END AS metric_value,
       max(received_at) AS last_seen
FROM mapped GROUP BY exporter, metric, labels, kind"""

DROPPED_NAMES = f"""{_MAPPED}
SELECT if(w.line_id IS NULL, 'malformed', 'unmapped') AS reason,
       coalesce(w.raw_name, '') AS raw_name, count(*) AS lines,
       count(DISTINCT s.exporter) AS exporters, min(s.received_at) AS first_seen,
       max(s.received_at) AS last_seen
FROM statsd_lines s LEFT JOIN well_formed w ON w.line_id = s.line_id
WHERE s.line_id NOT IN (SELECT line_id FROM mapped) GROUP BY 1, 2"""

CUMULATIVE_BUCKETS = f"""{_MAPPED}
SELECT exporter, metric, labels, n::int AS bucket_no, buckets[n] AS upper_bound,
       count(*) FILTER (coalesce(number / 1000 <= buckets[n], true)) AS cumulative_count,
       count(*) AS total_count, sum(number / 1000) AS total_seconds
FROM (SELECT *, unnest(range(1, len(buckets) + 2)) AS n FROM mapped
      WHERE kind = 'ms' AND len(buckets) > 0)
GROUP BY ALL"""

_QUANTILE = """coalesce(
    arg_min(low + (high - low) * ({q} * n - below) / (upto - below), high) FILTER (upto >= {q} * n),
    max(high))"""

BUCKET_QUANTILES = f"""
SELECT metric, labels, n::bigint AS observations, {_QUANTILE.format(q=0.5)} AS p50_seconds,
       {_QUANTILE.format(q=0.95)} AS p95_seconds
FROM (
    SELECT *, lag(high, 1, 0) OVER w AS low, lag(upto, 1, 0) OVER w AS below
    FROM (SELECT metric, labels, upper_bound AS high, sum(cumulative_count) AS upto,
                 sum(total_count) AS n
          FROM ({CUMULATIVE_BUCKETS}) WHERE upper_bound IS NOT NULL GROUP BY ALL)
    WINDOW w AS (PARTITION BY metric, labels ORDER BY high))
GROUP BY metric, labels, n"""

SCRAPE_SNAPSHOTS = f"""{_MAPPED}
SELECT exporter, metric, labels, kind,
       to_timestamp((epoch_us(received_at) + 9999999) // 10000000 * 10) AS scrape_time,
       if(kind = 'g', number, sum(number) OVER (PARTITION BY exporter, metric, labels, kind
                                                ORDER BY received_at, line_id)) AS sample_value
FROM mapped WHERE kind IN ('c', 'g')
QUALIFY row_number() OVER (PARTITION BY exporter, metric, labels, kind, scrape_time
                           ORDER BY received_at DESC, line_id DESC) = 1"""

HEARTBEAT_GAPS = f"""
WITH gaps AS (
    SELECT exporter, received_at AS silent_from,
           lead(received_at) OVER (PARTITION BY exporter ORDER BY received_at) AS silent_until
    FROM ({WELL_FORMED_LINES}) WHERE raw_name = 'airflow.scheduler_heartbeat')
SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS gap_seconds,
       (SELECT count(*) FROM statsd_lines s WHERE s.exporter = gaps.exporter
           AND s.received_at > silent_from AND s.received_at < silent_until) AS other_lines
FROM gaps WHERE gap_seconds > 120"""


def samples_in_range(condition: str, window_seconds: int) -> str:
    """Return SQL that expands each sample to every evaluation time ``t`` whose window contains it.

    ``step`` is the increase since the previous sample in that window, adjusted for counter resets.
    """
    return f"""
    SELECT *, if(sample_value < lag(sample_value) OVER w, sample_value,
                 sample_value - lag(sample_value) OVER w) AS step
    FROM (SELECT *, unnest(generate_series((us + 29999999) // 30000000 * 30,
                                           us // 1000000 + {window_seconds}, 30)) AS t
          FROM (SELECT DISTINCT *, epoch_us(scraped_at) AS us FROM metric_samples
                WHERE isfinite(sample_value) AND {condition}))
    WINDOW w AS (PARTITION BY target_name, scrape_job, metric, dag_id, t ORDER BY us)"""


_FAILURE_COUNTERS = (
    "metric IN ('airflow_dagrun_duration_failed_count', 'airflow_ti_failures')"
)

EXTRAPOLATED_INCREASE = f"""
WITH ranges AS (
    SELECT target_name, scrape_job, metric, dag_id, t, sum(step) AS raw_increase,
           count(*) - 1 AS gaps, max(us) - min(us) AS span,
           arg_min(sample_value, us) AS first_value,
           min(us) - (t - 300) * 1000000 AS head, t * 1000000 - max(us) AS tail
    FROM ({samples_in_range(_FAILURE_COUNTERS, 300)})
    GROUP BY target_name, scrape_job, metric, dag_id, t HAVING count(*) > 1),
edges AS (
    SELECT *, if(head * gaps >= 1.1 * span, span / gaps / 2, head) AS ahead,
           if(tail * gaps >= 1.1 * span, span / gaps / 2, tail) AS behind
    FROM ranges)
SELECT target_name, scrape_job, metric, dag_id, to_timestamp(t) AS eval_time, raw_increase,
       raw_increase / span * (span + behind + if(raw_increase > 0 AND first_value >= 0,
           least(ahead, span * first_value / raw_increase), ahead)) AS increase,
       increase / 300 AS rate_per_second
FROM edges"""

TARGET_AVAILABILITY = """
WITH seen AS (
    SELECT target_name, scrape_job, if(scrape_job = 'airflow-statsd', 10, 15) AS width,
           epoch_us(scraped_at) // (width * 1000000) AS slot, max(abs(sample_value)) > 0 AS up
    FROM metric_samples WHERE metric = 'up' AND isfinite(sample_value) GROUP BY ALL),
expected AS (
    SELECT target_name, scrape_job, width, unnest(generate_series(min(slot), max(slot))) AS slot
    FROM seen GROUP BY target_name, scrape_job, width),
slots AS (
    SELECT *, count(*) FILTER (up) OVER (PARTITION BY target_name, scrape_job ORDER BY slot) AS run
    FROM expected LEFT JOIN seen USING (target_name, scrape_job, width, slot))
SELECT target_name, scrape_job, count(*) AS expected_slots, count(*) FILTER (up) AS up_slots,
       count(*) FILTER (NOT up) AS down_slots, count(*) - count(up) AS missing_slots,
       count(*) FILTER (up) / count(*) AS availability,
       max(outage * width) AS longest_outage_seconds
FROM (SELECT *, count(*) FILTER (up IS NOT TRUE) OVER (PARTITION BY target_name, scrape_job, run)
                    AS outage FROM slots)
GROUP BY ALL"""

RETENTION_BY_SERIES = """
SELECT target_name, scrape_job, metric, dag_id, count(*) FILTER (expired) AS samples_deleted,
       count(*) FILTER (NOT expired) AS samples_kept,
       min(scraped_at) FILTER (NOT expired) AS oldest_kept
FROM (SELECT DISTINCT *, scraped_at < max(scraped_at) OVER () - INTERVAL 360 HOUR AS expired
      FROM metric_samples)
GROUP BY ALL"""

GAUGE_AVERAGES = f"""{_MAPPED},
last_lines AS (SELECT exporter, max(received_at) AS last_line FROM statsd_lines GROUP BY ALL),
levels AS (
    SELECT *, lead(received_at) OVER (PARTITION BY exporter, metric, labels
                                      ORDER BY received_at, line_id) AS next_line,
           (epoch_us(coalesce(next_line, last_line)) - epoch_us(received_at)) / 1e6 AS seconds
    FROM mapped JOIN last_lines USING (exporter) WHERE kind = 'g')
SELECT exporter, metric, labels, coalesce(sum(seconds), 0) AS observed_seconds,
       sum(number * seconds) / nullif(sum(seconds), 0) AS mean_level, max(number) AS max_level,
       coalesce(sum(seconds) FILTER (number = 0), 0) AS seconds_at_zero
FROM levels WHERE next_line IS DISTINCT FROM received_at GROUP BY ALL"""
