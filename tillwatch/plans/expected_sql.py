"""DuckDB reference queries for testing the daily run and its operational scenarios."""

from tillwatch.logs.expected_sql import STORED_LINES
from tillwatch.quality.expected_sql import TEST_RESULTS
from tillwatch.retail.expected_sql import build_staging_sql


def _contents(source: str) -> str:
    return f"""
    WITH staged AS ({build_staging_sql(source)})
    SELECT unnest(['stg_pos_transactions', 'mart_sales_by_region', 'mart_product_performance'])
               AS model,
           unnest(['view', 'table', 'table']) AS built_as,
           unnest([count(*),
                   count(DISTINCT (transaction_date, region, product_category, store_type)),
                   count(DISTINCT (transaction_date, product_id, product_name, product_category))])
               AS row_count,
           coalesce(sum(total_amount), 0) AS revenue
    FROM staged"""


RUN_SUMMARY = f"""
SELECT model, built_as, row_count, revenue, count(*)::int AS tests_run,
       (count(*) FILTER (failures > 0))::int AS tests_failed,
       if(max(failures) > 0, 'failed', 'passed') AS status
FROM ({_contents("pos_transactions")}) JOIN ({TEST_RESULTS}) USING (model)
WHERE source_name = 'pos_transactions' GROUP BY ALL"""

PUBLISHED_AFTER_GATE = f"""
WITH tests AS (
    SELECT model, max(failures) > 0 AS failed, max(failures) FILTER (test = 'unique') AS repeats
    FROM ({TEST_RESULTS}) WHERE source_name = 'pos_feed' GROUP BY ALL),
rebuilt AS (
    FROM tests WHERE model = 'stg_pos_transactions'
                  OR NOT (SELECT failed FROM tests WHERE model = 'stg_pos_transactions'))
SELECT model, if(failed, 'failed', 'passed') AS status, row_count, revenue, repeats AS repeated_ids
FROM ({_contents("pos_feed")}) JOIN rebuilt USING (model)
UNION ALL
SELECT model, 'skipped', row_count, revenue, NULL
FROM ({_contents("pos_transactions")}) ANTI JOIN rebuilt USING (model)"""

RESUMED_STEPS = f"""
WITH models AS ({_contents("pos_transactions")})
SELECT step_no, step, attempts, 'success' AS status,
       CASE step WHEN 'load_reference' THEN (SELECT count(*) FROM product_master)
                 WHEN 'run_staging' THEN (SELECT row_count FROM models WHERE built_as = 'view')
                 WHEN 'run_marts' THEN (SELECT sum(row_count) FROM models WHERE built_as = 'table')
       END::bigint AS row_count
FROM (VALUES (1, 'load_reference', 1), (2, 'run_staging', 1), (3, 'test_staging', 1),
             (4, 'run_marts', 2), (5, 'test_marts', 1), (6, 'generate_docs', 1))
     steps (step_no, step, attempts)"""

RECLAIMED_ROWS = f"""
WITH aged AS (
    SELECT 'logs' AS store_name, log_time AS time,
           (SELECT max(received_at) FROM container_logs) - INTERVAL 336 HOUR AS first_cutoff
    FROM ({STORED_LINES})
    UNION ALL SELECT 'metrics', scraped_at, max(scraped_at) OVER () - INTERVAL 360 HOUR
    FROM (SELECT DISTINCT * FROM metric_samples)),
judged AS (
    SELECT *, time >= first_cutoff + to_hours(pass_no - 1) AS is_readable,
           pass_no = 3 AND time < first_cutoff AS is_deleted
    FROM aged, (VALUES (1), (2), (3)) AS passes(pass_no))
SELECT store_name, pass_no, timezone('UTC', time)::date AS row_date,
       count(*) FILTER (is_readable) AS readable_rows,
       count(*) FILTER (NOT is_readable AND NOT is_deleted) AS waiting_rows,
       count(*) FILTER (is_deleted) AS deleted_rows
FROM judged GROUP BY ALL"""
