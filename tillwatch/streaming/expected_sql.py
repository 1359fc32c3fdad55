"""DuckDB reference SQL for testing the final output of the sales streams.

The other streams converge to the results of batch queries, whose reference SQL lives with them.
"""

from tillwatch.retail.expected_sql import build_staging_sql

STAGED_FEED = f"""{build_staging_sql("pos_feed", "feed_id,")}
QUALIFY feed_id = min(feed_id) OVER (PARTITION BY transaction_id)"""

HOURLY_SALES = f"""
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', transaction_at))) AS hour_start, region,
       product_category, count(*) AS transactions, sum(quantity)::bigint AS units_sold,
       sum(total_amount)::decimal(25, 2) AS revenue
FROM ({STAGED_FEED}) WHERE transaction_at IS NOT NULL GROUP BY ALL"""

INTAKE_PER_MINUTE = """
SELECT date_trunc('minute', received_at) AS minute, container_name, count(*) AS lines,
       coalesce(sum(strlen(envelope)), 0)::bigint AS bytes,
       bytes / 60 / (10 * 1024 * 1024) AS share_of_limit
FROM container_logs GROUP BY 1, 2"""
