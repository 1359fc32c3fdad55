"""Reference DuckDB SQL that defines the expected results of the retail queries in tests."""


def _divide_half_up(numerator: str, denominator: str, precision: int) -> str:
    to_cents = "CAST(({}) * 100 AS hugeint)".format
    quotient = f"({to_cents(numerator)} * 1000 // {to_cents(denominator)} + 5) // 10"
    return f"CAST(CAST({quotient} AS bigint) * 0.01 AS decimal({precision}, 2))"


def build_staging_sql(source: str, extra_columns: str = "") -> str:
    """Build the staging model SQL for a source table."""
    return f"""
    SELECT transaction_id, {extra_columns} pos_id, product_id, product_name, category AS product_category,
           quantity, unit_price, total_amount, region,
           CASE region WHEN 'HN' THEN 'Hà Nội' WHEN 'HCM' THEN 'TP. Hồ Chí Minh'
                       WHEN 'DN' THEN 'Đà Nẵng' WHEN 'CT' THEN 'Cần Thơ' WHEN 'HP' THEN 'Hải Phòng'
                       WHEN 'BD' THEN 'Bình Dương' ELSE 'Unknown' END AS region_name,
           store_type, event_time AS transaction_at,
           timezone('UTC', event_time)::date AS transaction_date,
           hour(timezone('UTC', event_time))::int AS transaction_hour,
           dayofweek(timezone('UTC', event_time))::int AS day_of_week,
           CASE WHEN total_amount < 100000 THEN 'low_value'
                WHEN total_amount < 500000 THEN 'medium_value'
                ELSE 'high_value' END AS transaction_tier
    FROM {source} WHERE quantity > 0 AND total_amount > 0 AND transaction_id IS NOT NULL"""


STAGED_TRANSACTIONS = build_staging_sql("pos_transactions")

REJECTED_ROWS = """
SELECT feed_id, transaction_id, pos_id, quantity, total_amount,
       transaction_id IS NULL AS missing_id, coalesce(quantity, 0) <= 0 AS bad_quantity,
       coalesce(total_amount, 0) <= 0 AS bad_amount
FROM pos_feed WHERE missing_id OR bad_quantity OR bad_amount"""

MIN_DATE_EFFECT = f"""
SELECT pos_id, count(*) FILTER (kept) AS kept_rows,
       coalesce(sum(total_amount) FILTER (kept), 0)::decimal(25, 2) AS kept_revenue,
       count(*) FILTER (NOT kept) AS cut_rows,
       coalesce(sum(total_amount) FILTER (NOT kept), 0)::decimal(25, 2) AS cut_revenue,
       min(transaction_date) FILTER (kept) AS first_kept_date
FROM (SELECT *, transaction_date >= DATE '2024-01-01' AS kept FROM ({STAGED_TRANSACTIONS}))
GROUP BY ALL"""

SALES_BY_REGION = f"""
SELECT *, {_divide_half_up("100 * high_value_transactions", "total_transactions", 5)} AS high_value_pct,
       {_divide_half_up("total_revenue", "total_units_sold", 15)} AS revenue_per_unit
FROM (
    SELECT transaction_date, region, region_name, product_category, store_type,
           count(*) AS total_transactions, sum(quantity)::bigint AS total_units_sold,
           sum(total_amount)::decimal(25, 2) AS total_revenue,
           avg(total_amount)::double AS avg_transaction_value,
           min(total_amount) AS min_transaction_value, max(total_amount) AS max_transaction_value,
           count(*) FILTER (total_amount >= 500000) AS high_value_transactions,
           count(*) FILTER (total_amount BETWEEN 100000 AND 499999.99) AS medium_value_transactions,
           count(*) FILTER (total_amount < 100000) AS low_value_transactions
    FROM ({STAGED_TRANSACTIONS}) GROUP BY ALL)"""

PRODUCT_PERFORMANCE = f"""
WITH products AS (
    SELECT transaction_date, product_id, product_name, product_category,
           count(*) AS total_transactions, sum(quantity)::bigint AS total_units_sold,
           sum(total_amount)::decimal(25, 2) AS total_revenue,
           avg(unit_price)::double AS avg_unit_price, count(DISTINCT region) AS regions_sold_in,
           count(DISTINCT store_type) AS store_types_sold_in,
           count(DISTINCT pos_id) AS unique_pos_terminals
    FROM ({STAGED_TRANSACTIONS}) GROUP BY ALL),
days AS (SELECT transaction_date, sum(total_revenue) AS revenue FROM products GROUP BY ALL)
SELECT products.*,
       rank() OVER (PARTITION BY transaction_date, product_category
                    ORDER BY total_revenue DESC, product_id, product_name)::int
           AS category_revenue_rank,
       {_divide_half_up("100 * total_revenue", "days.revenue", 5)} AS daily_revenue_share_pct
FROM products JOIN days USING (transaction_date)"""

REFRESHED_PRODUCT_MART = f"""
SELECT * EXCLUDE (total_units_sold, avg_unit_price, regions_sold_in, store_types_sold_in),
       transaction_date IN (
           SELECT transaction_date FROM ({build_staging_sql("pos_transactions", "insert_time,")})
           WHERE insert_time > (SELECT max(insert_time) FROM pos_transactions) - INTERVAL 24 HOUR
       ) AS refreshed
FROM ({PRODUCT_PERFORMANCE})"""

RECONCILIATION = """
SELECT timezone('UTC', event_time)::date AS transaction_date, count(*) AS source_rows,
       sum(total_amount) AS source_revenue, count(*) FILTER (NOT valid) AS rejected_rows,
       coalesce(sum(total_amount) FILTER (NOT valid), 0) AS rejected_revenue,
       count(*) FILTER (valid) AS region_mart_transactions,
       coalesce(sum(total_amount) FILTER (valid), 0) AS region_mart_revenue,
       count(*) FILTER (valid) AS product_mart_transactions,
       coalesce(sum(total_amount) FILTER (valid), 0) AS product_mart_revenue, true AS balanced
FROM (SELECT *, quantity > 0 AND total_amount > 0 AS valid FROM pos_transactions) GROUP BY 1"""

REVENUE_BY_REGION = """
SELECT region, count(*) AS tx_count, sum(total_amount)::decimal(25, 2) AS revenue,
       rank() OVER (ORDER BY sum(total_amount) DESC, region)::int AS revenue_rank,
       (SELECT count(*) FROM pos_transactions) AS table_rows
FROM pos_transactions GROUP BY region"""

_VIOLATIONS = """
    SELECT *,
           concat_ws(',', if(category IS NULL, 'category', NULL),
               if(event_time IS NULL, 'event_time', NULL), if(pos_id IS NULL, 'pos_id', NULL),
               if(product_id IS NULL, 'product_id', NULL),
               if(product_name IS NULL, 'product_name', NULL),
               if(quantity IS NULL, 'quantity', NULL), if(region IS NULL, 'region', NULL),
               if(store_type IS NULL, 'store_type', NULL),
               if(total_amount IS NULL, 'total_amount', NULL),
               if(transaction_id IS NULL, 'transaction_id', NULL),
               if(unit_price IS NULL, 'unit_price', NULL)) AS missing,
           concat_ws(',', if(length(category) > 30, 'category', NULL),
               if(length(pos_id) > 10, 'pos_id', NULL),
               if(length(product_id) > 10, 'product_id', NULL),
               if(length(product_name) > 100, 'product_name', NULL),
               if(quantity NOT BETWEEN -32768 AND 32767, 'quantity', NULL),
               if(length(region) > 5, 'region', NULL),
               if(length(store_type) > 20, 'store_type', NULL),
               if(length(transaction_id) > 36, 'transaction_id', NULL)) AS large,
           concat_ws(',', if(quantity <= 0, 'quantity', NULL),
               if(total_amount <= 0, 'total_amount', NULL),
               if(unit_price <= 0, 'unit_price', NULL)) AS low
    FROM pos_feed"""

BOOTSTRAPPED_SOURCE = f"""
SELECT * REPLACE (
    if(total_amount = 0,
       coalesce(try_cast(quantity * unit_price::decimal(30, 2) AS decimal(15, 2)), total_amount),
       total_amount) AS total_amount)
FROM (
    FROM pos_transactions
    UNION ALL
    SELECT transaction_id, pos_id, product_id, product_name, category, quantity::smallint,
           unit_price, total_amount, region, store_type, event_time, received_at
    FROM ({_VIOLATIONS}) ANTI JOIN pos_transactions USING (transaction_id)
    WHERE missing = '' AND large = ''
    QUALIFY feed_id = min(feed_id) OVER (PARTITION BY transaction_id))"""

STRICT_LOAD_OUTCOMES = f"""
SELECT feed_id, transaction_id,
       CASE WHEN missing != '' THEN 'missing_value' WHEN large != '' THEN 'too_large'
            WHEN low != '' THEN 'not_positive'
            WHEN transaction_id IN (SELECT transaction_id FROM pos_transactions)
                THEN 'already_present'
            WHEN feed_id > min(feed_id) FILTER (missing || large || low = '')
                               OVER (PARTITION BY transaction_id) THEN 'repeated'
            ELSE 'inserted' END AS outcome,
       coalesce(nullif(missing, ''), nullif(large, ''), low) AS bad_columns
FROM ({_VIOLATIONS})"""

MASTER_COMPARISON = """
SELECT product_id, t.product_name, t.category, m.product_name AS master_name,
       m.category AS master_category,
       coalesce(['match', 'name_differs', 'category_differs', 'both_differ']
                [1 + (t.product_name != m.product_name)::int + 2 * (t.category != m.category)::int],
                'unknown_product') AS verdict,
       count(*) AS transactions, sum(total_amount)::decimal(25, 2) AS revenue
FROM pos_transactions t LEFT JOIN product_master m USING (product_id) GROUP BY ALL"""

HOURLY_PROFILE = f"""
SELECT *, {_divide_half_up("100 * revenue", "sum(revenue) OVER (PARTITION BY region)", 5)}
              AS region_share_pct
FROM (
    SELECT region, day_of_week, transaction_hour, count(*) AS transactions,
           count(*) FILTER (total_amount >= 500000) AS high_value_transactions,
           sum(total_amount)::decimal(25, 2) AS revenue
    FROM ({STAGED_TRANSACTIONS}) GROUP BY ALL)"""

WEEKLY_ROLLUP = f"""
WITH weeks AS (
    SELECT week_start,
           ['region_category', 'region', 'category', 'total']
               [grouping(region, product_category) + 1] AS grain,
           region, product_category, count(*) AS transactions,
           sum(total_amount)::decimal(25, 2) AS revenue, count(DISTINCT pos_id) AS terminals
    FROM (SELECT *, date_trunc('week', transaction_date)::date AS week_start
          FROM ({STAGED_TRANSACTIONS}))
    GROUP BY week_start, CUBE (region, product_category))
SELECT w.*, p.revenue AS previous_revenue
FROM weeks w LEFT JOIN weeks p
  ON p.week_start = w.week_start - 7 AND p.grain = w.grain
 AND p.region IS NOT DISTINCT FROM w.region
 AND p.product_category IS NOT DISTINCT FROM w.product_category"""

CONSTRAINT_VIOLATIONS = """
WITH sources AS (
    SELECT 'pos_transactions' AS source_name, * EXCLUDE (insert_time) FROM pos_transactions
    UNION ALL SELECT 'pos_feed', * EXCLUDE (feed_id, received_at) FROM pos_feed),
cells AS (
    FROM (SELECT COLUMNS(*)::varchar FROM sources)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE source_name)))),
declared (column_name, longest) AS (
    VALUES ('transaction_id', 36), ('pos_id', 10), ('product_id', 10), ('product_name', 100),
           ('category', 30), ('region', 5), ('store_type', 20), ('quantity', NULL),
           ('unit_price', NULL), ('total_amount', NULL), ('event_time', NULL)),
checked AS (
    SELECT *, unnest(['pos_transactions', 'pos_feed']) AS source_name
    FROM (SELECT *, unnest(['missing_value', 'too_large', 'not_positive']) AS constraint_name
          FROM declared)
    WHERE CASE constraint_name
          WHEN 'too_large' THEN longest IS NOT NULL OR column_name = 'quantity'
          WHEN 'not_positive' THEN longest IS NULL AND column_name != 'event_time' ELSE true END)
SELECT source_name, constraint_name, column_name,
       count(cells.column_name) FILTER (CASE constraint_name
           WHEN 'missing_value' THEN cell IS NULL
           WHEN 'not_positive' THEN try_cast(cell AS double) <= 0
           ELSE if(longest IS NULL, try_cast(cell AS bigint) NOT BETWEEN -32768 AND 32767,
                   length(cell) > longest) END) AS violations,
       count(cells.column_name) AS row_count
FROM checked LEFT JOIN cells USING (source_name, column_name) GROUP BY ALL"""
