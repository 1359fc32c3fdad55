"""Reference DuckDB SQL that defines the expected results of the data quality queries in tests."""

from collections.abc import Iterator

from tillwatch.retail.expected_sql import build_staging_sql

_ACCEPTED_VALUES = {
    "category": ("dairy", "yogurt", "drinking_yogurt", "juice", "condensed_milk"),
    "region": ("HN", "HCM", "DN", "CT", "HP", "BD"),
    "store_type": ("supermarket", "convenience", "wet_market", "mini_mart"),
}


def _generate_test_queries(source: str) -> Iterator[tuple[str, str, str, str]]:
    """Yield the model, column, test name and failure query for each data test."""
    staging_sql = f"({build_staging_sql(source)})"
    build_mart_sql = (
        "(SELECT transaction_date, {}, product_category, count(*) AS total_transactions, "
        f"sum(total_amount) AS total_revenue FROM {staging_sql} GROUP BY ALL)"
    ).format
    required_columns = {
        (
            "source",
            source,
        ): "transaction_id product_id category quantity unit_price total_amount "
        "region event_time",
        ("stg_pos_transactions", staging_sql): "transaction_id total_amount",
        (
            "mart_sales_by_region",
            build_mart_sql("region, store_type"),
        ): "transaction_date region "
        "total_transactions total_revenue",
        (
            "mart_product_performance",
            build_mart_sql("product_id, product_name"),
        ): "transaction_date "
        "product_id total_revenue",
    }
    for (model, relation), columns in required_columns.items():
        for column in columns.split():
            yield model, column, "not_null", f"FROM {relation} WHERE {column} IS NULL"
        if "transaction_id" in columns:
            duplicates_clause = (
                "GROUP BY transaction_id HAVING count(transaction_id) > 1"
            )
            yield model, "transaction_id", "unique", f"SELECT 1 FROM {relation} {duplicates_clause}"
    for column, values in _ACCEPTED_VALUES.items():
        invalid_values_sql = (
            f"SELECT DISTINCT {column} FROM {source} WHERE {column} NOT IN {values}"
        )
        yield "source", column, "accepted_values", invalid_values_sql


TEST_RESULTS = " UNION ALL ".join(
    f"""SELECT '{source}' AS source_name, '{model}' AS model, '{column}' AS column_name,
               '{test}' AS test, count(*) AS failures, if(count(*) = 0, 'pass', 'fail') AS status
        FROM ({failures_sql})"""
    for source in ("pos_transactions", "pos_feed")
    for model, column, test, failures_sql in _generate_test_queries(source)
)

FAILING_VALUES = """
SELECT 'unique' AS test, 'transaction_id' AS column_name, transaction_id AS bad_value,
       count(*) AS occurrences, min(feed_id) AS first_feed_id
FROM pos_feed GROUP BY transaction_id HAVING count(transaction_id) > 1""" + "".join(
    f"""
UNION ALL SELECT 'accepted_values', '{column}', {column}, count(*), min(feed_id)
FROM pos_feed WHERE {column} NOT IN {values} GROUP BY {column}"""
    for column, values in _ACCEPTED_VALUES.items()
)

DAILY_CHECKS = """
SELECT *, if(null_ids > 0 OR negative_totals > 0, 'fail', 'pass') AS status
FROM (
    SELECT timezone('UTC', received_at)::date AS received_date, count(*) AS row_count,
           count(*) - count(transaction_id) AS null_ids,
           count(*) FILTER (total_amount < 0) AS negative_totals,
           count(*) FILTER (total_amount != quantity * unit_price::decimal(27, 2)) AS wrong_totals
    FROM pos_feed GROUP BY ALL)"""
