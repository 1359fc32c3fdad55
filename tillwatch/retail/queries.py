"""Retail queries over a directory of input tables. Any writes go to scratch space."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwatch.operators.joins import union_all
from tillwatch.retail import baseline, products, reports, staging
from tillwatch.retail.loading import SourceTable, build_constraint_report
from tillwatch.retail.staging import KEYED_SOURCE_CONFIG, StagingConfig
from tillwatch.retail.warehouse import Warehouse, create_scratch_warehouse
from tillwatch.sources.inputs import get_max_timestamp, read_input
from tillwatch.sources.scratch import scratch_folder
from tillwatch.sources.tables import StoredTable


def _source(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "pos_transactions")


def _read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_transactions(_source(spark, data_dir), KEYED_SOURCE_CONFIG)


def _copy_source_table(
    spark: SparkSession, data_dir: str, target_dir: str
) -> SourceTable:
    table = SourceTable(spark, target_dir)
    table.mirror(_source(spark, data_dir))
    return table


def source_bootstrap_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the source with the feed's new IDs inserted and zero totals backfilled."""
    table = _copy_source_table(spark, data_dir, scratch_folder(spark, "source"))
    table.bootstrap(read_input(spark, data_dir, "pos_feed"))
    return table.read()


def source_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source and feed rows that violate each strict load constraint."""
    return union_all(
        build_constraint_report(read_input(spark, data_dir, table)).select(
            lit(table).alias("source_name"), "*"
        )
        for table in ("pos_transactions", "pos_feed")
    )


def source_verify_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source row count and regions ranked by revenue, as a post-load check."""
    return reports.revenue_by_region(_source(spark, data_dir))


def stg_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows that staging would reject, with all rejection reasons."""
    return staging.rejected_rows(read_input(spark, data_dir, "pos_feed"))


def stg_since_min_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows kept and dropped by the minimum transaction date filter, per terminal."""
    return staging.compute_min_date_effect(_source(spark, data_dir))


def product_master_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the names and categories of sold products with the product master."""
    master_df = read_input(spark, data_dir, "product_master")
    return products.compare_with_master(_source(spark, data_dir), master_df)


def sales_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by region, weekday and hour."""
    return reports.build_hourly_profile(_read_staged(spark, data_dir))


def sales_dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly sales by region and category, with subtotals and prior-week revenue."""
    return reports.build_weekly_rollup(_read_staged(spark, data_dir))


def transaction_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of transaction values to check the value tier thresholds."""
    return reports.compute_value_quantiles(_read_staged(spark, data_dir))


def terminal_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct terminals per product by day, week and overall from stored daily sketches."""
    sketch_table = StoredTable(spark, scratch_folder(spark, "reach-sketches"))
    sketch_table.replace(
        reports.build_daily_reach_sketches(_read_staged(spark, data_dir))
    )
    return reports.estimate_terminal_reach(sketch_table.read())


def revenue_baseline_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the last seven days' revenue per region and category with a historical baseline."""
    return baseline.compute_revenue_baseline(_read_staged(spark, data_dir))
