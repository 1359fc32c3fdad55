"""Dashboard metrics computed from source and staged transactions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    grouping_id,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    row_number,
    unix_date,
)

from tillwatch.functions.arithmetic import percentage
from tillwatch.functions.columns import explode_records, make_struct
from tillwatch.functions.sketches import distinct_sketch, percentiles
from tillwatch.functions.times import week_start


def revenue_by_region(source_df: DataFrame) -> DataFrame:
    """Rank regions by revenue, with per-region and total row counts.

    The unpartitioned window runs in a single task, but only processes one row per region.
    """
    rank_window = Window.orderBy(desc("revenue"), "region")
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        source_df.groupBy("region")
        .agg(count("*").alias("tx_count"), F.sum("total_amount").alias("revenue"))
        .withColumn("revenue_rank", row_number().over(rank_window))
        .withColumn("table_rows", F.sum("tx_count").over(total_window))
        .orderBy("revenue_rank")
    )


def build_hourly_profile(staged_df: DataFrame) -> DataFrame:
    """Aggregate sales by region, weekday and hour, with each row's share of regional revenue."""
    return (
        staged_df.groupBy("region", "day_of_week", "transaction_hour")
        .agg(
            count("*").alias("transactions"),
            count_if(col("transaction_tier") == "high_value").alias(
                "high_value_transactions"
            ),
            F.sum("total_amount").alias("revenue"),
        )
        .withColumn(
            "region_revenue", F.sum("revenue").over(Window.partitionBy("region"))
        )
        .withColumn("region_share_pct", percentage("revenue", "region_revenue"))
        .drop("region_revenue")
    )


def build_weekly_rollup(staged_df: DataFrame) -> DataFrame:
    """Roll up weekly sales by region, category, both and overall, with prior-week revenue.

    Sales are pre-aggregated per terminal, so only those rows are expanded to the four grouping sets.
    """
    week = "week_start"
    region = "region"
    category = "product_category"
    per_terminal_df = staged_df.groupBy(
        week_start("transaction_date").alias(week), region, category, "pos_id"
    ).agg(count("*").alias("transactions"), F.sum("total_amount").alias("revenue"))

    # Ordered by grouping ID, which sets one bit for each column omitted from the grouping set.
    grains = {
        "region_category": [week, region, category],
        "region": [week, region],
        "category": [week, category],
        "total": [week],
    }
    rollup_df = per_terminal_df.groupingSets(
        list(grains.values()), week, region, category
    ).agg(
        get(lit(list(grains)), grouping_id().cast("int")).alias("grain"),
        F.sum("transactions").alias("transactions"),
        F.sum("revenue").cast("decimal(25, 2)").alias("revenue"),
        count_distinct("pos_id").alias("terminals"),
    )
    date_window = Window.partitionBy("grain", region, category).orderBy(unix_date(week))
    return rollup_df.select(
        week, "grain", region, category, "transactions", "revenue", "terminals"
    ).withColumn(
        "previous_revenue", F.max("revenue").over(date_window.rangeBetween(-7, -7))
    )


def compute_value_quantiles(staged_df: DataFrame) -> DataFrame:
    """Compute the range and approximate percentiles of transaction values by region and category."""
    return staged_df.groupBy("region", "product_category").agg(
        count("*").alias("transactions"),
        F.min("total_amount").alias("min_amount"),
        F.max("total_amount").alias("max_amount"),
        *percentiles("total_amount", p50_amount=0.5, p90_amount=0.9, p99_amount=0.99),
    )


def build_daily_reach_sketches(staged_df: DataFrame) -> DataFrame:
    """Build HLL sketches of terminals per product and date, mergeable into longer periods."""
    return staged_df.groupBy("product_id", "transaction_date").agg(
        count("*").alias("transactions"), distinct_sketch("pos_id").alias("terminals")
    )


def estimate_terminal_reach(sketches_df: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct terminals per product by day, week and overall."""
    periods = explode_records(
        make_struct(grain="day", period=col("transaction_date")),
        make_struct(grain="week", period=week_start("transaction_date")),
        make_struct(grain="all", period=None),
    )
    return (
        sketches_df.select("*", periods)
        .groupBy("product_id", "grain", "period")
        .agg(
            coalesce("period", F.min("transaction_date")).alias("period_start"),
            F.sum("transactions").alias("transactions"),
            hll_sketch_estimate(hll_union_agg("terminals")).alias("approx_terminals"),
        )
        .drop("period")
    )
