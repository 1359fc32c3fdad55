"""Metrics for the catalog's data quality page."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_estimate,
    isnull,
    length,
    lit,
    when,
)

from tillwatch.functions.columns import explode_records, make_struct
from tillwatch.functions.sketches import distinct_sketch
from tillwatch.functions.times import utc_date


def run_daily_checks(feed_df: DataFrame) -> DataFrame:
    """Count null IDs, negative totals and totals other than quantity * price, per received date."""
    total = col("total_amount")
    has_failed = col("null_ids") + col("negative_totals") > 0
    return (
        feed_df.groupBy(utc_date("received_at").alias("received_date"))
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("transaction_id")).alias("null_ids"),
            count_if(total < 0).alias("negative_totals"),
            count_if(total != col("quantity") * col("unit_price")).alias(
                "wrong_totals"
            ),
        )
        .withColumn("status", when(has_failed, "fail").otherwise("pass"))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column's nulls, approximate distinct count and string lengths in one pass."""
    profiles = (
        _profile_column(name, is_text=dtype == "string") for name, dtype in df.dtypes
    )
    return df.select(explode_records(*profiles))


def _profile_column(name: str, is_text: bool) -> Column:
    column = col(f"`{name}`")
    return make_struct(
        column_name=name,
        row_count=count("*"),
        null_count=count_if(column.isNull()),
        approx_distinct=hll_sketch_estimate(distinct_sketch(column)),
        empty_count=count_if(column == "") if is_text else lit(None).cast("bigint"),
        max_length=F.max(length(column)) if is_text else lit(None).cast("int"),
    )
