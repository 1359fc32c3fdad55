"""Daily revenue baseline for detecting missing or inflated sales."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    lit,
    sequence,
    when,
    zeroifnull,
)

from tillwatch.functions.times import timestamp_literal
from tillwatch.sources.inputs import get_max_timestamp
from tillwatch.sources.scratch import materialize

# Prior variance of a weekday factor around 1. When the relative sampling variance of revenue
# equals this value, the observed weekday effect is shrunk by half.
_WEEKDAY_VARIANCE = 0.03

_GROUP_KEYS = ["region", "product_category"]


def compute_revenue_baseline(
    staged_df: DataFrame, training_weeks: int = 3
) -> DataFrame:
    """Compute actual and expected daily revenue per region and category for the last seven days.

    Expected revenue is the group's daily mean over the preceding training weeks, multiplied by a
    day-of-week factor. The factors are fitted across all groups and shrunk towards 1, more strongly
    when sales are sparse or highly variable.
    """
    last_date = get_max_timestamp(staged_df, "transaction_at").date()
    scoring_start = last_date - timedelta(days=6)
    daily_df = _aggregate_daily_revenue(
        staged_df, since=scoring_start - timedelta(weeks=training_weeks)
    )
    is_training = col("day") < scoring_start
    revenue = col("revenue")
    factors = lit(_fit_weekday_factors(daily_df.where(is_training)))

    # Explode each training row to all seven scoring dates; a scoring row keeps only its own date.
    scoring_dates = sequence(lit(scoring_start), lit(last_date))
    target_dates = when(is_training, scoring_dates).otherwise(array("day"))
    actual = zeroifnull(F.sum(when(~is_training, revenue))).cast("decimal(25, 2)")
    daily_mean = F.sum(when(is_training, revenue)).cast("double") / (7 * training_weeks)
    return (
        daily_df.withColumn("transaction_date", explode(target_dates))
        .groupBy("transaction_date", *_GROUP_KEYS)
        .agg(
            actual.alias("actual_revenue"),
            (daily_mean * get(factors, F.weekday("transaction_date"))).alias(
                "expected_revenue"
            ),
        )
        .where("expected_revenue IS NOT NULL")
    )


def _aggregate_daily_revenue(staged_df: DataFrame, since: date) -> DataFrame:
    """Aggregate daily revenue and its variance per group, assuming independent purchases."""
    return materialize(
        staged_df.where(
            col("transaction_at")
            >= timestamp_literal(datetime.combine(since, time.min, UTC))
        )
        .groupBy(*_GROUP_KEYS, col("transaction_date").alias("day"))
        .agg(
            F.sum("total_amount").alias("revenue"),
            F.sum(F.pow("total_amount", 2)).alias("variance"),
        )
    )


def _fit_weekday_factors(training_df: DataFrame) -> list[float]:
    """Fit the seven day-of-week seasonality factors, ordered Monday to Sunday."""
    weekday_rows = (
        training_df.groupBy(F.weekday("day").alias("weekday"))
        .agg(
            F.sum("revenue").cast("double").alias("revenue"),
            F.sum("variance").alias("variance"),
        )
        .collect()
    )
    revenue = {row.weekday: row.revenue for row in weekday_rows}
    mean = sum(revenue.values()) / 7 or 1.0
    noise_variance = sum(row.variance for row in weekday_rows) / 7 / mean**2
    effect_weight = _WEEKDAY_VARIANCE / (_WEEKDAY_VARIANCE + noise_variance)
    return [
        1 + effect_weight * (revenue.get(weekday, 0.0) / mean - 1)
        for weekday in range(7)
    ]
