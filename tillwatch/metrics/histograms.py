"""Timer distributions: cumulative buckets and percentiles."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    element_at,
    expr,
    get,
    lit,
    posexplode_outer,
    reduce,
    sequence,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from tillwatch.functions.sketches import percentiles
from tillwatch.metrics.mapping import name_matches, name_segment
from tillwatch.metrics.statsd import SERIES, parse_lines, partial_aggregates

_IS_HISTOGRAM = "kind = 'ms' AND size(buckets) > 0"
_TASK_TIMER = "airflow.dag.*.*.duration"


def aggregate_by_bucket(
    mapped_lines: DataFrame, keys: Sequence[str] = tuple(SERIES)
) -> DataFrame:
    """Compute partial aggregates per key and, for histograms, per ``bucket``.

    ``bucket`` is a zero-based index: the number of upper bounds that the value exceeds.
    """
    exceeded_bounds = F.filter("buckets", lambda bound: col("number") / 1000 > bound)
    bucket = when(expr(_IS_HISTOGRAM), size(exceeded_bounds))
    return mapped_lines.groupBy(*keys, "buckets", bucket.alias("bucket")).agg(
        *partial_aggregates()
    )


def aggregate_timer_buckets(mapped_lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply :func:`aggregate_by_bucket` to the timers whose mapping rule defines buckets."""
    return aggregate_by_bucket(mapped_lines.where(_IS_HISTOGRAM), keys)


def cumulative_buckets(bucket_aggs: DataFrame) -> DataFrame:
    """Return cumulative counts per timer series and bucket, including empty buckets.

    The last bucket has no upper bound.
    """
    series_keys = ["exporter", "metric", "labels"]
    return (
        _build_histograms(bucket_aggs, series_keys)
        .select("*", posexplode_outer("counts").alias("index", "cumulative_count"))
        .select(
            *series_keys,
            (col("index") + 1).alias("bucket_no"),
            get("buckets", "index").alias("upper_bound"),
            "cumulative_count",
            col("observations").alias("total_count"),
            (col("total") / 1000).alias("total_seconds"),
        )
    )


def bucket_quantiles(bucket_aggs: DataFrame) -> DataFrame:
    """Estimate p50 and p95 across all exporters by interpolating within buckets."""
    return _build_histograms(bucket_aggs, ["metric", "labels"]).select(
        "metric",
        "labels",
        "observations",
        _interpolate_quantile(Decimal("0.5")).alias("p50_seconds"),
        _interpolate_quantile(Decimal("0.95")).alias("p95_seconds"),
    )


def task_duration_quantiles(lines: DataFrame) -> DataFrame:
    """Compute approximate duration percentiles for each task from raw timer lines."""
    candidates = lines.where(col("raw_line").startswith(_TASK_TIMER.partition("*")[0]))
    seconds = col("number") / 1000
    return (
        parse_lines(candidates)
        .where((col("kind") == "ms") & name_matches(_TASK_TIMER))
        .groupBy(name_segment(3).alias("dag_id"), name_segment(4).alias("task_id"))
        .agg(
            F.count("*").alias("observations"),
            F.max(seconds).alias("max_seconds"),
            *percentiles(seconds, p50_seconds=0.5, p95_seconds=0.95, p99_seconds=0.99),
        )
    )


def _build_histograms(bucket_aggs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key with an array of cumulative ``counts``.

    The list collected for each key is bounded: it holds at most one entry per bucket.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("observations", "total")]

    def cumulative_count(bucket: Column) -> Column:
        counts = F.filter("filled", lambda entry: entry["bucket"] <= bucket)[
            "observations"
        ]
        return reduce(counts, lit(0).cast("bigint"), lambda acc, count: acc + count)

    return (
        bucket_aggs.where("bucket IS NOT NULL")
        .groupBy(*keys, "buckets", "bucket")
        .agg(*sum_exprs)
        .groupBy(*keys, "buckets")
        .agg(collect_list(struct("bucket", "observations")).alias("filled"), *sum_exprs)
        .withColumn(
            "counts", transform(sequence(lit(0), size("buckets")), cumulative_count)
        )
    )


def _interpolate_quantile(quantile: Decimal) -> Column:
    """Estimate a quantile by linear interpolation within its bucket.

    The rank is a decimal so that rounding cannot push a rank on a boundary into the next bucket.
    """
    rank = col("observations") * quantile
    bucket = size(F.filter("counts", lambda count: count < rank))
    lower_bound, count_below = (
        zeroifnull(get(column, bucket - 1)) for column in ("buckets", "counts")
    )
    fraction = (rank - count_below).cast("double") / (
        get("counts", bucket) - count_below
    )
    estimate = lower_bound + (get("buckets", bucket) - lower_bound) * fraction
    return coalesce(estimate, element_at("buckets", -1))
