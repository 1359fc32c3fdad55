"""Log dashboard panels over labelled lines. Only the two log list panels tolerate duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    dense_rank,
    desc,
    lit,
    spark_partition_id,
)

from tillwatch.functions.columns import explode_records, make_struct
from tillwatch.functions.times import HOUR, MINUTE
from tillwatch.operators.ranking import top_rows
from tillwatch.operators.sliding import sliding_totals

RATE_SECONDS = 5 * MINUTE
MAX_LINES = 1000
TOP_CONTAINERS = 10
_SHARDS = 256

# Levels shown in the error stream, and containers that have their own tail panel.
ALARMING_LEVELS = ("ERROR", "WARN", "CRITICAL", "FATAL")
WATCHED_CONTAINERS = (
    "fmcg-clickhouse",
    "fmcg-kafka",
    "gov-airflow-scheduler",
    "gov-openmetadata-server",
)


def count_by_project(
    lines: DataFrame, step_seconds: int = MINUTE, **measures: Column
) -> DataFrame:
    """Compute line counts and additive ``measures`` per project in a five-minute sliding window."""
    measures = {"lines": count("*"), **measures}
    return sliding_totals(
        _filter_project_lines(lines),
        ["project"],
        "log_time",
        RATE_SECONDS,
        step_seconds,
        **measures
    )


def volume_by_project(lines: DataFrame, step_seconds: int = MINUTE) -> DataFrame:
    """Compute lines per second by project over a five-minute sliding window."""
    counts = count_by_project(lines, step_seconds)
    return counts.withColumn("lines_per_second", col("lines") / RATE_SECONDS)


def error_rate_by_service(lines: DataFrame, step_seconds: int = MINUTE) -> DataFrame:
    """Compute ERROR lines per second by service over a five-minute sliding window."""
    errors = lines.where("level = 'ERROR'").fillna({"service": ""})
    counts = sliding_totals(
        errors, ["service"], "log_time", RATE_SECONDS, step_seconds, errors=count("*")
    )
    return counts.withColumn("errors_per_second", col("errors") / RATE_SECONDS)


def level_distribution(lines: DataFrame, step_seconds: int = 5 * MINUTE) -> DataFrame:
    """Compute the log level distribution of project lines over a one-hour sliding window."""
    counts = _hourly_line_counts(lines.fillna({"level": ""}), "level", step_seconds)
    total_lines = F.sum("lines").over(Window.partitionBy("eval_time"))
    return counts.withColumn("share", col("lines") / total_lines)


def top_containers(lines: DataFrame, step_seconds: int = 5 * MINUTE) -> DataFrame:
    """Return the top ten project containers by line count over a one-hour sliding window."""
    counts = _hourly_line_counts(lines, "container", step_seconds)
    ranked_df = top_rows(
        counts, ["eval_time"], [desc("lines"), "container"], TOP_CONTAINERS
    )
    return ranked_df.select("eval_time", "position", "container", "lines")


def error_stream(lines: DataFrame, limit: int = MAX_LINES) -> DataFrame:
    """Return the latest errors and warnings across services, prefixed with the container name."""
    formatted = concat(lit("["), "container", lit("] "), "line")
    return _get_latest_lines(
        lines.where(col("level").isin(*ALARMING_LEVELS)), [], limit
    ).select("position", "log_id", "log_time", "level", formatted.alias("formatted"))


def container_tails(
    lines: DataFrame,
    containers: Sequence[str] = WATCHED_CONTAINERS,
    limit: int = MAX_LINES,
) -> DataFrame:
    """Return the latest lines for each container in ``containers``."""
    return _get_latest_lines(
        lines.where(col("container").isin(*containers)), ["container"], limit
    ).select("container", "position", "log_id", "log_time", "level", "line")


def label_values(lines: DataFrame) -> DataFrame:
    """Return the dashboard filter options: projects, their services, and log levels."""
    filter_options = explode_records(
        make_struct(label="project", within_project="", label_value=col("project")),
        make_struct(
            label="service", within_project=col("project"), label_value=col("service")
        ),
        make_struct(label="level", within_project="", label_value=col("level")),
    )
    return (
        lines.groupBy("project", "service", "level")
        .count()
        .select(filter_options, "count")
        .where("label_value != ''")
        .groupBy("label", "within_project", "label_value")
        .agg(F.sum("count").alias("lines"))
    )


def _filter_project_lines(lines: DataFrame) -> DataFrame:
    return lines.where("project IS NOT NULL")


def _hourly_line_counts(lines: DataFrame, label: str, step_seconds: int) -> DataFrame:
    return sliding_totals(
        _filter_project_lines(lines),
        [label],
        "log_time",
        HOUR,
        step_seconds,
        lines=count("*"),
    )


def _get_latest_lines(lines: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Return the latest ``limit`` distinct lines per key.

    Duplicates share a dense rank, so each task can select its latest lines before shuffling text.
    """
    order_by = [desc("log_time"), desc("log_id")]
    shard_window = Window.partitionBy(*keys, "shard").orderBy(*order_by)
    candidates = (
        lines.select("log_id", "log_time", "container", "level", "line")
        .withColumn("shard", spark_partition_id() % _SHARDS)
        .withColumn("place", dense_rank().over(shard_window))
        .where(col("place") <= limit)
    )
    return top_rows(candidates.drop("shard", "place").distinct(), keys, order_by, limit)
