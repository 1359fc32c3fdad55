"""Correlate log lines with alerts and failed tasks.

Both jobs are range joins where both sides grow with the platform, so neither materializes the
matching row pairs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    lead,
    max_by,
    regexp_extract,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from tillwatch.functions.columns import explode_records, make_struct
from tillwatch.functions.times import MICROS, MINUTE
from tillwatch.operators.covering import aggregate_covering
from tillwatch.operators.joins import lookup_join, union_all
from tillwatch.operators.running import running
from tillwatch.operators.spans import split_at_blocks
from tillwatch.sources.scratch import materialize

CONTEXT_SECONDS = 5 * MINUTE
GRACE_PERIOD_SECONDS = MINUTE

# Prefix of the DAG id in scheduler log lines.
WORKFLOW_MARKER = "dag_id="

_ATTEMPT_KEYS = ["attempt_id", "dag_id", "task_id"]


def with_preceding_errors(
    alerts: DataFrame, lines: DataFrame, lookback_seconds: int = CONTEXT_SECONDS
) -> DataFrame:
    """Add each alert's count of preceding ERROR lines and the container that logged the most.

    The lookback window is ``(starts_at - lookback_seconds, starts_at]``.
    """
    lookback_micros = lookback_seconds * MICROS
    block_bits = lookback_micros.bit_length()
    alert_points = materialize(alerts.withColumn("point", unix_micros("starts_at")))
    error_count = col("recent_errors")
    error_stats = aggregate_covering(
        _recent_error_counts(lines, lookback_micros, 2**block_bits),
        alert_points,
        block_bits,
        error_lines=(F.sum, error_count),
        loudest=(F.min, make_struct(rank=-error_count, name=col("container_name"))),
    )
    return lookup_join(alert_points, error_stats, ["point"]).select(
        *alerts.columns,
        zeroifnull("error_lines").alias("error_lines"),
        col("loudest.name").alias("top_container"),
    )


def failed_attempt_evidence(task_runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Summarize the log lines for each failed attempt's DAG, from its start to a minute past its end.

    Attempt boundaries are unioned with the lines that mention the DAG, and running totals are
    computed in reverse time order. The counts are the difference between the two boundaries' totals.
    """
    dag_lines = lines.where(col("line").contains(WORKFLOW_MARKER)).select(
        regexp_extract("line", rf"{WORKFLOW_MARKER}(\w*)", 1).alias("dag_id"),
        unix_micros("log_time").alias("at"),
        "log_id",
        col("level").eqNullSafe("ERROR").alias("is_error"),
    )
    is_error = col("is_error")
    weight = col("weight")
    reverse_totals = running(
        union_all([materialize(dag_lines), _failed_attempt_boundaries(task_runs)]),
        ["dag_id"],
        -col("at"),
        10 * MINUTE * MICROS,
        lines_ahead=(F.sum, isnotnull("log_id").cast("int")),
        errors_ahead=(F.sum, when(is_error, 1).otherwise(0)),
        next_error=(F.min, when(is_error, struct("at", "log_id"))),
    )
    error_count = F.sum(weight * col("errors_ahead"))
    return (
        reverse_totals.where("attempt_id IS NOT NULL")
        .groupBy(*_ATTEMPT_KEYS)
        .agg(
            F.sum(weight * col("lines_ahead")).alias("lines"),
            error_count.alias("error_lines"),
            when(error_count > 0, max_by("next_error.log_id", weight)).alias(
                "first_error_log_id"
            ),
        )
    )


def _recent_error_counts(
    lines: DataFrame, lookback_micros: int, block_size: int
) -> DataFrame:
    """Return the spans over which each container's rolling error count is constant.

    A line counts for ``lookback_micros`` starting at its timestamp. That span is split at block
    boundaries so that each block can be aggregated independently.
    """
    log_micros = unix_micros("log_time")
    error_spans = lines.where("level = 'ERROR'").select(
        "container_name",
        log_micros.alias("span_start"),
        (log_micros + lookback_micros).alias("span_end"),
    )
    deltas = explode_records(
        make_struct(at=col("span_start"), change=1),
        make_struct(at=col("span_end"), change=-1),
    )
    block_window = Window.partitionBy("container_name", "block").orderBy("at")
    return (
        split_at_blocks(error_spans, block_size)
        .select("container_name", "block", deltas)
        .groupBy("container_name", "block", "at")
        .agg(F.sum("change").alias("change"))
        .select(
            "container_name",
            col("at").alias("span_start"),
            lead("at").over(block_window).alias("span_end"),
            F.sum("change").over(block_window).alias("recent_errors"),
        )
        .where("recent_errors > 0")
    )


def _failed_attempt_boundaries(task_runs: DataFrame) -> DataFrame:
    """Emit start (weight 1) and end (-1) rows, or one weight-0 row if there is no valid range."""
    start = unix_micros("started_at")
    stop = unix_micros("ended_at") + (GRACE_PERIOD_SECONDS * MICROS + 1)
    boundaries = when(
        start < stop,
        array(make_struct(at=start, weight=1), make_struct(at=stop, weight=-1)),
    ).otherwise(array(make_struct(at=unix_micros("scheduled_at"), weight=0)))
    return task_runs.where("task_state = 'failed'").select(
        *_ATTEMPT_KEYS, inline(boundaries)
    )
