"""Generate StatsD metrics for runs that no scheduler reports on, such as daily job runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    format_string,
    lit,
    unix_millis,
    when,
    xxhash64,
)

from tillwatch.functions.columns import map_lookup
from tillwatch.workflows.runs import build_run_slo_report

# StatsD counter increment to emit for a task attempt, keyed by its terminal state.
_COUNTERS = {"success": "airflow.ti.successes:1|c", "failed": "airflow.ti.failures:1|c"}


def metric_lines(attempts: DataFrame, exporter: str) -> DataFrame:
    """Build ``statsd_lines`` rows for the outcome and duration of each finished attempt and run."""
    task_timer = format_string("airflow.dag.%s.%s.duration", "dag_id", "task_id")
    attempt_lines = attempts.where(col("task_state").isin(*_COUNTERS)).withColumn(
        "raw_line",
        explode(
            array(map_lookup("task_state", _COUNTERS), _format_timer_line(task_timer))
        ),
    )
    run_timer = format_string("airflow.dagrun.duration.%s.%s", "run_state", "dag_id")
    finished_runs = build_run_slo_report(attempts).where("run_state != 'running'")
    return (
        finished_runs.select(
            "run_id", "ended_at", _format_timer_line(run_timer).alias("raw_line")
        )
        .unionByName(attempt_lines, allowMissingColumns=True)
        .where("ended_at IS NOT NULL AND raw_line IS NOT NULL")
        .select(
            xxhash64("attempt_id", "run_id", "raw_line").alias("line_id"),
            lit(exporter).alias("exporter"),
            col("ended_at").alias("received_at"),
            "raw_line",
        )
    )


def _format_timer_line(metric_name: Column) -> Column:
    """Format a StatsD timer line, or return null if the duration is null or negative."""
    duration_ms = unix_millis("ended_at") - unix_millis("started_at")
    return when(duration_ms >= 0, format_string("%s:%d|ms", metric_name, duration_ms))
