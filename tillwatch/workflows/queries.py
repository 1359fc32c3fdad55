"""Workflow queries over a directory of input tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources.inputs import get_max_timestamp, read_input
from tillwatch.workflows import runs
from tillwatch.workflows.durations import predict_durations


def dag_run_slo_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each run against the five-minute duration limit and the 06:00 deadline."""
    return runs.build_run_slo_report(read_input(spark, data_dir, "task_runs"))


def workflow_slo_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling seven-day share of runs that met every SLO, per workflow and day."""
    return runs.compute_slo_attainment(dag_run_slo_report(spark, data_dir))


def task_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the runs recovered by retries and the time lost to failed attempts, per task."""
    return runs.build_retry_report(read_input(spark, data_dir, "task_runs"))


def failed_run_alert_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each failed run's alert as on time (within 30 seconds), late or missed."""
    posts = read_input(spark, data_dir, "alert_posts")
    return runs.compute_alert_latency(read_input(spark, data_dir, "task_runs"), posts)


def task_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the last week's successful attempts with durations predicted from earlier ones."""
    attempts = read_input(spark, data_dir, "task_runs")
    cutoff = get_max_timestamp(attempts, "scheduled_at") - timedelta(hours=168)
    return predict_durations(attempts, cutoff)
