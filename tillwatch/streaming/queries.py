"""Streaming queries over a directory of input tables.

Each query replays its input table through a job in a scratch directory, restarts the job once
halfway through, and returns the final output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when, xxhash64

from tillwatch.functions.columns import ColumnOrName
from tillwatch.functions.times import DAY, add_seconds
from tillwatch.sources.inputs import read_input
from tillwatch.sources.scratch import scratch_folder
from tillwatch.streaming.alerts import AlertRouter, AlertStates, SloMonitoring
from tillwatch.streaming.jobs import StreamJob
from tillwatch.streaming.lineage import CurrentLineage
from tillwatch.streaming.logs import LogCollection, LogIntake, LogRates
from tillwatch.streaming.metrics import SeriesUpdates
from tillwatch.streaming.replay import replay
from tillwatch.streaming.sales import FeedStaging, HourlySales


def _replay_and_read(
    job: StreamJob, data_dir: str, arrival: ColumnOrName = "received_at"
) -> DataFrame:
    replay(job, read_input(job.spark, data_dir, job.input_table), arrival)
    return job.read()


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream logs into the date-partitioned store and return the stored lines."""
    return _replay_and_read(
        LogCollection(spark, scratch_folder(spark, "log-store")), data_dir
    )


def stream_log_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sliding five-minute line and error counts per project, including late lines."""
    return _replay_and_read(
        LogRates(spark, scratch_folder(spark, "log-rates")), data_dir
    )


def stream_log_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines, bytes and share of the collector's rate limit per container and minute."""
    return _replay_and_read(
        LogIntake(spark, scratch_folder(spark, "log-intake")), data_dir
    )


def stream_pos_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged POS feed, deduplicated by transaction ID."""
    return _replay_and_read(
        FeedStaging(spark, scratch_folder(spark, "feed-staging")), data_dir
    )


def stream_sales_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly sales by region and category, handling late and redelivered messages."""
    return _replay_and_read(
        HourlySales(spark, scratch_folder(spark, "hourly-sales")), data_dir
    )


def stream_statsd_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current value of every labelled series."""
    mappings = read_input(spark, data_dir, "metric_mappings")
    return _replay_and_read(
        SeriesUpdates(spark, scratch_folder(spark, "series"), mappings), data_dir
    )


def stream_lineage_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineage edges of each job's latest completed run."""
    return _replay_and_read(
        CurrentLineage(spark, scratch_folder(spark, "lineage")), data_dir
    )


def stream_alert_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four rules' state transitions between inactive, pending and firing."""
    job = AlertStates(spark, scratch_folder(spark, "alert-states"))
    return _replay_and_read(job, data_dir, arrival="scraped_at")


def stream_alert_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outbox notifications once all posts have arrived and every group has closed."""
    router = AlertRouter(spark, scratch_folder(spark, "router"))
    return _replay_and_read(router, data_dir).select(
        "alertname", "severity", "sent_at", "firing_alerts"
    )


def stream_slo_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four rules' notifications when about 5% of samples arrive a week late."""
    job = SloMonitoring(spark, scratch_folder(spark, "slo-monitoring"))
    is_late = xxhash64("metric", "scraped_at") % 20 == 0
    arrival = when(is_late, add_seconds("scraped_at", 7 * DAY)).otherwise(
        col("scraped_at")
    )
    return _replay_and_read(job, data_dir, arrival)
