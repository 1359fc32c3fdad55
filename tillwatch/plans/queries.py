"""End-to-end jobs and failure simulations over a directory of input tables, in scratch space."""

from contextlib import suppress
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwatch.functions.columns import map_lookup
from tillwatch.logs import store as logs
from tillwatch.logs.collecting import get_storable_lines
from tillwatch.metrics import samples
from tillwatch.metrics.ranges import SERIES
from tillwatch.operators.joins import union_all
from tillwatch.plans.daily import DailyRun
from tillwatch.plans.monitoring import MonitoredDailyRun, MonitoringRun
from tillwatch.retail.staging import KEYED_SOURCE_CONFIG
from tillwatch.retail.warehouse import (
    OUTPUT_SCHEMA,
    Warehouse,
    create_scratch_warehouse,
)
from tillwatch.sources.inputs import (
    SCHEMAS,
    input_path,
    get_max_timestamp,
    ensure_parallelism,
    read_input,
)
from tillwatch.sources.retention import run_audited_retention
from tillwatch.sources.scratch import scratch_folder

_BUILD_EVENT_SCHEMA = (
    "eventType string, eventTime timestamp, run struct<runId string>, job struct<name string>, "
    "inputs array<struct<name string>>, "
    "outputs array<struct<outputFacets struct<outputStatistics struct<rowCount bigint>>>>"
)


class SimulatedCrash(BaseException):
    """Simulates a process crash. Like ``SystemExit``, it is never retried."""


def slo_monitoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full monitoring job on the raw metric lines and return its outbox messages."""
    monitoring = MonitoringRun(spark, scratch_folder(spark, "monitoring"))
    monitoring.run(read_input(spark, data_dir, "statsd_lines"))
    return monitoring.outbox.messages().drop("color")


def store_space_reclaim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report logs and samples kept, hidden and deleted by three hourly retention runs, per day."""
    logs_df = read_input(spark, data_dir, "container_logs")
    samples_df = read_input(spark, data_dir, "metric_samples")
    log_table = logs.LogStore(spark, scratch_folder(spark, "log-store")).lines
    log_table.append(get_storable_lines(ensure_parallelism(logs_df)))
    sample_store = samples.SampleStore(spark, scratch_folder(spark, "samples"))
    sample_store.add(samples_df)

    def get_hourly_run_times(df: DataFrame, time_col: str) -> list[datetime]:
        now = get_max_timestamp(df, time_col)
        return [now + timedelta(hours=hours) for hours in range(3)]

    sample_keys = [*SERIES, "scraped_at"]
    sample_run_times = get_hourly_run_times(samples_df, "scraped_at")
    audits = {
        "logs": run_audited_retention(
            log_table,
            ["log_id"],
            "log_time",
            logs.RETENTION,
            get_hourly_run_times(logs_df, "received_at"),
        ),
        "metrics": run_audited_retention(
            sample_store.table,
            sample_keys,
            "scraped_at",
            samples.RETENTION,
            sample_run_times,
        ),
    }
    return union_all(
        audit_df.select(lit(name).alias("store_name"), "*")
        for name, audit_df in audits.items()
    )
