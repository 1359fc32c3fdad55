"""Monitoring pipeline that turns raw metric lines into alert notifications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, split_part, when, zeroifnull

from tillwatch.alerts.evaluation import alerts_to_spans
from tillwatch.alerts.from_lines import LINE_LABELS, store_alerts_from_lines
from tillwatch.alerts.notifying import Outbox
from tillwatch.alerts.settings import DEFAULT_SETTINGS, AlertingSettings
from tillwatch.metrics.mapping import standard_mappings
from tillwatch.metrics.statsd import find_dropped_names, parse_lines
from tillwatch.operators.joins import union_all
from tillwatch.plans.daily import DailyRun
from tillwatch.sources.tables import StoredTable
from tillwatch.workflows.reporting import metric_lines


class MonitoringRun:
    """Maintains the ``dropped``, ``alerts`` and ``outbox`` tables under one folder."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        alerting: AlertingSettings = DEFAULT_SETTINGS,
    ):
        self.dropped = StoredTable(spark, f"{folder}/dropped")
        self.alerts = StoredTable(spark, f"{folder}/alerts")
        self.outbox = Outbox(spark, f"{folder}/outbox", alerting.routing)
        self._rules = alerting.rules

    def run(self, lines: DataFrame, mappings: DataFrame | None = None) -> None:
        """Count dropped lines, then store and route the alerts.

        Rerunning with additional lines matches a single run over all of them, without duplicates.
        """
        if mappings is None:
            mappings = standard_mappings(lines.sparkSession)
        self.dropped.replace(find_dropped_names(lines, mappings))
        store_alerts_from_lines(self.alerts, lines, self._rules)
        self.outbox.route(alerts_to_spans(self.alerts.read(), LINE_LABELS))


class MonitoredDailyRun:
    """Wraps a daily run with metrics and alerting so that failures trigger a notification."""

    def __init__(
        self,
        daily: DailyRun,
        workflow: str = "daily_run",
        alerting: AlertingSettings = DEFAULT_SETTINGS,
    ):
        warehouse = daily.warehouse
        self.daily, self._workflow = daily, workflow
        self.lines = warehouse.table("metric_lines")
        self.monitoring = MonitoringRun(
            warehouse.spark, f"{warehouse.folder}/monitoring", alerting
        )

    def run(self, **options) -> None:
        """Call :meth:`DailyRun.run`, then store its metrics and evaluate alerts even if it fails."""
        try:
            self.daily.run(**options)
        finally:
            self.lines.replace(
                metric_lines(self.daily.state.attempts(self._workflow), "tillwatch")
            )
            self.monitoring.run(self.lines.read())

    def outcome(self, failure_rule: str = "AirflowDagFailed") -> DataFrame:
        """Summarise the run from its stored metric lines, with the first failure notification."""
        name = col("raw_name")
        time = col("received_at")
        run_end = when(name.startswith("airflow.dagrun.duration."), time)
        successes = F.sum(when(name == "airflow.ti.successes", col("number")))
        sources = [
            parse_lines(self.lines.read()),
            self.daily.state.steps().where("status = 'failed'"),
            self.monitoring.outbox.messages().where(col("alertname") == failure_rule),
        ]
        return union_all(sources).select(
            split_part(max_by(name, run_end), lit("."), lit(4)).alias("run_state"),
            F.max("step").alias("failed_step"),
            zeroifnull(successes).cast("int").alias("steps_succeeded"),
            F.max(run_end).alias("ended_at"),
            *(
                min_by(column, "sent_at").alias(column)
                for column in ("title", "receiver", "sent_at")
            ),
        )
