"""Commands for metrics, alerting rules and notifications."""

from argparse import Namespace
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillwatch.alerts.evaluation import evaluate_and_store_alerts, alerts_to_spans
from tillwatch.alerts.notifying import Outbox
from tillwatch.alerts.router import PostRouter
from tillwatch.alerts.settings import DEFAULT_SETTINGS, AlertingSettings, parse_settings
from tillwatch.alerts.silences import SilencedRouting
from tillwatch.cli.arguments import (
    DELAY,
    FORMAT,
    OUTPUT,
    command,
    datetime_option,
    option,
    path,
    print_tombstoned_folders,
    read_rows,
)
from tillwatch.metrics.exporting import SeriesExporter
from tillwatch.metrics.mapping import standard_mappings
from tillwatch.metrics.ranges import LABELS
from tillwatch.metrics.samples import RETENTION, SampleStore
from tillwatch.plans.monitoring import MonitoringRun
from tillwatch.plans.run_state import RunState
from tillwatch.sources.tables import StoredTable
from tillwatch.workflows.reporting import metric_lines

SETTINGS = option(
    "--settings", "rules and routes of your own", type=Path, metavar="TOML"
)
MAPPINGS = path("--mappings", "mapping rules of your own", required=False)

_LINES = path("--lines", "raw metric lines")
_POSTS = path("--posts", "alerts as rule servers post them")
_SAMPLES = path("--samples", "scraped samples")


@command(_LINES, OUTPUT, MAPPINGS, FORMAT)
def export_metrics(spark: SparkSession, args: Namespace) -> None:
    """Map raw StatsD lines to labelled series, and publish their values and histograms."""
    lines = read_rows(spark, args.lines, "statsd_lines", args.format)
    SeriesExporter(spark, args.output).publish(lines, resolve_mappings(spark, args))


@command(
    _SAMPLES,
    OUTPUT,
    option("--keep-days", "the retention", type=float, default=RETENTION.days),
    datetime_option("--now", "the time from which the retention counts back"),
    DELAY,
    FORMAT,
)
def store_samples(spark: SparkSession, args: Namespace) -> None:
    """Add scraped samples to the date-partitioned store and remove expired samples."""
    store = SampleStore(spark, f"{args.output}/samples")
    store.add(read_rows(spark, args.samples, "metric_samples", args.format))
    now = args.now or datetime.now(UTC)
    store.maintain(now, timedelta(days=args.keep_days))
    print_tombstoned_folders(store.table, now, args)


@command(
    _SAMPLES,
    OUTPUT,
    option(
        "--route", "also write the alerts' messages to the outbox", action="store_true"
    ),
    SETTINGS,
    FORMAT,
)
def evaluate_rules(spark: SparkSession, args: Namespace) -> None:
    """Evaluate the SLO rules against scraped samples and store the alerts that fired."""
    settings = resolve_settings(args)
    alerts_table = StoredTable(spark, f"{args.output}/alerts")
    samples = read_rows(spark, args.samples, "metric_samples", args.format)
    evaluate_and_store_alerts(alerts_table, samples, settings.rules)
    if args.route:
        outbox = Outbox(spark, f"{args.output}/outbox", settings.routing)
        outbox.route(alerts_to_spans(alerts_table.read(), LABELS))


@command(_POSTS, OUTPUT, SETTINGS, FORMAT)
def route_alerts(spark: SparkSession, args: Namespace) -> None:
    """Group, inhibit and throttle posted alerts, and write their notifications to the outbox."""
    router = PostRouter(spark, args.output, resolve_settings(args).routing)
    router.take(read_rows(spark, args.posts, "alert_posts", args.format))


@command(_POSTS, path("--silences", "maintenance periods"), OUTPUT, SETTINGS, FORMAT)
def route_silenced(spark: SparkSession, args: Namespace) -> None:
    """Reroute all posted alerts, silencing those that match a maintenance window."""
    SilencedRouting(spark, args.output, resolve_settings(args).routing).run(
        read_rows(spark, args.posts, "alert_posts", args.format),
        read_rows(spark, args.silences, "silences", args.format),
    )


@command(_LINES, OUTPUT, SETTINGS, MAPPINGS, FORMAT)
def monitor(spark: SparkSession, args: Namespace) -> None:
    """Process raw StatsD lines, evaluate alerting rules and write notifications to the outbox."""
    monitoring = MonitoringRun(spark, args.output, resolve_settings(args))
    lines = read_rows(spark, args.lines, "statsd_lines", args.format)
    monitoring.run(lines, resolve_mappings(spark, args))


@command(path("--output", "the output folder of the daily run"), SETTINGS)
def monitor_runs(spark: SparkSession, args: Namespace) -> None:
    """Evaluate alerting rules against the daily run's attempt history and write notifications."""
    attempts = RunState(spark, f"{args.output}/runs").attempts(workflow="daily_run")
    monitoring = MonitoringRun(
        spark, f"{args.output}/monitoring", resolve_settings(args)
    )
    monitoring.run(metric_lines(attempts, exporter="tillwatch"))


COMMANDS = (
    export_metrics,
    store_samples,
    evaluate_rules,
    route_alerts,
    route_silenced,
    monitor,
    monitor_runs,
)


def resolve_settings(args: Namespace) -> AlertingSettings:
    """Load alerting rules and routes from the ``SETTINGS`` file, or return the defaults."""
    return (
        parse_settings(args.settings.read_text(encoding="utf-8"))
        if args.settings
        else DEFAULT_SETTINGS
    )


def resolve_mappings(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load metric mapping rules from the ``MAPPINGS`` path, or return the defaults."""
    if args.mappings:
        return read_rows(spark, args.mappings, "metric_mappings", args.format)
    return standard_mappings(spark)
