"""Alert queries over a directory of input tables. Queries that write results use scratch space."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.alerts import episodes
from tillwatch.alerts.evaluation import (
    ANNOTATIONS,
    evaluate_and_store_alerts,
    build_state_timeline,
)
from tillwatch.alerts.from_lines import store_alerts_from_lines
from tillwatch.alerts.notifying import (
    Outbox,
    compute_delivery_delays,
    build_member_report,
)
from tillwatch.alerts.rendering import render_message_bodies
from tillwatch.alerts.settings import DEFAULT_SETTINGS
from tillwatch.alerts.silences import SilencedRouting
from tillwatch.sources.inputs import read_input
from tillwatch.sources.scratch import scratch_folder
from tillwatch.sources.tables import StoredTable


def _read_alert_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return episodes.alert_spans(read_input(spark, data_dir, "alert_posts"))


def alert_rules_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each of the four service-level rules fired and resolved on scraped samples."""
    table = StoredTable(spark, scratch_folder(spark, "alerts"))
    evaluate_and_store_alerts(table, read_input(spark, data_dir, "metric_samples"))
    return table.read().drop(*ANNOTATIONS)


def alert_state_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value and state of the two warning rules at each evaluation time."""
    warning_rules = DEFAULT_SETTINGS.rules.only(lambda rule: rule.severity == "warning")
    return build_state_timeline(
        read_input(spark, data_dir, "metric_samples"), warning_rules
    )


def slo_alerts_from_statsd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts that fire on exact event counts from raw StatsD lines."""
    table = StoredTable(spark, scratch_folder(spark, "alerts"))
    store_alerts_from_lines(table, read_input(spark, data_dir, "statsd_lines"))
    return table.read().drop("fired_value", *ANNOTATIONS)


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize posted alerts into episodes that end on resolution or timeout."""
    return episodes.episodes(_read_alert_spans(spark, data_dir))


def alert_inhibition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how long each warning is inhibited by critical alerts of the same name."""
    return episodes.inhibition(_read_alert_spans(spark, data_dir))


def alert_routing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active groups at five-minute intervals, with their members, receiver and timings."""
    return episodes.get_active_groups(_read_alert_spans(spark, data_dir))


def alert_group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per active alert every five minutes, for groups too large for one string."""
    return episodes.get_group_members(_read_alert_spans(spark, data_dir))


def alert_message_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rendered message text for each episode."""
    return render_message_bodies(_read_alert_spans(spark, data_dir))


def alert_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route posted alerts to the outbox and return the firing, repeat and resolved messages."""
    outbox = Outbox(spark, scratch_folder(spark, "outbox"))
    outbox.route(_read_alert_spans(spark, data_dir))
    return outbox.messages().drop("firing_alerts")


def alert_message_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's alerts, including those that ended while their group kept firing."""
    outbox = Outbox(spark, scratch_folder(spark, "outbox"))
    return build_member_report(outbox.route(_read_alert_spans(spark, data_dir)))


def alert_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that are still sent when maintenance windows mute matching alerts."""
    routing = SilencedRouting(spark, scratch_folder(spark, "silenced"))
    routing.run(
        *(read_input(spark, data_dir, table) for table in ("alert_posts", "silences"))
    )
    return routing.messages()


def alert_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each episode's delay from grouping and inhibition, or null if never reported."""
    return compute_delivery_delays(_read_alert_spans(spark, data_dir))
