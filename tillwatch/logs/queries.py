"""Log queries over a directory of input tables. Any required store is built in scratch space."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwatch.alerts.episodes import alert_spans
from tillwatch.functions.strict_json import may_contain
from tillwatch.functions.times import MINUTE
from tillwatch.logs import collecting, evidence, levels, messages, panels, search
from tillwatch.logs.dashboard import refresh_dashboard, refresh_series
from tillwatch.logs.store import LogStore
from tillwatch.operators.joins import union_all
from tillwatch.sources.inputs import get_max_timestamp, ensure_parallelism, read_input
from tillwatch.sources.scratch import scratch_folder


def _read_raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "container_logs")


def _read_storable_lines(
    spark: SparkSession, data_dir: str, *columns: str, wanted: Sequence[str] = ()
) -> DataFrame:
    """Read the lines eligible for storage. Lines without a ``wanted`` substring may be skipped."""
    raw_df = _read_raw_logs(spark, data_dir)
    raw_df = (
        raw_df.where(may_contain("envelope", *wanted))
        if wanted
        else ensure_parallelism(raw_df)
    )
    return collecting.get_storable_lines(raw_df, *columns)


def _read_parsed_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return collecting.parse_unique_lines(
        ensure_parallelism(_read_raw_logs(spark, data_dir)), *columns
    )


def _populate_store(spark: SparkSession, data_dir: str) -> LogStore:
    store = LogStore(spark, scratch_folder(spark, "log-store"))
    store.lines.append(_read_storable_lines(spark, data_dir))
    return store


def log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all container logs into a date-partitioned store and return the stored lines."""
    store = LogStore(spark, scratch_folder(spark, "log-store"))
    store.ingest(_read_raw_logs(spark, data_dir))
    return store.lines.read()


def log_drop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines by container and outcome (stored, or the drop reason)."""
    return collecting.count_outcomes(_read_raw_logs(spark, data_dir))


def log_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the values of all nine panels for the hour ending at the latest ``received_at``."""
    now = get_max_timestamp(_read_raw_logs(spark, data_dir), "received_at")
    output_dir = scratch_folder(spark, "log-dashboard")
    return refresh_dashboard(
        _populate_store(spark, data_dir), output_dir, now - timedelta(hours=1), now
    )


def log_dashboard_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both rate series: one hour in 15-second steps and 721 hours in 20-minute steps."""
    now = get_max_timestamp(_read_raw_logs(spark, data_dir), "received_at")
    store = _populate_store(spark, data_dir)
    return union_all(
        refresh_series(
            store,
            scratch_folder(spark, "log-series"),
            now - timedelta(hours=hours),
            now,
            step,
        ).select(lit(hours).alias("range_hours"), "*")
        for hours, step in {1: 15, 721: 20 * MINUTE}.items()
    )


def log_retention_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run store maintenance with 14-day retention and report lines deleted and retained per day."""
    now = get_max_timestamp(_read_raw_logs(spark, data_dir), "received_at")
    return _populate_store(spark, data_dir).maintain(now)


def log_range_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the last 721 hours of Kafka and ClickHouse logs for ``timeout`` or ``refused``."""
    now = get_max_timestamp(_read_raw_logs(spark, data_dir), "received_at")
    output_columns = ["log_time", "service", "level", "line"]
    search_terms = ["timeout", "refused"]
    return search.search(
        _read_storable_lines(
            spark, data_dir, "log_date", "project", *output_columns, wanted=search_terms
        ),
        now - search.MAX_RANGE,
        now,
        equal={"project": "project-a"},
        matching={"service": "kafka.*|clickhouse"},
        containing_any=search_terms,
    ).select("log_id", *output_columns)


def log_label_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projects, services and log levels available in the dashboard filters."""
    return panels.label_values(
        _read_storable_lines(spark, data_dir, "project", "service", "level")
    )


def panel_volume_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lines per second by project over a five-minute sliding window."""
    return panels.volume_by_project(
        _read_storable_lines(spark, data_dir, "log_time", "project")
    )


def panel_error_rate_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ERROR lines per second by service over a five-minute sliding window."""
    lines = _read_storable_lines(
        spark, data_dir, "log_time", "service", "level", wanted=["ERROR"]
    )
    return panels.error_rate_by_service(lines)


def panel_level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log level distribution over a one-hour sliding window."""
    return panels.level_distribution(
        _read_storable_lines(spark, data_dir, "log_time", "project", "level")
    )


def panel_top_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten containers by line count over a one-hour sliding window."""
    return panels.top_containers(
        _read_storable_lines(spark, data_dir, "log_time", "project", "container")
    )


def panel_error_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 1000 errors and warnings across all services."""
    raw_df = _read_raw_logs(spark, data_dir).where(
        may_contain("envelope", *panels.ALARMING_LEVELS)
    )
    return panels.error_stream(collecting.get_accepted_lines(raw_df))


def panel_container_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 1000 lines for each watched container."""
    return panels.container_tails(
        collecting.get_accepted_lines(_read_raw_logs(spark, data_dir))
    )


def log_level_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the collector's log levels with those found by whole-word matching."""
    return levels.audit_levels(
        _read_parsed_lines(spark, data_dir, "container_name", "level", "line")
    )


def log_level_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a level for each line in the last six days using a model trained on earlier lines."""
    cutoff = get_max_timestamp(
        _read_raw_logs(spark, data_dir), "received_at"
    ) - timedelta(hours=144)
    lines = _read_parsed_lines(spark, data_dir, "received_at", "level", "line")
    return levels.predict_levels(lines, cutoff)


def log_frequent_errors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that account for roughly 1% or more of all error lines."""
    return messages.find_frequent_errors(
        _read_storable_lines(spark, data_dir, "level", "line")
    )


def log_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine message templates and count their lines per service."""
    return messages.mine_templates(
        _read_storable_lines(spark, data_dir, "service", "line")
    )


def alert_error_log_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the error lines in the five minutes before each critical alert episode."""
    posts = read_input(spark, data_dir, "alert_posts").where("severity = 'critical'")
    episodes = alert_spans(posts).selectExpr(
        "alertname", "subject", "timestamp_micros(span_start) AS starts_at"
    )
    lines = _read_storable_lines(
        spark, data_dir, "log_time", "container_name", "level", wanted=["ERROR"]
    )
    return evidence.with_preceding_errors(episodes, lines)


def failed_task_log_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each failed task attempt, summarise the lines that mentioned its DAG while it ran."""
    lines = _read_storable_lines(
        spark, data_dir, "log_time", "level", "line", wanted=[evidence.WORKFLOW_MARKER]
    )
    return evidence.failed_attempt_evidence(
        read_input(spark, data_dir, "task_runs"), lines
    )
