"""Parse raw container output into labelled log lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    substr,
    when,
    zeroifnull,
)

from tillwatch.functions.columns import any_of, first_match, with_columns_computed_once
from tillwatch.functions.times import HOUR, add_seconds, utc_date
from tillwatch.logs.envelopes import parse_envelope

# A container's logs are collected if its name contains one of these.
CONTAINER_ALLOWLIST = (
    "fmcg-clickhouse",
    "fmcg-kafka",
    "fmcg-kafka-connect",
    "fmcg-postgres",
    "fmcg-trino",
    "fmcg-grafana",
    "fmcg-prometheus",
    "fmcg-zookeeper",
    "gov-openmetadata-server",
    "gov-ingestion",
    "gov-airflow-webserver",
    "gov-airflow-scheduler",
    "gov-mysql",
    "gov-elasticsearch",
    "gov-prometheus",
    "gov-alertmanager",
    "gov-loki",
)

# Maps container name prefixes to projects.
PROJECTS = {"/fmcg-": "project-a", "/gov-": "project-b"}

# Log level keywords. The first case-insensitive match is used, even inside a longer word.
LEVEL_WORDS = "ERROR|WARN|INFO|DEBUG|FATAL|CRITICAL"

MAX_AGE_SECONDS = 168 * HOUR

LINE_SCHEMA = (
    "log_id bigint, log_time timestamp, log_date date, container string, project string, "
    "service string, compose_project string, compose_service string, stream string, "
    "level string, line string"
)
LINE_COLUMNS = [column.split()[0] for column in LINE_SCHEMA.split(", ")]


def with_outcome(raw_logs: DataFrame) -> DataFrame:
    """Add labels and an ``outcome`` to each raw row: ``stored``, or the reason it is dropped."""
    is_allowlisted = col("_is_listed")
    outcome = (
        when(~is_allowlisted, "not_listed")
        .when(~_is_valid_line(), "unreadable")
        .when(_is_debug(), "debug_log_filtered")
        .when(_is_too_old(), "too_old")
        .otherwise("stored")
    )
    flagged_logs = with_columns_computed_once(raw_logs, _is_listed=_is_listed())
    parsed_logs = parse_envelope(flagged_logs, when(is_allowlisted, col("envelope")))
    return _with_labels(parsed_logs).withColumn("outcome", outcome).drop("_is_listed")


def parse_unique_lines(raw_logs: DataFrame, *columns: str) -> DataFrame:
    """Return distinct ``log_id`` and ``columns`` for valid lines from allowlisted containers."""
    return _parse_valid_lines(raw_logs).select("log_id", *columns).distinct()


def get_storable_lines(raw_logs: DataFrame, *columns: str) -> DataFrame:
    """Return distinct ``log_id`` and ``columns`` (default: all) for lines the store would keep.

    Only the selected columns are shuffled for deduplication, and downstream filters on them are
    pushed below the shuffle.
    """
    return (
        get_accepted_lines(raw_logs)
        .select("log_id", *(columns or LINE_COLUMNS[1:]))
        .distinct()
    )


def get_accepted_lines(raw_logs: DataFrame) -> DataFrame:
    """Return the lines that pass the store's filters, without deduplicating them."""
    return _parse_valid_lines(raw_logs).where(~_is_debug() & ~_is_too_old())


def count_outcomes(raw_logs: DataFrame) -> DataFrame:
    """Count lines, duplicates and envelope bytes per container and outcome, over all raw rows."""
    envelope_size = zeroifnull(octet_length("envelope")).alias("bytes")
    return (
        with_outcome(raw_logs)
        .groupBy("log_id", "container_name", "outcome", envelope_size)
        .count()
        .groupBy("container_name", "outcome")
        .agg(
            count("*").alias("lines"),
            F.sum(col("count") - 1).alias("extra_copies"),
            F.sum("bytes").alias("envelope_bytes"),
        )
    )


def _parse_valid_lines(raw_logs: DataFrame) -> DataFrame:
    return _with_labels(
        parse_envelope(raw_logs.where(_is_listed()), col("envelope")).where(
            _is_valid_line()
        )
    )


def _with_labels(parsed_logs: DataFrame) -> DataFrame:
    name = col("container_name")
    level = regexp_extract("line", f"(?i){LEVEL_WORDS}", 0)
    return with_columns_computed_once(parsed_logs, level=level).withColumns(
        {
            "level": nullif("level", lit("")),
            "log_date": utc_date("log_time"),
            "container": coalesce(_extract_suffix("/", name), name),
            "project": first_match(
                (name.startswith(p), label) for p, label in PROJECTS.items()
            ),
            "service": coalesce(
                *(_extract_suffix(prefix, name) for prefix in PROJECTS)
            ),
        }
    )


def _extract_suffix(prefix: str, name: Column) -> Column:
    return when(name.startswith(prefix), substr(name, lit(len(prefix) + 1)))


def _is_listed() -> Column:
    name = col("container_name")
    return any_of(name.contains(allowed_name) for allowed_name in CONTAINER_ALLOWLIST)


def _is_valid_line() -> Column:
    return isnotnull("line") & isnotnull("log_time")


def _is_debug() -> Column:
    return col("level").eqNullSafe("DEBUG")


def _is_too_old() -> Column:
    return col("log_time") < add_seconds("received_at", -MAX_AGE_SECONDS)
