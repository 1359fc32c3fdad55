"""Evaluate alert rules directly on raw metric lines.

A scraped counter needs two samples to show an increase, so it misses a DAG's first failure. This
module counts the events instead. Evaluation stops five minutes after an exporter's last line.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    least,
    lit,
    substring_index,
    timestamp_micros,
    unix_micros,
    when,
)

from tillwatch.alerts.evaluation import (
    get_evaluated_ranges,
    build_fired_alerts,
    store_alerts,
)
from tillwatch.alerts.rules import RuleGroup
from tillwatch.alerts.settings import DEFAULT_SETTINGS
from tillwatch.functions.columns import (
    first_match,
    map_lookup,
    with_columns_computed_once,
)
from tillwatch.functions.times import MICROS, MINUTE, add_seconds, slot_ceil, slot_floor
from tillwatch.metrics.mapping import name_matches
from tillwatch.metrics.ranges import BLOCK_SLOTS, STEP_SECONDS
from tillwatch.metrics.statsd import parse_lines
from tillwatch.operators.joins import lookup_join, union_all
from tillwatch.operators.running import running
from tillwatch.operators.spans import chain_spans, of_first, aggregate_per_position
from tillwatch.sources.scratch import materialize
from tillwatch.sources.tables import StoredTable

LINE_LABELS = ["exporter", "dag_id"]
LINGER_SECONDS = 5 * MINUTE

# Metric name pattern and StatsD type for each kind of event. The wildcard matches the DAG ID.
_EVENTS = {
    "failed_runs": ("airflow.dagrun.duration.failed.*", "ms"),
    "successful_runs": ("airflow.dagrun.duration.success.*", "ms"),
    "failed_tasks": ("airflow.ti.failures", "c"),
    "successful_tasks": ("airflow.ti.successes", "c"),
}

# Signals available from metric lines: event counts over a trailing range, and cumulative totals.
_RANGE_SIGNALS = {"failed_runs", "failed_tasks", "successful_tasks"}
_CUMULATIVE_SIGNALS = {"run_seconds", "successful_runs"}


def alerts_from_lines(
    lines: DataFrame, rules: RuleGroup = DEFAULT_SETTINGS.rules
) -> DataFrame:
    """Return one row per fired alert, with the value that triggered it in ``fired_value``.

    Rules that need signals unavailable from metric lines, such as ``up``, are skipped.
    """
    range_rules = rules.only(lambda rule: rules.signals_of(rule) <= _RANGE_SIGNALS)
    cumulative_rules = rules.only(
        lambda rule: rules.signals_of(rule) <= _CUMULATIVE_SIGNALS
    )
    if not range_rules.rules and not cumulative_rules.rules:
        raise ValueError("none of the rules can be evaluated on metric lines")

    events = materialize(_events_per_slot(lines, range_rules))
    outcomes = union_all(
        evaluate(events, group)
        for evaluate, group in [
            (_evaluate_range_rules, range_rules),
            (_evaluate_cumulative_rules, cumulative_rules),
        ]
        if group.rules
    )
    last_slot = slot_floor(
        add_seconds(F.max("last_seen"), LINGER_SECONDS), STEP_SECONDS
    )
    horizons = events.groupBy("exporter").agg((last_slot + 1).alias("horizon"))

    # A breached outcome spans its validity period; any other outcome ends the preceding breach.
    slot = col("slot")
    end = when(col("breached"), least("valid_until", "horizon")).otherwise(slot)
    spans = (
        lookup_join(outcomes, horizons, ["exporter"])
        .where(slot < col("horizon"))
        .withColumns(
            {"span_start": slot, "span_end": end, "fired_value": col("rule_value")}
        )
    )
    breaches = chain_spans(
        spans, ["alertname", *LINE_LABELS], BLOCK_SLOTS, fired_value=of_first
    )
    return build_fired_alerts(breaches, LINE_LABELS, rules)


def store_alerts_from_lines(
    table: StoredTable, lines: DataFrame, rules: RuleGroup = DEFAULT_SETTINGS.rules
) -> None:
    """Store :func:`alerts_from_lines` output, replacing alerts from a subset of these lines."""
    evaluated_ranges = get_evaluated_ranges(lines, ["exporter"], "received_at", rules)
    store_alerts(table, alerts_from_lines(lines, rules), LINE_LABELS, evaluated_ranges)


def _events_per_slot(lines: DataFrame, range_rules: RuleGroup) -> DataFrame:
    """Aggregate events by the slots they count toward. Other lines only track exporter liveness."""
    kind = col("kind")
    is_event = isnotnull("signal")
    signal = first_match(
        ((kind == expected_kind) & name_matches(pattern), name)
        for name, (pattern, expected_kind) in _EVENTS.items()
    )
    dag_id = when(is_event & (kind == "ms"), substring_index("raw_name", ".", -1))
    ranges = {
        name: signal.seconds * MICROS
        for name, signal in range_rules.used_signals.items()
    }
    in_range_until = timestamp_micros(
        unix_micros("received_at") + map_lookup("signal", ranges)
    )
    return (
        with_columns_computed_once(
            parse_lines(lines).where("kind IS NOT NULL"), signal=signal
        )
        .groupBy(
            "exporter",
            "signal",
            dag_id.otherwise("").alias("dag_id"),
            when(is_event, slot_ceil("received_at", STEP_SECONDS)).alias("span_start"),
            (slot_floor(in_range_until, STEP_SECONDS) + 1).alias("span_end"),
        )
        .agg(
            F.sum(when(kind == "c", col("number")).otherwise(1)).alias("events"),
            F.sum("number").alias("total"),
            F.max("received_at").alias("last_seen"),
        )
    )


def _evaluate_range_rules(events: DataFrame, rules: RuleGroup) -> DataFrame:
    """Evaluate rules over trailing ranges and return the slots where they are breached."""
    signals = (
        F.sum(when(col("signal") == name, col("events")).otherwise(0)).alias(name)
        for name in rules.used_signals
    )
    slot = col("position")
    return (
        aggregate_per_position(
            events.where("span_start < span_end"), LINE_LABELS, BLOCK_SLOTS, *signals
        )
        .select(
            *LINE_LABELS,
            slot.alias("slot"),
            (slot + 1).alias("valid_until"),
            rules.outcomes()
        )
        .where("breached")
    )


def _evaluate_cumulative_rules(events: DataFrame, rules: RuleGroup) -> DataFrame:
    """Evaluate rules on running totals of successful runs, at each slot where the totals change."""
    slot = col("span_start")
    running_totals = running(
        events.where("signal = 'successful_runs'"),
        LINE_LABELS,
        slot,
        BLOCK_SLOTS,
        milliseconds=(F.sum, col("total")),
        successful_runs=(F.sum, col("events")),
    ).withColumn("run_seconds", col("milliseconds") / 1000)
    valid_until = lit(None).cast("bigint").alias("valid_until")
    return running_totals.select(
        *LINE_LABELS, slot.alias("slot"), valid_until, rules.outcomes()
    )
