"""Evaluate rules on scraped samples to produce values, states, state changes and fired alerts.

A *breach* is a maximal span of slots in which a rule's condition is true for one label set.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    lag,
    lit,
    nullif,
    struct,
    to_json,
    unix_micros,
    when,
)

from tillwatch.alerts.episodes import OPEN_END_MICROS
from tillwatch.alerts.routing import GROUP
from tillwatch.alerts.rules import RuleGroup
from tillwatch.alerts.settings import DEFAULT_SETTINGS
from tillwatch.functions.columns import is_true, explode_records, make_struct
from tillwatch.functions.times import add_seconds, slot_time
from tillwatch.metrics.ranges import BLOCK_SLOTS, LABELS, STEP_SECONDS, evaluate_signals
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.spans import chain_spans
from tillwatch.sources.scratch import materialize
from tillwatch.sources.tables import StoredTable

ANNOTATIONS = ["team", "project", "summary", "description", "runbook", "dashboard"]


def build_state_timeline(
    samples: DataFrame, rules: RuleGroup = DEFAULT_SETTINGS.rules
) -> DataFrame:
    """Return each rule's value, state and description for every evaluation with a non-null value."""
    return _with_states(_evaluate_rules(samples, rules), rules).select(
        "alertname",
        *LABELS,
        _slot_to_timestamp(col("slot")).alias("eval_time"),
        "rule_value",
        "alert_state",
        when(col("breached"), rules.described("rule_value")).alias("description"),
    )


def alerts_from_samples(
    samples: DataFrame, rules: RuleGroup = DEFAULT_SETTINGS.rules
) -> DataFrame:
    """Return one row per fired alert, with its timestamps, value and annotations."""
    return build_fired_alerts(_find_breaches(samples, rules), LABELS, rules)


def get_state_changes(
    samples: DataFrame, rules: RuleGroup = DEFAULT_SETTINGS.rules
) -> DataFrame:
    """Return all inactive/pending/firing transitions, including those after the last sample."""
    return get_state_changes_with_values(samples, rules).drop("fired_value")


def get_state_changes_with_values(
    samples: DataFrame, rules: RuleGroup = DEFAULT_SETTINGS.rules, **options
) -> DataFrame:
    """Return the :func:`get_state_changes` rows, with ``fired_value`` on transitions to firing.

    ``options`` are forwarded to :func:`evaluate_signals`.
    """
    start = col("span_start")
    end = col("span_end")
    firing_slot = start + rules.setting("hold_slots")
    changes = explode_records(
        make_struct(new_state="pending", slot=when(start < firing_slot, start)),
        make_struct(new_state="firing", slot=when(firing_slot < end, firing_slot)),
        make_struct(new_state="inactive", slot=end),
    )
    return (
        _find_breaches(samples, rules, **options)
        .select("alertname", *LABELS, "fired_value", changes)
        .where("slot IS NOT NULL")
        .select(
            "alertname",
            *LABELS,
            _slot_to_timestamp(col("slot")).alias("changed_at"),
            "new_state",
            when(col("new_state") == "firing", col("fired_value")).alias("fired_value"),
        )
    )


def build_fired_alerts(
    breaches: DataFrame, labels: Sequence[str], rules: RuleGroup
) -> DataFrame:
    """Convert breaches that exceed their rule's hold duration into annotated alerts."""
    start = col("span_start")
    end = col("span_end")
    firing_slot = start + rules.setting("hold_slots")
    return (
        breaches.where(firing_slot < end)
        .select(
            "alertname",
            rules.setting("severity").alias("severity"),
            *labels,
            _slot_to_timestamp(start).alias("active_at"),
            _slot_to_timestamp(firing_slot).alias("fired_at"),
            _slot_to_timestamp(end).alias("resolved_at"),
            "fired_value",
        )
        .withColumns(_annotation_columns(rules))
    )


def get_evaluated_ranges(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    rules: RuleGroup = DEFAULT_SETTINGS.rules,
) -> DataFrame:
    """Return the time range per key in which a breach can start when evaluating ``df``."""
    range_end = add_seconds(F.max(time_col), rules.memory_seconds)
    return df.groupBy(*keys).agg(
        F.min(time_col).alias("range_start"), range_end.alias("range_end")
    )


def store_alerts(
    table: StoredTable,
    alerts: DataFrame,
    labels: Sequence[str],
    evaluated_ranges: DataFrame,
) -> None:
    """Write ``alerts``, replacing stored alerts that started within ``evaluated_ranges``.

    The ranges come from :func:`get_evaluated_ranges`. New data can shift an alert's start or end,
    or invalidate it. An alert that started before its range is kept unless a new alert overlaps it.
    """
    if table.folders():
        alerts = materialize(alerts)
        alert_keys = ["alertname", *labels]
        earliest_starts = alerts.groupBy(*alert_keys).agg(
            F.min("active_at").alias("first_new")
        )
        stored_alerts = lookup_join(
            table.read(), evaluated_ranges, evaluated_ranges.columns[:-2], "left"
        )
        is_outdated = expr(
            "active_at BETWEEN range_start AND range_end "
            "OR active_at <= first_new AND first_new < resolved_at"
        )
        retained_alerts = lookup_join(
            stored_alerts, earliest_starts, alert_keys, "left"
        ).where(~is_true(is_outdated))
        alerts = alerts.unionByName(retained_alerts.select(*alerts.columns))
    table.replace(alerts)


def evaluate_and_store_alerts(
    table: StoredTable, samples: DataFrame, rules: RuleGroup = DEFAULT_SETTINGS.rules
) -> None:
    """Store the output of :func:`alerts_from_samples`, replacing results based on partial data."""
    evaluated_ranges = get_evaluated_ranges(samples, LABELS, "scraped_at", rules)
    store_alerts(table, alerts_from_samples(samples, rules), LABELS, evaluated_ranges)


def alerts_to_spans(alerts: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Convert fired alerts to router input spans, with JSON-encoded labels as the subject."""
    return _as_spans(
        alerts, labels, unix_micros("fired_at"), unix_micros("resolved_at")
    )


def state_changes_to_spans(changes: DataFrame, rules: RuleGroup) -> DataFrame:
    """Convert the output of :func:`get_state_changes_with_values` to post spans.

    A firing span stays open until the next state change.
    """
    start = unix_micros("changed_at")
    end = when(col("new_state") == "firing", OPEN_END_MICROS).otherwise(start)
    annotated_changes = changes.withColumns(
        {"severity": rules.setting("severity"), **_annotation_columns(rules)}
    )
    return _as_spans(annotated_changes, LABELS, start, end).withColumn(
        "post_order", lit(0)
    )


def _annotation_columns(rules: RuleGroup) -> dict[str, Column]:
    settings = {name: rules.setting(name) for name in ANNOTATIONS}
    return settings | {"description": rules.described("fired_value")}


def _as_spans(
    alerts: DataFrame, labels: Sequence[str], start: Column, end: Column
) -> DataFrame:
    label_values = concat_ws(", ", *(nullif(label, lit("")) for label in labels))
    summary = concat_ws(": ", "summary", label_values).alias("summary")
    return alerts.select(
        *GROUP,
        to_json(struct(*labels)).alias("subject"),
        start.alias("span_start"),
        end.alias("span_end"),
        struct("project", summary, "description", "runbook", "dashboard").alias(
            "details"
        ),
    )


def _evaluate_rules(samples: DataFrame, rules: RuleGroup, **options) -> DataFrame:
    """Evaluate the rules per time block, dropping null values.

    Each block looks back by the longest hold duration, which is all the history it needs from
    earlier blocks.
    """
    max_hold_slots = max(rule.hold_slots for rule in rules.rules)
    return (
        evaluate_signals(
            samples, rules.used_signals, lead_in_slots=max_hold_slots, **options
        )
        .select(*LABELS, "block", "slot", rules.outcomes())
        .where("rule_value IS NOT NULL")
    )


def _with_states(rule_results: DataFrame, rules: RuleGroup) -> DataFrame:
    """Add ``alert_state`` and drop each block's lookback slots."""
    slot, breached = col("slot"), col("breached")
    window = Window.partitionBy(*LABELS, "block", "alertname").orderBy("slot")
    was_breached = lag(when(breached, slot)).over(window).eqNullSafe(slot - 1)
    state = (
        when(~breached, "inactive")
        .when(slot - col("true_since") >= rules.setting("hold_slots"), "firing")
        .otherwise("pending")
    )
    return (
        rule_results.withColumn("true_since", when(~was_breached, slot))
        .withColumn("true_since", F.max("true_since").over(window))
        .withColumn("alert_state", state)
        .where(slot >= col("block") * BLOCK_SLOTS)
    )


def _find_breaches(samples: DataFrame, rules: RuleGroup, **options) -> DataFrame:
    """Return all breaches with the rule's value at firing time, or null if it never fired."""
    firing_result = when(col("alert_state") == "firing", struct("slot", "rule_value"))
    block_breaches = (
        _with_states(
            _evaluate_rules(samples, rules, **options).where("breached"), rules
        )
        .groupBy(*LABELS, "block", "alertname", "true_since")
        .agg(
            F.min("slot").alias("span_start"),
            (F.max("slot") + 1).alias("span_end"),
            F.min(firing_result).alias("fired"),
        )
    )
    breaches = chain_spans(
        block_breaches, ["alertname", *LABELS], BLOCK_SLOTS, fired=F.min
    )
    return breaches.withColumn("fired_value", col("fired.rule_value")).drop("fired")


def _slot_to_timestamp(slot: Column) -> Column:
    return slot_time(slot, STEP_SECONDS)
