"""Rules that map dotted StatsD names to metrics with labels."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    get,
    isnotnull,
    lit,
    size,
    split,
    substring_index,
    transform,
    when,
    zip_with,
)

from tillwatch.functions.columns import (
    first_match,
    map_lookup,
    with_columns_computed_once,
)
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.ranking import first_row
from tillwatch.sources.inputs import SCHEMAS, create_local_dataframe

# Up to this many rules are inlined into one expression; larger rule sets use a join.
MAX_INLINE_RULES = 100


class MappingRule(NamedTuple):
    """A mapping from a StatsD name pattern to a metric.

    In the pattern, ``*`` matches one non-empty segment. ``buckets`` are upper bounds in seconds.
    """

    name_pattern: str
    metric: str
    label_names: Sequence[str] = ()
    buckets: Sequence[float] = ()


# Default rules for Airflow metrics, for deployments without their own mapping table.
_DAG = ("dag_id",)
_TASK = ("dag_id", "task_id")
_POOL = ("pool",)
_RUN_BUCKETS = (10, 30, 60, 120, 300, 600, 1800, 3600)
_DELAY_BUCKETS = (1, 5, 10, 30, 60, 120, 300)
_TASK_BUCKETS = (5, 10, 30, 60, 120, 300, 600)
_LOOP_BUCKETS = (0.1, 0.5, 1, 2, 5, 10)
_STANDARD_FIELDS = (
    (
        "airflow.dagrun.duration.success.*",
        "airflow_dagrun_duration_success",
        _DAG,
        _RUN_BUCKETS,
    ),
    (
        "airflow.dagrun.duration.failed.*",
        "airflow_dagrun_duration_failed",
        _DAG,
        _RUN_BUCKETS,
    ),
    (
        "airflow.dagrun.schedule_delay.*",
        "airflow_dagrun_schedule_delay",
        _DAG,
        _DELAY_BUCKETS,
    ),
    ("airflow.dag.*.*.duration", "airflow_task_duration", _TASK, _TASK_BUCKETS),
    ("airflow.ti.successes", "airflow_ti_successes"),
    ("airflow.ti.failures", "airflow_ti_failures"),
    ("airflow.ti.start.*.*", "airflow_ti_start", _TASK),
    ("airflow.ti.finish.*.*.*", "airflow_ti_finish", (*_TASK, "state")),
    ("airflow.scheduler_heartbeat", "airflow_scheduler_heartbeat"),
    (
        "airflow.scheduler.scheduler_loop_duration",
        "airflow_scheduler_loop_duration",
        (),
        _LOOP_BUCKETS,
    ),
    (
        "airflow.scheduler.orphaned_tasks.cleared",
        "airflow_scheduler_orphaned_tasks_cleared",
    ),
    (
        "airflow.scheduler.orphaned_tasks.adopted",
        "airflow_scheduler_orphaned_tasks_adopted",
    ),
    (
        "airflow.dag_processing.total_parse_time",
        "airflow_dag_processing_total_parse_time",
    ),
    ("airflow.dag_processing.import_errors", "airflow_dag_processing_import_errors"),
    ("airflow.pool.open_slots.*", "airflow_pool_open_slots", _POOL),
    ("airflow.pool.queued_slots.*", "airflow_pool_queued_slots", _POOL),
    ("airflow.pool.running_slots.*", "airflow_pool_running_slots", _POOL),
    ("airflow.executor.open_slots", "airflow_executor_open_slots"),
    ("airflow.executor.queued_tasks", "airflow_executor_queued_tasks"),
    ("airflow.executor.running_tasks", "airflow_executor_running_tasks"),
)
STANDARD_RULES = tuple(MappingRule(*fields) for fields in _STANDARD_FIELDS)


def standard_mappings(spark: SparkSession) -> DataFrame:
    """Return the standard rules as a ``metric_mappings`` table."""
    rows = (
        (rule_order, *rule) for rule_order, rule in enumerate(STANDARD_RULES, start=1)
    )
    return create_local_dataframe(spark, rows, SCHEMAS["metric_mappings"])


def name_matches(pattern: str) -> Column:
    """Test whether ``raw_name`` matches a pattern. A prefix check skips the regex for most rows."""
    name = col("raw_name")
    prefix, wildcard, _ = pattern.partition("*")
    if not wildcard:
        return name == pattern
    segments = (
        "[^.]+" if part == "*" else re.escape(part) for part in pattern.split(".")
    )
    return name.startswith(prefix) & name.rlike(r"\A" + r"\.".join(segments) + r"\z")


def name_segment(number: int) -> Column:
    """Return the segment of ``raw_name`` at 1-based position ``number``, which must exist."""
    return substring_index(substring_index("raw_name", ".", number), ".", -1)


def map_names(
    df: DataFrame, mappings: DataFrame, max_inline_rules: int = MAX_INLINE_RULES
) -> DataFrame:
    """Add ``metric``, ``labels`` and ``buckets`` from the first rule that matches ``raw_name``.

    All three are null if no rule matches. A wildcard whose label name is null produces no label.
    """
    rule_rows = (
        mappings.orderBy("rule_order")
        .select(*MappingRule._fields)
        .take(max_inline_rules + 1)
    )
    if not 0 < len(rule_rows) <= max_inline_rules:
        return lookup_join(df, _match_by_join(df, mappings), ["raw_name"], "left")

    rules = dict(enumerate(MappingRule(*row) for row in rule_rows))
    rule_index = first_match(
        (name_matches(rule.name_pattern), i) for i, rule in rules.items()
    )
    labels = {i: _format_labels(rule) for i, rule in rules.items() if rule.label_names}
    buckets = {i: lit(rule.buckets) for i, rule in rules.items() if rule.buckets}
    has_rule = isnotnull("_rule")
    empty_buckets = array().cast("array<double>")
    return (
        with_columns_computed_once(df, _rule=rule_index)
        .withColumns(
            {
                "metric": get(lit([rule.metric for rule in rules.values()]), "_rule"),
                "labels": map_lookup("_rule", labels, when(has_rule, "")),
                "buckets": map_lookup("_rule", buckets, when(has_rule, empty_buckets)),
            }
        )
        .drop("_rule")
    )


def _format_labels(rule: MappingRule) -> Column:
    wildcard_positions = (
        pos
        for pos, part in enumerate(rule.name_pattern.split("."), start=1)
        if part == "*"
    )
    pairs = zip(map(lit, rule.label_names), map(name_segment, wildcard_positions))
    return concat_ws(",", *(concat(label, lit("="), value) for label, value in pairs))


def _match_by_join(df: DataFrame, mappings: DataFrame) -> DataFrame:
    """Match distinct names to rules using equi-joins.

    Each name is masked with the wildcard layouts of the rules that have the same segment count,
    producing candidate patterns to join on. The cost per name depends on the number of distinct
    wildcard layouts, not on the number of rules.
    """
    pattern_parts = split("name_pattern", "[.]")
    name_parts = split("raw_name", "[.]")
    wildcard_positions = array_compact(
        transform(pattern_parts, lambda part, pos: when(part == "*", pos))
    )
    rules = mappings.withColumns(
        {"length": size(pattern_parts), "stars": wildcard_positions}
    )
    layouts = rules.groupBy("length").agg(collect_set("stars").alias("layouts"))
    names = df.select("raw_name").distinct().withColumn("length", size(name_parts))

    def mask_segment(part: Column, pos: Column) -> Column:
        return when(array_contains("stars", pos) & (part != ""), "*").otherwise(part)

    def format_label(label_name: Column, pos: Column) -> Column:
        return concat(label_name, lit("="), get(name_parts, pos))

    matches = (
        lookup_join(names, layouts, ["length"])
        .select("raw_name", explode("layouts").alias("stars"))
        .withColumn(
            "name_pattern", array_join(transform(name_parts, mask_segment), ".")
        )
        .join(rules, ["name_pattern", "stars"])
        .withColumn(
            "labels", array_join(zip_with("label_names", "stars", format_label), ",")
        )
        .select("raw_name", "rule_order", "metric", "labels", "buckets")
    )
    return first_row(matches, ["raw_name"], "rule_order").drop("rule_order")
