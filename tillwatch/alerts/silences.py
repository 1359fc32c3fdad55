"""Mute alerts during declared maintenance windows.

A silence matches a post if all its matchers match the post's labels. An alert is muted while a
valid, active silence matches its latest post.
"""

import re
import warnings
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_max,
    array_size,
    arrow_udf,
    coalesce,
    col,
    concat,
    exists,
    explode,
    explode_outer,
    greatest,
    isnull,
    least,
    left,
    lit,
    max_by,
    regexp_extract,
    sequence,
    split,
    timestamp_micros,
    transform,
    unix_micros,
    when,
    zeroifnull,
)

from tillwatch.alerts.episodes import (
    BLOCK_MICROS,
    OPEN_END_MICROS,
    SPAN_COLUMNS,
    merge_post_spans,
    posts_to_spans,
)
from tillwatch.alerts.notifying import Outbox
from tillwatch.alerts.routing import ALERT_KEYS, GROUP, Routing
from tillwatch.alerts.settings import DEFAULT_SETTINGS
from tillwatch.functions.arithmetic import floor_div
from tillwatch.functions.columns import (
    first_match,
    is_true,
    map_lookup,
    explode_records,
    make_struct,
)
from tillwatch.functions.times import DAY, MICROS
from tillwatch.operators.joins import lookup_join, union_all
from tillwatch.operators.ranking import first_row, merge_ties
from tillwatch.operators.running import running
from tillwatch.operators.spans import chain_spans, union_spans
from tillwatch.sources.scratch import materialize
from tillwatch.sources.shipping import ship_package
from tillwatch.sources.tables import StoredTable

# Post labels, ordered from lowest to highest cardinality.
_LABELS = ["severity", "project", "alertname", "subject"]
_OPERATORS = ("=", "!=", "=~", "!~")

# Each label is indexed by its full value and by prefixes of these lengths.
_PREFIX_LENGTHS = (0, 2, 4, 6, 8, 12, 16)
_LITERAL_PREFIX_PATTERN = r"^(?:[\w :-](?![*?{]))*"


class SilencedRouting:
    """Alert routing with silences, stored as ``quarantine``, ``muted`` and ``outbox`` in one folder."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        routing: Routing = DEFAULT_SETTINGS.routing,
    ):
        self.quarantine = StoredTable(spark, f"{folder}/quarantine")
        self.muted = StoredTable(spark, f"{folder}/muted")
        self.outbox = Outbox(spark, f"{folder}/outbox", routing)

    def run(self, posts: DataFrame, silences: DataFrame) -> None:
        """Apply the silences and route all posts, overwriting the output of any previous run."""
        validated = materialize(validate_silences(silences))
        self.quarantine.replace(validated.where("fault IS NOT NULL"))
        spans = materialize(posts_to_spans(posts, self.outbox.routing))
        self.muted.replace(get_muted_periods(spans, validated.where("fault IS NULL")))
        episodes = materialize(merge_post_spans(spans))
        self.outbox.route(
            episodes, materialize(get_unmuted_spans(episodes, self.muted.read()))
        )

    def messages(self) -> DataFrame:
        """Return one row per message, with its group's firing and muted alert counts."""
        message_columns = [
            "sent_at",
            "receiver",
            "title",
            "firing_alerts",
            "muted_alerts",
        ]
        return self.outbox.table.read().select(*GROUP, *message_columns).distinct()


def validate_silences(silences: DataFrame) -> DataFrame:
    """Add a ``fault`` column with each silence's first validation error, or null if it is valid."""

    def is_incomplete(matcher: Column) -> Column:
        return isnull(concat(matcher.label_name, matcher.match_op, matcher.label_value))

    ship_package(silences.sparkSession)
    regex_matchers = F.filter(
        "matchers", lambda matcher: matcher.match_op.isin("=~", "!~")
    )
    fault = first_match(
        [
            (isnull("starts_at") | isnull("ends_at"), "missing_time"),
            (col("starts_at") >= col("ends_at"), "empty_period"),
            (~is_true(array_size("matchers") > 0), "no_matcher"),
            (exists("matchers", is_incomplete), "incomplete_matcher"),
            (
                exists("matchers", lambda m: ~m.match_op.isin(*_OPERATORS)),
                "unknown_operator",
            ),
            (~col("compiles"), "malformed_expression"),
        ]
    )
    compiles = arrow_udf(_all_patterns_compile, "boolean")(
        regex_matchers["label_value"]
    )
    return (
        silences.withColumn("compiles", compiles)
        .withColumn("fault", fault)
        .drop("compiles")
    )


def get_muted_periods(spans: DataFrame, silences: DataFrame) -> DataFrame:
    """Return the merged muted periods per alert and silence, given post spans and valid silences."""
    start = col("span_start")
    end = col("span_end")
    day_micros = DAY * MICROS
    label_spans = materialize(_post_label_spans(spans))
    label_sets = materialize(
        label_spans.groupBy(*_LABELS).agg(
            F.min(start).alias("first"), F.max(end).alias("last")
        )
    )
    # A silence may last for decades, so clip it to the alert's time range before exploding by day.
    active_silences = _match_silences(label_sets, silences).select(
        *_LABELS,
        "silence_id",
        greatest(unix_micros("starts_at"), "first").alias("first"),
        least(unix_micros("ends_at"), "last").alias("last"),
    )

    def explode_by_day(
        df: DataFrame, range_start: Column, range_end: Column
    ) -> DataFrame:
        days = sequence(
            floor_div(range_start, day_micros), floor_div(range_end - 1, day_micros)
        )
        return df.where(range_start < range_end).withColumn("day", explode(days))

    active_silences = explode_by_day(active_silences, col("first"), col("last"))
    overlaps = (
        lookup_join(
            explode_by_day(label_spans, start, end), active_silences, [*_LABELS, "day"]
        )
        .withColumns(
            {"span_start": greatest(start, "first"), "span_end": least(end, "last")}
        )
        .where(start < end)
    )
    return union_spans(overlaps, [*ALERT_KEYS, "silence_id"], BLOCK_MICROS).select(
        *ALERT_KEYS,
        "silence_id",
        timestamp_micros(start).alias("muted_from"),
        timestamp_micros(end).alias("muted_until"),
    )


def get_unmuted_spans(episodes: DataFrame, muted: DataFrame) -> DataFrame:
    """Subtract the periods returned by :func:`get_muted_periods` from the episodes."""
    start = col("span_start")

    def to_deltas(
        df: DataFrame, range_start: Column, range_end: Column, weight: int
    ) -> DataFrame:
        boundaries = make_struct(span_start=range_start, change=weight), make_struct(
            span_start=range_end, change=-weight
        )
        return df.select(*ALERT_KEYS, explode_records(*boundaries))

    mute_deltas = to_deltas(
        muted, unix_micros("muted_from"), unix_micros("muted_until"), -1
    )
    deltas = union_all([to_deltas(episodes, start, col("span_end"), 1), mute_deltas])
    deltas = deltas.groupBy(*ALERT_KEYS, start).agg(F.sum("change").alias("change"))
    running_totals = running(
        deltas, ALERT_KEYS, start, BLOCK_MICROS, level=(F.sum, col("change"))
    )
    spans = running_totals.withColumn(
        "span_end", when(col("level") > 0, OPEN_END_MICROS).otherwise(start)
    )
    return chain_spans(spans, ALERT_KEYS, BLOCK_MICROS).select(*SPAN_COLUMNS)


def _post_label_spans(spans: DataFrame) -> DataFrame:
    """Return each post's labels and its span, truncated at the alert's next post."""
    start = col("span_start")
    posts = spans.select(*SPAN_COLUMNS, "post_order", "details.project")
    with_next_start = running(
        posts,
        ALERT_KEYS,
        -start,
        BLOCK_MICROS,
        inclusive=False,
        keep_place=True,
        next=(F.min, start),
    )
    deduplicated = merge_ties(
        with_next_start,
        [*ALERT_KEYS, "_block"],
        "_position",
        span_end=max_by("span_end", "post_order"),
        project=max_by("project", "post_order"),
    )
    label_spans = deduplicated.withColumn("span_end", least("span_end", "next")).fillna(
        {"project": ""}
    )
    return label_spans.select(*SPAN_COLUMNS, "project").where("span_start < span_end")


def _match_silences(label_sets: DataFrame, silences: DataFrame) -> DataFrame:
    """Join label sets to the silences that match them."""

    def get_label_value(matcher: Column) -> Column:
        values = {label: coalesce(label, lit("")) for label in _LABELS}
        return map_lookup(matcher.label_name, values, "")

    resolved_matchers = transform(
        "matchers", lambda matcher: matcher.withField("found", get_label_value(matcher))
    )
    candidates = _find_candidate_pairs(label_sets, silences.drop("reason", "fault"))
    return candidates.where(
        arrow_udf(_all_matchers_match, "boolean")(resolved_matchers)
    )


def _find_candidate_pairs(label_sets: DataFrame, silences: DataFrame) -> DataFrame:
    """Join each silence to candidate label sets using its most selective matcher.

    A matcher's join keys are an exact label value or the literal prefixes of a regex's alternatives.
    Using the matcher with the fewest candidates keeps a frequent value from joining all its
    silences to all its alerts. Only a silence with no indexable matcher is joined to every label set.
    """
    keys = [lit("")]
    for label in _LABELS:
        keys.append(concat(lit(f"{label}="), label))
        keys += [_prefix_key(lit(label), col(label), lit(n)) for n in _PREFIX_LENGTHS]
    keyed_label_sets = label_sets.withColumn(
        "key", explode(array_distinct(array(*keys)))
    )
    matcher_keys = silences.withColumn(
        "keys", explode_outer(transform("matchers", _matcher_join_keys))
    )
    matcher_keys = matcher_keys.withColumn("key", explode("keys"))
    matcher_window = Window.partitionBy(*silences.columns, "keys")
    candidate_counts = (
        lookup_join(
            matcher_keys, keyed_label_sets.groupBy("key").count(), ["key"], "left"
        )
        .repartition(*silences.columns)
        .withColumn("met", zeroifnull(F.sum("count").over(matcher_window)))
        .drop("key", "count")
    )
    most_selective = first_row(candidate_counts, silences.columns, "met").where(
        "met > 0"
    )
    keyed_silences = most_selective.select(
        *silences.columns, explode("keys").alias("key")
    )
    return lookup_join(keyed_label_sets, keyed_silences, ["key"]).drop("key").distinct()


def _prefix_key(label: Column, text: Column, length: Column) -> Column:
    return concat(label, lit("~"), left(text, length))


def _matcher_join_keys(matcher: Column) -> Column:
    """Return a matcher's join keys. A label set can only match if it has at least one of them."""
    label = matcher.label_name
    value = matcher.label_value
    is_known_label = label.isin(*_LABELS)

    def to_join_key(prefix: Column) -> Column:
        eligible_lengths = F.filter(
            lit(list(_PREFIX_LENGTHS)), lambda length: length <= F.length(prefix)
        )
        return _prefix_key(label, prefix, array_max(eligible_lengths))

    alternatives = split(value, r"\|")
    prefixes = transform(
        alternatives, lambda part: regexp_extract(part, _LITERAL_PREFIX_PATTERN, 0)
    )
    exact_keys = array(concat(label, lit("="), value))
    prefix_keys = array_distinct(transform(prefixes, to_join_key))
    return (
        when(is_known_label & (matcher.match_op == "="), exact_keys)
        .when(
            is_known_label & (matcher.match_op == "=~") & ~array_contains(prefixes, ""),
            prefix_keys,
        )
        .otherwise(lit([""]))
    )


@lru_cache(4096)
def _try_compile_regex(expression: str | None) -> re.Pattern | None:
    try:
        with warnings.catch_warnings(action="ignore"):
            return re.compile(expression or "")
    except re.error:
        return None


def _all_patterns_compile(expressions: pa.Array) -> pa.Array:
    results = [
        all(map(_try_compile_regex, patterns or ()))
        for patterns in expressions.to_pylist()
    ]
    return pa.array(results, pa.bool_())


def _all_matchers_match(tests: pa.Array) -> pa.Array:
    def matches(label_name: str, match_op: str, label_value: str, found: str) -> bool:
        matched = (
            _try_compile_regex(label_value).fullmatch(found)
            if "~" in match_op
            else found == label_value
        )
        return bool(matched) != match_op.startswith("!")

    return pa.array(
        [
            all(matches(**matcher) for matcher in matchers)
            for matchers in tests.to_pylist()
        ],
        pa.bool_(),
    )
