"""Merge repeated alert posts into the time spans during which each alert is active.

Span bounds are in epoch microseconds. The ``details`` struct holds the project and annotations as
of the start of the span.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    max_by,
    sequence,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from tillwatch.alerts.routing import ALERT_KEYS, GROUP, Routing
from tillwatch.alerts.settings import DEFAULT_SETTINGS
from tillwatch.functions.arithmetic import ceil_div, floor_div
from tillwatch.functions.columns import explode_records, make_struct
from tillwatch.functions.times import HOUR, MICROS, slot_time, time_id_sort_key
from tillwatch.operators.joins import union_all
from tillwatch.operators.ranking import merge_ties
from tillwatch.operators.running import running
from tillwatch.operators.spans import chain_spans, of_first, of_last, union_spans
from tillwatch.sources.scratch import materialize

BLOCK_MICROS = HOUR * MICROS
SPAN_COLUMNS = [*ALERT_KEYS, "span_start", "span_end"]

# Sentinel end time for a span that stays open until another one supersedes it.
OPEN_END_MICROS = 2**62


def posts_to_spans(
    posts: DataFrame, routing: Routing = DEFAULT_SETTINGS.routing
) -> DataFrame:
    """Convert posts to spans. Firing posts last until the resolve timeout; others have zero length."""
    start = unix_micros("received_at")
    duration = when(
        col("post_status") == "firing", routing.resolve_seconds * MICROS
    ).otherwise(0)
    return posts.fillna({"severity": ""}).select(
        *ALERT_KEYS,
        start.alias("span_start"),
        (start + duration).alias("span_end"),
        time_id_sort_key("received_at", "post_id").alias("post_order"),
        struct("project", "annotations.*").alias("details"),
    )


def merge_post_spans(spans: DataFrame) -> DataFrame:
    """Merge post spans into episodes, breaking timestamp ties by highest ``post_order``."""
    is_firing = col("span_end") > col("span_start")
    deduplicated_spans = (
        merge_ties(
            spans.withColumn("block", floor_div("span_start", BLOCK_MICROS)),
            [*ALERT_KEYS, "block"],
            "span_start",
            span_end=max_by("span_end", "post_order"),
            details=max_by("details", "post_order"),
            firing_posts=count_if(is_firing),
        )
        .withColumn("firing_posts", when(is_firing, col("firing_posts")).otherwise(0))
        .withColumn("timed_out", is_firing)
    )
    aggregations = {"details": of_first, "firing_posts": F.sum, "timed_out": of_last}
    return chain_spans(deduplicated_spans, ALERT_KEYS, block_size=None, **aggregations)


def alert_spans(
    posts: DataFrame, routing: Routing = DEFAULT_SETTINGS.routing
) -> DataFrame:
    """Return the maximal spans during which each alert is active."""
    return merge_post_spans(posts_to_spans(posts, routing))


def episodes(spans: DataFrame) -> DataFrame:
    """Format each span as an episode with its end reason and firing post count."""
    return spans.select(
        *ALERT_KEYS,
        timestamp_micros("span_start").alias("starts_at"),
        timestamp_micros("span_end").alias("ends_at"),
        when(col("timed_out"), "timeout").otherwise("resolved").alias("ended_by"),
        "firing_posts",
    )


def inhibition(
    spans: DataFrame, routing: Routing = DEFAULT_SETTINGS.routing
) -> DataFrame:
    """Compute inhibited duration and first uninhibited time for episodes subject to inhibition.

    Inhibiting alerts are first merged into disjoint periods. An episode's overlap with them is the
    cumulative inhibited time at its end minus the cumulative inhibited time at its start.
    """
    is_source_or_target = col("severity").isin(
        *routing.inhibits.keys(), *routing.inhibits.values()
    )
    spans = materialize(spans.where(is_source_or_target).select(*SPAN_COLUMNS))
    start = col("span_start")
    end = col("span_end")
    event_time = col("at")
    inhibiting_spans = spans.withColumn("severity", routing.silenced()).where(
        "severity IS NOT NULL"
    )
    inhibition_periods = union_spans(inhibiting_spans, GROUP, BLOCK_MICROS).select(
        *GROUP, start.alias("at"), end.alias("period_end")
    )
    episode_boundaries = spans.where(
        col("severity").isin(*routing.inhibits.values())
    ).select(
        "*",
        explode_records(make_struct(at=start, sign=-1), make_struct(at=end, sign=1)),
    )
    timeline = running(
        union_all([inhibition_periods, episode_boundaries]),
        GROUP,
        event_time,
        BLOCK_MICROS,
        length_of_periods=(F.sum, zeroifnull(col("period_end") - event_time)),
        inhibited_until=(F.max, col("period_end")),
    )

    uninhibited_at = greatest("inhibited_until", event_time)
    cumulative_inhibited = col("length_of_periods") - (uninhibited_at - event_time)
    overlap = F.sum(col("sign") * cumulative_inhibited)
    first_uninhibited = F.min(uninhibited_at)
    coverage = (
        when(overlap == 0, "none")
        .when(first_uninhibited >= end, "full")
        .otherwise("some")
    )
    return (
        timeline.where("sign IS NOT NULL")
        .groupBy(*SPAN_COLUMNS)
        .agg(
            timestamp_micros(start).alias("starts_at"),
            timestamp_micros(end).alias("ends_at"),
            (overlap / MICROS).alias("inhibited_seconds"),
            coverage.alias("inhibition"),
            when(first_uninhibited < end, timestamp_micros(first_uninhibited)).alias(
                "first_free_at"
            ),
        )
        .drop("severity", "span_start", "span_end")
    )


def get_group_members(
    spans: DataFrame, routing: Routing = DEFAULT_SETTINGS.routing
) -> DataFrame:
    """Return the active alerts and their receivers at each multiple of the check interval."""
    step_micros = routing.check_seconds * MICROS
    first_slot = ceil_div("span_start", step_micros)
    last_slot = ceil_div("span_end", step_micros) - 1
    return (
        spans.where(first_slot <= last_slot)
        .withColumn("slot", explode(sequence(first_slot, last_slot)))
        .select(
            slot_time(col("slot"), routing.check_seconds).alias("eval_time"),
            *ALERT_KEYS,
        )
        .withColumn("receiver", routing.setting("receiver"))
    )


def get_active_groups(
    spans: DataFrame, routing: Routing = DEFAULT_SETTINGS.routing
) -> DataFrame:
    """Return the active alert groups and their routes at each multiple of the check interval.

    ``subjects`` is one string per group and evaluation time, so it grows with the number of
    concurrently active alerts. For large groups, omit that column or use :func:`get_group_members`.
    """
    route_cols = {
        name: routing.setting(name)
        for name in ("receiver", "wait_seconds", "repeat_seconds")
    }
    return (
        get_group_members(spans, routing)
        .groupBy("eval_time", *GROUP)
        .agg(
            count("*").cast("int").alias("alerts"),
            array_join(sort_array(collect_list("subject")), ",").alias("subjects"),
        )
        .withColumns(route_cols)
    )
