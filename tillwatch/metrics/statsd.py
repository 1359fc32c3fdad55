"""Parse raw StatsD lines and aggregate them into labelled series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    max_by,
    substring_index,
    try_divide,
    unix_micros,
    when,
)

from tillwatch.functions.columns import map_lookup, with_columns_computed_once
from tillwatch.functions.times import (
    HOUR,
    MICROS,
    seconds_between,
    slot_ceil,
    slot_time,
    time_id_sort_key,
)
from tillwatch.metrics.mapping import map_names
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.running import running
from tillwatch.sources.scratch import materialize

SERIES = ["exporter", "metric", "labels", "kind"]
SCRAPE_SECONDS = 10
HEARTBEAT_NAME = "airflow.scheduler_heartbeat"
MAX_HEARTBEAT_GAP_SECONDS = 120

_VALID_LINE_PATTERN = r"\A[^:|]+:[0-9]+(?:\.[0-9]+)?\|(?:c|g|ms)\z"
_SCRAPES_PER_BLOCK = 2048


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split ``name:number|type`` into ``raw_name``, ``number`` and ``kind``, null if malformed."""
    raw_line = col("raw_line")
    number = substring_index(substring_index("_checked", "|", 1), ":", -1)
    return (
        with_columns_computed_once(
            lines, _checked=when(raw_line.rlike(_VALID_LINE_PATTERN), raw_line)
        )
        .withColumns(
            {
                "raw_name": substring_index("_checked", ":", 1),
                "number": number.cast("double"),
                "kind": substring_index("_checked", "|", -1),
            }
        )
        .drop("_checked", "raw_line")
    )


def map_lines(lines: DataFrame, mappings: DataFrame) -> DataFrame:
    """Return the valid lines that match a mapping rule, with their metric, labels and buckets."""
    return map_names(parse_lines(lines), mappings).where("metric IS NOT NULL")


def observations(mapped_lines: DataFrame) -> DataFrame:
    """Return one typed observation per mapped line, with timers converted to seconds."""
    number = col("number")
    value = when(col("kind") == "ms", number / 1000).otherwise(number)
    return mapped_lines.select(
        "line_id",
        "exporter",
        "received_at",
        "metric",
        "labels",
        "kind",
        value.alias("observed"),
    )


def partial_aggregates() -> list[Column]:
    """Return partial aggregate expressions whose results can later be merged into series."""
    gauge_order = when(col("kind") == "g", time_id_sort_key("received_at", "line_id"))
    return [
        count("*").alias("observations"),
        F.sum("number").alias("total"),
        max_by("number", gauge_order).alias("gauge"),
        F.max(gauge_order).alias("gauge_order"),
        F.max("received_at").alias("last_seen"),
    ]


def merge_into_series(partial_aggs: DataFrame) -> DataFrame:
    """Merge partial aggregates per series: sum counters and timers, take the latest gauge value."""
    total = F.sum("total")
    value = map_lookup(
        "kind", {"c": total, "ms": total / 1000, "g": max_by("gauge", "gauge_order")}
    )
    return (
        partial_aggs.where("metric IS NOT NULL")
        .groupBy(*SERIES)
        .agg(
            F.sum("observations").alias("observations"),
            value.alias("metric_value"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def drop_reason() -> Column:
    """Classify a line or partial aggregate that has no metric as malformed or unmapped."""
    return when(isnull("kind"), "malformed").otherwise("unmapped").alias("reason")


def find_dropped_names(lines: DataFrame, mappings: DataFrame) -> DataFrame:
    """Summarize malformed and unmapped lines by drop reason and name."""
    return (
        map_names(parse_lines(lines), mappings)
        .where("metric IS NULL")
        .fillna({"raw_name": ""})
        .groupBy(drop_reason(), "raw_name")
        .agg(
            count("*").alias("lines"),
            count_distinct("exporter").alias("exporters"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def build_scrape_snapshots(
    mapped_lines: DataFrame, scrape_seconds: int = SCRAPE_SECONDS
) -> DataFrame:
    """Return each counter and gauge value at the end of every scrape interval with an update."""
    per_scrape = (
        mapped_lines.where("kind != 'ms'")
        .groupBy(*SERIES, slot_ceil("received_at", scrape_seconds).alias("slot"))
        .agg(*partial_aggregates())
        .select(*SERIES, "slot", coalesce("gauge", "total").alias("amount"))
    )
    slot, amount = col("slot"), col("amount")
    value = when(col("kind") == "c", col("so_far")).otherwise(amount)
    return running(
        per_scrape, SERIES, slot, _SCRAPES_PER_BLOCK, so_far=(F.sum, amount)
    ).select(
        *SERIES,
        slot_time(slot, scrape_seconds).alias("scrape_time"),
        value.alias("sample_value")
    )


def compute_gauge_averages(lines: DataFrame, mappings: DataFrame) -> DataFrame:
    """Compute each gauge's time-weighted mean and the time it spent at zero.

    A value holds until the gauge's next update, and the final value until its exporter's last line
    of any kind. For a pool's open slots, the time at zero is how long the pool was full.
    """
    gauge_keys = ["exporter", "metric", "labels"]
    received_at = col("received_at")
    level = col("level")
    by_timestamp = (
        map_lines(lines, mappings)
        .where("kind = 'g'")
        .groupBy(*gauge_keys, "received_at")
    )
    levels = running(
        materialize(by_timestamp.agg(max_by("number", "line_id").alias("level"))),
        gauge_keys,
        -unix_micros(received_at),
        HOUR * MICROS,
        inclusive=False,
        next_time=(F.min, received_at),
    )
    exporter_last_seen = lines.groupBy("exporter").agg(
        F.max(received_at).alias("last_line")
    )
    levels = lookup_join(levels, exporter_last_seen, ["exporter"])
    seconds = seconds_between(received_at, coalesce("next_time", "last_line"))
    return levels.groupBy(*gauge_keys).agg(
        F.sum(seconds).alias("observed_seconds"),
        try_divide(F.sum(level * seconds), F.sum(seconds)).alias("mean_level"),
        F.max(level).alias("max_level"),
        F.sum(when(level == 0, seconds).otherwise(0)).alias("seconds_at_zero"),
    )


def find_heartbeat_gaps(
    lines: DataFrame, max_gap_seconds: int = MAX_HEARTBEAT_GAP_SECONDS
) -> DataFrame:
    """Find each exporter's heartbeat gaps over ``max_gap_seconds`` and count the lines in them.

    Each timestamp is tagged with the time of the preceding heartbeat. Grouping by that time gives
    the interval up to and including the next heartbeat.
    """
    has_heartbeat = bool_or(col("raw_name").eqNullSafe(HEARTBEAT_NAME))
    line_counts = (
        parse_lines(lines)
        .groupBy("exporter", "received_at")
        .agg(when(has_heartbeat, 0).otherwise(count("*")).alias("other_lines"))
    )
    heartbeat_time = when(col("other_lines") == 0, col("received_at"))
    with_previous_heartbeat = running(
        line_counts,
        ["exporter"],
        unix_micros("received_at"),
        HOUR * MICROS,
        inclusive=False,
        silent_from=(F.max, heartbeat_time),
    )
    return (
        with_previous_heartbeat.groupBy("exporter", "silent_from")
        .agg(
            F.max(heartbeat_time).alias("silent_until"),
            seconds_between("silent_from", F.max(heartbeat_time)).alias("gap_seconds"),
            F.sum("other_lines").alias("other_lines"),
        )
        .where(col("gap_seconds") > max_gap_seconds)
    )
