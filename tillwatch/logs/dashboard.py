"""Refresh all nine panels of the log dashboard for a time range."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit, when

from tillwatch.functions.columns import explode_records, make_struct
from tillwatch.functions.times import timestamp_literal
from tillwatch.logs import panels
from tillwatch.logs.search import filter_time_range
from tillwatch.logs.store import LogStore
from tillwatch.operators.joins import union_all
from tillwatch.operators.sliding import sliding_totals
from tillwatch.sources.scratch import materialize
from tillwatch.sources.tables import StoredTable


def refresh_dashboard(
    store: LogStore, output_dir: str, start: datetime, end: datetime
) -> DataFrame:
    """Write the ``lists`` and ``figures`` tables for ``(start, end]`` and return ``figures``.

    Rates cover the five minutes before ``end``; the other panels cover the full range. The metric
    for a list panel is the number of lines it displays.
    """
    spark = store.lines.spark
    lines = store.lines.read()
    lists_table = StoredTable(
        spark, f"{output_dir}/lists", sort_by=["panel", "label", "position"]
    )
    lists_table.replace(_build_list_panels(filter_time_range(lines, start, end)))
    list_counts = (
        lists_table.read()
        .groupBy("panel", "label")
        .agg(count("*").cast("double").alias("amount"))
    )

    figures_table = StoredTable(spark, f"{output_dir}/figures")
    figures_table.replace(
        union_all([*_build_chart_panels(lines, start, end), list_counts])
    )
    return figures_table.read()


def refresh_series(
    store: LogStore, output_dir: str, start: datetime, end: datetime, step_seconds: int
) -> DataFrame:
    """Write and return the ``series`` table: log and error rates at each step in ``(start, end]``.

    Each point covers a trailing five-minute window, regardless of step. Empty windows emit no row.
    """
    lines = filter_time_range(
        store.lines.read(), start, end, lead_seconds=panels.RATE_SECONDS
    )
    error_service = when(col("level") == "ERROR", coalesce("service", lit("")))
    labels = explode_records(
        make_struct(panel="volume_by_project", label=col("project")),
        make_struct(panel="error_rate_by_service", label=error_service),
    )
    labelled_lines = lines.select("log_time", labels).where("label IS NOT NULL")
    keys = ["panel", "label"]
    points = sliding_totals(
        labelled_lines,
        keys,
        "log_time",
        panels.RATE_SECONDS,
        step_seconds,
        lines=count("*"),
    )
    time = col("eval_time")
    rate = col("lines") / panels.RATE_SECONDS
    in_range = points.where(
        (time > timestamp_literal(start)) & (time <= timestamp_literal(end))
    )
    series_table = StoredTable(
        store.lines.spark, f"{output_dir}/series", sort_by=[*keys, "eval_time"]
    )
    series_table.replace(in_range.select(*keys, time, rate.alias("lines_per_second")))
    return series_table.read()


def _build_list_panels(lines: DataFrame) -> DataFrame:
    common_columns = ["position", "log_id", "log_time", "level"]
    errors = panels.error_stream(lines).selectExpr(
        "'error_stream' AS panel", "'' AS label", *common_columns, "formatted AS line"
    )
    tails = panels.container_tails(lines).selectExpr(
        "'container_tail' AS panel", "container AS label", *common_columns, "line"
    )
    return errors.unionByName(tails)


def _build_chart_panels(
    lines: DataFrame, start: datetime, end: datetime
) -> list[DataFrame]:
    """Build the four chart panels from a single scan of the store."""
    rate_start = end - timedelta(seconds=panels.RATE_SECONDS)
    time = col("log_time")
    counts = materialize(
        filter_time_range(lines, min(start, rate_start), end)
        .groupBy("project", "service", "container", "level")
        .agg(
            count_if(time > timestamp_literal(start)).alias("in_range"),
            count_if(time > timestamp_literal(rate_start)).alias("recent"),
        )
    )
    project_counts = counts.where("project IS NOT NULL")
    error_counts = counts.where("level = 'ERROR'")
    total = F.sum("in_range")
    rate = F.sum("recent") / panels.RATE_SECONDS
    container_totals = _build_chart(
        project_counts, "top_containers", "container", total
    )
    return [
        _build_chart(project_counts, "volume_by_project", "project", rate),
        _build_chart(error_counts, "error_rate_by_service", "service", rate),
        _build_chart(project_counts, "level_distribution", "level", total),
        container_totals.orderBy(desc("amount"), "label").limit(panels.TOP_CONTAINERS),
    ]


def _build_chart(
    counts: DataFrame, panel: str, label_col: str, metric: Column
) -> DataFrame:
    return (
        counts.groupBy(
            lit(panel).alias("panel"), coalesce(label_col, lit("")).alias("label")
        )
        .agg(metric.cast("double").alias("amount"))
        .where("amount > 0")
    )
