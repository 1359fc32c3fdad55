"""Render alert message titles and bodies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    format_string,
    lit,
    nullif,
    timestamp_micros,
    when,
)

from tillwatch.alerts.routing import ALERT_KEYS
from tillwatch.functions.times import format_utc


def title() -> Column:
    """Build the message title from the ``alertname`` and ``firing_alerts`` columns."""
    firing_title = format_string("[FIRING:%d] %s", "firing_alerts", "alertname")
    resolved_title = format_string("[RESOLVED] %s", "alertname")
    return when(col("firing_alerts") > 0, firing_title).otherwise(resolved_title)


def render_alert_block(is_resolved: Column) -> Column:
    """Render the message text for one span, omitting lines whose value is null."""
    empty = lit("")
    fields = {
        "*Alert:* ": coalesce("details.summary", empty),
        "*Severity:* ": concat(lit("`"), "severity", lit("`")),
        "*Project:* ": coalesce("details.project", empty),
        "*Description:*\n": coalesce("details.description", empty),
        "*Runbook:* ": nullif("details.runbook", empty),
        "*Dashboard:* ": nullif("details.dashboard", empty),
        "*Started:* ": format_utc(timestamp_micros("span_start")),
        "*Resolved:* ": when(is_resolved, format_utc(timestamp_micros("span_end"))),
    }
    lines = (concat(lit(label), value) for label, value in fields.items())
    return concat_ws("\n", *lines, lit("---"))


def render_message_bodies(spans: DataFrame) -> DataFrame:
    """Render the firing and resolved message text for each episode."""
    return spans.withColumn("status", explode(lit(["firing", "resolved"]))).select(
        *ALERT_KEYS,
        timestamp_micros("span_start").alias("starts_at"),
        "status",
        render_alert_block(col("status") == "resolved").alias("body"),
    )
