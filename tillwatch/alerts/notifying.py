"""Group, inhibit and throttle active alerts to produce notification messages.

A group's check schedule depends only on whether any of its alerts is active. Whether a check sends
a message depends only on the size and a 64-bit fingerprint of the active set. Both are aggregated
in parallel, so group size is unbounded; only the timers run per group. This module does not deliver
messages: it writes them to an outbox table.

When silences apply, ``unmuted_spans`` contains the parts of the active spans that are not muted.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from tillwatch.alerts import timers
from tillwatch.alerts.episodes import BLOCK_MICROS, SPAN_COLUMNS
from tillwatch.alerts.rendering import render_alert_block, title
from tillwatch.alerts.routing import ALERT_KEYS, GROUP, Routing
from tillwatch.alerts.settings import DEFAULT_SETTINGS
from tillwatch.functions.arithmetic import ceil_div, floor_div
from tillwatch.functions.columns import is_true, explode_records, make_struct
from tillwatch.functions.times import MICROS, utc_date
from tillwatch.operators.joins import lookup_join, union_all
from tillwatch.operators.ranking import first_row
from tillwatch.operators.spans import of_first, union_spans
from tillwatch.operators.sweep import sweep_groups
from tillwatch.sources.revising import replace_since
from tillwatch.sources.scratch import materialize
from tillwatch.sources.tables import StoredTable

ALERTS_PER_PAGE = 50

DECISION_SCHEMA = (
    "check_at bigint, opened_at bigint, firing_alerts int, muted_alerts int, previous_at bigint, "
    "previous_alerts int"
)
_OUTBOX_SCHEMA = (
    "alertname string, severity string, sent_at timestamp, receiver string, firing_alerts int, "
    "muted_alerts int, title string, color string, page int, body string, sent_date date"
)
_MESSAGE_COLUMNS = [
    *GROUP,
    "check_at",
    "firing_alerts",
    "muted_alerts",
    "previous_alerts",
]


class Outbox:
    """Outgoing messages, partitioned by day. Large messages are paginated across several rows.

    The table holds all messages derived from the alerts known so far, up to each group's close. A
    message is therefore provisional, and not due for delivery, until its ``sent_at`` has passed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        routing: Routing = DEFAULT_SETTINGS.routing,
    ):
        self.table = StoredTable(spark, path, _OUTBOX_SCHEMA, "sent_date")
        self.routing = routing

    def route(
        self, spans: DataFrame, unmuted_spans: DataFrame | None = None
    ) -> DataFrame:
        """Write the messages for all active spans and return the :func:`get_message_members` rows.

        Overwrites any messages that an earlier call derived from fewer spans.
        """
        spans = materialize(spans.select(*SPAN_COLUMNS, "details"))
        decisions = compute_decisions(spans, self.routing, unmuted_spans)
        members = get_message_members(decisions, spans, self.routing, unmuted_spans)
        self.table.replace(paginate_messages(members, self.routing))
        return members

    def revise(self, decisions: DataFrame, spans: DataFrame, since: int) -> None:
        """Replace the messages from ``since`` onward with those built from ``decisions``."""
        pages = paginate_messages(
            get_message_members(decisions, spans, self.routing), self.routing
        )
        replace_since(self.table, pages, unix_micros("sent_at"), since)

    def messages(self) -> DataFrame:
        """Return one row per message, without its body."""
        return (
            self.table.read()
            .drop("muted_alerts", "page", "body", "sent_date")
            .distinct()
        )


def compute_decisions(
    spans: DataFrame, routing: Routing, unmuted_spans: DataFrame | None = None
) -> DataFrame:
    """Return the checks at which a group notifies or closes; see :func:`timers.decisions`."""
    spans = _with_roles(spans.select(*SPAN_COLUMNS), unmuted_spans)
    return _evaluate_checks(
        spans,
        _schedule_checks(_build_boundary_events(spans, routing), routing),
        routing,
    )


def recompute_decisions(
    spans: DataFrame, routing: Routing, since: int, stale_decisions: DataFrame
) -> DataFrame:
    """Recompute decisions from ``since`` onward, assuming spans are unchanged before that time.

    ``stale_decisions`` holds the previous decisions for that period. A group's first one records
    whether it was open, its check schedule and the time of its last message. ``spans`` must include
    history back to that message.
    """
    interval = routing.check_seconds * MICROS
    opened_at = col("opened_at")
    open_groups = first_row(stale_decisions, GROUP, "check_at").where(opened_at < since)
    first_check = opened_at + routing.micros("wait_seconds")
    due_at = greatest(first_check, pmod(first_check - since, lit(interval)) + since)
    reopen_events = open_groups.select(
        "alertname", explode_records(_boundary_event(opened_at, due=due_at))
    )
    last_messages = open_groups.selectExpr(
        *GROUP, "previous_at AS check_at", "opened_at"
    ).dropna()

    spans = _with_roles(spans.select(*SPAN_COLUMNS), None)
    remaining_spans = spans.where(col("span_end") > since)
    remaining_spans = remaining_spans.withColumn(
        "span_start", greatest("span_start", lit(since))
    )
    checks = _schedule_checks(
        _build_boundary_events(remaining_spans, routing).unionByName(reopen_events),
        routing,
    )
    decisions = _evaluate_checks(spans, checks.unionByName(last_messages), routing)
    return decisions.where(col("check_at") >= since)


def get_message_members(
    decisions: DataFrame,
    spans: DataFrame,
    routing: Routing,
    unmuted_spans: DataFrame | None = None,
) -> DataFrame:
    """Return each message's alerts, with ``is_firing`` and the latest span as of the check.

    A message includes firing alerts, plus alerts from the previous message that have since ended.
    A muted alert counts as neither firing nor ended.
    """
    is_unmuted = col("is_audible")
    is_present = col("is_present")
    send_decisions = decisions.where("firing_alerts > 0 OR previous_at IS NOT NULL")
    since = coalesce("previous_at", "check_at")
    span = struct("span_start", "span_end", "details")
    return (
        _join_active_spans(
            _with_roles(spans, unmuted_spans), send_decisions, since, routing
        )
        .groupBy(*_MESSAGE_COLUMNS, "subject")
        .agg(
            bool_or(is_unmuted & _span_contains("check_at")).alias("is_firing"),
            bool_or(is_unmuted & _span_contains("previous_at")).alias("was_firing"),
            bool_or(is_present & _span_contains("check_at")).alias("is_active"),
            max_by(span, when(is_present, col("span_start"))).alias("latest"),
        )
        .where("is_firing OR (was_firing AND NOT is_active)")
        .select(*_MESSAGE_COLUMNS, "subject", "is_firing", "latest.*")
        .withColumn("body", render_alert_block(col("firing_alerts") == 0))
    )


def build_member_report(members: DataFrame) -> DataFrame:
    """Format :func:`get_message_members` rows with a readable status and timestamps."""
    is_firing = col("is_firing")
    return members.select(
        *GROUP,
        timestamp_micros("check_at").alias("sent_at"),
        "subject",
        when(is_firing, "firing").otherwise("resolved").alias("member_status"),
        timestamp_micros("span_start").alias("starts_at"),
        when(~is_firing, timestamp_micros("span_end")).alias("ends_at"),
        "body",
    )


def paginate_messages(members: DataFrame, routing: Routing) -> DataFrame:
    """Build outbox rows by hashing message members into pages of up to about 50 firing alerts."""
    num_pages = ceil_div(greatest("firing_alerts", "previous_alerts"), ALERTS_PER_PAGE)
    page = pmod(xxhash64("subject"), num_pages) + 1
    blocks = sort_array(collect_list(struct("subject", "body")))
    color = when(col("firing_alerts") == 0, routing.setting("resolved_color"))
    return (
        members.groupBy(*_MESSAGE_COLUMNS, page.cast("int").alias("page"))
        .agg(array_join(blocks["body"], "\n").alias("body"))
        .withColumns(
            {
                "sent_at": timestamp_micros("check_at"),
                "receiver": routing.setting("receiver"),
                "title": title(),
                "color": color.otherwise(routing.setting("firing_color")),
            }
        )
        .withColumn("sent_date", utc_date("sent_at"))
    )


def compute_delivery_delays(
    spans: DataFrame, routing: Routing = DEFAULT_SETTINGS.routing
) -> DataFrame:
    """Return the time and delay of the first message that reported each episode as firing.

    Both are null if the episode ends before its group's next check or is inhibited until it ends.
    """
    spans = materialize(spans.select(*SPAN_COLUMNS))
    firing_checks = (
        compute_decisions(spans, routing)
        .where("firing_alerts > 0")
        .select(*GROUP, "check_at")
    )
    first_sent_at = F.min("check_at")
    return (
        union_all(
            [spans, _join_active_spans(spans, firing_checks, col("check_at"), routing)]
        )
        .groupBy(*ALERT_KEYS, "span_start")
        .agg(
            timestamp_micros("span_start").alias("starts_at"),
            timestamp_micros(first_sent_at).alias("first_sent_at"),
            ((first_sent_at - col("span_start")) / MICROS).alias("delay_seconds"),
        )
        .drop("span_start")
    )


def _with_roles(spans: DataFrame, unmuted_spans: DataFrame | None) -> DataFrame:
    active_spans = spans.withColumns(
        {"is_present": lit(True), "is_audible": lit(unmuted_spans is None)}
    )
    if unmuted_spans is None:
        return active_spans
    unmuted_flags = {"is_present": lit(False), "is_audible": lit(True)}
    return union_all(
        [active_spans, unmuted_spans.select(*SPAN_COLUMNS).withColumns(unmuted_flags)]
    )


def _span_contains(time_col: str) -> Column:
    return is_true(
        (col("span_start") <= col(time_col)) & (col(time_col) < col("span_end"))
    )


def _boundary_event(event_time: Column, **overrides: object) -> Column:
    defaults = {"audibility": 0, "presence": 0, "inhibition": 0, "due": None}
    return make_struct(
        at=event_time, **({"severity": col("severity")} | defaults | overrides)
    )


def _build_boundary_events(spans: DataFrame, routing: Routing) -> DataFrame:
    """Emit start and end events for each group's merged spans and those of its inhibiting group."""
    start = col("span_start")
    end = col("span_end")
    inhibited_severity = routing.silenced()
    unmuted_delta, active_delta = (
        col(flag).cast("int") for flag in ("is_audible", "is_present")
    )
    due_at = when(col("is_audible"), start + routing.micros("wait_seconds"))
    keys = [*GROUP, "is_audible", "is_present"]
    merged_spans = union_spans(
        spans.withColumn("due", due_at), keys, BLOCK_MICROS, due=of_first
    )
    boundary_events = explode_records(
        _boundary_event(
            start, audibility=unmuted_delta, presence=active_delta, due=col("due")
        ),
        _boundary_event(end, audibility=-unmuted_delta, presence=-active_delta),
        _boundary_event(start, severity=inhibited_severity, inhibition=1),
        _boundary_event(end, severity=inhibited_severity, inhibition=-1),
    )
    return merged_spans.select("alertname", boundary_events).where(
        "severity IS NOT NULL"
    )


def _schedule_checks(boundary_events: DataFrame, routing: Routing) -> DataFrame:
    """Return one row per scheduled check of each group."""
    interval = routing.check_seconds * MICROS
    series = sweep_groups(
        boundary_events,
        GROUP,
        ["at", "audibility", "presence", "inhibition", "due"],
        timers.check_series,
        "opened_at bigint, first_at bigint, last_at bigint",
        interval=interval,
    )
    check_times = sequence("first_at", "last_at", lit(interval))
    return series.select(*GROUP, "opened_at", explode(check_times).alias("check_at"))


def _evaluate_checks(
    spans: DataFrame, checks: DataFrame, routing: Routing
) -> DataFrame:
    checks = materialize(checks)
    firing_count = count_if("is_audible")
    # Union in the checks so that those with no matching spans still produce a row.
    check_spans = union_all(
        [_join_active_spans(spans, checks, col("check_at"), routing), checks]
    )
    check_stats = check_spans.groupBy(*GROUP, "check_at", "opened_at").agg(
        firing_count.alias("firing"),
        (count_if("is_present") - firing_count).alias("muted"),
        bit_xor(when(col("is_audible"), xxhash64("subject"))).alias("fingerprint"),
        routing.micros("repeat_seconds").alias("repeat"),
    )
    columns = ["check_at", "opened_at", "firing", "muted", "fingerprint", "repeat"]
    return sweep_groups(check_stats, GROUP, columns, timers.decisions, DECISION_SCHEMA)


def _join_active_spans(
    spans: DataFrame, checks: DataFrame, since: Column, routing: Routing
) -> DataFrame:
    """Join each check to its group's spans that overlap ``[since, check_at]``, once per pair.

    The range join uses time buckets one check interval wide. Each bucket holds only a few checks,
    so the spans of an alert storm need not be shuffled to a single task.
    """
    bucket_size = routing.check_seconds * MICROS
    start = col("span_start")
    end = col("span_end")
    check_at = col("check_at")

    def explode_buckets(
        df: DataFrame, first_time: Column, last_time: Column
    ) -> DataFrame:
        buckets = sequence(
            floor_div(first_time, bucket_size), floor_div(last_time, bucket_size)
        )
        return df.withColumn("cell", explode(buckets))

    spans = explode_buckets(spans, start, end - 1)
    checks = explode_buckets(checks, since, check_at)
    joined = lookup_join(spans, checks, [*GROUP, "cell"])
    is_first_shared_bucket = col("cell") == floor_div(
        greatest(start, since), bucket_size
    )
    return joined.where((start <= check_at) & (since < end) & is_first_shared_bucket)
