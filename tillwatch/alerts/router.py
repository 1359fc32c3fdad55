"""Route alerts incrementally, allowing late and out-of-order events.

Results before the earliest new event cannot change, so the router restores each group's timers from
the stored decisions and recomputes from that time onward. The output matches a full batch run, at a
cost that scales with the event's lateness.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, timestamp_micros

from tillwatch.alerts.episodes import SPAN_COLUMNS, merge_post_spans, posts_to_spans
from tillwatch.alerts.notifying import DECISION_SCHEMA, Outbox, recompute_decisions
from tillwatch.alerts.routing import Routing
from tillwatch.alerts.settings import DEFAULT_SETTINGS
from tillwatch.functions.times import utc_date
from tillwatch.operators.joins import union_all
from tillwatch.sources.revising import read_since, replace_since
from tillwatch.sources.scratch import materialize, materialize_measured
from tillwatch.sources.tables import StoredTable, collect_partition_values

_SPANS_SCHEMA = (
    "alertname string, severity string, subject string, span_start bigint, span_end bigint, "
    "details struct<project string, summary string, description string, runbook string, "
    "dashboard string>, day date"
)
_DECISIONS_SCHEMA = f"alertname string, severity string, {DECISION_SCHEMA}, day date"


class Router:
    """Maintains the ``episodes``, ``decisions`` and ``outbox`` tables under one base directory."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        routing: Routing = DEFAULT_SETTINGS.routing,
    ):
        self.outbox = Outbox(spark, f"{base_dir}/outbox", routing)
        self.episodes = StoredTable(spark, f"{base_dir}/episodes", _SPANS_SCHEMA, "day")
        self.decisions = StoredTable(
            spark, f"{base_dir}/decisions", _DECISIONS_SCHEMA, "day"
        )
        self.tables = [self.outbox.table, self.episodes, self.decisions]

    def revise(
        self, events: DataFrame, since: int, lasting_until: int | None = None
    ) -> None:
        """Recompute from ``since`` onward, given all ``events`` in that period as post spans.

        For events that do not time out, an open episode extends to ``lasting_until`` unless an
        event ends it. The call is safe to retry after a partial failure.
        """
        end = col("span_end")
        check_at = col("check_at")
        open_episodes = read_since(self.episodes, end, since).where(
            col("span_start") < since
        )
        open_episodes = open_episodes.withColumns(
            {"span_end": greatest(end, lit(lasting_until)), "post_order": lit(0)}
        )
        episodes = merge_post_spans(union_all([open_episodes, events])).select(
            *SPAN_COLUMNS, "details"
        )
        episodes = materialize(episodes.withColumn("day", _micros_to_date(end)))

        stale_decisions = read_since(self.decisions, check_at, since)
        lookback_start = stale_decisions.select(
            least(F.min("previous_at"), lit(since))
        ).first()[0]
        closed_episodes = read_since(self.episodes, end, lookback_start).where(
            end < since
        )
        spans = episodes.unionByName(closed_episodes).drop("day")
        decisions = materialize(
            recompute_decisions(spans, self.outbox.routing, since, stale_decisions)
        )

        replace_since(self.episodes, episodes, end, since)
        decisions_with_day = decisions.withColumn("day", _micros_to_date(check_at))
        replace_since(self.decisions, decisions_with_day, check_at, since)
        self.outbox.revise(decisions, spans, since)


class PostRouter(Router):
    """A router for posted alerts that also maintains the ``posts`` table."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        routing: Routing = DEFAULT_SETTINGS.routing,
    ):
        super().__init__(spark, base_dir, routing)
        schema = f"{_SPANS_SCHEMA}, post_order decimal(38,0)"
        self.posts = StoredTable(
            spark, f"{base_dir}/posts", schema, "day", sort_by=["span_start"]
        )
        self.tables.append(self.posts)

    def take(self, posts: DataFrame) -> None:
        """Ingest posts, however late, and update the outbox. Already stored posts are skipped."""
        start = col("span_start")
        spans, batch_stats = materialize_measured(
            posts_to_spans(posts, self.outbox.routing).withColumn(
                "day", _micros_to_date(start)
            ),
            since=F.min(start),
            days=collect_partition_values("day"),
        )
        self.outbox.table.create_if_absent()
        if (since := batch_stats["since"]) is not None:
            self.posts.insert_absent(
                spans, ["post_order"], batch_stats["days"], among=start >= since
            )
            self.revise(read_since(self.posts, start, since), since)


def _micros_to_date(micros: Column) -> Column:
    return utc_date(timestamp_micros(micros))
