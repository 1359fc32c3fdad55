"""Streaming jobs for alert rule evaluation, alert routing, and both combined."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    lit,
    sequence,
    unix_micros,
    when,
)

from tillwatch.alerts.episodes import OPEN_END_MICROS
from tillwatch.alerts.evaluation import (
    state_changes_to_spans,
    get_state_changes_with_values,
)
from tillwatch.alerts.router import PostRouter, Router
from tillwatch.alerts.routing import Routing
from tillwatch.alerts.rules import RuleGroup
from tillwatch.alerts.settings import DEFAULT_SETTINGS, AlertingSettings
from tillwatch.functions.times import MICROS, MINUTE, slot_floor, slot_time, utc_date
from tillwatch.metrics.ranges import LABELS, SERIES, filter_finite_samples
from tillwatch.metrics.samples import SampleStore, with_scrape_date
from tillwatch.sources.revising import MergeOnReadTable, read_since
from tillwatch.sources.scratch import materialize_measured
from tillwatch.sources.tables import StoredTable, collect_partition_values
from tillwatch.streaming.jobs import StreamJob

_CHANGES_SCHEMA = (
    "alertname string, target_name string, scrape_job string, dag_id string, "
    "changed_at timestamp, new_state string, fired_value double, change_date date, sign bigint"
)

# Series are re-evaluated in time buckets (cells) of this duration.
_CELL_SECONDS = 2 * MINUTE
_CELL_KEYS = [*LABELS, "cell"]

# Sorted samples compress so well that shuffle size is a poor estimate of task memory usage.
_CELLS_PER_TASK = 2**12

_SAMPLE_KEYS = ["scrape_date", "scraped_at", *SERIES]


class AlertStates(StreamJob):
    """Maintains the history of alert state changes, handling out-of-order samples.

    A state change depends only on its label set's samples within the lookback window (range plus
    hold duration, about twenty minutes). Each label set is re-evaluated for that long after its new
    samples, and the deltas are appended: new state changes and retractions of invalidated ones.
    """

    input_table = "metric_samples"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: RuleGroup = DEFAULT_SETTINGS.rules,
        *derived_tables: StoredTable,
    ):
        self.samples = SampleStore(spark, f"{folder}/samples").table
        self.changes = MergeOnReadTable(
            spark,
            f"{folder}/changes",
            _compute_net_changes,
            schema=_CHANGES_SCHEMA,
            partition_by="change_date",
        )
        self._rules = rules
        super().__init__(spark, folder, [self.samples, self.changes, *derived_tables])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch = filter_finite_samples(
            batch, [signal.metric for signal in self._rules.used_signals.values()]
        )
        cells, stats = materialize_measured(
            self._cells_around(batch),
            self.spark,
            days=collect_partition_values(utc_date(_cell_start_time(col("cell")))),
            count=count("*"),
            first=F.min("cell"),
            first_stale=F.min(when(col("is_stale"), col("cell"))),
        )
        if not (days := stats["days"]):
            return
        in_range = col("scraped_at") >= _cell_start_time(lit(stats["first"]))
        incoming = with_scrape_date(batch)
        self.samples.insert_absent(
            incoming, _SAMPLE_KEYS, days, among=in_range, drop_copies=True
        )

        samples = _filter_to_cells(
            self.samples.read(days).where(in_range), "scraped_at", cells
        )
        parallelism = self.spark.sparkContext.defaultParallelism
        num_tasks = max(parallelism, stats["count"] // _CELLS_PER_TASK + 1)
        recomputed = get_state_changes_with_values(
            samples, self._rules, has_copies=False, tasks=num_tasks
        )
        recomputed = recomputed.withColumns(
            {"change_date": utc_date("changed_at"), "sign": lit(1)}
        )
        retractions = self.changes.read_changes(days).withColumn("sign", -col("sign"))
        deltas = _filter_to_cells(
            recomputed.unionByName(retractions), "changed_at", cells.where("is_stale")
        )
        self.changes.append(_compute_net_changes(deltas))
        self.derive(stats["first_stale"] * _CELL_SECONDS * MICROS)

    def derive(self, since_micros: int) -> None:
        """Update derived tables after state changes from ``since_micros`` on were recomputed."""

    def read(self) -> DataFrame:
        return self.changes.read().drop("fired_value", "change_date", "sign")

    def _cells_around(self, batch: DataFrame) -> DataFrame:
        """Return the time buckets the batch invalidates, plus the lookback buckets they need."""
        lookback = -(-self._rules.memory_seconds // _CELL_SECONDS)
        sample_cell = col("touched")
        return (
            batch.select(
                *LABELS, slot_floor("scraped_at", _CELL_SECONDS).alias("touched")
            )
            .distinct()
            .withColumn(
                "cell",
                explode(sequence(sample_cell - lookback, sample_cell + lookback)),
            )
            .groupBy(*_CELL_KEYS)
            .agg(bool_or(col("cell") >= sample_cell).alias("is_stale"))
        )


class SloMonitoring(AlertStates):
    """Turns incoming samples into outbox notifications and supersedes invalidated ones."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        alerting: AlertingSettings = DEFAULT_SETTINGS,
    ):
        self._router = Router(spark, folder, alerting.routing)
        self.outbox = self._router.outbox
        super().__init__(spark, folder, alerting.rules, *self._router.tables)

    def derive(self, since_micros: int) -> None:
        changes = read_since(self.changes, unix_micros("changed_at"), since_micros)
        self._router.revise(
            state_changes_to_spans(changes, self._rules),
            since_micros,
            lasting_until=OPEN_END_MICROS,
        )

    def read(self) -> DataFrame:
        return self.outbox.messages()


class AlertRouter(StreamJob):
    """Keeps the outbox consistent with all alert posts received, regardless of arrival order."""

    input_table = "alert_posts"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        routing: Routing = DEFAULT_SETTINGS.routing,
    ):
        self._router = PostRouter(spark, folder, routing)
        self.outbox = self._router.outbox
        super().__init__(spark, folder, self._router.tables)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._router.take(batch)

    def read(self) -> DataFrame:
        return self.outbox.messages()


def _cell_start_time(cell: Column) -> Column:
    return slot_time(cell, _CELL_SECONDS)


def _filter_to_cells(df: DataFrame, time_col: str, cells: DataFrame) -> DataFrame:
    bucketed = df.withColumn("cell", slot_floor(time_col, _CELL_SECONDS))
    return bucketed.join(cells, _CELL_KEYS, "semi").select(*df.columns)


def _compute_net_changes(changes: DataFrame) -> DataFrame:
    summed = changes.groupBy(*changes.drop("sign").columns).agg(
        F.sum("sign").alias("sign")
    )
    return summed.where("sign != 0")
