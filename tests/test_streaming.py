"""Test streaming jobs against out-of-order rows, cross-batch duplicates and crashes."""

import json
import re
from itertools import count
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from tests import plain_router
from tests.support import (
    assert_matches_sql,
    at,
    read_input_records,
    get_physical_plan,
    make_transaction,
    run_sql,
    create_input_df,
    collect_tuples,
    values,
)
from tillwatch.alerts.episodes import alert_spans
from tillwatch.alerts.evaluation import (
    alerts_from_samples,
    alerts_to_spans,
    get_state_changes,
)
from tillwatch.alerts.expected_sql import FIRED_ALERTS, STATE_CHANGES
from tillwatch.alerts.notifying import Outbox
from tillwatch.lineage.expected_sql import CURRENT_EDGES
from tillwatch.logs.expected_sql import LINES_AND_ERRORS_BY_PROJECT, STORED_LINES
from tillwatch.metrics.expected_sql import CURRENT_SERIES
from tillwatch.metrics.ranges import LABELS
from tillwatch.sources.files import Journal
from tillwatch.sources.inputs import read_input
from tillwatch.streaming import jobs, queries
from tillwatch.streaming.alerts import AlertRouter, AlertStates, SloMonitoring
from tillwatch.streaming.expected_sql import (
    HOURLY_SALES,
    INTAKE_PER_MINUTE,
    STAGED_FEED,
)
from tillwatch.streaming.lineage import CurrentLineage
from tillwatch.streaming.logs import LogCollection, LogIntake, LogRates
from tillwatch.streaming.metrics import SeriesUpdates
from tillwatch.streaming.sales import FeedStaging, HourlySales

_EXPECTED = {
    LogCollection: STORED_LINES,
    LogRates: LINES_AND_ERRORS_BY_PROJECT,
    LogIntake: INTAKE_PER_MINUTE,
    FeedStaging: STAGED_FEED,
    HourlySales: HOURLY_SALES,
    SeriesUpdates: CURRENT_SERIES,
    CurrentLineage: CURRENT_EDGES,
    AlertStates: STATE_CHANGES,
}
_MESSAGE = ("alertname", "severity", "sent_at", "firing_alerts")


class Rig:
    """Feeds files to a streaming job, recreating it on each start to simulate a process restart."""

    def __init__(self, spark, base_dir, monkeypatch):
        self._spark = spark
        self._folder = base_dir
        self._monkeypatch = monkeypatch
        self._numbers = count()
        self.inbox = base_dir / "inbox"
        self.inbox.mkdir()

    def use(self, kind, **options) -> None:
        self.job = lambda: kind(self._spark, f"{self._folder}/job", **options)

    def deliver(self, rows: list[dict]) -> None:
        table = create_input_df(self._spark, self.job().input_table, rows).toArrow()
        pq.write_table(table, self.inbox / f"{next(self._numbers)}.parquet")

    def run(self) -> None:
        """Process all available input, one file per micro-batch."""
        self.job().start(str(self.inbox), max_batch_bytes=1).awaitTermination()

    def crash_after_first_change(self) -> None:
        """Run the job and simulate a crash right after the first table commit of a batch."""
        original_append = Journal.append

        def append_then_fail(*args):
            original_append(*args)
            raise OSError("the machine was lost")

        with self._monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            patch.setattr(Journal, "append", append_then_fail)
            self.run()


@pytest.fixture
def rig(spark, tmp_path, monkeypatch) -> Rig:
    return Rig(spark, tmp_path, monkeypatch)


@pytest.mark.parametrize("kind", _EXPECTED, ids=lambda kind: kind.__name__)
def test_out_of_order_batches_and_crash_do_not_change_result(spark, odd_dir, rig, kind):
    mappings_df = read_input(spark, odd_dir, "metric_mappings")
    rig.use(kind, **({"mappings": mappings_df} if kind is SeriesUpdates else {}))
    rows = read_input_records(odd_dir, kind.input_table)
    Random(2).shuffle(rows)

    rig.deliver(rows[1::3])
    rig.deliver(rows[2::3])
    rig.run()
    rig.deliver(rows[::3])
    rig.crash_after_first_change()
    rig.run()
    assert_matches_sql(rig.job().read(), _EXPECTED[kind], odd_dir)


def test_router_replay_matches_reference_router(spark, data_dir):
    notifications_df = queries.stream_alert_notifications(spark, data_dir)
    assert collect_tuples(notifications_df) == plain_router.route(
        read_input_records(data_dir, "alert_posts")
    )


def test_monitoring_replay_matches_sql_rules_and_reference_router(spark, sample_dir):
    alerts = map(dict.values, run_sql(FIRED_ALERTS, sample_dir).to_pylist())
    periods = [
        (name, severity, tuple(labels), start, end)
        for name, severity, *labels, _, start, end, _ in alerts
    ]
    notifications = collect_tuples(
        queries.stream_slo_monitoring(spark, sample_dir), *_MESSAGE
    )
    assert notifications == plain_router.counted(plain_router.messages(periods))


@pytest.mark.parametrize(
    ("kind", "time", "spans_of"),
    [
        (AlertRouter, "received_at", alert_spans),
        (
            SloMonitoring,
            "scraped_at",
            lambda df: alerts_to_spans(alerts_from_samples(df), LABELS),
        ),
    ],
    ids=["posts", "samples"],
)
def test_outbox_matches_batch_run_after_late_data_and_crash(
    spark, odd_dir, rig, tmp_path, kind, time, spans_of
):
    """Consecutive files overlap in event time, so the job must resume open alert groups."""
    rows = read_input_records(odd_dir, kind.input_table)
    rng = Random(4)
    rows.sort(key=lambda row: row[time].timestamp() + rng.randrange(1200))
    batch_size = len(rows) // 3
    rig.use(kind)
    rig.deliver(rows[:batch_size])
    rig.deliver(rows[batch_size : 2 * batch_size])
    rig.run()
    assert not rig.job().read().isEmpty()
    rig.deliver(rows[2 * batch_size :])
    rig.crash_after_first_change()
    rig.run()

    batch_outbox = Outbox(spark, f"{tmp_path}/at_once")
    batch_outbox.route(spans_of(read_input(spark, odd_dir, kind.input_table)))
    assert collect_tuples(rig.job().outbox.table.read()) == collect_tuples(
        batch_outbox.table.read()
    )


def test_router_preserves_repeat_timer_with_out_of_order_posts(rig):
    firing_post = {
        "alertname": "Down",
        "severity": "critical",
        "subject": "a",
        "post_status": "firing",
    }
    posts = [
        firing_post | {"post_id": n, "received_at": at(n * 240)} for n in range(-25, 25)
    ]
    rig.use(AlertRouter)
    for batch in (posts[20:40], posts[:20], posts[40:]):
        rig.deliver(batch)
    rig.run()
    assert collect_tuples(rig.job().read(), *_MESSAGE) == plain_router.route(posts)


@pytest.mark.parametrize("kind", [SeriesUpdates, CurrentLineage, AlertStates])
def test_small_batch_has_low_write_amplification(sample_dir, rig, tmp_path, kind):
    rows = read_input_records(sample_dir, kind.input_table)
    row_counts = []
    rig.use(kind)
    for batch in (rows[3:], rows[:3]):
        rig.deliver(batch)
        rig.run()
        files = (tmp_path / "job").rglob("*.parquet")
        row_counts.append(sum(pq.read_metadata(file).num_rows for file in files))
    assert row_counts[0] > 100 and row_counts[1] - row_counts[0] < 10


def failed_runs(seconds: int, value: float | None, **overrides) -> dict:
    """Build a metric sample for the failed DAG run counter."""
    labels = {"target_name": "t", "scrape_job": "j", "dag_id": "d"}
    sample = {"metric": "airflow_dagrun_duration_failed_count", "sample_value": value}
    return labels | sample | {"scraped_at": at(seconds)} | overrides


def test_samples_shuffle_once_on_write_with_no_extra_deduplication_shuffle(
    spark, tmp_path, monkeypatch
):
    job = AlertStates(spark, str(tmp_path))
    original_save = DataFrameWriter.save
    shuffles = {}

    def spy_save(writer, path, *args, **kwargs):
        shuffles[path] = re.findall(
            r"Arguments: (\w+partitioning.*)", get_physical_plan(writer._df)
        )
        original_save(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", spy_save)
    for batch_id in range(2):
        job.apply(
            create_input_df(spark, "metric_samples", [failed_runs(batch_id, 0.0)] * 2),
            batch_id,
        )
        assert len(shuffles[job.samples.path]) == 1
        assert not any("sample_value" in keys for keys in shuffles[job.changes.path])


def test_alert_states_match_batch_run_with_duplicates_nulls_and_empty_batch(
    spark, tmp_path
):
    """A sample with a null label is stored once per batch, and never evaluated."""
    first_batch = [
        failed_runs(0, 1.0),
        failed_runs(10, None),
        failed_runs(20, float("nan")),
    ]
    first_batch += [failed_runs(0, 1.0, dag_id=None), failed_runs(10, 5.0, dag_id=None)]
    second_batch = [
        *first_batch,
        failed_runs(40, 3.0),
        failed_runs(50, 9.0, metric=None),
    ]
    job = AlertStates(spark, str(tmp_path))
    for batch_id, batch in enumerate([first_batch * 2, [], second_batch * 2]):
        job.apply(create_input_df(spark, "metric_samples", batch), batch_id)

    stored_samples = collect_tuples(job.samples.read(), "dag_id", "sample_value")
    assert stored_samples == [
        ("d", 1.0),
        ("d", 3.0),
        *[(None, 1.0)] * 2,
        *[(None, 5.0)] * 2,
    ]
    assert values(job.read(), "new_state") == ["firing", "inactive"]
    labelled_df = create_input_df(spark, "metric_samples", second_batch).dropna(
        subset=LABELS
    )
    assert collect_tuples(job.read()) == collect_tuples(get_state_changes(labelled_df))


def test_staging_state_store_excludes_payload(spark, rig, tmp_path):
    rig.use(FeedStaging)
    rig.deliver([make_transaction("a", feed_id=5), make_transaction("a", feed_id=4)])
    rig.run()
    state_df = spark.read.format("statestore").load(f"{tmp_path}/job/_position")
    dtypes = [dtype for _, dtype in state_df.select("key.*", "value.*").dtypes]
    assert dtypes == ["string", "bigint", "bigint", "date"] and state_df.count() == 1
    assert values(rig.job().read(), "feed_id") == [4]


def test_late_message_with_lower_feed_id_reassigns_sale_hour(rig):
    rig.use(HourlySales)
    rig.deliver(
        [
            make_transaction("a", feed_id=5),
            make_transaction("b", feed_id=6, region="DN"),
        ]
    )
    rig.run()
    late_times = {"received_at": at(days=40), "event_time": at(hours=3)}
    rig.deliver(
        [
            make_transaction("a", feed_id=1, **late_times),
            make_transaction("b", feed_id=7, **late_times),
        ]
    )
    rig.run()

    hourly_sales = collect_tuples(
        rig.job().read(), "hour_start", "region", "transactions"
    )
    assert hourly_sales == [(at(), "DN", 1), (at(hours=3), "HN", 1)]


def test_new_transactions_do_not_rewrite_existing_partitions(rig):
    rig.use(FeedStaging)
    folders = []
    for feed_id in (1, 2):
        rig.deliver(
            [
                make_transaction(f"t{feed_id}", feed_id=feed_id),
                make_transaction("t1", feed_id=9 + feed_id),
            ]
        )
        rig.run()
        folders.append(rig.job().staged.folders())
    assert folders[1][:1] == folders[0]
    assert values(rig.job().read(), "feed_id") == [1, 2]


def test_running_job_compacts_and_deletes_its_own_small_files(
    rig, tmp_path, monkeypatch
):
    monkeypatch.setattr(jobs, "_BATCHES_PER_CLEANUP", 3)
    monkeypatch.setattr(jobs, "_READER_GRACE_SECONDS", 0)
    rig.use(FeedStaging)
    for feed_id in range(3):
        rig.deliver([make_transaction(f"t{feed_id}", feed_id=feed_id)])
    query = rig.job().start(str(rig.inbox), every_seconds=1, max_batch_bytes=1)
    try:
        query.processAllAvailable()
    finally:
        query.stop()

    assert values(rig.job().read(), "feed_id") == [0, 1, 2]
    assert len(list((tmp_path / "job" / "staged").rglob("*.parquet"))) == 1


def test_log_intake_counts_late_records_exactly_once(rig):
    def make_log_record(**offset) -> dict:
        return {"container_name": "/a", "received_at": at(**offset), "envelope": "é"}

    rig.use(LogIntake)
    rig.deliver(
        [make_log_record(hours=0), make_log_record(hours=2), make_log_record(hours=169)]
    )
    rig.run()
    rig.deliver([make_log_record(hours=0), make_log_record(hours=2, seconds=59)])
    rig.crash_after_first_change()
    rig.run()
    counts = collect_tuples(rig.job().read(), "minute", "lines", "bytes")
    assert counts == [(at(), 2, 4), (at(hours=2), 2, 4), (at(hours=169), 1, 2)]


def test_ingests_json_and_limits_batch_size(rig):
    rig.use(LogCollection)
    envelope = json.dumps({"log": "DEBUG x", "time": at().isoformat()})
    row = {
        "container_name": "/gov-loki",
        "received_at": at().isoformat(),
        "envelope": envelope,
    }
    for log_id in (1, 2):
        (rig.inbox / f"{log_id}.json").write_text(json.dumps(row | {"log_id": log_id}))

    job = rig.job()
    job.start(str(rig.inbox), max_batch_bytes=10, file_format="json").awaitTermination()
    assert collect_tuples(job.store.outcomes.read()) == [
        ("batch 0", "debug_log_filtered", 1),
        ("batch 1", "debug_log_filtered", 1),
    ]
