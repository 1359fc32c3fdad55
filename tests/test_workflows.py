import math
from collections import defaultdict
from datetime import timedelta
from statistics import median

import pytest

from tests.support import (
    at,
    read_input_records,
    collect_records,
    create_input_df,
    collect_tuples,
)
from tillwatch.workflows import queries
from tillwatch.workflows.durations import predict_durations
from tillwatch.workflows.reporting import metric_lines
from tillwatch.workflows.runs import build_run_slo_report, compute_slo_attainment


def attempt(number: int, seconds: float = 10, **overrides) -> dict:
    return {
        "attempt_id": number,
        "dag_id": "daily",
        "run_id": f"run{number}",
        "scheduled_at": at(),
        "task_id": "load",
        "try_number": 1,
        "task_state": "success",
        "started_at": at(),
        "ended_at": at(seconds),
    } | overrides


def test_run_slo_report_uses_latest_attempt_per_task(spark):
    attempts = [
        attempt(0, task_state="failed"),
        attempt(1, 301, run_id="run0", try_number=2),
        attempt(2, 300, scheduled_at=at(hours=6)),
        attempt(3, task_state=None),
    ]
    report_df = build_run_slo_report(create_input_df(spark, "task_runs", attempts))
    assert collect_tuples(
        report_df, "run_id", "run_state", "over_limit", "deadline", "met_deadline"
    ) == [
        ("run0", "success", True, at(hours=6), True),
        ("run2", "success", False, at(hours=30), True),
        ("run3", "running", False, at(hours=6), False),
    ]


def test_emits_metric_lines_for_finished_attempts_and_runs(spark):
    attempts = [
        attempt(0, 1.5, task_state="failed", started_at=None),
        attempt(1, 4, run_id="run0", try_number=2),
        attempt(2, task_state="running"),
    ]
    lines_df = metric_lines(create_input_df(spark, "task_runs", attempts), exporter="e")
    assert lines_df.dtypes == create_input_df(spark, "statsd_lines", []).dtypes
    assert collect_tuples(lines_df, "received_at", "raw_line") == [
        (at(1.5), "airflow.ti.failures:1|c"),
        (at(4), "airflow.dag.daily.load.duration:4000|ms"),
        (at(4), "airflow.dagrun.duration.success.daily:4000|ms"),
        (at(4), "airflow.ti.successes:1|c"),
    ]


def test_duration_model_is_comparable_to_median_baseline_on_holdout_set(
    spark, data_dir
):
    attempts = read_input_records(data_dir, "task_runs")
    holdout_start = max(row["scheduled_at"] for row in attempts) - timedelta(hours=168)
    training, holdout = defaultdict(list), {}
    for row in attempts:
        is_timed_success = (
            row["task_state"] == "success" and row["started_at"] and row["ended_at"]
        )
        if (
            is_timed_success
            and (seconds := (row["ended_at"] - row["started_at"]).total_seconds()) > 0
        ):
            if row["scheduled_at"] < holdout_start:
                training[row["dag_id"], row["task_id"]].append(seconds)
            else:
                holdout[row["attempt_id"]] = (row["dag_id"], row["task_id"]), seconds
    all_training_durations = [
        seconds for group in training.values() for seconds in group
    ]
    baseline_error = sum(
        abs(math.log(median(training.get(task, all_training_durations)) / seconds))
        for task, seconds in holdout.values()
    )

    predictions = collect_records(queries.task_duration_model(spark, data_dir))
    assert sorted(row["attempt_id"] for row in predictions) == sorted(holdout)
    model_error = sum(
        abs(math.log(row["expected_seconds"] / row["actual_seconds"]))
        for row in predictions
    )
    assert model_error <= 1.25 * baseline_error


def test_flags_slow_attempts_in_unseen_workflows_and_tasks(spark):
    holdout_fields = {"scheduled_at": at(weeks=1)}
    attempts = [
        *(
            attempt(number, seconds)
            for number, seconds in enumerate([10, 10, 10, 10, 900])
        ),
        attempt(5, 29, **holdout_fields),
        attempt(6, 31, dag_id="new", **holdout_fields),
        attempt(7, 31, task_id="new", **holdout_fields),
    ]
    predictions_df = predict_durations(
        create_input_df(spark, "task_runs", attempts), at(weeks=1)
    )
    expected = pytest.approx(10)
    assert collect_tuples(predictions_df) == [
        (5, 29, expected, False),
        (6, 31, expected, True),
        (7, 31, expected, True),
    ]


def test_slo_attainment_is_fraction_of_compliant_runs_in_trailing_week(spark):
    def make_daily_attempt(day: int, seconds: float = 10, **overrides) -> dict:
        times = {"scheduled_at": at(days=day), "started_at": at(days=day)}
        return attempt(day, ended_at=at(seconds, days=day), **times, **overrides)

    attempts = [
        make_daily_attempt(0),
        make_daily_attempt(1, 301),
        make_daily_attempt(6, task_state="failed"),
        make_daily_attempt(7),
        make_daily_attempt(8),
    ]
    attainment_df = compute_slo_attainment(
        build_run_slo_report(create_input_df(spark, "task_runs", attempts))
    )
    ratios = [
        ratio for _, ratio in collect_tuples(attainment_df, "due_date", "attainment")
    ]
    assert ratios == [1, 1 / 2, 1 / 3, 1 / 3, 2 / 3]
