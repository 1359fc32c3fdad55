import json

import pytest

from tests.support import collect_tuples, values
from tillwatch.plans import queries
from tillwatch.plans.run_state import RetriesExhaustedError, RunActiveError, RunState
from tillwatch.workflows.runs import build_retry_report


class FlakyStep:
    """A stub step that raises ``OSError`` on its first ``failures`` calls, then succeeds."""

    def __init__(self, failures: int = 0):
        self.failures, self.calls = failures, 0

    def __call__(self) -> None:
        self.calls += 1
        if self.calls <= self.failures:
            raise OSError("lost an executor")


def get_step_statuses(state: RunState) -> list[tuple]:
    return [
        row[1:]
        for row in collect_tuples(
            state.steps(), "step_no", "step", "attempts", "status"
        )
    ]


def test_step_is_retried_at_most_twice_across_restarts(spark, tmp_path):
    steps = {
        "flaky": FlakyStep(failures=2),
        "broken": FlakyStep(failures=9),
        "last": FlakyStep(),
    }
    with pytest.raises(OSError):
        RunState(spark, str(tmp_path)).carry_out("monday", steps)
    state = RunState(spark, str(tmp_path))
    with pytest.raises(RetriesExhaustedError):
        state.carry_out("monday", steps)

    assert [step.calls for step in steps.values()] == [3, 3, 0]
    assert get_step_statuses(state) == [
        ("flaky", 3, "success"),
        ("broken", 3, "failed"),
        ("last", 0, "skipped"),
    ]


def test_retry_report_includes_attempts_from_all_runs(spark, tmp_path):
    state = RunState(spark, str(tmp_path))
    state.carry_out("monday", {"load": FlakyStep(failures=1)})
    state.carry_out("tuesday", {"load": FlakyStep()})
    report_df = build_retry_report(state.attempts("daily"))
    assert collect_tuples(
        report_df, "task_id", "runs", "attempts", "recovered_runs"
    ) == [("load", 2, 3, 1)]


def test_concurrent_run_is_rejected(spark, tmp_path):
    def start_concurrent_run():
        with pytest.raises(RunActiveError, match="monday"):
            RunState(spark, str(tmp_path)).carry_out("tuesday", {"step": FlakyStep()})

    RunState(spark, str(tmp_path)).carry_out("monday", {"step": start_concurrent_run})


def test_original_run_aborts_after_takeover(spark, tmp_path):
    def take_over_run():
        RunState(spark, str(tmp_path)).carry_out(
            "monday", {"first": FlakyStep()}, take_over=True
        )

    next_step = FlakyStep()
    with pytest.raises(RunActiveError):
        RunState(spark, str(tmp_path)).carry_out(
            "monday", {"first": take_over_run, "next": next_step}
        )
    assert next_step.calls == 0
