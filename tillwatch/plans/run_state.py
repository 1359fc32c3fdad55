"""Run state persisted to files so that another process can resume the run."""

import copy
import logging
import time
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    inline,
    lit,
    posexplode,
    timestamp_seconds,
    xxhash64,
)

from tillwatch.operators.ranking import last_row
from tillwatch.quality.suite import QualityError
from tillwatch.sources.files import ConcurrentWriteError, Journal
from tillwatch.sources.inputs import create_local_dataframe

MAX_RETRIES = 2

_RUN_SCHEMA = (
    "run_id string, started_at double, steps array<struct<name string, "
    "attempts array<struct<state string, started_at double, ended_at double>>>>"
)
_STEPS_SCHEMA = (
    "run_id string, step_no int, step string, attempts int, status string, seconds double, "
    "error string"
)

_log = logging.getLogger(__name__)


class RunActiveError(RuntimeError):
    """Another run holds the lock on the same output."""


class RetriesExhaustedError(RuntimeError):
    """A step has exhausted its retries. Fix the cause and start a new run."""


class RunState:
    """Tracks step progress for the runs on one output, with a lock allowing one active run."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._journal = Journal(spark, path)
        self._number, self._run = 0, {}

    def carry_out(
        self,
        run_id: str,
        actions: Mapping[str, Callable[[], None]],
        retry_delay_seconds: float = 0,
        take_over: bool = False,
    ) -> None:
        """Execute the steps in order, skipping those already completed for this ``run_id``.

        If a step fails permanently, the rest are skipped and its error is raised. ``take_over``
        breaks the lock of a dead process; if that process is still alive, its next journal write fails.
        """
        self._claim(run_id, actions, take_over)
        try:
            for step in self._run["steps"]:
                while step["status"] != "success":
                    self._attempt(step, actions[step["name"]])
                    if step["status"] == "failed":
                        time.sleep(retry_delay_seconds)
        finally:
            self._release()

    def steps(self) -> DataFrame:
        """Return the latest run's steps with attempt count, status, duration and last error."""
        run, rows = self._journal.latest()[1], []
        for step_no, step in enumerate(run.get("steps", []), start=1):
            attempts = step["attempts"]
            finished = [attempt for attempt in attempts if attempt["ended_at"]]
            seconds = sum(
                attempt["ended_at"] - attempt["started_at"] for attempt in finished
            )
            summary = len(attempts), step["status"], seconds, step["error"]
            rows.append((run["run_id"], step_no, step["name"], *summary))
        return create_local_dataframe(self._spark, rows, _STEPS_SCHEMA)

    def attempts(self, workflow: str) -> DataFrame:
        """Return the attempts of all runs as ``task_runs`` rows for the workflow reports."""
        journal_df = self._spark.read.json(self._path, _RUN_SCHEMA).select(
            "*", "_metadata.file_name"
        )
        return (
            last_row(journal_df, ["run_id"], "file_name")
            .select("run_id", "started_at", inline("steps"))
            .select("*", posexplode("attempts").alias("index", "attempt"))
            .select(
                xxhash64("run_id", "name", "index").alias("attempt_id"),
                lit(workflow).alias("dag_id"),
                "run_id",
                timestamp_seconds("started_at").alias("scheduled_at"),
                col("name").alias("task_id"),
                (col("index") + 1).alias("try_number"),
                col("attempt.state").alias("task_state"),
                timestamp_seconds("attempt.started_at").alias("started_at"),
                timestamp_seconds("attempt.ended_at").alias("ended_at"),
            )
        )

    def _claim(self, run_id: str, step_names: Iterable[str], take_over: bool) -> None:
        self._number, latest_run = self._journal.latest()
        if latest_run.get("active") and not take_over:
            raise RunActiveError(f"run {latest_run['run_id']} is still active")
        resumed_run = (
            copy.deepcopy(latest_run) if latest_run.get("run_id") == run_id else {}
        )
        saved_steps = {step["name"]: step for step in resumed_run.get("steps", [])}
        self._run = {
            "run_id": run_id,
            "started_at": resumed_run.get("started_at", time.time()),
            "active": True,
            "steps": [
                saved_steps.get(
                    name,
                    {"name": name, "status": "pending", "error": None, "attempts": []},
                )
                for name in step_names
            ],
        }
        self._record()

    def _attempt(self, step: dict, action: Callable[[], None]) -> None:
        attempts = step["attempts"]
        if len(attempts) > MAX_RETRIES:
            raise RetriesExhaustedError(
                f"{step['name']} was started {len(attempts)} times already"
            )
        attempts.append(
            {"state": "running", "started_at": time.time(), "ended_at": None}
        )
        step.update(status="running", error=None)
        self._record()
        _log.info("step %s: attempt %d", step["name"], len(attempts))
        outcome = "stopped"
        try:
            action()
            outcome = "success"
        except Exception as error:
            outcome, step["error"] = "failed", str(error)
            if isinstance(error, QualityError) or len(attempts) > MAX_RETRIES:
                raise
            _log.warning("step %s failed and will be retried: %s", step["name"], error)
        finally:
            step["status"] = outcome
            attempts[-1].update(state=outcome, ended_at=time.time())
        self._record()

    def _release(self) -> None:
        for step in self._run["steps"]:
            if step["status"] == "pending":
                step["status"] = "skipped"
        self._run["active"] = False
        self._record()

    def _record(self) -> None:
        try:
            self._number = self._journal.append(self._run, self._number)
        except ConcurrentWriteError as error:
            raise RunActiveError("another run has claimed this output") from error
