"""The current lineage graph, updated incrementally from run events."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.lineage.events import event_sort_key, explode_edges
from tillwatch.lineage.store import parse_and_quarantine_events
from tillwatch.operators.ranking import last_row
from tillwatch.sources.revising import MergeOnReadTable
from tillwatch.sources.tables import StoredTable
from tillwatch.streaming.jobs import StreamJob

_JOBS_SCHEMA = (
    "job_name string, event_time timestamp, event_id bigint, run_id string, "
    "inputs array<string>, outputs array<string>"
)


class CurrentLineage(StreamJob):
    """Maintains the lineage edges of each job's latest completed run.

    Each job is stored as one row with arrays of inputs and outputs, so a run without edges still
    replaces earlier runs and takes precedence over older, late-arriving events. Each batch appends
    one row per job it contains.
    """

    input_table = "lineage_events"

    def __init__(self, spark: SparkSession, folder: str):
        self.jobs = MergeOnReadTable(
            spark, f"{folder}/jobs", _get_latest_runs, schema=_JOBS_SCHEMA
        )
        self.quarantine = StoredTable(spark, f"{folder}/quarantine")
        super().__init__(spark, folder, [self.jobs, self.quarantine])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        completions, _ = parse_and_quarantine_events(batch, self.quarantine)
        self.jobs.append(_get_latest_runs(completions))

    def read(self) -> DataFrame:
        return explode_edges(self.jobs.read()).selectExpr(
            "job_name", "upstream", "downstream", "event_time AS as_of"
        )


def _get_latest_runs(runs: DataFrame) -> DataFrame:
    return last_row(runs, ["job_name"], event_sort_key())
