"""Persistent store of all lineage edges observed across runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit, struct, when

from tillwatch.lineage.events import is_complete, parse_events, explode_edges
from tillwatch.sources.scratch import materialize_measured
from tillwatch.sources.tables import StoredTable

_EDGE_KEYS = ["upstream", "downstream"]
_COMPLETION_COLUMNS = [
    "event_id",
    "event_time",
    "run_id",
    "job_name",
    "inputs",
    "outputs",
]


def parse_and_quarantine_events(
    raw_df: DataFrame, quarantine: StoredTable
) -> tuple[DataFrame, Column]:
    """Parse events once and write invalid records to the quarantine table.

    Returns the COMPLETE events and a predicate matching this load's event ID range.
    """
    is_readable = col("is_readable")
    parsed_df, id_bounds = materialize_measured(
        parse_events(raw_df)
        .where(is_complete() | ~is_readable)
        .withColumn("payload", when(~is_readable, col("payload"))),
        lowest=F.min("event_id"),
        highest=F.max("event_id"),
    )
    in_id_range = col("event_id").between(id_bounds["lowest"], id_bounds["highest"])
    invalid_df = parsed_df.where(~is_readable).select(*raw_df.columns)
    quarantine.insert_absent(invalid_df, ["event_id"], among=in_id_range)
    return parsed_df.where(is_readable).select(*_COMPLETION_COLUMNS), in_id_range


class LineageStore:
    """Manages the ``edges``, ``completions`` and ``quarantine`` tables under one directory.

    ``completions`` is append-only, with sequential load IDs. ``edges`` records the last merged load
    as a high-water mark, so the next ingest recovers from a failure between the two writes.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.edges = StoredTable(spark, f"{base_dir}/edges")
        self.completions = StoredTable(spark, f"{base_dir}/completions")
        self.quarantine = StoredTable(spark, f"{base_dir}/quarantine")

    def ingest(self, raw_df: DataFrame) -> None:
        """Merge events into the store. The merge is idempotent and independent of event order."""
        events_df, in_id_range = parse_and_quarantine_events(raw_df, self.quarantine)
        load_id = self.completions.mark("load", 0) + 1
        load_df = events_df.withColumn("load", lit(load_id))
        self.completions.insert_absent(
            load_df, ["event_id"], among=in_id_range, load=load_id
        )

        observations_df = self._sightings_after(self.edges.mark("load", 0))
        if self.edges.exists():
            observations_df = observations_df.unionByName(self.edges.read())
        merged_df = observations_df.groupBy(*_EDGE_KEYS).agg(
            F.sum("runs").alias("runs"),
            F.min("first_seen").alias("first_seen"),
            F.max("latest").alias("latest"),
        )
        self.edges.replace(merged_df, load=load_id)

    def read(self) -> DataFrame:
        """Return each edge with its run count, first and last seen times, and latest job."""
        latest_exprs = ["latest.event_time AS last_seen", "latest.job_name AS last_job"]
        return self.edges.read().selectExpr(
            *_EDGE_KEYS, "runs", "first_seen", *latest_exprs
        )

    def _sightings_after(self, last_merged_load_id: int) -> DataFrame:
        """Return one row per edge and run for runs with events after the last merged load.

        ``runs`` is 0 if the edge was already counted for that run, and 1 otherwise.
        """
        history_df = self.completions.read()
        is_new = col("load") > last_merged_load_id
        events_df = history_df.where(is_new)
        if last_merged_load_id:
            run_ids_df = events_df.select("run_id").distinct()
            events_df = events_df.unionByName(
                history_df.where(~is_new).join(run_ids_df, "run_id", "semi")
            )
        return (
            explode_edges(events_df)
            .groupBy(*_EDGE_KEYS, "run_id")
            .agg(
                bool_and(is_new).cast("bigint").alias("runs"),
                F.min("event_time").alias("first_seen"),
                F.max(struct("event_time", "event_id", "job_name")).alias("latest"),
            )
            .drop("run_id")
        )
