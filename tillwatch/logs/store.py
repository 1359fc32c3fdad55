"""The central log store, partitioned by date, with a quarantine table and dropped-line counts."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    lit,
    row_number,
    shiftright,
    struct,
    when,
)

from tillwatch.logs.collecting import LINE_COLUMNS, LINE_SCHEMA, with_outcome
from tillwatch.operators.joins import union_all
from tillwatch.sources import retention
from tillwatch.sources.inputs import ensure_parallelism
from tillwatch.sources.scratch import materialize_measured
from tillwatch.sources.tables import StoredTable, collect_partition_values

RETENTION = timedelta(days=14)

# Each day's lines are written in ranges of 2**18 consecutive IDs to split up high-volume days.
_ID_RANGE_BITS = 18


class LogStore:
    """Manage the ``lines``, ``quarantine``, ``seen`` and ``outcomes`` tables under one directory.

    ``seen`` records the ID, outcome and ingest number of every line, including dropped lines.
    ``outcomes`` holds their counts and tracks a high-water mark, so the next ingest recovers from
    a failure between the two writes.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.lines = StoredTable(
            spark,
            f"{base_dir}/lines",
            LINE_SCHEMA,
            partition_by="log_date",
            sort_by=["log_time"],
        )
        self.quarantine = StoredTable(spark, f"{base_dir}/quarantine")
        self.seen = StoredTable(spark, f"{base_dir}/seen", sort_by=["log_id"])
        self.outcomes = StoredTable(spark, f"{base_dir}/outcomes")

    def ingest(self, raw_df: DataFrame, load: str | None = None) -> None:
        """Ingest raw container logs, storing and counting each line only once across loads.

        Envelopes are parsed once, and their text is shuffled once. New lines are counted by outcome
        under the ``load`` name, which defaults to the batch's ID range.
        """
        is_accepted = col("outcome") == "stored"
        is_unreadable = col("outcome") == "unreadable"
        raw_record = struct("container_name", "received_at", "envelope")
        batch_df, stats = materialize_measured(
            with_outcome(ensure_parallelism(raw_df))
            .select(
                *LINE_COLUMNS, "outcome", when(is_unreadable, raw_record).alias("raw")
            )
            .withColumn("line", when(is_accepted, col("line"))),
            self.lines.spark,
            days=collect_partition_values(when(is_accepted, col("log_date"))),
            lowest=F.min("log_id"),
            highest=F.max("log_id"),
        )

        # Duplicates share a date and ID, so only check the batch's partitions and ID range.
        in_id_range = col("log_id").between(stats["lowest"], stats["highest"])
        existing_df = self.lines.read(stats["days"]).where(in_id_range)
        self.lines.append(
            _filter_new_lines(batch_df.where(is_accepted), existing_df), arranged=True
        )
        unreadable_df = (
            batch_df.where(is_unreadable).select("log_id", "raw.*").distinct()
        )
        self.quarantine.insert_absent(unreadable_df, ["log_id"], among=in_id_range)
        self._count_new(
            batch_df, in_id_range, load or "ids {lowest} to {highest}".format(**stats)
        )

    def maintain(
        self, now: datetime, retention_period: timedelta = RETENTION
    ) -> DataFrame:
        """Delete expired lines, compact small files per partition, and return a per-day report."""
        report = retention.maintain_and_report(
            self.lines, "log_time", now - retention_period, ["log_date"]
        )
        return report.selectExpr(
            "log_date",
            "before AS lines_before",
            "before - kept AS lines_deleted",
            "kept AS lines_kept",
            "oldest_kept",
        )

    def _count_new(self, batch_df: DataFrame, in_id_range: Column, load: str) -> None:
        ingest_number = self.seen.mark("ingest", 0) + 1
        ids = batch_df.select("log_id", "outcome").distinct()
        ids = ids.withColumns({"load": lit(load), "ingest": lit(ingest_number)})
        self.seen.insert_absent(
            ids, ["log_id"], among=in_id_range, ingest=ingest_number
        )
        uncounted_df = self.seen.read().where(
            col("ingest") > self.outcomes.mark("ingest", 0)
        )
        counts = uncounted_df.groupBy("load", "outcome").agg(count("*").alias("lines"))
        self.outcomes.append(counts, ingest=ingest_number)


def _filter_new_lines(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Drop duplicate and already stored lines in the same shuffle that partitions for the write."""
    partition_keys = ["log_date", "stretch"]
    dedup_window = Window.partitionBy(*partition_keys, "log_id").orderBy(
        asc_nulls_first("outcome")
    )
    return (
        union_all([incoming_df, existing_df.select("log_date", "log_id")])
        .withColumn("stretch", shiftright("log_id", _ID_RANGE_BITS))
        .repartition(*partition_keys)
        .withColumn("copy", row_number().over(dedup_window))
        .where("copy = 1 AND outcome IS NOT NULL")
    )
