"""Streaming jobs for log ingestion, sliding-window line counts and collector throughput."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, octet_length, zeroifnull

from tillwatch.functions.times import MINUTE, slot_floor, slot_time, utc_date
from tillwatch.logs.collecting import get_storable_lines
from tillwatch.logs.panels import count_by_project
from tillwatch.logs.store import LogStore
from tillwatch.sources.revising import MergeOnReadTable
from tillwatch.sources.scratch import materialize, materialize_measured
from tillwatch.sources.tables import StoredTable, collect_partition_values
from tillwatch.streaming.jobs import StreamJob, is_batch_applied

INTAKE_BYTES_PER_SECOND = 10 * 2**20

_COUNTS_SCHEMA = (
    "eval_time timestamp, project string, lines bigint, errors bigint, eval_date date"
)
_COUNTED_IDS_SCHEMA = "log_id bigint, log_date date"


class LogCollection(StreamJob):
    """Ingests container logs into the date-partitioned log store."""

    input_table = "container_logs"

    def __init__(self, spark: SparkSession, folder: str):
        self.store = LogStore(spark, folder)
        tables = [
            self.store.lines,
            self.store.quarantine,
            self.store.seen,
            self.store.outcomes,
        ]
        super().__init__(spark, folder, tables)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.store.ingest(batch, load=f"batch {batch_id}")

    def read(self) -> DataFrame:
        return self.store.lines.read()


class LogRates(StreamJob):
    """Maintains line and error counts per project over a five-minute sliding window.

    Counted log IDs are stored in date partitions to deduplicate across batches.
    """

    input_table = "container_logs"

    def __init__(self, spark: SparkSession, folder: str):
        self.counts = MergeOnReadTable(
            spark,
            f"{folder}/counts",
            _sum_counts,
            schema=_COUNTS_SCHEMA,
            partition_by="eval_date",
        )
        self.counted = StoredTable(
            spark,
            f"{folder}/counted",
            _COUNTED_IDS_SCHEMA,
            partition_by="log_date",
            sort_by=["log_id"],
        )
        super().__init__(spark, folder, [self.counts, self.counted])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        lines = self._not_yet_counted(batch)
        # Commit the counts first: until the IDs are committed, a retry sees the same lines as new.
        if not is_batch_applied(self.counts, batch_id):
            batch_counts = count_by_project(
                lines, errors=count_if(col("level") == "ERROR")
            )
            with_date = batch_counts.withColumn("eval_date", utc_date("eval_time"))
            self.counts.append(with_date, batch=batch_id)
        self.counted.append(lines)

    def read(self) -> DataFrame:
        return self.counts.read().drop("eval_date")

    def _not_yet_counted(self, batch: DataFrame) -> DataFrame:
        lines, stats = materialize_measured(
            get_storable_lines(batch, "log_date", "log_time", "project", "level"),
            days=collect_partition_values("log_date"),
            lowest=F.min("log_id"),
        )
        if not self.counted.folders(stats["days"]):
            return lines
        counted_ids = self.counted.read(stats["days"]).where(
            col("log_id") >= stats["lowest"]
        )
        return materialize(lines.join(counted_ids, "log_id", "anti"))


class LogIntake(StreamJob):
    """Tracks each container's log volume per minute and its share of the ingestion rate limit.

    Counts all received lines, including duplicates and dropped lines. Each batch appends its own
    partial counts.
    """

    input_table = "container_logs"

    def __init__(self, spark: SparkSession, folder: str):
        self.intake = MergeOnReadTable(
            spark, f"{folder}/intake", _aggregate_intake, partition_by="received_date"
        )
        super().__init__(spark, folder, [self.intake])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        intake_cols = {
            "received_date": utc_date("received_at"),
            "minute": slot_time(slot_floor("received_at", MINUTE), MINUTE),
            "lines": lit(1),
            "bytes": zeroifnull(octet_length("envelope")),
        }
        if not is_batch_applied(self.intake, batch_id):
            self.intake.append(
                _aggregate_intake(batch.withColumns(intake_cols)), batch=batch_id
            )

    def read(self) -> DataFrame:
        share = col("bytes") / (MINUTE * INTAKE_BYTES_PER_SECOND)
        return (
            self.intake.read().drop("received_date").withColumn("share_of_limit", share)
        )


def _aggregate_intake(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy("received_date", "minute", "container_name").agg(
        F.sum("lines").alias("lines"), F.sum("bytes").alias("bytes")
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("eval_date", "eval_time", "project").agg(
        F.sum("lines").alias("lines"), F.sum("errors").alias("errors")
    )
