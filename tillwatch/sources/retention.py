"""Retention for tables partitioned by UTC date.

Expired rows are logically deleted immediately. Their files are kept for a grace period so that
in-flight reads can finish.
"""

import logging
from collections.abc import Collection, Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit, when

from tillwatch.functions.times import from_micros, timestamp_literal, to_micros
from tillwatch.operators.joins import union_all
from tillwatch.sources.files import Folder
from tillwatch.sources.scratch import materialize
from tillwatch.sources.tables import StoredTable, parse_partition_value

DELETE_DELAY = timedelta(hours=2)

_log = logging.getLogger(__name__)


class UnreferencedFolder(NamedTuple):
    """A folder that a table no longer uses. Its ``status`` is freed, waiting or left to delete."""

    path: str
    withdrawn_at: datetime
    files: int
    size: int
    status: str

    def __str__(self) -> str:
        return f"{self.status}: {self.files} files, {self.size} bytes in {self.path}"


def expire(table: StoredTable, time_column: str, cutoff: datetime) -> None:
    """Logically delete rows older than ``cutoff`` and compact the table's small files.

    Fully expired partitions are dropped without being read. The cutoff date's partition is
    rewritten only if it contains expired rows. An interrupted run causes no data loss.
    """
    cutoff_day = from_micros(to_micros(cutoff)).date().isoformat()
    is_expired = col(time_column) < timestamp_literal(cutoff)
    expired_partitions = [day for day in table.partitions() if day < cutoff_day]
    boundary_partitions = (
        [] if table.read([cutoff_day]).where(is_expired).isEmpty() else [cutoff_day]
    )
    if expired_partitions or boundary_partitions:
        table.replace(
            table.read(boundary_partitions).where(~is_expired),
            expired_partitions + boundary_partitions,
        )
    table.compact()


def reclaim(
    table: StoredTable, now: datetime, delay: timedelta = DELETE_DELAY
) -> list[UnreferencedFolder]:
    """Record when each folder was first seen unreferenced, and delete it once ``delay`` has passed.

    Only folders written by this ``table`` instance are deleted. Folders from earlier runs are
    reported as "left to delete" and left to storage-level cleanup. This call is idempotent.
    """
    root = Folder(table.spark, table.path)
    recorded_times = table.mark("withdrawn_at", {})
    unreferenced = [path.removeprefix(f"{table.path}/") for path in table.superseded()]
    unreferenced_since = {
        folder: recorded_times.get(folder, to_micros(now)) for folder in unreferenced
    }
    if unreferenced_since != recorded_times:
        table.note(withdrawn_at=unreferenced_since)

    report = []
    for folder, micros in unreferenced_since.items():
        usage, status = root.usage(folder), "waiting"
        if micros <= to_micros(now - delay):
            status = "freed" if table.discard_if_own(folder) else "left to delete"
        report.append(
            UnreferencedFolder(
                f"{table.path}/{folder}", from_micros(micros), *usage, status
            )
        )
    return report


def maintain(table: StoredTable, time_column: str, cutoff: datetime) -> None:
    """Run :func:`expire`, then immediately delete superseded files this table instance wrote."""
    expire(table, time_column, cutoff)
    table.discard_own_superseded()


def maintain_and_report(
    table: StoredTable, time_column: str, cutoff: datetime, group_by: Sequence[str]
) -> DataFrame:
    """Run :func:`maintain` and return a summary per group.

    ``before`` is the initial row count. ``kept`` and ``oldest_kept`` are the row count and earliest
    timestamp read back from the table afterwards.
    """
    before_df = materialize(table.read().groupBy(*group_by).count())
    maintain(table, time_column, cutoff)
    return (
        before_df.unionByName(
            table.read().select(*group_by, time_column), allowMissingColumns=True
        )
        .groupBy(*group_by)
        .agg(
            F.sum("count").alias("before"),
            count(time_column).alias("kept"),
            F.min(time_column).alias("oldest_kept"),
        )
    )


def rows_in_storage(
    table: StoredTable, keys: Sequence[str], days: Collection[str] | None = None
) -> DataFrame:
    """Count the distinct keys per ``row_date`` that are readable and that await physical deletion."""
    readable_df = table.read(days)
    stored_df = readable_df.withColumn("is_readable", lit(True))
    if superseded_paths := table.superseded(days):
        reader = table.spark.read.schema(readable_df.schema).option(
            "basePath", table.path
        )
        stored_df = stored_df.unionByName(
            reader.parquet(*superseded_paths), allowMissingColumns=True
        )
    return (
        stored_df.groupBy(col(table.partition_by).alias("row_date"), *keys)
        .agg(F.max("is_readable").alias("is_readable"))
        .groupBy("row_date")
        .agg(
            count("is_readable").alias("readable_rows"),
            count_if(isnull("is_readable")).alias("waiting_rows"),
        )
    )


def run_audited_retention(
    table: StoredTable,
    keys: Sequence[str],
    time_column: str,
    keep: timedelta,
    run_times: Sequence[datetime],
    delay: timedelta = DELETE_DELAY,
) -> DataFrame:
    """Run :func:`expire` and :func:`reclaim` at each run time and count the rows left in storage.

    Storage is listed after every pass, and only partitions whose files changed are recounted.
    """
    listing, counts_df = _list_storage(table), materialize(rows_in_storage(table, keys))
    baseline_df = counts_df.selectExpr(
        "row_date", "readable_rows + waiting_rows AS original"
    )
    audit_dfs = []
    for pass_no, now in enumerate(run_times, start=1):
        expire(table, time_column, now - keep)
        for folder in reclaim(table, now, delay):
            _log.info("pass %d, %s", pass_no, folder)
        previous_listing, listing = listing, _list_storage(table)
        changed_partitions = sorted(
            {parse_partition_value(folder) for folder, _ in previous_listing ^ listing}
        )
        counts_df = materialize(
            _refresh_row_counts(table, keys, counts_df, changed_partitions)
        )
        remaining_df = baseline_df.join(counts_df, "row_date", "left")
        audit_dfs.append(
            remaining_df.fillna(0).select(lit(pass_no).alias("pass_no"), "*")
        )
    deleted_count = expr("original - readable_rows - waiting_rows")
    return (
        union_all(audit_dfs).withColumn("deleted_rows", deleted_count).drop("original")
    )


def _list_storage(table: StoredTable) -> set[tuple[str, tuple[int, int]]]:
    """List all active and unreferenced folders with their file counts and sizes in bytes."""
    root = Folder(table.spark, table.path)
    unreferenced = [path.removeprefix(f"{table.path}/") for path in table.superseded()]
    return {(folder, root.usage(folder)) for folder in table.folders() + unreferenced}


def _refresh_row_counts(
    table: StoredTable,
    keys: Sequence[str],
    counts_df: DataFrame,
    changed_partitions: list[str],
) -> DataFrame:
    """Update the counts from :func:`rows_in_storage`, reading only ``changed_partitions``.

    Other partitions have the same files as before, and a table drops all of a partition's files
    together. So either their counts are still valid, or all their rows now await deletion.
    """
    day = col("row_date").cast("string")
    readable_count = col("readable_rows")
    expired_count = when(day.isin(table.partitions()), 0).otherwise(readable_count)
    carried_over_df = counts_df.where(~day.isin(changed_partitions)).withColumns(
        {
            "readable_rows": readable_count - expired_count,
            "waiting_rows": col("waiting_rows") + expired_count,
        }
    )
    return carried_over_df.unionByName(rows_in_storage(table, keys, changed_partitions))
