"""Output tables with atomic commits.

Overwriting a directory in place exposes partial writes to readers and loses the table in a crash.
Instead, Spark writes each change to new directories, then a small manifest lists the active ones::

    lines/log_date=2026-07-01/write_id=3f9c.../part-00000.parquet
    lines/_published/0000000001.json

The manifest also holds commit metadata (``marks``), such as the last applied micro-batch ID, so
data and progress are committed atomically.
"""

import math
import time
import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit
from pyspark.sql.types import StructType

from tillwatch.functions.columns import ColumnOrName, as_column
from tillwatch.operators.joins import distinct_anti_join
from tillwatch.sources.files import Folder, Journal
from tillwatch.sources.scratch import NO_SUCCESS_FILE_OPTIONS

SMALL_FILE_BYTES = 8 * 2**20


def collect_partition_values(column: ColumnOrName) -> Column:
    """Return an aggregate that collects distinct partition values, such as dates, as strings."""
    return collect_set(as_column(column)).cast("array<string>")


class StoredTable:
    """A file-based table that supports a single writer and concurrent readers.

    Readers need only the path. If ``schema`` is omitted, it is inferred from the written rows.
    ``partition_by`` names a non-null, low-cardinality column, such as a date or bucket number.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._journal = Journal(spark, f"{self.path}/_published")
        self._schema = StructType.fromDDL(schema) if schema else None
        layout = self._published().get("layout") or (partition_by, sort_by, file_format)
        self.partition_by, self._sort_by, self._format = layout
        self._own_folders: set[str] = set()
        self._rebalanced: set[str] = set()
        self._withdrawn_at: dict[str, float] = {}

    def exists(self) -> bool:
        """Return whether the table has been committed, even if it is empty."""
        return bool(self._published())

    def mark(self, name: str, default=None):
        """Return the latest commit metadata value for ``name``."""
        return self._published().get("marks", {}).get(name, default)

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the relative paths of active directories, optionally filtered by partition."""
        active = self._published().get("folders", [])
        return [
            f
            for f in active
            if partitions is None or parse_partition_value(f) in partitions
        ]

    def partitions(self) -> list[str]:
        """Return the values of the non-empty partitions as strings."""
        return sorted({parse_partition_value(folder) for folder in self.folders()})

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot. Later commits don't affect the returned DataFrame."""
        if self._schema is None and not self.exists():
            raise FileNotFoundError(f"no table is published at {self.path}")
        schema = self._schema or StructType.fromJson(self._published()["schema"])
        paths = [f"{self.path}/{folder}" for folder in self.folders(partitions)]
        reader = self.spark.read.format(self._format).schema(schema)
        if paths and self.partition_by:
            return (
                reader.option("basePath", self.path).load(paths).select(*schema.names)
            )
        return reader.load(paths)

    def create_if_absent(self) -> None:
        """Create an empty table with the declared schema if it doesn't exist."""
        version, manifest = self._journal.latest()
        if not manifest:
            self._publish(version, self._schema, [], {})

    def note(self, **marks) -> None:
        """Commit a metadata-only update to an existing table."""
        version, manifest = self._journal.latest()
        self._journal.append(manifest | {"marks": manifest["marks"] | marks}, version)

    def append(self, rows: DataFrame, arranged: bool = False, **marks) -> None:
        """Append rows to the table."""
        self.replace(rows, (), arranged, **marks)

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        arranged: bool = False,
        **marks,
    ) -> None:
        """Atomically add ``rows`` and remove the existing rows of ``partitions`` (default: all).

        Set ``arranged`` to skip the shuffle when the rows are already clustered by partition.
        """
        version, manifest = self._journal.latest()
        removed = set(self.folders(partitions))
        retained = [
            folder for folder in manifest.get("folders", []) if folder not in removed
        ]
        schema = self._schema or (
            StructType.fromJson(manifest["schema"]) if retained else None
        )
        rows = rows.to(schema) if schema else rows
        written = self._write(rows, arranged)
        self._publish(
            version, rows.schema, retained + written, manifest.get("marks", {}) | marks
        )
        self._withdrawn_at |= dict.fromkeys(
            removed & self._own_folders, time.monotonic()
        )
        self._own_folders -= removed
        self._rebalanced -= removed

    def insert_absent(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        partitions: Collection[str] | None = None,
        among: Column | None = None,
        drop_copies: bool = False,
        **marks,
    ) -> None:
        """Idempotently insert rows whose keys are not in the table. Keys must be non-null.

        If the caller knows where matching rows would be stored, ``partitions`` and the predicate
        ``among`` limit the scan to that part of the table.

        With ``drop_copies``, identical rows are deduplicated, and the same shuffle clusters the
        result for writing. For that, ``keys`` should begin with the table's partition and sort
        columns.
        """
        has_rows = bool(self.folders(partitions))
        existing = self.read(partitions) if has_rows else rows.limit(0)
        if has_rows and among is not None:
            existing = existing.where(among)
        if drop_copies:
            rows = distinct_anti_join(rows, existing, keys)
        elif has_rows:
            rows = rows.join(existing, list(keys), "anti")
        self.append(rows, arranged=drop_copies, **marks)

    def compact(self, small_file_bytes: int = SMALL_FILE_BYTES) -> list[str]:
        """Compact partitions with many small files and return their partition values.

        Partitions that this instance wrote in a single rebalance are skipped. Their files are
        already sized by the session's settings, so a rewrite would split them the same way.
        """
        fragmented = []
        for partition in self.partitions():
            folders = self.folders([partition])
            if len(folders) == 1 and folders[0] in self._rebalanced:
                continue
            usage = [self._folder.usage(folder) for folder in folders]
            file_count, total_bytes = map(sum, zip(*usage))
            if file_count > max(1, math.ceil(total_bytes / small_file_bytes)):
                fragmented.append(partition)
        if fragmented:
            rows = self.read(fragmented)
            self.replace(
                rows if self.partition_by else rows.hint("rebalance"), fragmented
            )
        return fragmented

    def superseded(self, partitions: Collection[str] | None = None) -> list[str]:
        """List the directories that the current snapshot doesn't reference, for cleanup.

        The list includes in-progress writes, so call this only while no writer is running.
        """
        pattern = "*/write_id=*" if self.partition_by else "write_id=*"
        unused = set(self._folder.glob(pattern)) - set(self.folders())
        selected = [
            f
            for f in unused
            if partitions is None or parse_partition_value(f) in partitions
        ]
        return [f"{self.path}/{folder}" for folder in sorted(selected)]

    def discard_own_superseded(self, grace_seconds: float = 0) -> None:
        """Delete only the directories that this instance wrote and later superseded.

        ``grace_seconds`` gives readers of older snapshots time to finish.
        """
        for folder, superseded_at in list(self._withdrawn_at.items()):
            if time.monotonic() - superseded_at >= grace_seconds:
                self.discard_if_own(folder)

    def discard_if_own(self, folder: str) -> bool:
        """Delete a directory if this instance wrote and superseded it. Return True if deleted."""
        is_owned = self._withdrawn_at.pop(folder, None) is not None
        if is_owned:
            self._folder.remove_own(folder)
        return is_owned

    def _published(self) -> dict:
        return self._journal.latest()[1]

    def _write(self, rows: DataFrame, arranged: bool) -> list[str]:
        write_id = uuid.uuid4().hex
        leaf = f"write_id={write_id}"
        if self.partition_by:
            # Rebalance to coalesce small partitions into few files and split large ones over tasks.
            rows = rows if arranged else rows.hint("rebalance", self.partition_by)
            (
                rows.withColumn("write_id", lit(write_id))
                .sortWithinPartitions(self.partition_by, "write_id", *self._sort_by)
                .write.partitionBy(self.partition_by, "write_id")
                .save(self.path, self._format, mode="append", **NO_SUCCESS_FILE_OPTIONS)
            )
            written = self._folder.glob(f"*/{leaf}")
            if not arranged:
                self._rebalanced.update(written)
        else:
            ordered = (
                rows.sortWithinPartitions(*self._sort_by) if self._sort_by else rows
            )
            ordered.write.save(
                f"{self.path}/{leaf}", self._format, **NO_SUCCESS_FILE_OPTIONS
            )
            written = [leaf]
        self._own_folders.update(written)
        return written

    def _publish(
        self, base_version: int, schema: StructType, folders: list[str], marks: dict
    ) -> None:
        manifest = {
            "layout": [self.partition_by, list(self._sort_by), self._format],
            "schema": schema.toNullable().jsonValue(),
            "folders": folders,
            "marks": marks,
        }
        self._journal.append(manifest, base_version)


def parse_partition_value(folder: str) -> str:
    """Extract the value from ``column=value/write_id=...``, or '' for an unpartitioned table."""
    return folder.rpartition("/")[0].partition("=")[2]
