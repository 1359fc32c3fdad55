"""Incremental updates for stored results when new rows affect only a small subset."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession

from tillwatch.functions.times import from_micros
from tillwatch.sources.tables import StoredTable


class MergeOnReadTable(StoredTable):
    """A table that appends change records, so write cost scales with the size of the change.

    ``merge`` reduces all records for a key to its current rows. It is applied on read, and its
    result is persisted whenever the table is compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame],
        **layout
    ):
        super().__init__(spark, path, **layout)
        self._merge = merge

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        return self._merge(self.read_changes(partitions))

    def read_changes(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the raw change records without merging them."""
        return super().read(partitions)


def read_since(table: StoredTable, time_micros: Column, since_micros: int) -> DataFrame:
    """Read the rows where ``time_micros >= since_micros``, both in epoch microseconds.

    The table must be partitioned by the UTC date of ``time_micros``.
    """
    return table.read(_partitions_since(table, since_micros)).where(
        time_micros >= since_micros
    )


def replace_since(
    table: StoredTable,
    df: DataFrame,
    time_micros: Column,
    since_micros: int,
    **metadata
) -> None:
    """Replace the rows :func:`read_since` returns with ``df``. Earlier partitions are untouched."""
    partitions = _partitions_since(table, since_micros)
    retained_df = table.read(partitions).where(time_micros < since_micros)
    table.replace(
        df.select(*retained_df.columns).unionByName(retained_df), partitions, **metadata
    )


def _partitions_since(table: StoredTable, since_micros: int) -> list[str]:
    start_day = from_micros(since_micros).date().isoformat()
    return [day for day in table.partitions() if day >= start_day]
