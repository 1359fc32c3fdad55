"""Select the top rows per group without sorting an entire group in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    max_by,
    min_by,
    pmod,
    rank,
    row_number,
    struct,
    xxhash64,
)

from tillwatch.functions.columns import ColumnOrName

_SHARDS = 256


def first_row(
    rows: DataFrame, keys: Sequence[str], order_by: ColumnOrName
) -> DataFrame:
    """Return the row with the minimum ``order_by`` per key, using map-side partial aggregation."""
    return _select_extreme_row(rows, keys, min_by, order_by)


def last_row(rows: DataFrame, keys: Sequence[str], order_by: ColumnOrName) -> DataFrame:
    """Return the row with the maximum ``order_by`` per key, using map-side partial aggregation."""
    return _select_extreme_row(rows, keys, max_by, order_by)


def top_rows(
    rows: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    limit: int,
    shard_by: str | None = None,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order_by``, with a 1-based ``position``.

    For a small limit, Spark sends only ``limit`` rows per key and task to the final ranking. For a
    large one, pass a column as ``shard_by``: each key is then ranked in shards first, so the final
    ranking sees a bounded number of candidates regardless of group or cluster size.
    """
    if shard_by:
        sharded = rows.withColumn("_shard", pmod(xxhash64(shard_by), _SHARDS))
        rows = top_rows(sharded, [*keys, "_shard"], order_by, limit).drop(
            "_shard", "position"
        )
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("position", position).where(col("position") <= limit)


def merge_ties(
    rows: DataFrame, keys: Sequence[str], order_by: str, **aggregates: Column
) -> DataFrame:
    """Deduplicate on ``keys`` and ``order_by``, computing ``aggregates`` over the tied rows.

    Unlike ``groupBy``, this shares its shuffle and sort with windows on the same keys and ordering.
    Each key is sorted in one task, so include a time block in ``keys``.
    """
    key_window = Window.partitionBy(*keys).orderBy(order_by)
    tie_window = Window.partitionBy(*keys, order_by)
    return (
        rows.withColumn(
            "_is_first", row_number().over(key_window) == rank().over(key_window)
        )
        .withColumns(
            {name: aggregate.over(tie_window) for name, aggregate in aggregates.items()}
        )
        .where("_is_first")
        .drop("_is_first")
    )


def _select_extreme_row(
    rows: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[..., Column],
    order_by: ColumnOrName,
) -> DataFrame:
    value_struct = struct(*(column for column in rows.columns if column not in keys))
    selected = rows.groupBy(*keys).agg(aggregate(value_struct, order_by).alias("_row"))
    return selected.select(*keys, "_row.*").select(*rows.columns)
