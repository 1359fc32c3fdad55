"""Operators on spans ``[span_start, span_end)`` of bigint positions, such as microseconds or slots.

All operators partition by blocks of ``block_size`` positions, so a key can spread across tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lag,
    lead,
    least,
    max_by,
    min_by,
    sequence,
    when,
    zeroifnull,
)

from tillwatch.functions.arithmetic import floor_div
from tillwatch.functions.columns import Aggregate, ColumnOrName
from tillwatch.sources.scratch import materialize_measured

_POSITIONS_PER_TASK = 2**19


def of_first(column: ColumnOrName) -> Column:
    """Aggregate a column to its value in the first span of a period."""
    return min_by(column, "span_start")


def of_last(column: ColumnOrName) -> Column:
    """Aggregate a column to its value in the last span of a period."""
    return max_by(column, "span_start")


def split_at_blocks(spans: DataFrame, block_size: int) -> DataFrame:
    """Split non-empty spans into one row for each ``block`` they overlap."""
    start = col("span_start")
    end = col("span_end")
    block = col("block")
    blocks = sequence(floor_div(start, block_size), floor_div(end - 1, block_size))
    return spans.withColumn("block", explode(blocks)).withColumns(
        {
            "span_start": greatest(start, block * block_size),
            "span_end": least(end, (block + 1) * block_size),
        }
    )


def aggregate_per_position(
    spans: DataFrame, keys: Sequence[str], block_size: int, *aggregates: Column
) -> DataFrame:
    """Aggregate short, non-empty spans per key at each ``position`` they cover.

    Spans are exploded after the shuffle, inside the aggregating task. Spark would size partitions
    by shuffle bytes, which are a poor estimate of the exploded row count. The spans are therefore
    materialized first, and the partition count is derived from their total length.
    """
    start = col("span_start")
    end = col("span_end")
    spans, metrics = materialize_measured(
        spans, positions=zeroifnull(F.sum(end - start))
    )
    cores = spans.sparkSession.sparkContext.defaultParallelism
    return (
        split_at_blocks(spans, block_size)
        .repartition(
            max(cores, metrics["positions"] // _POSITIONS_PER_TASK + 1), *keys, "block"
        )
        .withColumn("position", explode(sequence(start, end - 1)))
        .groupBy(*keys, "block", "position")
        .agg(*aggregates)
        .drop("block")
    )


def chain_spans(
    spans: DataFrame,
    keys: Sequence[str],
    block_size: int | None,
    **aggregates: Aggregate
) -> DataFrame:
    """Merge spans into periods, with each span superseding the previous one like a lease renewal.

    A span continues a period if it starts no later than its predecessor ends, and the period ends
    where its last span does. An empty span thus ends a period early. Starts must be unique per
    key. Empty periods are omitted. ``aggregates`` maps additional columns to ``F.sum``,
    ``F.min``, ``F.max``, :func:`of_first` or :func:`of_last`.

    If ``block_size`` is None, ``spans`` must have a ``block`` column derived from ``span_start``.
    This avoids a shuffle if the input is already partitioned by the keys and ``block``.
    """
    if block_size is not None:
        spans = spans.withColumn("block", floor_div("span_start", block_size))
    return _chain_blocks(spans, keys, aggregates)


def union_spans(
    spans: DataFrame, keys: Sequence[str], block_size: int, **aggregates: Aggregate
) -> DataFrame:
    """Merge each key's overlapping or adjacent non-empty spans into maximal periods.

    A span is counted once in every block it overlaps, so aggregating with ``F.sum`` overcounts.
    """
    block_window = Window.partitionBy(*keys, "block").orderBy("span_start")
    extended_spans = (
        split_at_blocks(spans, block_size)
        .groupBy(*keys, "block", "span_start")
        .agg(*_summary_aggregates({"span_end": F.max, **aggregates}))
        .withColumn("span_end", F.max("span_end").over(block_window))
    )
    return _chain_blocks(extended_spans, keys, aggregates)


def _chain_blocks(
    spans: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Aggregate]
) -> DataFrame:
    """Merge spans within blocks, then across blocks.

    Only the first and last period of a block can touch another block, so only those two are
    merged per key. Interior periods stay partitioned by block.
    """
    block_keys = [*keys, "block"]
    block_window = Window.partitionBy(*block_keys).orderBy("span_start")
    is_interior = lag("block").over(block_window) == lead("block").over(block_window)
    periods = _chain(spans, block_keys, aggregates).withColumn(
        "block", when(is_interior, col("block"))
    )
    return (
        _chain(periods, block_keys, aggregates)
        .where("span_end > span_start")
        .drop("block")
    )


def _chain(
    spans: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Aggregate]
) -> DataFrame:
    key_window = Window.partitionBy(*keys).orderBy("span_start")
    continues_period = col("span_start") <= lag("span_end").over(key_window)
    return (
        spans.withColumn("_opens", when(continues_period, 0).otherwise(1))
        .withColumn("_period", F.sum("_opens").over(key_window))
        .groupBy(*keys, "_period")
        .agg(
            *_summary_aggregates(
                {"span_start": F.min, "span_end": of_last, **aggregates}
            )
        )
        .drop("_period")
    )


def _summary_aggregates(aggregates: Mapping[str, Aggregate]) -> list[Column]:
    return [aggregate(column).alias(column) for column, aggregate in aggregates.items()]
