"""Aggregate the spans that cover each point without a range join."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    col,
    explode,
    length,
    lit,
    sequence,
    when,
)

from tillwatch.functions.columns import Aggregate


def aggregate_covering(
    spans: DataFrame,
    points: DataFrame,
    block_bits: int,
    **aggregations: tuple[Aggregate, Column]
) -> DataFrame:
    """For each distinct ``point``, aggregate the spans with ``span_start <= point < span_end``.

    Each aggregation is ``name=(agg_func, value)`` with ``F.sum``, ``F.min`` or ``F.max``; its
    result is null where no span covers the point. Spans must be non-empty and must not cross a
    multiple of ``2 ** block_bits``.

    A range join would produce a row for every matching span and point. Instead, each block is
    bisected recursively. The first midpoint that a span crosses splits it into a suffix of the
    left half and a prefix of the right half. With each half sorted towards the midpoint, a running
    aggregate over span endpoints includes exactly the spans that cover a point. The cost is two
    rows per span and ``block_bits`` rows per point.
    """
    first_point = col("span_start")
    last_point = col("span_end") - 1
    highest_differing_bit = length(F.bin(first_point.bitwiseXOR(last_point))) - 1
    endpoints = spans.select(
        highest_differing_bit.alias("_level"),
        explode(array_distinct(array(first_point, last_point))).alias("point"),
        *(value.alias(name) for name, (_, value) in aggregations.items()),
    )
    levels = explode(sequence(lit(0), lit(block_bits - 1)))
    probes = points.select("point").distinct()
    probes = probes.select(
        "point", levels.alias("_level"), lit(True).alias("_is_probe")
    )

    half_index = call_function("shiftright", "point", "_level")
    window_spec = Window.partitionBy("_level", "_half").orderBy(
        when(col("_half") % 2 == 0, col("point")).otherwise(-col("point"))
    )
    agg_exprs = {name: agg_func(name) for name, (agg_func, _) in aggregations.items()}
    return (
        endpoints.unionByName(probes, allowMissingColumns=True)
        .withColumn("_half", half_index)
        .withColumns({name: expr.over(window_spec) for name, expr in agg_exprs.items()})
        .where("_is_probe")
        .groupBy("point")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
