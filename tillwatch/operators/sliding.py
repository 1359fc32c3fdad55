"""Aggregations over sliding time windows with an exclusive start and an inclusive end."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillwatch.functions.times import add_seconds, slot_ceil, slot_time
from tillwatch.operators.spans import aggregate_per_position

_WINDOWS_PER_BLOCK = 16


def sliding_totals(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    range_seconds: int,
    step_seconds: int,
    **measures: Column,
) -> DataFrame:
    """Compute additive ``measures`` per key over ``(eval_time - range, eval_time]`` at every step.

    Rows are pre-aggregated per step. The partial aggregates are exploded into their windows only
    after the last shuffle. Empty windows are omitted.
    """
    if range_seconds < 1 or step_seconds < 1:
        raise ValueError("the range and the step must be positive")
    start_slot = slot_ceil(time, step_seconds)
    end_slot = slot_ceil(add_seconds(time, range_seconds), step_seconds)
    per_step = (
        rows.groupBy(*keys, start_slot.alias("span_start"), end_slot.alias("span_end"))
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .where("span_start < span_end")
    )
    sums = [F.sum(name).alias(name) for name in measures]
    steps_per_window = max(1, range_seconds // step_seconds)
    windows = aggregate_per_position(
        per_step, keys, steps_per_window * _WINDOWS_PER_BLOCK, *sums
    )
    eval_time = slot_time(col("position"), step_seconds).alias("eval_time")
    return windows.select(eval_time, *keys, *measures)
