"""Range queries: evaluate scraped samples over a lookback window at each evaluation slot.

Each series is partitioned into time blocks, and each block also receives the earlier samples that
its lookback needs. After one shuffle, blocks are evaluated independently. Each sample, or pair of
consecutive samples, is exploded to the few slots whose window contains it, which avoids a join
against a grid of evaluation times.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    min_by,
    sequence,
    unix_micros,
    when,
)

from tillwatch.functions.arithmetic import floor_div
from tillwatch.functions.columns import map_lookup, make_struct
from tillwatch.functions.times import (
    MICROS,
    MINUTE,
    add_seconds,
    slot_ceil,
    slot_floor,
    slot_time,
)

LABELS = ["target_name", "scrape_job", "dag_id"]
SERIES = ["target_name", "scrape_job", "metric", "dag_id"]
STEP_SECONDS = 30
BLOCK_SLOTS = 720

# Counters whose increase indicates a failure.
FAILURE_COUNTERS = ("airflow_dagrun_duration_failed_count", "airflow_ti_failures")


@dataclass(frozen=True)
class LatestValue:
    """A metric's latest value in ``[t - seconds, t]``."""

    metric: str
    seconds: int

    def amount(self) -> Column:
        """Return a sample's contribution to the signal."""
        return col("sample_value")

    def last_slot(self) -> Column:
        """Return the last slot at which a sample is the latest one in the lookback window."""
        next_sample_slot = slot_ceil("next_at", STEP_SECONDS)
        return least(
            _last_slot_containing("scraped_at", self.seconds), next_sample_slot - 1
        )


@dataclass(frozen=True)
class CounterIncrease:
    """A counter's increase across its samples in ``[t - seconds, t]``.

    A decrease is treated as a counter reset.
    """

    metric: str
    seconds: int

    def amount(self) -> Column:
        """Return a sample's contribution to the signal."""
        return _counter_delta()

    def last_slot(self) -> Column:
        """Return the last slot whose lookback window contains the previous sample."""
        return _last_slot_containing("previous_at", self.seconds)


Signal = LatestValue | CounterIncrease


def filter_finite_samples(samples: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return the finite samples of ``metrics``. NaN is excluded as Spark sorts it above infinity."""
    return samples.where(
        col("metric").isin(*metrics) & (F.abs("sample_value") < float("inf"))
    )


def evaluate_signals(
    samples: DataFrame,
    signals: Mapping[str, Signal],
    lead_in_slots: int = 0,
    has_copies: bool = True,
    tasks: int | None = None,
) -> DataFrame:
    """Compute one column per signal for each label set, ``block`` and ``slot`` where any is defined.

    Each block also includes the preceding ``lead_in_slots``, for callers that look back further.
    Pass ``has_copies=False`` to skip the deduplication shuffle when samples are already distinct.
    ``tasks`` sets the number of partitions; by default, Spark chooses it from the shuffle size.
    """
    structs_by_metric: dict[str, list[Column]] = {}
    for index, signal in enumerate(signals.values()):
        signal_struct = make_struct(
            signal=index, amount=signal.amount(), last_slot=signal.last_slot()
        )
        structs_by_metric.setdefault(signal.metric, []).append(signal_struct)
    lookback_seconds = (
        max(signal.seconds for signal in signals.values())
        + lead_in_slots * STEP_SECONDS
    )

    # Pre-aggregate samples that share a slot range before exploding it.
    contributions = (
        _assign_to_blocks(
            samples, list(structs_by_metric), lookback_seconds, has_copies, tasks
        )
        .select(
            "*",
            inline(
                map_lookup(
                    "metric",
                    {m: array(*structs) for m, structs in structs_by_metric.items()},
                )
            ),
        )
        .groupBy(*LABELS, "block", "signal", "first_slot", "last_slot")
        .agg(F.sum("amount").alias("amount"))
    )
    agg_exprs = (
        F.sum(when(col("signal") == index, col("amount"))).alias(name)
        for index, name in enumerate(signals)
    )
    return (
        _explode_slots(contributions, lead_in_slots)
        .groupBy(*LABELS, "block", "slot")
        .agg(*agg_exprs)
    )


def compute_extrapolated_increase(
    samples: DataFrame,
    metrics: Sequence[str] = FAILURE_COUNTERS,
    lookback_seconds: int = 5 * MINUTE,
) -> DataFrame:
    """Compute counter increase and rate, extrapolated to the boundaries of the lookback window.

    Extrapolation reaches a boundary if the gap to it is under 1.1 times the average sample
    interval. Otherwise the series is assumed to start or end half an interval beyond its first or
    last sample. A counter is never extrapolated backwards below zero.
    """
    sample_pairs = _assign_to_blocks(samples, metrics, lookback_seconds).withColumn(
        "last_slot", _last_slot_containing("previous_at", lookback_seconds)
    )
    window_stats = (
        _explode_slots(sample_pairs)
        .groupBy(*SERIES, "block", "slot")
        .agg(
            F.sum(_counter_delta()).alias("raw_increase"),
            count("*").alias("steps"),
            min_by("previous_value", "previous_at").alias("first_value"),
            unix_micros(F.min("previous_at")).alias("first_at"),
            unix_micros(F.max("scraped_at")).alias("last_at"),
        )
    )
    raw_increase = col("raw_increase")
    steps = col("steps")
    first_value = col("first_value")
    span = col("last_at") - col("first_at")
    window_end = col("slot") * (STEP_SECONDS * MICROS)

    def limit_extrapolation(gap: Column) -> Column:
        return when(gap * steps * 10 >= span * 11, span / steps / 2).otherwise(gap)

    time_to_zero = when(
        (raw_increase > 0) & (first_value >= 0), span * first_value / raw_increase
    )
    time_to_start = least(
        limit_extrapolation(col("first_at") - (window_end - lookback_seconds * MICROS)),
        time_to_zero,
    )
    time_to_end = limit_extrapolation(window_end - col("last_at"))
    return window_stats.select(
        *SERIES,
        slot_time(col("slot"), STEP_SECONDS).alias("eval_time"),
        "raw_increase",
        (raw_increase * (span + time_to_start + time_to_end) / span).alias("increase"),
    ).withColumn("rate_per_second", col("increase") / lookback_seconds)


def _assign_to_blocks(
    samples: DataFrame,
    metrics: Sequence[str],
    lookback_seconds: int,
    has_copies: bool = True,
    tasks: int | None = None,
) -> DataFrame:
    """Replicate distinct finite samples to each block they affect and add lag/lead columns."""
    last_slot = _last_slot_containing("scraped_at", max(lookback_seconds, STEP_SECONDS))
    blocks = sequence(
        floor_div("first_slot", BLOCK_SLOTS), floor_div(last_slot, BLOCK_SLOTS)
    )
    window_spec = Window.partitionBy(*LABELS, "block", "metric").orderBy("scraped_at")
    finite_samples = filter_finite_samples(samples, metrics).select(
        *SERIES, "scraped_at", "sample_value"
    )
    return (
        (finite_samples.distinct() if has_copies else finite_samples)
        .withColumn("first_slot", slot_ceil("scraped_at", STEP_SECONDS))
        .withColumn("block", explode(blocks))
        .repartition(*([tasks] if tasks else []), *LABELS, "block")
        .withColumns(
            {
                "previous_at": lag("scraped_at").over(window_spec),
                "previous_value": lag("sample_value").over(window_spec),
                "next_at": lead("scraped_at").over(window_spec),
            }
        )
    )


def _explode_slots(df: DataFrame, lead_in_slots: int = 0) -> DataFrame:
    """Emit a row per slot from ``first_slot`` to ``last_slot``, within the block and its lead-in."""
    block_start = col("block") * BLOCK_SLOTS
    start_slot = greatest("first_slot", block_start - lead_in_slots)
    end_slot = least("last_slot", block_start + (BLOCK_SLOTS - 1))
    overlapping_rows = df.where(start_slot <= col("last_slot"))
    return overlapping_rows.withColumn("slot", explode(sequence(start_slot, end_slot)))


def _last_slot_containing(timestamp_col: str, lookback_seconds: int) -> Column:
    return slot_floor(add_seconds(timestamp_col, lookback_seconds), STEP_SECONDS)


def _counter_delta() -> Column:
    value = col("sample_value")
    previous = col("previous_value")
    return when(value < previous, value).otherwise(value - previous)
