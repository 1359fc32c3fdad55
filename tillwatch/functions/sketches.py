"""Approximate aggregates with fixed-size state, regardless of group size."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    isnotnull,
    percentile_approx,
    when,
    xxhash64,
)

from tillwatch.functions.columns import ColumnOrName

# 2 ** 14 registers: at most 16 KB per sketch, for a standard error of about 0.8%.
_REGISTER_BITS = 14

# The relative rank error of a percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000


def distinct_sketch(column: ColumnOrName) -> Column:
    """Build a mergeable HyperLogLog sketch of the non-null values in a column of any type."""
    # Hashing first also counts empty strings, which the sketch would otherwise ignore.
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _REGISTER_BITS)


def percentiles(column: ColumnOrName, **quantiles: float) -> list[Column]:
    """Return one named approximate percentile per quantile, all computed from a single sketch."""
    estimates = percentile_approx(column, list(quantiles.values()), _RANK_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def approximate_median(column: ColumnOrName) -> Column:
    """Estimate the median by averaging the approximate lower and upper medians."""
    medians = percentile_approx(column, [0.4999, 0.5001], _RANK_ACCURACY)
    return (medians[0] + medians[1]) / 2
