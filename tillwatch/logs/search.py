"""Filter log lines by time range, labels and text."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwatch.functions.columns import any_of
from tillwatch.functions.times import timestamp_literal, utc_date

MAX_RANGE = timedelta(hours=721)


def filter_time_range(
    lines: DataFrame, start: datetime, end: datetime, lead_seconds: int = 0
) -> DataFrame:
    """Return lines in ``(start, end]``, plus the preceding ``lead_seconds`` for lookback windows.

    The ``log_date`` filter enables partition pruning when reading from the store.
    """
    if not timedelta(0) < end - start <= MAX_RANGE:
        raise ValueError(
            f"the range must be positive and at most 721 hours, not {end - start}"
        )
    lower_bound = timestamp_literal(start - timedelta(seconds=lead_seconds))
    upper_bound = timestamp_literal(end)
    log_time = col("log_time")
    partition_filter = col("log_date").between(
        utc_date(lower_bound), utc_date(upper_bound)
    )
    return lines.where(
        partition_filter & (log_time > lower_bound) & (log_time <= upper_bound)
    )


def search(
    lines: DataFrame,
    start: datetime,
    end: datetime,
    equal: Mapping[str, str] | None = None,
    matching: Mapping[str, str] | None = None,
    containing_any: Sequence[str] = (),
) -> DataFrame:
    """Return the lines in the time range that match all label and text filters.

    ``equal`` maps labels to exact values, and ``matching`` maps them to regular expressions that
    must match the whole value. ``containing_any`` lists substrings, at least one of which must
    appear in the line.
    """
    filtered_df = filter_time_range(lines, start, end)
    for label, value in (equal or {}).items():
        filtered_df = filtered_df.where(col(label) == value)
    for label, pattern in (matching or {}).items():
        filtered_df = filtered_df.where(col(label).rlike(rf"\A(?:{pattern})\z"))
    if containing_any:
        filtered_df = filtered_df.where(
            any_of(col("line").contains(term) for term in containing_any)
        )
    return filtered_df
