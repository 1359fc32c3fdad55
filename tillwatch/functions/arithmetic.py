"""Exact integer and decimal arithmetic."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, nullifzero, pmod

from tillwatch.functions.columns import ColumnOrName, as_column


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Divide a bigint and round toward negative infinity."""
    value, divisor = as_column(value), lit(divisor)
    return call_function("div", value - pmod(value, divisor), divisor)


def ceil_div(value: ColumnOrName, divisor: int) -> Column:
    """Divide a bigint and round up."""
    return floor_div(as_column(value) + (divisor - 1), divisor)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, precision: int
) -> Column:
    """Return the ratio of two non-negative amounts as ``decimal(precision, 2)``.

    Spark's decimal division rounds to six places, so rounding again can be off by a cent. Integer
    division avoids double rounding by rounding half up once. Returns null for a zero denominator.
    """
    dividend = as_column(numerator).cast("decimal(32, 2)")
    divisor = as_column(denominator).cast("decimal(32, 2)")
    hundredths = call_function("div", dividend * 200 + divisor, nullifzero(divisor * 2))
    return (hundredths * Decimal("0.01")).cast(f"decimal({precision}, 2)")


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half up to two decimal places."""
    return rounded_ratio(as_column(part) * 100, total, precision=5)
