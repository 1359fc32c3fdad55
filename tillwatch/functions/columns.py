"""Combinators for building columns from lists and mappings."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)

ColumnOrName = Column | str
Aggregate = Callable[[ColumnOrName], Column]


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Evaluates to false if there are none."""
    return reduce(or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Evaluates to true if there are none."""
    return reduce(and_, conditions, lit(True))


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return condition.eqNullSafe(True)


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN from ordered ``(condition, value)`` pairs, falling back to ``default``."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def map_lookup(key: ColumnOrName, mapping: Mapping, default: object = None) -> Column:
    """Look up a column in a small, static mapping. Null and unmapped keys return ``default``."""
    key = as_column(key)
    return first_match(
        ((key == map_key, value) for map_key, value in mapping.items()), default
    )


def distinct_values(values: ColumnOrName) -> Column:
    """Return the distinct non-null elements of an array, treating a null array as empty."""
    return coalesce(array_distinct(array_compact(values)), array())


def make_struct(**fields: object) -> Column:
    """Build a named struct from columns or literals. Strings are literals, not column names."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def explode_records(*structs: Column) -> Column:
    """Explode structs into one row each, with their fields as columns. Use inside ``select``."""
    return inline(array(*structs))


def with_columns_computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed JSON, so that each is evaluated once per row.

    Catalyst inlines a plain projection into every downstream filter that references it, but does
    not inline generator output. Filters on the other columns are still pushed down to the scan.
    """
    return rows.select("*", explode_records(make_struct(**columns)))


def sql_string_literal(text: str) -> str:
    """Quote text as a SQL string literal, also escaping ``${...}`` variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"
