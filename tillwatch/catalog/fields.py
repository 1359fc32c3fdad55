"""Column functions for a table's field array, whose elements are structs with a ``field_name``.

Fields with a null name are skipped. For duplicate names, the first occurrence is used.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, array_position, concat, get, transform

from tillwatch.functions.columns import ColumnOrName, as_column, distinct_values


def distinct_field_names(*columns: str) -> Column:
    """Return the distinct field names across the given field arrays."""
    return array_distinct(
        concat(*(distinct_values(f"{column}.field_name") for column in columns))
    )


def get_field_by_name(fields: str, name: ColumnOrName) -> Column:
    """Return the first field with the given name, or null if there is none."""
    position = array_position(f"{fields}.field_name", as_column(name))
    return get(fields, position.cast("int") - 1)


def deduplicate_fields(fields: str) -> Column:
    """Deduplicate a field array by name, keeping the first occurrence."""
    return transform(
        distinct_field_names(fields), lambda name: get_field_by_name(fields, name)
    )
