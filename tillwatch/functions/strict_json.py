"""Strict JSON parsing that rejects malformed input ``from_json`` would otherwise accept."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    when,
)

from tillwatch.functions.columns import ColumnOrName, any_of

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "_end_of_text"
_HAS_SHORT_ESCAPE = re.compile(r'["\\/\x00-\x1f]')


def parse_json_objects(text: ColumnOrName, fields_ddl: str) -> Column:
    """Parse ``text`` for :func:`single_object_or_null`, which is cheap to reapply to the result.

    ``from_json`` ignores trailing content after a value. To detect it, the text is wrapped in an
    array ending in a sentinel, which the parser reaches only after consuming all of the text.
    """
    json_array = concat(lit("["), text, lit(f',{{"{_END_SENTINEL}":true}}]'))
    return from_json(
        json_array,
        f"array<struct<{fields_ddl}, {_END_SENTINEL} boolean>>",
        _STRICT_JSON_OPTIONS,
    )


def single_object_or_null(objects: ColumnOrName) -> Column:
    """Return the :func:`parse_json_objects` struct, or null unless the text was a single object."""
    return when(get(objects, 1)[_END_SENTINEL], get(objects, 0))


def json_string(value: Column) -> Column:
    """Return the string value of a ``variant`` field, or null if it is not a JSON string."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def may_contain(json_column: str, *substrings: str) -> Column:
    """Build a prefilter that skips raw JSON whose strings cannot contain any of ``substrings``.

    A match appears either verbatim or with Unicode escapes, so rows containing either are kept.
    No rows are skipped if a substring has a character that JSON may escape in another way.
    """
    if any(map(_HAS_SHORT_ESCAPE.search, substrings)):
        return lit(True)
    return any_of(
        col(json_column).contains(substring) for substring in (*substrings, "\\u")
    )
