"""Parse the JSON envelopes that the container runtime wraps around log lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, substr, substring_index, when

from tillwatch.functions.columns import with_columns_computed_once
from tillwatch.functions.strict_json import (
    parse_json_objects,
    json_string,
    single_object_or_null,
)
from tillwatch.functions.times import RFC_3339, parse_rfc3339

ENVELOPE_FIELDS = "log variant, stream string, time string"

# Fast path: most envelopes have their fields in the usual order and no escape other than the
# trailing newline. Extracting substrings from these costs half as much as parsing the JSON.
_ENVELOPE_PREFIX = '{"log":"'
_SIMPLE_ENVELOPE_PATTERN = (
    rf'\A\{{"log":"[^"\\\x00-\x1f]*+\\n","stream":"\w*+","time":"{RFC_3339}"\}}\z'
)


def parse_envelope(df: DataFrame, envelope: Column) -> DataFrame:
    """Add ``line``, ``stream`` and ``log_time`` from the envelope. Missing fields are null."""
    is_simple = col("_is_plain")
    df = with_columns_computed_once(
        df, _is_plain=envelope.rlike(_SIMPLE_ENVELOPE_PATTERN)
    )
    df = with_columns_computed_once(
        df, _parsed=when(~is_simple, parse_json_objects(envelope, ENVELOPE_FIELDS))
    )
    parsed = single_object_or_null("_parsed")

    text = substr(substring_index(envelope, "\\", 1), lit(len(_ENVELOPE_PREFIX) + 1))
    time = _extract_quoted_from_end(envelope, 1).try_cast("timestamp")
    df = with_columns_computed_once(
        df,
        line=when(is_simple, concat(text, lit("\n"))).otherwise(
            json_string(parsed["log"])
        ),
        log_time=when(is_simple, time).otherwise(parse_rfc3339(parsed["time"])),
    )
    stream = when(is_simple, _extract_quoted_from_end(envelope, 3)).otherwise(
        parsed["stream"]
    )
    return df.withColumn("stream", stream).drop("_is_plain", "_parsed")


def _extract_quoted_from_end(text: Column, nth: int) -> Column:
    return substring_index(substring_index(text, '"', -2 * nth), '"', 1)
