"""Parse lineage run events and derive run states and dataset edges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode_outer,
    isnotnull,
    lit,
    max_by,
    struct,
    transform,
    when,
)

from tillwatch.functions.columns import (
    all_of,
    distinct_values,
    with_columns_computed_once,
)
from tillwatch.functions.strict_json import (
    parse_json_objects,
    json_string,
    may_contain,
    single_object_or_null,
)
from tillwatch.functions.times import parse_rfc3339, seconds_between

COMPLETE = "COMPLETE"
TERMINAL_EVENT_TYPES = (COMPLETE, "FAIL", "ABORT")

_PAYLOAD_SCHEMA = (
    "eventType variant, eventTime string, run struct<runId variant>, job struct<name variant>, "
    "inputs variant, outputs variant"
)
_DATASETS_SCHEMA = "array<struct<namespace variant, name variant>>"


def parse_events(raw_df: DataFrame) -> DataFrame:
    """Parse each payload into columns and add an ``is_readable`` flag.

    An event is readable if it has an event type, event time, run ID and job name. ``inputs`` and
    ``outputs`` are parsed into arrays of distinct dataset names.
    """
    event = single_object_or_null("_parsed")
    required_fields = {
        "event_type": json_string(event["eventType"]),
        "event_time": parse_rfc3339(event["eventTime"]),
        "run_id": json_string(event["run"]["runId"]),
        "job_name": json_string(event["job"]["name"]),
    }
    parsed_df = with_columns_computed_once(
        raw_df, _parsed=parse_json_objects("payload", _PAYLOAD_SCHEMA)
    )
    return (
        with_columns_computed_once(parsed_df, **required_fields)
        .withColumns(
            {field: _parse_datasets(event[field]) for field in ("inputs", "outputs")}
        )
        .withColumn("is_readable", all_of(map(isnotnull, required_fields)))
        .drop("_parsed")
    )


def get_valid_events(raw_df: DataFrame, *event_types: str) -> DataFrame:
    """Return valid parsed events. Pass ``event_types`` to filter and avoid parsing other types."""
    if event_types:
        candidates_df = get_valid_events(
            raw_df.where(may_contain("payload", *event_types))
        )
        return candidates_df.where(col("event_type").isin(*event_types))
    return parse_events(raw_df).where("is_readable").drop("payload", "is_readable")


def is_complete() -> Column:
    """Return a predicate matching events that mark a successful run."""
    return col("event_type") == COMPLETE


def is_terminal_event() -> Column:
    """Return a predicate matching events that end a run, successfully or not."""
    return col("event_type").isin(*TERMINAL_EVENT_TYPES)


def event_sort_key() -> Column:
    """Return a key that sorts by event time, then event ID, regardless of arrival order."""
    return struct("event_time", "event_id")


def explode_edges(events_df: DataFrame) -> DataFrame:
    """Explode ``inputs`` and ``outputs`` into one row per edge, excluding self-loops."""
    # With a plain explode, Catalyst would re-evaluate each array to check whether it is empty.
    return (
        events_df.withColumn("upstream", explode_outer("inputs"))
        .withColumn("downstream", explode_outer("outputs"))
        .where("upstream != downstream")
        .drop("inputs", "outputs")
    )


def get_observed_edges(events_df: DataFrame) -> DataFrame:
    """Return the distinct edges observed in completed runs."""
    return explode_edges(
        events_df.where(is_complete()).select("inputs", "outputs")
    ).distinct()


def get_run_states(events_df: DataFrame) -> DataFrame:
    """Return one state row per run, based on event time rather than arrival order."""
    event_time = col("event_time")
    started_at = F.min(when(col("event_type") == "START", event_time))
    ended_at = F.max(when(is_terminal_event(), event_time))
    terminal_state = max_by("event_type", when(is_terminal_event(), event_sort_key()))
    deduplicated_df = events_df.groupBy("run_id", "event_type", "event_time").agg(
        max_by("job_name", "event_id").alias("job_name"),
        F.max("event_id").alias("event_id"),
    )
    return deduplicated_df.groupBy("run_id").agg(
        max_by("job_name", event_sort_key()).alias("job_name"),
        started_at.alias("started_at"),
        ended_at.alias("ended_at"),
        coalesce(terminal_state, lit("OPEN")).alias("run_state"),
        seconds_between(started_at, ended_at).alias("duration_seconds"),
        count("*").cast("int").alias("events"),
    )


def _parse_datasets(entries: Column) -> Column:
    """Return distinct dataset names, skipping entries without a string namespace and name.

    Non-array input is treated as empty.
    """

    def qualified_name(entry: Column) -> Column:
        return concat(
            json_string(entry["namespace"]), lit("."), json_string(entry["name"])
        )

    return distinct_values(
        transform(entries.try_cast(_DATASETS_SCHEMA), qualified_name)
    )
