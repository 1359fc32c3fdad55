"""Lineage queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.catalog.consistency import detect_schema_changes
from tillwatch.catalog.manifest import get_declared_edges
from tillwatch.lineage import analysis
from tillwatch.lineage.events import (
    COMPLETE,
    TERMINAL_EVENT_TYPES,
    get_observed_edges,
    get_valid_events,
    get_run_states,
)
from tillwatch.lineage.store import LineageStore
from tillwatch.sources.inputs import get_max_timestamp, read_input
from tillwatch.sources.scratch import scratch_folder


def _read_events(spark: SparkSession, data_dir: str, *event_types: str) -> DataFrame:
    return get_valid_events(read_input(spark, data_dir, "lineage_events"), *event_types)


def lineage_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all events into a lineage store in scratch space and return its dataset edges."""
    store = LineageStore(spark, scratch_folder(spark, "lineage"))
    store.ingest(read_input(spark, data_dir, "lineage_events"))
    return store.read()


def lineage_run_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's state and duration, including runs missing a start or terminal event."""
    return get_run_states(_read_events(spark, data_dir))


def lineage_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all direct and transitive dependencies between datasets, with their depth."""
    return analysis.compute_transitive_closure(
        get_observed_edges(_read_events(spark, data_dir, COMPLETE))
    )


def lineage_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connected components: datasets that can be visualized, owned or migrated together."""
    return analysis.find_connected_components(
        get_observed_edges(_read_events(spark, data_dir, COMPLETE))
    )


def lineage_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return datasets that form a dependency cycle with other datasets."""
    return analysis.find_cycles(
        get_observed_edges(_read_events(spark, data_dir, COMPLETE))
    )


def lineage_failure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return datasets whose latest build failed, and downstream datasets that may be stale."""
    return analysis.compute_failure_impact(
        _read_events(spark, data_dir, *TERMINAL_EVENT_TYPES)
    )


def schema_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return datasets affected by dropped or retyped columns, flagging those rebuilt since."""
    changes_df = detect_schema_changes(read_input(spark, data_dir, "schema_scans"))
    return analysis.compute_change_impact(
        changes_df, _read_events(spark, data_dir, COMPLETE)
    )


def lineage_declared_vs_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each dependency as confirmed by runs, declared only or observed only."""
    declared_df = get_declared_edges(read_input(spark, data_dir, "model_nodes"))
    return analysis.compare_declared_and_observed(
        _read_events(spark, data_dir, COMPLETE), declared_df
    )


def dataset_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each built dataset's age at the latest ``received_at`` and its newer input count."""
    raw_df = read_input(spark, data_dir, "lineage_events")
    return analysis.compute_freshness(
        get_valid_events(raw_df, COMPLETE), get_max_timestamp(raw_df, "received_at")
    )
