"""Analysis of the dataset lineage graph."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    isnull,
    lit,
    max_by,
    when,
)

from tillwatch.functions.times import (
    HOUR,
    timestamp_literal,
    seconds_between,
    time_id_sort_key,
)
from tillwatch.lineage.events import (
    is_terminal_event,
    is_complete,
    get_observed_edges,
    explode_edges,
)
from tillwatch.operators import graphs
from tillwatch.operators.joins import lookup_join, union_all
from tillwatch.sources.scratch import materialize

MAX_AGE_HOURS = 24


def compute_transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every reachable (upstream, downstream) pair with its shortest-path depth."""
    paths = graphs.shortest_paths(edges)
    non_roots = (
        paths.where("depth = 1")
        .selectExpr("downstream AS upstream", "true AS is_fed")
        .distinct()
    )
    return lookup_join(paths, non_roots, ["upstream"], "left").select(
        "upstream", "downstream", "depth", isnull("is_fed").alias("from_root")
    )


def get_dataset_lineage(edges: DataFrame, datasets: DataFrame) -> DataFrame:
    """Trace each ``dataset`` upstream and downstream without the full transitive closure."""
    start_nodes = datasets.selectExpr("dataset AS node").distinct()
    reversed_edges = edges.selectExpr(
        "downstream AS upstream", "upstream AS downstream"
    )
    return union_all(
        graphs.shortest_paths_from(directed_edges, start_nodes)
        .where("depth > 0")
        .select(
            col("upstream").alias("dataset"),
            lit(direction).alias("direction"),
            col("downstream").alias("related"),
            "depth",
        )
        for direction, directed_edges in {
            "upstream": reversed_edges,
            "downstream": edges,
        }.items()
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each dataset's connected component, identified by its minimum dataset name."""
    components = _summarize_components(graphs.connected_components(edges))
    return components.toDF("dataset", "component", "component_size")


def find_cycles(edges: DataFrame) -> DataFrame:
    """Find groups of mutually dependent datasets, each identified by its minimum dataset name."""
    return _summarize_components(graphs.strongly_connected_components(edges)).toDF(
        "dataset", "cycle_id", "cycle_size"
    )


def compute_failure_impact(events: DataFrame) -> DataFrame:
    """Return the datasets whose latest build failed, and all datasets downstream of them."""
    terminal_events = materialize(
        events.where(is_terminal_event()).select(
            "event_id", "event_type", "event_time", "inputs", "outputs"
        )
    )
    latest_build_succeeded = max_by(
        is_complete(), time_id_sort_key("event_time", "event_id")
    )
    failed_nodes = (
        terminal_events.withColumn("node", explode("outputs"))
        .groupBy("node")
        .agg(latest_build_succeeded.alias("is_sound"))
        .where("NOT is_sound")
    )
    return graphs.find_reachable_nodes(
        get_observed_edges(terminal_events), failed_nodes
    ).selectExpr(
        "node AS dataset",
        "depth AS distance",
        "nearest AS nearest_broken",
        "IF(depth = 0, origins - 1, origins) AS broken_upstream",
    )


def compute_change_impact(schema_changes: DataFrame, events: DataFrame) -> DataFrame:
    """Return tables with a dropped or retyped column and their downstream datasets, one row each.

    ``schema_changes`` comes from the catalog. If ``rebuilt_since`` is false, no successful build
    has verified the dataset since the latest breaking change to its nearest changed table.
    """
    changed_tables = materialize(
        schema_changes.where("change_kind != 'added'")
        .groupBy(col("table_fqn").alias("nearest"))
        .agg(F.max("scanned_at").alias("changed_at"))
    )
    builds = _get_latest_builds(events)
    edges = explode_edges(builds).select("upstream", "downstream").distinct()
    impacted = graphs.find_reachable_nodes(
        edges, changed_tables.selectExpr("nearest AS node")
    )
    impacted = lookup_join(
        impacted.withColumnRenamed("node", "dataset"), changed_tables, ["nearest"]
    )
    return lookup_join(impacted, _built(builds), ["dataset"], "left").selectExpr(
        "dataset",
        "depth AS distance",
        "nearest AS nearest_changed",
        "IF(depth = 0, origins - 1, origins) AS changed_upstream",
        "changed_at",
        "coalesce(last_built > changed_at, false) AS rebuilt_since",
    )


def compare_declared_and_observed(
    events: DataFrame, declared_edges: DataFrame
) -> DataFrame:
    """Classify each edge as declared in the manifest, observed in a completed run, or both."""
    observed_edges = explode_edges(
        events.where(is_complete()).select("run_id", "inputs", "outputs")
    )
    run_count = count("run_id")
    is_declared = bool_or(isnull("run_id"))
    status = (
        when(run_count == 0, "declared_only")
        .when(is_declared, "confirmed")
        .otherwise("observed_only")
    )
    return (
        union_all([observed_edges, declared_edges.where("upstream != downstream")])
        .distinct()
        .groupBy("upstream", "downstream")
        .agg(status.alias("status"), run_count.alias("runs"))
    )


def compute_freshness(
    events: DataFrame, now: datetime, max_age_hours: float = MAX_AGE_HOURS
) -> DataFrame:
    """Return each built dataset's age and the number of its direct inputs built more recently."""
    builds = _get_latest_builds(events)
    dependencies = (
        builds.withColumn("dataset", explode("outputs"))
        .select("dataset", explode_outer("inputs").alias("input"))
        .distinct()
    )
    input_builds = lookup_join(
        dependencies, _built(builds).toDF("input", "input_built"), ["input"], "left"
    )

    last_built = col("last_built")
    age_hours = seconds_between(last_built, timestamp_literal(now)) / HOUR
    return (
        lookup_join(input_builds, _built(builds), ["dataset"])
        .groupBy("dataset", "last_built")
        .agg(
            age_hours.alias("age_hours"),
            (age_hours > max_age_hours).alias("overdue"),
            count_if(col("input_built") > last_built).cast("int").alias("newer_inputs"),
        )
    )


def _get_latest_builds(events: DataFrame) -> DataFrame:
    """Return the latest completion per (inputs, outputs), deduplicating runs before any explode."""
    grouped_runs = events.where(is_complete()).groupBy("inputs", "outputs")
    return materialize(grouped_runs.agg(F.max("event_time").alias("last_built")))


def _built(builds: DataFrame) -> DataFrame:
    outputs = builds.withColumn("dataset", explode("outputs"))
    return outputs.groupBy("dataset").agg(F.max("last_built").alias("last_built"))


def _summarize_components(node_labels: DataFrame) -> DataFrame:
    """Return each node with its component's minimum node and size, excluding singletons."""
    node_labels = materialize(node_labels)
    components = node_labels.groupBy("label").agg(
        F.min("node").alias("first"), count("*").alias("size")
    )
    members = lookup_join(node_labels, components.where("size > 1"), ["label"])
    return members.select("node", "first", "size")
