"""Iterative, join-based graph algorithms over distinct ``(upstream, downstream)`` edges.

Each algorithm runs to convergence, with no depth limit. Every iteration is materialized to shared
storage, which truncates the query plan and tolerates executor loss. Traversals write only the rows
that are new in each iteration, and joins are salted on high-degree nodes to handle skew.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    try_add,
    when,
    xxhash64,
    zeroifnull,
)

from tillwatch.functions.columns import explode_records, make_struct
from tillwatch.operators.joins import (
    find_hot_keys,
    salted_join,
    materialize_lookup,
    union_all,
)
from tillwatch.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_measured,
)

_HOPS_PER_ITERATION = 4

# Target rows per task for a single node, in many-to-many joins and lookup joins respectively.
_HUB_EDGES, _HUB_ROWS = 2000, 200_000

# Keep trimming while an iteration removes at least this fraction of the edges.
_MIN_TRIM_RATIO = 0.3


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest-path ``depth`` for every pair of distinct nodes connected by a path.

    Uses path doubling: once all distances up to ``d`` are known, any longer one up to ``2d`` is a
    pair at exactly ``d`` followed by a known pair, so a long chain takes O(log n) iterations. When
    such pairs far outnumber the edges, as around a high-degree node, doubling would generate many
    duplicates, so paths are extended by one edge instead.
    """
    direct_paths = edges.selectExpr("upstream", "downstream", "1 AS depth")
    new_paths, edge_count = materialize_with_count(direct_paths)
    skew_join = _make_skew_join(new_paths, edge_count)
    paths = [new_paths]
    max_depth = 1
    frontier_size = edge_count
    depth = col("depth")
    while frontier_size:
        stride = max_depth if frontier_size <= 2 * edge_count else 1
        prefixes = new_paths.where(depth == max_depth).selectExpr(
            "upstream", "downstream AS via"
        )
        suffixes = (paths[0] if stride == 1 else union_all(paths)).withColumnRenamed(
            "upstream", "via"
        )
        extended = skew_join(prefixes, suffixes, ["via"]).where(
            "upstream != downstream"
        )
        extended = extended.withColumn("depth", depth + max_depth)
        max_depth = max_depth + stride
        new_paths, frontier_size = _materialize_new_pairs([extended], paths, max_depth)
        paths.append(new_paths)
    return union_all(paths)


def shortest_paths_from(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the shortest paths from the distinct ``node`` values of ``origins``.

    An origin reaches itself at depth 0. The search is breadth-first, so its cost scales with the
    size of the result rather than with the transitive closure of the whole graph.
    """
    edges, edge_count = materialize_with_count(edges.select("upstream", "downstream"))
    skew_join = _make_skew_join(edges, edge_count)
    out_edges = edges.toDF("via", "downstream")
    initial = origins.selectExpr("node AS upstream", "node AS downstream", "0 AS depth")
    max_depth = 0
    new_paths, frontier_size = materialize_with_count(initial)
    paths = [new_paths]
    while frontier_size:
        hops = [new_paths.where(col("depth") == max_depth)]
        for _ in range(_HOPS_PER_ITERATION):
            frontier = hops[-1].selectExpr(
                "upstream", "downstream AS via", "depth + 1 AS depth"
            )
            hops.append(skew_join(frontier, out_edges, ["via"]).drop("via").distinct())
        max_depth += _HOPS_PER_ITERATION
        new_paths, frontier_size = _materialize_new_pairs(hops[1:], paths, max_depth)
        paths.append(new_paths)
    return union_all(paths)


def find_reachable_nodes(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from the distinct nodes of ``origins``, origins included.

    Each row has the number of ``origins`` that reach the node, and the ``depth`` and name of the
    ``nearest`` one, with ties broken by name. Origins are packed into 64-bit bitmasks, so a node
    downstream of a high-degree node needs one row per bitmask rather than one per origin.
    """
    edges, edge_count = materialize_with_count(edges.select("upstream", "downstream"))
    skew_join = _make_skew_join(edges, edge_count)
    out_edges = edges.toDF("node", "downstream")
    newly_visited, frontier_size = materialize_with_count(
        origins.select("node", monotonically_increasing_id().alias("number"))
        .selectExpr(
            "node", "number DIV 64 AS pack", "shiftleft(1L, int(number % 64)) AS bits"
        )
        .withColumns(
            {"best": make_struct(depth=0, nearest=col("node")), "fresh": col("bits")}
        )
    )
    visited, nearest = newly_visited, F.min("best")
    next_nearest = nearest.withField("depth", nearest["depth"] + 1)
    while frontier_size:
        hops = [newly_visited.where("fresh != 0").withColumn("bits", col("fresh"))]
        for _ in range(_HOPS_PER_ITERATION):
            expanded = skew_join(hops[-1], out_edges, ["node"])
            expanded = expanded.groupBy("pack", col("downstream").alias("node"))
            hops.append(
                expanded.agg(bit_or("bits").alias("bits"), next_nearest.alias("best"))
            )

        # Only bits first set by the last hop still need to be propagated.
        previous = visited.selectExpr("pack", "node", "bits AS old_bits")
        combined = union_all(
            [previous, *hops[1:-1], hops[-1].withColumnRenamed("bits", "last_bits")]
        )
        old, early, last = (
            zeroifnull(bit_or(c)) for c in ("old_bits", "bits", "last_bits")
        )
        updates = combined.groupBy("pack", "node").agg(
            early.bitwiseOR(last).bitwiseAND(bitwise_not(old)).alias("bits"),
            last.bitwiseAND(bitwise_not(old.bitwiseOR(early))).alias("fresh"),
            nearest.alias("best"),
        )
        newly_visited, metrics = materialize_measured(
            updates.where("bits != 0"), advancing=count_if(col("fresh") != 0)
        )
        visited = visited.unionByName(newly_visited)
        frontier_size = metrics["advancing"]
    reachable = visited.groupBy("node").agg(F.sum(bit_count("bits")), nearest)
    return reachable.toDF("node", "origins", "best").select("node", "origins", "best.*")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` with a ``label`` identifying its connected component.

    Uses randomised contraction: under a new hash order in each iteration, every node points to the
    minimum of itself and its neighbours, and merges into the node reached by following a few such
    pointers. The graph shrinks geometrically and never gains an edge. The first iteration orders
    nodes by name, which resolves any component whose nodes are all adjacent to its minimum node.
    """
    (edges, edge_count), resolvers = materialize_with_count(edges), []
    while True:
        pointers, node_count, _ = materialize_lookup(
            _label_by_min_neighbour(edges, seed=len(resolvers) or None)
        )
        resolve = _make_label_resolver(pointers, node_count)
        labels = reduce(
            lambda acc, _: resolve(acc), range(1, _HOPS_PER_ITERATION), pointers
        )
        labels, _, _ = materialize_lookup(labels)
        label_cols = ["upstream_label", "downstream_label"]
        edges, edge_count = materialize_with_count(
            _with_labels(edges, edge_count, labels)
            .where("upstream_label != downstream_label")
            .select(
                least(*label_cols).alias("upstream"),
                greatest(*label_cols).alias("downstream"),
            )
            .distinct()
        )
        if not edge_count:
            return reduce(
                lambda acc, resolver: resolver(acc), reversed(resolvers), labels
            )
        resolvers.append(_make_label_resolver(labels, node_count))


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return nodes with a ``label`` identifying their strongly connected component.

    Every node on a cycle is returned; some others appear as singleton components. Each iteration
    finds every node's minimum ancestor and descendant. If they match, that node is the label.
    An edge whose endpoints differ in either value cannot lie on a cycle, and is dropped.
    """
    components = [edges.selectExpr("upstream AS node", "upstream AS label").limit(0)]
    edges, edge_count = _trim_dangling_edges(edges)
    while edge_count:
        labels = _propagate_min_labels(edges, edge_count, seed=len(components))
        is_resolved = col("label.ancestor") == col("label.descendant")
        components.append(
            labels.where(is_resolved).selectExpr("node", "label.ancestor AS label")
        )
        edges, edge_count = _trim_dangling_edges(
            _with_labels(edges, edge_count, labels.where(~is_resolved))
            .where("upstream_label = downstream_label")
            .select("upstream", "downstream")
        )
    return union_all(components)


def longest_path_depths(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the ``depth`` of the longest path ending at it.

    Nodes on or downstream of a cycle are omitted. All edge endpoints must be in ``nodes``.

    Iterates on lower bounds of the form "``node`` is at least ``depth`` below ``parent``", where a
    null parent denotes the root and any other bound is open. A node is resolved once it has no open
    bounds. A parent with at most one open bound is inlined, which halves every chain per iteration
    and never adds an open bound. Each iteration resolves at least one node unless a cycle blocks it.
    """
    bounds = nodes.selectExpr(
        "node", "CAST(NULL AS string) AS parent", "0 AS depth"
    ).unionByName(
        edges.selectExpr("downstream AS node", "upstream AS parent", "1 AS depth")
    )
    is_resolved = col("open_bounds") == 0
    prev_resolved_count = 0
    while True:
        bounds, metrics = materialize_measured(
            bounds.groupBy("node", "parent")
            .agg(F.max("depth").alias("depth"))
            .withColumn(
                "open_bounds", count("parent").over(Window.partitionBy("node"))
            ),
            finished=count_if(is_resolved),
            open=count_if(~is_resolved),
        )
        if not metrics["open"] or metrics["finished"] == prev_resolved_count:
            return bounds.where(is_resolved).select("node", "depth")
        bounds = _inline_parent_bounds(bounds, metrics["open"])
        prev_resolved_count = metrics["finished"]


def _inline_parent_bounds(bounds: DataFrame, open_count: int) -> DataFrame:
    """Replace each parent with its own bounds if at most one of them is open.

    Depths double indefinitely on a cycle. They are never used, so ``try_add`` nulls them on overflow.
    """
    parent_bounds = bounds.where("open_bounds <= 1").select(
        col("node").alias("parent"), struct("parent", "depth").alias("onward")
    )
    inlined = (
        _salted_lookup(
            bounds.where("parent IS NOT NULL"),
            open_count,
            parent_bounds,
            ["parent"],
            "left",
        )
        .withColumn(
            "onward", coalesce("onward", make_struct(parent=col("parent"), depth=0))
        )
        .select(
            "node", "onward.parent", try_add("depth", "onward.depth").alias("depth")
        )
    )
    return bounds.where("parent IS NULL").drop("open_bounds").unionByName(inlined)


def _make_skew_join(edges: DataFrame, edge_count: int) -> Callable[..., DataFrame]:
    """Build a function that joins a node's incoming and outgoing rows, salted by node degree.

    It forces a sort-merge join. Edges compress so well that Spark would otherwise broadcast them
    based on file size, sending the whole graph through the driver on every iteration.
    """
    incoming_hot_keys, outgoing_hot_keys = (
        find_hot_keys(edges, endpoint, edge_count, _HUB_EDGES)
        for endpoint in ("downstream", "upstream")
    )

    def skew_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
        return salted_join(
            left,
            right.hint("merge"),
            keys,
            "inner",
            incoming_hot_keys,
            outgoing_hot_keys,
        )

    return skew_join


def _salted_lookup(
    rows: DataFrame,
    row_count: int,
    lookup: DataFrame,
    keys: list[str],
    how: str = "inner",
) -> DataFrame:
    return salted_join(
        rows, lookup, keys, how, find_hot_keys(rows, keys[0], row_count, _HUB_ROWS)
    )


def _materialize_new_pairs(
    paths: list[DataFrame], existing: list[DataFrame], max_depth: int
) -> tuple[DataFrame, int]:
    """Materialize the shortest path for each new pair, and count those at ``max_depth``."""
    keys = ["upstream", "downstream"]
    pairs = union_all(paths).groupBy(*keys).agg(F.min("depth").alias("depth"))
    pairs, metrics = materialize_measured(
        pairs.join(union_all(existing), keys, "anti"),
        at_reach=count_if(col("depth") == max_depth),
    )
    return pairs, metrics["at_reach"]


def _node_sort_key(node: str, seed: int | None) -> Column:
    """Build a struct that sorts nodes by seeded hash, or by name if ``seed`` is None."""
    return make_struct(
        rank=0 if seed is None else xxhash64(lit(seed), node), name=col(node)
    )


def _label_by_min_neighbour(edges: DataFrame, seed: int | None) -> DataFrame:
    min_endpoint = least(
        _node_sort_key("upstream", seed), _node_sort_key("downstream", seed)
    )
    endpoints = explode(array("upstream", "downstream"))
    candidates = edges.select(endpoints.alias("node"), min_endpoint.alias("offer"))
    return candidates.groupBy("node").agg(F.min("offer")["name"].alias("label"))


def _make_label_resolver(
    labels: DataFrame, node_count: int
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that remaps labels through ``next_labels``, keeping unmatched ones as is."""
    hot_keys = find_hot_keys(labels, "label", node_count, _HUB_ROWS)

    def resolve(next_labels: DataFrame) -> DataFrame:
        next_labels = next_labels.selectExpr("node AS label", "label AS next_label")
        joined = salted_join(labels, next_labels, ["label"], "left", hot_keys)
        return joined.select("node", coalesce("next_label", "label").alias("label"))

    return resolve


def _with_labels(edges: DataFrame, edge_count: int, labels: DataFrame) -> DataFrame:
    labelled = edges
    for endpoint in ("upstream", "downstream"):
        endpoint_labels = labels.select("node", "label").toDF(
            endpoint, f"{endpoint}_label"
        )
        hot_keys = find_hot_keys(edges, endpoint, edge_count, _HUB_ROWS)
        labelled = salted_join(
            labelled, endpoint_labels, [endpoint], left_parts=hot_keys
        )
    return labelled


def _trim_dangling_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop edges from source nodes or to sink nodes until an iteration removes too few."""
    edges, edge_count = materialize_with_count(edges)
    while prev_count := edge_count:
        internal_nodes = materialize(
            edges.select(
                posexplode(array("upstream", "downstream")).alias("end", "node")
            )
            .groupBy("node")
            .agg((F.min("end") < F.max("end")).alias("is_both"))
            .where("is_both")
            .select("node")
        )
        for endpoint in ("upstream", "downstream"):
            edges = _salted_lookup(
                edges, prev_count, internal_nodes.toDF(endpoint), [endpoint], "semi"
            )
        edges, edge_count = materialize_with_count(edges)
        if edge_count > (1 - _MIN_TRIM_RATIO) * prev_count:
            break
    return edges, edge_count


def _propagate_min_labels(edges: DataFrame, edge_count: int, seed: int) -> DataFrame:
    """Label each node with its minimum ``ancestor`` and ``descendant`` by hash, itself included.

    A node receives labels from its neighbours and from its current minimum (pointer jumping), so
    a smaller label skips over the path that a larger one has already traversed.
    """
    upstream = col("upstream")
    downstream = col("downstream")
    neighbours = edges.select(
        explode_records(
            make_struct(looks_up=True, node=downstream, teacher=upstream),
            make_struct(looks_up=False, node=upstream, teacher=downstream),
        )
    )
    directions = explode(lit([True, False])).alias("looks_up")
    labels = neighbours.select("node").distinct().select(directions, "node")
    labels = labels.withColumn("best", _node_sort_key("node", seed))
    while True:
        senders = neighbours.unionByName(
            labels.selectExpr("looks_up", "node", "best.name AS teacher")
        )
        sender_labels = labels.withColumnRenamed("node", "teacher")
        messages = _salted_lookup(
            senders, 2 * edge_count, sender_labels, ["teacher", "looks_up"]
        )
        updated, metrics = materialize_measured(
            union_all(
                [labels.withColumn("before", col("best")), messages.drop("teacher")]
            )
            .groupBy("looks_up", "node")
            .agg(
                F.min("best").alias("best"),
                (F.min("best") < F.min("before")).alias("improved"),
            ),
            improved=count_if("improved"),
        )
        labels = updated.drop("improved")
        if not metrics["improved"]:
            break
    is_ancestor = col("looks_up")
    min_node = col("best.name")
    label = make_struct(
        ancestor=F.max(when(is_ancestor, min_node)),
        descendant=F.max(when(~is_ancestor, min_node)),
    )
    return materialize(labels.groupBy("node").agg(label.alias("label")))
