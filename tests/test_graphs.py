"""Test the graph algorithms against a pure Python breadth-first search."""

import re
from collections import defaultdict
from random import Random

import pytest

from tests.support import get_physical_plan, collect_tuples
from tillwatch.operators import graphs
from tillwatch.sources.inputs import create_local_dataframe


def _mixed_topology_graph() -> set[tuple[str, str]]:
    chain = {(f"chain{n}", f"chain{n + 1}") for n in range(37)}
    shortcut = {("chain3", "chain20")}
    ring = {(f"ring{n}", f"ring{(n + 1) % 19}") for n in range(19)}
    downstream_cycle = {
        ("ring4", "pair0"),
        ("pair0", "pair1"),
        ("pair1", "pair0"),
        ("pair1", "end"),
    }
    hub = {("", f"leaf{n}") for n in range(30)}
    ladder = {(f"{a}{n}", f"{b}{n + 1}") for n in range(5) for a in "xy" for b in "xy"}
    return chain | shortcut | ring | downstream_cycle | hub | ladder


def _random_graph() -> set[tuple[str, str]]:
    rng = Random(7)
    pairs = (
        (rng.randrange(90), rng.choice([-3, -1, 1, 1, 2, 2, 3])) for _ in range(130)
    )
    return {(f"n{start}", f"n{start + step}") for start, step in pairs}


@pytest.fixture(params=[_mixed_topology_graph, _random_graph], ids=["shapes", "random"])
def links(request) -> set[tuple[str, str]]:
    return request.param()


@pytest.fixture
def edges(spark, links):
    return create_local_dataframe(
        spark, sorted(links), "upstream string, downstream string"
    )


def get_nodes(links) -> list[str]:
    return sorted({node for link in links for node in link})


def shortest_distances(links, source: str) -> dict[str, int]:
    distances, frontier, depth = {}, {source}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, depth)
        frontier, depth = {
            dst for src, dst in links if src in frontier
        } - distances.keys(), depth + 1
    return distances


def collect_components(labels_df) -> set[frozenset]:
    components = defaultdict(list)
    for node, label in collect_tuples(labels_df, "node", "label"):
        components[label].append(node)
    assert all(len(set(nodes)) == len(nodes) for nodes in components.values())
    return {frozenset(nodes) for nodes in components.values() if len(nodes) > 1}


def all_pairs_distances(links) -> list[tuple]:
    paths = (
        (node, *path)
        for node in get_nodes(links)
        for path in shortest_distances(links, node).items()
    )
    return sorted(path for path in paths if path[2])


def test_shortest_paths(links, edges):
    assert collect_tuples(graphs.shortest_paths(edges)) == all_pairs_distances(links)


def test_shortest_paths_through_hub_and_chain(spark):
    spokes = {link for n in range(25) for link in (("hub", f"n{n}"), (f"n{n}", "hub"))}
    links = (
        spokes | {("n0", "tail0")} | {(f"tail{n}", f"tail{n + 1}") for n in range(9)}
    )
    edges = create_local_dataframe(
        spark, sorted(links), "upstream string, downstream string"
    )
    assert collect_tuples(graphs.shortest_paths(edges)) == all_pairs_distances(links)


def test_shortest_paths_from_selected_sources(spark, links, edges):
    sources = [*get_nodes(links)[::9], "isolated"]
    expected = [
        (source, *path)
        for source in sources
        for path in shortest_distances(links, source).items()
    ]
    paths_df = graphs.shortest_paths_from(
        edges, create_local_dataframe(spark, zip(sources), "node string")
    )
    assert collect_tuples(paths_df) == sorted(expected)


@pytest.mark.parametrize("every", [1, 23])
def test_reachable_nodes_with_single_and_multiple_source_batches(
    spark, links, edges, every
):
    sources = [*get_nodes(links)[::every], "isolated"]
    paths_by_node = defaultdict(list)
    for source in sources:
        for node, depth in shortest_distances(links, source).items():
            paths_by_node[node].append((depth, source))

    sources_df = create_local_dataframe(spark, zip(sources), "node string").coalesce(1)
    expected = sorted(
        (node, len(paths), *min(paths)) for node, paths in paths_by_node.items()
    )
    assert collect_tuples(graphs.find_reachable_nodes(edges, sources_df)) == expected


def test_connected_components(links, edges):
    undirected_links = links | {(dst, src) for src, dst in links}
    expected = {
        frozenset(shortest_distances(undirected_links, node))
        for node in get_nodes(links)
    }
    assert collect_components(graphs.connected_components(edges)) == expected


def test_strongly_connected_components(links, edges):
    reachable = {node: shortest_distances(links, node) for node in get_nodes(links)}
    components = {
        frozenset(other for other in reachable[node] if node in reachable[other])
        for node in reachable
    }
    expected = {component for component in components if len(component) > 1}
    assert expected
    assert collect_components(graphs.strongly_connected_components(edges)) == expected


def test_longest_path_depths(spark, links, edges):
    parents = {
        node: [src for src, dst in links if dst == node]
        for node in [*get_nodes(links), "isolated"]
    }
    depths = {}
    while ready := [
        n for n in parents.keys() - depths.keys() if depths.keys() >= set(parents[n])
    ]:
        depths |= {
            node: max((depths[p] + 1 for p in parents[node]), default=0)
            for node in ready
        }

    nodes_df = create_local_dataframe(spark, zip(parents), "node string")
    assert collect_tuples(graphs.longest_path_depths(nodes_df, edges)) == sorted(
        depths.items()
    )


def test_hubs_are_salted_without_aqe_and_paths_are_materialized_once(
    spark, monkeypatch, without_broadcasts
):
    links = {
        link for n in range(12) for link in ((f"in{n}", "hub"), ("hub", f"out{n}"))
    }
    edges = create_local_dataframe(
        spark, sorted(links), "upstream string, downstream string"
    )
    writes = []
    original_materialize = graphs.materialize_measured

    def spy_materialize(df, **metrics):
        materialized_df, metric_values = original_materialize(df, **metrics)
        writes.append((get_physical_plan(df), materialized_df.count()))
        return materialized_df, metric_values

    for name, value in {
        "_HUB_EDGES": 3,
        "_HUB_ROWS": 3,
        "materialize_measured": spy_materialize,
    }.items():
        monkeypatch.setattr(graphs, name, value)
    assert collect_tuples(graphs.shortest_paths(edges)) == all_pairs_distances(links)
    assert [count for _, count in writes] == [144, 0]
    assert re.search(r"hashpartitioning\(via#\d+, _salt_0#\d+, _salt_1#", writes[0][0])
    assert collect_components(graphs.connected_components(edges)) == {
        frozenset(get_nodes(links))
    }


def test_traversal_does_not_broadcast_edges_or_visited_nodes(spark, monkeypatch):
    chain = [(f"n{n}", f"n{n + 1}") for n in range(5)]
    edges = create_local_dataframe(spark, chain, "upstream string, downstream string")
    plans = []
    original_materialize = graphs.materialize_measured

    def spy_materialize(df, **metrics):
        plans.append(get_physical_plan(df))
        return original_materialize(df, **metrics)

    monkeypatch.setattr(graphs, "materialize_measured", spy_materialize)
    reachable_df = graphs.find_reachable_nodes(
        edges, create_local_dataframe(spark, [("n0",)], "node string")
    )
    assert collect_tuples(reachable_df, "node", "depth") == [
        (f"n{n}", n) for n in range(6)
    ]
    assert plans and not any("Broadcast" in plan for plan in plans)
