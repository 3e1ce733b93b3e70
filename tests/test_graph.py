"""Tests for connected components and distances against a Python reference on chains, hubs, cycles and random graphs."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from inkledger.kernels.batches import rebatch
from inkledger.operators import graph, skew
from inkledger.sources import workspace
from tests.support import assert_rows_equal, make_df, collect_rows, fail_on_nth_call

# Outside the range in which a float can represent every integer exactly.
LARGE_NODE_ID = 2**60


def make_chain_edges(nodes) -> list[tuple]:
    return [(node, f"{a}-{b}") for a, b in zip(nodes, nodes[1:]) for node in (a, b)]


def make_random_graph(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    random_edges = [
        (rng.randrange(-40, 40), f"t{rng.randrange(70)}") for _ in range(110)
    ]
    hub_edges = [(LARGE_NODE_ID + n, "hub") for n in range(150)]
    return (
        random_edges * 2
        + hub_edges
        + make_chain_edges([LARGE_NODE_ID + 7, 501, 502, 503])
        + make_chain_edges([600, 601, 602, 603, 604, 605, 600])
    )


def find_nearest_sources(edges: list[tuple], sources) -> dict[int, tuple[int, int]]:
    nodes_by_token = defaultdict(set)
    for node, token in edges:
        nodes_by_token[token].add(node)
    nearest = {source: (0, source) for source in sources}
    changed = True
    while changed:
        changed = False
        for nodes in nodes_by_token.values():
            if candidates := [nearest[node] for node in nodes if node in nearest]:
                hops, source = min(candidates)
                for node in nodes:
                    if node not in nearest or nearest[node] > (hops + 1, source):
                        nearest[node], changed = (hops + 1, source), True
    return nearest


def assert_components(spark, edges: list[tuple]) -> None:
    nodes_by_component = defaultdict(list)
    for node, component in collect_rows(
        graph.connected_components(make_df(spark, "node long, token string", edges))
    ):
        nodes_by_component[component].append(node)
    expected = []
    unvisited = {node for node, _ in edges}
    while unvisited:
        expected.append(sorted(find_nearest_sources(edges, [min(unvisited)])))
        unvisited.difference_update(expected[-1])
    assert sorted(map(sorted, nodes_by_component.values())) == [
        nodes for nodes in expected if len(nodes) > 1
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def assert_distances(spark, edges: list[tuple], sources: list[int]) -> None:
    edges_df = make_df(spark, "node long, token string", edges)
    distances_df = graph.distance_to_sources(
        edges_df, make_df(spark, "node long", zip(sources))
    )
    assert_rows_equal(
        distances_df,
        [
            (node, *nearest)
            for node, nearest in find_nearest_sources(edges, sources).items()
        ],
    )


def test_components_of_random_graph_and_long_ordered_chain(spark):
    assert_components(spark, make_random_graph(1) + make_chain_edges(range(1000, 1200)))


def test_components_spanning_multiple_partitions(spark, monkeypatch):
    monkeypatch.setattr(graph, "TASK_EDGES", 5)
    assert_components(spark, make_random_graph(1) + make_chain_edges(range(1000, 1200)))


def test_iterations_clean_up_intermediate_data_not_needed_by_result(
    spark, monkeypatch, tmp_path
):
    def list_stored_datasets() -> list[str]:
        return [directory.name.rpartition("-")[0] for directory in tmp_path.glob("*/*")]

    monkeypatch.setattr(workspace, "_shared_folder", lambda spark: str(tmp_path))
    with monkeypatch.context() as scoped_patch:
        scoped_patch.setattr(graph, "TASK_EDGES", 5)
        assert_components(spark, make_chain_edges(range(40)))
    assert list_stored_datasets() == ["labels"]
    monkeypatch.setattr(graph, "TASK_LINKS", 2)
    assert_distances(spark, make_chain_edges(range(4)), [0])
    assert set(list_stored_datasets()) == {"labels", "layer", "components"}


def test_long_chain_is_split_off_after_rest_of_large_component_is_visited(
    spark, monkeypatch
):
    monkeypatch.setattr(graph, "HOPS_BEFORE_REGROUPING", 2)
    monkeypatch.setattr(graph, "TASK_LINKS", 1000)
    # Continuing the breadth-first search one hop at a time would take 400 more iterations.
    fail_on_nth_call(monkeypatch, graph, "_hop", 3)
    assert_distances(
        spark,
        [(LARGE_NODE_ID + n, "hub") for n in range(2000)]
        + make_chain_edges([LARGE_NODE_ID + 7, *range(400)]),
        [LARGE_NODE_ID + 9],
    )


def test_distances_along_thousand_hop_chain(spark, monkeypatch):
    monkeypatch.setattr(graph, "HOPS_BEFORE_REGROUPING", 2)
    edges = make_random_graph(2) + make_chain_edges(
        range(2 * LARGE_NODE_ID + 1, 2 * LARGE_NODE_ID + 1002)
    )
    assert_distances(
        spark,
        edges,
        [2 * LARGE_NODE_ID + 1001, 2 * LARGE_NODE_ID + 1, 503, 604, 600, -3, 11, 9999],
    )


def test_components_too_large_for_one_task_continue_with_distributed_bfs(
    spark, monkeypatch
):
    monkeypatch.setattr(graph, "HOPS_BEFORE_REGROUPING", 1)
    monkeypatch.setattr(graph, "TASK_LINKS", 20)
    assert_distances(spark, make_random_graph(3), [503, 600, 0, 1, 2])


def test_results_are_unchanged_when_graph_exceeds_broadcast_threshold(
    spark, monkeypatch, many_tasks
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    edges = (
        [(LARGE_NODE_ID + n, "hub") for n in range(100)]
        + make_chain_edges([LARGE_NODE_ID + 7, 1, 2, 3])
        + make_chain_edges([8, 9])
    )
    assert_components(spark, edges)
    assert_distances(spark, edges, [2])


@pytest.mark.parametrize("sizes", [[], [0], [3], [4], [9, 0, 1, 1, 6], [2, 2, 2, 2]])
def test_rebatch_fills_batches_and_preserves_all_rows_in_order(sizes):
    batches = [
        pa.record_batch({"n": pa.array(range(size), pa.int64())}) for size in sizes
    ]
    rows = [n for size in sizes for n in range(size)]
    expected = [rows[start : start + 4] for start in range(0, len(rows), 4)]
    assert [batch["n"].to_pylist() for batch in rebatch(batches, 4)] == expected
