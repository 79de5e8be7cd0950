"""Tests for ownership hierarchy operators, checked against a pure-Python graph traversal."""

from collections import defaultdict
from random import Random

import pytest

from tallyfold.operators.components import connected_components
from tallyfold.operators.hierarchy import aggregate_descendants, resolve_roots
from tallyfold.operators.subtotals import highest, sum_measure
from tests.support import assert_rows_equal, table


def chain(prefix: str, length: int, end_node: str) -> list[tuple]:
    nodes = [*(f"{prefix}{i}" for i in range(length)), end_node]
    return list(zip(nodes, nodes[1:]))


def generate_random_edges(prefix: str, num_nodes: int, num_edges: int) -> list[tuple]:
    rng = Random(prefix)
    nodes = [None, *(f"{prefix}{i}" for i in range(num_nodes))]
    return [(rng.choice(nodes), rng.choice(nodes)) for _ in range(num_edges)]


GRAPH_CASES = {
    "chains and cycles": [
        *chain("long", 64, "top"),
        *chain("ring", 150, "ring0"),
        *chain("tail", 140, "ring77"),
        *chain("square", 8, "square0"),
        *[
            ("self", "self"),
            ("orphan", None),
            (None, "owner"),
            ("twice", "top"),
            ("twice", "top"),
        ],
        *[("below", "fork"), ("fork", "long3"), ("fork", "long40"), ("fork", "tail5")],
    ],
    "tangles": [
        *(
            edge
            for n in range(8)
            for edge in generate_random_edges(f"sparse{n}-", 25, 25)
        ),
        *generate_random_edges("dense", 20, 45),
        *[(f"rung{n}", f"rung{n + step}") for n in range(20) for step in (1, 2)],
        *[(f"member{i}", "sparse1-3") for i in range(100)],
    ],
    "only a cycle": chain("ring", 3, "ring0"),
}


def build_parent_map(edges: list[tuple]) -> dict[str, set]:
    parents = {name: set() for edge in edges for name in edge if name is not None}
    for node, parent in edges:
        if None not in (node, parent) and node != parent:
            parents[node].add(parent)
    return parents


@pytest.mark.parametrize("links", GRAPH_CASES.values(), ids=GRAPH_CASES)
def test_resolve_roots_matches_traversal(spark, links):
    parents = build_parent_map(links)

    def find_root_and_depth(node):
        for depth in range(len(parents)):
            if not parents[node]:
                return node, depth
            node = min(parents[node])
        return None, None

    roots_df = resolve_roots(table(spark, "node string, parent string", links))
    assert_rows_equal(
        roots_df, [(node, *find_root_and_depth(node)) for node in parents]
    )


def test_connected_components_on_sorted_chain_star_and_cycle(spark, as_if_large):
    edges = [(n, n + 1) for n in range(200)] + [(1000, 900 + n) for n in range(100)]
    edges += [(2000 + n, 2000 + (n + 7) % 50) for n in range(50)]
    components = [range(201), range(900, 1001), range(2000, 2050)]
    labels_df = connected_components(table(spark, "a long, b long", edges))
    assert_rows_equal(
        labels_df,
        [(node, component[0]) for component in components for node in component],
    )


def test_aggregate_descendants_counts_each_node_once(spark, at_any_size):
    assert_totals_match_traversal(
        spark, GRAPH_CASES["chains and cycles"] + GRAPH_CASES["tangles"]
    )


def test_aggregate_descendants_handles_single_cycle(spark, at_any_size):
    assert_totals_match_traversal(spark, GRAPH_CASES["only a cycle"])


def test_aggregate_descendants_handles_deep_graphs_with_two_parents_per_node(spark):
    nodes = [f"n{i}" for i in Random(0).sample(range(5002), 5002)]
    skip_edges = [(nodes[n], nodes[n + step]) for n in range(5000) for step in (1, 2)]
    ladder_edges = [
        (f"{a}{n}", f"{b}{n + 1}") for n in range(500) for a in "ab" for b in "ab"
    ]
    comb_edges = [
        (f"c{n}", parent) for n in range(1000) for parent in (f"c{n + 1}", f"tooth{n}")
    ]
    assert_totals_match_traversal(spark, skip_edges + ladder_edges + comb_edges)


def assert_totals_match_traversal(spark, edges: list[tuple]) -> None:
    rng = Random(0)
    parents = {**build_parent_map(edges), "unlinked": set()}
    node_values = {
        node: rng.randrange(-99, 999) for node in parents if rng.random() < 0.8
    }
    node_values["unlinked"] = 5

    children, expected = defaultdict(list), []
    for node, node_parents in parents.items():
        for parent in node_parents:
            children[parent].append(node)
    for node in parents:
        visited, stack = set(), [node]
        while stack:
            descendant = stack.pop()
            if descendant not in visited:
                visited.add(descendant)
                stack += children[descendant]
        values = [
            node_values[descendant]
            for descendant in visited
            if descendant in node_values
        ]
        expected.append((node, len(visited), sum(values), max(values, default=None)))

    totals_df = aggregate_descendants(
        table(spark, "node string, parent string", edges),
        table(
            spark,
            "node string, total long, peak int",
            [(n, v, v) for n, v in node_values.items()],
        ),
        {"total": sum_measure("total"), "peak": highest("peak")},
    )
    assert_rows_equal(totals_df, expected)
