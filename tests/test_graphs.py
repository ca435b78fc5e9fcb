"""Tests for the graph algorithms on chains, stars, cliques and random graphs."""

import itertools
import random
from collections import defaultdict

import pytest

from rollbook.operators import cliques, graphs
from tests.comparing import assert_rows_equal


@pytest.fixture
def edges():
    rng = random.Random(1)
    chain = [(n, n + 1) for n in range(200)]
    star = [(400, n) for n in range(300, 400)]
    clique = list(itertools.combinations(range(500, 506), 2))
    random_edges = [
        (rng.randrange(600, 700), rng.randrange(600, 700)) for _ in range(70)
    ]
    return chain + star + clique + random_edges + [(1, 0), (900, 900)]


def build_adjacency(edges) -> dict[int, set[int]]:
    neighbours = defaultdict(set)
    for a, b in edges:
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    return neighbours


def test_connected_components(frame, edges):
    neighbours, expected = build_adjacency(edges), {}
    for start in sorted(neighbours):
        if start not in expected:
            component = {start}
            while (
                expanded := component.union(*(neighbours[node] for node in component))
            ) != component:
                component = expanded
            expected |= {node: (node, start, len(component)) for node in component}
    assert_rows_equal(
        graphs.connected_components(frame("a long, b long", edges)), expected.values()
    )


def test_resolve_roots_handles_long_chains_orphans_and_cycles(frame):
    chain = [(0, None), *((n, n - 1) for n in range(1, 140))]
    orphans = [(n, n - 1) for n in range(200, 220)]
    cycle = [(400 + n, 400 + (n + 1) % 7) for n in range(7)]
    cyclic_edges = [
        (300, 300),
        (301, 300),
        *cycle,
        *((n, n - 1) for n in range(407, 450)),
    ]
    assert_rows_equal(
        graphs.resolve_roots(
            frame("node long, parent long", chain + orphans + cyclic_edges)
        ),
        [
            *((node, "rooted", 0, node) for node, _ in chain),
            *((node, "orphan", None, None) for node, _ in orphans),
            *((node, "loop", None, None) for node, _ in cyclic_edges),
        ],
    )


def as_cliques(frame, edges):
    """Build a (clique, node) DataFrame with one clique per edge, plus one for nodes 500-505."""
    rows = {
        (clique_id, node)
        for clique_id, nodes in enumerate([*edges, range(500, 506)])
        for node in nodes
    }
    return frame("clique long, node long", rows)


def test_greedy_colouring_assigns_lowest_available_colour(frame, edges):
    neighbours = build_adjacency(edges) | {900: set()}
    coloured = cliques.greedy_colouring(as_cliques(frame, edges)).collect()
    assert_rows_equal(
        [row[:2] for row in coloured],
        [(node, len(adjacent)) for node, adjacent in neighbours.items()],
    )
    colours = {row.node: row.colour for row in coloured}
    for node, colour in colours.items():
        neighbour_colours = {colours[neighbour] for neighbour in neighbours[node]}
        assert colour not in neighbour_colours and neighbour_colours >= set(
            range(colour)
        )


def test_vertex_cover_is_valid_and_minimal(frame, edges):
    neighbours = build_adjacency(edges)
    cover = [
        node for (node,) in cliques.vertex_cover(as_cliques(frame, edges)).collect()
    ]
    assert len(cover) == len(set(cover))
    assert all(a in cover or b in cover for a, b in edges if a != b)
    assert all(neighbours[node] - set(cover) for node in cover)
    assert [node for node in cover if 300 <= node <= 400] == [400]
