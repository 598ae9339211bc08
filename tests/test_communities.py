"""Tests for components and communities against brute-force results and planted partitions."""

from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests import brute_force
from tests.support import (
    assert_rows_equal,
    collect_by_key,
    create_df,
    create_simple_graph,
    generate_skewed_pairs,
)
from tightknit.operators.communities import triangle_communities
from tightknit.operators.components import connected_components
from tightknit.operators.modularity import modularity_communities
from tightknit.operators.strong_components import bow_tie


def ring_of_cliques(num_cliques, size):
    """Return the edges of a ring of cliques with consecutive IDs, each linked to the next by one edge."""
    starts = range(0, num_cliques * size, size)
    clique_edges = [
        pair for start in starts for pair in combinations(range(start, start + size), 2)
    ]
    return clique_edges + [
        (start, (start + size + 1) % (num_cliques * size)) for start in starts
    ]


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("remnant_edges", [0, 200])
def test_connected_components_with_long_path_star_self_loop_and_reciprocal_pair(
    spark, remnant_edges
):
    pairs = [*pairwise(range(400, 0, -1)), *((-1, leaf) for leaf in range(500, 600))]
    pairs += [(700, 700), (800, 801), (801, 800)]
    result = connected_components(
        create_df(spark, pairs, "a bigint, b bigint"), remnant_edges
    )
    assert collect_by_key(result) == brute_force.components(pairs)


def test_triangle_communities_require_shared_edge(spark):
    strip = [(v, v + step) for v in range(200, 230) for step in (1, 2)]
    bow_tie_edges = [
        (300, 301),
        (301, 302),
        (300, 302),
        (302, 303),
        (303, 304),
        (302, 304),
    ]
    pairs = generate_skewed_pairs(4, vertices=60, pairs=30) + strip + bow_tie_edges
    triangles = brute_force.triangles(pairs)
    community_by_edge = brute_force.components(
        [link for triangle in triangles for link in pairwise(combinations(triangle, 2))]
    )
    counts = Counter(
        (*community_by_edge[t[:2]], vertex) for t in triangles for vertex in t
    )
    result = triangle_communities(create_simple_graph(spark, pairs).edges)
    assert_rows_equal(result, [(*key, tc) for key, tc in counts.items()])


@pytest.mark.usefixtures("either_plan")
def test_modularity_finds_cliques_then_merges_adjacent_communities(spark):
    pairs = ring_of_cliques(60, 3)
    rows = modularity_communities(create_simple_graph(spark, pairs)).collect()
    levels = sorted({(row.level, row.modularity) for row in rows})
    assignments = [
        {r.vertex: r.community for r in rows if r.level == level} for level, _ in levels
    ]

    assert assignments[0] == {vertex: vertex - vertex % 3 for vertex in range(180)}
    assert len(levels) > 1
    for (_, reported), communities in zip(levels, assignments):
        assert reported == pytest.approx(brute_force.modularity(pairs, communities))
    for ((_, finer_score), finer), ((_, coarser_score), coarser) in pairwise(
        zip(levels, assignments)
    ):
        assert coarser_score > finer_score
        assert all(
            coarser[vertex] == coarser[community_id]
            for vertex, community_id in finer.items()
        )
    sizes = Counter((row.level, row.community) for row in rows)
    assert all(
        r.community_size == sizes[r.level, r.community] == 3 * r.triangles for r in rows
    )


def test_bow_tie_classifies_long_cycle_with_incoming_and_outgoing_paths(spark):
    pairs = [*pairwise(range(-3, 103)), (99, 0), (-3, 900), (901, 901)]
    expected = {vertex: (vertex, 1, "in") for vertex in range(-3, 0)}
    expected |= dict.fromkeys(range(100), (0, 100, "core"))
    expected |= {vertex: (vertex, 1, "out") for vertex in range(100, 103)}
    expected |= {vertex: (vertex, 1, "other") for vertex in (900, 901)}
    assert (
        collect_by_key(bow_tie(create_df(spark, pairs, "src bigint, dst bigint")))
        == expected
    )
