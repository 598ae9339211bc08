"""Tests for triangle counts and clustering coefficients against manual and brute-force results."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.support import (
    assert_rows_equal,
    collect_by_key,
    create_df,
    create_lines_df,
    generate_edge_case_ids,
    create_pairs_df,
    collect_sorted_rows,
    generate_skewed_pairs,
)
from tightknit import (
    Graph,
    build_graph,
    global_clustering,
    global_clustering_of_lines,
    local_clustering,
    local_clustering_of_lines,
)
from tightknit.functions.coefficients import (
    gcc,
    lcc,
    lcc_bucket,
    lcc_sort_key,
    count_unordered_pairs,
)
from tightknit.operators.adjacency import fonl, neighbor_pages
from tightknit.operators.edges import symmetrize, undirected_edges

# Each case: pairs, add_reverse, {vertex: (degree, higher neighbours, triangles)}, total triangles.
WORKED_EXAMPLES = {
    "two triangles and a tail": (
        [(1, 2), (1, 3), (2, 3), (2, 4), (3, 4), (4, 5)],
        True,
        {
            1: (2, [2, 3], 1),
            2: (3, [3, 4], 2),
            3: (3, [4], 2),
            4: (3, [], 1),
            5: (1, [4], 0),
        },
        2,
    ),
    "a tree through id 0 has no triangle": (
        [(1, 2), (1, 0), (2, 3), (0, 4), (0, 5)],
        True,
        {0: (3, [], 0), 1: (2, [2, 0], 0), 2: (2, [], 0)}
        | {3: (1, [2], 0), 4: (1, [0], 0), 5: (1, [0], 0)},
        0,
    ),
    "ids far apart keep their order": (
        [(1, 2), (1, 2**32), (2, 2**32)],
        True,
        {1: (2, [2, 2**32], 1), 2: (2, [2**32], 1), 2**32: (2, [], 1)},
        1,
    ),
    "a self-loop raises the degree": (
        [(1, 2), (1, 3), (2, 3), (1, 1)],
        True,
        {1: (3, [], 1), 2: (2, [3, 1], 1), 3: (2, [1], 1)},
        1,
    ),
    "a directed cycle is no triangle": (
        [(1, 2), (2, 3), (3, 1)],
        False,
        {1: (1, [3], 0), 2: (1, [], 0), 3: (1, [], 0)},
        0,
    ),
    "a vertex without sources has no row": (
        [(3, 1), (2, 1), (3, 2), (2, 4), (3, 4), (3, 5)],
        False,
        {1: (2, [2, 3], 1), 2: (1, [3], 1), 4: (2, [3], 0), 5: (1, [3], 0)},
        1,
    ),
    "no edges": ([], False, {}, 0),
}


@pytest.mark.parametrize("example", WORKED_EXAMPLES)
def test_worked_example(spark, example):
    pairs, add_reverse, vertices, triangles = WORKED_EXAMPLES[example]
    graph = build_graph(create_pairs_df(spark, pairs), add_reverse)
    n = len(vertices)
    assert collect_by_key(fonl(graph)) == {
        v: (d, higher) for v, (d, higher, _) in vertices.items()
    }
    assert_rows_equal(
        local_clustering(graph),
        [
            (v, d, tc, 2 * tc / (d * (d - 1)) if d > 1 else 0)
            for v, (d, _, tc) in vertices.items()
        ],
    )
    coefficient = triangles / (n * (n - 1)) if n else 0
    assert_rows_equal(
        global_clustering(graph), [(triangles, n, coefficient, 2 * coefficient)]
    )


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(*[st.sampled_from([*generate_edge_case_ids(8), None])] * 2),
        min_size=25,
        max_size=70,
    )
)
def test_directed_and_undirected_clustering_match_brute_force(spark, pairs):
    pairs_df = create_pairs_df(spark, pairs)
    assert_rows_equal(
        local_clustering(build_graph(pairs_df, True)), brute_force.clustering(pairs)
    )
    assert_rows_equal(
        local_clustering(build_graph(pairs_df)), brute_force.clustering_as_given(pairs)
    )


def test_symmetric_pairs_do_not_require_add_reverse(spark):
    pairs = generate_skewed_pairs(1)
    symmetric_df = symmetrize(create_pairs_df(spark, pairs))
    assert_rows_equal(
        local_clustering(build_graph(symmetric_df)), brute_force.clustering(pairs)
    )


@pytest.mark.usefixtures("either_plan")
def test_clustering_is_computed_independently_per_scope(spark):
    graphs = {seed: generate_skewed_pairs(seed) for seed in (1, 2)}
    rows = [(seed, *pair) for seed, pairs in graphs.items() for pair in pairs]
    scoped_df = create_df(spark, rows, "net bigint, src bigint, dst bigint")
    edges = undirected_edges(scoped_df, scope=["net"])
    expected = [
        (net, *row) for net in graphs for row in brute_force.clustering(graphs[net])
    ]
    assert_rows_equal(local_clustering(Graph(edges, scope=["net"])), expected)


def test_text_entry_points_do_not_add_reverse_edges_by_default(spark):
    cycle = create_lines_df(spark, ["# a cycle", "1 2", "2 3", "3 1"])
    assert global_clustering_of_lines(cycle).first().triangles == 0
    undirected = local_clustering_of_lines(cycle, add_reverse=True)
    assert collect_by_key(undirected.select("vertex", "lcc")) == {
        1: 1.0,
        2: 1.0,
        3: 1.0,
    }


@pytest.mark.usefixtures("either_plan")
def test_neighbor_pages_paginates_sorted_distinct_targets(spark):
    pairs = create_pairs_df(
        spark, [(0, target) for target in range(9, -1, -1)] * 2 + [(1, 5)]
    )
    assert collect_sorted_rows(neighbor_pages(pairs, page_size=4)) == [
        (0, 0, [0, 1, 2, 3]),
        (0, 1, [4, 5, 6, 7]),
        (0, 2, [8, 9]),
        (1, 0, [5]),
    ]


def test_lcc_uses_float32_arithmetic(spark):
    counts = [(2**24 + step, 70_001 + 3 * step) for step in range(1, 60, 2)]
    result = create_df(spark, counts, "tc bigint, degree bigint").select("tc", lcc())
    expected = {
        tc: float(np.float32(2 * tc) / np.float32(d * (d - 1))) for tc, d in counts
    }
    assert collect_by_key(result) == expected


def test_formulas_do_not_overflow_with_billions_of_vertices(spark):
    n = 4_000_000_001
    result = create_df(spark, [(10**18, n)], "triangles bigint, n bigint")
    assert_rows_equal(
        result.select(gcc(), count_unordered_pairs("n")),
        [(10**18 / n**2, n * (n - 1) // 2)],
    )


def test_lcc_bucket_and_sort_key_use_exact_arithmetic(spark):
    degree = 2_000_000_001
    half = degree * (degree - 1) // 4
    vertices = create_df(
        spark, [(half + k, degree) for k in (1, -1, 0)], "tc bigint, degree bigint"
    )
    ordered = vertices.orderBy(lcc_sort_key()).select("tc", lcc_bucket(20)).collect()
    assert ordered == [(half - 1, 9), (half, 10), (half + 1, 10)]
