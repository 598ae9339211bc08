"""Tests for k-cores, k-trusses, cliques and dense subgraphs against brute-force results."""

from collections import Counter
from datetime import timedelta
from itertools import combinations, pairwise
from math import log2

import pytest

from tests import brute_force
from tests.support import (
    assert_rows_equal,
    collect_by_key,
    create_df,
    collect_sorted_rows,
    create_simple_graph,
    stored_plans,
    generate_skewed_pairs,
)
from tests.tables import START
from tightknit.operators.cliques import maximal_cliques
from tightknit.operators.cohesion import (
    core_numbers,
    k_truss,
    triangle_dense_subgraph,
    truss_groups,
    truss_numbers,
)
from tightknit.plans.lookups import BROADCAST_BYTES
from tightknit.session import temporary_settings
from tightknit.sources.tables import SCHEMAS, read_table

PAIRS = generate_skewed_pairs(3, vertices=50, pairs=130) + list(
    pairwise([1, *range(100, 106)])
)


@pytest.mark.usefixtures("either_plan")
def test_core_numbers(spark):
    result = core_numbers(create_simple_graph(spark, PAIRS)).select("vertex", "core")
    assert collect_by_key(result) == brute_force.core_numbers(PAIRS)


def test_core_numbers_on_follow_graph(spark, small_data):
    pairs = collect_sorted_rows(
        read_table(spark, small_data, "follow_edges").select("src", "dst")
    )
    result = core_numbers(create_simple_graph(spark, pairs)).select("vertex", "core")
    assert collect_by_key(result) == brute_force.core_numbers(pairs)


def test_peeling_long_path_converges_in_logarithmic_passes(spark, caplog):
    pairs = [(0, 2), *pairwise(range(5000))]
    with caplog.at_level("INFO", "tightknit.operators.peeling"):
        result = core_numbers(create_simple_graph(spark, pairs)).select(
            "vertex", "core"
        )
    assert collect_by_key(result) == {
        vertex: 2 if vertex < 3 else 1 for vertex in range(5000)
    }
    assert 1 < caplog.text.count("unsettled") <= log2(5000)


def test_core_numbers_when_only_frontier_fits_in_broadcast(spark):
    # The broadcast limit fits a few dozen rows, but not one row per vertex.
    pairs = PAIRS + [(vertex, vertex + 1) for vertex in range(1000, 1200, 2)]
    with temporary_settings(spark, {BROADCAST_BYTES: "5000"}):
        result = core_numbers(create_simple_graph(spark, pairs)).select(
            "vertex", "core"
        )
        assert collect_by_key(result) == brute_force.core_numbers(pairs)


@pytest.mark.usefixtures("either_plan")
def test_truss_numbers(spark):
    expected = [(*edge, k) for edge, k in brute_force.truss_numbers(PAIRS).items()]
    assert_rows_equal(truss_numbers(create_simple_graph(spark, PAIRS).edges), expected)


@pytest.mark.parametrize("k", [3, 5, 30])
def test_k_truss(spark, k):
    expected = [
        (*edge, support) for edge, support in brute_force.k_truss(PAIRS, k).items()
    ]
    assert_rows_equal(k_truss(create_simple_graph(spark, PAIRS).edges, k), expected)


def test_truss_groups_connected_by_bridge_are_reported_separately(spark):
    pairs = [*combinations(range(5), 2), (4, 10), *combinations(range(10, 16), 2)][:-1]
    next_day = START + timedelta(days=1)
    account_rows = [
        (0, START, None, True),
        (1, next_day, None, False),
        (2, None, None, None),
    ]
    accounts = create_df(spark, account_rows, SCHEMAS["accounts"])
    assert_rows_equal(
        truss_groups(create_simple_graph(spark, pairs).edges, accounts),
        [
            (0, 5, 10, 1.0, 2, 1, START, next_day),
            (10, 6, 14, 14 / 15, 0, 0, None, None),
        ],
    )


@pytest.mark.parametrize("min_size", [3, 4])
def test_maximal_cliques(spark, min_size):
    pairs = generate_skewed_pairs(5, vertices=25, pairs=200)
    expected = [
        (c, len(c)) for c in brute_force.maximal_cliques(pairs) if len(c) >= min_size
    ]
    assert_rows_equal(
        maximal_cliques(create_simple_graph(spark, pairs), min_size), expected
    )


def test_large_clique_is_reported_once(spark):
    graph = create_simple_graph(spark, list(combinations(range(80), 2)))
    assert collect_sorted_rows(maximal_cliques(graph)) == [(list(range(80)), 80)]


@pytest.mark.usefixtures("either_plan")
def test_dense_subgraph_selects_clique_over_hubs(spark):
    clique = list(combinations(range(1000, 1009), 2))
    hub_edges = [
        (-1, -2),
        *((hub, neighbor) for hub in (-1, -2) for neighbor in range(200)),
    ]
    result = triangle_dense_subgraph(create_simple_graph(spark, clique + hub_edges))
    assert_rows_equal(result, [(vertex, 28, 84 / 9) for vertex in range(1000, 1009)])


def test_dense_subgraph_counts_only_internal_triangles(spark):
    rows = collect_sorted_rows(
        triangle_dense_subgraph(create_simple_graph(spark, PAIRS))
    )
    members = {vertex for vertex, _, _ in rows}
    all_triangles = brute_force.triangles(PAIRS)
    internal_triangles = [
        triangle for triangle in all_triangles if members.issuperset(triangle)
    ]
    counts = Counter(vertex for triangle in internal_triangles for vertex in triangle)
    assert rows == [
        (v, counts[v], len(internal_triangles) / len(members)) for v in sorted(members)
    ]
    assert len(internal_triangles) / len(members) >= len(all_triangles) / len(
        set().union(*all_triangles)
    )


def test_500_vertex_clique_is_reported_once(spark):
    clique = list(range(500))
    assert collect_sorted_rows(
        maximal_cliques(create_simple_graph(spark, combinations(clique, 2)))
    ) == [(clique, 500)]


@pytest.mark.usefixtures("large_graph_plans")
def test_peeling_passes_shuffle_only_messages(spark, capsys, monkeypatch):
    monkeypatch.setattr("tightknit.operators.peeling._PASSES_PER_CASCADE", 1000)
    with stored_plans(capsys) as plans:
        result = core_numbers(create_simple_graph(spark, PAIRS)).select(
            "vertex", "core"
        )
    assert collect_by_key(result) == brute_force.core_numbers(PAIRS)
    assert {plan.count("Exchange") for plan in plans if "CoGroups" in plan} == {1}


def test_truss_numbers_across_blocks_avoid_edge_id_arrays(spark, capsys):
    pairs = generate_skewed_pairs(4, vertices=120, pairs=1200)
    with stored_plans(capsys) as plans:
        result = truss_numbers(create_simple_graph(spark, pairs).edges)
    assert_rows_equal(
        result, [(*edge, k) for edge, k in brute_force.truss_numbers(pairs).items()]
    )
    assert not any("labels" in plan for plan in plans)


def test_k_truss_across_blocks_shuffles_once_per_pass(spark, capsys, monkeypatch):
    monkeypatch.setattr("tightknit.operators.peeling._PASSES_PER_CASCADE", 1000)
    pairs = generate_skewed_pairs(4, vertices=120, pairs=1200)
    with stored_plans(capsys) as plans:
        result = k_truss(create_simple_graph(spark, pairs).edges, 5)
    assert_rows_equal(
        result,
        [(*edge, support) for edge, support in brute_force.k_truss(pairs, 5).items()],
    )
    assert {plan.count("Exchange") for plan in plans if "CoGroups" in plan} == {1}
