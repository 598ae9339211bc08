"""Tests for estimators and sampling against exact results."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from statistics import fmean

import pytest

from tests import brute_force
from tests.support import (
    assert_rows_equal,
    collect_by_key,
    create_pairs_df,
    collect_sorted_rows,
    create_simple_graph,
    generate_skewed_pairs,
)
from tightknit import Graph
from tightknit.operators import sampling
from tightknit.operators.reach import estimate_reachable_pairs
from tightknit.session import temporary_settings
from tightknit.sources.tables import read_table

ALTERNATE_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def follows(spark, medium_data):
    return read_table(spark, medium_data, "follow_edges").select("src", "dst")


@pytest.fixture(scope="module")
def graph(follows):
    return Graph.from_pairs(follows)


@pytest.fixture(scope="module")
def exact(follows):
    return brute_force.clustering(collect_sorted_rows(follows))


def test_estimates_triangle_count_from_half_of_edges(spark, graph, exact):
    row = sampling.estimate_triangle_count(graph).first()
    assert row.n == len(exact)
    assert 0.45 * graph.edge_count < row.sampled_edges <= graph.edge_count / 2
    assert row.estimate == pytest.approx(sum(tc for _, _, tc, _ in exact) / 3, rel=0.15)
    with temporary_settings(spark, ALTERNATE_PARTITION_CONF):
        assert sampling.estimate_triangle_count(graph).first() == row


@pytest.mark.parametrize("seed", range(3))
def test_estimates_triangle_count_when_all_triangles_share_one_edge(spark, seed):
    pairs = [
        (-1, -2),
        *((hub, neighbor) for hub in (-1, -2) for neighbor in range(8000)),
    ]
    row = sampling.estimate_triangle_count(
        create_simple_graph(spark, pairs), seed=seed
    ).first()
    assert row.estimate == pytest.approx(8000, rel=0.15)


def test_triangle_dense_graph_requires_only_small_sample(spark):
    clique_starts = range(0, 40_000, 5)
    pairs = [
        pair
        for start in clique_starts
        for pair in combinations(range(start, start + 5), 2)
    ]
    row = sampling.estimate_triangle_count(
        create_simple_graph(spark, pairs), tolerance=0.2
    ).first()
    assert row.sampled_edges < len(pairs) / 4
    assert row.estimate == pytest.approx(10 * len(clique_starts), rel=0.15)


def test_local_estimates_are_within_tolerance(graph, exact):
    estimates = collect_by_key(sampling.estimate_local_clustering(graph))
    assert {v: d for v, (d, _) in estimates.items()} == {v: d for v, d, _, _ in exact}
    errors = [abs(estimates[v][1] - lcc) for v, degree, _, lcc in exact if degree > 1]
    assert fmean(errors) < 0.01 and max(errors) < 0.15


@pytest.mark.usefixtures("either_plan")
def test_local_estimates_are_exact_when_sample_covers_all_pairs(spark):
    pairs = generate_skewed_pairs(2)
    result = sampling.estimate_local_clustering(
        Graph.from_pairs(create_pairs_df(spark, pairs)), 1000
    )
    assert_rows_equal(
        result,
        [(v, degree, lcc) for v, degree, _, lcc in brute_force.clustering(pairs)],
    )


@pytest.mark.parametrize("draws, tolerance", [(20_000, 0.02), (1000, 0.06)])
def test_degree_band_means_are_within_tolerance(graph, exact, draws, tolerance):
    lcc_by_band = defaultdict(list)
    for _, degree, _, lcc in exact:
        lcc_by_band[1 << degree.bit_length() - 1].append(lcc)
    assert collect_by_key(sampling.estimate_clustering_by_band(graph, draws)) == {
        band: (len(values), pytest.approx(fmean(values), abs=tolerance))
        for band, values in lcc_by_band.items()
    }


def test_hub_degree_estimates_are_accurate_and_ignore_duplicate_edges(follows):
    degrees = Counter(dst for _, dst in set(collect_sorted_rows(follows.dropna())))
    estimates = collect_by_key(
        sampling.estimate_hub_degrees(follows, min_share=1 / 90, sample_size=20_000)
    )
    assert {
        v for v, d in degrees.items() if d >= degrees.total() / 60
    } <= estimates.keys()
    assert all(degrees[vertex] >= degrees.total() / 120 for vertex in estimates)
    assert estimates == {
        vertex: pytest.approx(degrees[vertex], rel=0.15) for vertex in estimates
    }
    assert (
        collect_by_key(
            sampling.estimate_hub_degrees(follows.union(follows), 1 / 90, 20_000)
        )
        == estimates
    )


def test_sampled_triangles_are_valid_distinct_and_unbiased(follows, graph, exact):
    all_triangles = brute_force.triangles(collect_sorted_rows(follows))
    sample = set(collect_sorted_rows(sampling.sample_triangles(graph)))
    hub, _, hub_triangles, _ = max(exact, key=lambda row: row[1])
    assert len(sample) == 1000 and sample <= all_triangles
    hub_fraction = fmean(hub in triangle for triangle in sample)
    assert hub_fraction == pytest.approx(hub_triangles / len(all_triangles), abs=0.07)


def test_reachable_pair_estimates_are_accurate_and_deterministic(
    spark, small_data, request
):
    pairs = collect_sorted_rows(
        read_table(spark, small_data, "follow_edges").select("src", "dst")
    )
    rows = collect_sorted_rows(
        estimate_reachable_pairs(create_simple_graph(spark, pairs), max_hops=4)
    )
    n = len(brute_force.build_adjacency(pairs))
    assert rows == [
        (
            hops,
            n,
            pytest.approx(brute_force.count_pairs_within_hops(pairs, hops), rel=0.15),
        )
        for hops in range(1, 5)
    ]
    request.getfixturevalue("large_graph_plans")
    with temporary_settings(spark, ALTERNATE_PARTITION_CONF):
        assert (
            collect_sorted_rows(
                estimate_reachable_pairs(create_simple_graph(spark, pairs[::-1]), 4)
            )
            == rows
        )


def test_reachable_pair_estimates_with_skewed_reachability(spark):
    tree = [(-child, -(child // 2)) for child in range(2, 400)]
    star = [(-1000, -1000 - leaf) for leaf in range(1, 300)]
    pairs = tree + star + [(vertex, vertex + 1) for vertex in range(0, 20_000, 2)]
    result = estimate_reachable_pairs(create_simple_graph(spark, pairs)).drop("n")
    expected = {
        hops: brute_force.count_pairs_within_hops(pairs, hops) for hops in range(1, 7)
    }
    assert collect_by_key(result) == pytest.approx(expected, rel=0.1)


def swap_edges_sequentially(pairs, attempts_per_edge):
    rng = random.Random(0)
    edges = sorted(brute_force.edges(pairs))
    edge_set = set(edges)
    for _ in range(attempts_per_edge * len(edges)):
        i = rng.randrange(len(edges))
        j = rng.randrange(len(edges))
        (a, b), (c, d) = edges[i], edges[j][:: rng.choice((1, -1))]
        edge_ad = (min(a, d), max(a, d))
        edge_cb = (min(c, b), max(c, b))
        if a != d and c != b and edge_ad not in edge_set and edge_cb not in edge_set:
            edge_set ^= {edges[i], edges[j], edge_ad, edge_cb}
            edges[i], edges[j] = edge_ad, edge_cb
    return edges
