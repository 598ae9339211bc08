"""Tests for graphs where only the highest-degree vertices fit within the broadcast limit."""

import pytest

from tests import brute_force
from tests.support import (
    assert_rows_equal,
    create_pairs_df,
    get_query_plan,
    collect_sorted_rows,
    generate_skewed_pairs,
)
from tightknit import DirectedGraph, Graph, local_clustering


@pytest.mark.usefixtures("tight_broadcasts")
@pytest.mark.parametrize(
    "kind, expected",
    [(Graph, brute_force.clustering), (DirectedGraph, brute_force.clustering_as_given)],
)
def test_edges_of_high_degree_vertices_skip_shuffle_joins(
    spark, capsys, kind, expected
):
    pairs = generate_skewed_pairs(1, vertices=200, pairs=900)
    graph = kind.from_pairs(create_pairs_df(spark, pairs))
    assert collect_sorted_rows(graph.upward) == collect_sorted_rows(
        graph.oriented.drop("vd")
    )
    plan = get_query_plan(graph.upward, capsys)
    assert "BroadcastHashJoin" in plan and "ShuffledHashJoin" in plan
    assert 0 < graph.busy_forward.count() < graph.forward.count()
    assert_rows_equal(local_clustering(graph), expected(pairs))
