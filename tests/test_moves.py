"""Tests that block-based and join-based Louvain moves produce the same communities."""

from tests.support import (
    LARGE_GRAPH_CONF,
    assert_rows_equal,
    collect_sorted_rows,
    create_simple_graph,
    generate_skewed_pairs,
)
from tightknit.operators import modularity
from tightknit.session import temporary_settings


def test_block_based_moves_match_join_based_moves(spark, monkeypatch):
    pairs = generate_skewed_pairs(3, vertices=60, pairs=90)
    join_based_rows = collect_sorted_rows(
        modularity.modularity_communities(create_simple_graph(spark, pairs))
    )
    monkeypatch.delattr(modularity._Level, "_move")
    with temporary_settings(spark, LARGE_GRAPH_CONF):
        assert_rows_equal(
            modularity.modularity_communities(create_simple_graph(spark, pairs)),
            join_based_rows,
        )
