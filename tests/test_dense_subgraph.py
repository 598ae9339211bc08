"""Tests for triangle filtering when the remaining vertex set is too large to broadcast."""

from tests.support import (
    collect_sorted_rows,
    create_simple_graph,
    stored_plans,
    generate_skewed_pairs,
)
from tightknit.operators.cohesion import triangle_dense_subgraph


def test_triangles_are_filtered_without_being_shuffled(spark, capsys, request):
    pairs = generate_skewed_pairs(8, vertices=300, pairs=1200)
    expected = collect_sorted_rows(
        triangle_dense_subgraph(create_simple_graph(spark, pairs))
    )
    request.getfixturevalue("tight_broadcasts")
    with stored_plans(capsys) as plans:
        assert (
            collect_sorted_rows(
                triangle_dense_subgraph(create_simple_graph(spark, pairs))
            )
            == expected
        )
    assert not any("Exchange hashpartitioning(w#" in plan for plan in plans)
