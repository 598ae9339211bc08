"""Test multi-hop propagation over edge blocks against breadth-first search results."""

from itertools import pairwise

from tests.support import collect_sorted_rows, create_simple_graph, stored_plans
from tightknit.operators.reach import estimate_reachable_pairs


def test_path_graph_reachability_is_exact_and_uses_no_joins(spark, capsys):
    graph = create_simple_graph(spark, list(pairwise(range(-40, 40))))
    with stored_plans(capsys) as plans:
        result = collect_sorted_rows(estimate_reachable_pairs(graph, max_hops=3))
    assert result == [(1, 80, 158), (2, 80, 158 + 156), (3, 80, 158 + 156 + 154)]
    assert not any("Join" in plan for plan in plans)
