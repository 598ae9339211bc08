"""Tests for edge membership checks when the edge set is too large to broadcast."""

from itertools import combinations

import pytest

from tests import brute_force
from tests.support import (
    create_df,
    generate_edge_case_ids,
    get_query_plan,
    collect_sorted_rows,
    create_simple_graph,
    generate_skewed_pairs,
)


@pytest.mark.usefixtures("tight_broadcasts")
def test_pairs_are_prefiltered_before_join_without_losing_rows(spark, capsys):
    pairs = generate_skewed_pairs(9)
    wedges = list(combinations(sorted(generate_edge_case_ids(40)), 2)) * 2
    result = create_simple_graph(spark, pairs).with_linked(
        create_df(spark, wedges, "a bigint, b bigint")
    )
    assert "_words" in get_query_plan(result, capsys)
    edges = set(brute_force.edges(pairs))
    assert collect_sorted_rows(result) == [
        (*wedge, wedge in edges or None) for wedge in sorted(wedges)
    ]
