"""Tests for tiled triangle counting on dense graphs."""

import random
from itertools import combinations

import pytest

from tests import brute_force
from tests.support import (
    assert_rows_equal,
    create_df,
    generate_edge_case_ids,
    stored_plans,
)
from tightknit.operators.baskets import basket_clustering


@pytest.mark.usefixtures("large_graph_plans")
def test_long_adjacency_lists_are_shuffled_by_tile_not_by_element(spark, capsys):
    rng = random.Random(0)
    baskets = [rng.sample(generate_edge_case_ids(90), 6) for _ in range(250)]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    orders_df = create_df(spark, rows, "basket bigint, item bigint")
    with stored_plans(capsys) as plans:
        result = basket_clustering(orders_df, "basket", "item")
    pairs = [pair for items in baskets for pair in combinations(items, 2)]
    assert_rows_equal(result, brute_force.clustering(pairs))
    assert plans[-1].count("Exchange hashpartitioning(tile") == 2
    assert plans[-1].count("Exchange") == 3
