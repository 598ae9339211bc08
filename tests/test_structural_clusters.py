"""Tests for structural clustering when the membership table is too large to broadcast."""

from itertools import combinations

import pytest

from tests.support import collect_by_key, get_query_plan, create_simple_graph
from tightknit.operators.communities import structural_clusters


@pytest.mark.usefixtures("tight_broadcasts")
def test_shuffles_only_edges_to_members_and_similarity_threshold_is_inclusive(
    spark, capsys
):
    pairs = [
        pair
        for start in range(0, 200, 5)
        for pair in combinations(range(start, start + 5), 2)
    ]
    # In a star with seven leaves, the centre and each leaf have a cosine similarity of exactly 0.5.
    pairs += [(300, leaf) for leaf in range(301, 308)] + [
        (400, leaf) for leaf in range(401, 409)
    ]
    result = structural_clusters(create_simple_graph(spark, [*pairs, (-1, 0), (-1, 5)]))
    assert "_words" in get_query_plan(result, capsys)
    expected = {vertex: ("core", vertex - vertex % 5) for vertex in [*range(200), 300]}
    expected |= dict.fromkeys(range(301, 308), ("border", 300))
    expected |= dict.fromkeys(range(400, 409), ("outlier", None))
    assert collect_by_key(result) == expected | {-1: ("bridge", None)}
