"""Tests for incremental triangle updates when the edge batch is too large to broadcast."""

import pytest

from tests import brute_force
from tests.support import assert_rows_equal, create_df, generate_skewed_pairs
from tightknit.operators import incremental


@pytest.mark.usefixtures("tight_broadcasts")
def test_open_wedges_are_filtered_before_materialization(spark, monkeypatch):
    materialized_dfs = []
    original_materialize = incremental.materialize

    def materialize_spy(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(incremental, "materialize", materialize_spy)
    edges = sorted(brute_force.edges(generate_skewed_pairs(5, vertices=200, pairs=900)))
    rows = [(*edge, i % 2 == 1, False) for i, edge in enumerate(edges)]
    schema = "a bigint, b bigint, changed boolean, deleted boolean"
    new_triangles = set(brute_force.triangles(edges)) - set(
        brute_force.triangles(edges[::2])
    )
    assert_rows_equal(
        incremental.triangle_changes(create_df(spark, rows, schema)),
        [(*t, 1) for t in new_triangles],
    )
    open_wedges = materialized_dfs[-1].join(
        create_df(spark, edges, "a bigint, b bigint"), ["a", "b"], "anti"
    )
    assert open_wedges.count() < 100
