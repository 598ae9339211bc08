"""Test triangle-weight matrix products against a dense reference matrix."""

from itertools import permutations

import numpy as np
import pytest

from tests import brute_force
from tests.support import (
    collect_by_key,
    create_simple_graph,
    stored_plans,
    generate_skewed_pairs,
)
from tightknit.operators import influence

PAIRS = generate_skewed_pairs(2)


def build_dense_weight_matrix():
    triangles = brute_force.triangles(PAIRS)
    vertices = sorted(set().union(*triangles))
    matrix = np.zeros((len(vertices), len(vertices)))
    for triangle in triangles:
        for i, j in permutations(map(vertices.index, triangle), 2):
            matrix[i, j] += 1
    return vertices, matrix


def test_pagerank_iterations_use_no_joins(spark, capsys):
    graph = create_simple_graph(spark, PAIRS)
    assert not graph.forward.isEmpty()
    with stored_plans(capsys) as plans:
        scores = collect_by_key(influence.triangle_pagerank(graph))

    vertices, matrix = build_dense_weight_matrix()
    expected = np.full(len(vertices), 1 / len(vertices))
    for _ in range(20):
        expected = 0.15 / len(vertices) + 0.85 * matrix @ (
            expected / matrix.sum(axis=0)
        )
    assert scores == pytest.approx(dict(zip(vertices, expected)), rel=1e-12)
    assert not any("Join" in plan for plan in plans)
