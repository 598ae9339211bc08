"""Tests for triangle counts grouped by vertex attribute."""

import re
from itertools import combinations

import pytest

from tests.support import collect_by_key, create_df, create_simple_graph, stored_plans
from tightknit.operators.mixing import triangle_homophily


@pytest.mark.usefixtures("large_graph_plans")
def test_triangles_are_preaggregated_before_final_join(spark, capsys):
    graph = create_simple_graph(spark, list(combinations(range(8), 2)))
    teams = create_df(spark, list(enumerate("xxxxyyy")), "vertex bigint, team string")
    with stored_plans(capsys) as plans:
        result = triangle_homophily(graph, teams, "team")
    assert collect_by_key(result.select("team", "triangles", "inside")) == {
        "x": (52, 4),
        "y": (46, 1),
    }
    assert re.search(r"keys=\[at_v#\d+, at_u#\d+, w#\d+L\]", plans[-1])
