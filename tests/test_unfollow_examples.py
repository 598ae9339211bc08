"""Tests for the unfollow model's training examples."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests import brute_force
from tests.support import (
    assert_rows_equal,
    create_pairs_df,
    get_query_plan,
    generate_skewed_pairs,
)
from tightknit.models import links


@pytest.mark.usefixtures("large_graph_plans")
def test_adds_labels_and_features_to_follows_in_three_joins(spark, capsys):
    pairs = generate_skewed_pairs(7)
    unfollows = [*pairs[::3], (700, 701)]
    events_df = create_pairs_df(spark, unfollows).withColumn("kind", lit("unfollow"))
    examples_df = links._labelled_follows(create_pairs_df(spark, pairs), events_df)
    # A fourth join finds the triangles.
    assert get_query_plan(examples_df, capsys).count("Join ") == 4

    follows = {
        (src, dst) for src, dst in pairs if None not in (src, dst) and src != dst
    }
    adjacency = brute_force.build_adjacency(pairs)
    out_degrees = Counter(src for src, _ in follows)
    expected = [
        (
            src,
            dst,
            len(adjacency[src] & adjacency[dst]),
            (src, dst) in unfollows,
            out_degrees[src],
            out_degrees[dst],
        )
        for src, dst in follows
    ]
    columns = "src", "dst", "support", "unfollowed", "out_degree_src", "out_degree_dst"
    assert_rows_equal(examples_df.select(*columns), expected)
