"""Tests for union-find and its underlying staged tables."""

import random

import pytest
from pyspark.sql.functions import array, col, lit, repeat, struct

from tests.llm.support import find_component_roots
from tests.support import (
    MAX_ID,
    MIN_ID,
    collect_by_key,
    create_df,
    get_query_plan,
    collect_sorted_rows,
)
from tightknit.llm.documents import deduplicate_by_id
from tightknit.llm.staging import StagedTable
from tightknit.llm.union_find import UnionFind
from tightknit.plans.lookups import BROADCAST_BYTES
from tightknit.session import temporary_settings


@pytest.mark.usefixtures("either_plan", "no_python")
def test_incremental_unions_match_connected_components(spark):
    rng = random.Random(0)
    edges = [(rng.randrange(40), rng.randrange(40)) for _ in range(24)]
    edges += [(MAX_ID, leaf) for leaf in range(100, 130)] + [(MIN_ID, 129), (7, 7)]
    rng.shuffle(edges)
    nodes = {endpoint for edge in edges for endpoint in edge} | {999}
    union_find = UnionFind()
    for batch in (edges[:40] + [(1, None)], edges[35:]):
        union_find.union(create_df(spark, batch, "a bigint, b bigint"))
    roots_df = union_find.find(
        create_df(spark, [(node,) for node in nodes], "id bigint"), "id", "root"
    )
    assert collect_by_key(roots_df) == find_component_roots(nodes, edges)


def test_long_chain_forms_single_component(spark):
    chain = spark.range(2000).select(col("id").alias("a"), (col("id") + 1).alias("b"))
    roots_df = UnionFind().union(chain).find(spark.range(2001), "id", "root")
    assert set(collect_by_key(roots_df).values()) == {0}


def test_long_values_count_against_the_broadcast_limit(spark, capsys):
    def get_join_plan(length):
        values = array(struct(repeat(lit("x"), length).alias("line"))).alias("values")
        table = StagedTable(spark.range(10).select("id", values))
        return get_query_plan(table.attach(spark.range(9), "id"), capsys)

    with temporary_settings(spark, {BROADCAST_BYTES: "10000"}):
        assert "Broadcast" in get_join_plan(10)
        assert "Broadcast" not in get_join_plan(2000)


def test_deduplication_keeps_one_row_per_id(spark):
    docs = create_df(
        spark,
        [(1, "b"), (1, "a"), (None, "c"), (2, None)],
        "doc_id bigint, text string",
    )
    assert collect_sorted_rows(deduplicate_by_id(docs)) == [(1, "a"), (2, None)]
