"""Tests for the skew handling, ranking and checkpoint utilities, and for physical query plans."""

import os
import random
from collections import Counter
from statistics import median_low

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lit,
    spark_partition_id,
    when,
)

from tests.support import (
    collect_by_key,
    create_df,
    create_pairs_df,
    get_query_plan,
    collect_sorted_rows,
    generate_skewed_pairs,
)
from tightknit import DirectedGraph, Graph, local_clustering, triangles
from tightknit.operators.edges import undirected_edges
from tightknit.plans.lookups import BROADCAST_BYTES
from tightknit.plans.ranking import (
    lower_median,
    explode_positions,
    top_per_group,
    with_row_number,
    with_row_number_in_group,
)
from tightknit.plans.scratch import Checkpoint, materialize, scratch_scope
from tightknit.plans.skew import HOT_KEY_ROWS, HotKeys
from tightknit.session import temporary_settings
from tightknit.sources.tables import read_table

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS: "20",
}


@pytest.fixture
def skewed(spark):
    """Yield 3,000 rows, a third of them with key 0, on a session with many shuffle partitions."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 500)
    with temporary_settings(spark, MANY_PARTITIONS_CONF):
        yield spark.range(3000).select(key.alias("key"), "id")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    right_df = create_df(
        spark,
        [(0, 1), (0, 2), (7, 3), (None, 4), (9999, 5)],
        "key bigint, value bigint",
    )
    hot_keys = HotKeys.of(skewed, ["key"])
    assert hot_keys
    assert collect_sorted_rows(
        hot_keys.join(skewed, right_df, ["key"], how)
    ) == collect_sorted_rows(skewed.join(right_df, "key", how))


def test_salted_join_matches_keys_of_narrower_type(spark, skewed):
    keys_df = spark.range(500).select(col("id").cast("int").alias("key"))
    assert HotKeys.of(skewed, ["key"]).join(skewed, keys_df, ["key"]).count() == 3000


def test_salted_partitioning_is_stable_under_float_rounding(spark, skewed):
    hot_keys = HotKeys.of(skewed, ["key"])
    keys_df = spark.range(500).toDF("key")
    attempts = (skewed.withColumn("sum", lit(value)) for value in (0.3, 0.1 + 0.2))
    first, retried = (
        collect_sorted_rows(
            hot_keys.join(df, keys_df, ["key"]).select(
                "id", "sum", spark_partition_id()
            )
        )
        for df in attempts
    )
    assert [partition for *_, partition in first] == [
        partition for *_, partition in retried
    ]


def test_detects_hot_keys_from_sample(spark):
    df = spark.range(300_000).select(when(col("id") % 3 == 0, 0).otherwise(col("id")))
    hot_keys = HotKeys.of(df.toDF("id"), ["id"])
    assert collect_sorted_rows(
        spark.range(2).select("id", hot_keys.pieces(["id"]))
    ) == [(0, 16), (1, 1)]


def test_hub_vertex_does_not_skew_partitions(spark):
    dst = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    pairs_df = spark.range(6000).select(col("id").alias("src"), dst.alias("dst"))
    with temporary_settings(spark, MANY_PARTITIONS_CONF):
        graph = DirectedGraph.from_pairs(pairs_df)
        partition_sizes = Counter(
            collect_sorted_rows(graph.degree_pairs.select(spark_partition_id()))
        )
    assert partition_sizes.total() == 6000
    assert max(partition_sizes.values()) < 2 * 6000 / 16


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed):
    joined_df = HotKeys.of(skewed, ["key"]).join(
        skewed, spark.range(500).toDF("key"), ["key"]
    )
    partition_sizes = Counter(
        collect_sorted_rows(joined_df.select(spark_partition_id()))
    )
    assert max(partition_sizes.values()) < 2 * 3000 / 16


def test_row_numbers_are_consecutive_across_partitions(skewed):
    rows = collect_sorted_rows(skewed)
    assert collect_sorted_rows(with_row_number(skewed, ["key", "id"])) == [
        (*r, i) for i, r in enumerate(rows, 1)
    ]

    key_counts, expected = Counter(), []
    for key, value in reversed(rows):
        key_counts[key] += 1
        expected.append((key, value, key_counts[key]))
    ranked_df = with_row_number_in_group(
        skewed, ["key"], [desc("id")], HotKeys.of(skewed, ["key"])
    )
    assert collect_sorted_rows(ranked_df) == sorted(expected)


def test_explode_positions_spans_multiple_slices(spark):
    df = create_df(spark, [(1, 1), (2, 40_000)], "key bigint, last bigint")
    grouped = explode_positions(df, "last").groupBy("key")
    summary_df = grouped.agg(
        count("*"), count_distinct("place"), F.min("place"), F.max("place")
    )
    assert collect_by_key(summary_df) == {
        1: (1, 1, 1, 1),
        2: (40_000, 40_000, 1, 40_000),
    }


def test_lower_median_is_exact(spark):
    rng = random.Random(3)
    groups = {
        size: [rng.randrange(10**size) for _ in range(size**3)] for size in range(1, 9)
    }
    rows = [(group, value) for group, values in groups.items() for value in values]
    counts_df = (
        create_df(spark, rows, "kind bigint, value bigint")
        .groupBy("kind", "value")
        .count()
    )
    expected = {group: median_low(values) for group, values in groups.items()}
    assert collect_by_key(lower_median(counts_df, "kind", "value")) == expected


def test_top_per_group_limits_rows_before_shuffle(skewed, capsys):
    pre_shuffle_plan = get_query_plan(
        top_per_group(skewed, ["key"], ["id"], 3), capsys
    ).split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_edge_scan_prunes_columns_and_pushes_down_null_filters(
    spark, small_data, capsys
):
    plan = get_query_plan(
        undirected_edges(read_table(spark, small_data, "follow_edges")), capsys
    )
    assert "PushedFilters: [IsNotNull(src), IsNotNull(dst)]" in plan
    assert "ReadSchema: struct<src:bigint,dst:bigint>" in plan


def test_broadcasts_adjacency_lists_only_within_limit_and_never_candidates(
    spark, capsys
):
    graph = Graph.from_pairs(create_pairs_df(spark, generate_skewed_pairs(1)))
    assert "Inner, BuildRight" in get_query_plan(triangles(graph), capsys)
    for limit, join_strategy in (
        ("2000", "ShuffledHashJoin"),
        ("100", "SortMergeJoin"),
    ):
        with temporary_settings(spark, {BROADCAST_BYTES: limit}):
            plan = get_query_plan(triangles(graph), capsys)
        assert join_strategy in plan and "Broadcast" not in plan


@pytest.mark.usefixtures("either_plan")
def test_intersects_adjacency_lists_once_without_python_udfs(spark, capsys):
    plan = get_query_plan(
        local_clustering(
            Graph.from_pairs(create_pairs_df(spark, generate_skewed_pairs(1)))
        ),
        capsys,
    )
    assert plan.count("array_intersect") == 1
    assert "Python" not in plan and "NestedLoop" not in plan


def test_scratch_tables_use_checkpoint_dir_and_are_cleaned_up(spark, tmp_path):
    def list_table_dirs():
        return {path.parent for path in tmp_path.rglob("*.parquet")}

    (tmp_path / "foreign").mkdir()
    checkpoint_conf = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": str(tmp_path),
    }
    with temporary_settings(spark, checkpoint_conf):
        checkpoint = Checkpoint(spark.range(3))
        checkpoint = checkpoint.replace(checkpoint.rows.filter("id > 0"))
        with scratch_scope(spark):
            materialize(checkpoint.rows)
            assert len(list_table_dirs()) == 2
    assert len(list_table_dirs()) == 1
    assert collect_sorted_rows(checkpoint.rows) == [(1,), (2,)]
    assert "foreign" in os.listdir(tmp_path)
