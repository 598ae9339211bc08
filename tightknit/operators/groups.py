"""Clustering within and between groups, from ``(group_id, account_id)`` memberships."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, when

from tightknit.functions.coefficients import count_unordered_pairs
from tightknit.functions.columns import edge_key, int_div, safe_divide
from tightknit.operators.clustering import local_clustering
from tightknit.operators.edges import undirected_edges
from tightknit.operators.graph import Graph
from tightknit.operators.summaries import transitivity
from tightknit.plans.lookups import KeyProfile, balanced_join
from tightknit.plans.scratch import materialize


def group_clustering(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return ``group_id, members, edges, triangles, wedges, transitivity`` within each group.

    All groups are processed as one scoped graph, keyed by group and vertex, so a very large group
    is distributed across the cluster like any other graph.
    """
    members = _distinct_members(memberships)
    vertex_stats = local_clustering(
        Graph(_edges_inside_groups(pairs, members), scope=["group_id"])
    )
    group_stats = vertex_stats.groupBy("group_id").agg(
        int_div(F.sum("degree"), 2).alias("edges"),
        int_div(F.sum("tc"), 3).alias("triangles"),
        F.sum(count_unordered_pairs("degree")).alias("wedges"),
    )
    return (
        members.groupBy("group_id")
        .agg(count("*").alias("members"))
        .join(group_stats, "group_id", "left")
        .fillna(0, ["edges", "triangles", "wedges"])
        .withColumn("transitivity", transitivity())
    )


def membership_squares(memberships: DataFrame) -> DataFrame:
    """Return ``group_id, members, squares, paths, coefficient`` for each group.

    A square is a four-cycle: two accounts that share two groups. It is counted from the vertex
    with the most memberships (Wang et al., 2019), so memberships are only joined on their
    lower-degree endpoint, which avoids pairing up all members of a very large group.
    """
    members = _distinct_members(memberships)
    groups = KeyProfile.of(members, "group_id")
    accounts = KeyProfile.of(members, "account_id")
    edges = groups.lookup(members, groups.sizes, "group_id")
    edges = materialize(accounts.lookup(edges, accounts.sizes, "account_id"))
    group_outranks = col("size_group_id") >= col("size_account_id")

    group_pairs = (
        _descending_paths(edges, group_outranks, "group_id", "account_id", accounts)
        .groupBy("top", "bottom")
        .agg(count_unordered_pairs(count("*")).alias("squares"))
    )
    group_pair_squares = group_pairs.select(
        explode(array("top", "bottom")).alias("group_id"), "squares"
    )

    paths = materialize(
        _descending_paths(edges, ~group_outranks, "account_id", "group_id", groups)
    )
    account_pairs = materialize(
        paths.groupBy("top", "bottom").count().filter(col("count") > 1)
    )
    account_pair_squares = balanced_join(
        paths, account_pairs, ["top", "bottom"]
    ).select("group_id", (col("count") - 1).alias("squares"))

    squares = (
        group_pair_squares.unionByName(account_pair_squares)
        .groupBy("group_id")
        .agg(F.sum("squares").alias("squares"))
    )
    path_counts = edges.groupBy("group_id").agg(
        count("*").alias("members"),
        ((count("*") - 1) * F.sum(col("size_account_id") - 1)).alias("paths"),
    )
    return (
        path_counts.join(squares, "group_id", "left")
        .fillna(0, ["squares"])
        .select("group_id", "members", "squares", "paths")
        .withColumn("coefficient", safe_divide(2 * col("squares"), "paths"))
    )


def _distinct_members(memberships: DataFrame) -> DataFrame:
    return materialize(memberships.select("group_id", "account_id").dropna().distinct())


def _edges_inside_groups(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``group_id, a, b`` for each group that contains both endpoints of an edge.

    Joins memberships on the endpoint with fewer groups, then semi-joins on the other endpoint.
    """
    accounts = KeyProfile.of(members, "account_id")
    edges = undirected_edges(pairs, self_loops=False)
    for endpoint in ("a", "b"):
        edges = balanced_join(
            edges, accounts.sizes.toDF(endpoint, f"size_{endpoint}"), [endpoint]
        )
    a_has_fewer_groups = col("size_a") <= col("size_b")
    oriented_edges = edges.select(
        when(a_has_fewer_groups, col("a")).otherwise(col("b")).alias("account_id"),
        when(a_has_fewer_groups, col("b")).otherwise(col("a")).alias("other"),
    )
    candidates = balanced_join(oriented_edges, members, ["account_id"])
    other_members = members.withColumnRenamed("account_id", "other")
    matched = balanced_join(candidates, other_members, ["group_id", "other"], "semi")
    return matched.select("group_id", *edge_key("account_id", "other"))


def _descending_paths(
    edges: DataFrame,
    end_outranks: Column,
    end_col: str,
    mid_col: str,
    mid_profile: KeyProfile,
) -> DataFrame:
    """Return two-hop paths ``top, <mid_col>, bottom`` where ``top`` outranks the other vertices."""
    top_edges = edges.filter(end_outranks).select(
        mid_col, col(end_col).alias("top"), col(f"size_{end_col}").alias("top_size")
    )
    size = col(f"size_{end_col}")
    top_size = col("top_size")
    ranks_below_top = (size < top_size) | (
        (size == top_size) & (col(end_col) < col("top"))
    )
    paths = mid_profile.hot.join(edges, top_edges, [mid_col]).filter(ranks_below_top)
    return paths.select("top", mid_col, col(end_col).alias("bottom"))
