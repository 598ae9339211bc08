"""Clustering coefficients for the co-occurrence graph of items that share a basket.

A giant basket is a clique with quadratically many edges and cubically many triangles, so its edges
stay *implied*. Items in the same giant baskets form an equivalence class, and two classes that
share a giant basket are fully connected. Only the remaining edges are *explicit*. Triangles with
implied edges are counted between classes, weighted by class size, instead of being enumerated.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    when,
)

from tightknit.functions.coefficients import lcc
from tightknit.functions.columns import edge_key, explode_rows, int_div, total
from tightknit.operators.circles import Circles, group_into_classes, join_within_groups
from tightknit.operators.clustering import local_clustering
from tightknit.operators.edges import arcs
from tightknit.operators.graph import Graph
from tightknit.operators.triangles import CORNERS, labelled_triangles
from tightknit.plans.lookups import KeyProfile, balanced_join
from tightknit.plans.scratch import materialize
from tightknit.plans.skew import HotKeys


def basket_clustering(
    df: DataFrame, basket_col: str, item_col: str, giant_size: int = 256
) -> DataFrame:
    """Return ``vertex, degree, tc, lcc`` for each item that shares a basket with another.

    ``basket_col`` and ``item_col`` name integer columns. Results are exact for any ``giant_size``.
    """
    members = materialize(
        df.select(basket_col, item_col).toDF("circle", "member").dropna().distinct()
    )
    sizes = materialize(members.groupBy("circle").agg(F.count("*").alias("size")))
    baskets = Circles(members, sizes, max(giant_size, 1))
    ordinary_graph = Graph(baskets.ordinary_pairs().select("a", "b").distinct())
    if not baskets.giant_count:
        return local_clustering(ordinary_graph)

    classes, items = group_into_classes(baskets.giant_sets, ["giants"])
    items = items.select("vertex", "leader")
    implied_edges = materialize(
        _overlapping_classes(classes, []).filter("a < b").select("a", "b")
    )
    item_count = items.count()
    edges = ordinary_graph.vertices.lookup(
        ordinary_graph.edges, items, "a", "b", how="left", count=item_count
    )
    low = least("leader_a", "leader_b")
    high = greatest("leader_a", "leader_b")
    edges = edges.filter("(leader_a = leader_b) IS NOT TRUE").withColumns(
        {"low": low, "high": high}
    )
    explicit_graph = Graph(
        balanced_join(edges, implied_edges.toDF("low", "high"), ["low", "high"], "anti")
    )

    class_counts, class_pair_counts = _implied_counts(
        classes.drop("giants"), implied_edges, explicit_graph.edges
    )
    edge_triangle_counts = balanced_join(
        explicit_graph.edges, class_pair_counts, ["low", "high"]
    )
    partial_counts = (
        local_clustering(explicit_graph).drop("lcc"),
        balanced_join(items, class_counts, ["leader"]).drop("leader"),
        edge_triangle_counts.select(explode(array("a", "b")).alias("vertex"), "tc"),
        _closed_by_implied_edge(explicit_graph, classes),
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), partial_counts)
        .groupBy("vertex")
        .agg(total("degree").alias("degree"), total("tc").alias("tc"))
        .withColumn("lcc", lcc())
    )


def _overlapping_classes(classes: DataFrame, scope: list[str]) -> DataFrame:
    """Return ``a, b, members_b`` for the classes in a scope that share a giant basket.

    ``a`` and ``b`` are the ``leader`` ids of the classes. Each ordered pair appears once.
    """
    memberships = classes.withColumn("giant", explode("giants"))
    join_keys = [*scope, "giant"]
    memberships = memberships.select(*join_keys, "leader", "members", "giants")
    join_sides = (
        memberships.toDF(*join_keys, side, f"members_{side}", f"giants_{side}")
        for side in ("a", "b")
    )
    pairs = join_within_groups(
        *join_sides, memberships.groupBy(*join_keys).agg(F.count("*").alias("size"))
    )
    return pairs.filter(col("giant") == get(array_intersect("giants_a", "giants_b"), 0))


def _implied_counts(
    classes: DataFrame, implied_edges: DataFrame, explicit_edges: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compute class-level counts from the triangles of the class graph.

    Returns ``leader, degree, tc``, counting an item's implied neighbours and the edges among them,
    and ``low, high, tc``, counting the implied neighbours shared by an explicit edge's endpoints.
    """
    edge_counts = (
        explicit_edges.filter("low < high")
        .groupBy("low", "high")
        .count()
        .toDF("a", "b", "listed")
    )
    class_graph = Graph(edge_counts.union(implied_edges.select("a", "b", lit(0))))
    weights = classes.toDF("vertex", "n")
    lookup_by_class = partial(class_graph.vertices.lookup, count=classes.count())

    def corner_columns(
        apex: str, left: str, right: str, opposite_edge: str
    ) -> dict[str, Column]:
        low, high = edge_key(left, right)
        return {
            "leader": col(apex),
            "n": col(f"n_{apex}"),
            "low": low,
            "high": high,
            "listed": col(opposite_edge),
            "all_pairs": col(f"n_{left}") * col(f"n_{right}"),
            "is_implied": col("vu") + col("vw") + col("uw") == col(opposite_edge),
        }

    corner_rows = (
        corner_columns(*"vuw", "uw"),
        corner_columns(*"uvw", "vw"),
        corner_columns(*"wvu", "vu"),
    )
    corners = lookup_by_class(
        labelled_triangles(class_graph, "listed"), weights, *CORNERS
    ).select(explode_rows(*corner_rows))
    corners = corners.filter("is_implied")
    is_explicit = col("listed") > 0
    opposite_edge_count = when(is_explicit, col("listed")).otherwise(col("all_pairs"))
    neighbor_sizes = lookup_by_class(arcs(implied_edges), weights, "neighbor")
    totals = (
        classes.select("leader", (col("members") - 1).alias("own"), lit(0), lit(0))
        .union(
            neighbor_sizes.select(
                "vertex", lit(0), "n_neighbor", _pair_count(col("n_neighbor"))
            )
        )
        .union(corners.select("leader", lit(0), lit(0), opposite_edge_count))
        .toDF("leader", "own", "others", "among_others")
        .groupBy("leader")
        .agg(*(F.sum(name).alias(name) for name in ("own", "others", "among_others")))
    )
    internal_degree = col("own")
    external_degree = col("others")
    tc = (
        _pair_count(internal_degree)
        + internal_degree * external_degree
        + col("among_others")
    )
    return (
        materialize(
            totals.select(
                "leader",
                (internal_degree + external_degree).alias("degree"),
                tc.alias("tc"),
            )
        ),
        materialize(
            corners.filter(is_explicit)
            .groupBy("low", "high")
            .agg(F.sum("n").alias("tc"))
        ),
    )


def _closed_by_implied_edge(explicit_graph: Graph, classes: DataFrame) -> DataFrame:
    """Return ``vertex, tc`` for triangles with two explicit edges and one implied edge."""
    neighbor_class = when(col("vertex") < col("neighbor"), col("leader_b"))
    neighbors = explicit_graph.arcs.withColumn(
        "leader", neighbor_class.otherwise(col("leader_a"))
    )
    join_keys = ["vertex", "leader"]
    neighbors = neighbors.select(*join_keys, "neighbor").dropna()
    neighbor_counts = materialize(
        neighbors.groupBy(*join_keys).agg(F.count("*").alias("members"))
    )
    hot_keys = KeyProfile.of(neighbor_counts, "leader").hot
    adjacent_classes = materialize(
        hot_keys.join(neighbor_counts, classes.drop("members"), ["leader"])
    )
    closing_edge_counts = materialize(
        _overlapping_classes(adjacent_classes, ["vertex"])
        .groupBy("vertex", col("a").alias("leader"), "members_a")
        .agg((F.sum("members_b") - 1).alias("partners"))
    )
    apex_counts = closing_edge_counts.groupBy("vertex").agg(
        int_div(F.sum(col("members_a") * col("partners")), 2).alias("tc")
    )
    endpoint_counts = HotKeys.from_sizes(neighbor_counts, join_keys, "members").join(
        neighbors, closing_edge_counts, join_keys
    )
    return apex_counts.union(endpoint_counts.select("neighbor", "partners"))


def _pair_count(count: Column) -> Column:
    return int_div(count * (count - 1), 2)
