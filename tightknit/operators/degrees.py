"""Degree distribution and degree correlation metrics.

Distinct degrees sum to at most ``2m``, so there are fewer than ``2 * sqrt(m) + 1`` of them. This
bounds the size of the windows in this module, which all run over one row per degree.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit, size, try_divide, when

from tightknit.functions.coefficients import count_ordered_pairs
from tightknit.functions.columns import explode_rows, int_div, safe_divide, total
from tightknit.operators.graph import Graph
from tightknit.operators.triangles import closed_edges
from tightknit.plans.ranking import with_row_number


def degree_distribution(directed_degrees: DataFrame) -> DataFrame:
    """Return ``direction, degree, vertices, tail_share`` for in- and out-degrees.

    ``tail_share`` is the fraction of vertices with at least that degree.
    """
    both_directions = explode_rows(
        {"direction": lit("in"), "degree": "in_degree"},
        {"direction": lit("out"), "degree": "out_degree"},
    )
    direction_window = Window.partitionBy("direction")
    tail_count = F.sum("vertices").over(direction_window.orderBy(desc("degree")))
    return (
        directed_degrees.select(both_directions)
        .groupBy("direction", "degree")
        .agg(count("*").alias("vertices"))
        .withColumn("tail_share", tail_count / F.sum("vertices").over(direction_window))
    )


def degree_assortativity(graph: Graph) -> DataFrame:
    """Return ``degree, vertices, mean_neighbor_degree, assortativity`` for each degree.

    The graph must have no self-loops. Both endpoints of an arc have the same degree distribution,
    so their correlation can be computed from the per-degree means alone. It is null if all degrees
    are equal.
    """
    endpoint_degrees = explode_rows(
        {"degree": "degree_a", "other": "degree_b"},
        {"degree": "degree_b", "other": "degree_a"},
    )
    by_degree = (
        graph.with_degrees(graph.edges)
        .select(endpoint_degrees)
        .groupBy("degree")
        .agg(count("*").alias("arcs"), avg("other").alias("mean_neighbor_degree"))
    )
    global_window = Window.partitionBy()
    weight = col("arcs").cast("double")
    mean = F.sum(weight * col("degree")).over(global_window) / F.sum(weight).over(
        global_window
    )
    dx = col("degree") - col("mean")
    dy = col("mean_neighbor_degree") - col("mean")
    correlation = try_divide(
        F.sum(weight * dx * dy).over(global_window),
        F.sum(weight * dx * dx).over(global_window),
    )
    return by_degree.withColumn("mean", mean).select(
        "degree",
        int_div("arcs", "degree").alias("vertices"),
        "mean_neighbor_degree",
        when(count("*").over(global_window) > 1, correlation).alias("assortativity"),
    )


def rich_club(graph: Graph) -> DataFrame:
    """Return ``min_degree, vertices, edges, triangles, density`` for each rich club.

    A rich club is the subgraph induced by the vertices of degree ``min_degree`` or higher. An edge
    or triangle belongs to every club that contains its lowest-ranked vertex, so all clubs can be
    computed as cumulative sums over one aggregation.
    """
    edges = graph.forward.select("v", size("higher").alias("edges"))
    triangles = (
        closed_edges(graph).groupBy("v").agg(F.sum(size("common")).alias("triangles"))
    )
    by_degree = (
        graph.degrees.toDF("v", "min_degree")
        .join(edges, "v", "left")
        .join(triangles, "v", "left")
        .groupBy("min_degree")
        .agg(
            count("*").alias("vertices"),
            total("edges").alias("edges"),
            total("triangles").alias("triangles"),
        )
    )
    degree_window = Window.orderBy(desc("min_degree"))
    clubs = by_degree.withColumns(
        {c: F.sum(c).over(degree_window) for c in by_degree.columns[1:]}
    )
    return clubs.withColumn(
        "density", safe_divide(2 * col("edges"), count_ordered_pairs("vertices"))
    )


def rank_vertices(graph: Graph) -> DataFrame:
    """Return ``vertex, degree, new_id``, numbered from 0 in ascending ``(degree, vertex)`` order."""
    ranked = with_row_number(graph.degrees, ["degree", "vertex"])
    return ranked.select("vertex", "degree", (col("place") - 1).alias("new_id"))
