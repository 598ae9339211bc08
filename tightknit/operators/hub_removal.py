"""Measure how much the highest-degree vertices contribute to a graph's clustering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, desc, greatest, lit, when

from tightknit.functions.columns import explode_rows
from tightknit.operators.clustering import clustering_totals
from tightknit.operators.graph import Graph
from tightknit.operators.triangles import CORNERS, triangle_corners, triangles


def clustering_without_hubs(
    graph: Graph, hub_counts: Sequence[int] = (0, 1, 10, 100)
) -> DataFrame:
    """Return ``removed, n, triangles, gcc, mean_lcc`` after removing the top k vertices by degree.

    Each k in ``hub_counts`` is one scenario. Triangles are enumerated once for all scenarios: each
    edge and triangle is tagged with the smallest k that removes it, and counted for every lower k.
    """
    hub_counts = sorted(hub_counts)
    hub_rows = graph.degrees.orderBy(desc("degree"), "vertex").take(hub_counts[-1])
    hubs = [row.vertex for row in hub_rows]

    def get_cutoff(*vertex_cols: str) -> Column:
        cutoff = lit(hub_counts[-1] + 1)
        for k in reversed(hub_counts):
            has_hub = greatest(*(col(name).isin(hubs[:k]) for name in vertex_cols))
            cutoff = when(has_hub, k).otherwise(cutoff)
        return cutoff

    arcs = graph.arcs.select(
        "vertex",
        get_cutoff("vertex", "neighbor").alias("lost_at"),
        lit(True).alias("is_arc"),
    )
    corners = triangle_corners(
        triangles(graph).withColumn("lost_at", get_cutoff(*CORNERS))
    ).select("vertex", "lost_at", lit(False).alias("is_arc"))
    agg_exprs = []
    for k in hub_counts:
        is_retained = col("lost_at") > k
        agg_exprs.append(count_if(is_retained & col("is_arc")).alias(f"degree_{k}"))
        agg_exprs.append(count_if(is_retained & ~col("is_arc")).alias(f"tc_{k}"))
    scenarios = explode_rows(
        *(
            {"removed": lit(k), "degree": f"degree_{k}", "tc": f"tc_{k}"}
            for k in hub_counts
        )
    )
    vertices = (
        arcs.unionByName(corners).groupBy("vertex").agg(*agg_exprs).select(scenarios)
    )
    totals = clustering_totals(vertices.filter(col("degree") > 0), "removed")
    all_scenarios = graph.spark.tvf.explode(lit(hub_counts)).toDF("removed")
    return all_scenarios.join(totals, "removed", "left").fillna(0)
