"""Triangle-based vertex centrality measures."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tightknit.functions.columns import int_div, safe_divide
from tightknit.operators.edges import arcs
from tightknit.operators.graph import Graph
from tightknit.operators.ties import edge_support
from tightknit.operators.weights import TriangleWeights
from tightknit.plans.scratch import materialize


def triangle_pagerank(
    graph: Graph, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank with each edge weighted by its triangle count.

    Returns ``vertex, score`` only for vertices that belong to a triangle. Each of them has a
    weighted edge, so there are no dangling vertices and the scores sum to 1.
    """
    weights = TriangleWeights(graph, width=1)
    uniform_score = 1 / max(weights.strengths.count(), 1)

    def apply_damping(
        _strengths: np.ndarray, _scores: np.ndarray, contribs: np.ndarray
    ) -> np.ndarray:
        return (1 - damping) * uniform_score + damping * contribs

    initial = weights.strengths.select("vertex", lit(uniform_score).alias("score"))
    scores = weights.multiply(
        initial, lambda strengths: strengths, [apply_damping] * iterations, ["score"]
    )
    weights.release()
    return scores.rows


def triangle_centrality(graph: Graph) -> DataFrame:
    """Compute triangle centrality (Burkhardt, 2021) as ``vertex, tc, centrality``.

    ``centrality`` is a weighted sum of the triangle counts of a vertex and its neighbours, divided
    by the total triangle count. Neighbours that share no triangle with the vertex have weight 1.
    The other neighbours and the vertex itself have weight 1/3.
    """
    arc_support = arcs(materialize(edge_support(graph)))
    tc = int_div(F.sum("support"), 2).alias("tc")
    counts = materialize(arc_support.groupBy("vertex").agg(tc))
    weighted_tc = when(col("support") > 0, 1).otherwise(3) * col("tc_neighbor")
    centrality = safe_divide(
        col("tc") + col("thirds"), counts.agg(F.sum("tc")).scalar()
    )
    return (
        graph.vertices.lookup(arc_support, counts, "neighbor")
        .groupBy("vertex")
        .agg(tc, F.sum(weighted_tc).alias("thirds"))
        .select("vertex", "tc", centrality.alias("centrality"))
    )
