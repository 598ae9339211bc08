"""Per-account features shared by several models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count_if, log

from tightknit.operators.edges import directed_arcs
from tightknit.operators.graph import Graph


def follow_features(graph: Graph, with_neighbors: bool = True) -> DataFrame:
    """Compute ``vertex, out_degree, in_degree, mutual`` for a directed graph.

    ``with_neighbors`` adds ``neighbor_log_degree``, which requires a join over all arcs.
    """
    arcs = directed_arcs(graph.edges)
    aggregations = [
        count_if("outgoing").alias("out_degree"),
        count_if("incoming").alias("in_degree"),
        count_if(col("outgoing") & col("incoming")).alias("mutual"),
    ]
    if with_neighbors:
        arcs = graph.vertices.lookup(arcs, graph.degrees, "neighbor")
        aggregations.append(avg(log("degree_neighbor")).alias("neighbor_log_degree"))
    return arcs.groupBy("vertex").agg(*aggregations)
