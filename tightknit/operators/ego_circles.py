"""Ego network circles: the connected components among each vertex's neighbours."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, monotonically_increasing_id

from tightknit.functions.columns import explode_rows, int_div, total
from tightknit.operators.components import connected_components
from tightknit.operators.graph import Graph
from tightknit.operators.triangles import labelled_triangles


def neighbor_circles(edges: DataFrame) -> DataFrame:
    """Return ``vertex, circle_id, members, edges`` for each component of each neighbourhood.

    A circle's id is its smallest member id. All neighbourhoods are processed in one auxiliary
    graph, which has a node per edge endpoint and in which a triangle links two nodes at each of its
    corners. A hub's neighbourhood is therefore distributed across the cluster like any other.
    """
    graph = Graph(edges.withColumn("edge", monotonically_increasing_id()))
    corner_edges = explode_rows(
        {"a": _endpoint_id("vu", "v", "u"), "b": _endpoint_id("vw", "v", "w")},
        {"a": _endpoint_id("vu", "u", "v"), "b": _endpoint_id("uw", "u", "w")},
        {"a": _endpoint_id("vw", "w", "v"), "b": _endpoint_id("uw", "w", "u")},
    )
    endpoint_graph = Graph(labelled_triangles(graph, "edge").select(corner_edges))
    components = connected_components(endpoint_graph.edges).join(
        endpoint_graph.degrees, "vertex"
    )
    return (
        graph.arcs.withColumn("end", _endpoint_id("edge", "vertex", "neighbor"))
        .join(components.withColumnRenamed("vertex", "end"), "end", "left")
        .groupBy("vertex", coalesce("component", "end").alias("circle"))
        .agg(
            F.min("neighbor").alias("circle_id"),
            count("*").alias("members"),
            int_div(total("degree"), 2).alias("edges"),
        )
        .drop("circle")
    )


def _endpoint_id(edge_id_col: str, vertex_col: str, neighbor_col: str) -> Column:
    return 2 * col(edge_id_col) + (col(vertex_col) > col(neighbor_col)).cast("int")
