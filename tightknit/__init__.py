"""Triangle counting and clustering coefficients for large graphs on Spark DataFrames."""

from tightknit.operators.clustering import (
    global_clustering,
    global_clustering_of_lines,
    local_clustering,
    local_clustering_of_lines,
)
from tightknit.operators.graph import DirectedGraph, Graph, build_graph
from tightknit.operators.triangles import (
    triangle_count,
    triangles,
    vertex_triangle_counts,
)
from tightknit.plans.scratch import scratch_scope
from tightknit.session import get_session
from tightknit.sources.edge_list import parse_edges, read_lines

__all__ = [
    "DirectedGraph",
    "Graph",
    "build_graph",
    "get_session",
    "global_clustering",
    "global_clustering_of_lines",
    "local_clustering",
    "local_clustering_of_lines",
    "parse_edges",
    "read_lines",
    "scratch_scope",
    "triangle_count",
    "triangles",
    "vertex_triangle_counts",
]
