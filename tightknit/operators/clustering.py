"""Local and global clustering coefficients."""

from collections.abc import Callable
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, lit

from tightknit.functions.coefficients import gcc, lcc, lcc_fraction
from tightknit.functions.columns import int_div, total
from tightknit.operators.edges import directed_arcs, edges_with_directions
from tightknit.operators.graph import DirectedGraph, Graph, RankedGraph, build_graph
from tightknit.operators.triangles import triangle_count, vertex_triangle_counts
from tightknit.plans.scratch import materialize
from tightknit.sources.edge_list import parse_edges

_clustering_cache: WeakKeyDictionary[RankedGraph, DataFrame] = WeakKeyDictionary()


def local_clustering(graph: RankedGraph) -> DataFrame:
    """Return ``vertex, degree, tc, lcc`` for every vertex, including those with no triangles."""
    return clustering_table(graph, vertex_triangle_counts(graph))


def cached_clustering(graph: RankedGraph) -> DataFrame:
    """Return :func:`local_clustering`, materialized on first use and cached per graph."""
    if graph not in _clustering_cache:
        _clustering_cache[graph] = materialize(local_clustering(graph))
    return _clustering_cache[graph]


def clustering_table(graph: RankedGraph, triangle_counts: DataFrame) -> DataFrame:
    """Return ``vertex, degree, tc, lcc`` from precomputed triangle counts."""
    return (
        graph.degrees.join(triangle_counts, [*graph.scope, "vertex"], "left")
        .fillna(0, ["tc"])
        .withColumn("lcc", lcc())
    )


def vertex_count(graph: RankedGraph) -> DataFrame:
    """Return one row (or one per scope) with ``n``, the number of vertices with a coefficient."""
    return graph.degrees.groupBy(*graph.scope).agg(count("*").alias("n"))


def global_clustering(
    graph: RankedGraph, triangle_counts: DataFrame | None = None
) -> DataFrame:
    """Return one row (or one per scope) with ``triangles, n, gcc, gcc_choose2``.

    ``gcc`` is the number of triangles per ordered pair of vertices, and ``gcc_choose2`` per
    unordered pair. Per-vertex ``triangle_counts`` are reused if given, but never computed here.
    """
    if triangle_counts is None:
        triangles = triangle_count(graph)
    else:
        by_scope = triangle_counts.groupBy(*graph.scope)
        triangles = by_scope.agg(int_div(total("tc"), 3).alias("triangles"))
    counts = triangles.unionByName(vertex_count(graph), allowMissingColumns=True)
    return (
        counts.groupBy(*graph.scope)
        .agg(total("triangles").alias("triangles"), total("n").alias("n"))
        .withColumns({"gcc": gcc(), "gcc_choose2": gcc(2 * col("triangles"))})
    )


def clustering_totals(vertices: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate a clustering table into ``n, triangles, gcc, mean_lcc`` per group.

    Edges must not cross groups.
    """
    totals = vertices.groupBy(*group_cols).agg(
        count("*").alias("n"),
        int_div(total("tc"), 3).alias("triangles"),
        coalesce(avg(lcc_fraction()), lit(0.0)).alias("mean_lcc"),
    )
    return totals.select(*group_cols, "n", "triangles", gcc().alias("gcc"), "mean_lcc")


def measure_in_both_modes(
    pairs: DataFrame, metric_fn: Callable[[RankedGraph], DataFrame]
) -> DataFrame:
    """Evaluate ``metric_fn`` with and without ``add_reverse``, shuffling the input only once."""
    undirected = Graph(edges_with_directions(pairs, self_loops=True))
    input_arcs = (
        directed_arcs(undirected.edges).filter("outgoing").select("vertex", "neighbor")
    )
    directed = DirectedGraph.from_stored(input_arcs.toDF("src", "dst"))
    directed_metrics = metric_fn(directed).select(lit(False).alias("add_reverse"), "*")
    return directed_metrics.union(metric_fn(undirected).select(lit(True), "*"))


def local_clustering_of_lines(lines: DataFrame, add_reverse: bool = False) -> DataFrame:
    """Run :func:`local_clustering` on a text edge list in ``line``, failing on malformed lines."""
    return local_clustering(build_graph(parse_edges(lines), add_reverse))


def global_clustering_of_lines(
    lines: DataFrame, add_reverse: bool = False
) -> DataFrame:
    """Run :func:`global_clustering` on a text edge list in ``line``, failing on malformed lines."""
    return global_clustering(build_graph(parse_edges(lines), add_reverse))
