"""Dense subgraphs: k-cores, k-trusses and the triangle-densest subgraph.

Input graphs and edges must not contain self-loops.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    percentile_approx,
    posexplode,
)

from tightknit.functions.coefficients import count_ordered_pairs
from tightknit.functions.columns import edge_key, int_div
from tightknit.operators.components import connected_components
from tightknit.operators.graph import Graph
from tightknit.operators.peeling import peel
from tightknit.operators.triangles import (
    CORNERS,
    indexed_forward_lists,
    triangle_edge_ids,
    triangle_corners,
    triangles,
)
from tightknit.plans.lookups import KeyProfile, fits_broadcast
from tightknit.plans.scratch import Checkpoint, materialize
from tightknit.plans.sieve import BloomFilter

# Approximation factor: removing only vertices whose triangle count is at most this multiple of the
# density stays within this factor of the optimum. Above 3, a fixed fraction of vertices qualifies.
_DENSITY_FACTOR = 3.5
# Two edges of a triangle share a forward list, so runs of consecutive ids keep them in one block.
_RUN_BITS = 8


def core_numbers(graph: Graph) -> DataFrame:
    """Return ``vertex, degree, core``: the largest ``k`` whose ``k``-core contains the vertex."""
    levels = peel(graph.oriented.select("v", "u"), graph.edge_count)
    return graph.degrees.join(
        levels.select("item", "level").toDF("vertex", "core"), "vertex"
    )


def truss_numbers(edges: DataFrame) -> DataFrame:
    """Return ``a, b, truss``: the largest ``k`` whose ``k``-truss contains the edge.

    Edges that are not in any triangle have a truss number of 2.
    """
    indexed_edges, triangle_edges = _index_triangle_edges(edges)
    truss = coalesce("level", lit(0)) + 2
    levels = peel(triangle_edges, triangle_edges.count(), run_bits=_RUN_BITS)
    return indexed_edges.join(levels, "item", "left").select(
        "a", "b", truss.alias("truss")
    )


def k_truss(edges: DataFrame, k: int = 5) -> DataFrame:
    """Return ``a, b, support`` for the edges of the ``k``-truss.

    This is the largest subgraph in which every edge is in at least ``k - 2`` triangles.
    """
    if k < 3:
        raise ValueError("every edge is in the 2-truss, so k must be at least 3")
    indexed_edges, triangle_edges = _index_triangle_edges(edges)
    truss_edges = peel(
        triangle_edges, triangle_edges.count(), only_level=k - 2, run_bits=_RUN_BITS
    )
    return indexed_edges.join(truss_edges, "item").select(
        "a", "b", col("backing").alias("support")
    )


def truss_groups(edges: DataFrame, accounts: DataFrame, k: int = 5) -> DataFrame:
    """Summarise each connected component of the ``k``-truss, with metadata from ``accounts``.

    Returns ``ring, members, edges, density, labelled, spam, first_created, last_created``, where
    ``ring`` is the component's smallest vertex id.
    """
    truss = Graph(k_truss(edges, k).select("a", "b"))
    members = connected_components(truss.edges).join(truss.degrees, "vertex")
    return (
        members.join(
            accounts.withColumnRenamed("account_id", "vertex"), "vertex", "left"
        )
        .groupBy(col("component").alias("ring"))
        .agg(
            F.count("*").alias("members"),
            int_div(F.sum("degree"), 2).alias("edges"),
            (F.sum("degree") / count_ordered_pairs(F.count("*"))).alias("density"),
            F.count("is_spam").alias("labelled"),
            count_if("is_spam").alias("spam"),
            F.min("created_at").alias("first_created"),
            F.max("created_at").alias("last_created"),
        )
    )


def triangle_dense_subgraph(graph: Graph) -> DataFrame:
    """Return ``vertex, tc, density`` for a 3.5-approximation of the triangle-densest subgraph.

    Density is triangles per vertex. The vertices with the lowest triangle counts are peeled in
    batches, about half at a time, and the densest intermediate set is returned (Tsourakakis, 2015).
    Triangles are enumerated only once.
    """
    remaining = Checkpoint(triangles(graph))
    best, best_density = None, -1.0
    while True:
        counts = Checkpoint(triangle_corners(remaining.rows).groupBy("vertex").count())
        vertices = KeyProfile(counts.rows, "count")
        median = counts.rows.agg(percentile_approx("count", 0.5)).first()[0] or 0
        density = vertices.rows / (3 * max(vertices.count, 1))
        # A vertex whose triangle count is at most the best density cannot be in a denser set.
        cutoff = max(best_density, density, min(median, _DENSITY_FACTOR * density))
        remaining.advance(partial(_triangles_above_cutoff, vertices, cutoff))
        if density > best_density:
            best, best_density, counts = counts, density, best
        if counts:
            counts.release()
        if remaining.rows.isEmpty():
            return best.rows.toDF("vertex", "tc").withColumn(
                "density", lit(best_density)
            )


def _triangles_above_cutoff(
    vertices: KeyProfile, cutoff: float, listed: DataFrame
) -> DataFrame:
    """Return the triangles whose vertices all have a ``count`` above the cutoff.

    If the retained vertices are too many to broadcast, apply a Bloom filter and then remove its
    false positives with an anti-join.
    """
    above_cutoff = col("count") > cutoff
    retained, removed = (
        vertices.sizes.filter(c).select("vertex") for c in (above_cutoff, ~above_cutoff)
    )
    count = retained.count()
    if fits_broadcast(retained, count) or not (
        bloom_filter := BloomFilter(retained, count)
    ):
        return vertices.lookup(listed, retained, *CORNERS, how="semi", count=count)
    false_positives = materialize(bloom_filter.passed(removed, "vertex"))
    candidates = reduce(bloom_filter.passed, CORNERS, listed)
    return vertices.lookup(
        candidates, false_positives, *CORNERS, how="anti", count=false_positives.count()
    )


def _index_triangle_edges(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the edges with an id in ``item``, and each triangle as its three edge ids."""
    graph = Graph(edges.select("a", "b"))
    forward_lists = indexed_forward_lists(graph)
    entries = forward_lists.select(
        "v", "first", posexplode("higher").alias("index", "u")
    )
    indexed_edges = entries.select(
        *edge_key("v", "u"), (col("first") + col("index")).alias("item")
    )
    return indexed_edges, materialize(triangle_edge_ids(graph, forward_lists))
