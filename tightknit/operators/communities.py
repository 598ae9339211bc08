"""Triangle-based community detection. Input graphs must not contain self-loops."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, min_by, struct, when

from tightknit.functions.columns import explode_rows, to_wide_decimal
from tightknit.operators.components import connected_components
from tightknit.operators.edges import arcs
from tightknit.operators.graph import Graph
from tightknit.operators.ties import edge_support
from tightknit.operators.triangles import labelled_triangles, triangle_corners
from tightknit.plans.lookups import KeyProfile, fits_broadcast, with_group_totals
from tightknit.plans.ranking import with_increasing_ids
from tightknit.plans.scratch import iterate, materialize
from tightknit.plans.sieve import BloomFilter


def triangle_communities(edges: DataFrame) -> DataFrame:
    """Return ``community_a, community_b, vertex, tc`` for triangles connected by shared edges.

    Communities are the connected components of a graph whose vertices are the edges ``a, b`` and in
    which each triangle connects its three edges. A community is identified by its smallest edge.
    """
    graph = Graph(with_increasing_ids(edges, ["a", "b"], "edge_id"))
    triangles = materialize(labelled_triangles(graph, "edge_id"))
    edge_pairs = triangles.select(
        explode_rows({"a": "vu", "b": "vw"}, {"a": "vu", "b": "uw"})
    )
    communities = connected_components(edge_pairs).toDF("vu", "edge_id")
    # No hot keys: an edge is the lowest edge of at most one triangle per forward list entry.
    members = materialize(
        triangle_corners(triangles.join(communities, "vu"))
        .groupBy("edge_id", "vertex")
        .agg(count("*").alias("tc"))
    )
    key_profile = KeyProfile.of(members, "edge_id")
    representative_edges = graph.edges.join(key_profile.sizes, "edge_id", "semi")
    return key_profile.join(members, representative_edges, "edge_id").select(
        col("a").alias("community_a"), col("b").alias("community_b"), "vertex", "tc"
    )


def structural_clusters(graph: Graph, min_similar: int = 3) -> DataFrame:
    """Return ``vertex, kind, cluster_id`` using structural clustering (SCAN; Xu et al., 2007).

    Neighbours are similar if their closed neighbourhoods have a cosine similarity of at least 0.5.
    A *core* has at least ``min_similar`` similar neighbours and shares its cluster with similar
    cores; a *border* is similar to a core. The rest are *bridges* between clusters, or *outliers*.
    """
    shared_count = to_wide_decimal("support") + 2
    is_similar = 4 * shared_count * shared_count >= (
        to_wide_decimal("degree_a") + 1
    ) * (to_wide_decimal("degree_b") + 1)
    # Prune edges using one endpoint's degree: the other endpoint has at least the shared neighbours.
    candidates = graph.vertices.lookup(edge_support(graph), graph.degrees, "a")
    candidates = candidates.filter(4 * (col("support") + 2) > col("degree_a"))
    similar_edges = materialize(
        graph.vertices.lookup(candidates, graph.degrees, "b")
        .filter(is_similar)
        .select("a", "b")
    )
    cores = materialize(
        arcs(similar_edges)
        .groupBy("vertex")
        .count()
        .filter(col("count") >= min_similar)
        .drop("count")
    )
    lookup_cores = partial(graph.vertices.lookup, count=cores.count())
    core_edges = lookup_cores(similar_edges, cores, "a", "b", how="semi").select(
        "a", "b"
    )
    core_self_loops = cores.select("vertex", "vertex")
    clusters = connected_components(materialize(core_edges.union(core_self_loops)))

    # Similar cores always share a cluster, so the same rule assigns both cores and borders.
    similar_arcs = arcs(similar_edges).union(core_self_loops)
    members = materialize(
        lookup_cores(similar_arcs, clusters, "neighbor")
        .groupBy("vertex")
        .agg(
            F.min("component_neighbor").alias("cluster_id"),
            bool_or(col("vertex") == col("neighbor")).alias("is_core"),
        )
    )
    assignments = members.select("vertex", "cluster_id")
    member_count = members.count()
    candidate_arcs = graph.arcs
    if not fits_broadcast(assignments, member_count):
        candidate_arcs = BloomFilter(assignments.select("vertex"), member_count).passed(
            candidate_arcs, "neighbor"
        )
    bridge_flags = (
        graph.vertices.lookup(
            candidate_arcs, assignments, "neighbor", count=member_count
        )
        .groupBy("vertex")
        .agg(
            (F.min("cluster_id_neighbor") < F.max("cluster_id_neighbor")).alias(
                "spans_clusters"
            )
        )
    )
    kind = (
        when(col("is_core"), "core")
        .when(col("cluster_id").isNotNull(), "border")
        .when(col("spans_clusters"), "bridge")
        .otherwise("outlier")
    )
    return (
        graph.degrees.join(members, "vertex", "left")
        .join(bridge_flags, "vertex", "left")
        .select("vertex", kind.alias("kind"), "cluster_id")
    )


def label_propagation(graph: Graph, iterations: int = 10) -> DataFrame:
    """Return ``vertex, community, community_size`` using synchronous, weighted label propagation.

    A neighbour's vote has weight 1 plus the triangle count of the connecting edge, and a vertex's
    own vote has weight 1. Ties are broken by the smallest label.
    """
    weighted_edges = edge_support(graph).select(
        "a", "b", (col("support") + 1).alias("weight")
    )
    self_loops = graph.degrees.select("vertex", "vertex", lit(1))
    weighted_arcs = materialize(arcs(weighted_edges).union(self_loops))

    def update_labels(labels: DataFrame) -> DataFrame:
        return (
            graph.vertices.lookup(weighted_arcs, labels, "neighbor")
            .groupBy("vertex", col("community_neighbor").alias("community"))
            .agg(F.sum("weight").alias("votes"))
            .groupBy("vertex")
            .agg(
                min_by("community", struct(-col("votes"), "community")).alias(
                    "community"
                )
            )
        )

    initial_labels = graph.degrees.select("vertex", col("vertex").alias("community"))
    labels = iterate(initial_labels, update_labels, iterations)
    size = count("*").alias("community_size")
    labels_with_size = with_group_totals(
        labels, graph.vertices.count, "community", size
    )
    return labels_with_size.select("vertex", "community", "community_size")
