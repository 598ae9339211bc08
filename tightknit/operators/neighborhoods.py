"""Metrics of each vertex's immediate neighbourhood. Input graphs must have no self-loops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    least,
    lit,
    try_divide,
)

from tightknit.functions.coefficients import lcc
from tightknit.functions.columns import edge_key, explode_rows, safe_divide
from tightknit.operators.clustering import local_clustering
from tightknit.operators.edges import arcs, complete_pairs
from tightknit.operators.graph import Graph
from tightknit.operators.ties import SIDES, side_key
from tightknit.operators.triangles import labelled_triangles
from tightknit.plans.lookups import balanced_join, fits_broadcast
from tightknit.plans.scratch import materialize


def structural_holes(graph: Graph) -> DataFrame:
    """Return Burt's brokerage metrics as ``vertex, degree, effective_size, network_constraint``."""
    # Label edges with the sum of their endpoint degrees to derive the opposite vertex's degree.
    triangles = labelled_triangles(graph, col("vd") + col("ud"))
    degree_sum = (col("vu") + col("vw") + col("uw")) / 2
    sides = [
        side_key(x, y) | {"detour": 1 / (degree_sum - col(x + y))} for x, y in SIDES
    ]
    edge_stats = (
        triangles.select(explode_rows(*sides))
        .groupBy("a", "b")
        .agg(count("*").alias("support"), F.sum("detour").alias("detours"))
    )
    # An edge in no triangle adds exactly 1 to the sum of squares, so only the excess is summed.
    redundancy = (
        arcs(edge_stats)
        .groupBy("vertex")
        .agg(
            F.sum("support").alias("shared"),
            F.sum(col("detours") * (col("detours") + 2)).alias("excess"),
        )
    )
    degree = col("degree")
    return (
        graph.degrees.join(redundancy, "vertex", "left")
        .fillna(0, ["shared", "excess"])
        .select(
            "vertex",
            "degree",
            (degree - col("shared") / degree).alias("effective_size"),
            ((degree + col("excess")) / degree / degree).alias("network_constraint"),
        )
    )


def neighborhood_conductance(graph: Graph) -> DataFrame:
    """Return ``vertex, volume, cut_edges, conductance`` for each vertex's closed neighbourhood."""
    volume = col("degree") + col("neighbor_volume")
    cut_edges = volume - 2 * (col("degree") + col("tc"))
    min_volume = least(volume, 2 * graph.edge_count - volume)
    return _with_neighbor_volume(graph).select(
        "vertex",
        volume.alias("volume"),
        cut_edges.alias("cut_edges"),
        try_divide(cut_edges, min_volume).alias("conductance"),
    )


def closure_coefficients(graph: Graph) -> DataFrame:
    """Compute the fraction of two-edge paths from each vertex that are closed.

    Returns ``vertex, degree, tc, paths, closure``.
    """
    paths = col("neighbor_volume") - col("degree")
    closure = safe_divide(2 * col("tc"), paths)
    return _with_neighbor_volume(graph).select(
        "vertex", "degree", "tc", paths.alias("paths"), closure.alias("closure")
    )


def weighted_clustering(graph: Graph) -> DataFrame:
    """Compute weighted clustering coefficients (Barrat et al.) from the edge ``weight`` column.

    Returns ``vertex, degree, strength, lcc, weighted_lcc``.
    """
    vu, vw, uw = col("vu"), col("vw"), col("uw")
    corners = explode_rows(
        {"vertex": "v", "weight": vu + vw},
        {"vertex": "u", "weight": vu + uw},
        {"vertex": "w", "weight": vw + uw},
    )
    triangle_stats = (
        labelled_triangles(graph, "weight")
        .select(corners)
        .groupBy("vertex")
        .agg(count("*").alias("tc"), F.sum("weight").alias("closed_weight"))
    )
    strengths = graph.arcs.groupBy("vertex").agg(
        count("*").alias("degree"), F.sum("weight").alias("strength")
    )
    possible_weight = col("strength").cast("double") * (col("degree") - 1)
    return strengths.join(triangle_stats, "vertex", "left").select(
        "vertex",
        "degree",
        "strength",
        lcc().alias("lcc"),
        safe_divide("closed_weight", possible_weight).alias("weighted_lcc"),
    )


def ego_networks(pairs: DataFrame, egos: DataFrame) -> DataFrame:
    """Return the edges among each ``ego`` and its neighbours as ``ego, a, b, touches_ego``.

    If the egos' neighbours fit in a broadcast, the rest of the graph is scanned but never
    shuffled. Edges between neighbours are looked up from their lower-ranked endpoint only, which
    avoids expanding a hub that is merely a member of an ego network.
    """
    edges = complete_pairs(pairs, self_loops=False).select(*edge_key("src", "dst"))
    ego_ids = egos.select("ego").distinct()
    adjacency = arcs(edges).toDF("ego", "v")
    ego_edges = materialize(
        balanced_join(adjacency, ego_ids, ["ego"], "semi").distinct()
    )
    members = ego_edges.select(explode(array("ego", "v"))).distinct()
    if fits_broadcast(members, 2 * ego_edges.count()):
        for endpoint in ("a", "b"):
            edges = edges.join(broadcast(members.toDF(endpoint)), endpoint, "semi")

    subgraph = Graph(edges.distinct())
    adjacency_lists = subgraph.join_lists(ego_edges, subgraph.forward, "v")
    candidates = adjacency_lists.select("ego", "v", explode("higher").alias("u"))
    alter_edges = subgraph.vertices.hot.join_pairs(
        candidates, ego_edges.toDF("ego", "u"), ("ego", "u"), "semi"
    )
    return ego_edges.select(
        "ego", *edge_key("ego", "v"), lit(True).alias("touches_ego")
    ).union(alter_edges.select("ego", *edge_key("v", "u"), lit(False)))


def _with_neighbor_volume(graph: Graph) -> DataFrame:
    """Return the clustering table with ``neighbor_volume``, the sum of the neighbours' degrees."""
    neighbor_volumes = (
        graph.vertices.lookup(graph.arcs, graph.degrees, "neighbor")
        .groupBy("vertex")
        .agg(F.sum("degree_neighbor").alias("neighbor_volume"))
    )
    return local_clustering(graph).join(neighbor_volumes, "vertex")
