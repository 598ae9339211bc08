"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each iteration, every vertex is relabelled with its leader: the vertex with the smallest random
key among itself and its neighbours. The graph shrinks by a constant factor each time, so the number
of iterations is logarithmic regardless of its diameter. The last iterations would be nearly empty
jobs, so a single task processes the remaining graph once its edge count is small.
"""

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, min_by, when

from tightknit.functions.columns import edge_key
from tightknit.functions.draws import random_key
from tightknit.operators.clustering import clustering_totals, local_clustering
from tightknit.operators.edges import arcs
from tightknit.operators.graph import Graph
from tightknit.plans.lookups import KeyProfile, with_group_totals
from tightknit.plans.scratch import Checkpoint, materialize

log = logging.getLogger(__name__)


def connected_components(edges: DataFrame, max_local_edges: int = 100_000) -> DataFrame:
    """Return ``vertex, component`` for each endpoint of the materialized edges ``a, b``.

    A component's id is its smallest vertex id. The graph is contracted until at most
    ``max_local_edges`` edges remain; this threshold does not affect the result.
    """
    rounds = [_choose_leaders(edges.select("a", "b"), seed=0)]
    remaining = Checkpoint(_contract(edges, rounds[-1]))
    while (edge_count := remaining.rows.count()) > max_local_edges:
        log.info("%d edges left after %d passes", edge_count, len(rounds))
        rounds.append(_choose_leaders(remaining.rows, seed=len(rounds)))
        remaining = remaining.replace(_contract(remaining.rows, rounds[-1]))

    roots = _finish(remaining.rows)
    for leaders in reversed(rounds):
        # Only its neighbours can be assigned to a leader, so the round's hubs are the hot join keys.
        joined = leaders.join(
            leaders.sizes, roots.toDF("leader", "root"), "leader", "left"
        )
        roots = joined.select("vertex", coalesce("root", "leader").alias("root"))
    roots = materialize(roots)
    remaining.release()

    min_id = F.min("vertex").alias("component")
    return with_group_totals(roots, rounds[0].count, "root", min_id).select(
        "vertex", "component"
    )


def component_clustering(graph: Graph) -> DataFrame:
    """Return ``component, n, triangles, gcc, mean_lcc`` for each connected component."""
    vertices = local_clustering(graph).join(connected_components(graph.edges), "vertex")
    return clustering_totals(vertices, "component")


def _choose_leaders(edges: DataFrame, seed: int) -> KeyProfile:
    vertex_key = random_key(seed, "vertex")
    neighbor_key = random_key(seed, "neighbor")
    candidate = when(neighbor_key < vertex_key, col("neighbor")).otherwise(
        col("vertex")
    )
    leader = min_by(candidate, least(vertex_key, neighbor_key))
    return KeyProfile.of(arcs(edges), "vertex", leader.alias("leader"))


def _contract(edges: DataFrame, leaders: KeyProfile) -> DataFrame:
    relabelled = leaders.lookup(
        edges, leaders.sizes.select("vertex", "leader"), "a", "b"
    )
    cross_edges = relabelled.filter(col("leader_a") != col("leader_b"))
    return cross_edges.select(*edge_key("leader_a", "leader_b")).distinct()


def _finish(remaining_edges: DataFrame) -> DataFrame:
    """Return ``vertex, root`` for a small graph, using union-find with path compression."""

    def find_roots(edges: pa.Table) -> pa.Table:
        vertices, endpoints = np.unique(
            np.concatenate(edges.columns), return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        roots = np.arange(len(vertices))
        while endpoints.size:
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            endpoints = roots[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return pa.table({"vertex": vertices, "root": vertices[roots]})

    return remaining_edges.groupBy().applyInArrow(
        find_roots, "vertex bigint, root bigint"
    )
