"""Queries for dense subgraphs of the follow graph."""

from pyspark.sql import DataFrame, SparkSession

from tightknit.operators import cliques, cohesion
from tightknit.operators.edges import (
    edges_with_directions,
    mutual_edges,
    undirected_edges,
)
from tightknit.queries.inputs import SIMPLE_GRAPH, follows, friend_graph, simple_graph
from tightknit.sources.tables import read_table

FOUR_CLIQUE_COUNT_SQL = f"""
WITH {SIMPLE_GRAPH},
members AS (
    SELECT unnest([p.a, p.b, p.c, q.c]) AS member
    FROM triples p JOIN triples q ON q.a = p.b AND q.b = p.c JOIN edges e ON e.a = p.a AND e.b = q.c
)
SELECT vertex, degree, tc, count(member) AS cliques,
       coalesce(3 * cliques / nullif((degree - 2) * tc, 0), 0) AS coefficient
FROM vertices LEFT JOIN members ON member = vertex WHERE tc > 0 GROUP BY vertex, degree, tc"""


def four_clique_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's four-clique count and higher-order clustering coefficient.

    Return one row per account in a triangle. ``coefficient`` is the probability that one of its
    triangles and another of its neighbours form a four-clique.
    """
    return cliques.four_clique_counts(simple_graph(spark, data_dir))


def maximal_cliques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the maximal cliques of four or more accounts that all follow each other.

    ``members`` lists a clique's ids in ascending order. Cliques can overlap and have no size limit.
    """
    return cliques.maximal_cliques(friend_graph(spark, data_dir))


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's core number, which separates the dense core from the periphery.

    ``core`` is the largest k for which the account is in the k-core: a subgraph whose vertices all
    have at least k neighbours within it.
    """
    return cohesion.core_numbers(simple_graph(spark, data_dir))


def k_truss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-truss: the subgraph in which every edge is in at least three triangles.

    ``support`` is an edge's triangle count, using only triangles within the subgraph. The result
    keeps the cohesive groups and drops the weak ties between them.
    """
    return cohesion.k_truss(
        undirected_edges(follows(spark, data_dir), self_loops=False), k=5
    )


def truss_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each edge's truss number.

    ``truss`` is the largest k for which the edge is in the k-truss: a subgraph whose edges are all
    in at least k - 2 of its triangles. An edge in no triangle has truss number 2.
    """
    return cohesion.truss_numbers(
        undirected_edges(follows(spark, data_dir), self_loops=False)
    )


def follow_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List dense rings of mutual follows to review as possible link farms.

    In a ring, every pair of friends has at least three common friends from the same ring. Each ring
    is reported with its size and density, its counts of labelled and spam-labelled members, and the
    span of its members' sign-up times.
    """
    friendships = mutual_edges(edges_with_directions(follows(spark, data_dir)))
    return cohesion.truss_groups(friendships, read_table(spark, data_dir, "accounts"))


def triangle_dense_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the subgraph with the most triangles per account, such as a link farm.

    Return one row per member, with its triangle count within the subgraph. ``density``, the
    subgraph's triangles per member, is within a factor of 3.5 of the optimum.
    """
    return cohesion.triangle_dense_subgraph(simple_graph(spark, data_dir))
