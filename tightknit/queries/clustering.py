"""Queries for the follow graph's triangles and clustering coefficients."""

from pyspark.sql import DataFrame, SparkSession

from tightknit.operators.clustering import (
    global_clustering,
    measure_in_both_modes,
    local_clustering,
)
from tightknit.operators.graph import DirectedGraph
from tightknit.operators.triangles import (
    triangle_corners,
    triangle_count,
    triangles,
    vertex_triangle_counts,
)
from tightknit.queries.inputs import (
    FOLLOW_GRAPH,
    FOLLOWS_AS_GIVEN,
    FOLLOWS_BOTH_WAYS,
    FRIEND_GRAPH,
    GCC,
    follow_graph,
    follows,
    friend_graph,
)

TRIANGLE_LIST_SQL = f"WITH {FOLLOWS_BOTH_WAYS} SELECT v, u, w FROM matches"


def triangle_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every triangle once, with its vertices in ascending order of degree and id.

    Follows are treated as undirected. ``v, u, w`` are three distinct, pairwise connected accounts.
    """
    return triangles(follow_graph(spark, data_dir))


TRIANGLE_EMISSIONS_SQL = (
    f"SELECT *, unnest([v, u, w]) AS vertex FROM ({TRIANGLE_LIST_SQL})"
)


def triangle_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every triangle once per vertex, to look up the triangles behind an account's count."""
    return triangle_corners(triangle_list(spark, data_dir))


VERTEX_TRIANGLE_COUNT_SQL = f"""
(WITH {FOLLOWS_AS_GIVEN} SELECT false AS add_reverse, vertex, tc FROM counts)
UNION ALL (WITH {FOLLOW_GRAPH} SELECT true, vertex, tc FROM vertices WHERE tc > 0)"""


def vertex_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles per account, both in the directed graph and with reverse edges added.

    ``add_reverse`` identifies the mode. Accounts in no triangle are omitted, and in each mode
    ``tc`` sums to three times the triangle count.
    """
    return measure_in_both_modes(follows(spark, data_dir), vertex_triangle_counts)


OVERALL_TRIANGLE_COUNT_SQL = f"WITH {FOLLOW_GRAPH} SELECT triangles FROM totals"


def overall_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of triangles.

    Follows are treated as undirected. The triangles are counted without being listed, and the
    single result row holds 0 for a graph that has none.
    """
    return triangle_count(follow_graph(spark, data_dir))


LCC_SQL = f"WITH {FOLLOW_GRAPH} SELECT vertex, lcc::FLOAT AS lcc FROM vertices"


def lcc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's local clustering coefficient, with reverse edges added.

    ``lcc`` is the fraction of pairs of an account's neighbours that are connected: 1 inside a
    clique, 0 at the centre of a star. A self-follow counts as a neighbour, and so lowers it.
    """
    return local_clustering(follow_graph(spark, data_dir)).select("vertex", "lcc")


LCC_DIRECTED_SQL = f"""
WITH {FOLLOWS_AS_GIVEN} SELECT vertex, degree, tc, lcc::FLOAT AS lcc FROM vertices"""


def lcc_directed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each followed account's directed local clustering coefficient. It can exceed 1.

    An account's neighbours are its followers, and ``degree`` counts them. For the definition of a
    directed triangle, see :class:`~tightknit.operators.graph.DirectedGraph`.
    """
    return local_clustering(DirectedGraph.from_pairs(follows(spark, data_dir)))


MUTUAL_FOLLOW_CLUSTERING_SQL = f"""
WITH {FRIEND_GRAPH} SELECT vertex, degree, tc, lcc::FLOAT AS lcc FROM vertices"""


def mutual_follow_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute local clustering coefficients using only mutual follows.

    This excludes celebrities who have many followers but follow few, and reveals social circles.
    """
    return local_clustering(friend_graph(spark, data_dir))


GCC_SQL = f"""
WITH {FOLLOW_GRAPH} SELECT triangles, n, {GCC} AS gcc, 2 * gcc AS gcc_choose2 FROM totals"""


def gcc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the global clustering coefficient: triangles per ordered and unordered account pair.

    Return one row: the ``triangles`` count, the number ``n`` of accounts with any follow,
    ``gcc = triangles / (n * (n - 1))`` and twice that as ``gcc_choose2``. For the textbook
    transitivity, see ``graph_summary``.
    """
    return global_clustering(follow_graph(spark, data_dir))


GCC_DIRECTED_SQL = f"""
WITH {FOLLOWS_AS_GIVEN} SELECT triangles, n, {GCC} AS gcc, 2 * gcc AS gcc_choose2 FROM totals"""


def gcc_directed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the global clustering coefficient of the directed follow graph.

    ``n`` counts only the accounts that have a follower.
    """
    return global_clustering(DirectedGraph.from_pairs(follows(spark, data_dir)))
