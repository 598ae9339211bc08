"""Queries on individual edges and on each account's neighbourhood."""

from pyspark.sql import DataFrame, SparkSession

from tightknit.operators import neighborhoods, suggestions, ties
from tightknit.queries.inputs import FRIEND_PAIRS, SIMPLE_GRAPH, follows, simple_graph
from tightknit.sources.tables import read_table

EDGE_SUPPORT_SQL = f"""
WITH {SIMPLE_GRAPH}
SELECT a, b, support,
       coalesce(support / nullif(p.degree + q.degree - 2 - support, 0), 0) AS overlap
FROM supports JOIN vertices p ON p.vertex = a JOIN vertices q ON q.vertex = b"""


def edge_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each edge's support and overlap, which distinguish embedded edges from bridges.

    ``support`` counts the endpoints' common neighbours, and ``overlap`` is the Jaccard similarity
    of their neighbour sets, excluding the endpoints themselves.
    """
    return ties.edge_overlap(simple_graph(spark, data_dir)).select(
        "a", "b", "support", "overlap"
    )


OVERLAP_BACKBONE_SQL = f"""
WITH {SIMPLE_GRAPH},
chosen AS (
    SELECT a, b, support FROM arcs JOIN supports ON a = least(x, y) AND b = greatest(x, y)
    QUALIFY row_number() OVER (PARTITION BY x ORDER BY support DESC, y)
            <= ceil(sqrt(count(*) OVER (PARTITION BY x)))
)
SELECT a, b, support, count(*)::INTEGER AS chosen_by FROM chosen GROUP BY a, b, support"""


def overlap_backbone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparsify the graph by keeping each account's highest-support edges.

    Each account keeps ``ceil(sqrt(degree))`` edges, so hubs are pruned most and no account becomes
    isolated. ``chosen_by`` is the number of endpoints that kept the edge.
    """
    return ties.overlap_backbone(simple_graph(spark, data_dir))


FRIEND_SUGGESTIONS_SQL = f"""
WITH friends AS ({FRIEND_PAIRS}),
shared AS (
    SELECT p.dst AS vertex, q.dst AS suggested, count(*) AS common_friends
    FROM friends p JOIN friends q ON q.src = p.src AND q.dst <> p.dst GROUP BY p.dst, q.dst
)
SELECT vertex,
       (row_number() OVER (PARTITION BY vertex ORDER BY common_friends DESC, suggested))::INTEGER
           AS place,
       suggested, common_friends
FROM shared ANTI JOIN follow_edges ON src = vertex AND dst = suggested QUALIFY place <= 10"""


def friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's top ten friends of friends, ranked by number of common friends.

    Friends are accounts that follow each other. Accounts already followed are excluded, and ties
    are broken by ascending id.
    """
    return suggestions.friend_suggestions(follows(spark, data_dir))


STRUCTURAL_HOLES_SQL = f"""
WITH {SIMPLE_GRAPH},
detours AS (
    SELECT x AS a, y AS b, sum(1 / degree) AS extra
    FROM corners JOIN vertices USING (vertex) GROUP BY x, y
)
SELECT vertex, degree, degree - 2 * tc / degree AS effective_size,
       sum(pow((1 + coalesce(extra, 0)) / degree, 2)) AS network_constraint
FROM vertices JOIN arcs ON x = vertex LEFT JOIN detours ON a = least(x, y) AND b = greatest(x, y)
GROUP BY vertex, degree, tc"""


def structural_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute structural hole metrics, which identify brokers between unconnected neighbours.

    ``effective_size`` is the degree minus the redundancy among neighbours. ``network_constraint``
    is high when an account's edges all lead back to the same few neighbours.
    """
    return neighborhoods.structural_holes(simple_graph(spark, data_dir))


NEIGHBORHOOD_CONDUCTANCE_SQL = f"""
WITH {SIMPLE_GRAPH},
sets AS (
    SELECT p.vertex, (p.degree + sum(q.degree))::BIGINT AS volume, p.degree + p.tc AS inside
    FROM vertices p JOIN arcs ON x = p.vertex JOIN vertices q ON q.vertex = y
    GROUP BY p.vertex, p.degree, p.tc
)
SELECT vertex, volume, volume - 2 * inside AS cut_edges,
       cut_edges / nullif(least(volume, (SELECT count(*) FROM arcs) - volume), 0) AS conductance
FROM sets"""


def neighborhood_conductance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conductance of each account's closed neighbourhood.

    The neighbourhood is the account and its neighbours, and ``volume`` is the sum of their degrees.
    Neighbourhoods with low ``conductance`` are good seeds for community detection.
    """
    return neighborhoods.neighborhood_conductance(simple_graph(spark, data_dir))


CLOSURE_COEFFICIENT_SQL = f"""
WITH {SIMPLE_GRAPH}
SELECT p.vertex, p.degree, p.tc, sum(q.degree - 1)::BIGINT AS paths,
       coalesce(2 * p.tc / nullif(paths, 0), 0) AS closure
FROM vertices p JOIN arcs ON x = p.vertex JOIN vertices q ON q.vertex = y
GROUP BY p.vertex, p.degree, p.tc"""


def closure_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of two-hop paths from each account that are closed by a direct edge.

    Clustering uses the two-hop paths centred on an account; ``closure`` (Yin, Benson and Leskovec,
    2019) uses the ``paths`` that start from it, so it does not decay with degree.
    """
    return neighborhoods.closure_coefficients(simple_graph(spark, data_dir))


EGO_NETWORKS_SQL = f"""
WITH {SIMPLE_GRAPH}
SELECT * FROM (
    SELECT x AS ego, least(x, y) AS a, greatest(x, y) AS b, true AS touches_ego FROM arcs
    UNION ALL SELECT vertex, x, y, false FROM corners
) WHERE ego IN (SELECT account_id FROM watchlist)"""


def ego_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each watchlist account's ego network, which explains its clustering coefficient.

    Returns one row per ``ego`` and edge: an edge incident to the ego for each neighbour, and an
    edge between two neighbours for each triangle.
    """
    egos = read_table(spark, data_dir, "watchlist").withColumnRenamed(
        "account_id", "ego"
    )
    return neighborhoods.ego_networks(follows(spark, data_dir), egos)
