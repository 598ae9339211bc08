"""Clustering queries on the message, co-purchase and group membership graphs."""

from pyspark.sql import DataFrame, SparkSession

from tightknit.operators import groups
from tightknit.operators.baskets import basket_clustering
from tightknit.operators.edges import message_edges
from tightknit.operators.graph import Graph
from tightknit.operators.neighborhoods import weighted_clustering
from tightknit.queries.inputs import SIMPLE_GRAPH, undirected_ctes
from tightknit.sources.tables import read_table

MESSAGE_GRAPH = undirected_ctes(
    "SELECT sender AS src, recipient AS dst FROM messages WHERE sender <> recipient"
)
_MEMBERS = (
    "SELECT DISTINCT group_id, account_id FROM memberships WHERE account_id IS NOT NULL"
)

WEIGHTED_MESSAGE_CLUSTERING_SQL = f"""
WITH {MESSAGE_GRAPH},
weights AS (
    SELECT vertex, other, count(DISTINCT message_id) AS weight
    FROM (SELECT message_id, unnest([sender, recipient]) AS vertex,
                 unnest([recipient, sender]) AS other FROM messages)
    WHERE vertex <> other GROUP BY vertex, other
),
strengths AS (
    SELECT vertex, sum(weight)::BIGINT AS strength, sum(weight * support) AS closed
    FROM weights JOIN supports ON a = least(vertex, other) AND b = greatest(vertex, other)
    GROUP BY vertex
)
SELECT vertex, degree, strength, lcc::FLOAT AS lcc,
       coalesce(closed / nullif(strength * (degree - 1), 0), 0) AS weighted_lcc
FROM vertices JOIN strengths USING (vertex)"""


def weighted_message_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute local clustering on the message graph, unweighted and weighted by message count.

    ``strength`` is an account's total message count across all contacts. If ``weighted_lcc``
    exceeds ``lcc``, its messages are concentrated on contacts that are connected to each other.
    """
    return weighted_clustering(
        Graph(message_edges(read_table(spark, data_dir, "messages")))
    )


_COPURCHASE_PAIRS = """SELECT p.l_partkey AS src, q.l_partkey AS dst
    FROM lineitem p JOIN lineitem q ON q.l_orderkey = p.l_orderkey AND p.l_partkey < q.l_partkey"""
COPURCHASE_CLUSTERING_SQL = f"""
WITH {undirected_ctes(_COPURCHASE_PAIRS)}
SELECT vertex, degree, tc, lcc::FLOAT AS lcc FROM vertices"""


def copurchase_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute local clustering on the graph of products that were ordered together.

    A triangle's three edges may come from different orders. A product with a low coefficient is
    bought with unrelated products, and one with a high coefficient belongs to a related set.
    """
    return basket_clustering(
        read_table(spark, data_dir, "lineitem"), "l_orderkey", "l_partkey"
    )


GROUP_CLUSTERING_SQL = f"""
WITH {SIMPLE_GRAPH}, members AS ({_MEMBERS}),
inner_arcs AS (
    SELECT p.group_id, x, y FROM arcs JOIN members p ON p.account_id = x
    JOIN members q ON q.account_id = y AND q.group_id = p.group_id
),
inner_degrees AS (SELECT group_id, x AS account_id, count(*) AS d FROM inner_arcs GROUP BY ALL),
inner_triangles AS (
    SELECT p.group_id, count(*) AS found FROM triples
    JOIN inner_arcs p ON p.x = a AND p.y = b
    JOIN members q ON q.account_id = c AND q.group_id = p.group_id GROUP BY p.group_id
),
sizes AS (
    SELECT group_id, count(*) AS members, (coalesce(sum(d), 0) // 2)::BIGINT AS edges,
           coalesce(sum(d * (d - 1) // 2), 0)::BIGINT AS wedges
    FROM members LEFT JOIN inner_degrees USING (group_id, account_id) GROUP BY group_id
)
SELECT group_id, members, edges, coalesce(found, 0) AS triangles, wedges,
       coalesce(3 * found / wedges, 0) AS transitivity
FROM sizes LEFT JOIN inner_triangles USING (group_id)"""


def group_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the triangle count and transitivity of each group's induced subgraph.

    Only edges between members of the same group count. This distinguishes cohesive communities from
    groups whose members are unconnected.
    """
    memberships = read_table(spark, data_dir, "memberships")
    return groups.group_clustering(
        read_table(spark, data_dir, "follow_edges"), memberships
    )


MEMBERSHIP_SQUARES_SQL = f"""
WITH members AS ({_MEMBERS}),
intersections AS (
    SELECT p.group_id, count(*) AS shared
    FROM members p JOIN members q ON q.account_id = p.account_id AND q.group_id <> p.group_id
    GROUP BY p.group_id, q.group_id
)
SELECT group_id, members, coalesce(sum(shared * (shared - 1) // 2), 0)::BIGINT AS squares,
       ((members - 1) * coalesce(sum(shared), 0))::BIGINT AS paths,
       coalesce(2 * squares / nullif(paths, 0), 0) AS coefficient
FROM (SELECT group_id, count(*) AS members FROM members GROUP BY group_id)
LEFT JOIN intersections USING (group_id) GROUP BY group_id, members"""


def membership_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute four-cycle clustering on the bipartite membership graph, which has no triangles.

    A square (four-cycle) is two members of a group who also share another group. ``coefficient`` is
    the fraction of candidate ``paths`` that close into a square.
    """
    return groups.membership_squares(read_table(spark, data_dir, "memberships"))
