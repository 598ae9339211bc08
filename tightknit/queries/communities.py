"""Triangle-based community detection and centrality queries on the follow graph."""

from pyspark.sql import DataFrame, SparkSession

from tightknit.operators import communities, components, influence, modularity
from tightknit.operators.edges import edges_with_directions, mutual_edges
from tightknit.operators.ego_circles import neighbor_circles
from tightknit.queries.inputs import (
    FOLLOW_GRAPH,
    FRIEND_GRAPH,
    GCC,
    SIMPLE_GRAPH,
    follow_graph,
    follows,
    friend_graph,
    simple_graph,
)


def _min_reachable_sql(nodes_table: str, edges_table: str) -> str:
    return f"""
reached(vertex, label) USING KEY (vertex) AS (
    SELECT vertex, vertex FROM {nodes_table}
    UNION ALL
    SELECT y, min(fresh.label)
    FROM reached fresh JOIN {edges_table} ON x = fresh.vertex JOIN recurring.reached old ON old.vertex = y
    WHERE fresh.label < old.label GROUP BY y
)"""


COMPONENT_CLUSTERING_SQL = f"""
WITH RECURSIVE {FOLLOW_GRAPH}, {_min_reachable_sql("vertices", "arcs")}
SELECT label AS component, count(*) AS n, (sum(tc) // 3)::BIGINT AS triangles, {GCC} AS gcc,
       avg(lcc) AS mean_lcc
FROM vertices JOIN reached USING (vertex) GROUP BY label"""


def component_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, triangle count and clustering coefficients of each connected component.

    A component is identified by its smallest vertex id. Reporting per component keeps the
    coefficients of small components from being averaged into those of the giant component.
    """
    return components.component_clustering(follow_graph(spark, data_dir))


def triangle_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping communities of edge-connected triangles in the mutual-follow graph.

    A community is identified by its smallest edge. Returns one row per community and member, with
    the member's triangle count in that community. If two communities share only a vertex, that
    account belongs to both.
    """
    friendships = mutual_edges(edges_with_directions(follows(spark, data_dir)))
    return communities.triangle_communities(friendships)


STRUCTURAL_CLUSTERS_SQL = f"""
WITH RECURSIVE {SIMPLE_GRAPH},
alike AS (
    SELECT x, y FROM arcs JOIN supports ON a = least(x, y) AND b = greatest(x, y)
    JOIN vertices p ON p.vertex = x JOIN vertices q ON q.vertex = y
    WHERE 4 * (support + 2) * (support + 2) >= (p.degree + 1) * (q.degree + 1)
),
cores AS (SELECT x AS vertex FROM alike GROUP BY x HAVING count(*) >= 3),
{_min_reachable_sql("cores", "alike")},
members AS (
    SELECT vertex, 'core' AS role, label FROM reached
    UNION ALL SELECT x, 'border', min(label) FROM alike JOIN reached ON vertex = y
    WHERE x NOT IN (SELECT vertex FROM cores) GROUP BY x
),
bridges AS (
    SELECT x AS vertex, 'bridge' AS role FROM arcs JOIN members ON members.vertex = y
    GROUP BY x HAVING count(DISTINCT label) > 1
)
SELECT vertex, coalesce(members.role, bridges.role, 'outlier') AS kind, label AS cluster_id
FROM vertices LEFT JOIN members USING (vertex) LEFT JOIN bridges USING (vertex)"""


def structural_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts by structural similarity and flag bridges and outliers.

    ``kind`` is ``core`` for an account with at least three similar neighbours, ``border`` for a
    non-core account similar to a core, ``bridge`` for any other account adjacent to multiple
    clusters, and ``outlier`` otherwise. A cluster is identified by its smallest core id.
    """
    return communities.structural_clusters(simple_graph(spark, data_dir))


TRIANGLE_LABEL_PROPAGATION_SQL = f"""
WITH RECURSIVE {FRIEND_GRAPH},
voters AS MATERIALIZED (
    SELECT x, y, 1 + support AS weight
    FROM arcs JOIN supports ON a = least(x, y) AND b = greatest(x, y)
    UNION ALL SELECT vertex, vertex, 1 FROM vertices
),
labels(step, vertex, label) AS (
    SELECT 0, vertex, vertex FROM vertices
    UNION ALL
    SELECT step + 1, x, first(label ORDER BY votes DESC, label)
    FROM (SELECT step, x, label, sum(weight) AS votes
          FROM labels JOIN voters ON y = vertex GROUP BY step, x, label)
    WHERE step < 10 GROUP BY step, x
)
SELECT vertex, label AS community, count(*) OVER (PARTITION BY label) AS community_size
FROM labels WHERE step = 10"""


def triangle_label_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account in the mutual-follow graph a community by weighted label propagation.

    In each of ten iterations, every account adopts the label with the highest total weight among
    its neighbours. An edge's weight is 1 plus the number of common neighbours, so labels propagate
    within dense groups and rarely between them.
    """
    return communities.label_propagation(friend_graph(spark, data_dir))


TRIANGLE_PAGERANK_SQL = f"""
WITH RECURSIVE {SIMPLE_GRAPH},
flows AS MATERIALIZED (
    SELECT x, y, support / sum(support) OVER (PARTITION BY x) AS share
    FROM arcs JOIN supports ON a = least(x, y) AND b = greatest(x, y) WHERE support > 0
),
scores(step, n, vertex, score) AS (
    SELECT 0, count(*) OVER (), vertex, 1 / count(*) OVER () FROM vertices WHERE tc > 0
    UNION ALL
    SELECT step + 1, n, y, 0.15 / n + 0.85 * sum(score * share)
    FROM scores JOIN flows ON x = vertex WHERE step < 20 GROUP BY step, n, y
)
SELECT vertex, score FROM scores WHERE step = 20"""


def triangle_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank with each edge weighted by its triangle count.

    Runs twenty iterations. Fake followers with no other connections contribute nothing. Only
    accounts in a triangle are scored, and the scores sum to 1.
    """
    return influence.triangle_pagerank(simple_graph(spark, data_dir))


TRIANGLE_CENTRALITY_SQL = f"""
WITH {SIMPLE_GRAPH}
SELECT p.vertex, p.tc,
       coalesce((p.tc / 3 + sum(CASE WHEN support > 0 THEN q.tc / 3 ELSE q.tc END))
                / (SELECT nullif(triangles, 0) FROM totals), 0) AS centrality
FROM vertices p JOIN arcs ON x = p.vertex JOIN vertices q ON q.vertex = y
JOIN supports ON a = least(x, y) AND b = greatest(x, y) GROUP BY p.vertex, p.tc"""


def triangle_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's centrality from its own and its neighbours' triangle counts.

    The measure is non-iterative. It also identifies accounts that are in no triangle themselves but
    connect several dense groups.
    """
    return influence.triangle_centrality(simple_graph(spark, data_dir))


def modularity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a hierarchy of high-modularity communities and compute the clustering within each.

    Returns one row per ``level`` and account. Level 1 has the finest communities, and each later
    level merges whole communities. Each row also includes its community's statistics and its
    level's ``modularity``.
    """
    return modularity.modularity_communities(simple_graph(spark, data_dir))


EGO_CIRCLES_SQL = f"""
WITH RECURSIVE {FRIEND_GRAPH},
inside AS (
    SELECT p.x AS ego, q.x, q.y
    FROM arcs p JOIN arcs q ON q.x = p.y JOIN arcs r ON r.x = p.x AND r.y = q.y
),
joined(ego, friend, other) AS (
    SELECT x, y, y FROM arcs
    UNION SELECT ego, friend, y FROM joined JOIN inside USING (ego) WHERE x = other
),
placed AS (SELECT ego, friend, min(other) AS circle_id FROM joined GROUP BY ALL)
SELECT placed.ego AS vertex, circle_id, count(DISTINCT friend) AS members, count(y) // 2 AS edges
FROM placed LEFT JOIN inside ON inside.ego = placed.ego AND x = friend GROUP BY ALL"""


def ego_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components (circles) among each account's mutual follows.

    A circle is identified by its smallest member id. This distinguishes accounts with the same
    clustering coefficient: one may have a single sparse circle and another several dense ones.
    """
    return neighbor_circles(
        mutual_edges(edges_with_directions(follows(spark, data_dir)))
    )
