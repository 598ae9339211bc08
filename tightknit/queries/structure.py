"""Queries on the follow table's edges, degrees and adjacency lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, sort_array

from tightknit.operators import adjacency, clustering, degrees, edges, triangles
from tightknit.operators.audit import audit_pairs
from tightknit.operators.graph import DirectedGraph
from tightknit.queries.inputs import (
    FOLLOW_PAIRS,
    FOLLOWS_AS_GIVEN,
    FOLLOWS_BOTH_WAYS,
    SIMPLE_GRAPH,
    follow_graph,
    follows,
    simple_graph,
    with_reverses,
)

EDGE_TABLE_AUDIT_SQL = f"""
WITH pairs AS ({FOLLOW_PAIRS}),
kinds AS (
    SELECT count(*) AS pair_count,
           count(*) FILTER (p.src = p.dst) AS self_loops,
           count(*) FILTER (p.src <> p.dst AND q.src IS NOT NULL) AS mutual_pairs,
           count(*) FILTER (q.src IS NULL) AS one_way_pairs
    FROM pairs p LEFT JOIN pairs q ON q.src = p.dst AND q.dst = p.src
)
SELECT (SELECT count(*) FROM follow_edges) AS total_rows,
       (SELECT count(*) FROM follow_edges WHERE src IS NULL OR dst IS NULL) AS null_rows,
       (SELECT count(*) FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL) - pair_count
           AS repeat_rows,
       self_loops, mutual_pairs, one_way_pairs,
       mutual_pairs / nullif(mutual_pairs + one_way_pairs, 0) AS reciprocity,
       (SELECT count(*) FROM (SELECT src FROM pairs EXCEPT SELECT dst FROM pairs))
           AS source_only_vertices,
       one_way_pairs > 0 AS needs_reverse
FROM kinds"""


def edge_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the follow table for nulls, duplicates, self-loops and missing reverse edges.

    Returns one row, in which ``null_rows``, ``repeat_rows``, ``self_loops``, ``mutual_pairs`` and
    ``one_way_pairs`` sum to ``total_rows``. ``needs_reverse`` flags that reverses must be added.
    """
    return audit_pairs(follows(spark, data_dir))


DISTINCT_EDGES_SQL = FOLLOW_PAIRS


def distinct_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the directed follow edges.

    Rows with a null endpoint are dropped, and self-loops are kept.
    """
    return edges.distinct_pairs(follows(spark, data_dir))


EDGE_SYMMETRIZE_SQL = f"""
SELECT every.src, every.dst, given.src IS NULL AS added
FROM ({with_reverses(FOLLOW_PAIRS)}) every
LEFT JOIN ({FOLLOW_PAIRS}) given ON given.src = every.src AND given.dst = every.dst"""


def edge_symmetrize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each follow edge in both directions, flagging the reverse edges that were added.

    This represents the undirected graph for tools that treat their input edges as directed.
    """
    return edges.symmetrize(follows(spark, data_dir))


NEIGHBOR_LIST_SQL = f"""
SELECT src AS vertex, list(dst ORDER BY dst) AS neighbors FROM ({FOLLOW_PAIRS}) GROUP BY src"""


def neighbor_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted list of accounts that each account follows.

    Accounts with no outgoing edges are omitted. Lists are never truncated.
    """
    return adjacency.neighbor_lists(follows(spark, data_dir))


FOLLOWER_PAGES_SQL = f"""
SELECT dst AS vertex, (place - 1) // {adjacency.PAGE_SIZE} AS page,
       list(src ORDER BY src) AS neighbors
FROM (SELECT *, row_number() OVER (PARTITION BY dst ORDER BY src) AS place FROM ({FOLLOW_PAIRS}))
GROUP BY vertex, page"""


def follower_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each account's sorted followers, which bounds row size for the largest hubs."""
    reversed_edges = follows(spark, data_dir).select("dst", "src").toDF("src", "dst")
    return adjacency.neighbor_pages(reversed_edges)


VERTEX_DEGREES_SQL = f"""
SELECT vertex, coalesce(targets, 0) AS out_degree, coalesce(sources, 0) AS in_degree
FROM (SELECT src AS vertex, count(*) AS targets FROM ({FOLLOW_PAIRS}) GROUP BY src)
FULL JOIN (SELECT dst AS vertex, count(*) AS sources FROM ({FOLLOW_PAIRS}) GROUP BY dst)
USING (vertex)"""


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's out-degree and in-degree.

    Duplicate rows count once, and a self-loop adds 1 to both degrees.
    """
    return edges.directed_degrees(distinct_edges(spark, data_dir))


OUT_DEGREE_SQL = (
    f"SELECT src AS vertex, count(*) AS out_degree FROM ({FOLLOW_PAIRS}) GROUP BY src"
)


def out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-degree of each account that follows at least one account."""
    grouped_by_src = distinct_edges(spark, data_dir).groupBy(col("src").alias("vertex"))
    return grouped_by_src.agg(count("*").alias("out_degree"))


IN_DEGREE_SQL = (
    f"SELECT dst AS vertex, count(*) AS in_degree FROM ({FOLLOW_PAIRS}) GROUP BY dst"
)


def in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-degree of each account that has at least one follower."""
    grouped_by_dst = distinct_edges(spark, data_dir).groupBy(col("dst").alias("vertex"))
    return grouped_by_dst.agg(count("*").alias("in_degree"))


VERTEX_COUNT_SQL = f"SELECT count(DISTINCT dst) AS n FROM ({FOLLOW_PAIRS})"


def vertex_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts with a follower; only these get a coefficient in the directed graph."""
    return clustering.vertex_count(DirectedGraph.from_pairs(follows(spark, data_dir)))


DEGREE_DISTRIBUTION_SQL = f"""
WITH degrees AS ({VERTEX_DEGREES_SQL}),
counted AS (
    SELECT 'in' AS direction, in_degree AS degree, count(*) AS vertices FROM degrees GROUP BY 2
    UNION ALL SELECT 'out', out_degree, count(*) FROM degrees GROUP BY 2
)
SELECT p.direction, p.degree, p.vertices,
       sum(q.vertices) / (SELECT count(*) FROM degrees) AS tail_share
FROM counted p JOIN counted q ON q.direction = p.direction AND q.degree >= p.degree
GROUP BY p.direction, p.degree, p.vertices"""


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts with each in-degree and out-degree.

    ``tail_share`` is the fraction of accounts with at least that degree. On a log-log plot, it
    shows how heavy-tailed the distribution is.
    """
    return degrees.degree_distribution(vertex_degrees(spark, data_dir))


DEGREE_ASSORTATIVITY_SQL = f"""
WITH {SIMPLE_GRAPH},
ends AS (
    SELECT x, p.degree, q.degree AS other
    FROM arcs JOIN vertices p ON p.vertex = x JOIN vertices q ON q.vertex = y
)
SELECT degree, count(*) AS vertices, avg(around) AS mean_neighbor_degree,
       (SELECT CASE WHEN min(degree) < max(degree) THEN corr(degree, other) END FROM ends)
           AS assortativity
FROM (SELECT degree, avg(other) AS around FROM ends GROUP BY x, degree) GROUP BY degree"""


def degree_assortativity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean neighbour degree per degree, and the overall degree assortativity.

    ``assortativity`` is the correlation between the degrees of edge endpoints and is the same on
    every row. It is negative when hubs mostly connect to low-degree accounts.
    """
    return degrees.degree_assortativity(simple_graph(spark, data_dir))


RICH_CLUB_SQL = f"""
WITH {SIMPLE_GRAPH},
poorest AS (
    SELECT len(members) AS size, min(degree) AS degree
    FROM (SELECT members, unnest(members) AS vertex
          FROM (SELECT [vertex] AS members FROM vertices
                UNION ALL SELECT [a, b] FROM edges UNION ALL SELECT [a, b, c] FROM triples))
    JOIN vertices USING (vertex) GROUP BY members
)
SELECT min_degree, count(*) FILTER (size = 1) AS vertices, count(*) FILTER (size = 2) AS edges,
       count(*) FILTER (size = 3) AS triangles,
       coalesce(2 * edges / nullif(vertices * (vertices - 1), 0), 0) AS density
FROM (SELECT DISTINCT degree AS min_degree FROM poorest) JOIN poorest ON degree >= min_degree
GROUP BY min_degree"""


def rich_club(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rich-club statistics, which show how densely high-degree accounts are connected.

    Returns one row per distinct degree, with the vertex, edge and triangle counts and the
    ``density`` of the subgraph induced by accounts with at least that degree.
    """
    return degrees.rich_club(simple_graph(spark, data_dir))


DEGREE_MESSAGES_SQL = f"WITH {FOLLOWS_AS_GIVEN} SELECT v, u, vd, ud FROM ranked"


def degree_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge with the out-degree ``ud`` of ``u`` and the in-degree ``vd`` of ``v``."""
    return DirectedGraph.from_pairs(follows(spark, data_dir)).degree_pairs


ORIENTED_EDGES_SQL = f"WITH {FOLLOWS_AS_GIVEN} SELECT v, u, vd, ud FROM higher"


def oriented_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges whose source ranks above their target by degree, with both degrees.

    Source ``u`` has out-degree ``ud`` and target ``v`` has in-degree ``vd``; ties are broken by id.
    Triangle enumeration on the directed graph considers only these edges.
    """
    return DirectedGraph.from_pairs(follows(spark, data_dir)).oriented


FONL_SQL = f"""
WITH {FOLLOWS_BOTH_WAYS}
SELECT v AS vertex, vd AS degree,
       coalesce(list(u ORDER BY ud, u) FILTER ((ud, u) > (vd, v)), []) AS higher
FROM ranked GROUP BY v, vd"""


def fonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's degree and filtered ordered neighbour list (FONL).

    Accounts are ranked by degree and then id, and ``higher`` lists the higher-ranked neighbours in
    that order. Each edge is stored only at its lower-ranked endpoint, which keeps hub lists short.
    """
    return adjacency.fonl(follow_graph(spark, data_dir))


CANDIDATES_SQL = f"""
WITH {FOLLOWS_BOTH_WAYS}
SELECT p.u, p.v, list(q.u ORDER BY q.u) AS candidates
FROM higher p JOIN higher q ON q.v = p.v AND (p.ud, p.u) < (q.ud, q.u) GROUP BY p.u, p.v"""


def candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the candidate vertices that could form a triangle with each edge.

    ``v`` is the lower-ranked endpoint and ``u`` the higher. Candidates are the neighbours of ``v``
    that rank above ``u``. A candidate adjacent to ``u`` completes a triangle.
    """
    candidates_df = triangles.candidates(follow_graph(spark, data_dir))
    return candidates_df.select("u", "v", sort_array("candidates").alias("candidates"))


WEDGES_SQL = f"""
WITH {FOLLOWS_BOTH_WAYS}
SELECT v AS vertex, count(*) AS higher, count(*) * (count(*) - 1) // 2 AS wedges
FROM higher GROUP BY v"""


def wedges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's pairs of higher-ranked neighbours: its triangle enumeration cost."""
    return adjacency.forward_wedge_counts(follow_graph(spark, data_dir))
