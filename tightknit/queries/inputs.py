"""Shared input graphs for queries, and their equivalent SQL common table expressions (CTEs)."""

from pyspark.sql import DataFrame, SparkSession

from tightknit.operators.graph import Graph
from tightknit.sources.tables import read_table


def follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw ``follow_edges`` table."""
    return read_table(spark, data_dir, "follow_edges")


def follow_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Build the undirected follow graph, including self-loops."""
    return Graph.from_pairs(follows(spark, data_dir))


def simple_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Build the undirected follow graph, excluding self-loops."""
    return Graph.from_pairs(follows(spark, data_dir), self_loops=False)


def friend_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Build the mutual-follow graph, excluding self-loops."""
    return Graph.from_mutual_pairs(follows(spark, data_dir))


FOLLOW_PAIRS = """
SELECT DISTINCT src, dst FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL"""
SIMPLE_PAIRS = "SELECT DISTINCT src, dst FROM follow_edges WHERE src <> dst"
FRIEND_PAIRS = f"{SIMPLE_PAIRS} INTERSECT SELECT dst, src FROM follow_edges"

LCC = "CASE WHEN degree < 2 THEN 0 ELSE 2 * tc / (degree * (degree - 1)) END"
GCC = "(CASE WHEN n < 2 THEN 0 ELSE triangles / (n * (n - 1)) END)::FLOAT"


def with_reverses(pairs_sql: str) -> str:
    """Build a query for the distinct union of the edges in ``pairs_sql`` and their reverses."""
    return (
        f"SELECT src, dst FROM ({pairs_sql}) UNION SELECT dst, src FROM ({pairs_sql})"
    )


def undirected_ctes(pairs_sql: str) -> str:
    """Build the CTEs for the undirected graph of the edges in ``pairs_sql``.

    Defines ``arcs``, ``edges``, ``triples``, ``corners``, ``vertices``, ``supports`` and
    ``totals``.
    """
    return f"""
arcs(x, y) AS ({with_reverses(pairs_sql)}),
edges AS (SELECT x AS a, y AS b FROM arcs WHERE x < y),
triples AS (
    SELECT p.a, p.b, q.b AS c
    FROM edges p JOIN edges q ON q.a = p.b JOIN edges r ON r.a = p.a AND r.b = q.b
),
corners AS (
    SELECT unnest([a, b, c]) AS vertex, unnest([b, a, a]) AS x, unnest([c, c, b]) AS y FROM triples
),
vertices AS (
    SELECT vertex, degree, tc, {LCC} AS lcc
    FROM (
        SELECT vertex, degree, coalesce(found, 0) AS tc
        FROM (SELECT x AS vertex, count(*) AS degree FROM arcs GROUP BY x)
        LEFT JOIN (SELECT vertex, count(*) AS found FROM corners GROUP BY vertex) USING (vertex)
    )
),
supports AS (
    SELECT a, b, count(vertex) AS support
    FROM edges LEFT JOIN corners ON x = a AND y = b GROUP BY a, b
),
totals AS (
    SELECT count(*) AS n, (SELECT count(*) FROM triples) AS triangles,
           coalesce(avg(lcc), 0) AS mean_lcc
    FROM vertices
)"""


def as_given_ctes(pairs_sql: str) -> str:
    """Build the CTEs for the directed graph of the edges in ``pairs_sql``.

    Defines ``ranked``, ``higher``, ``matches``, ``counts``, ``vertices`` and ``totals``.
    """
    return f"""
ranked AS (
    SELECT dst AS v, src AS u,
           count(*) OVER (PARTITION BY dst) AS vd, count(*) OVER (PARTITION BY src) AS ud
    FROM (SELECT DISTINCT src, dst FROM ({pairs_sql}))
),
higher AS (SELECT * FROM ranked WHERE (ud, u) > (vd, v)),
matches AS (
    SELECT p.v, p.u, q.u AS w
    FROM higher p
    JOIN higher q ON q.v = p.v AND (p.ud, p.u) < (q.ud, q.u)
    JOIN higher r ON r.v = p.u AND r.u = q.u
),
counts AS (
    SELECT vertex, count(*) AS tc FROM (SELECT unnest([v, u, w]) AS vertex FROM matches) GROUP BY 1
),
vertices AS (
    SELECT vertex, degree, tc, {LCC} AS lcc
    FROM (
        SELECT vertex, degree, coalesce(counts.tc, 0) AS tc
        FROM (SELECT DISTINCT v AS vertex, vd AS degree FROM ranked) LEFT JOIN counts USING (vertex)
    )
),
totals AS (SELECT count(*) AS n, (SELECT count(*) FROM matches) AS triangles FROM vertices)"""


FOLLOW_GRAPH = undirected_ctes(FOLLOW_PAIRS)
SIMPLE_GRAPH = undirected_ctes(SIMPLE_PAIRS)
FRIEND_GRAPH = undirected_ctes(FRIEND_PAIRS)
FOLLOWS_AS_GIVEN = as_given_ctes(FOLLOW_PAIRS)
FOLLOWS_BOTH_WAYS = as_given_ctes(with_reverses(FOLLOW_PAIRS))
