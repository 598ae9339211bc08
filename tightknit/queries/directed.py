"""Triad, clustering and reachability queries on the directed follow graph."""

from pyspark.sql import DataFrame, SparkSession

from tightknit.operators import directed
from tightknit.operators.strong_components import bow_tie
from tightknit.queries.inputs import FOLLOW_PAIRS, SIMPLE_PAIRS, follows

# Each row of `types` encodes a triad from a vertex adjacent to the other two: the directions of its
# edges to them, the direction of the edge between them, and how many vertex orderings match.
TRIAD_CENSUS_SQL = f"""
WITH pairs AS ({SIMPLE_PAIRS}),
ties AS (
    SELECT x, y, string_agg(arrow, '' ORDER BY arrow) AS tie
    FROM (SELECT src AS x, dst AS y, '>' AS arrow FROM pairs
          UNION ALL SELECT dst, src, '<' FROM pairs)
    GROUP BY x, y
),
spellings AS (
    SELECT p.tie AS one, q.tie AS other, coalesce(r.tie, '') AS across, count(*) AS found
    FROM ties p JOIN ties q ON q.x = p.x AND q.y <> p.y
    LEFT JOIN ties r ON r.x = p.y AND r.y = q.y
    GROUP BY ALL
),
types(triad_type, one, other, across, ways) AS (VALUES
    ('021D', '>', '>', '', 2), ('021U', '<', '<', '', 2), ('021C', '<', '>', '', 1),
    ('111D', '<>', '<', '', 1), ('111U', '<>', '>', '', 1), ('201', '<>', '<>', '', 2),
    ('030T', '>', '>', '>', 1), ('030C', '>', '<', '>', 3),
    ('120D', '>', '>', '<>', 2), ('120U', '<', '<', '<>', 2), ('120C', '<', '>', '<>', 1),
    ('210', '<>', '<>', '>', 1), ('300', '<>', '<>', '<>', 6)
)
SELECT triad_type, coalesce(found, 0) // ways AS triads
FROM types LEFT JOIN spellings USING (one, other, across)"""


def triad_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each of the thirteen connected triad types.

    The standard type codes count mutual, asymmetric and null dyads: ``030T`` is transitive,
    ``030C`` is a cycle and ``300`` is fully mutual. Their distribution characterises the network.
    """
    return directed.triad_census(follows(spark, data_dir))


DIRECTED_CLUSTERING_PATTERNS_SQL = f"""
WITH pairs AS ({SIMPLE_PAIRS}),
paths AS (SELECT p.src AS a, p.dst AS b, q.dst AS c FROM pairs p JOIN pairs q ON q.src = p.dst),
shortcuts AS (SELECT a, b, c FROM paths JOIN pairs ON src = a AND dst = c),
roles AS (
    SELECT a AS vertex, 'cycle' AS role FROM paths JOIN pairs ON src = c AND dst = a
    UNION ALL SELECT b, 'middleman' FROM shortcuts
    UNION ALL SELECT c, 'inward' FROM shortcuts
    UNION ALL SELECT a, 'outward' FROM shortcuts
    UNION ALL SELECT a, 'mutual' FROM paths WHERE a = c
    UNION ALL SELECT unnest([src, dst]), 'link' FROM pairs
),
counted AS (
    SELECT vertex, count(*) FILTER (role = 'cycle') AS cycles,
           count(*) FILTER (role = 'middleman') AS middleman,
           count(*) FILTER (role = 'inward') AS inward,
           count(*) FILTER (role = 'outward') AS outward,
           count(*) FILTER (role = 'link') AS links, count(*) FILTER (role = 'mutual') AS mutual
    FROM roles GROUP BY vertex
)
SELECT vertex, cycles, middleman, inward, outward,
       coalesce((cycles + middleman + inward + outward)
                / nullif(links * (links - 1) - 2 * mutual, 0), 0) AS coefficient
FROM counted"""


def directed_clustering_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's directed clustering coefficient and triangle counts by pattern.

    The account is part of a cycle (``cycles``), lies on a path between two directly linked accounts
    (``middleman``), is followed by both others (``inward``) or follows both (``outward``).
    """
    return directed.directed_clustering_patterns(follows(spark, data_dir))


STRONG_COMPONENTS_SQL = f"""
WITH RECURSIVE pairs AS ({FOLLOW_PAIRS}),
paths(x, y) AS (
    SELECT vertex, vertex FROM (SELECT unnest([src, dst]) AS vertex FROM pairs)
    UNION SELECT x, dst FROM paths JOIN pairs ON src = y
),
members AS (
    SELECT x AS vertex, min(y) AS component, count(*) OVER (PARTITION BY min(y)) AS component_size
    FROM (FROM paths INTERSECT SELECT y, x FROM paths) GROUP BY x
),
core AS (SELECT component AS core FROM members ORDER BY component_size DESC, component LIMIT 1)
SELECT members.*,
       CASE WHEN component = core THEN 'core'
            WHEN EXISTS (FROM paths WHERE x = vertex AND y = core) THEN 'in'
            WHEN EXISTS (FROM paths WHERE x = core AND y = vertex) THEN 'out'
            ELSE 'other' END AS region
FROM members, core"""


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's strongly connected component and bow-tie region.

    The largest component is the ``core``. An account outside it is ``in`` if it can reach the core,
    ``out`` if it is reachable from the core, and ``other`` otherwise. This shows how far
    information can propagate.
    """
    return bow_tie(follows(spark, data_dir))
