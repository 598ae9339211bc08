"""Queries that relate the follow graph's triangles to territory, message and crawl data."""

from pyspark.sql import DataFrame, SparkSession

from tightknit.operators import mixing
from tightknit.operators.edges import message_edges
from tightknit.queries.inputs import SIMPLE_GRAPH, simple_graph, undirected_ctes
from tightknit.queries.text import CRAWLED_PAIRS
from tightknit.sources.edge_list import filter_valid_lines, validate_lines
from tightknit.sources.tables import read_table

TERRITORY_HOMOPHILY_SQL = f"""
WITH {SIMPLE_GRAPH},
touched AS (
    SELECT territory, count(*) AS held
    FROM (SELECT *, unnest([a, b, c]) AS account_id FROM triples) JOIN accounts USING (account_id)
    WHERE territory IS NOT NULL GROUP BY a, b, c, territory
)
SELECT territory, count(*) AS triangles, count(*) FILTER (held = 3) AS inside,
       pow(sum(held) / 3, 3) / (SELECT pow(count(*), 2) FROM triples) AS expected_inside,
       count(*) FILTER (held = 3) / pow(sum(held) / 3, 3) * (SELECT pow(count(*), 2) FROM triples)
           AS lift
FROM touched GROUP BY territory"""


def territory_homophily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the number of triangles within each territory with the number expected by chance.

    Returns one row per territory with an account in a triangle: the ``triangles`` with a vertex in
    it, those entirely ``inside`` it, the number expected under random mixing, and the
    observed-to-expected ratio as ``lift``.
    """
    accounts = read_table(spark, data_dir, "accounts").withColumnRenamed(
        "account_id", "vertex"
    )
    return mixing.triangle_homophily(
        simple_graph(spark, data_dir), accounts, "territory"
    )


MESSAGES_BY_SUPPORT_SQL = f"""
WITH {SIMPLE_GRAPH},
used AS (
    SELECT support, count(DISTINCT message_id) AS sent
    FROM supports LEFT JOIN messages
      ON a = least(sender, recipient) AND b = greatest(sender, recipient)
    GROUP BY a, b, support
)
SELECT (CASE WHEN support > 0 THEN pow(2, floor(log2(support))) ELSE 0 END)::BIGINT AS band,
       count(*) AS edges, count(*) FILTER (sent > 0) AS active_edges, sum(sent)::BIGINT AS traffic,
       avg((sent > 0)::INTEGER) AS active_share
FROM used GROUP BY band"""


def messages_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate message volume by edge support (the number of triangles containing the edge).

    Edges are bucketed by support: 0, 1, 2 to 3, 4 to 7 and so on. An edge is active if its
    endpoints exchanged a message, and ``traffic`` counts those messages.
    """
    traffic = message_edges(read_table(spark, data_dir, "messages"))
    return mixing.traffic_by_support(simple_graph(spark, data_dir), traffic)


_CONFIRMED_PAIRS = f"""
    SELECT least(src, dst) AS src, greatest(src, dst) AS dst FROM ({CRAWLED_PAIRS})
    INTERSECT SELECT least(src, dst), greatest(src, dst) FROM follow_edges WHERE src <> dst"""
CRAWL_COVERAGE_SQL = f"""
SELECT pow(2, floor(log2(known.degree)))::BIGINT AS band, count(*) AS vertices,
       count(seen.degree) AS seen_vertices,
       coalesce(sum(seen.degree), 0) / sum(known.degree) AS edge_recall,
       coalesce(sum(seen.tc), 0) / nullif(sum(known.tc), 0) AS triangle_recall,
       avg(known.lcc) AS mean_lcc, avg(seen.lcc) AS mean_seen_lcc
FROM (WITH {SIMPLE_GRAPH} SELECT * FROM vertices) known
LEFT JOIN (WITH {undirected_ctes(_CONFIRMED_PAIRS)} SELECT * FROM vertices) seen USING (vertex)
GROUP BY band"""


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the crawl's coverage of the follow graph by degree bucket.

    A crawl that misses some edges misses far more triangles, which biases clustering. Returns edge
    and triangle recall, and the mean local clustering coefficient on all edges and on crawled ones.
    """
    crawled = filter_valid_lines(
        validate_lines(read_table(spark, data_dir, "crawl_lines"))
    )
    return mixing.sample_coverage(simple_graph(spark, data_dir), crawled)
