"""Summary queries for the follow graph's clustering metrics."""

from pyspark.sql import DataFrame, SparkSession

from tightknit.operators import summaries
from tightknit.operators.clustering import local_clustering
from tightknit.operators.hub_removal import clustering_without_hubs
from tightknit.queries.inputs import (
    FOLLOW_GRAPH,
    FOLLOW_PAIRS,
    GCC,
    follow_graph,
    undirected_ctes,
    with_reverses,
)
from tightknit.sources.tables import read_table

GRAPH_SUMMARY_SQL = f"""
WITH {FOLLOW_GRAPH},
sheet AS (
    SELECT *, (SELECT count(*) FROM edges) AS edges,
        (SELECT coalesce(max(degree), 0) FROM vertices) AS max_degree,
        (SELECT coalesce(sum(d * (d - 1) // 2), 0)::BIGINT
         FROM (SELECT count(*) AS d FROM arcs WHERE x <> y GROUP BY x)) AS wedges
    FROM totals
)
SELECT n, edges, max_degree, triangles, wedges,
       coalesce(3 * triangles / nullif(wedges, 0), 0) AS transitivity, mean_lcc
FROM sheet"""


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return graph size, maximum degree, triangle count, transitivity and mean clustering.

    ``transitivity`` is the fraction of ``wedges`` (two-edge paths) that are closed, and is
    dominated by hubs. ``mean_lcc`` weights all accounts equally.
    """
    return summaries.graph_summary(follow_graph(spark, data_dir))


CLUSTERING_BY_DEGREE_SQL = f"""
WITH {FOLLOW_GRAPH}
SELECT degree, count(*) AS vertices, sum(tc)::BIGINT AS tc_sum, avg(lcc) AS mean_lcc,
       min(lcc)::FLOAT AS min_lcc, max(lcc)::FLOAT AS max_lcc
FROM vertices GROUP BY degree"""


def clustering_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate local clustering coefficients by degree.

    Returns one row per observed degree. A steady decline as degree increases indicates small, dense
    communities connected by hubs.
    """
    return summaries.clustering_by_degree(_vertices(spark, data_dir))


LCC_HISTOGRAM_SQL = f"""
WITH {FOLLOW_GRAPH},
placed AS (SELECT least(40 * tc // greatest(degree * (degree - 1), 1), 19) AS slot FROM vertices)
SELECT bucket::INTEGER AS bucket, count(slot) FILTER (slot = bucket) AS vertices,
       coalesce(count(slot) / nullif((SELECT n FROM totals), 0), 0) AS cumulative_share
FROM range(20) buckets(bucket) LEFT JOIN placed ON slot <= bucket GROUP BY bucket"""


def lcc_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of local clustering coefficients with 20 equal-width buckets.

    Empty buckets are included. A coefficient of 1 falls in the last bucket.
    """
    return summaries.lcc_histogram(_vertices(spark, data_dir))


def lcc_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of degree, triangle count and local clustering coefficient.

    Uses mergeable sketches to avoid a global sort.
    """
    return summaries.clustering_quantiles(_vertices(spark, data_dir))


TOP_TRIANGLE_VERTICES_SQL = f"""
WITH {FOLLOW_GRAPH}
SELECT (row_number() OVER (ORDER BY tc DESC, vertex))::INTEGER AS place, vertex, degree, tc,
       lcc::FLOAT AS lcc, tc / (SELECT triangles FROM totals) AS triangle_share
FROM vertices WHERE tc > 0 QUALIFY place <= 100"""


def top_triangle_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 accounts by triangle count, with their share of all triangles.

    Ties are broken by ascending id. Each triangle counts toward all three of its vertices, so the
    shares can sum to 3.
    """
    return summaries.top_triangle_vertices(_vertices(spark, data_dir))


TOP_CLUSTERED_BY_TERRITORY_SQL = f"""
WITH {FOLLOW_GRAPH}
SELECT territory,
       (row_number() OVER (PARTITION BY territory ORDER BY vertices.lcc DESC, degree DESC, vertex))
           ::INTEGER AS place,
       vertex, degree, lcc::FLOAT AS lcc
FROM vertices JOIN accounts ON account_id = vertex
WHERE degree >= 10 AND territory IS NOT NULL QUALIFY place <= 10"""


def top_clustered_by_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 accounts per territory by local clustering coefficient.

    Accounts with fewer than 10 neighbours are excluded because they easily reach a coefficient of 1.
    """
    accounts = read_table(spark, data_dir, "accounts")
    return summaries.top_clustered_by_territory(_vertices(spark, data_dir), accounts)


TERRITORY_CLUSTERING_SQL = f"""
WITH {FOLLOW_GRAPH},
located AS (
    SELECT territory, year(created_at AT TIME ZONE 'UTC')::INTEGER AS signup_year, degree, lcc
    FROM vertices LEFT JOIN accounts ON account_id = vertex
),
grains AS (
    SELECT 'cohort' AS grain, * FROM located
    UNION ALL SELECT 'territory', territory, NULL, degree, lcc FROM located
    UNION ALL SELECT 'all', NULL, NULL, degree, lcc FROM located
)
SELECT grain, territory, signup_year, count(*) AS vertices, avg(degree) AS mean_degree,
       avg(lcc) AS mean_lcc
FROM grains GROUP BY grain, territory, signup_year"""


def territory_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up clustering metrics by territory and sign-up year, with subtotals and a grand total.

    ``grain`` is ``cohort``, ``territory`` or ``all``. Accounts with a null territory or year are
    grouped separately.
    """
    accounts = read_table(spark, data_dir, "accounts")
    return summaries.territory_clustering(_vertices(spark, data_dir), accounts)


def _without_hubs_sql(removed: int) -> str:
    hubs = f"""SELECT src FROM ({with_reverses(FOLLOW_PAIRS)})
        GROUP BY src ORDER BY count(*) DESC, src LIMIT {removed}"""
    return f"""(
WITH {undirected_ctes(f"{FOLLOW_PAIRS} AND src NOT IN ({hubs}) AND dst NOT IN ({hubs})")}
SELECT {removed} AS removed, n, triangles, {GCC} AS gcc, mean_lcc FROM totals)"""


HUB_REMOVAL_CLUSTERING_SQL = " UNION ALL ".join(map(_without_hubs_sql, (0, 1, 10, 100)))


def hub_removal_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute clustering metrics after removing the 0, 1, 10 and 100 highest-degree vertices.

    Returns one row per scenario. Accounts left isolated are also dropped, and all coefficients are
    recomputed.
    """
    return clustering_without_hubs(follow_graph(spark, data_dir))


def _vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return local_clustering(follow_graph(spark, data_dir))
