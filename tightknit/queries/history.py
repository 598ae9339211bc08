"""Temporal queries on triangle formation and message cycles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tightknit.operators import history
from tightknit.operators.edges import message_pairs, undirected_edges
from tightknit.operators.relays import relay_cycles
from tightknit.queries.inputs import GCC, LCC, follows
from tightknit.sources.tables import read_table

_FIRST_SEEN_CTE = """
births AS (
    SELECT least(src, dst) AS a, greatest(src, dst) AS b,
           min(followed_at AT TIME ZONE 'UTC') AS born
    FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL AND followed_at IS NOT NULL
    GROUP BY a, b
),
closings AS (
    SELECT p.a, p.b, q.b AS c, list_sort([p.born, q.born, r.born]) AS times
    FROM births p JOIN births q ON q.a = p.b JOIN births r ON r.a = p.a AND r.b = q.b
    WHERE p.a < p.b AND q.a < q.b
)"""

CLUSTERING_GROWTH_SQL = f"""
WITH {_FIRST_SEEN_CTE},
facts AS (
    SELECT unnest(list_distinct([a, b])) AS vertex, born, true AS is_edge FROM births
    UNION ALL SELECT unnest([a, b, c]), times[3], false FROM closings
),
vertices AS (
    SELECT month_start, count(*) FILTER (is_edge) AS degree, count(*) FILTER (NOT is_edge) AS tc
    FROM (SELECT DISTINCT date_trunc('month', born)::DATE AS month_start FROM births)
    JOIN facts ON born < month_start + INTERVAL 1 MONTH GROUP BY month_start, vertex
)
SELECT month_start, count(*) AS n, (sum(tc) // 3)::BIGINT AS triangles, {GCC} AS gcc,
       avg({LCC}) AS mean_lcc
FROM vertices GROUP BY month_start"""


def clustering_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the follow graph's size, triangle count and clustering at the end of each month.

    An edge exists from its earliest timestamped follow in either direction. Returns one row per UTC
    month with a new edge. Triangles are enumerated only once for all months.
    """
    graph = history.graph_with_first_seen(follows(spark, data_dir), "followed_at")
    return history.clustering_growth(graph)


TRIADIC_CLOSURE_DELAY_SQL = f"""
WITH {_FIRST_SEEN_CTE},
delays AS (
    SELECT date_trunc('month', times[3])::DATE AS month_start,
           (epoch_us(times[3]) - epoch_us(times[2])) // 1000000 AS delay
    FROM closings
)
SELECT month_start, count(*) AS triangles, avg(delay) AS mean_delay,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay
FROM delays GROUP BY month_start"""


def triadic_closure_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median triadic closure delay per month.

    A triangle is assigned to the UTC month of its last edge, and its delay is the number of whole
    seconds between its second and third edges. The median is exact and uses the lower middle value
    for even counts.
    """
    graph = history.graph_with_first_seen(follows(spark, data_dir), "followed_at")
    return history.closure_delays(graph)


CLOSING_FOLLOWS_SQL = """
WITH known AS (
    SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM follow_edges WHERE src <> dst
),
fresh AS (
    SELECT *, row_number() OVER (ORDER BY born, a, b) AS turn
    FROM (SELECT least(src, dst) AS a, greatest(src, dst) AS b, min(event_time) AS born
          FROM follow_events WHERE src <> dst AND kind = 'follow' AND event_time IS NOT NULL
          GROUP BY a, b)
    ANTI JOIN known USING (a, b)
),
arcs AS (
    SELECT unnest([a, b]) AS x, unnest([b, a]) AS y, turn
    FROM (SELECT a, b, turn FROM fresh UNION ALL SELECT a, b, 0 FROM known)
),
closers AS (
    SELECT fresh.turn, count(*) AS closed FROM fresh
    JOIN arcs p ON p.x = a AND p.turn < fresh.turn
    JOIN arcs q ON q.x = b AND q.y = p.y AND q.turn < fresh.turn GROUP BY fresh.turn
)
SELECT date_trunc('week', born AT TIME ZONE 'UTC')::DATE AS week_start, count(*) AS links,
       count(closed) AS closing_links, coalesce(sum(closed), 0)::BIGINT AS triangles,
       closing_links / links AS closing_share
FROM fresh LEFT JOIN closers USING (turn) GROUP BY week_start"""


def closing_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of new edges that close a triangle, per UTC week.

    A new edge is the first timestamped follow between accounts not connected in the snapshot. A
    shift in the fraction can indicate a change to friend suggestions or a spike in follow spam.
    Unfollows are ignored.
    """
    events = read_table(spark, data_dir, "follow_events")
    follow_events = events.filter(
        (col("kind") == "follow") & col("event_time").isNotNull()
    )
    new_edges = undirected_edges(
        follow_events, F.min("event_time").alias("born"), self_loops=False
    )
    return history.closing_links(undirected_edges(follows(spark, data_dir)), new_edges)


MESSAGE_RELAY_CYCLES_SQL = """
WITH contacts AS (
    SELECT DISTINCT sender, recipient, epoch_us(sent_at) AS sent
    FROM messages WHERE sender <> recipient
)
SELECT p.sender AS vertex, count(*) AS cycles, count(DISTINCT (q.sender, r.sender)) AS routes,
       min(r.sent - p.sent) // 1000000 AS fastest_seconds
FROM contacts p
JOIN contacts q ON q.sender = p.recipient AND q.sent > p.sent
JOIN contacts r ON r.sender = q.recipient AND r.recipient = p.sender AND r.sent > q.sent
WHERE r.sent - p.sent <= 86400000000 GROUP BY p.sender"""


def message_relay_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three-account message cycles that return to the original sender within a day.

    Returns one row per originating account, with its number of ``cycles``, number of distinct
    ``routes`` and shortest cycle duration. Timestamps within a cycle must be strictly increasing.
    """
    return relay_cycles(message_pairs(read_table(spark, data_dir, "messages")))
