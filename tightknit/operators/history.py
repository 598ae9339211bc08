"""Triangle formation over time. The ``born`` column holds each edge's first-seen timestamp."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_and,
    col,
    count,
    count_if,
    greatest,
    lit,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tightknit.functions.calendar import MICROS_PER_SECOND, utc_month, utc_week
from tightknit.functions.coefficients import gcc, lcc_fraction
from tightknit.functions.columns import int_div, total
from tightknit.operators.edges import undirected_edges
from tightknit.operators.graph import Graph
from tightknit.operators.incremental import triangles_with_changed_edges
from tightknit.operators.triangles import labelled_triangles, triangle_corners
from tightknit.plans.ranking import lower_median
from tightknit.plans.scratch import materialize


def graph_with_first_seen(pairs: DataFrame, time_col: str) -> Graph:
    """Build an undirected graph of timestamped pairs, with each edge's first time as ``born``."""
    return Graph(
        undirected_edges(pairs.dropna(subset=time_col), F.min(time_col).alias("born"))
    )


def clustering_growth(graph: Graph) -> DataFrame:
    """Return ``month_start, n, triangles, gcc, mean_lcc`` as of the end of each month.

    Triangles are enumerated once, on the final graph. Each vertex contributes a coefficient delta
    for the months in which it changed, and cumulative sums of the deltas give the monthly totals.
    """
    triangles = labelled_triangles(graph, utc_month("born"))
    new_arcs = graph.arcs.select(
        "vertex", utc_month("born").alias("month_start"), lit(True).alias("is_arc")
    )
    new_corners = triangle_corners(triangles).select(
        "vertex",
        greatest("vu", "vw", "uw").alias("month_start"),
        lit(False).alias("is_arc"),
    )
    vertex_window = Window.partitionBy("vertex").orderBy("month_start")
    vertex_months = (
        new_arcs.unionByName(new_corners)
        .groupBy("vertex", "month_start")
        .agg(
            count_if("is_arc").alias("arcs"), count_if(~col("is_arc")).alias("corners")
        )
        .withColumn("degree", F.sum("arcs").over(vertex_window))
        .withColumn("tc", F.sum("corners").over(vertex_window))
    )
    prev_degree = col("degree") - col("arcs")
    prev_tc = col("tc") - col("corners")
    monthly_deltas = vertex_months.groupBy("month_start").agg(
        count_if(prev_degree == 0).alias("arrivals"),
        F.sum("corners").alias("corners"),
        F.sum(lcc_fraction() - lcc_fraction(prev_tc, prev_degree)).alias("lcc_gain"),
    )
    # An unpartitioned window is safe here because there is only one row per month.
    month_window = Window.orderBy("month_start")
    totals = monthly_deltas.withColumns(
        {
            "n": F.sum("arrivals").over(month_window),
            "triangles": int_div(F.sum("corners").over(month_window), 3),
            "mean_lcc": F.sum("lcc_gain").over(month_window)
            / F.sum("arrivals").over(month_window),
        }
    )
    return totals.select(
        "month_start", "n", "triangles", gcc().alias("gcc"), "mean_lcc"
    )


def closure_delays(graph: Graph) -> DataFrame:
    """Return ``month_start, triangles, mean_delay, median_delay`` by month of triangle closure.

    The delay is the number of seconds between a triangle's second and third edges.
    """
    edge_times = sort_array(array("vu", "vw", "uw"))
    delays = materialize(
        labelled_triangles(graph, unix_micros("born"))
        .groupBy(
            utc_month(timestamp_micros(edge_times[2])).alias("month_start"),
            int_div(edge_times[2] - edge_times[1], MICROS_PER_SECOND).alias("delay"),
        )
        .count()
    )
    monthly_stats = delays.groupBy("month_start").agg(
        F.sum("count").alias("triangles"),
        (F.sum(col("delay").cast("double") * col("count")) / F.sum("count")).alias(
            "mean_delay"
        ),
    )
    medians = lower_median(delays, "month_start", "delay")
    return monthly_stats.join(
        medians.withColumnRenamed("median", "median_delay"), "month_start"
    )


def closing_links(old_edges: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Return ``week_start, links, closing_links, triangles, closing_share`` for the new edges.

    A triangle's closing edge is the one with the latest ``born``, with ties broken by the greatest
    ``a, b``. Only triangles that contain a new edge are enumerated.
    """
    all_edges = old_edges.unionByName(new_edges, allowMissingColumns=True)
    is_new = bool_and(col("born").isNotNull())
    edges = materialize(
        all_edges.groupBy("a", "b").agg(
            F.min("born").alias("born"), is_new.alias("changed")
        )
    )
    closing_edges = (
        triangles_with_changed_edges(
            edges, when(col("changed"), struct("born", "a", "b"))
        )
        .select(array_max("labels").alias("last"))
        .groupBy("last.a", "last.b")
        .agg(count("*").alias("triangles"))
    )
    return (
        edges.filter("changed")
        .join(closing_edges, ["a", "b"], "left")
        .groupBy(utc_week("born").alias("week_start"))
        .agg(
            count("*").alias("links"),
            count("triangles").alias("closing_links"),
            total("triangles").alias("triangles"),
        )
        .withColumn("closing_share", col("closing_links") / col("links"))
    )
