"""Metrics that relate triangles to external data. Input graphs must have no self-loops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    col,
    explode,
    octet_length,
    try_divide,
    when,
)

from tightknit.functions.coefficients import lcc_fraction
from tightknit.functions.columns import floor_power_of_two, total
from tightknit.operators.clustering import local_clustering
from tightknit.operators.edges import undirected_edges
from tightknit.operators.graph import Graph
from tightknit.operators.ties import edge_support
from tightknit.operators.triangles import CORNERS, closed_edges
from tightknit.plans.scratch import materialize


def triangle_homophily(graph: Graph, attributes: DataFrame, name: str) -> DataFrame:
    """Return ``<name>, triangles, inside, expected_inside, lift`` per value of a string attribute.

    ``attributes`` must have at most one row per ``vertex``. ``triangles`` counts the triangles in
    which at least one vertex has the value, and ``inside`` counts those in which all three do.
    ``expected_inside`` is the expected count if values were randomly assigned to triangle corners,
    and ``lift`` is ``inside / expected_inside``.
    """
    values = attributes.select("vertex", name).dropna()
    count, text_bytes = values.agg(F.count("*"), total(octet_length(name))).first()

    def join_attribute(df: DataFrame, corner: str) -> DataFrame:
        lookup_df = values.toDF(corner, f"at_{corner}")
        return graph.vertices.join(
            df, lookup_df, corner, "left", count, text_bytes
        ).drop(corner)

    # Reduce shuffle size: join u and v before exploding, and pre-aggregate before joining w.
    edges = join_attribute(join_attribute(closed_edges(graph), "u"), "v")
    partial_counts = (
        edges.withColumn("w", explode("common")).groupBy("at_v", "at_u", "w").count()
    )
    labelled = join_attribute(partial_counts, "w")
    labels = [f"at_{corner}" for corner in CORNERS]
    label_counts = materialize(
        labelled.groupBy(*labels).agg(F.sum("count").alias("count"))
    )

    total_triangles = label_counts.agg(F.sum("count")).scalar()
    matching_corners = sum(
        col(label).eqNullSafe(col(name)).cast("int") for label in labels
    )
    expected = total_triangles * F.pow(col("corners") / (3 * total_triangles), 3)
    return (
        label_counts.withColumn(
            name, explode(array_distinct(array_compact(array(*labels))))
        )
        .groupBy(name)
        .agg(
            F.sum("count").alias("triangles"),
            total(when(matching_corners == 3, col("count"))).alias("inside"),
            F.sum(matching_corners * col("count")).alias("corners"),
        )
        .select(name, "triangles", "inside", expected.alias("expected_inside"))
        .withColumn("lift", col("inside") / col("expected_inside"))
    )


def traffic_by_support(graph: Graph, traffic: DataFrame) -> DataFrame:
    """Return ``band, edges, active_edges, traffic, active_share`` per power-of-two support bucket.

    ``traffic`` holds a ``weight`` for some edges ``a, b``. Edges not in the graph are ignored.
    """
    return (
        edge_support(graph)
        .join(traffic, ["a", "b"], "left")
        .groupBy(floor_power_of_two("support").alias("band"))
        .agg(
            F.count("*").alias("edges"),
            F.count("weight").alias("active_edges"),
            total("weight").alias("traffic"),
        )
        .withColumn("active_share", col("active_edges") / col("edges"))
    )


def sample_coverage(graph: Graph, sampled_pairs: DataFrame) -> DataFrame:
    """Measure how well a sample, such as a crawl, covers each power-of-two degree bucket.

    Returns ``band, vertices, seen_vertices, edge_recall, triangle_recall, mean_lcc`` and
    ``mean_seen_lcc``, which is computed from the sampled vertices and edges only.
    """
    sampled_edges = graph.edges.join(
        undirected_edges(sampled_pairs), ["a", "b"], "semi"
    )
    sample_stats = local_clustering(Graph(sampled_edges)).select(
        "vertex",
        col("degree").alias("seen_degree"),
        col("tc").alias("seen_tc"),
        lcc_fraction().alias("seen_lcc"),
    )
    return (
        local_clustering(graph)
        .join(sample_stats, "vertex", "left")
        .groupBy(floor_power_of_two("degree").alias("band"))
        .agg(
            F.count("*").alias("vertices"),
            F.count("seen_degree").alias("seen_vertices"),
            (total("seen_degree") / F.sum("degree")).alias("edge_recall"),
            try_divide(total("seen_tc"), F.sum("tc")).alias("triangle_recall"),
            avg(lcc_fraction()).alias("mean_lcc"),
            avg("seen_lcc").alias("mean_seen_lcc"),
        )
    )
