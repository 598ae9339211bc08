"""Incrementally find the triangles affected by a batch of changed edges."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_contains, broadcast, col, when

from tightknit.functions.columns import ColumnOrName, to_column, edge_key
from tightknit.operators.edges import arcs
from tightknit.operators.triangles import sorted_corners
from tightknit.plans.lookups import KeyProfile, fits_broadcast
from tightknit.plans.scratch import materialize
from tightknit.plans.sieve import BloomFilter
from tightknit.plans.skew import HotKeys


def triangles_with_changed_edges(edges: DataFrame, label: ColumnOrName) -> DataFrame:
    """Return one ``a, b, c, labels`` row per triangle that contains an edge flagged ``changed``.

    ``labels`` holds the values of ``label`` on the three edges, in no particular order.

    Each changed edge is expanded from its lower-degree endpoint, so the cost of an edge to a hub
    depends on the other endpoint's degree. ``edges`` is scanned several times, each time filtered
    by a table no larger than the batch's neighbourhood. For large batches, a Bloom filter drops
    most open wedges before they are materialized.
    """
    edges = edges.filter(col("a") != col("b")).select(
        "a", "b", "changed", to_column(label).alias("label")
    )
    changed_edges = materialize(edges.filter("changed").drop("changed"))
    endpoints = materialize(arcs(changed_edges).select("vertex").distinct())
    if fits_broadcast(endpoints, endpoints.count()):
        endpoints = broadcast(endpoints)
    degrees = materialize(
        arcs(edges).groupBy("vertex").count().join(endpoints, "vertex", "semi")
    )
    endpoint_profile = KeyProfile(degrees, "count")

    a_is_lower = col("count_a") <= col("count_b")
    changed_arcs = materialize(
        endpoint_profile.lookup(changed_edges, degrees, "a", "b").select(
            when(a_is_lower, col("a")).otherwise(col("b")).alias("vertex"),
            when(a_is_lower, col("b")).otherwise(col("a")).alias("far"),
            col("label").alias("first_label"),
        )
    )
    # To avoid duplicates, emit each triangle only from the changed edge opposite the greatest id.
    vertex = col("vertex")
    far = col("far")
    neighbor = col("neighbor")
    neighbors = arcs(edges)
    arc_count = changed_arcs.count()
    is_large_batch = not fits_broadcast(changed_arcs, arc_count)
    if is_large_batch:
        neighbors = BloomFilter(changed_arcs.select("vertex"), arc_count).passed(
            neighbors, "vertex"
        )
    wedges = (
        endpoint_profile.join(neighbors, changed_arcs, "vertex", count=arc_count)
        .filter((neighbor != far) & ~(col("changed") & (far > neighbor)))
        .select(
            "vertex",
            *edge_key("far", "neighbor"),
            "first_label",
            col("label").alias("second_label"),
            (vertex > neighbor).alias("yields"),
        )
    )
    if is_large_batch:
        wedges = BloomFilter(edges.select("a", "b"), edges.count()).passed(
            wedges, "a", "b"
        )
    wedges = materialize(wedges)
    if fits_broadcast(wedges, wedges.count()):
        closed_wedges = edges.join(broadcast(wedges), ["a", "b"])
    else:
        closed_wedges = HotKeys.of(wedges, ["a", "b"]).join(wedges, edges, ["a", "b"])
    return closed_wedges.filter(~(col("changed") & col("yields"))).select(
        *sorted_corners("vertex", "a", "b"),
        array("first_label", "second_label", "label").alias("labels"),
    )


def triangle_changes(edges: DataFrame) -> DataFrame:
    """Return ``a, b, c, step`` for the triangles added (1) or removed (-1) by a batch of changes.

    ``edges`` contains the edges from both before and after the batch. Rows flagged ``changed`` are
    inserts, unless they are also flagged ``deleted``.
    """
    delta = when(col("deleted"), -1).when(col("changed"), 1).otherwise(0)
    has_new, has_deleted = (
        array_contains("labels", value).cast("int") for value in (1, -1)
    )
    return (
        triangles_with_changed_edges(edges, delta)
        .select("a", "b", "c", (has_new - has_deleted).alias("step"))
        .filter(col("step") != 0)
    )
