"""Adjacency list representations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    sort_array,
    struct,
)

from tightknit.functions.coefficients import count_unordered_pairs
from tightknit.functions.columns import int_div
from tightknit.operators.edges import complete_pairs
from tightknit.operators.graph import RankedGraph
from tightknit.plans.ranking import with_row_number_in_group
from tightknit.plans.skew import HotKeys

PAGE_SIZE = 4096


def neighbor_pages(pairs: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return ``vertex, page, neighbors``: each source's distinct targets, ascending and paginated.

    Each row holds at most ``page_size`` ids and a hub's targets are sorted across multiple tasks,
    so this representation scales to any degree.
    """
    targets = _targets(pairs)
    return _pages(targets, HotKeys.of(targets, ["vertex"]), page_size)


def neighbor_lists(pairs: DataFrame) -> DataFrame:
    """Return ``vertex, neighbors``: each source with all its distinct targets in ascending order.

    A hub's list is deduplicated and sorted in pages, which are only concatenated at the end. The
    list must still fit in one row; otherwise, use :func:`neighbor_pages`.
    """
    targets = _targets(pairs)
    hubs = HotKeys.of(targets, ["vertex"])
    is_hub = hubs.pieces(["vertex"]) > 1
    non_hub_lists = (
        targets.filter(~is_hub)
        .groupBy("vertex")
        .agg(sort_array(collect_set("dst")).alias("neighbors"))
    )
    if not hubs:
        return non_hub_lists
    sorted_pages = sort_array(collect_list(struct("page", "neighbors")))
    hub_lists = (
        _pages(targets.filter(is_hub), hubs, PAGE_SIZE)
        .groupBy("vertex")
        .agg(flatten(sorted_pages["neighbors"]).alias("neighbors"))
    )
    return non_hub_lists.unionByName(hub_lists)


def fonl(graph: RankedGraph) -> DataFrame:
    """Return ``vertex, degree, higher``: the filtered ordered neighbour list of every vertex.

    ``higher`` holds the higher-ranked neighbours in ascending rank order, and may be empty.
    """
    forward_lists = graph.forward.withColumnRenamed("v", "vertex")
    return graph.degrees.join(
        forward_lists, [*graph.scope, "vertex"], "left"
    ).withColumn("higher", coalesce("higher", array()))


def forward_wedge_counts(graph: RankedGraph) -> DataFrame:
    """Return ``vertex, higher, wedges``: counts of higher-ranked neighbours and of their pairs.

    The sum of ``wedges`` is an upper bound on the number of ids shuffled by triangle enumeration.
    """
    return (
        graph.oriented.groupBy(*graph.scope, col("v").alias("vertex"))
        .agg(count("*").alias("higher"))
        .withColumn("wedges", count_unordered_pairs("higher"))
    )


def _targets(pairs: DataFrame) -> DataFrame:
    return complete_pairs(pairs).select(col("src").alias("vertex"), "dst")


def _pages(targets: DataFrame, hubs: HotKeys, page_size: int) -> DataFrame:
    return (
        with_row_number_in_group(targets.distinct(), ["vertex"], ["dst"], hubs)
        .groupBy("vertex", int_div(col("place") - 1, page_size).alias("page"))
        .agg(sort_array(collect_list("dst")).alias("neighbors"))
    )
