"""Enumerate and count triangles by intersecting forward adjacency lists.

For each entry ``u`` in ``v``'s forward list, the entries after it are the *candidates* that could
close a triangle on the edge ``(v, u)``. A single join matches them with ``u``'s forward list, and
the intersection gives the third corners. Wedges (two-edge paths) are never materialized as rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    broadcast,
    col,
    concat,
    element_at,
    explode,
    get,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    when,
)

from tightknit.functions.columns import ColumnOrName, to_column, evaluate_once, total
from tightknit.operators.graph import RankedGraph
from tightknit.operators.tiles import TILE_JOIN_CONF, colours_needed, join_lists_by_tile
from tightknit.plans.scratch import materialize
from tightknit.session import temporary_settings

CORNERS = ("v", "u", "w")


def candidates(graph: RankedGraph) -> DataFrame:
    """Return ``v, u, candidates``: the non-empty list of ``v``'s neighbours ranked above ``u``."""
    return split_lists(graph.forward, "higher", "u")


def closed_edges(graph: RankedGraph) -> DataFrame:
    """Return ``v, u, common``: each triangle's lowest-ranked edge with all vertices closing it."""
    open_edges = candidates(graph)
    hot_lists = graph.busy_forward
    if hot_lists is None:
        return intersect_forward(graph, open_edges, "u")
    joined = open_edges.join(
        broadcast(hot_lists.withColumnRenamed("v", "u")), [*graph.scope, "u"], "left"
    )
    non_hot = intersect_forward(
        graph, joined.filter(isnull("higher")).drop("higher"), "u"
    )
    return non_hot.unionByName(
        _intersect_candidates(joined.filter(isnotnull("higher")))
    )


def triangles(graph: RankedGraph) -> DataFrame:
    """Return one ``v, u, w`` row per triangle, with its corners in ascending rank order."""
    return closed_edges(graph).select(
        *graph.scope, "v", "u", explode("common").alias("w")
    )


def labelled_triangles(graph: RankedGraph, label: ColumnOrName) -> DataFrame:
    """Return ``v, u, w, vu, vw, uw``: every triangle with the labels of its three edges.

    ``label`` is an expression over the graph's oriented edges. Labels are stored with the forward
    lists, which avoids joining the triangles to the edge table three times.
    """
    forward_lists = graph.labelled_forward(to_column(label))
    open_edges = _explode_entries(forward_lists, "higher", "u").select(
        *graph.scope,
        "v",
        "u",
        get("labels", "index").alias("vu"),
        _slice_after_index("higher").alias("candidates"),
        _slice_after_index("labels").alias("candidate_labels"),
    )
    joined = graph.join_lists(open_edges, forward_lists, "u")
    return joined.withColumn("w", explode(_closing_corners())).select(
        *graph.scope,
        *CORNERS,
        "vu",
        _lookup_label("w", "candidates", "candidate_labels").alias("vw"),
        _lookup_label("w", "higher", "labels").alias("uw"),
    )


def indexed_forward_lists(graph: RankedGraph) -> DataFrame:
    """Return ``v, higher, first``: forward lists with consecutive edge ids starting at ``first``."""
    entries = graph.forward.select("*", posexplode("higher").alias("index", "u"))
    indexed = entries.withColumn("first", monotonically_increasing_id())
    return materialize(indexed.filter(col("index") == 0).drop("index", "u"))


def triangle_edge_ids(graph: RankedGraph, forward_lists: DataFrame) -> DataFrame:
    """Return ``vu, vw, uw``: each triangle's edge ids from :func:`indexed_forward_lists`.

    An edge's id is derived from its position in its list, so the lists need no labels.
    """
    open_edges = _explode_entries(forward_lists, "higher", "u").select(
        *graph.scope,
        "u",
        (col("first") + col("index")).alias("vu"),
        _slice_after_index("higher").alias("candidates"),
    )
    joined = graph.join_lists(open_edges, forward_lists, "u").withColumn(
        "w", explode(_closing_corners())
    )
    vw = col("vu") + array_position("candidates", col("w"))
    uw = col("first") + array_position("higher", col("w")) - 1
    return joined.select("vu", vw.alias("vw"), uw.alias("uw"))


def triangle_corners(triangles_df: DataFrame) -> DataFrame:
    """Explode each triangle into three rows, one per corner ``vertex``."""
    return triangles_df.withColumn("vertex", explode(array(*CORNERS)))


def sorted_corners(*corners: str) -> list[Column]:
    """Sort three corners into columns ``a < b < c``, a canonical key independent of degree."""
    sorted_ids = sort_array(array(*corners))
    return [sorted_ids[index].alias(name) for index, name in enumerate("abc")]


def vertex_triangle_counts(graph: RankedGraph) -> DataFrame:
    """Return the triangle count ``tc`` for each ``vertex`` in at least one triangle."""

    def count_by_vertex(closed: DataFrame) -> DataFrame:
        partial_counts = corner_credits(closed, ["v", "u"], graph.scope)
        return partial_counts.groupBy(*graph.scope, "vertex").agg(
            F.sum("credit").alias("tc")
        )

    if num_colours := colours_needed(graph):
        with temporary_settings(graph.spark, TILE_JOIN_CONF):
            return materialize(
                count_by_vertex(
                    _intersect_candidates(join_lists_by_tile(graph, num_colours))
                )
            )
    return count_by_vertex(closed_edges(graph))


def triangle_count(graph: RankedGraph) -> DataFrame:
    """Return the number of ``triangles`` in one row, or one row per scope that has a triangle."""
    return (
        closed_edges(graph)
        .groupBy(*graph.scope)
        .agg(total(size("common")).alias("triangles"))
    )


def split_lists(df: DataFrame, list_col: str, entry_col: str) -> DataFrame:
    """Explode all but the last entry of a ranked list, with the later entries as ``candidates``."""
    exploded = _explode_entries(df, list_col, entry_col).withColumn(
        "candidates", _slice_after_index(list_col)
    )
    return exploded.drop(list_col, "index")


def intersect_forward(graph: RankedGraph, df: DataFrame, vertex_col: str) -> DataFrame:
    """Intersect ``candidates`` with the forward list of ``vertex_col`` to produce ``common``.

    Rows with an empty intersection are dropped.
    """
    return _intersect_candidates(graph.join_lists(df, graph.forward, vertex_col))


def corner_credits(
    df: DataFrame, shared_cols: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``vertex, credit``: partial clique counts for each vertex.

    Each clique consists of the vertices in ``shared_cols`` plus one element of ``common``. A shared
    vertex gets a single row for all of these cliques rather than one row per clique.
    """
    corners = posexplode(concat(array(*shared_cols), "common")).alias("index", "vertex")
    credit = when(col("index") < len(shared_cols), col("cliques")).otherwise(1)
    return (
        df.withColumn("cliques", size("common"))
        .select(*keep_cols, "cliques", corners)
        .select(*keep_cols, "vertex", credit.alias("credit"))
    )


def _intersect_candidates(df: DataFrame) -> DataFrame:
    common = evaluate_once(_closing_corners())
    return (
        df.withColumn("common", common)
        .filter(size("common") > 0)
        .drop("candidates", "higher")
    )


def _closing_corners() -> Column:
    # Both lists are in rank order. Spark hashes the second, which is the shorter on average.
    return array_intersect("higher", "candidates")


def _explode_entries(df: DataFrame, list_col: str, entry_col: str) -> DataFrame:
    all_but_last = F.slice(list_col, 1, size(list_col) - 1)
    return df.select("*", posexplode(all_but_last).alias("index", entry_col))


def _slice_after_index(list_col: str) -> Column:
    return F.slice(list_col, col("index") + 2, size(list_col))


def _lookup_label(vertex_col: str, ids_col: str, labels_col: str) -> Column:
    return element_at(labels_col, array_position(ids_col, col(vertex_col)).cast("int"))
