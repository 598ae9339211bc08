"""Clean and deduplicate raw pairs into edge tables.

*Pairs* are directed rows ``(src, dst)`` and may contain nulls and duplicates. *Edges* are distinct,
undirected rows ``(a, b)`` with ``a <= b``. *Arcs* are edges expanded to one row per endpoint,
``(vertex, neighbor)``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_distinct,
    explode,
    lit,
    when,
)

from tightknit.functions.columns import edge_key, explode_rows


def complete_pairs(pairs: DataFrame, self_loops: bool = True) -> DataFrame:
    """Drop rows with a null endpoint, optionally drop self-loops, and cast endpoints to bigint."""
    src, dst = col("src"), col("dst")
    valid = pairs.filter(
        src.isNotNull() & dst.isNotNull() if self_loops else src != dst
    )
    return valid.withColumns({"src": src.cast("bigint"), "dst": dst.cast("bigint")})


def distinct_pairs(pairs: DataFrame, self_loops: bool = True) -> DataFrame:
    """Return the deduplicated directed pairs ``(src, dst)``."""
    return complete_pairs(pairs, self_loops).select("src", "dst").distinct()


def undirected_edges(
    pairs: DataFrame,
    *agg_exprs: Column,
    self_loops: bool = True,
    scope: Sequence[str] = ()
) -> DataFrame:
    """Return one row per edge ``(a, b)`` and ``scope``, aggregating its rows with ``agg_exprs``."""
    valid = complete_pairs(pairs, self_loops)
    keys = [*scope, *edge_key("src", "dst")]
    return (
        valid.groupBy(*keys).agg(*agg_exprs)
        if agg_exprs
        else valid.select(*keys).distinct()
    )


def edges_with_directions(
    pairs: DataFrame, self_loops: bool = False, scope: Sequence[str] = ()
) -> DataFrame:
    """Return edges with ``a_to_b`` and ``b_to_a`` flags for the directions found in the input."""
    return undirected_edges(
        pairs,
        bool_or(col("src") <= col("dst")).alias("a_to_b"),
        bool_or(col("src") >= col("dst")).alias("b_to_a"),
        self_loops=self_loops,
        scope=scope,
    )


def mutual_edges(directed_edges: DataFrame) -> DataFrame:
    """Return the edges from :func:`edges_with_directions` that occur in both directions."""
    return directed_edges.filter(col("a_to_b") & col("b_to_a")).select("a", "b")


def symmetrize(pairs: DataFrame) -> DataFrame:
    """Return every distinct pair and its reverse; ``added`` flags those missing from the input."""
    both_directions = edges_with_directions(pairs, self_loops=True).select(
        explode_rows(
            {"src": "a", "dst": "b", "given": "a_to_b", "reversed": lit(False)},
            {"src": "b", "dst": "a", "given": "b_to_a", "reversed": lit(True)},
        )
    )
    deduplicated = both_directions.filter(~col("reversed") | (col("src") != col("dst")))
    return deduplicated.select("src", "dst", (~col("given")).alias("added"))


def arcs(edges: DataFrame) -> DataFrame:
    """Explode edges into one arc per endpoint, keeping other columns; a self-loop gives one arc."""
    attribute_cols = [name for name in edges.columns if name not in ("a", "b")]
    a, b = col("a"), col("b")
    endpoints = when(a == b, array(a)).otherwise(array(a, b))
    neighbor = when(col("vertex") == a, b).otherwise(a)
    return edges.withColumn("vertex", explode(endpoints)).select(
        "vertex", neighbor.alias("neighbor"), *attribute_cols
    )


def directed_arcs(directed_edges: DataFrame) -> DataFrame:
    """Return the arcs of :func:`edges_with_directions` with ``outgoing`` and ``incoming`` flags."""
    a_to_b, b_to_a = col("a_to_b"), col("b_to_a")
    vertex_is_a = col("vertex") <= col("neighbor")
    flags = {
        "outgoing": when(vertex_is_a, a_to_b).otherwise(b_to_a),
        "incoming": when(vertex_is_a, b_to_a).otherwise(a_to_b),
    }
    return arcs(directed_edges).withColumns(flags).drop("a_to_b", "b_to_a")


def directed_degrees(
    pairs: DataFrame, weight: Column | None = None, scope: Sequence[str] = ()
) -> DataFrame:
    """Return ``vertex, out_degree, in_degree`` from already distinct pairs, optionally weighted."""
    weight = lit(1) if weight is None else weight
    endpoints = explode_rows(
        {"vertex": "src", "out": weight, "in": lit(0)},
        {"vertex": "dst", "out": lit(0), "in": weight},
    )
    return (
        pairs.select(*scope, endpoints)
        .groupBy(*scope, "vertex")
        .agg(F.sum("out").alias("out_degree"), F.sum("in").alias("in_degree"))
    )


def message_pairs(messages: DataFrame) -> DataFrame:
    """Convert a message log to sender-to-recipient pairs, keeping its other columns."""
    return messages.withColumnsRenamed({"sender": "src", "recipient": "dst"})


def message_edges(messages: DataFrame) -> DataFrame:
    """Return edges ``a, b, weight``, weighted by distinct message count, without self-loops."""
    weight = count_distinct("message_id").alias("weight")
    return undirected_edges(message_pairs(messages), weight, self_loops=False)
