"""Triangle patterns that depend on edge direction.

A *tie* is an edge's direction relative to one of its endpoints: outgoing, incoming or mutual.
Triangles are enumerated once, on the undirected graph, with each edge labelled by its tie.
"""

from collections.abc import Iterator, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from tightknit.functions.coefficients import count_ordered_pairs, count_unordered_pairs
from tightknit.functions.columns import explode_rows, safe_divide, total
from tightknit.operators.edges import edges_with_directions
from tightknit.operators.graph import Graph
from tightknit.operators.triangles import CORNERS, labelled_triangles
from tightknit.plans.literals import literal_table

OUT, IN, MUTUAL = TIES = 1, 2, 3

# Standard triad census codes for open triads, keyed by the two ties at the centre vertex.
OPEN_TRIADS = {
    (OUT, OUT): "021D",
    (OUT, IN): "021C",
    (OUT, MUTUAL): "111U",
    (IN, IN): "021U",
    (IN, MUTUAL): "111D",
    (MUTUAL, MUTUAL): "201",
}
PATTERNS = ("cycles", "middleman", "inward", "outward")

_REVERSED_TIE = {OUT: IN, IN: OUT, MUTUAL: MUTUAL}
_CORNER_ORDERINGS = (("v", "u", "w"), ("u", "v", "w"), ("w", "v", "u"))


def triad_census(pairs: DataFrame) -> DataFrame:
    """Return ``triad_type, triads`` for the thirteen connected triad types.

    Open triads are never enumerated, because their number is quadratic in a hub's degree. They are
    counted as all pairs of ties at each vertex, minus the three pairs that each triangle closes.
    """
    graph = Graph(edges_with_directions(pairs))
    wedge_aggs = []
    for (tie_a, tie_b), triad_type in OPEN_TRIADS.items():
        count_a = col(f"ties_{tie_a}")
        count_b = col(f"ties_{tie_b}")
        pair_count = (
            count_unordered_pairs(count_a) if tie_a == tie_b else count_a * count_b
        )
        wedge_aggs.append(total(pair_count).alias(triad_type))
    wedge_counts = (
        _tie_counts(graph).agg(*wedge_aggs).unpivot([], None, "triad_type", "triads")
    )

    adjustments = literal_table(
        graph.spark,
        _triad_adjustments(),
        "vu int, vw int, uw int, triad_type string, step int",
    )
    triangle_counts = _triangles_with_ties(graph).groupBy("vu", "vw", "uw").count()
    corrections = adjustments.join(triangle_counts, ["vu", "vw", "uw"], "left").select(
        "triad_type", col("step") * col("count")
    )
    return (
        wedge_counts.union(corrections)
        .groupBy("triad_type")
        .agg(total("triads").alias("triads"))
    )


def directed_clustering_patterns(pairs: DataFrame) -> DataFrame:
    """Return ``vertex, cycles, middleman, inward, outward, coefficient`` (Fagiolo, 2007)."""
    graph = Graph(edges_with_directions(pairs))
    pattern_counts = (
        _triangles_with_ties(graph)
        .select(
            explode_rows(*(_patterns_at(*corners) for corners in _CORNER_ORDERINGS))
        )
        .groupBy("vertex")
        .agg(*(F.sum(pattern).alias(pattern) for pattern in PATTERNS))
    )
    mutual = col(f"ties_{MUTUAL}")
    degree = col(f"ties_{OUT}") + col(f"ties_{IN}") + 2 * mutual
    coefficient = safe_divide(
        sum(map(col, PATTERNS)), count_ordered_pairs(degree) - 2 * mutual
    )
    return (
        _tie_counts(graph)
        .join(pattern_counts, "vertex", "left")
        .fillna(0, PATTERNS)
        .select("vertex", *PATTERNS, coefficient.alias("coefficient"))
    )


def directed_cycles(pairs: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return ``x, y, z`` for one rotation of each cycle ``x -> y -> z -> x`` within a ``scope``."""
    graph = Graph(edges_with_directions(pairs, scope=scope), scope)
    orientations = [
        {
            "x": x,
            "y": y,
            "z": z,
            "links": _arc_indicator(x, y) + _arc_indicator(y, z) + _arc_indicator(z, x),
        }
        for x, y, z in (("v", "u", "w"), ("v", "w", "u"))
    ]
    candidate_cycles = _triangles_with_ties(graph).select(
        *scope, explode_rows(*orientations)
    )
    return candidate_cycles.filter(col("links") == 3).drop("links")


def _edge_tie(vertex_col: str, neighbor_col: str) -> Column:
    """Derive an edge's tie from its direction flags, relative to the endpoint ``vertex_col``."""
    a_to_b = col("a_to_b").cast("int")
    b_to_a = col("b_to_a").cast("int")
    vertex_is_a = col(vertex_col) < col(neighbor_col)
    return when(vertex_is_a, OUT * a_to_b + IN * b_to_a).otherwise(
        OUT * b_to_a + IN * a_to_b
    )


def _tie_counts(graph: Graph) -> DataFrame:
    ties = graph.arcs.withColumn("tie", _edge_tie("vertex", "neighbor"))
    return ties.groupBy("vertex").agg(
        *(count_if(col("tie") == tie).alias(f"ties_{tie}") for tie in TIES)
    )


def _triangles_with_ties(graph: Graph) -> DataFrame:
    return labelled_triangles(graph, _edge_tie("v", "u"))


def _arc_indicator(source: str, target: str) -> Column:
    """Return 1 if a tie-labelled triangle has an arc from ``source`` to ``target``, else 0."""
    if CORNERS.index(source) < CORNERS.index(target):
        return (col(source + target) != IN).cast("int")
    return (col(target + source) != OUT).cast("int")


def _triad_adjustments() -> Iterator[tuple[int, int, int, str, int]]:
    """Yield count deltas per tie combination: +1 for its closed triad, -1 for each open triad."""
    reverse = _REVERSED_TIE
    for vu, vw, uw in product(TIES, repeat=3):
        corner_ties = ((vu, vw), (reverse[vu], uw), (reverse[vw], reverse[uw]))
        open_triads = [OPEN_TRIADS[min(ties), max(ties)] for ties in corner_ties]
        yield vu, vw, uw, _closed_triad((vu, vw, uw).count(MUTUAL), open_triads), 1
        yield from ((vu, vw, uw, triad_type, -1) for triad_type in open_triads)


def _closed_triad(mutual_count: int, open_triads: Sequence[str]) -> str:
    """Return a triangle's triad code from its mutual edge count and each corner's open triad."""
    has_source = "021D" in open_triads
    has_sink = "021U" in open_triads
    if mutual_count == 0:
        return "030T" if has_source else "030C"
    if mutual_count == 1:
        return "120D" if has_source else "120U" if has_sink else "120C"
    return "210" if mutual_count == 2 else "300"


def _patterns_at(vertex: str, x: str, y: str) -> dict[str, Column]:
    to_x = _arc_indicator(vertex, x)
    to_y = _arc_indicator(vertex, y)
    from_x = _arc_indicator(x, vertex)
    from_y = _arc_indicator(y, vertex)
    x_to_y = _arc_indicator(x, y)
    y_to_x = _arc_indicator(y, x)
    return {
        "vertex": col(vertex),
        "cycles": to_x * x_to_y * from_y + to_y * y_to_x * from_x,
        "middleman": from_x * to_y * x_to_y + from_y * to_x * y_to_x,
        "inward": from_x * from_y * (x_to_y + y_to_x),
        "outward": to_x * to_y * (x_to_y + y_to_x),
    }
