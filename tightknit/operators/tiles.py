"""Join long forward adjacency lists without replicating each list to all of its entries.

Vertices are hash-partitioned into colours. Each pair of colours defines a *tile*, whose task holds
the edges between them (Suri and Vassilvitskii, 2011). A tile receives only the list entries of its
two colours, so an entry is shuffled once per colour rather than once per preceding entry.
"""

from itertools import combinations_with_replacement
from math import ceil, sqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, expr, get, inline, size

from tightknit.functions.coefficients import count_unordered_pairs
from tightknit.functions.columns import evaluate_once, explode_rows, total
from tightknit.operators.graph import Graph, RankedGraph
from tightknit.plans.blocks import bucket_keys
from tightknit.plans.lookups import VALUE_BYTES, fits_broadcast

# Lets rows already partitioned by tile be joined on tile and vertex without another shuffle.
TILE_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

_TILE_EDGES = 16_000_000
# Tiling adds lookups, so it must reduce the number of shuffled ids by at least this factor.
_MIN_SAVING_FACTOR = 2


def colours_needed(graph: RankedGraph) -> int:
    """Return the number of colours needed for tiles to fit in a task and use all cores.

    Returns 0 if tiling is not worthwhile.
    """
    num_edges = graph.vertices.rows // 2
    can_broadcast = fits_broadcast(
        graph.forward, graph.vertices.count, num_edges * VALUE_BYTES
    )
    if can_broadcast or not isinstance(graph, Graph):
        return 0
    num_tiles = max(
        num_edges / _TILE_EDGES, graph.spark.sparkContext.defaultParallelism
    )
    num_colours = ceil(sqrt(2 * num_tiles))
    list_size = size("higher").cast("bigint")
    num_candidates = graph.forward.agg(total(count_unordered_pairs(list_size))).first()[
        0
    ]
    return (
        num_colours
        if num_candidates > _MIN_SAVING_FACTOR * num_colours * num_edges
        else 0
    )


def join_lists_by_tile(graph: RankedGraph, num_colours: int) -> DataFrame:
    """Join the forward lists of each edge's endpoints, split by colour.

    Returns ``v, u, candidates, higher`` per edge and colour, with that colour's entries from both
    lists.
    """
    colour_pairs = list(combinations_with_replacement(range(num_colours), 2))
    keys = bucket_keys(graph.spark, len(colour_pairs))
    tiles_sql = ", ".join(
        f"struct({key}, {i}, {j})" for key, (i, j) in zip(keys, colour_pairs)
    )
    vertex_colour = f"pmod(xxhash64(v), {num_colours})"
    colour_filter = f"filter(higher, w -> pmod(xxhash64(w), {num_colours}) = colour)"
    sublists = expr(
        f"transform(sequence(0, {num_colours - 1}), colour -> {colour_filter})"
    )
    tiled = (
        graph.forward.withColumn("parts", evaluate_once(sublists))
        .select("*", inline(expr(f"array({tiles_sql})")).alias("tile", "i", "j"))
        .withColumns({"one": get("parts", "i"), "other": get("parts", "j")})
    )
    opposite_sublist = expr(f"if({vertex_colour} = i, other, one)")
    build_side = (
        tiled.filter(f"{vertex_colour} IN (i, j)")
        .select(
            *graph.scope, "tile", col("v").alias("u"), opposite_sublist.alias("higher")
        )
        .filter(size("higher") > 0)
        .repartition(len(colour_pairs), "tile")
    )
    both_directions = explode_rows(
        {"entries": "one", "candidates": coalesce("other", "one")},
        {"entries": "other", "candidates": "one"},
    )
    probe_side = (
        tiled.filter((size("one") > 0) & (size("other") > 0))
        .select(
            *graph.scope, "tile", "v", "one", expr("if(i != j, other, NULL) AS other")
        )
        .repartition(len(colour_pairs), "tile")
        .select(*graph.scope, "tile", "v", both_directions)
        .select(*graph.scope, "tile", "v", "candidates", explode("entries").alias("u"))
    )
    return probe_side.join(
        build_side.hint("shuffle_hash"), ["tile", *graph.scope, "u"]
    ).drop("tile")
