"""Counting and enumeration of cliques with more than three vertices."""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, size, sort_array

from tightknit.functions.columns import safe_divide
from tightknit.operators.graph import Graph
from tightknit.operators.triangles import (
    closed_edges,
    corner_credits,
    intersect_forward,
    split_lists,
)
from tightknit.plans.scratch import materialize

_IDS_PER_BATCH = 100_000


def four_clique_counts(graph: Graph) -> DataFrame:
    """Return ``vertex, degree, tc, cliques, coefficient`` for each vertex that is in a triangle.

    The intersection step that extends edges to triangles is repeated to find four-cliques.
    ``coefficient`` is the fraction of a vertex's (triangle, other neighbour) pairs that form one.
    """
    triangle_lists = materialize(closed_edges(graph))
    clique_lists = intersect_forward(
        graph, split_lists(triangle_lists, "common", "w"), "w"
    )
    triangle_counts = corner_credits(triangle_lists, ["v", "u"]).withColumnRenamed(
        "credit", "tc"
    )
    clique_counts = corner_credits(clique_lists, ["v", "u", "w"]).withColumnRenamed(
        "credit", "cliques"
    )
    counts = (
        triangle_counts.unionByName(clique_counts, allowMissingColumns=True)
        .groupBy("vertex")
        .agg(F.sum("tc").alias("tc"), F.sum("cliques").alias("cliques"))
        .fillna(0, ["cliques"])
    )
    candidate_count = (col("degree") - 2) * col("tc").cast("double")
    coefficient = safe_divide(3 * col("cliques"), candidate_count)
    return graph.degrees.join(counts, "vertex").withColumn("coefficient", coefficient)


def maximal_cliques(graph: Graph, min_size: int = 4) -> DataFrame:
    """Return ``members, member_count`` for each maximal clique of at least ``min_size`` vertices.

    Each vertex searches only its higher-ranked neighbours, which are few even for a hub. This also
    finds cliques that a lower-ranked vertex could extend. The highest-ranked such vertex emits the
    same clique as its ``tail``, so an anti-join on the tails removes exactly the non-maximal ones.
    """
    if min_size < 3:
        raise ValueError(
            "cliques are grown from triangles, so min_size must be at least 3"
        )
    neighborhoods = closed_edges(graph).repartition("v").sortWithinPartitions("v")
    search = _clique_search(min_size - 1)
    candidates = materialize(
        neighborhoods.mapInArrow(search, "v bigint, tail array<bigint>")
    )
    cliques = candidates.select(
        sort_array(array_append("tail", col("v"))).alias("members")
    )
    non_maximal = candidates.select(sort_array("tail").alias("members")).distinct()
    return cliques.join(non_maximal, "members", "anti").withColumn(
        "member_count", size("members")
    )


def _clique_search(
    min_size: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that finds the maximal cliques in each ``v``'s neighbourhood.

    Input rows are ``v, u, common`` and must be sorted by ``v``. The function holds one
    neighbourhood in memory at a time, as bitsets, and streams out cliques as it finds them.
    """

    def iter_set_bits(bits: int) -> Iterator[int]:
        while bits:
            yield (index := bits.bit_length() - 1)
            bits ^= 1 << index

    def bron_kerbosch(adjacency: list[int]) -> Iterator[int]:
        """Run Bron-Kerbosch with pivoting, using an explicit stack to avoid the recursion limit."""
        stack = [(0, (1 << len(adjacency)) - 1, 0)]
        while stack:
            clique, candidates, excluded = stack.pop()
            if (clique | candidates).bit_count() < min_size:
                continue
            # A candidate adjacent to all others is in every clique of this branch, so add it now.
            for vertex in iter_set_bits(candidates):
                if candidates & ~adjacency[vertex] == 1 << vertex:
                    clique, candidates = clique | 1 << vertex, candidates ^ 1 << vertex
                    excluded &= adjacency[vertex]
            if not candidates | excluded:
                yield clique
                continue
            pivot_neighbors = (
                candidates & adjacency[pivot]
                for pivot in iter_set_bits(candidates | excluded)
            )
            for vertex in iter_set_bits(
                candidates & ~max(pivot_neighbors, key=int.bit_count)
            ):
                neighbors = adjacency[vertex]
                stack.append(
                    (clique | 1 << vertex, candidates & neighbors, excluded & neighbors)
                )
                candidates, excluded = candidates ^ 1 << vertex, excluded | 1 << vertex

    def find_cliques(
        sources: Sequence[int], target_lists: Sequence[np.ndarray]
    ) -> Iterator[np.ndarray]:
        endpoints = np.concatenate(
            [np.repeat(sources, [len(ids) for ids in target_lists]), *target_lists]
        )
        ids, rows = np.unique(endpoints, return_inverse=True)
        columns = np.roll(rows, len(rows) // 2)
        matrix = np.zeros((len(ids), len(ids) // 8 + 1), np.uint8)
        np.bitwise_or.at(
            matrix, (rows, columns // 8), (1 << columns % 8).astype(np.uint8)
        )
        for clique in bron_kerbosch([int.from_bytes(row, "little") for row in matrix]):
            yield ids[list(iter_set_bits(clique))]

    def iter_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        for batch in batches:
            target_lists = batch["common"].to_numpy(zero_copy_only=False)
            yield from zip(batch["v"].to_pylist(), batch["u"].to_pylist(), target_lists)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, id_count = [], 0
        for vertex, rows in groupby(iter_rows(batches), itemgetter(0)):
            _, sources, target_lists = zip(*rows)
            for tail in (
                find_cliques(sources, target_lists)
                if len(sources) >= min_size - 1
                else ()
            ):
                buffer.append({"v": vertex, "tail": tail})
                if (id_count := id_count + len(tail)) >= _IDS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffer)
                    buffer, id_count = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    return search_partition
