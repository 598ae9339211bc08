"""Estimate the number of vertex pairs within a few hops of each other.

This is the sum, over all vertices, of the number of other vertices each one reaches. An accurate
cardinality sketch would take about a kilobyte per vertex, sent along every edge at every hop.
The work is therefore split into two much cheaper steps:

1. A four-value MinHash sketch approximates the reach of every vertex (Cohen, 1997).
2. Sources are sampled in proportion to that approximation, and their exact reach is computed by a
   single multi-source breadth-first search that uses one bit per source.

The approximate total is then scaled by the ratio of exact to approximate reach in the sample.
Weighted sampling keeps this accurate even when a small part of the graph holds most of the pairs.
If every vertex is a source, the result is exact.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, lit, log1p

from tightknit.functions.draws import uniform
from tightknit.operators.graph import Graph
from tightknit.operators.spreading import PropagationSpec
from tightknit.plans.blocks import Blocks
from tightknit.plans.literals import literal_table
from tightknit.plans.scratch import materialize, scratch_scope

_SKETCH_COLUMNS = [f"least_{index}" for index in range(4)]
_WORD_BITS = 64
_BLOCK_EDGES = 1_000_000
_UNPACKED_ROWS = 10_000


def estimate_reachable_pairs(
    graph: Graph, max_hops: int = 6, num_sources: int = 1024, seed: int = 0
) -> DataFrame:
    """Estimate the number of ordered vertex pairs within each hop count, assuming no self-loops.

    Returns ``hops, n, pairs_estimate``. The relative error is about ``1 / sqrt(num_sources)``, and
    the one-hop count is exact.
    """
    n = graph.vertices.count
    pair_counts = np.zeros(max_hops)
    if n:
        with scratch_scope(graph.spark):
            pair_counts = _estimate(graph, max_hops, num_sources, seed)
    pair_counts[0] = graph.vertices.rows
    clamped = np.maximum.accumulate(pair_counts).clip(max=float(n * (n - 1)))
    rows = [
        (hops, n, estimate) for hops, estimate in enumerate(clamped.tolist(), start=1)
    ]
    return literal_table(graph.spark, rows, "hops int, n bigint, pairs_estimate double")


def _estimate(graph: Graph, max_hops: int, num_sources: int, seed: int) -> np.ndarray:
    reach_cols = [f"reach_{hops}" for hops in range(1, max_hops + 1)]
    blocks = Blocks(graph.upward.select("v", "u"), graph.edge_count, _BLOCK_EDGES)
    approx = _approximate_reach(graph, blocks, reach_cols, seed)
    totals = approx.agg(*(F.sum(name).cast("double") for name in reach_cols)).first()

    # Priority sampling (Duffield, Lund and Thorup, 2007): the highest priority outside the sample
    # is the threshold that determines the sampling weights.
    importance = sum(col(name) / total for name, total in zip(reach_cols, totals))
    top_vertices = (
        approx.select("vertex", *(col(name).cast("double") for name in reach_cols))
        .withColumn("importance", importance)
        .withColumn("priority", col("importance") / (1 - uniform(seed, "vertex")))
        .orderBy(desc("priority"), "vertex")
        .limit(num_sources + 1)
        .toPandas()
    )
    threshold = (
        top_vertices.priority.iloc[num_sources]
        if len(top_vertices) > num_sources
        else 0.0
    )
    sample = top_vertices.head(num_sources)
    weights = np.maximum(threshold / sample.importance.to_numpy(), 1.0)
    exact = _exact_reach(graph, blocks, sample.vertex, max_hops)
    return (
        weights @ exact * (np.array(totals) / (weights @ sample[reach_cols].to_numpy()))
    )


def _approximate_reach(
    graph: Graph, blocks: Blocks, reach_cols: Sequence[str], seed: int
) -> DataFrame:
    """Return each ``vertex`` with its approximate reach per hop count in ``reach_cols``.

    The minimum of ``r`` exponential variates has mean ``1 / r``. Each iteration extends the sketch
    by one hop by merging the neighbours' minima. Estimates are integers, so their sums are
    deterministic.
    """
    variates = [
        (-log1p(-uniform(seed, "vertex", lit(name)))).alias(name)
        for name in _SKETCH_COLUMNS
    ]
    columns = ["vertex", *reach_cols]
    n = graph.vertices.count

    def estimate_reach(minima: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore"):
            return np.ceil(np.minimum(len(_SKETCH_COLUMNS) / sum(minima.T), n)).astype(
                np.int64
            )

    def build_table(vertices: np.ndarray, reach_by_hop: list[np.ndarray]) -> pa.Table:
        return pa.table([vertices, *reach_by_hop], names=columns)

    schema = ", ".join(f"{name} bigint" for name in columns)
    spec = PropagationSpec(
        _SKETCH_COLUMNS,
        np.minimum,
        np.float64("inf"),
        estimate_reach,
        build_table,
        schema,
    )
    approx = materialize(
        spec.run(blocks, graph.degrees.select("vertex", *variates), len(reach_cols))
    )
    return approx.select(
        "vertex", *(ceil(c).cast("decimal(28,0)").alias(c) for c in reach_cols)
    )


def _exact_reach(
    graph: Graph, blocks: Blocks, sources: pd.Series, max_hops: int
) -> np.ndarray:
    """Count the other vertices each source reaches, with a row per source and a column per hop."""
    num_words = -(-len(sources) // _WORD_BITS)
    word_cols = [f"word_{index}" for index in range(num_words)]
    source_masks = np.packbits(
        np.eye(len(sources), num_words * _WORD_BITS, dtype=bool), axis=1
    )
    initial_values = graph.spark.createDataFrame(
        pa.table(
            [sources, *source_masks.view(np.int64).T], names=["vertex", *word_cols]
        )
    )

    def count_bits(values: np.ndarray) -> np.ndarray:
        chunks = np.array_split(
            values.view(np.uint8), len(values) // _UNPACKED_ROWS + 1
        )
        return sum(
            np.unpackbits(chunk, axis=1).sum(axis=0, dtype=np.int64) for chunk in chunks
        )

    def build_table(_vertices: np.ndarray, counts: list[np.ndarray]) -> pa.Table:
        hop, bit = np.indices(np.shape(counts), np.int32).reshape(2, -1)
        return pa.table({"bit": bit, "hop": hop, "reached": np.concatenate(counts)})

    schema = "bit int, hop int, reached bigint"
    # Only one row per source and hop is collected to the driver.
    reach_counts = (
        PropagationSpec(
            word_cols, np.bitwise_or, np.int64(0), count_bits, build_table, schema
        )
        .run(blocks, initial_values, max_hops)
        .where(col("bit") < len(sources))
        .groupBy("bit", "hop")
        .agg((F.sum("reached") - 1).alias("others"))
        .toPandas()
    )
    return reach_counts.pivot(index="bit", columns="hop", values="others").to_numpy()
