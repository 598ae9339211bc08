"""Hierarchical community detection with a parallel Louvain method (Blondel et al., 2008).

Within a level, vertices move to the neighbouring community with the highest modularity gain. Moving
all vertices at once would cause oscillation, so only a random half is active in each iteration
(Hamann et al., 2018). Each community is then contracted into one vertex of the next level's graph.
Small levels compute the moves with joins. Large levels compute the same moves on partitioned
blocks, so their arcs are shuffled only once.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial
from itertools import count
from math import inf

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    count_if,
    desc,
    element_at,
    equal_null,
    greatest,
    lit,
    max_by,
    when,
)

from tightknit.functions.coefficients import count_unordered_pairs
from tightknit.functions.columns import edge_key, explode_rows, isin_integers, total
from tightknit.functions.draws import uniform
from tightknit.operators.edges import arcs
from tightknit.operators.graph import Graph
from tightknit.operators.moves import MOVES_SCHEMA, TIE_BREAK, LocalMoveSteps, placement
from tightknit.operators.summaries import transitivity
from tightknit.operators.ties import edge_support
from tightknit.operators.triangles import labelled_triangles
from tightknit.plans.blocks import STATE_SENDER, Blocks
from tightknit.plans.lookups import (
    KeyProfile,
    balanced_join,
    fits_broadcast,
    with_group_totals,
)
from tightknit.plans.scratch import Checkpoint, materialize
from tightknit.plans.skew import hot_key_rows

log = logging.getLogger(__name__)

_BLOCK_ARCS = 2_000_000
# Any vertex outside the top _MAX_HUBS by degree has less than 1 / _MAX_HUBS of the arcs.
_MAX_HUBS = 4096


def modularity_communities(
    graph: Graph, min_gain: float = 0.01, seed: int = 0
) -> DataFrame:
    """Detect communities in a graph without self-loops, with one row per ``level`` and ``vertex``.

    Each edge's weight is 1 plus its triangle count. Level 1 has the finest communities, and each
    further level merges whole communities and increases ``modularity`` by at least ``min_gain``.
    A ``community`` is identified by its smallest vertex ID. Each row also has the
    ``community_size`` and the community's internal ``triangles`` and ``transitivity``.
    """
    weighted = edge_support(graph).select(
        "a", "b", (F.col("support") + 1).alias("weight")
    )
    level = _Level(
        arcs(weighted).union(graph.degrees.select("vertex", "vertex", lit(0)))
    )
    membership, modularities = None, []
    while True:
        communities, expected_gain = level.optimise(min_gain, seed + len(modularities))
        if modularities and expected_gain < min_gain:
            break
        assignment = _label_communities(communities)
        level = level.contract(assignment)
        if modularities and level.modularity < modularities[-1] + min_gain:
            break
        modularities.append(level.modularity)
        log.info(
            "%d communities with modularity %.4f", level.nodes.count, level.modularity
        )
        membership = _add_level(membership, assignment, f"level{len(modularities)}")
    return _with_community_stats(graph, membership, modularities)


class _Level:
    """One level of the Louvain hierarchy, stored as arcs ``vertex, neighbor, weight``.

    Every vertex has a self-loop that holds its internal weight.
    """

    def __init__(self, links: DataFrame):
        self.links = materialize(links)
        loop_weight = total(when(F.col("vertex") == F.col("neighbor"), F.col("weight")))
        self.nodes = KeyProfile.of(
            self.links,
            "vertex",
            F.sum("weight").alias("strength"),
            loop_weight.alias("inside"),
        )
        total_weight, internal_weight, sum_of_squares = self.nodes.sizes.agg(
            total("strength"), total("inside"), total(F.pow("strength", 2))
        ).first()
        self.weight = float(total_weight or 1)
        self.modularity = (
            internal_weight / self.weight - sum_of_squares / self.weight**2
        )

    def optimise(self, min_gain: float, seed: int) -> tuple[DataFrame, float]:
        """Run local moves and return the ``vertex, community`` assignment and the expected gain.

        Each sweep moves one half of the vertices, then the other. Sweeps stop when the expected
        gain is below ``min_gain``, or when the previous sweep did not increase modularity, since
        simultaneous moves can cancel out.
        """
        strengths = self.nodes.sizes.select("vertex", "strength")
        if not fits_broadcast(self.links, self.nodes.rows) and self.nodes.count:
            return self._optimise_in_blocks(strengths, min_gain, seed)
        links = Checkpoint(self.nodes.join(self.links, strengths, "vertex"))

        def move_vertices(iteration: int, assignment: DataFrame) -> DataFrame:
            in_first_half = uniform(seed, "vertex", lit(iteration // 2)) < 0.5
            return self._move(
                links.rows,
                assignment,
                ~in_first_half if iteration % 2 else in_first_half,
            )

        assignment = Checkpoint(strengths.withColumn("community", F.col("vertex")))
        gain = _run_sweeps(assignment, move_vertices, min_gain)
        links.release()
        return assignment.rows, gain

    def contract(self, assignment: DataFrame) -> "_Level":
        """Contract each community into a next-level vertex, relabelling only one arc per edge."""
        vertex = F.col("vertex")
        neighbor = F.col("neighbor")
        canonical_arcs = self.links.filter(vertex <= neighbor)
        endpoints = "community_vertex", "community_neighbor"
        becomes_loop = (vertex != neighbor) & equal_null(*endpoints)
        edges = (
            self.nodes.lookup(canonical_arcs, assignment, "vertex", "neighbor")
            .groupBy(*edge_key(*endpoints))
            .agg(
                F.sum(F.col("weight") * when(becomes_loop, 2).otherwise(1)).alias(
                    "weight"
                )
            )
        )
        return _Level(arcs(edges))

    def _optimise_in_blocks(
        self, strengths: DataFrame, min_gain: float, seed: int
    ) -> tuple[DataFrame, float]:
        hot_keys = self.nodes.sizes.filter(
            F.col("size") > hot_key_rows(strengths.sparkSession)
        )
        hub_rows = (
            hot_keys.orderBy(desc("size")).select("vertex", "strength").take(_MAX_HUBS)
        )
        hubs, hub_strengths = np.array(sorted(hub_rows), np.int64).reshape(-1, 2).T
        steps = LocalMoveSteps(self.weight, hubs, hub_strengths, seed)
        from_hub, to_hub = (
            isin_integers(col, hubs.tolist()) for col in ("vertex", "neighbor")
        )
        non_loop_weight = when(
            F.col("vertex") != F.col("neighbor"), F.col("weight")
        ).otherwise(0)
        block_arcs = self.links.filter(~from_hub | to_hub).withColumn(
            "weight", non_loop_weight
        )
        blocks = Blocks(block_arcs, self.nodes.rows, _BLOCK_ARCS)

        def move_vertices(iteration: int, messages: DataFrame) -> DataFrame:
            updates = blocks.step(blocks.step(messages, steps.total), steps.announce)
            return blocks.step(updates, partial(steps.move, iteration), MOVES_SCHEMA)

        initial_messages = blocks.step(
            blocks.dealt(strengths, "vertex"), steps.introduce
        )
        messages = Checkpoint(blocks.step(initial_messages, steps.begin))
        gain = _run_sweeps(messages, move_vertices, min_gain)
        state_df = messages.rows.filter(F.col("sender") == STATE_SENDER)
        assignment = materialize(
            blocks.step(state_df, placement, "vertex bigint, community bigint")
        )
        messages.release()
        blocks.release()
        return assignment, gain

    def _move(
        self, links: DataFrame, assignment: DataFrame, is_active: Column
    ) -> DataFrame:
        """Return each vertex's next community and the modularity ``gain`` if only it moved.

        ``standing`` is the vertex's modularity contribution before the move, up to a constant.
        The self-loop supplies its current community and is the only arc joined if it is inactive.
        """
        volume = F.sum("strength").alias("volume")
        with_volumes = with_group_totals(
            assignment, self.nodes.count, "community", volume
        )
        is_loop = F.col("vertex") == F.col("neighbor")
        neighbor_communities = self.nodes.join(
            links.filter(is_active | is_loop),
            with_volumes.select(
                F.col("vertex").alias("neighbor"), "community", "volume"
            ),
            "neighbor",
        )
        candidates = neighbor_communities.groupBy(
            "vertex", "strength", "community", "volume"
        ).agg(
            total(when(~is_loop, F.col("weight"))).alias("pull"),
            bool_or(is_loop).alias("is_home"),
        )
        strength = F.col("strength")
        is_current = F.col("is_home")
        other_volume = F.col("volume") - when(is_current, strength).otherwise(0)
        score = F.col("pull") - strength / self.weight * other_volume
        priority = score + TIE_BREAK * when(is_current, 1).otherwise(
            uniform(0, "community")
        )
        contribution = F.max(when(is_current, score)) / self.weight
        return candidates.groupBy("vertex", "strength").agg(
            max_by("community", priority).alias("community"),
            (2 * (F.max(score) / self.weight - contribution)).alias("gain"),
            contribution.alias("standing"),
        )


def _run_sweeps(
    state: Checkpoint,
    move_vertices: Callable[[int, DataFrame], DataFrame],
    min_gain: float,
) -> float:
    """Alternate between the vertex halves until convergence and return the total expected gain."""
    gains, modularities = [], [-inf, -inf]
    for iteration in count():
        state.advance(partial(move_vertices, iteration))
        gain, modularity = state.rows.agg(total("gain"), total("standing")).first()
        gains.append(gain)
        modularities.append(modularity)
        if iteration % 2 and (
            sum(gains[-2:]) < min_gain or modularities[-1] <= modularities[-3]
        ):
            return sum(gains)


def _label_communities(df: DataFrame) -> DataFrame:
    labelled = with_group_totals(
        df, df.count(), "community", F.min("vertex").alias("name")
    )
    return materialize(labelled.select("vertex", F.col("name").alias("community")))


def _add_level(
    membership: DataFrame | None, assignment: DataFrame, level_col: str
) -> DataFrame:
    """Return each ``vertex`` and its community per level, with the new level as the last column."""
    if membership is None:
        return assignment.toDF("vertex", level_col)
    join_key = membership.columns[-1]
    joined = balanced_join(membership, assignment.toDF(join_key, level_col), [join_key])
    return materialize(joined.select(*membership.columns, level_col))


def _with_community_stats(
    graph: Graph, membership: DataFrame, modularities: Sequence[float]
) -> DataFrame:
    key_cols = ["level", "community"]
    levels = list(enumerate(membership.columns[1:], start=1))
    # Levels are nested, so an intra-community edge or triangle remains so at all higher levels.
    shared_levels = (
        when(equal_null(f"{name}_a", f"{name}_b"), level) for level, name in levels
    )
    labelled_edges = graph.vertices.lookup(graph.edges, membership, "a", "b")
    subgraph = Graph(
        labelled_edges.select(
            "a", "b", coalesce(*shared_levels).alias("since")
        ).dropna()
    )
    triangles = labelled_triangles(subgraph, "since").select(
        "v", greatest("vu", "vw", "uw")
    )

    def count_by_level(df: DataFrame, prefix: str) -> DataFrame:
        counts = (
            count_if(F.col("since") <= level).alias(f"{prefix}{level}")
            for level, _ in levels
        )
        return df.groupBy("vertex").agg(*counts)

    members = membership.select(
        "vertex",
        explode_rows(
            *({"level": lit(level), "community": name} for level, name in levels)
        ),
    )
    level_stats = (
        {
            "level": lit(level),
            "community": name,
            "triangles": f"triangles{level}",
            "wedges": count_unordered_pairs(f"degree{level}"),
        }
        for level, name in levels
    )
    sums = (total(name).alias(name) for name in ("triangles", "wedges"))
    communities = materialize(
        membership.join(count_by_level(subgraph.arcs, "degree"), "vertex", "left")
        .join(
            count_by_level(triangles.toDF("vertex", "since"), "triangles"),
            "vertex",
            "left",
        )
        .select(explode_rows(*level_stats))
        .groupBy(*key_cols)
        .agg(F.count("*").alias("community_size"), *sums)
        .withColumn("transitivity", transitivity())
        .withColumn("modularity", element_at(lit(list(modularities)), F.col("level")))
    )
    return balanced_join(members, communities, key_cols).select(
        "level",
        "vertex",
        "community",
        "community_size",
        "triangles",
        "transitivity",
        "modularity",
    )
