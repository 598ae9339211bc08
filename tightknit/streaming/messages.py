"""Streaming jobs that maintain triangle and clustering metrics for the message graph.

Each job merges a micro-batch of the message log into its own edge table, then incrementally
updates the result ``table`` from the edge table's commits.
"""

from abc import ABC, abstractmethod
from datetime import timedelta
from math import prod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count_if,
    least,
    lit,
    percentile,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tightknit.functions.calendar import utc_week
from tightknit.functions.columns import safe_divide, total
from tightknit.functions.draws import uniform
from tightknit.operators.clustering import clustering_totals, local_clustering
from tightknit.operators.edges import message_pairs, undirected_edges
from tightknit.operators.graph import Graph
from tightknit.operators.incremental import triangles_with_changed_edges
from tightknit.plans.lookups import KeyProfile
from tightknit.plans.scratch import materialize
from tightknit.plans.totals import with_totals
from tightknit.sources.keyed_table import EdgeTable, KeyedTable
from tightknit.streaming.batches import start_foreach_batch

# Fraction of edges exempt from sampling: those between the highest-degree accounts.
_HEAVY_HITTER_FRACTION = 0.03


class MessageJob(ABC):
    """Base class for jobs that merge messages into ``edges`` and derive a result ``table``."""

    def __init__(self, folder: str, edges: KeyedTable, table: KeyedTable):
        self.folder = folder
        self.edges = edges
        self.table = table

    def start(
        self, messages: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query over ``sender, recipient, sent_at, logged_at`` rows."""
        return start_foreach_batch(
            messages, self.update, f"{self.folder}/progress", trigger_interval
        )

    def update(self, messages: DataFrame) -> None:
        """Process one micro-batch of messages."""
        self._merge_edges(message_pairs(messages))
        self.table.catch_up(self.edges, self._derive)

    @abstractmethod
    def _merge_edges(self, pairs: DataFrame) -> None:
        """Merge a batch of message pairs into ``edges``."""

    @abstractmethod
    def _derive(self, version: int) -> None:
        """Update ``table`` from the changes in the given version of ``edges``."""


class NewTriangles(MessageJob):
    """Record each triangle as ``a, b, c, closed_at``, using the time its last edge was logged."""

    def __init__(self, spark: SparkSession, folder: str):
        triangle_schema = "a bigint, b bigint, c bigint, closed_at timestamp"
        super().__init__(
            folder,
            EdgeTable(spark, f"{folder}/edges", "first_logged timestamp"),
            KeyedTable(spark, f"{folder}/triangles", triangle_schema, ("a", "b", "c")),
        )

    def _merge_edges(self, pairs: DataFrame) -> None:
        batch_edges = undirected_edges(
            pairs, F.min("logged_at").alias("first_logged"), self_loops=False
        )
        self.edges.keep_least(batch_edges, "first_logged")

    def _derive(self, version: int) -> None:
        affected_triangles = triangles_with_changed_edges(
            self.edges.around_changes(version), "first_logged"
        )
        self.table.commit(
            affected_triangles.withColumn("closed_at", array_max("labels"))
        )


class WeeklyClustering(MessageJob):
    """Maintain ``week_start, n, triangles, gcc, mean_lcc`` for messages sent in each UTC week.

    Rows logged more than ``allowed_lateness`` after they were sent are dropped as late. Unlike a
    watermark, this check depends only on the row, so replays and backlogs give the same results.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        allowed_lateness: timedelta = timedelta(hours=48),
    ):
        edge_schema = "week_start date, a bigint, b bigint"
        metrics_schema = (
            "week_start date, n bigint, triangles bigint, gcc float, mean_lcc double"
        )
        super().__init__(
            folder,
            KeyedTable(spark, f"{folder}/edges", edge_schema, ("week_start", "a", "b")),
            KeyedTable(spark, f"{folder}/weeks", metrics_schema, ["week_start"]),
        )
        self.allowance = allowed_lateness

    def _merge_edges(self, pairs: DataFrame) -> None:
        delay_micros = unix_micros("logged_at") - unix_micros("sent_at")
        on_time_pairs = pairs.filter(
            delay_micros <= self.allowance // timedelta(microseconds=1)
        )
        weekly_pairs = on_time_pairs.withColumn("week_start", utc_week("sent_at"))
        self.edges.insert_missing(undirected_edges(weekly_pairs, scope=["week_start"]))

    def _derive(self, version: int) -> None:
        affected_weeks = (
            self.edges.changes(version).select("week_start").distinct().collect()
        )
        is_affected = col("week_start").isin([row.week_start for row in affected_weeks])
        weekly_graphs = Graph(
            self.edges.read(version).filter(is_affected), scope=["week_start"]
        )
        self.table.commit(
            clustering_totals(local_clustering(weekly_graphs), "week_start")
        )


class TriangleEstimate(MessageJob):
    """Maintain a running estimate of the triangle count from a sample of the distinct edges.

    An edge is retained while its hash is below its inclusion probability (``chance``). Each
    triangle is weighted by the inverse of the product of its edges' probabilities. The probability
    starts at 1 and decreases as needed to retain ``min_edges`` edges, with ``rate`` as its lower
    bound, so small graphs are counted exactly. Duplicate edges are not counted again.

    The number of triangles containing an edge is bounded by its smaller endpoint degree. Edges
    with the highest bounds are *heavy hitters*: they enter the sample with probability 1, which
    does not decrease while they remain heavy hitters. However, an edge may be dropped if its
    endpoints only become hubs later, which no sampler can anticipate.

    Each batch appends one row to ``table``: ``version, estimate, kept_edges, kept_triangles``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rate: float = 0.46,
        min_edges: int = 5000,
        seed: int = 0,
    ):
        estimate_schema = (
            "version int, estimate double, kept_edges bigint, kept_triangles bigint"
        )
        super().__init__(
            folder,
            EdgeTable(
                spark, f"{folder}/sample", "chance double", "chance_before double"
            ),
            KeyedTable(spark, f"{folder}/estimates", estimate_schema, ["version"]),
        )
        self.rate = rate
        self.min_edges = min_edges
        self.seed = seed

    def latest(self) -> DataFrame:
        """Return the latest ``estimate, kept_edges, kept_triangles`` row (zeros before any batch)."""
        latest_estimate = self.table.read().filter(col("version") == self.table.version)
        metric_cols = ("estimate", "kept_edges", "kept_triangles")
        return latest_estimate.agg(*(total(name).alias(name) for name in metric_cols))

    def _merge_edges(self, pairs: DataFrame) -> None:
        stored_edges = self.edges.read().select(
            "a", "b", col("chance").alias("chance_before")
        )
        batch_edges = undirected_edges(pairs, self_loops=False).withColumn(
            "on_arrival", lit(1.0)
        )
        candidates = stored_edges.join(batch_edges, ["a", "b"], "full")
        candidates = self._with_heavy(
            Graph(candidates.withColumn("draw", uniform(self.seed, "a", "b")))
        )
        heavy_hitter_prob = when(col("heavy"), coalesce("on_arrival", "chance_before"))
        candidates = candidates.withColumn(
            "chance", heavy_hitter_prob.otherwise(self._ordinary_chance(candidates))
        )
        is_retained = col("draw") < col("chance")
        is_unchanged = when(is_retained, col("chance")).eqNullSafe(col("chance_before"))
        self.edges.commit(candidates.filter(~is_unchanged), deleted=~is_retained)

    def _with_heavy(self, graph: Graph) -> DataFrame:
        """Flag heavy-hitter edges by their smaller endpoint degree.

        Degrees count only edges in the base sample (``draw < rate``), excluding the edge itself.
        """
        in_base_sample = col("draw") < self.rate
        vertex_profile = KeyProfile.of(
            graph.arcs, "vertex", count_if(in_base_sample).alias("contacts")
        )
        min_degree = least("contacts_a", "contacts_b") - in_base_sample.cast("int")
        edges = materialize(
            vertex_profile.lookup(
                graph.edges, vertex_profile.sizes.drop("size"), "a", "b"
            )
        )
        threshold = (
            edges.filter(in_base_sample)
            .agg(percentile(min_degree, 1 - _HEAVY_HITTER_FRACTION))
            .first()[0]
        )
        return edges.withColumn("heavy", min_degree > (threshold or 0))

    def _ordinary_chance(self, candidates: DataFrame) -> float:
        """Return the inclusion probability for edges that are not heavy hitters.

        It targets a sample size of ``min_edges``, but never increases or drops below ``rate``.
        """
        priority = when(col("heavy"), 0.0).otherwise(col("draw")).alias("priority")
        bottom_k = (
            candidates.select(priority).orderBy("priority").limit(self.min_edges + 1)
        )
        count, cutoff = bottom_k.agg(F.count("*"), F.max("priority")).first()
        previous_prob = candidates.agg(F.min("chance_before")).first()[0] or 1.0
        return max(
            self.rate, min(previous_prob, cutoff if count > self.min_edges else 1.0)
        )

    def _derive(self, version: int) -> None:
        inclusion_probs = {
            "old": when(col("changed"), col("chance_before")).otherwise(col("chance")),
            "new": when(~col("deleted"), col("chance")),
        }
        weights = struct(
            *(
                safe_divide(lit(1), prob).alias(state)
                for state, prob in inclusion_probs.items()
            )
        )
        old_weight, new_weight = (
            prod(col(f"labels.{state}")[i] for i in range(3))
            for state in inclusion_probs
        )
        triangle_deltas = triangles_with_changed_edges(
            self.edges.around_changes(version), weights
        ).agg(
            total(new_weight - old_weight).alias("estimate_step"),
            (count_if(new_weight > 0) - count_if(old_weight > 0)).alias(
                "triangle_step"
            ),
        )
        edge_count_delta = count_if(~col("deleted")) - F.count("chance_before")
        edge_deltas = self.edges.changes(version).agg(
            edge_count_delta.alias("edge_step")
        )
        triangle_count = col("kept_triangles") + col("triangle_step")
        estimate = when(
            triangle_count > 0, col("estimate") + col("estimate_step")
        ).otherwise(0.0)
        self.table.commit(
            with_totals(
                with_totals(triangle_deltas, edge_deltas), self.latest()
            ).select(
                lit(version).alias("version"),
                estimate.alias("estimate"),
                (col("kept_edges") + col("edge_step")).alias("kept_edges"),
                triangle_count.alias("kept_triangles"),
            )
        )
