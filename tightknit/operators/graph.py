"""Degree-ordered graph representations for triangle enumeration.

Vertices are ranked by ``(degree, id)``, and each edge is stored only at its lower-ranked endpoint.
With ``m`` edges, a vertex has at most ``sqrt(2m)`` higher-ranked neighbours, because each of them
has at least its degree. These *forward adjacency lists* therefore stay short even for hubs, and
each triangle is found exactly once, at its lowest-ranked vertex.

Each table is computed lazily and materialized, so several operators can share one graph without
recomputation.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tightknit.functions.columns import total
from tightknit.operators.edges import (
    arcs,
    directed_degrees,
    distinct_pairs,
    edges_with_directions,
    mutual_edges,
    undirected_edges,
)
from tightknit.plans.lookups import VALUE_BYTES, KeyProfile, fits_broadcast, shuffled
from tightknit.plans.scratch import materialize
from tightknit.plans.sieve import BloomFilter

# Forward lists of the highest-degree vertices are expected to be up to this multiple of the mean.
_HOT_LIST_FACTOR = 3
_SOURCE_OUTRANKS = "ud > vd OR ud = vd AND u > v"


def _store_in_scratch(_stage: str, rows: DataFrame) -> DataFrame:
    return materialize(rows)


class RankedGraph(ABC):
    """Base class for undirected and directed degree-ordered graphs.

    Args:
        edges: Distinct edges. Any additional columns are treated as attributes.
        scope: Columns that partition the table into independent graphs, all processed together.
        store: Materializes a named intermediate table, by default in the shared scratch directory.
    """

    def __init__(
        self,
        edges: DataFrame,
        scope: Sequence[str] = (),
        store: Callable[[str, DataFrame], DataFrame] = _store_in_scratch,
    ):
        self.spark = edges.sparkSession
        self.scope = tuple(scope)
        self._given_edges = edges
        self._store = store

    @classmethod
    def from_stored(cls, edges: DataFrame, **tables: DataFrame) -> Self:
        """Build a graph that reuses already materialized ``edges`` and other named ``tables``."""
        stored_tables = {"edges": edges, **tables}

        def store(name: str, rows: DataFrame) -> DataFrame:
            return stored_tables[name] if name in stored_tables else materialize(rows)

        return cls(edges, store=store)

    @cached_property
    def edges(self) -> DataFrame:
        """The materialized edges."""
        return self._store("edges", self._given_edges)

    @cached_property
    def edge_count(self) -> int:
        """The number of edges, including self-loops."""
        return self.edges.count()

    @property
    @abstractmethod
    def degrees(self) -> DataFrame:
        """``vertex, degree`` for every vertex that has a clustering coefficient."""

    @property
    @abstractmethod
    def vertices(self) -> KeyProfile:
        """The vertex count and hot keys, used to join per-vertex values onto edge-like rows."""

    @property
    @abstractmethod
    def oriented(self) -> DataFrame:
        """Edges from ``v`` to higher-ranked ``u``, with their degrees ``vd, ud`` and attributes."""

    @property
    @abstractmethod
    def upward(self) -> DataFrame:
        """:attr:`oriented` without ``vd``, which avoids much of the join cost on large graphs."""

    @cached_property
    def forward(self) -> DataFrame:
        """The non-empty forward lists as ``v, higher``, each sorted by ascending rank."""
        return self._store("forward_lists", self._forward_lists(self.upward))

    @cached_property
    def busy_forward(self) -> DataFrame | None:
        """The hubs' forward lists if they can be broadcast but the full table cannot, else None."""
        list_bytes = self._max_oriented_edges * VALUE_BYTES
        if fits_broadcast(self.forward, self.vertices.count, list_bytes):
            return None
        hubs = self.vertices.busiest(self.forward, _HOT_LIST_FACTOR * list_bytes)
        if hubs is None:
            return None
        join_keys = [*self.scope, "v"]
        hubs = broadcast(hubs.select(*self.scope, "vertex").toDF(*join_keys))
        lists = self.forward.join(hubs, join_keys, "semi")
        row_count, entry_count = lists.agg(count("*"), total(size("higher"))).first()
        return (
            lists
            if fits_broadcast(lists, row_count, entry_count * VALUE_BYTES)
            else None
        )

    def labelled_forward(self, label: Column) -> DataFrame:
        """Return the forward lists with a ``labels`` array holding ``label`` for each edge.

        ``label`` must be a fixed-width expression over :attr:`oriented`.
        """
        return materialize(self._forward_lists(self.oriented, label.alias("labels")))

    def join_lists(self, rows: DataFrame, lists: DataFrame, join_key: str) -> DataFrame:
        """Inner-join each row to the forward list of the vertex in column ``join_key``."""
        lists = lists.withColumnRenamed("v", join_key)
        array_count = len(lists.columns) - len(self.scope) - 1
        list_bytes = array_count * self._max_oriented_edges * VALUE_BYTES
        return self.vertices.join(rows, lists, join_key, extra_bytes=list_bytes)

    @property
    def _max_oriented_edges(self) -> int:
        return self.vertices.rows

    def _forward_lists(self, oriented: DataFrame, *label_cols: Column) -> DataFrame:
        keys = [*self.scope, "v"]
        entry = struct("ud", col("u").alias("higher"), *label_cols)
        # Map-side aggregation does not shrink collected lists, so shuffle the flat rows instead.
        lists = (
            oriented.repartition(*keys)
            .groupBy(*keys)
            .agg(sort_array(collect_list(entry)).alias("entries"))
        )
        return lists.select(
            *keys, "entries.higher", *(["entries.labels"] if label_cols else [])
        )


class Graph(RankedGraph):
    """An undirected graph of edges ``a <= b``. A self-loop adds 1 to a degree but no triangle."""

    @classmethod
    def from_pairs(cls, pairs: DataFrame, self_loops: bool = True) -> "Graph":
        """Build a graph that treats every ``(src, dst)`` row as an undirected edge."""
        return cls(undirected_edges(pairs, self_loops=self_loops))

    @classmethod
    def from_mutual_pairs(cls, pairs: DataFrame) -> "Graph":
        """Build a graph from the pairs that occur in both directions, excluding self-loops."""
        return cls(mutual_edges(edges_with_directions(pairs)))

    @property
    def arcs(self) -> DataFrame:
        """``vertex, neighbor`` and attributes, with one row per edge endpoint."""
        return arcs(self.edges)

    @cached_property
    def degrees(self) -> DataFrame:
        degrees = self.arcs.groupBy(*self.scope, "vertex").agg(
            count("*").alias("degree")
        )
        return self._store("degrees", degrees)

    @cached_property
    def vertices(self) -> KeyProfile:
        return KeyProfile(self.degrees, "degree", scope=self.scope)

    def with_degrees(self, edges: DataFrame) -> DataFrame:
        """Add ``degree_a`` and ``degree_b`` to rows keyed by this graph's edges."""
        return self.vertices.lookup(edges, self.degrees, "a", "b")

    def with_linked(self, wedges: DataFrame) -> DataFrame:
        """Add ``linked`` to wedges with endpoints ``a < b``: true if adjacent, otherwise null."""
        edges = self.edges.select("a", "b", lit(True).alias("linked"))
        if fits_broadcast(edges, self.edge_count):
            return wedges.join(broadcast(edges), ["a", "b"], "left")
        bloom_filter = BloomFilter(self.edges.select("a", "b"), self.edge_count)
        candidates = bloom_filter.passed(wedges, "a", "b")
        edges = shuffled(edges, self.edge_count)
        joined = self.vertices.hot.join_pairs(candidates, edges, ("a", "b"), "left")
        return joined.unionByName(
            bloom_filter.stopped(wedges, "a", "b"), allowMissingColumns=True
        )

    @property
    def oriented(self) -> DataFrame:
        return self._turned_up(self.with_degrees(self.edges.filter("a != b")))

    @property
    def upward(self) -> DataFrame:
        """Oriented edges without ``vd``.

        A hub outranks every non-hub, so edges with a hub endpoint skip the full degree join.
        """
        hubs = self.vertices.busiest(self.degrees)
        if hubs is None:
            return self.oriented.drop("vd")
        edges = self.edges.filter("a != b")
        joined = self.vertices.lookup(
            edges, hubs, "a", "b", how="left", count=hubs.count()
        )
        joined = joined.fillna(0, ["degree_a", "degree_b"])
        has_hub = "degree_a + degree_b > 0"
        remaining = self.with_degrees(
            joined.filter(f"NOT ({has_hub})").select(self.edges.columns)
        )
        return self._turned_up(joined.filter(has_hub).unionByName(remaining)).drop("vd")

    def _turned_up(self, edges_with_degrees: DataFrame) -> DataFrame:
        a, b = col("a"), col("b")
        a_is_lower = col("degree_a") <= col("degree_b")
        return edges_with_degrees.select(
            when(a_is_lower, a).otherwise(b).alias("v"),
            when(a_is_lower, b).otherwise(a).alias("u"),
            least("degree_a", "degree_b").alias("vd"),
            greatest("degree_a", "degree_b").alias("ud"),
            *(name for name in self.edges.columns if name not in ("a", "b")),
        )

    @property
    def _max_oriented_edges(self) -> int:
        return self.vertices.rows // 2


class DirectedGraph(RankedGraph):
    """A directed graph of distinct ``(src, dst)`` pairs.

    A vertex's neighbours are its in-neighbours and its degree is its in-degree, so a vertex with no
    incoming edges has no coefficient. A source outranks its target if its ``(out-degree, id)``
    exceeds the target's ``(in-degree, id)``. A triangle is a vertex and two in-neighbours that
    outrank it, where the one with the greater ``(out-degree, id)`` also links to and outranks the
    other. When the pairs are symmetric, all results equal those of :class:`Graph`.
    """

    @classmethod
    def from_pairs(cls, pairs: DataFrame, self_loops: bool = True) -> "DirectedGraph":
        """Build a graph from the distinct ``(src, dst)`` rows."""
        return cls(distinct_pairs(pairs, self_loops))

    @property
    def degrees(self) -> DataFrame:
        targets = self._both_degrees.filter(col("in_degree") > 0)
        return targets.select(*self.scope, "vertex", col("in_degree").alias("degree"))

    @cached_property
    def vertices(self) -> KeyProfile:
        max_degree = greatest("out_degree", "in_degree")
        return KeyProfile(self._both_degrees, max_degree, scope=self.scope)

    @property
    def degree_pairs(self) -> DataFrame:
        """Every pair ``u -> v``, with ``v``'s in-degree ``vd`` and ``u``'s out-degree ``ud``."""
        return self._from_target(self._with_both_degrees(self.edges))

    @property
    def oriented(self) -> DataFrame:
        return self.degree_pairs.filter(_SOURCE_OUTRANKS)

    @property
    def upward(self) -> DataFrame:
        """Oriented edges without ``vd``.

        A degree that reaches the hub threshold exceeds both degrees of any non-hub, so edges ranked
        by such a degree skip the full degree join.
        """
        hubs = self.vertices.busiest(self._both_degrees)
        if hubs is None:
            return self.oriented.drop("vd")
        hub_threshold = hubs.agg(F.min(greatest("out_degree", "in_degree"))).first()[0]
        degree_cols = ["out_degree_src", "in_degree_dst"]
        edges = self.vertices.lookup(
            self.edges, hubs, "src", "dst", how="left", count=hubs.count()
        )
        edges = edges.fillna(0, degree_cols)
        is_resolved = greatest(*degree_cols) >= hub_threshold
        remaining = self._with_both_degrees(
            edges.filter(~is_resolved).select(self.edges.columns)
        )
        pairs = self._from_target(edges.filter(is_resolved).unionByName(remaining))
        return pairs.filter(_SOURCE_OUTRANKS).drop("vd")

    def _with_both_degrees(self, pairs: DataFrame) -> DataFrame:
        return self.vertices.lookup(pairs, self._both_degrees, "src", "dst")

    def _from_target(self, pairs_with_degrees: DataFrame) -> DataFrame:
        return pairs_with_degrees.select(
            col("dst").alias("v"),
            col("src").alias("u"),
            col("in_degree_dst").alias("vd"),
            col("out_degree_src").alias("ud"),
            *(name for name in self.edges.columns if name not in ("src", "dst")),
        )

    @cached_property
    def _both_degrees(self) -> DataFrame:
        return self._store("degrees", directed_degrees(self.edges, scope=self.scope))


def build_graph(pairs: DataFrame, add_reverse: bool = False) -> RankedGraph:
    """Build a directed graph from ``(src, dst)`` rows, or an undirected one if ``add_reverse``."""
    return Graph.from_pairs(pairs) if add_reverse else DirectedGraph.from_pairs(pairs)
