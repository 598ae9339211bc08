"""The follow graph, updated from its change feed, and the tables derived from it.

Each pair stores its latest event, with unfollows kept as tombstones, and only a later event replaces
it. Merges are therefore idempotent and order-independent, in both batch and streaming jobs.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    lit,
    sha2,
    struct,
    to_json,
    unix_micros,
    when,
)

from tightknit.functions.coefficients import lcc
from tightknit.functions.columns import edge_key, explode_rows, total
from tightknit.operators.clustering import local_clustering
from tightknit.operators.edges import (
    arcs,
    complete_pairs,
    directed_degrees,
    undirected_edges,
)
from tightknit.operators.graph import Graph
from tightknit.operators.incremental import triangle_changes
from tightknit.plans.scratch import materialize, scratch_scope
from tightknit.sources.keyed_table import EdgeTable, KeyedTable
from tightknit.sources.tables import SCHEMAS


class FollowTable:
    """A table of directed pairs, loaded from a snapshot and updated by follow and unfollow events."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark, self.folder = spark, base_dir
        self.pairs = KeyedTable(
            spark,
            f"{base_dir}/pairs",
            "src bigint, dst bigint, live boolean, was_live boolean, followed_at timestamp,"
            " event_time timestamp, event_id bigint",
            ("src", "dst"),
        )
        self.rejected = KeyedTable(
            spark,
            f"{base_dir}/rejected",
            f"digest string, {SCHEMAS['follow_events']}",
            ["digest"],
        )

    def start_from(self, snapshot: DataFrame) -> "FollowTable":
        """Load ``src, dst, followed_at`` as the first version, unless one already exists."""
        if self.pairs.version == 0:
            self.pairs.commit(
                complete_pairs(snapshot)
                .groupBy("src", "dst")
                .agg(F.min("followed_at").alias("followed_at"))
                .withColumns({"live": lit(True), "was_live": lit(False)})
            )
        return self

    def merge(self, events: DataFrame) -> None:
        """Upsert a batch of events, quarantining any with a null endpoint, null time or unknown kind."""
        is_valid = (
            col("src").isNotNull()
            & col("dst").isNotNull()
            & col("event_time").isNotNull()
            & coalesce(col("kind").isin("follow", "unfollow"), lit(False))
        )
        content = struct("event_id", "src", "dst", "kind", unix_micros("event_time"))
        digest = sha2(to_json(content), 256)
        latest = (
            events.filter(is_valid)
            .withColumn("live", col("kind") == "follow")
            .groupBy("src", "dst")
            .agg(F.max(_event_sort_key()).alias("latest"))
        )
        is_live = ~col("latest.unfollow")
        with scratch_scope(self.spark):
            self.rejected.put(events.filter(~is_valid).withColumn("digest", digest))
            # Nulls sort first, so any event takes precedence over a missing row or a snapshot row.
            upserts = self.pairs.with_stored(latest).filter(
                col("latest") > _event_sort_key("stored.")
            )
            self.pairs.commit(
                upserts.select(
                    "src",
                    "dst",
                    is_live.alias("live"),
                    coalesce("stored.live", lit(False)).alias("was_live"),
                    when(is_live, col("latest.event_time")).alias("followed_at"),
                    "latest.event_time",
                    "latest.event_id",
                )
            )

    def live_pairs(self, version: int | None = None) -> DataFrame:
        """Return ``src, dst, followed_at`` of the active follows."""
        return (
            self.pairs.read(version).filter("live").select("src", "dst", "followed_at")
        )

    def flips(self, version: int) -> DataFrame:
        """Return ``src, dst, step`` of the pairs a commit activated (1) or deactivated (-1)."""
        delta = col("live").cast("int") - col("was_live").cast("int")
        return (
            self.pairs.changes(version)
            .filter(delta != 0)
            .select("src", "dst", delta.alias("step"))
        )


class FollowDegrees:
    """Maintains ``vertex, out_degree, in_degree`` incrementally from a follow table."""

    def __init__(self, follows: FollowTable):
        self.follows = follows
        self.table = KeyedTable(
            follows.spark,
            f"{follows.folder}/degrees",
            "vertex bigint, out_degree bigint, in_degree bigint",
            ["vertex"],
        )

    def refresh(self) -> None:
        """Apply any unprocessed commits from the follow table."""
        self.table.catch_up(self.follows.pairs, self._apply)

    def _apply(self, version: int) -> None:
        deltas = directed_degrees(self.follows.flips(version), weight=col("step"))
        updated = self.table.with_stored(deltas).withColumns(
            _add_stored_counts("out_degree", "in_degree")
        )
        self.table.commit(updated, deleted=col("out_degree") + col("in_degree") == 0)


class FollowClustering:
    """Maintains the undirected graph's ``vertex, degree, tc, lcc`` incrementally from a follow table.

    Only the snapshot is computed in full. Later commits count only the triangles that contain added
    or removed edges, and write only the vertices whose counts changed.
    """

    def __init__(self, follows: FollowTable):
        spark, base_dir = follows.spark, follows.folder
        self.follows = follows
        self.edges = EdgeTable(spark, f"{base_dir}/edges")
        self.table = KeyedTable(
            spark,
            f"{base_dir}/clustering",
            "vertex bigint, degree bigint, tc bigint, lcc float",
            ["vertex"],
        )

    def refresh(self) -> None:
        """Apply any unprocessed commits from the follow table."""
        self.edges.catch_up(self.follows.pairs, self._apply_to_edges)
        self.table.catch_up(self.edges, self._apply_to_vertices)

    def changes(self, since: int) -> DataFrame:
        """Return vertices changed after version ``since``, with nullable ``old_``/``new_`` values."""
        latest = self.table.version
        commits = (
            self.table.changes(v).select("vertex") for v in range(since + 1, latest + 1)
        )
        changed_vertices = reduce(
            DataFrame.union, commits, self.table.read(0).select("vertex")
        )
        old, new = (
            self.table.lookup(changed_vertices, version).toDF(
                "vertex", f"{prefix}_degree", f"{prefix}_tc", f"{prefix}_lcc"
            )
            for prefix, version in (("old", since), ("new", latest))
        )
        unchanged = [
            equal_null(f"old_{name}", f"new_{name}") for name in ("degree", "tc")
        ]
        return old.join(new, "vertex", "full").filter(~(unchanged[0] & unchanged[1]))

    def _apply_to_edges(self, version: int) -> None:
        transitions = self.follows.flips(version)
        if version == 1:
            self.edges.commit(undirected_edges(transitions))
            return
        deltas = materialize(undirected_edges(transitions, F.sum("step").alias("step")))
        directed_pairs = deltas.select(
            explode_rows({"src": "a", "dst": "b"}, {"src": "b", "dst": "a"})
        )
        direction_counts = (
            self.follows.pairs.lookup(directed_pairs, version)
            .filter("live")
            .groupBy(*edge_key("src", "dst"))
            .agg(count("*").alias("directions"))
        )
        exists = col("directions") > 0
        existed = col("directions") > col("step")
        affected_edges = deltas.join(direction_counts, ["a", "b"], "left").fillna(
            0, ["directions"]
        )
        self.edges.commit(affected_edges.filter(exists != existed), deleted=~exists)

    def _apply_to_vertices(self, version: int) -> None:
        if version == 1:
            self.table.commit(
                local_clustering(Graph.from_stored(self.edges.read(version)))
            )
            return
        delta = when(col("deleted"), -1).otherwise(1)
        degree_deltas = arcs(self.edges.changes(version)).select(
            "vertex", delta.alias("degree")
        )
        triangle_deltas = triangle_changes(self.edges.around_changes(version)).select(
            explode(array("a", "b", "c")).alias("vertex"), col("step").alias("tc")
        )
        deltas = (
            degree_deltas.unionByName(triangle_deltas, allowMissingColumns=True)
            .groupBy("vertex")
            .agg(total("degree").alias("degree"), total("tc").alias("tc"))
            .filter((col("degree") != 0) | (col("tc") != 0))
        )
        updated = self.table.with_stored(deltas).withColumns(
            _add_stored_counts("degree", "tc")
        )
        self.table.commit(updated.withColumn("lcc", lcc()), deleted=col("degree") == 0)


def refresh_clustering(follows: FollowTable, events: DataFrame) -> DataFrame:
    """Merge a batch of events, refresh the clustering table and return the changed vertices.

    The result includes changes from any events merged since the last refresh.
    """
    clustering = FollowClustering(follows)
    since = max(clustering.table.version, 1)
    follows.merge(events)
    clustering.refresh()
    return clustering.changes(since)


def _event_sort_key(prefix: str = "") -> Column:
    """Return a key that orders a pair's events by time, then id; an unfollow wins any remaining tie."""
    return struct(
        col(f"{prefix}event_time").alias("event_time"),
        col(f"{prefix}event_id").alias("event_id"),
        (~col(f"{prefix}live")).alias("unfollow"),
    )


def _add_stored_counts(*columns: str) -> dict[str, Column]:
    return {name: col(name) + coalesce(f"stored.{name}", lit(0)) for name in columns}
