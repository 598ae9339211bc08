"""Follow history as validity intervals (SCD Type 2), for point-in-time queries of the graph.

Events are deduplicated to one per pair and timestamp. Each batch rebuilds the intervals of only the
pairs whose stored events changed, so out-of-order, late and duplicate events give the same result.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from tightknit.functions.columns import int_div
from tightknit.operators.edges import complete_pairs, distinct_pairs
from tightknit.plans.ranking import with_row_number_in_group
from tightknit.plans.scratch import materialize, scratch_scope
from tightknit.plans.skew import HotKeys
from tightknit.sources.keyed_table import KeyedTable

_EDGE_KEY_COLUMNS = ["src", "dst"]


class FollowHistory:
    """Maintains ``periods``: one ``src, dst, period_no, valid_from, valid_to`` row per interval.

    ``valid_from`` is null for follows from the snapshot; ``valid_to`` is null for active follows.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.instants = KeyedTable(
            spark,
            f"{base_dir}/instants",
            "src bigint, dst bigint, event_time timestamp, event_id bigint, unfollow boolean",
            [*_EDGE_KEY_COLUMNS, "event_time"],
        )
        self.periods = KeyedTable(
            spark,
            f"{base_dir}/periods",
            "src bigint, dst bigint, period_no bigint, valid_from timestamp, valid_to timestamp",
            [*_EDGE_KEY_COLUMNS, "period_no"],
        )

    def start_from(self, snapshot: DataFrame) -> "FollowHistory":
        """Open an interval for each ``src, dst`` pair, unless the history is already initialized."""
        if self.periods.version == 0:
            self.periods.commit(
                distinct_pairs(snapshot).withColumn("period_no", lit(1))
            )
        if self.instants.version == 0:
            self.instants.commit(self.instants.read())
        return self

    def load(self, events: DataFrame) -> None:
        """Apply a batch of events, skipping any with a null endpoint, null time or unknown kind."""
        valid_events = complete_pairs(events).filter(
            col("kind").isin("follow", "unfollow")
        )
        sort_key = struct("event_id", (col("kind") == "unfollow").alias("unfollow"))
        grouped = valid_events.dropna(subset="event_time").groupBy(*self.instants.key)
        with scratch_scope(self.spark):
            joined = self.instants.with_stored(
                grouped.agg(F.max(sort_key).alias("last"))
            )
            upserts = joined.filter(
                col("last") > struct("stored.event_id", "stored.unfollow")
            )
            self.instants.commit(upserts.select(*self.instants.key, "last.*"))
        self.periods.catch_up(self.instants, self._rebuild)

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return ``src, dst`` of the follows active at ``timestamp``, ready for ``build_graph``."""
        has_started = isnull("valid_from") | (col("valid_from") <= timestamp)
        not_ended = isnull("valid_to") | (col("valid_to") > timestamp)
        return (
            self.periods.read()
            .filter(has_started & not_ended)
            .select(*_EDGE_KEY_COLUMNS)
        )

    def _rebuild(self, version: int) -> None:
        changed = materialize(
            self.instants.changes(version).select(*_EDGE_KEY_COLUMNS).distinct()
        )
        stored = materialize(self.periods.lookup(changed))
        initial = stored.filter(isnull("valid_from")).select(
            *_EDGE_KEY_COLUMNS, "valid_from", lit(False)
        )
        states = materialize(
            self.instants.lookup(changed, version).drop("event_id").union(initial)
        )
        rebuilt = _build_validity_intervals(states).withColumn("exists", lit(True))
        merged = rebuilt.join(
            stored.select(*self.periods.key), self.periods.key, "full"
        )
        self.periods.commit(merged, deleted=isnull("exists"))


def _build_validity_intervals(states: DataFrame) -> DataFrame:
    """Build intervals from each pair's state transitions, which alternately open and close them."""
    hot_keys = HotKeys.of(states, _EDGE_KEY_COLUMNS)
    join_keys = [*_EDGE_KEY_COLUMNS, "place"]
    ordered = materialize(
        with_row_number_in_group(states, _EDGE_KEY_COLUMNS, ["event_time"], hot_keys)
    )
    previous = ordered.select(*_EDGE_KEY_COLUMNS, col("place") + 1, "unfollow").toDF(
        *join_keys, "was_ended"
    )
    is_transition = col("unfollow") != coalesce("was_ended", lit(True))
    transitions = (
        ordered.join(previous, join_keys, "left")
        .filter(is_transition)
        .select(*states.columns)
    )
    period_no = int_div(col("place") + 1, 2).alias("period_no")
    return (
        with_row_number_in_group(
            transitions, _EDGE_KEY_COLUMNS, ["event_time"], hot_keys
        )
        .groupBy(*_EDGE_KEY_COLUMNS, period_no)
        .agg(
            F.max(when(~col("unfollow"), col("event_time"))).alias("valid_from"),
            F.max(when(col("unfollow"), col("event_time"))).alias("valid_to"),
        )
    )
