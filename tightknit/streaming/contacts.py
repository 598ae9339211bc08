"""Track daily vertex degrees in the message graph to detect emerging hubs such as mass mailers.

Unlike the full graph, daily state is bounded in time. Contacts are therefore kept off-heap in
Spark's RocksDB state store and evicted by a watermark.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull, window
from pyspark.sql.streaming import StreamingQuery

from tightknit.functions.calendar import utc_date
from tightknit.functions.columns import edge_key
from tightknit.operators.edges import complete_pairs, message_pairs
from tightknit.session import temporary_settings
from tightknit.sources.keyed_table import KeyedTable
from tightknit.streaming.batches import start_foreach_batch

log = logging.getLogger(__name__)

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class DailyContacts:
    """Maintains ``day, vertex, degree``: distinct contacts, sent or received, per UTC day.

    Daily windows use ``logged_at``, which follows the log's write order. ``disorder`` is the
    watermark delay: a window closes once the stream reads a row logged that long after its end.
    Contacts arriving for a closed window are written to the ``late`` table as ``day, a, b``, and
    their count is logged.

    The number of state store ``partitions`` is fixed on the first run and defaults to one per core.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        disorder: str = "1 day",
        partitions: int | None = None,
    ):
        self.folder, self.disorder = folder, disorder
        partitions = partitions or spark.sparkContext.defaultParallelism
        self._state_settings = {
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
            "spark.sql.shuffle.partitions": str(partitions),
        }
        self.table = KeyedTable(
            spark,
            f"{folder}/degrees",
            "day date, vertex bigint, degree bigint",
            ("day", "vertex"),
        )
        self.late = KeyedTable(
            spark, f"{folder}/late", "day date, a bigint, b bigint", ("day", "a", "b")
        )

    def start(self, messages: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start consuming a stream of ``sender, recipient, logged_at``."""
        contacts = (
            complete_pairs(message_pairs(messages), self_loops=False)
            .withWatermark("logged_at", self.disorder)
            .select(window("logged_at", "1 day"), *edge_key("src", "dst"))
        )
        degrees = (
            contacts.dropDuplicates()
            .select("window", explode(array("a", "b")).alias("vertex"))
            .groupBy("window", "vertex")
            .agg(F.count("*").alias("degree"))
        )
        # Spark drops late rows silently, so detect open windows by which counts are still updated.
        open_days = contacts.groupBy("window").agg(F.count("*").alias("accepted"))
        updates = (
            degrees.unionByName(open_days, allowMissingColumns=True)
            .unionByName(contacts, allowMissingColumns=True)
            .withColumn("day", utc_date("window.start"))
            .drop("window")
        )
        with temporary_settings(messages.sparkSession, self._state_settings):
            return start_foreach_batch(
                updates, self._record, f"{self.folder}/progress", every
            )

    def _record(self, updates: DataFrame) -> None:
        open_days = [row.day for row in updates.filter(isnotnull("accepted")).collect()]
        late_rows = updates.filter(isnotnull("a") & ~col("day").isin(open_days))
        if count := late_rows.count():
            log.warning(
                "%d rows came after their day was closed; see %s", count, self.late.path
            )
            self.late.put(late_rows)
        self.table.commit(updates.filter(isnotnull("vertex")))
