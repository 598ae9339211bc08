"""Incrementally ingest crawler files into an undirected edge table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tightknit.jobs.crawl import quarantine_table
from tightknit.operators.edges import undirected_edges
from tightknit.sources.edge_list import (
    filter_malformed_lines,
    filter_valid_lines,
    validate_lines,
)
from tightknit.sources.keyed_table import KeyedTable
from tightknit.streaming.batches import start_foreach_batch


class EdgeIngest:
    """Upserts ``a, b, first_landed`` into ``table`` and malformed lines into ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.quarantine = quarantine_table(spark, folder)
        self.table = KeyedTable(
            spark,
            f"{folder}/edges",
            "a bigint, b bigint, first_landed timestamp",
            ("a", "b"),
        )

    def start(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start consuming a stream of ``file_name, line_no, line, landed_at``."""
        return start_foreach_batch(
            validate_lines(lines), self._update, f"{self.folder}/progress", every
        )

    def _update(self, validated: DataFrame) -> None:
        self.quarantine.put(filter_malformed_lines(validated))
        edges = undirected_edges(
            filter_valid_lines(validated), F.min("landed_at").alias("first_landed")
        )
        self.table.keep_least(edges, "first_landed")
