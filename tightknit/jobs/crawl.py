"""Load crawler files into a single validated edge table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    percentile_approx,
    unix_micros,
)

from tightknit.plans.scratch import materialize, scratch_scope
from tightknit.sources.edge_list import (
    filter_malformed_lines,
    filter_valid_lines,
    validate_lines,
)
from tightknit.sources.keyed_table import KeyedTable

_LINE_KEY = ("file_name", "line_no")


def quarantine_table(spark: SparkSession, state_dir: str) -> KeyedTable:
    """Return the table of malformed lines and their validation errors."""
    schema = "file_name string, line_no bigint, verdict string, line string"
    return KeyedTable(spark, f"{state_dir}/quarantine", schema, _LINE_KEY)


class CrawledEdges:
    """Directed edges from crawler files, with occurrence counts and first and last arrival times.

    A ledger records every accepted line. Each ledger commit contains only new lines and is applied
    to the edge table exactly once, so loads are idempotent across reruns and restarts.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.quarantine = quarantine_table(spark, state_dir)
        self.ledger = KeyedTable(
            spark,
            f"{state_dir}/ledger",
            "file_name string, line_no bigint, src bigint, dst bigint, landed_at timestamp",
            _LINE_KEY,
        )
        self.edges = KeyedTable(
            spark,
            f"{state_dir}/edges",
            "src bigint, dst bigint, sightings bigint,"
            " first_landed timestamp, last_landed timestamp",
            ("src", "dst"),
        )

    def load(self, lines_df: DataFrame) -> None:
        """Load one batch with columns ``file_name, line_no, line, landed_at``."""
        with scratch_scope(lines_df.sparkSession):
            validated_df = materialize(validate_lines(lines_df))
            self.quarantine.put(filter_malformed_lines(validated_df))
            self.ledger.insert_missing(filter_valid_lines(validated_df))
        self.edges.catch_up(self.ledger, self._count_sightings)

    def backfill(self, lines_df: DataFrame, num_batches: int) -> None:
        """Load a backlog in ``landed_at`` order, split into batches of roughly equal size."""
        landed_micros = unix_micros("landed_at")
        quantiles = [i / num_batches for i in range(1, num_batches + 1)]
        cutoffs = (
            lines_df.agg(percentile_approx(landed_micros, quantiles)).first()[0] or []
        )
        for cutoff in cutoffs[:-1]:
            self.load(lines_df.filter(landed_micros <= cutoff))
            lines_df = lines_df.filter(landed_micros > cutoff)
        self.load(lines_df)

    def _count_sightings(self, version: int) -> None:
        edge_stats_df = (
            self.ledger.changes(version)
            .groupBy("src", "dst")
            .agg(
                count("*").alias("sightings"),
                F.min("landed_at").alias("first_landed"),
                F.max("landed_at").alias("last_landed"),
            )
        )
        merge_exprs = {
            "sightings": col("sightings") + coalesce("stored.sightings", lit(0)),
            "first_landed": least("first_landed", "stored.first_landed"),
            "last_landed": greatest("last_landed", "stored.last_landed"),
        }
        self.edges.commit(
            self.edges.with_stored(edge_stats_df).withColumns(merge_exprs)
        )
