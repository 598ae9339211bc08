"""A content-addressed web archive that deduplicates payloads and keeps each record's exact headers.

An archive is a directory with two Parquet tables. ``payloads`` has ``digest, payload``, keyed by the
payload's SHA-256. ``headers`` has one ``header, http_header, digest, payload_bytes`` row per record.
Joining them reconstructs the original records byte for byte, in the format described in ``warc``.
"""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    max_by,
    octet_length,
    raise_error,
    sha2,
    struct,
    when,
)

from tightknit.llm.staging import StagedTable
from tightknit.llm.warc import header_field, build_revisit_header, write_warc
from tightknit.plans.scratch import shuffle_cleanup
from tightknit.plans.skew import HotKeys
from tightknit.sources.files import require_path_absent


@dataclass(frozen=True)
class Archive:
    """A content-addressed web archive stored in ``folder``."""

    spark: SparkSession
    folder: str

    @classmethod
    def create(cls, records: DataFrame, output_dir: str) -> "Archive":
        """Write ``header, http_header, payload`` to a new directory. The records are read twice.

        Digests are computed from the payload bytes, never taken from a header. Nulls are stored as
        empty values, duplicate records are preserved, and other columns are ignored.
        """
        spark = records.sparkSession
        require_path_absent(spark, output_dir)
        normalized = records.select(
            coalesce("header", lit("")).alias("header"),
            *(
                coalesce(name, lit(b"")).alias(name)
                for name in ("http_header", "payload")
            ),
        )
        with_digest = normalized.withColumn("digest", sha2("payload", 256))
        with shuffle_cleanup(spark):
            payloads = with_digest.select("digest", "payload").dropDuplicates(
                ["digest"]
            )
            payloads.write.parquet(f"{output_dir}/payloads", compression="zstd")
        headers = with_digest.withColumn(
            "payload_bytes", length("payload").cast("bigint")
        )
        headers.drop("payload").write.parquet(
            f"{output_dir}/headers", compression="zstd"
        )
        return cls(spark, output_dir)

    @property
    def headers(self) -> DataFrame:
        """The headers table, with one row per record."""
        return self.spark.read.parquet(f"{self.folder}/headers")

    @property
    def payloads(self) -> DataFrame:
        """The payloads table, with one row per distinct payload."""
        return self.spark.read.parquet(f"{self.folder}/payloads")

    def records(self, condition: Column | None = None) -> DataFrame:
        """Return the original records, optionally filtered by a condition on ``headers``.

        A missing payload or a digest mismatch fails the job.
        """
        return self._restored(
            self.headers if condition is None else self.headers.filter(condition)
        )

    def export(
        self,
        output_dir: str,
        rank: Column,
        min_bytes: int = 1000,
        file_bytes: int = 8 << 20,
    ) -> None:
        """Write all records as WARC files of about ``file_bytes``, deduplicating large payloads.

        Among responses that share a payload of at least ``min_bytes``, the one whose header has the
        highest ``rank``, then the highest record id, is kept. The rest become revisits referring to it.
        """
        record_id = header_field("WARC-Record-ID")
        is_large = (header_field("WARC-Type") == "response") & (
            col("payload_bytes") >= min_bytes
        )
        headers = self.headers
        originals = (
            headers.filter(is_large)
            .groupBy("digest")
            .agg(count("*").alias("copies"), max_by(record_id, struct(rank, record_id)))
            .filter("copies > 1")
            .toDF("digest", "copies", "original")
        )
        with_original = StagedTable(originals, size="copies").lookup(
            headers, "digest", "left"
        )
        is_revisit = (is_large & (record_id != col("original"))).eqNullSafe(True)
        revisits = with_original.filter(is_revisit).select(
            build_revisit_header(col("original"), col("digest")),
            "http_header",
            lit(b""),
        )
        record_bytes = octet_length("header") + col("payload_bytes")
        avg_record_bytes = headers.agg(avg(record_bytes)).first()[0] or 1
        records = self._restored(with_original.filter(~is_revisit)).union(revisits)
        with shuffle_cleanup(self.spark):
            write_warc(records, output_dir, ceil(file_bytes / avg_record_bytes))

    def _restored(self, headers: DataFrame) -> DataFrame:
        payloads = self.payloads.hint("merge")
        joined = HotKeys.of(headers, ["digest"]).join(
            headers, payloads, ["digest"], "left"
        )
        payload_error = raise_error(
            concat(lit("missing or damaged payload "), "digest")
        )
        payload = when(sha2("payload", 256) == col("digest"), col("payload"))
        return joined.select(
            "header", "http_header", payload.otherwise(payload_error).alias("payload")
        )


def resolve_revisits(
    records: DataFrame, own_expr: Column, original_expr: Column
) -> DataFrame:
    """Return ``record_type, own, original`` for each record, resolving revisits to their originals.

    ``own_expr`` is evaluated on the record itself. ``original_expr`` is evaluated on the record that
    holds the payload: the referenced record for a revisit, otherwise the record itself. ``original``
    is null if that record is missing. No payload is shuffled unless an expression includes it.
    """
    record_type = header_field("WARC-Type")
    is_revisit = record_type.eqNullSafe("revisit")
    index = StagedTable(
        records.select(
            when(is_revisit, header_field("WARC-Refers-To")).otherwise(
                header_field("WARC-Record-ID")
            ),
            record_type,
            own_expr,
            when(~is_revisit, original_expr),
        ).toDF("holder", "record_type", "own", "original")
    ).rows
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = index.filter(~is_revisit)
    revisits = index.filter(is_revisit).drop("original")
    originals = non_revisits.select("holder", "original").dropDuplicates(["holder"])
    resolved = HotKeys.of(revisits, ["holder"]).join(
        revisits, originals, ["holder"], "left"
    )
    return non_revisits.unionByName(resolved).drop("holder")
