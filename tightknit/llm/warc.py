"""Build, read and write WARC (ISO 28500) web archive records as DataFrames.

Each record is a row of ``header, http_header, payload``, which concatenate to its exact bytes.
``header`` is a string containing the WARC fields and the terminating blank line. ``http_header`` is
the HTTP header block including its blank line, and is empty for non-HTTP records. ``http_header``
and ``payload`` are both binary.
"""

import gzip
import re
from collections.abc import Iterator
from io import BufferedReader, BytesIO
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
)

from tightknit.llm.documents import deduplicate_by_id, null_to_empty
from tightknit.llm.tokens import CHUNK_BYTES

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = "\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH = re.compile(rb"\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT = re.compile(rb"\ncontent-type:[ \t]*application/http", re.IGNORECASE)
_END_OF_HTTP_HEADER = re.compile(rb"\r?\n\r?\n")


def header_field(name: str) -> Column:
    """Extract a WARC field from the ``header`` column, or null if it is missing or empty."""
    return nullif(regexp_extract("header", _field_pattern(name), 1), lit(""))


def build_response_records(pages: DataFrame, fetched_at: str) -> DataFrame:
    """Build one response record per ``page_id, url, html`` row, dated ``fetched_at`` (ISO, UTC).

    The payload is the UTF-8 encoded HTML, or empty if it is null. The ``Page-ID`` field stores the
    page id, from which the record id is derived. A null URL becomes ``about:blank``, and spaces,
    tabs and line breaks in URLs are percent-encoded. Rows with a null id are dropped, pages are
    deduplicated by id, and other columns are ignored.
    """
    target_uri = coalesce("url", lit("about:blank"))
    for char in " \t\r\n":
        target_uri = replace(target_uri, lit(char), lit(f"%{ord(char):02X}"))
    id_hash = md5(concat_ws(" ", lit(fetched_at), "page_id", "target"))
    uuid = regexp_replace(
        id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": length("payload"),
        },
    )
    header = _build_header(
        "WARC/1.1",
        {
            "WARC-Type": lit("response"),
            "WARC-Record-ID": concat(lit("<urn:uuid:"), uuid, lit(">")),
            "WARC-Date": lit(fetched_at),
            "WARC-Target-URI": col("target"),
            "WARC-Payload-Digest": concat(lit("sha256:"), sha2("payload", 256)),
            "Page-ID": col("page_id"),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": length("http_header") + length("payload"),
        },
    )
    return (
        deduplicate_by_id(pages.select("page_id", "url", "html"), "page_id")
        .select(
            "page_id",
            target_uri.alias("target"),
            null_to_empty("html").cast("binary").alias("payload"),
        )
        .withColumn("http_header", http_header.cast("binary"))
        .select(header.alias("header"), "http_header", "payload")
    )


def build_revisit_header(refers_to: Column, digest: Column) -> Column:
    """Rewrite a response ``header`` as a revisit of the record with this SHA-256 payload digest."""
    fields = {
        "WARC-Type": lit("revisit"),
        "WARC-Profile": lit(_REVISIT_PROFILE),
        "WARC-Refers-To": refers_to,
        "WARC-Payload-Digest": concat(lit("sha256:"), digest),
        "Content-Length": length("http_header"),
    }
    stale_pattern = "|".join(
        _field_pattern(name) for name in [*fields, "WARC-Block-Digest"]
    )
    return _build_header(
        regexp_replace("header", rf"{stale_pattern}|[\r\n]+\z", ""), fields
    )


def write_warc(
    records: DataFrame, output_dir: str, records_per_file: int = 2000
) -> None:
    """Write the records to a new directory as gzipped WARC files.

    Uses Spark's text writer, which passes bytes through, supports any file system and commits
    atomically. As a result, each file is a single gzip stream named ``part-*.txt.gz``.
    """
    parts = (col(name).cast("binary") for name in ("header", "http_header", "payload"))
    options = {
        "maxRecordsPerFile": records_per_file,
        "zlib.compress.level": "BEST_SPEED",
    }
    writer = records.select(concat(*parts).cast("string")).write.options(**options)
    writer.text(output_dir, compression="gzip", lineSep=_BLANK_LINE)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files at ``path``, either uncompressed or gzipped per file or per record.

    A task holds a file's raw bytes in memory and decompresses a few records at a time. A truncated
    or malformed record fails the job with an error that names the file.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                try:
                    yield from _batch_records(_parse_records(content.as_py()))
                except (ValueError, EOFError, gzip.BadGzipFile) as error:
                    raise ValueError(
                        f"{file_path} is not a whole WARC file: {error}"
                    ) from error

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    records = files.mapInArrow(
        parse_files, "header binary, http_header binary, payload binary"
    )
    return records.withColumn("header", col("header").cast("string"))


def _field_pattern(name: str) -> str:
    return rf"\r\n(?i:{re.escape(name)}):[ \t]*([^\r\n]*)"


def _build_header(prefix: Column | str, fields: dict[str, Column]) -> Column:
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat(concat_ws("\r\n", lit(prefix), *lines), lit(_BLANK_LINE))


def _parse_records(content: bytes) -> Iterator[tuple[bytes, bytes, bytes]]:
    stream: BinaryIO = BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = BufferedReader(gzip.GzipFile(fileobj=stream), CHUNK_BYTES)
    for version_line in stream:
        if version_line.isspace():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {version_line[:20]!r}")
        header = version_line
        for line in stream:
            header += line
            if line == b"\r\n":
                break
        length_match = _CONTENT_LENGTH.search(header)
        if not length_match or len(block := stream.read(int(length_match[1]))) < int(
            length_match[1]
        ):
            raise ValueError("a record has no length or ends before it")
        separator_match = _HTTP_CONTENT.search(header) and _END_OF_HTTP_HEADER.search(
            block
        )
        payload_start = separator_match.end() if separator_match else 0
        yield header, block[:payload_start], block[payload_start:]


def _batch_records(
    records: Iterator[tuple[bytes, bytes, bytes]],
) -> Iterator[pa.RecordBatch]:
    for first_record in records:
        batch, batch_bytes = [first_record], sum(map(len, first_record))
        while batch_bytes < CHUNK_BYTES and (record := next(records, None)):
            batch.append(record)
            batch_bytes += sum(map(len, record))
        columns = [pa.array(column, pa.binary()) for column in zip(*batch)]
        yield pa.record_batch(columns, names=["header", "http_header", "payload"])
