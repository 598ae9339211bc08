"""Byte-exact round-trip tests for WARC files and the content-addressed archive (synthetic pages)."""

import gzip

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, struct

from tests.llm.support import make_dirty_df
from tests.support import create_df, collect_sorted_rows
from tightknit.llm.archive import Archive, resolve_revisits
from tightknit.llm.queries import SCHEMAS
from tightknit.llm.warc import (
    header_field,
    read_warc,
    build_response_records,
    write_warc,
)

DATE = "2024-01-01T00:00:00Z"
HTTP = b"HTTP/1.1 200 OK\r\nX-Odd:  \xff\r\n\r\n"
BINARY_PAYLOAD = bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\nContent-Length: 1\r\n\r\n"


def make_warc_record(record_type, http_header, payload):
    content_type = "application/http" if http_header else "text/plain"
    length = len(http_header + payload)
    fields = f"WARC-Type: {record_type}\r\ncontent-type:{content_type}\r\nContent-Length:  {length}"
    return f"WARC/1.0\r\n{fields}\r\nNote: é\r\n\r\n", http_header, payload


RECORDS = [
    make_warc_record("warcinfo", b"", b""),
    make_warc_record("resource", b"", BINARY_PAYLOAD),
]
RECORDS += [make_warc_record("response", HTTP, BINARY_PAYLOAD)] * 9 + [
    make_warc_record("response", HTTP, b"x" * 5_000_000)
]
SERIALIZED_RECORDS = [
    header.encode() + http + payload + b"\r\n\r\n" for header, http, payload in RECORDS
]


@pytest.mark.usefixtures("either_plan")
def test_external_records_round_trip_exactly(spark, tmp_path):
    (tmp_path / "in.warc.gz").write_bytes(
        b"".join(map(gzip.compress, SERIALIZED_RECORDS))
    )
    archive = Archive.create(
        read_warc(spark, f"{tmp_path}/in.warc.gz"), f"{tmp_path}/archive"
    )
    assert archive.payloads.count() == 3
    assert collect_sorted_rows(archive.records()) == sorted(RECORDS)

    write_warc(
        archive.records(header_field("WARC-Type") == "resource"), f"{tmp_path}/out"
    )
    files = (path.read_bytes() for path in (tmp_path / "out").glob("part-*"))
    assert b"".join(map(gzip.decompress, files)) == SERIALIZED_RECORDS[1]


@pytest.mark.usefixtures("either_plan")
def test_export_deduplicates_large_payloads(spark, tmp_path):
    large, small = "é" * 500, "e" * 999
    htmls = [large] * 9 + [small, small, None, "", "other" * 300]
    urls = [None, "http://a/\r\nPage-ID: 99"]
    rows = [(key, urls[key % 2], html) for key, html in enumerate(htmls)]
    records = build_response_records(
        make_dirty_df(create_df(spark, rows, SCHEMAS["pages"]), "page_id"), DATE
    )
    page_id = header_field("Page-ID").cast("bigint")
    archive = Archive.create(records, f"{tmp_path}/archive")
    archive.export(f"{tmp_path}/warc", page_id, file_bytes=4000)

    exported = read_warc(spark, f"{tmp_path}/warc")
    assert exported.filter(col("payload") == large.encode()).count() == 1
    original = struct(
        page_id.alias("page_id"), col("payload").cast("string").alias("html")
    )
    resolved = resolve_revisits(exported, page_id, original).select(
        "own", "record_type", "original.*"
    )
    assert collect_sorted_rows(resolved) == [
        (key, "revisit" if key < 8 else "response", max(key, 8), html or "")
        for key, html in enumerate(htmls)
    ]


def test_rejects_corrupt_payload_and_existing_path(spark, tmp_path):
    pages = create_df(spark, [(1, "http://a/", "text")], SCHEMAS["pages"])
    archive = Archive.create(build_response_records(pages, DATE), f"{tmp_path}/good")
    archive.headers.write.parquet(f"{tmp_path}/bad/headers")
    archive.payloads.withColumn("payload", lit(b"test")).write.parquet(
        f"{tmp_path}/bad/payloads"
    )
    with pytest.raises(PySparkException, match="damaged payload"):
        Archive(spark, f"{tmp_path}/bad").records().collect()
    with pytest.raises(FileExistsError):
        Archive.create(archive.records(), f"{tmp_path}/good")


def test_truncated_file_error_includes_filename(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        SERIALIZED_RECORDS[0] + SERIALIZED_RECORDS[1][:-40]
    )
    with pytest.raises(PySparkException, match="cut.warc is not a whole WARC file"):
        read_warc(spark, str(tmp_path)).collect()
