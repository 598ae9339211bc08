"""Queries that run the corpus operators on a data directory, as ``(spark, data_dir)`` functions.

Where a query's leading columns can be expressed in SQL, the adjacent constant holds the DuckDB
equivalent, and the tests compare the two.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    sha1,
    sha2,
    struct,
    when,
)

from tightknit.llm.archive import Archive, resolve_revisits
from tightknit.llm.decontamination import contamination_report
from tightknit.llm.documents import words
from tightknit.llm.language_model import score_documents
from tightknit.llm.line_dedup import deduplicate_lines
from tightknit.llm.mixing import mix_sources, assign_round_robin_weights
from tightknit.llm.near_duplicates import cluster_near_duplicates
from tightknit.llm.pseudonyms import pseudonymize
from tightknit.llm.quality import assess_quality
from tightknit.llm.substrings import remove_repeats
from tightknit.llm.url_filter import classify_urls
from tightknit.llm.warc import header_field, read_warc, build_response_records
from tightknit.plans.literals import literal_table
from tightknit.plans.scratch import scratch_path

log = logging.getLogger(__name__)

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
PSEUDONYM_SECRET = "spark.tightknit.pseudonymSecret"
_TRIAL_SECRET = "a public key for trial runs"
# The pages table has no fetch timestamp.
_UNKNOWN_FETCH_TIME = "1970-01-01T00:00:00Z"

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_SQL = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_LOWER_WORDS_SQL = f"[translate(word, {_LOWER_SQL}) FOR word IN {_WORDS_SQL}]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents sharing at least 85% of their three-word shingles; keep the first of each."""
    docs = read_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, shingle_words=3, threshold=0.85)


NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_LOWER_WORDS_SQL} AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([w[i:i + 2] FOR i IN range(1, greatest(len(w) - 1, 2))]) AS s
    FROM split WHERE len(w) > 0
),
sizes AS (SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (s) GROUP BY ALL
),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 85 * (x.n + y.n - shared.n)
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""


def unique_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines from the documents, keeping the first occurrence."""
    return deduplicate_lines(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess each document by its length, repetition and distance to the language profiles."""
    return assess_quality(read_table(spark, data_dir, "documents"))


DOCUMENT_QUALITY_SQL = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_WORDS_SQL} AS w,
        [l FOR l IN string_split(whole, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(w) - 1)) AS start,
        unnest([w[i:i + 2] FOR i IN range(1, len(w) - 1)]) AS words
    FROM split
),
repeated AS (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(3) t(step) GROUP BY 1
)
SELECT doc_id, len(w) AS n_words, coalesce(list_sum([length(x) FOR x IN w]), 0) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows that occur in an earlier document and hash the remaining words."""
    cleaned = remove_repeats(read_table(spark, data_dir, "documents"), window=50)
    digest = sha2(concat_ws(" ", words("text")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


REPEATED_PASSAGES_SQL = f"""
WITH split AS (SELECT doc_id, {_WORDS_SQL} AS w FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(w) - 48)) AS start,
        unnest([array_to_string(w[i:i + 49], ' ') FOR i IN range(1, len(w) - 48)]) AS words
    FROM split
),
repeated AS (FROM windows QUALIFY min(doc_id) OVER (PARTITION BY words) < doc_id),
covered AS (SELECT DISTINCT doc_id, start + step AS place FROM repeated, range(50) t(step)),
placed AS (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM split),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN covered USING (doc_id, place) GROUP BY 1
)
SELECT doc_id, len(w) AS n_words, len(w) - coalesce(n, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with round-robin weights 1, 2, 3, using the corpus word count as the budget."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS)).usage


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, even with up to 20% of its words edited."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination_report(docs, benchmark)


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with language models trained on six sevenths of the corpus."""
    held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    return score_documents(read_table(spark, data_dir, "documents"), held_out)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII with pseudonyms, keyed by ``spark.tightknit.pseudonymSecret``."""
    secret = spark.conf.get(PSEUDONYM_SECRET, None)
    if not secret:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_SECRET
        )
    return pseudonymize(
        read_table(spark, data_dir, "documents"), secret or _TRIAL_SECRET
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages, export them as WARC files with revisit records, and describe each record.

    Among pages with an identical payload of at least 1000 bytes, the one with the highest id is
    the response record.
    """
    scratch_dir = scratch_path(spark)
    page_id = header_field("Page-ID").cast("bigint")
    records = build_response_records(
        read_table(spark, data_dir, "pages"), _UNKNOWN_FETCH_TIME
    )
    Archive.create(records, f"{scratch_dir}/archive").export(
        f"{scratch_dir}/warc", rank=page_id
    )
    payload_metadata = struct(
        page_id.alias("page_id"),
        length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
    )
    return resolve_revisits(
        read_warc(spark, f"{scratch_dir}/warc"), page_id, payload_metadata
    ).select(
        col("own").alias("page_id"),
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("original.page_id")).alias(
            "refers_to"
        ),
    )


ARCHIVED_PAGES_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    CASE WHEN payload_bytes >= 1000 AND page_id < last THEN 'revisit' ELSE 'response' END
        AS record_type,
    CASE WHEN record_type = 'revisit' THEN last END AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY payload) AS last
    FROM pages
)
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on the rules matching its URL and its aliases' URLs."""
    rules = literal_table(spark, URL_RULES, "host string, path string, verdict string")
    return classify_urls(read_table(spark, data_dir, "pages"), rules)


URL_VERDICTS_SQL = f"""
WITH rules(domain, start, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWER_SQL}) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(domain || start, length(domain || start)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, start)
GROUP BY ALL
"""
