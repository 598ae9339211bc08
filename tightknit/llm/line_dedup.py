"""Exact and near-duplicate line removal across a corpus, using only built-in Spark functions.

Exact duplicates are combined before the shuffle. Each distinct line gets a MinHash signature of its
character shingles, and lines that share an LSH band become candidate pairs. ``linking`` verifies
them by exact Jaccard similarity and clusters them with union-find. The first line of each cluster
is kept.
"""

from dataclasses import dataclass
from functools import partial
from random import Random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    encode,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tightknit.llm.documents import (
    has_word,
    deduplicate_by_id,
    let,
    lines,
    packed,
    unpack_documents,
)
from tightknit.llm.linking import (
    find_sparse_colliding_buckets,
    cluster_by_similarity,
    with_first_id,
)
from tightknit.llm.staging import StagedTable
from tightknit.session import temporary_settings

# Lines are sliced as UTF-16, so indexing a character needs no scan from the start of the line.
_CHAR_BYTES = 2
# Shingles per signature update. Batching amortizes the cost of looking up the aggregation buffer.
_SHINGLES_PER_ROW = 24
# Limit file size, because the task that reads a signature file holds all its bands in memory.
_BANDS_PER_FILE = 2_000_000
# Above this bucket size, prefix filtering is cheaper than enumerating all pairs.
_LARGE_BUCKET_THRESHOLD = 12
# Multiplications built under this setting wrap modulo 2**64, regardless of when they are evaluated.
_ALLOW_OVERFLOW_CONF = {"spark.sql.ansi.enabled": "false"}


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and MinHash LSH settings for near-duplicate line detection.

    Attributes:
        shingle_chars: Shingle length in characters, counting those above U+FFFF as two. A shorter
            line forms a single shingle.
        threshold: Minimum Jaccard similarity between the shingle sets of two duplicate lines.
        bands: Number of LSH bands. Lines that collide in any band become candidates.
        band_rows: Number of MinHash values per band.
        seed: Random seed for the hash functions.
    """

    shingle_chars: int = 9
    threshold: float = 0.8
    bands: int = 20
    band_rows: int = 4
    seed: int = 0

    def recall(self, similarity: float) -> float:
        """Return the collision probability at this similarity (0.99997 at 0.8 by default)."""
        return 1 - (1 - similarity**self.band_rows) ** self.bands


def deduplicate_lines(
    docs: DataFrame, config: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Remove duplicate lines and return ``doc_id, n_lines, n_removed, text`` for each document.

    Lines are split on line feeds and compared without normalization. Similar lines are clustered
    transitively, and only the first line of each cluster is kept, ordered by document id and then
    line number.

    Blank lines are kept and not counted. Null text stays null, and text with all lines removed
    becomes empty. Long lines are not truncated. Rows with a null id are dropped, documents are
    deduplicated by id, and other columns are ignored.
    """
    deduplicated = _rebuild_deduplicated_docs(docs.select("doc_id", "text"), config)
    n_lines = size(F.filter("lines", has_word)).cast("bigint")
    with_counts = deduplicated.withColumn("n_lines", n_lines)
    n_removed = col("n_lines") - size("kept_lines")
    return with_counts.select("doc_id", "n_lines", n_removed.alias("n_removed"), "text")


def drop_duplicate_lines(
    docs: DataFrame, config: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Remove duplicate lines as ``deduplicate_lines`` does, keeping all document columns."""
    return unpack_documents(_rebuild_deduplicated_docs(docs, config), col("text"))


def _rebuild_deduplicated_docs(docs: DataFrame, config: LineSimilarity) -> DataFrame:
    """Return packed documents with ``lines``, ``kept_lines`` indices and the rebuilt ``text``."""
    docs = deduplicate_by_id(docs)
    lines_to_keep = _find_lines_to_keep(docs.select("doc_id", "text"), config)
    kept_indices = coalesce("kept_lines", array().cast("array<int>"))
    df = lines_to_keep.attach(packed(docs, "doc_id"), "doc_id")
    df = df.withColumns({"lines": lines("doc.text"), "kept_lines": kept_indices})
    blank_indices = array_compact(
        transform("lines", lambda line, i: when(~has_word(line), i))
    )
    output_indices = sort_array(concat("kept_lines", blank_indices))
    output_lines = transform(output_indices, lambda i: get("lines", i))
    return df.withColumn(
        "text", when(isnotnull("doc.text"), array_join(output_lines, "\n"))
    )


def _find_lines_to_keep(texts: DataFrame, config: LineSimilarity) -> StagedTable:
    """Return ``doc_id, kept_lines`` for documents containing the first line of any cluster."""
    band_hashes = _compute_band_hashes(_get_distinct_lines(texts), config)
    write_settings = {
        "spark.sql.files.maxRecordsPerFile": str(_BANDS_PER_FILE // config.bands)
    }
    with temporary_settings(texts.sparkSession, write_settings):
        signatures = StagedTable(
            band_hashes.withColumn("id", monotonically_increasing_id())
        )
    positions = signatures.rows.select("id", "doc_id", "line_no")
    bands = array(*(f"band_{band}" for band in range(config.bands)))
    entries = signatures.rows.select("id", "copies", explode(bands).alias("bucket"))
    members = find_sparse_colliding_buckets(entries, signatures.count * config.bands)
    candidate_ids = StagedTable(members.compact.select("id").distinct())
    candidate_positions = StagedTable(
        candidate_ids.attach(positions, "id", "semi").hint("rebalance")
    )
    clusters = cluster_by_similarity(
        _generate_candidate_pairs(members.compact),
        with_first_id(members.compact.filter(col("size") > _LARGE_BUCKET_THRESHOLD)),
        partial(_fetch_lines, texts, candidate_positions.compact),
        partial(_shingle_set, config.shingle_chars),
        config.threshold,
    )
    first_occurrences = (
        clusters.find(candidate_positions.compact, "id", "root")
        .groupBy("root")
        .agg(F.min(struct("doc_id", "line_no")).alias("first"))
        .select("first.*")
        .union(candidate_ids.attach(positions, "id", "anti").drop("id"))
    )
    lines_to_keep = StagedTable(
        first_occurrences.groupBy("doc_id").agg(
            collect_list("line_no").alias("kept_lines")
        )
    )
    for table in (signatures, members, candidate_ids, candidate_positions):
        table.release()
    return lines_to_keep


def _get_distinct_lines(texts: DataFrame) -> DataFrame:
    """Return each distinct ``line`` with its 128-bit key, ``copies`` count and first position."""
    return (
        texts.select("doc_id", posexplode(lines("text")).alias("line_no", "line"))
        .filter(has_word(col("line")))
        .groupBy(xxhash64("line").alias("high"), xxhash64(lit(1), "line").alias("low"))
        .agg(
            count("*").alias("copies"),
            F.min(struct("doc_id", "line_no", "line")).alias("first"),
        )
        .select("high", "low", "copies", "first.*")
    )


def _compute_band_hashes(
    distinct_lines: DataFrame, config: LineSimilarity
) -> DataFrame:
    """Replace each line with one hash per band of its MinHash signature.

    Shingles are exploded into rows because Spark does not generate code for the equivalent loop
    over an array. They are grouped by the lines' existing partition key, so no shuffle is needed.
    """
    width = config.shingle_chars * _CHAR_BYTES
    passthrough_cols = ("copies", "doc_id", "line_no")
    stride = lit(_SHINGLES_PER_ROW * _CHAR_BYTES)
    shingles = {
        f"shingle_{step}": xxhash64(
            substring("chars", least(col("start") + step * _CHAR_BYTES, "last"), width)
        )
        for step in range(_SHINGLES_PER_ROW)
    }
    rng = Random(config.seed)

    def build_min_hash() -> Column:
        multiplier = rng.randrange(-(2**63), 2**63) | 1
        # Shingles are already hashed, so odd multipliers suffice for uncorrelated permutations.
        hashes = ", ".join(f"{name} * {multiplier}L" for name in shingles)
        return expr(f"min(least({hashes}))")

    bands = (
        xxhash64(*(build_min_hash() for _ in range(config.band_rows))).alias(
            f"band_{band}"
        )
        for band in range(config.bands)
    )
    shingled = (
        distinct_lines.withColumn("chars", _encode_utf16(col("line")))
        .withColumn("last", _last_shingle_start(col("chars"), width))
        .withColumn("start", explode(sequence(lit(1), "last", stride)))
        .withColumns(shingles)
    )
    with temporary_settings(distinct_lines.sparkSession, _ALLOW_OVERFLOW_CONF):
        return (
            shingled.groupBy("high", "low", *passthrough_cols)
            .agg(*bands)
            .drop("high", "low")
        )


def _generate_candidate_pairs(members: DataFrame) -> DataFrame:
    """Pair each line with the most frequent in its salted bucket; emit all pairs in small ones."""
    window = Window.partitionBy("bucket", "piece").orderBy(desc("copies"), "id")
    is_large_bucket = col("size") > _LARGE_BUCKET_THRESHOLD
    preceding_ids = collect_list("id").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    candidate_ids = F.slice(
        "before", 1, when(is_large_bucket, 1).otherwise(_LARGE_BUCKET_THRESHOLD)
    )
    return (
        members.withColumn("before", preceding_ids)
        .select("id", posexplode(candidate_ids).alias("rank", "b"))
        .select(col("id").alias("a"), "b", (col("rank") == 0).alias("nearest"))
    )


def _fetch_lines(texts: DataFrame, places: DataFrame, ids: StagedTable) -> DataFrame:
    """Return ``id, content`` for the given line ids, read from their source documents."""
    line_refs = collect_list(struct("id", "line_no")).alias("wanted")
    refs_by_doc = StagedTable(
        ids.attach(places, "id", "inner").groupBy("doc_id").agg(line_refs)
    )
    return (
        refs_by_doc.attach(texts, "doc_id", "inner")
        .select(lines("text").alias("lines"), "wanted")
        .select("lines", inline("wanted"))
        .select("id", get("lines", "line_no").alias("content"))
    )


def _shingle_set(shingle_chars: int, line: Column) -> Column:
    width = shingle_chars * _CHAR_BYTES

    def hash_shingles(encoded: Column) -> Column:
        starts = sequence(lit(1), _last_shingle_start(encoded, width), lit(_CHAR_BYTES))
        return transform(
            starts, lambda start: xxhash64(substring(encoded, start, width))
        )

    return array_distinct(let(_encode_utf16(line), hash_shingles))


def _encode_utf16(line: Column) -> Column:
    return encode(make_valid_utf8(line), "UTF-16LE")


def _last_shingle_start(encoded: Column, width: int) -> Column:
    return greatest(length(encoded) - width + 1, lit(1))
