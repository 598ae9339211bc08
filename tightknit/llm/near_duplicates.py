"""Near-duplicate detection using MinHash and an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree sorts documents by a different rotation of their signatures, so those with the longest
common prefix are adjacent. Starting at the minimum depth, each region (documents sharing a prefix)
is split on longer prefixes until it is small enough. Candidate pairs are documents that share a
region or are adjacent, and they are verified against their full shingle sets. Where a region was
split, the exact search in ``linking`` recovers any missed links, so recall depends only on the
minimum depth.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lead,
    length,
    lit,
    ltrim,
    posexplode,
    struct,
)

from tightknit.llm.documents import deduplicate_by_id
from tightknit.llm.linking import (
    PIECE_ROWS,
    find_colliding_buckets,
    cluster_by_similarity,
)
from tightknit.llm.staging import StagedTable
from tightknit.llm.tokens import (
    map_chunks,
    ngram_fingerprints,
    run_starts,
    split_words,
    with_sanitized_text,
)

# Number of one-byte digits in a label beyond the minimum depth.
_TAIL_DIGITS = 8
_SHINGLES_PER_BLOCK = 1024


@dataclass(frozen=True)
class LSHForestConfig:
    """Configuration for an LSH forest.

    Attributes:
        trees: Number of trees, each with its own sort order.
        least_depth: Minimum number of MinHash values that candidates must share.
        region_size: Maximum number of documents in a region before it is split.
        seed: Random seed for the hash functions.
    """

    trees: int = 32
    least_depth: int = 5
    region_size: int = 12
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.trees, self.least_depth) < 1
            or not 2 <= self.region_size <= PIECE_ROWS
        ):
            raise ValueError(
                f"a forest needs trees, depth and regions of 2 to {PIECE_ROWS}"
            )

    def miss_rate(self, similarity: float) -> float:
        """Return the false negative probability at this similarity (3e-6 at 0.8 by default)."""
        return (1 - similarity**self.least_depth) ** self.trees


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    forest: LSHForestConfig = LSHForestConfig(),
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, n_shingles, component_id, kept`` per document.

    A document's shingle set contains its distinct n-grams of ``shingle_words`` words, after ASCII
    lowercasing. A shorter text forms a single shingle. Documents are linked if the Jaccard
    similarity of their sets is at least ``threshold``. ``component_id`` is the smallest id in the
    connected component, and ``kept`` is true for that document.

    Null and blank texts have no shingles or links. Long texts are not truncated. Rows with a null
    id are dropped, documents are deduplicated by id, and other columns are ignored.
    """
    return _cluster_texts(
        deduplicate_by_id(docs.select("doc_id", "text")),
        shingle_words,
        threshold,
        forest,
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    forest: LSHForestConfig = LSHForestConfig(),
) -> DataFrame:
    """Return one row, with all columns, per document that ``cluster_near_duplicates`` keeps."""
    docs = deduplicate_by_id(docs)
    clusters = _cluster_texts(
        docs.select("doc_id", "text"), shingle_words, threshold, forest
    )
    duplicate_ids = StagedTable(clusters.filter(~col("kept")).select("doc_id"))
    return duplicate_ids.attach(docs, "doc_id", "anti").to(docs.schema)


def _cluster_texts(
    texts: DataFrame, shingle_words: int, threshold: float, forest: LSHForestConfig
) -> DataFrame:
    texts = with_sanitized_text(texts)
    schema = "doc_id bigint, n_shingles bigint, digest binary, bucket array<bigint>, tail array<bigint>"
    signatures = StagedTable(
        map_chunks(texts, partial(_compute_signatures, shingle_words, forest), schema)
    ).rows

    # Deduplicate identical shingle sets so each is indexed only once, under its smallest id.
    by_digest = signatures.filter("n_shingles > 0").groupBy("digest")
    digest_counts = by_digest.agg(
        count("*").alias("copies"), F.min("doc_id").alias("first")
    )
    signatures = StagedTable(digest_counts.filter("copies > 1"), size="copies").lookup(
        signatures, "digest", "left"
    )
    signatures = signatures.withColumn("id", coalesce("first", "doc_id"))
    representatives = signatures.filter("n_shingles > 0 AND id = doc_id")
    labels = representatives.select("id", inline(arrays_zip("bucket", "tail")))

    def compute_shingle_sets(ids: StagedTable) -> DataFrame:
        selected_texts = ids.attach(
            texts.withColumnRenamed("doc_id", "id"), "id", "inner"
        )
        return map_chunks(
            selected_texts,
            partial(_shingle_chunk, shingle_words),
            "id bigint, content array<bigint>",
        )

    bucket_members = find_colliding_buckets(labels)
    candidates = _generate_candidate_pairs(bucket_members, forest.region_size)
    oversized_buckets = bucket_members.filter(col("size") > forest.region_size)
    clusters = cluster_by_similarity(
        candidates,
        oversized_buckets,
        compute_shingle_sets,
        lambda content: content,
        threshold,
    )
    is_canonical = (col("doc_id") == col("component_id")).alias("kept")
    assignments = clusters.find(
        signatures.select("doc_id", "n_shingles", "id"), "id", "component_id"
    )
    return assignments.select("doc_id", "n_shingles", "component_id", is_canonical)


def _generate_candidate_pairs(bucket_members: DataFrame, region_size: int) -> DataFrame:
    """Generate candidate pairs from ``bucket, tail`` labels. A bucket is a minimum-depth node."""
    window = Window.partitionBy("bucket", "piece").orderBy("tail", "id")
    tail = col("tail")
    # A node is oversized if two of its leaves are ``region_size`` rows apart.
    oversized_depth = _common_prefix_length(
        tail, lead("tail", region_size).over(window)
    )
    depth = F.max("too_large").over(window.rowsBetween(-region_size, 0)) + 1
    following_rows = collect_list(struct("id", "tail")).over(
        window.rowsBetween(1, region_size - 1)
    )
    is_adjacent = col("gap") == 0
    return (
        bucket_members.withColumn("too_large", oversized_depth)
        .withColumns({"depth": coalesce(depth, lit(0)), "ahead": following_rows})
        .select("id", "tail", "depth", posexplode("ahead").alias("gap", "other"))
        .filter(
            is_adjacent
            | (_common_prefix_length(tail, col("other.tail")) >= col("depth"))
        )
        .select(
            col("id").alias("a"),
            col("other.id").alias("b"),
            is_adjacent.alias("nearest"),
        )
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the number of leading bytes shared by two bigints."""
    differing_nibbles = length(ltrim(F.hex(left.bitwiseXOR(right)), lit("0")))
    return _TAIL_DIGITS - ceil(differing_nibbles / 2)


def _iter_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle fingerprints of each text."""
    tokens = split_words(pc.ascii_lower(texts))
    word_fingerprints = tokens.fingerprints()
    shingles = ngram_fingerprints(word_fingerprints, shingle_words)
    for start, stop in pairwise(tokens.offsets.tolist()):
        if stop - start < shingle_words:
            yield ngram_fingerprints(word_fingerprints[start:stop], stop - start)
        else:
            doc_shingles = np.sort(shingles[start : stop - shingle_words + 1])
            yield doc_shingles[run_starts(doc_shingles)]


def _shingle_chunk(shingle_words: int, chunk: pa.RecordBatch) -> dict:
    shingle_sets = [
        shingles.view(np.int64)
        for shingles in _iter_shingle_sets(chunk["text"], shingle_words)
    ]
    return {"id": chunk["id"], "content": shingle_sets}


def _compute_signatures(
    shingle_words: int, forest: LSHForestConfig, chunk: pa.RecordBatch
) -> dict:
    """Compute each text's shingle count, shingle set digest and per-tree labels."""
    num_hashes = forest.trees * forest.least_depth
    rng = np.random.default_rng(forest.seed)
    multipliers = rng.integers(2**32, size=num_hashes, dtype=np.uint32) | 1
    shingle_sets = list(_iter_shingle_sets(chunk["text"], shingle_words))
    signatures = np.full((len(shingle_sets), num_hashes), 2**32 - 1, np.uint32)
    for signature, shingles in zip(signatures, shingle_sets):
        for start in range(0, len(shingles), _SHINGLES_PER_BLOCK):
            block = shingles[start : start + _SHINGLES_PER_BLOCK].astype(np.uint32)
            np.minimum(
                signature, np.outer(block, multipliers).min(axis=0), out=signature
            )

    prefix_hashes = ngram_fingerprints(
        signatures.ravel().astype(np.uint64), forest.least_depth
    )
    tail_indices = np.arange(1, forest.trees + 1)[
        :, None
    ] * forest.least_depth + np.arange(_TAIL_DIGITS)
    tails = (
        signatures[:, tail_indices.ravel() % num_hashes]
        .astype(np.uint8, order="C")
        .view(">i8")
    )
    return {
        "doc_id": chunk["doc_id"],
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "digest": [
            xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
        ],
        "bucket": list(
            prefix_hashes[:: forest.least_depth]
            .astype(np.int64)
            .reshape(-1, forest.trees)
        ),
        "tail": list(tails.astype(np.int64)),
    }
