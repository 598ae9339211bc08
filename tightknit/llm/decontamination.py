"""Benchmark decontamination using approximate string matching with a pigeonhole filter.

An item allowed up to ``k`` edits is split into ``k + 1`` segments, so any match contains at least
one segment exactly. Documents are scanned for these segments, and the window around each hit is
verified with the bit-parallel edit distance of Myers (1999). There are no false negatives within
the edit budget.

An edit inserts, deletes or substitutes one word. Words are normalized to lowercase letters and
digits, so spacing, case and punctuation do not count as edits. Items with few words, such as those
in scripts without spaces, are matched the same way at the character level.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    count,
    explode,
    isnotnull,
    lit,
    min_by,
    octet_length,
    struct,
    zeroifnull,
)

from tightknit.functions.columns import total
from tightknit.functions.draws import random_index
from tightknit.llm.documents import deduplicate_by_id, lines, words
from tightknit.llm.staging import StagedTable
from tightknit.llm.tokens import (
    Tokens,
    slice_batches,
    ngram_fingerprints,
    split_words,
    with_sanitized_text,
)
from tightknit.plans.lookups import ROW_OVERHEAD_BYTES

_MATCH_COLUMNS = ("doc_id", "item_id", "edits", "item_words")
_IGNORED_CHARS_PATTERN = r"[^\pL\pM\pN]+"
# A character in these scripts is a syllable, with roughly the information of several letters.
_SYLLABLE = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Hangul}]"
_SYLLABLE_LETTERS = 3

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark items against documents.

    Attributes:
        error_percent: Maximum edits, as a percentage of the item's word count, rounded down.
        min_words: Items with fewer words are matched by character-level edit distance.
        line_words: Item lines with at least this many words are also matched individually, to
            catch the fragments left behind by line deduplication.
        block_bytes: Approximate size of each broadcast block of the benchmark. Each block requires
            one scan of the documents. Does not affect the result.
        min_letters: Items below ``min_words`` with fewer letters and digits than this are likely
            to match by chance. They are skipped, and their count is logged as a warning.
            A Chinese, Japanese or Korean character counts as three letters.
    """

    error_percent: int = 20
    min_words: int = 6
    line_words: int = 13
    block_bytes: int = 4 << 20
    min_letters: int = 30

    def __post_init__(self):
        if (
            not 0 <= self.error_percent < 100
            or min(self.min_words, self.min_letters) < 1
        ):
            raise ValueError(
                "error_percent must be from 0 to 99, and both minimums at least 1"
            )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id, item_id, edits, item_words`` for each matching document and item.

    ``benchmark`` must have the columns ``item_id, text``. ``edits`` is the minimum edit distance
    between the item and any span of the document. If only individual lines of the item match,
    ``edits`` and ``item_words`` refer to the longest one. For items below ``min_words``, both are
    measured in characters.

    Null and empty texts never match. Long texts and items are not truncated. Rows with a null id
    are dropped, documents and items are deduplicated by id, and other columns are ignored.
    """
    return _find_matches(
        deduplicate_by_id(docs.select("doc_id", "text")), benchmark, config
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items, closest_item, edits`` for each document.

    Aggregates ``find_benchmark_matches``. Ties for the closest item go to the smallest id.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    closest = F.min(struct("edits", col("item_id").alias("closest_item"))).alias(
        "closest"
    )
    matches = _find_matches(texts, benchmark, config)
    summary = StagedTable(
        matches.groupBy("doc_id").agg(count("*").alias("n_items"), closest)
    )
    return summary.attach(texts.select("doc_id"), "doc_id").select(
        "doc_id",
        isnotnull("n_items").alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "closest.closest_item",
        "closest.edits",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the documents with no benchmark match, deduplicated by id and with all columns."""
    docs = deduplicate_by_id(docs)
    matched_ids = _find_matches(
        docs.select("doc_id", "text"), benchmark, config
    ).select("doc_id")
    return (
        StagedTable(matched_ids.distinct())
        .attach(docs, "doc_id", "anti")
        .to(docs.schema)
    )


def substring_edit_distance(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> int:
    """Return the minimum edit distance from a non-empty ``pattern`` to any substring of ``text``.

    Each column of the distance matrix is encoded as two bit vectors, ``vp`` and ``vn``, marking its
    positive and negative vertical deltas. ``hp`` and ``hn`` mark the horizontal deltas.
    """
    match_masks = defaultdict(int)
    for i, symbol in enumerate(pattern):
        match_masks[symbol] |= 1 << i
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vp, vn = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = match_masks.get(symbol, 0)
        diagonal_zero = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
        hp = vn | ~(diagonal_zero | vp)
        hn = vp & diagonal_zero
        distance += bool(hp & high_bit) - bool(hn & high_bit)
        min_distance = min(min_distance, distance)
        vp = ((hn << 1) | ~(diagonal_zero | (hp << 1))) & full_mask
        vn = (hp << 1) & diagonal_zero & full_mask
    return min_distance


def _find_matches(
    texts: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    items = with_sanitized_text(
        deduplicate_by_id(benchmark.select("item_id", "text"), "item_id")
    )
    long_lines = F.filter(
        lines("text"), lambda line: F.size(words(line)) >= config.line_words
    )
    items = items.withColumn("text", explode(array_union(array("text"), long_lines)))
    total_bytes = items.agg(total(octet_length("text") + ROW_OVERHEAD_BYTES)).first()[0]
    num_blocks = max(1, ceil(total_bytes / config.block_bytes))
    block_id = random_index(0, lit(num_blocks), "item_id")
    block_matches, num_skipped = [], 0
    for i in range(num_blocks):
        word_items, char_items, num_too_short = _split_items_by_match_unit(
            items.where(block_id == i).toArrow(), config
        )
        block_matches.append(_scan(texts, word_items, char_items, config))
        num_skipped += num_too_short
    if num_skipped:
        _log.warning("Benchmark items too short to be searched for: %d", num_skipped)
    edits = min_by("edits", struct(-col("item_words"), "edits")).alias("edits")
    grouped_matches = reduce(DataFrame.union, block_matches).groupBy(
        "doc_id", "item_id"
    )
    return grouped_matches.agg(edits, F.max("item_words").alias("item_words"))


def _split_items_by_match_unit(
    items: pa.Table, config: MatchConfig
) -> tuple[pa.Table, pa.Table, int]:
    """Return the word-level rows, the character-level rows and the number of skipped items."""
    word_counts = np.diff(
        _tokenize_normalized_words(items["text"].combine_chunks()).offsets
    )
    has_min_words = word_counts >= config.min_words
    word_items = items.filter(has_min_words)
    short_items = items.filter(~has_min_words)
    expanded = pc.replace_substring_regex(
        _normalize_texts(short_items["text"]), _SYLLABLE, "x" * _SYLLABLE_LETTERS
    )
    char_items = short_items.filter(
        pc.greater_equal(pc.utf8_length(expanded), config.min_letters)
    )
    searchable_ids = {
        *word_items["item_id"].to_pylist(),
        *char_items["item_id"].to_pylist(),
    }
    return word_items, char_items, len(items["item_id"].unique()) - len(searchable_ids)


def _scan(
    texts: DataFrame, word_items: pa.Table, char_items: pa.Table, config: MatchConfig
) -> DataFrame:
    broadcast_items = texts.sparkSession.sparkContext.broadcast(
        (word_items, char_items)
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = zip(
            broadcast_items.value,
            (_tokenize_normalized_words, _tokenize_normalized_chars),
        )
        indexes = [
            _SegmentIndex(items, tokenize, config)
            for items, tokenize in groups
            if len(items)
        ]
        for batch in slice_batches(batches):
            rows = [match for index in indexes for match in index.matches(batch)]
            match_array = np.array(rows, np.int64).reshape(-1, len(_MATCH_COLUMNS))
            yield pa.record_batch(list(match_array.T), names=_MATCH_COLUMNS)

    schema = ", ".join(f"{name} bigint" for name in _MATCH_COLUMNS)
    matches = StagedTable(with_sanitized_text(texts).mapInArrow(match_batches, schema))
    broadcast_items.destroy()
    return matches.rows


def _normalize_texts(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(
        pc.utf8_lower(texts.cast(pa.string())), _IGNORED_CHARS_PATTERN, ""
    )


def _tokenize_normalized_words(texts: pa.Array) -> Tokens:
    tokens = split_words(texts)
    normalized = _normalize_texts(tokens.vocabulary).cast(pa.binary())
    return Tokens(normalized, tokens.codes, tokens.offsets).without_empty()


def _tokenize_normalized_chars(texts: pa.Array) -> Tokens:
    normalized = _normalize_texts(texts).to_pylist()
    code_points = pa.array(
        np.frombuffer("".join(normalized).encode("utf-32-le"), "<u4")
    ).dictionary_encode()
    vocabulary = pa.array(
        [chr(cp) for cp in code_points.dictionary.to_pylist()], pa.binary()
    )
    return Tokens(
        vocabulary,
        code_points.indices.to_numpy(),
        np.cumsum([0, *map(len, normalized)]),
    )


class _SegmentIndex:
    """Inverted index of the segments in a block of items, keyed by length and fingerprint.

    ``tokenize`` is applied to both items and documents.
    """

    def __init__(
        self,
        items: pa.Table,
        tokenize: Callable[[pa.Array], Tokens],
        config: MatchConfig,
    ):
        self._split = tokenize
        tokens = tokenize(items["text"].combine_chunks())
        self._ids = items["item_id"].to_pylist()
        self._offsets = tokens.offsets.tolist()
        self._words = tokens.fingerprints()
        self._error_percent = config.error_percent

        segments_by_length = defaultdict(list)
        for item_idx, (start, stop) in enumerate(pairwise(self._offsets)):
            size = stop - start
            num_segments = self._budget(size) + 1
            for offset, end in pairwise(
                size * i // num_segments for i in range(num_segments + 1)
            ):
                segments_by_length[end - offset].append((item_idx, offset))
        self._pieces = {}
        for length, segments in segments_by_length.items():
            ngram_hashes = ngram_fingerprints(self._words, length)
            postings = defaultdict(list)
            for item_idx, offset in segments:
                postings[ngram_hashes[self._offsets[item_idx] + offset]].append(
                    (item_idx, offset)
                )
            self._pieces[length] = pd.Index(list(postings), np.uint64), list(
                postings.values()
            )

    def matches(self, batch: pa.RecordBatch) -> Iterator[tuple[int, int, int, int]]:
        """Yield the verified matches in a batch of documents."""
        tokens = self._split(batch["text"])
        hashes = tokens.fingerprints()
        doc_ids = batch["doc_id"].to_pylist()
        for (doc_idx, item_idx), starts in self._alignments(tokens, hashes).items():
            text = hashes[tokens.offsets[doc_idx] : tokens.offsets[doc_idx + 1]]
            pattern = self._words[
                self._offsets[item_idx] : self._offsets[item_idx + 1]
            ].tolist()
            max_edits = self._budget(len(pattern))
            windows = _merge_search_windows(
                sorted(starts), max_edits, len(pattern) + max_edits
            )
            edits = min(
                substring_edit_distance(pattern, text[window].tolist())
                for window in windows
            )
            if edits <= max_edits:
                yield doc_ids[doc_idx], self._ids[item_idx], edits, len(pattern)

    def _alignments(
        self, tokens: Tokens, hashes: np.ndarray
    ) -> dict[tuple[int, int], set[int]]:
        """Map each (document, item) pair to the start offsets implied by its segment hits."""
        starts = defaultdict(set)
        doc_indices = tokens.owners
        for length, (fingerprints, postings) in self._pieces.items():
            posting_indices = fingerprints.get_indexer(
                ngram_fingerprints(hashes, length)
            )
            for hit in np.flatnonzero(posting_indices >= 0).tolist():
                doc_idx = int(doc_indices[hit])
                for item_idx, offset in postings[posting_indices[hit]]:
                    starts[doc_idx, item_idx].add(
                        hit - int(tokens.offsets[doc_idx]) - offset
                    )
        return starts

    def _budget(self, num_tokens: int) -> int:
        return num_tokens * self._error_percent // 100


def _merge_search_windows(
    starts: Sequence[int], before: int, after: int
) -> Iterator[slice]:
    """Yield windows around sorted ``starts``, merging overlaps so no token is scanned twice."""
    first_start = starts[0]
    for start, next_start in pairwise([*starts, None]):
        if next_start is None or next_start - before > start + after:
            yield slice(max(0, first_start - before), start + after)
            first_start = next_start
