"""Cross-document substring deduplication using prefix-partitioned suffix trees.

The suffix tree of a corpus is too large for one machine, so it is partitioned near the root,
following Hunt et al. (2001) and Mansour et al. (2011):

1. A minimizer prefilter selects the spans that may contain a repeat, with no false negatives.
2. Prefixes are counted and extended while they match too many suffixes. These frequent prefixes
   form the top of the tree (the "trunk"), and every subtree below it fits in a task.
3. Each task builds its subtrees as sorted leaves with their branching depths. A node at window
   depth is a repeat. A maximal repeat starts where the node's leaves differ in the preceding word
   and ends where they differ in the following word. The task emits only these endpoints.

Edges are labelled with 64-bit fingerprints of progressively longer word blocks, so each suffix is
shuffled as a record of about 60 bytes regardless of the window size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_list,
    flatten,
    greatest,
    inline,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from tightknit.functions.columns import total
from tightknit.llm.documents import (
    WHITESPACE,
    WORD,
    deduplicate_by_id,
    let,
    null_to_empty,
)
from tightknit.llm.staging import StagedTable
from tightknit.llm.tokens import (
    map_chunks,
    ranges,
    ngram_fingerprints,
    run_starts,
    sliding_reduce,
    split_words,
    with_sanitized_text,
)

# Ratio between the depths of consecutive tree levels.
_DEPTH_GROWTH_FACTOR = 4
# Maximum prefixes per trunk level, which bounds the data collected and broadcast.
_MAX_TRUNK_PREFIXES = 1 << 20
# Subtrees are built in waves that each shuffle at most this fraction of the corpus's suffixes,
# which keeps the shuffle files on disk to about the size of the text.
_WAVE_FRACTION = 1 / 8
_NO_WORD = 0
_ENDPOINTS_SCHEMA = (
    "doc_id bigint, start int, source_id bigint, opens boolean, closes boolean"
)


def find_maximal_repeats(
    docs: DataFrame, window: int = 50, group_suffixes: int = 250_000
) -> DataFrame:
    """Find spans of at least ``window`` words that also occur in a document with a smaller id.

    Returns ``doc_id, repeats`` for the documents that have such spans. ``repeats`` is a sorted
    array of ``start, stop, source_id``: zero-based word positions (``stop`` is exclusive) and the
    first document containing the span's first window. A repeat is extended while some earlier
    document follows its last window with the same word, so repeats may overlap. A run of windows
    that occur more than ``group_suffixes`` times is reported as a separate repeat. Words are
    compared without normalization, and repeats within a single document are ignored.

    A task holds a small multiple of ``group_suffixes`` suffixes in memory. The setting does not
    affect which words are marked as repeated.
    """
    return _find_maximal_repeats(
        deduplicate_by_id(docs.select("doc_id", "text")), window, group_suffixes
    )


def remove_repeats(
    docs: DataFrame, window: int = 50, group_suffixes: int = 250_000
) -> DataFrame:
    """Remove the spans found by ``find_maximal_repeats`` from each document.

    Returns ``doc_id, n_words, n_removed, text``. Windows are matched against the original text, not
    the cleaned text. Words are removed with their trailing whitespace, and documents without
    repeats are unchanged.

    Null text has zero words and stays null. Long texts are not truncated. Rows with a null id are
    dropped, documents are deduplicated by id, and other columns are ignored.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    words_with_whitespace = regexp_extract_all(
        null_to_empty("text"), lit(f"{WORD}[{WHITESPACE}]*"), 0
    )

    def build_result(tokens: Column, remaining: Column) -> Column:
        return struct(
            size(tokens).cast("bigint").alias("n_words"),
            zeroifnull(size(tokens) - array_size(remaining))
            .cast("bigint")
            .alias("n_removed"),
            coalesce(array_join(remaining, ""), "text").alias("text"),
        )

    result = let(
        words_with_whitespace,
        lambda tokens: let(_drop_repeated_spans(tokens), partial(build_result, tokens)),
    )
    with_repeats = StagedTable(
        _find_maximal_repeats(texts, window, group_suffixes)
    ).attach(texts, "doc_id")
    return with_repeats.select("doc_id", inline(array(result)))


def _drop_repeated_spans(tokens: Column) -> Column:
    def slice_tokens(start: Column, stop: Column) -> Column:
        return F.slice(tokens, start + 1, greatest(stop - start, lit(0)))

    starts = array_prepend("repeats.stop", 0)
    return flatten(
        zip_with(starts, array_append("repeats.start", size(tokens)), slice_tokens)
    )


def _find_maximal_repeats(
    texts: DataFrame, window: int, group_suffixes: int
) -> DataFrame:
    if window < 1:
        raise ValueError("window must be at least one word")
    spans, total_suffixes = _sieve(with_sanitized_text(texts), window)
    num_candidates = spans.agg(total("suffixes")).first()[0]
    max_suffixes = max(group_suffixes, ceil(num_candidates / _MAX_TRUNK_PREFIXES))
    trunk = _build_trunk(
        spans, window, max_suffixes if num_candidates > max_suffixes else None
    )
    num_groups = max(1, ceil(num_candidates / max_suffixes))
    num_waves = max(
        1,
        min(num_groups, ceil(num_candidates / max(1, total_suffixes * _WAVE_FRACTION))),
    )

    endpoint_dfs = []
    for wave in (
        range(first_group, num_groups, num_waves) for first_group in range(num_waves)
    ):
        partition_fn = partial(_partition_suffixes, window, trunk, wave)
        packed_leaves = map_chunks(
            spans, partition_fn, "group int, leaves binary", bulk="words"
        )
        subtrees = packed_leaves.repartitionById(len(wave), "group").groupBy("group")
        endpoint_dfs.append(
            StagedTable(
                subtrees.applyInArrow(
                    _make_subtree_processor(window), _ENDPOINTS_SCHEMA
                )
            ).rows
        )
    if any(
        depth == window and len(frequent_prefixes)
        for depth, frequent_prefixes, _ in trunk.value
    ):
        endpoint_dfs.append(
            StagedTable(
                map_chunks(
                    spans,
                    partial(_find_trunk_endpoints, trunk),
                    _ENDPOINTS_SCHEMA,
                    "words",
                )
            ).rows
        )

    repeat_starts = sort_array(
        collect_list(when(col("opens"), struct("start", "source_id")))
    )
    repeat_stops = sort_array(collect_list(when(col("closes"), col("start") + window)))

    def build_repeat(start_point: Column, stop: Column) -> Column:
        source_id = start_point.source_id.alias("source_id")
        return struct(start_point.start.alias("start"), stop.alias("stop"), source_id)

    by_document = reduce(DataFrame.union, endpoint_dfs).groupBy("doc_id")
    return by_document.agg(
        zip_with(repeat_starts, repeat_stops, build_repeat).alias("repeats")
    )


def _sieve(texts: DataFrame, window: int) -> tuple[DataFrame, int]:
    """Return the candidate spans and the total number of windows in the corpus.

    A span is a candidate if its windows share a minimizer with another document. Identical windows
    have identical minimizers, so every repeat lies within a candidate span.
    """
    schema = "minimizer bigint, doc_id bigint, start int, windows int"
    runs = StagedTable(map_chunks(texts, partial(_find_minimizer_runs, window), schema))
    minimizers = runs.rows.groupBy("minimizer").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("shared")
    )
    shared_minimizers = StagedTable(minimizers.where("shared").select("minimizer"))
    # Merge adjacent runs by dropping positions that are both a stop and a start.
    starts = collect_list("start")
    stops = collect_list(col("start") + col("windows"))
    candidates = StagedTable(
        shared_minimizers.lookup(runs.rows, "minimizer", "semi")
        .groupBy("doc_id")
        .agg(
            sort_array(array_except(starts, stops)).alias("starts"),
            sort_array(array_except(stops, starts)).alias("stops"),
        )
    )
    total_windows = runs.rows.agg(total("windows")).first()[0]
    runs.release()
    shared_minimizers.release()
    schema = "doc_id bigint, start int, suffixes bigint, words binary"
    candidate_texts = candidates.attach(texts, "doc_id", "inner")
    return (
        StagedTable(
            map_chunks(candidate_texts, partial(_extract_spans, window), schema)
        ).rows,
        total_windows,
    )


def _find_minimizer_runs(window: int, chunk: pa.RecordBatch) -> dict:
    """Find runs of consecutive windows with the same minimizer (smallest half-window hash)."""
    tokens = split_words(chunk["text"])
    ngram_size = ceil(window / 2)
    ngram_hashes = ngram_fingerprints(tokens.fingerprints(), ngram_size)
    minimizers = sliding_reduce(ngram_hashes, window - ngram_size + 1, np.minimum)
    positions = ranges(
        tokens.offsets[:-1], np.maximum(np.diff(tokens.offsets) - window + 1, 0)
    )
    doc_indices = tokens.owners[positions]
    run_offsets = run_starts(doc_indices, minimizers[positions])
    return {
        "minimizer": minimizers[positions[run_offsets]].view(np.int64),
        "doc_id": chunk["doc_id"].take(doc_indices[run_offsets]),
        "start": positions[run_offsets] - tokens.offsets[doc_indices[run_offsets]],
        "windows": np.diff(run_offsets, append=len(positions)),
    }


def _extract_spans(window: int, chunk: pa.RecordBatch) -> dict:
    """Extract the word fingerprints covered by each document's runs of candidate windows."""
    tokens = split_words(chunk["text"])
    word_hashes = tokens.fingerprints()
    doc_indices = np.repeat(np.arange(len(chunk)), chunk["starts"].value_lengths())
    starts, stops = (chunk[name].flatten().to_numpy() for name in ("starts", "stops"))
    bounds = zip(
        tokens.offsets[doc_indices] + starts,
        tokens.offsets[doc_indices] + stops + window - 1,
    )
    return {
        "doc_id": chunk["doc_id"].take(doc_indices),
        "start": starts,
        "suffixes": stops - starts,
        "words": [word_hashes[start:stop].tobytes() for start, stop in bounds],
    }


def _branching_depths(window: int) -> list[int]:
    """Return the depths, in words, where the tree can branch: 1, 4, 13, 50 for a window of 50."""
    return (
        [window]
        if window == 1
        else [*_branching_depths(ceil(window / _DEPTH_GROWTH_FACTOR)), window]
    )


def _leaf_dtype(window: int) -> np.dtype:
    label_fields = [
        ("before", "u8"),
        ("edges", "u8", (len(_branching_depths(window)),)),
        ("after", "u8"),
    ]
    return np.dtype([("doc_id", "i8"), ("start", "i4"), *label_fields])


@dataclass(frozen=True)
class _Suffixes:
    """Suffixes of a chunk of spans, with their start positions in ``words`` and in the document."""

    words: np.ndarray
    places: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, chunk: pa.RecordBatch) -> "_Suffixes":
        """Concatenate the chunk's spans, with a ``_NO_WORD`` sentinel on both sides of each."""
        sentinel = np.uint64(_NO_WORD).tobytes()
        suffix_counts = chunk["suffixes"].to_numpy()
        spans = chunk["words"].to_pylist()
        lengths = np.array([len(span) // len(sentinel) + 1 for span in spans])
        return cls(
            np.frombuffer(sentinel.join([b"", *spans, b""]), np.uint64),
            ranges(np.cumsum(lengths) - lengths + 1, suffix_counts),
            np.repeat(chunk["doc_id"].to_numpy(), suffix_counts),
            ranges(chunk["start"].to_numpy(), suffix_counts),
        )

    def label(self, start_depth: int, stop_depth: int) -> np.ndarray:
        """Return the fingerprint of each suffix's words between the two depths."""
        return ngram_fingerprints(self.words, stop_depth - start_depth)[
            self.places + start_depth
        ]

    def descend(self, trunk: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Match the suffixes against the trunk's frequent prefixes, level by level.

        Returns the prefix at which each suffix stops matching, the indices of the suffixes that
        match every level, and for those, the id of the first document containing their prefix.
        """
        prefixes = np.zeros(len(self.places), np.uint64)
        trunk_indices = np.arange(len(self.places))
        source_ids = self.doc_ids
        for depth, frequent_prefixes, first_ids in trunk:
            prefixes[trunk_indices] = self.label(0, depth)[trunk_indices]
            matches = frequent_prefixes.get_indexer(prefixes[trunk_indices])
            trunk_indices = trunk_indices[matches >= 0]
            source_ids = first_ids[matches[matches >= 0]]
        return prefixes, trunk_indices, source_ids


def _build_trunk(spans: DataFrame, window: int, max_suffixes: int | None) -> Broadcast:
    """Broadcast each level's depth, prefixes exceeding ``max_suffixes``, and their first doc ids."""
    broadcast = spans.sparkSession.sparkContext.broadcast
    levels = []
    for depth in _branching_depths(window) if max_suffixes else ():
        count_fn = partial(_count_prefixes, broadcast(levels), depth)
        frequent_prefixes = (
            map_chunks(
                spans,
                count_fn,
                "prefix bigint, n bigint, first_id bigint",
                bulk="words",
            )
            .groupBy("prefix")
            .agg(F.sum("n").alias("n"), F.min("first_id").alias("first_id"))
            .where(col("n") > max_suffixes)
            .toArrow()
        )
        prefix_index = pd.Index(frequent_prefixes["prefix"].to_numpy().view(np.uint64))
        levels = [
            *levels,
            (depth, prefix_index, frequent_prefixes["first_id"].to_numpy()),
        ]
        if prefix_index.empty:
            break
    return broadcast(levels)


def _count_prefixes(trunk: Broadcast, depth: int, chunk: pa.RecordBatch) -> dict:
    suffixes = _Suffixes.of(chunk)
    _, trunk_indices, _ = suffixes.descend(trunk.value)
    prefixes = suffixes.label(0, depth)[trunk_indices].view(np.int64)
    prefix_stats = (
        pd.Series(suffixes.doc_ids[trunk_indices])
        .groupby(prefixes, sort=False)
        .agg(["size", "min"])
    )
    return {
        "prefix": prefix_stats.index,
        "n": prefix_stats["size"],
        "first_id": prefix_stats["min"],
    }


def _partition_suffixes(
    window: int, trunk: Broadcast, wave: range, chunk: pa.RecordBatch
) -> dict:
    """Serialize suffixes as leaf records, with one binary value per subtree group in this wave."""
    suffixes = _Suffixes.of(chunk)
    prefixes, trunk_indices, _ = suffixes.descend(trunk.value)
    leaves = np.empty(len(prefixes), _leaf_dtype(window))
    leaves["doc_id"], leaves["start"] = suffixes.doc_ids, suffixes.starts
    leaves["before"], leaves["after"] = suffixes.label(-1, 0), suffixes.label(
        window, window + 1
    )
    for level, (start_depth, stop_depth) in enumerate(
        pairwise([0, *_branching_depths(window)])
    ):
        leaves["edges"][:, level] = suffixes.label(start_depth, stop_depth)

    group_ids, wave_ids = np.divmod(pd.util.hash_array(prefixes) % wave.stop, wave.step)
    is_selected = wave_ids == wave.start
    if len(trunk.value) == len(_branching_depths(window)):
        # A window in the trunk has no subtree, and adjacent repeats must not extend into it.
        is_selected[trunk_indices] = False
        leaves["before"][(trunk_indices + 1) % len(leaves)] = leaves["after"][
            trunk_indices - 1
        ] = _NO_WORD

    selected_indices = np.flatnonzero(is_selected)[
        np.argsort(group_ids[is_selected], kind="stable")
    ]
    group_offsets, leaves = (
        run_starts(group_ids[selected_indices]),
        leaves[selected_indices],
    )
    packed_leaves = [
        leaves[start:stop].tobytes()
        for start, stop in pairwise([*group_offsets, len(leaves)])
    ]
    return {
        "group": group_ids[selected_indices[group_offsets]],
        "leaves": packed_leaves,
    }


def _find_trunk_endpoints(trunk: Broadcast, chunk: pa.RecordBatch) -> dict:
    """Find the endpoints and source ids of runs of windows frequent enough to be in the trunk."""
    suffixes = _Suffixes.of(chunk)
    _, trunk_indices, source_ids = suffixes.descend(trunk.value)
    is_repeat = source_ids < suffixes.doc_ids[trunk_indices]
    trunk_indices = trunk_indices[is_repeat]
    source_ids = source_ids[is_repeat]
    is_start = np.diff(suffixes.places[trunk_indices], prepend=-1) != 1
    is_end = np.roll(is_start, -1)
    endpoints = {
        "doc_id": suffixes.doc_ids[trunk_indices],
        "start": suffixes.starts[trunk_indices],
    }
    endpoints |= {"source_id": source_ids, "opens": is_start, "closes": is_end}
    return {name: values[is_start | is_end] for name, values in endpoints.items()}


def _make_subtree_processor(window: int):
    """Return a function that finds the endpoints of maximal repeats in a group's packed leaves."""

    def find_endpoints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed_leaves = b"".join(
            blob for batch in batches for blob in batch["leaves"].to_pylist()
        )
        leaves = np.frombuffer(packed_leaves, _leaf_dtype(window))
        leaves = leaves[np.lexsort([leaves["after"], *leaves["edges"].T[::-1]])]
        edge_matches = leaves["edges"][1:] == leaves["edges"][:-1]
        branching_depths = np.r_[0, _branching_depths(window)][
            np.r_[0, edge_matches.cumprod(axis=1).sum(axis=1)]
        ]
        node_ids = np.cumsum(branching_depths < window)

        source_ids = _min_per_run(leaves["doc_id"], node_ids)
        is_repeat = source_ids < leaves["doc_id"]
        is_start = is_repeat & ~_can_extend_match(leaves, node_ids, "before")
        is_end = is_repeat & ~_can_extend_match(leaves, node_ids, "after")
        endpoints = {
            "doc_id": leaves["doc_id"],
            "start": leaves["start"],
            "source_id": source_ids,
        }
        yield pa.record_batch(endpoints | {"opens": is_start, "closes": is_end}).filter(
            is_start | is_end
        )

    return find_endpoints


def _can_extend_match(
    leaves: np.ndarray, node_ids: np.ndarray, side: str
) -> np.ndarray:
    """Flag leaves whose word on ``side`` matches an earlier document's leaf under the same node."""
    order = np.lexsort([leaves[side], node_ids])
    min_doc_ids = np.empty(len(leaves), np.int64)
    min_doc_ids[order] = _min_per_run(
        leaves["doc_id"][order], node_ids, leaves[side][order]
    )
    return (min_doc_ids < leaves["doc_id"]) & (leaves[side] != _NO_WORD)


def _min_per_run(values: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    run_offsets = run_starts(*keys)
    return np.repeat(
        np.minimum.reduceat(values, run_offsets),
        np.diff(run_offsets, append=len(values)),
    )
