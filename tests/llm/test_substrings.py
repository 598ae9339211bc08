"""Tests for substring deduplication against a brute-force index of all word windows."""

import random

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    assign_doc_ids,
    generate_words,
    make_dirty_df,
    tokenize_words,
)
from tests.support import MAX_ID, MIN_ID, collect_by_key, collect_sorted_rows
from tightknit.llm.substrings import find_maximal_repeats, remove_repeats


def brute_force_substring_dedup(texts, window):
    first_doc_by_window, expected = {}, {}
    for doc_id, text in sorted(texts.items()):
        words, duplicate_positions = tokenize_words(text), set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[start : start + window]), doc_id
                )
                < doc_id
            ):
                duplicate_positions.update(range(start, start + window))
        remaining_words = [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
        expected[doc_id] = (len(words), len(duplicate_positions), remaining_words)
    return expected


def removed(docs, *args):
    rows_by_id = collect_by_key(remove_repeats(docs, *args))
    return {
        doc_id: (*counts, tokenize_words(text))
        for doc_id, (*counts, text) in rows_by_id.items()
    }


@pytest.mark.parametrize("group_suffixes", [250_000, 300, 25])
def test_removes_shared_passages_regardless_of_subtree_size(spark, group_suffixes):
    rng = random.Random(0)
    passage = generate_words(0, 130)
    variants = (apply_random_edits(passage, rng.randint(0, 2), rng) for _ in range(50))
    texts = assign_doc_ids(
        generate_words(n + 1, n % 7) + variant + generate_words(n % 3, 20)
        for n, variant in enumerate(variants)
    )
    texts |= {
        MIN_ID: "la " * 70,
        MAX_ID: "la " * 300 + "end",
        60: " ".join(generate_words(99, 60) * 2),
    }
    assert removed(
        documents(spark, texts), 50, group_suffixes
    ) == brute_force_substring_dedup(texts, 50)


@pytest.mark.usefixtures("large_graph_plans")
@pytest.mark.parametrize("window", [1, 7])
def test_handles_small_vocabulary(spark, window):
    rng = random.Random(window)
    texts = assign_doc_ids(
        rng.choices("aab cA", k=rng.randrange(90)) for _ in range(40)
    )
    assert removed(documents(spark, texts), window, 8) == brute_force_substring_dedup(
        texts, window
    )


def test_handles_edge_cases_and_long_texts(spark):
    long_doc = generate_words(0, 400_000)
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            long_doc,
            long_doc[-49:],
            long_doc[-50:],
            long_doc[5:200_000],
        ]
    )
    assert removed(
        make_dirty_df(documents(spark, texts))
    ) == brute_force_substring_dedup(texts, 50)


def test_repeats_include_source_id_and_removal_preserves_whitespace(spark):
    docs = documents(
        spark, {1: "a b c d", 2: " c d e\n", 3: "x\ny a b c d e z\tw", 4: None}
    )
    repeats = [
        {"start": 2, "stop": 6, "source_id": 1},
        {"start": 4, "stop": 7, "source_id": 2},
    ]
    assert collect_by_key(find_maximal_repeats(docs, window=3)) == {3: repeats}
    texts = collect_by_key(remove_repeats(docs, window=3).select("doc_id", "text"))
    assert texts == {1: "a b c d", 2: " c d e\n", 3: "x\ny z\tw", 4: None}


def test_handles_empty_table(spark):
    assert collect_sorted_rows(remove_repeats(documents(spark, {}))) == []
