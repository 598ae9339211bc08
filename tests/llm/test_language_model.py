"""Test language model scores against a context-tree weighting reference and on held-out text."""

from collections import Counter, defaultdict
from fractions import Fraction
from math import log10, prod
from zlib import crc32

import pytest
from pyspark.sql.functions import expr, lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    lowercase_ascii,
    assign_doc_ids,
    make_dirty_df,
    tokenize_words,
)
from tests.support import assert_rows_equal, collect_by_key, collect_sorted_rows
from tightknit.llm.language_model import score_documents
from tightknit.llm.queries import language_scores, read_table


def iter_bit_contexts(text, depth):
    """Yield each bit with its prefix within the byte and the preceding bytes, most recent first."""
    data = b"\xff" * depth + lowercase_ascii(text).encode() + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        for bit_index, bit in enumerate(bits):
            yield bits[:bit_index], (data[pos - depth : pos][::-1], bit)


def weighted_probability(events):
    bit_counts, estimate = Counter(), Fraction(1)
    for _, bit in events:
        estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
    children = defaultdict(list)
    for context, bit in events:
        if context:
            children[context[0]].append((context[1:], bit))
    if not children:
        return estimate
    return (estimate + prod(map(weighted_probability, children.values()))) / 2


def reference_context_tree_score(text, train_texts, depth):
    trees = defaultdict(list)
    for train_text in train_texts:
        for tree, event in iter_bit_contexts(train_text, depth):
            trees[tree].append(event)
    train_probs = defaultdict(
        lambda: 1, {tree: weighted_probability(trees[tree]) for tree in trees}
    )
    return sum(
        log10(weighted_probability([*trees[tree], event]) / train_probs[tree])
        for tree, event in iter_bit_contexts(text, depth)
    )


def reference_unigram_scores(texts, is_held_out):
    tokens = {
        doc_id: [*tokenize_words(lowercase_ascii(text)), None]
        for doc_id, text in texts.items()
    }
    counts = Counter(
        token for doc_id in texts if not is_held_out(doc_id) for token in tokens[doc_id]
    )
    train_size = counts.total()
    for doc_id, doc_tokens in tokens.items():
        score = sum(
            log10((counts[token] + 1) / (train_size + len(counts) + 1))
            for token in doc_tokens
        )
        yield doc_id, is_held_out(doc_id), len(doc_tokens), sum(
            token in counts for token in doc_tokens
        ), train_size, score


@pytest.mark.parametrize("depth, head_size", [(0, 0), (4, 500_000), (5, 12)])
def test_scores_match_reference(spark, depth, head_size):
    texts = assign_doc_ids(
        ["the cat, THE hat", "The cat sat", "abab " * 6, *EDGE_CASE_TEXTS, "abab the"]
    )
    train_texts = [text for doc_id, text in texts.items() if doc_id % 3]
    expected = [
        (*row, reference_context_tree_score(texts[row[0]], train_texts, depth))
        for row in reference_unigram_scores(texts, lambda doc_id: doc_id % 3 == 0)
    ]
    docs = make_dirty_df(documents(spark, texts))
    scores = score_documents(docs, expr("doc_id % 3 = 0"), depth, head_size)
    assert_rows_equal(scores.drop("bits_per_byte"), expected)


def test_model_generalizes_to_held_out_text(spark, small_data):
    texts = collect_by_key(
        read_table(spark, small_data, "documents").select("doc_id", "text")
    )
    scores = language_scores(spark, small_data).toArrow()
    expected = reference_unigram_scores(
        texts, lambda doc_id: crc32(str(doc_id).encode()) % 7 == 2
    )
    assert_rows_equal(scores.drop_columns(["score", "bits_per_byte"]), expected)
    held_out = scores.filter(scores["held_out"])["bits_per_byte"].to_numpy()
    assert 1 < held_out.mean() < 3


@pytest.mark.usefixtures("large_graph_plans")
def test_untrained_model_scores_eight_bits_per_byte(spark):
    scores = collect_by_key(
        score_documents(documents(spark, {1: None, 2: "é " * 10**6}), lit(True))
    )
    assert scores[1] == (
        True,
        1,
        0,
        0,
        0.0,
        pytest.approx(-log10(256)),
        pytest.approx(8),
    )
    assert scores[2][1] == 10**6 + 1
    assert scores[2][-2] == pytest.approx(-(3 * 10**6 + 1) * log10(256))


def test_empty_table(spark):
    assert collect_sorted_rows(score_documents(documents(spark, {}), lit(False))) == []
