"""Test source targets against a reference budget allocation, and check stream interleaving."""

import random
from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    generate_words,
    make_dirty_df,
    tokenize_words,
)
from tests.support import collect_by_key, create_df, collect_sorted_rows
from tightknit.llm.mixing import (
    mix_sources,
    build_mixed_corpus,
    assign_round_robin_weights,
)

WEIGHTS_SCHEMA = "source string, weight bigint"


def allocate_budget(sizes, weights):
    targets, budget = {}, sum(sizes.values())
    while True:
        uncapped = {
            source: weights[source] for source in sizes if source not in targets
        }
        rate = (budget - sum(targets.values())) / sum(uncapped.values())
        capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if rate * uncapped[name] > 3 * sizes[name]
        }
        if not capped:
            return targets | {
                source: rate * weight for source, weight in uncapped.items()
            }
        targets |= capped


@pytest.mark.usefixtures("either_plan")
def test_every_source_meets_its_target(spark):
    rng = random.Random(0)
    texts = assign_doc_ids(
        [*EDGE_CASE_TEXTS, "w " * 9000, *("w " * rng.randrange(60) for _ in range(300))]
    )
    names = ["B", "a", "hot", "rare", "é", None]
    sources = dict(enumerate(rng.choices(names, [9, 9, 40, 1, 5, 9], k=len(texts)))) | {
        0: "void"
    }
    docs = make_dirty_df(documents(spark, texts, source=sources.get))
    weights = {"B": 1, "a": 2, "hot": 3, "rare": 1, "void": 2, "é": 3, None: 1}
    assert collect_by_key(assign_round_robin_weights(docs, (1, 2, 3))) == weights

    usage = collect_sorted_rows(
        mix_sources(docs, create_df(spark, weights.items(), WEIGHTS_SCHEMA)).usage
    )
    assert [row[:2] for row in usage] == [
        (doc_id, len(tokenize_words(texts[doc_id]))) for doc_id in texts
    ]
    sizes, allocated = Counter(), Counter()
    for _, size, _, _, sampled_words, source in usage:
        assert 0 <= sampled_words <= 3 * size
        sizes[source] += size
        allocated[source] += sampled_words
    targets = allocate_budget(sizes, weights)
    assert {row[5]: row[2] for row in usage} == dict(sizes)
    assert {row[5]: row[3] for row in usage} == pytest.approx(targets)
    assert dict(allocated) == pytest.approx(targets, abs=len(targets))
    assert allocated.total() == sizes.total()


def test_stream_is_contiguous_proportional_and_deterministic(spark):
    docs = documents(
        spark,
        assign_doc_ids(["w " * 10] * 120),
        source=lambda doc_id: "abc"[doc_id % 3],
    )
    weights = create_df(
        spark,
        [("a", 1), ("b", 2), ("b", 1), ("c", None), ("absent", 5)],
        WEIGHTS_SCHEMA,
    )
    stream = collect_sorted_rows(mix_sources(docs, weights, budget=1000).stream)
    assert [row[0] for row in stream] == list(range(0, 1000, 10))
    source_counts = Counter()
    for _, doc_id, epoch, *_ in stream:
        assert epoch == source_counts[doc_id % 3] // 40
        source_counts[doc_id % 3] += 1
        assert (
            abs(3 * source_counts[0] - source_counts[1]) <= 3 and not source_counts[2]
        )
    assert (
        collect_sorted_rows(
            mix_sources(docs.repartition(3), weights, budget=1000).stream
        )
        == stream
    )


def test_oversized_budget_uses_max_epochs(spark):
    docs = documents(spark, {1: "a b", 2: "c"})
    usage = mix_sources(
        docs, create_df(spark, [("web", 1)], WEIGHTS_SCHEMA), budget=99, max_epochs=2
    ).usage
    assert collect_sorted_rows(usage) == [
        (1, 2, 3, 6.0, 4, "web"),
        (2, 1, 3, 6.0, 2, "web"),
    ]


@pytest.mark.usefixtures("either_plan")
def test_mixed_corpus_matches_stream_content_and_order(spark):
    padded_texts = (
        " " + " \n".join(generate_words(seed, 7 + seed)) + "\t" for seed in range(30)
    )
    texts = assign_doc_ids(
        [*EDGE_CASE_TEXTS, *padded_texts, generate_words(30, 20_000)]
    )
    docs = make_dirty_df(
        documents(spark, texts, source=lambda doc_id: ["a", "b", None][doc_id % 3])
    )
    mix = mix_sources(
        docs, create_df(spark, [("a", 1), (None, 2)], WEIGHTS_SCHEMA), budget=5000
    )
    mixed = build_mixed_corpus(docs, mix)
    stream_cols = ["offset", "epoch", "first_word", "n_words"]
    assert (
        mixed.columns
        == [name for name in docs.columns if name not in stream_cols] + stream_cols
    )

    sampled_words, num_partial = Counter(), 0
    for row in mixed.collect():
        original = tokenize_words(texts[row.doc_id])
        assert (row.offset, row.n_chars) == (sampled_words.total(), len(row.text))
        assert tokenize_words(row.text) == original[row.first_word :][: row.n_words]
        assert row.text in texts[row.doc_id]
        assert (row.text == texts[row.doc_id]) == (row.n_words == len(original))
        sampled_words[row.doc_id] += row.n_words
        num_partial += row.n_words < len(original)
    assert num_partial and sampled_words.total() == 5000
    assert dict(sampled_words) == collect_by_key(
        mix.usage.filter("taken > 0").select("doc_id", "taken")
    )


def test_empty_table(spark):
    docs = documents(spark, {})
    mix = mix_sources(docs, assign_round_robin_weights(docs, (1, 2, 3)))
    assert (
        collect_sorted_rows(mix.usage)
        == collect_sorted_rows(build_mixed_corpus(docs, mix))
        == []
    )
