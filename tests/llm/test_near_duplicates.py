"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random

import pytest

from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    assign_doc_ids,
    generate_words,
    make_dirty_df,
)
from tests.support import MAX_ID, MIN_ID, collect_by_key, collect_sorted_rows
from tightknit.llm.near_duplicates import (
    LSHForestConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)


def brute_force_near_duplicates(texts, shingle_words, threshold):
    def get_shingles(text):
        words = support.tokenize_words(support.lowercase_ascii(text))
        starts = range(max(1, len(words) - shingle_words + 1)) if words else ()
        return {tuple(words[start : start + shingle_words]) for start in starts}

    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    roots = support.brute_force_similarity_clusters(shingle_sets, threshold)
    return {
        doc_id: (len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    }


@pytest.mark.usefixtures("either_plan")
def test_clustering_many_variants_matches_brute_force(spark):
    rng = random.Random(1)
    variants = [generate_words(0, 120)]
    for _ in range(500):
        parent = rng.choice(variants) if rng.random() < 0.3 else variants[0]
        variants.append(apply_random_edits(parent, rng.randint(0, 5), rng))
    rng.shuffle(variants)
    texts = assign_doc_ids(
        variants + [generate_words(seed, 40) for seed in range(1, 30)]
    )
    expected = brute_force_near_duplicates(texts, 3, 0.85)
    assert 50 < len({root for _, root, _ in expected.values()}) < 300
    assert (
        collect_by_key(cluster_near_duplicates(documents(spark, texts), 3, 0.85))
        == expected
    )


def test_edge_case_texts_and_threshold_boundary(spark):
    boundary_doc = generate_words(1, 102)
    long_doc = generate_words(2, 400_000)
    texts = assign_doc_ids(
        EDGE_CASE_TEXTS * 2
        + [
            "ONE",
            "two WORDS",
            "É",
            "é",
            boundary_doc,
            boundary_doc[:87],
            boundary_doc[16:],
        ]
    )
    texts |= {MIN_ID: " ".join(long_doc), MAX_ID: "\n".join(long_doc[:-9000])}
    actual = collect_by_key(
        cluster_near_duplicates(make_dirty_df(documents(spark, texts)), 3, 0.85)
    )
    assert actual == brute_force_near_duplicates(texts, 3, 0.85)
    assert [actual[doc_id][1] for doc_id in (16, 17, 18, MAX_ID)] == [
        16,
        16,
        18,
        MIN_ID,
    ]


def test_drop_near_duplicates_keeps_first_row_per_cluster_unchanged(spark):
    text = generate_words(0, 200)
    docs = make_dirty_df(
        documents(
            spark, assign_doc_ids([text, text[:-5], generate_words(1, 200), None])
        )
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated) == collect_sorted_rows(
        docs.filter("doc_id != 1").distinct()
    )


def test_empty_table(spark):
    assert collect_sorted_rows(cluster_near_duplicates(documents(spark, {}))) == []


def test_lsh_forest_default_miss_rate_and_config_validation():
    assert LSHForestConfig().miss_rate(0.8) < 1e-5
    with pytest.raises(ValueError):
        LSHForestConfig(region_size=1)
