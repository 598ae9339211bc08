"""Test that each pipeline stage removes exactly the bad records injected for it."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    make_dirty_df,
    tokenize_words,
)
from tests.llm.test_quality import ENGLISH, generate_language_sample
from tests.support import create_arrow_table, collect_sorted_rows
from tightknit.llm.queries import SCHEMAS
from tightknit.plans.scratch import materialize


def paragraph(seed, count=200):
    return " ".join(generate_language_sample(seed, ENGLISH, count))


def write(directory, name, rows):
    pq.write_table(
        create_arrow_table(rows, SCHEMAS[name]), directory / f"{name}.parquet"
    )


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean = assign_doc_ids([*map(paragraph, range(12)), paragraph(12, 30_000)])
    item, words = paragraph(20, 30), clean[1].split()
    rewrapped = "\n".join(
        " ".join(words[start : start + 10]) for start in range(0, 200, 10)
    )
    bad_docs_by_stage = {
        "quality_rules": {-1 - i: text for i, text in enumerate(EDGE_CASE_TEXTS)},
        "line_dedup": {21: clean[0] + "!"},
        "near_dedup": {22: rewrapped},
        "decontamination": {23: f"{paragraph(23)} {item}"},
    }
    texts = clean | {24: f"{paragraph(24)}\n{clean[2]}"}
    texts |= {
        doc_id: text
        for cases in bad_docs_by_stage.values()
        for doc_id, text in cases.items()
    }
    write(tmp_path, "benchmark", [(0, item)])

    docs = make_dirty_df(
        documents(spark, texts, source=lambda doc_id: [None, "web"][doc_id % 2])
    )
    expected_dtypes, remaining_ids = docs.dtypes, set(texts)
    *filter_stages, (_, mixing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == expected_dtypes
        remaining_ids -= bad_docs_by_stage.get(name, {}).keys()
        assert {
            doc_id for doc_id, in collect_sorted_rows(docs.select("doc_id").dropna())
        } == remaining_ids
    word_counts = {
        doc_id: len(tokenize_words(text))
        for doc_id, text in collect_sorted_rows(docs.select("doc_id", "text"))
    }
    assert word_counts == dict.fromkeys(remaining_ids, 200) | {12: 30_000}

    sampled_words = Counter()
    for row in mixing_stage(spark, docs, str(tmp_path)).collect():
        sampled_words[row.doc_id] += len(tokenize_words(row.text))
    assert sampled_words.keys() <= remaining_ids and sampled_words.total() == sum(
        word_counts.values()
    )
    # Documents with odd IDs fall far short of their source's share, so all three epochs are used.
    assert all(
        sampled_words[doc_id] == 3 * word_counts[doc_id]
        for doc_id in remaining_ids
        if doc_id % 2
    )


def test_empty_tables(spark, tmp_path):
    write(tmp_path, "benchmark", [])
    write(tmp_path, "documents", [])
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
