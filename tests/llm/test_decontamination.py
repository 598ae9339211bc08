"""Test benchmark matching against a dynamic-programming edit distance reference."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    assign_doc_ids,
    generate_words,
    make_dirty_df,
)
from tests.support import collect_by_key, create_df, collect_sorted_rows
from tightknit.llm.decontamination import (
    MatchConfig,
    find_benchmark_matches,
    contamination_report,
    drop_contaminated,
    substring_edit_distance,
)

# Synthetic benchmark question.
QUESTION = "Which river runs through the old town of Élan?"


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for pattern_token in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (pattern_token != text_token),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row)


def benchmark(spark, items):
    return create_df(
        spark, assign_doc_ids(items).items(), "item_id bigint, text string"
    )


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=80), st.text("abcd", max_size=120))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


def test_finds_all_matches_within_max_edit_distance(spark):
    rng = random.Random(0)
    items = [
        rng.choices(generate_words(0, 12), k=rng.randint(6, 70)) for _ in range(12)
    ]
    texts = [
        generate_words(n, n % 3)
        + apply_random_edits(item, rng.randint(0, len(item) // 3), rng)
        + generate_words(n, n % 2)
        for n, item in enumerate(items * 8)
    ]
    expected = [
        (doc_id, item_id, edits, len(item))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (edits := reference_edit_distance(item, text)) <= len(item) // 5
    ]
    assert 40 < len(expected) < len(texts)
    docs = documents(spark, assign_doc_ids(texts))
    for config in (MatchConfig(), MatchConfig(block_bytes=1500)):
        assert (
            collect_sorted_rows(
                find_benchmark_matches(docs, benchmark(spark, items), config)
            )
            == expected
        )


def test_matching_ignores_case_punctuation_and_edge_case_rows(spark):
    reformatted = "Q: WHICH river - runs\nthrough the (old) town of ÉLAN"
    long_text = (
        " ".join(generate_words(0, 400_000)) + " " + QUESTION.replace("old", "new")
    )
    halves = ["Which river runs through the", "old town of Élan?"]
    docs = make_dirty_df(
        documents(
            spark, assign_doc_ids([reformatted, long_text, *halves, *EDGE_CASE_TEXTS])
        )
    )
    items = make_dirty_df(
        benchmark(spark, [*EDGE_CASE_TEXTS[:5], QUESTION, QUESTION]), "item_id"
    )
    report = collect_by_key(contamination_report(docs, items))
    assert (report.pop(0), report.pop(1)) == ((True, 2, 5, 0), (True, 2, 5, 1))
    assert list(report.values()) == [(False, 0, None, None)] * 8
    assert collect_sorted_rows(drop_contaminated(docs, items)) == collect_sorted_rows(
        docs.filter("doc_id > 1").distinct()
    )


def test_single_long_benchmark_line_counts_as_contamination(spark):
    long_line = " ".join(generate_words(1, 13))
    short_line = " ".join(generate_words(2, 12))
    docs = documents(
        spark, {1: f"{long_line}\n{short_line}", 2: long_line, 3: short_line}
    )
    matches = find_benchmark_matches(
        docs, benchmark(spark, [f"{long_line}\n{short_line}"])
    )
    assert collect_sorted_rows(matches) == [(1, 0, 0, 25), (2, 0, 0, 13)]


def test_items_with_few_words_use_character_matching(spark, caplog):
    # Synthetic questions and pages.
    chinese = "哪一条河流经过伊兰古城的中心？"
    short_item = "Define photosynthetic phosphorylation briefly"
    items = [chinese, short_item, QUESTION, "Is it so?", "你好"]
    texts = [
        f"今天的问题是{chinese}请回答",
        "请问哪一条河，流过伊兰老城的中心",
        f"Q: {short_item.upper()}! {QUESTION}",
        "你好，哪一条河流经过",
        "伊兰古城的中心 Is it so?",
    ]
    docs = documents(spark, assign_doc_ids([*texts, *EDGE_CASE_TEXTS]))
    matches = collect_sorted_rows(find_benchmark_matches(docs, benchmark(spark, items)))
    assert matches == [(0, 0, 0, 14), (1, 0, 2, 14), (2, 1, 0, 42), (2, 2, 0, 9)]
    assert "too short to be searched for: 2" in caplog.text


def test_empty_tables(spark):
    assert (
        collect_sorted_rows(
            contamination_report(documents(spark, {}), benchmark(spark, [QUESTION]))
        )
        == []
    )
    assert (
        collect_sorted_rows(
            find_benchmark_matches(
                documents(spark, {1: QUESTION}), benchmark(spark, [])
            )
        )
        == []
    )
