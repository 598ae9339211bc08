"""Test line deduplication against a brute-force all-pairs comparison."""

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
from tests.support import collect_by_key, get_query_plan, collect_sorted_rows
from tightknit.llm import line_dedup
from tightknit.llm.line_dedup import (
    LineSimilarity,
    deduplicate_lines,
    drop_duplicate_lines,
)

pytestmark = pytest.mark.usefixtures("no_python")


def brute_force_line_dedup(texts):
    shingle_sets = {
        (doc_id, line_no): {
            line[start : start + 9] for start in range(max(1, len(line) - 8))
        }
        for doc_id, text in texts.items()
        for line_no, line in enumerate((text or "").split("\n"))
        if support.tokenize_words(line)
    }
    roots = support.brute_force_similarity_clusters(shingle_sets, 0.8)
    expected = {}
    for doc_id, text in texts.items():
        lines = {
            (doc_id, line_no): line
            for line_no, line in enumerate((text or "").split("\n"))
        }
        retained_lines = [
            line
            for line_id, line in lines.items()
            if roots.get(line_id, line_id) == line_id
        ]
        num_nonblank = len(lines.keys() & shingle_sets.keys())
        expected[doc_id] = (
            num_nonblank,
            len(lines) - len(retained_lines),
            text and "\n".join(retained_lines),
        )
    return expected


@pytest.mark.usefixtures("either_plan")
def test_keeps_only_first_line_per_cluster(spark):
    rng = random.Random(0)
    lines = [
        apply_random_edits(generate_words(0, 50), rng.randint(0, 4), rng)
        for _ in range(200)
    ]
    lines += [
        apply_random_edits(generate_words(n % 20, 40), rng.randint(0, 2), rng)
        for n in range(100)
    ]
    lines = [" ".join(words) for words in lines] + [
        "Home",
        "",
        "  ",
        "=" * 40,
        "=" * 900,
    ] * 20
    rng.shuffle(lines)
    long_line = " ".join(generate_words(77, 30_000))
    pages = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    texts = assign_doc_ids(
        [*pages, *EDGE_CASE_TEXTS, long_line, long_line[:-500] + "\n"]
    )
    assert collect_by_key(
        deduplicate_lines(make_dirty_df(documents(spark, texts)))
    ) == brute_force_line_dedup(texts)


def test_recall_at_threshold(spark):
    lines = [" ".join(generate_words(seed, 40))[:108] for seed in range(1000)]
    texts = assign_doc_ids(f"{line}\n{line[:88]}" for line in lines)
    removed = sum(
        row[2]
        for row in collect_sorted_rows(deduplicate_lines(documents(spark, texts)))
    )
    assert removed / len(lines) >= LineSimilarity().recall(0.8) - 0.01


def test_deduplicates_short_lines_at_threshold(spark):
    # The lines in each pair have 15 and 12 shingles. Expect 0.13 false negatives in 5,000 pairs.
    lines = ["".join(generate_words(seed, 12))[:23] for seed in range(5000)]
    texts = assign_doc_ids(f"{line}\n{line[:20]}" for line in lines)
    removed = sum(
        row[2]
        for row in collect_sorted_rows(deduplicate_lines(documents(spark, texts)))
    )
    assert len(lines) - 2 <= removed <= len(lines)


def test_drop_duplicate_lines_changes_only_text_and_n_chars(spark):
    docs = make_dirty_df(
        documents(spark, {1: "first\n\nshared", 2: "shared\nsecond\nsecond", 3: None})
    )
    cleaned = drop_duplicate_lines(docs)
    assert cleaned.dtypes == docs.dtypes
    actual = collect_by_key(cleaned.select("doc_id", "text", "n_chars"))
    assert actual == {1: ("first\n\nshared", 13), 2: ("second", 6), 3: (None, None)}
    expected_metadata = docs.filter("doc_id > 0").distinct().drop("text", "n_chars")
    assert collect_sorted_rows(cleaned.drop("text", "n_chars")) == collect_sorted_rows(
        expected_metadata
    )


def test_empty_table(spark):
    assert collect_sorted_rows(deduplicate_lines(documents(spark, {}))) == []


def test_signature_hashes_each_shingle_once(spark, capsys):
    distinct_lines = line_dedup._get_distinct_lines(
        documents(spark, {1: "a line of some length"})
    )
    band_hashes = line_dedup._compute_band_hashes(
        distinct_lines, LineSimilarity(bands=1, band_rows=8)
    )
    assert "xxhash64((shingle" not in get_query_plan(band_hashes, capsys)
    assert len(collect_sorted_rows(band_hashes)) == 1
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
