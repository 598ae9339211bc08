"""Tests for quality metrics (hand-computed) and distribution distances (synthetic text)."""

import random
from collections import Counter
from math import log2, sqrt

import pytest
from pyspark.sql.functions import array_repeat, avg, col, lit, size, sort_array, split

from tests.llm.support import documents, assign_doc_ids, generate_words, make_dirty_df
from tests.support import collect_by_key, create_df, get_query_plan, collect_sorted_rows
from tightknit.llm import quality
from tightknit.llm.quality import (
    QualityRules,
    LanguageProfile,
    assess_quality,
    drop_low_quality,
    collect_language_profiles,
)
from tightknit.llm.queries import document_quality

pytestmark = pytest.mark.usefixtures("no_python")

ENGLISH = ("the", "of", "and", "to")
GERMAN = ("der", "die", "und", "zu")


def generate_language_sample(seed, common_words, count=200, coverage=0.35):
    rng = random.Random(seed)
    words = generate_words(seed, count)
    return [
        rng.choice(common_words) if rng.random() < coverage else word for word in words
    ]


def create_language_docs(spark, rows):
    """Create a documents DataFrame with sequential IDs from (language, words) pairs."""
    rows = [
        (doc_id, " ".join(words), lang) for doc_id, (lang, words) in enumerate(rows)
    ]
    return create_df(spark, rows, "doc_id bigint, text string, lang string")


def distance(left, right):
    pairs = [*zip(left, right), *zip(right, left)]
    return sqrt(sum(p * log2(2 * p / (p + q)) for p, q in pairs if p) / 2)


def test_base_metrics(spark):
    half_repeated = generate_words(0, 13) * 2 + generate_words(1, 26)
    texts = assign_doc_ids(
        [
            None,
            "",
            "a a a a",
            "x y z\n \n \nx y z\n#é\x0b<|>",
            half_repeated,
            half_repeated[:-1],
        ]
    )
    actual = collect_by_key(assess_quality(documents(spark, texts), references=[]))
    assert actual[0] == actual[1] == (0, 0, 0, 0, 0, True, False, None, None)
    assert actual[2][:5] == (4, 4, 0, 0, 4)
    assert actual[3][:5] == (8, 11, 4, 1, 6)
    assert actual[4][4:7] == (26, False, True)
    assert actual[5][4:7] == (26, True, False)


def test_only_windows_with_duplicate_hashes_are_candidates(spark):
    unique_words = [f"w{n}" for n in range(500)]
    texts = assign_doc_ids(
        [unique_words, unique_words + unique_words[10:14], "a b c b a", "a b"]
    )
    tokenized_df = documents(spark, texts).withColumn("words", split("text", " "))
    keyed_df = tokenized_df.withColumn(
        "keys", quality._sorted_keys(quality._window_hashes(col("words")))
    )
    actual = collect_by_key(
        keyed_df.select(
            "doc_id", sort_array(quality._candidate_window_starts(col("keys")))
        )
    )
    assert actual == {0: None, 1: [10, 11, 500, 501], 2: None, 3: None}


@pytest.mark.parametrize("colliding", [False, True])
def test_repeated_word_count_is_exact_despite_hash_collisions(
    spark, monkeypatch, colliding
):
    def count_repeated_words(words):
        windows = list(zip(words, words[1:], words[2:]))
        counts = Counter(windows)
        starts = [i for i, window in enumerate(windows) if counts[window] > 1]
        return len({start + offset for start in starts for offset in range(3)})

    def make_constant_hashes(tokens):
        return array_repeat(lit(-1).cast("bigint"), size(tokens))

    if colliding:
        monkeypatch.setattr(quality, "_window_hashes", make_constant_hashes)
    rng = random.Random(0)
    texts = [
        rng.choices(["a", "A", "ab", "b", "ba", "é"], k=count) for count in range(120)
    ]
    quality_df = assess_quality(documents(spark, assign_doc_ids(texts)), references=[])
    assert collect_by_key(quality_df.select("doc_id", "n_repeat_words")) == dict(
        enumerate(map(count_repeated_words, texts))
    )


def test_whitespace_separators_give_identical_metrics(spark):
    references = [LanguageProfile("en", [1 / 6] * 6, ["the", "of"], [0.2, 0.1])]
    rules = QualityRules(class_guard_chars=1, word_guard_words=4)
    texts = assign_doc_ids(
        " The café,  the 42% ".replace(" ", separator) for separator in " \t\n\v\f\r"
    )
    (metrics,) = set(
        collect_by_key(
            assess_quality(documents(spark, texts), references, rules)
        ).values()
    )
    assert metrics[:3] == (4, 14, 1) and None not in metrics


def test_common_words_match_whole_tokens_only(spark):
    references = [LanguageProfile("en", [1 / 6] * 6, ["the", "of"], [0.2, 0.1])]
    docs = documents(spark, {1: "he THE th of o f other the"})
    actual = collect_by_key(
        assess_quality(docs, references, QualityRules(word_guard_words=4))
    )
    assert actual[1][-1] == pytest.approx(
        distance([2 / 8, 1 / 8, 5 / 8], [0.2, 0.1, 0.7])
    )


def test_distances_are_computed_only_for_documents_meeting_minimum_length(spark):
    class_shares = [0.7, 0.05, 0.01, 0.03, 0.01, 0.2]
    references = [LanguageProfile("en", class_shares, ["the", "of"], [0.2, 0.1])]
    rules = QualityRules(class_guard_chars=13, word_guard_words=4)
    docs = documents(spark, {1: "The cat, the 42%", 2: "the cat sat"})
    actual = collect_by_key(assess_quality(docs, references, rules))
    doc_class_shares = [count / 17 for count in (8, 1, 2, 1, 1, 4)]
    expected = distance(doc_class_shares, class_shares), distance(
        [0.5, 0, 0.5], [0.2, 0.1, 0.7]
    )
    assert actual[1][-2:] == pytest.approx(expected)
    assert actual[2][-2:] == (None, None)


def test_drops_low_quality_and_keeps_prose_regardless_of_language_tag(spark):
    english = [generate_language_sample(seed, ENGLISH) for seed in range(20)] + [
        generate_language_sample(20, ENGLISH, 100_000)
    ]
    # Deliberately corrupted test data: all-caps text, symbol spam and a keyword list.
    low_quality = {
        -1: " ".join(generate_language_sample(30, ENGLISH)).upper(),
        -2: "### ".join(generate_language_sample(31, ENGLISH)),
        -3: " ".join(generate_words(32, 50_000)),
    }
    german = {
        100 + seed: " ".join(generate_language_sample(seed, GERMAN))
        for seed in range(10)
    }
    docs = make_dirty_df(
        documents(spark, assign_doc_ids(english) | low_quality | {50: german[100]})
        .union(documents(spark, german, lang="de"))
        .union(documents(spark, {200: german[101], -4: low_quality[-1]}, lang=None))
        .union(documents(spark, {201: " ".join(generate_words(33, 200))}, lang="rare"))
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(
        filtered_df.filter("doc_id IS NOT NULL")
    ) == collect_sorted_rows(docs.filter("doc_id >= 0"))


def test_filters_every_long_tail_language(spark):
    common_words = {f"l{n:03}": generate_words(-n - 0.5, 4) for n in range(300)}
    high_quality = [
        (lang, generate_language_sample(n, common_words[lang], 100))
        for n, lang in enumerate([*common_words] * 5)
    ]
    high_quality.append(("l000", generate_language_sample(2000, common_words["l299"])))
    # Deliberately corrupted test data: all-caps text in every language.
    low_quality = [
        (lang, [word.upper() for word in words]) for lang, words in high_quality[:300]
    ]
    filtered_df = drop_low_quality(
        create_language_docs(spark, high_quality + low_quality)
    ).select("doc_id")
    assert collect_sorted_rows(filtered_df) == [
        (doc_id,) for doc_id in range(len(high_quality))
    ]


@pytest.mark.usefixtures("either_plan")
def test_rare_language_tag_does_not_bypass_filter(spark):
    high_quality = [
        (lang, generate_language_sample(n, ENGLISH))
        for n, lang in enumerate(["en"] * 9 + ["EN", "rare"])
    ]
    # Synthetic test data: a script without word separators, so it has no common words.
    high_quality += [
        ("zh", ["山川日月星辰风雨雷电。" * 4 + str(n) for n in range(90)])
    ] * 5
    # Deliberately corrupted test data: all-caps text, symbol spam and a keyword list.
    all_caps = [word.upper() for word in generate_language_sample(30, ENGLISH)]
    spam = [f"{word}###" for word in generate_language_sample(31, ENGLISH)]
    low_quality = [("rare", all_caps), ("rare", spam), ("EN", generate_words(32, 200))]
    filtered_df = drop_low_quality(
        create_language_docs(spark, high_quality + low_quality)
    ).select("doc_id")
    assert collect_sorted_rows(filtered_df) == [
        (doc_id,) for doc_id in range(len(high_quality))
    ]


def test_drops_keyword_lists_when_a_language_has_low_common_word_coverage(spark):
    high_quality = [
        ("en", generate_language_sample(seed, ENGLISH)) for seed in range(10)
    ]
    high_quality += [
        ("thin", generate_language_sample(seed, GERMAN, coverage=0.12))
        for seed in range(10, 20)
    ]
    high_quality.append(("en", generate_language_sample(20, GERMAN, coverage=0.12)))
    # Synthetic test data: unique phrases in a script without word separators.
    rng = random.Random(0)
    characters = "山川日月星辰风雨雷电"
    for lang in ["zh"] * 20 + ["en", None]:
        high_quality.append(
            (lang, ["".join(rng.choices(characters, k=90)) for _ in range(100)])
        )
    # Deliberately corrupted test data: keyword lists.
    low_quality = [
        (lang, generate_words(seed, 200))
        for seed, lang in enumerate(["en", "thin", None], 30)
    ]
    docs = create_language_docs(spark, high_quality + low_quality)
    references = collect_language_profiles(
        docs.filter(col("doc_id") < len(high_quality))
    )
    assert (
        0.1
        < {profile.lang: sum(profile.word_shares) for profile in references}["thin"]
        < 0.2
    )
    filtered_df = drop_low_quality(docs, references).select("doc_id")
    assert collect_sorted_rows(filtered_df) == [
        (doc_id,) for doc_id in range(len(high_quality))
    ]


def test_filter_agrees_with_quality_labels(spark, medium_data):
    labels = spark.read.parquet(f"{medium_data}/labels.parquet")
    quality_df = (
        document_quality(spark, medium_data)
        .join(labels, "doc_id")
        .filter("n_words >= 50")
    )
    pass_rates = collect_by_key(
        quality_df.groupBy("quality").agg(avg(col("kept").cast("int")))
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.05


def test_quality_assessment_does_not_shuffle(spark, capsys):
    docs = spark.range(9).selectExpr(
        "id AS doc_id", "string(id) AS text", "'en' AS lang"
    )
    assert "Exchange" not in get_query_plan(assess_quality(docs, references=[]), capsys)


def test_handles_empty_table(spark):
    assert collect_language_profiles(documents(spark, {})) == []
    assert collect_sorted_rows(assess_quality(documents(spark, {}))) == []
