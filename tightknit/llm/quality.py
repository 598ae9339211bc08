"""Quality filters that compare a document's histograms with per-language profiles.

Two histograms are computed: one of character classes and one of a language's most common words.
Their Jensen-Shannon distances to a profile detect all-caps text, symbol spam and keyword lists.
Profiles are joined to documents on the language. Only documents that do not match their own
language's profile are compared with all the others. Everything uses built-in Spark functions.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import pairwise
from math import ceil
from operator import or_
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    contains,
    desc,
    exists,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    lit,
    log2,
    lower,
    map_from_arrays,
    monotonically_increasing_id,
    nullif,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tightknit.functions.columns import evaluate_once, safe_divide
from tightknit.functions.draws import random_index
from tightknit.llm.documents import (
    array_sum,
    has_word,
    let,
    lines,
    null_to_empty,
    words,
)
from tightknit.llm.staging import StagedTable
from tightknit.plans.ranking import top_per_group

SYMBOL = "[#*$%&|<>]"
_USUAL_GAPS, _RARE_GAPS = " \n", "\t\v\f\r"
# Character classes: lowercase or caseless letters, _MARKED_CLASSES, other symbols, word separators.
# Match a-z first, as an explicit character set is several times faster than Unicode categories.
_PLAIN_TEXT = rf"[{ascii_lowercase}{_USUAL_GAPS}]+|[\p{{Ll}}\p{{Lo}}\p{{Lm}}\p{{M}}]+"
_MARKED_CLASSES = (r"[\p{Lu}\p{Lt}]", r"\p{N}", r"[.,;:'\"()\p{Pd}\p{Pi}\p{Pf}、。，]")
_CLASSES = len(_MARKED_CLASSES) + 3
_SHARE_DECIMALS = 3
_WINDOW_WORDS = 3
# A window's sort key is one integer: its start offset in this many low bits, its hash in the rest.
_START_BITS = 31

# Cap each document's contribution to a profile at this many words, so that none can dominate it.
_WORDS_PER_VOTE = 200
# Word weights are summed as fixed-point integers, with this many units per word.
_VOTE_UNITS = 4096

_REFERENCE_SCHEMA = "lang string, class_shares array<double>, common array<string>, word_shares array<double>"
# A document's words are counted once per block of about this many profiles; results are unaffected.
_REFERENCES_PER_BLOCK = 128


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    Attributes:
        min_words: Documents with fewer words fail the base rules.
        max_repeat_percent: Documents with a higher percentage of their words in repeated
            three-word windows fail the base rules.
        max_class_distance: Maximum character-class distance. Distances range from 0 to 1.
        max_word_fraction: Maximum common-word distance, as a fraction of the distance between a
            profile and a text with none of its common words. The default corresponds to a distance
            of 0.34 when the common words cover a quarter of all words.
        class_guard_chars: Skip the character-class check as too noisy below this many characters.
        word_guard_words: Skip the common-word check as too noisy below this many words.
        word_guard_hits: Also skip the common-word check if typical text of that language and
            length has fewer common-word occurrences than this, as in scripts without spaces.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.2
    max_word_fraction: float = 0.915
    class_guard_chars: int = 200
    word_guard_words: int = 80
    word_guard_hits: int = 10


@dataclass(frozen=True)
class LanguageProfile:
    """Character-class and common-word frequencies of typical text in a language.

    Words not in ``common`` share the remaining probability mass.
    """

    lang: str | None
    class_shares: Sequence[float]
    common: Sequence[str]
    word_shares: Sequence[float]


def build_language_profiles(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    num_common_words: int = 24,
    min_documents: int = 5,
) -> DataFrame:
    """Build a row with the fields of ``LanguageProfile`` for each ``lang`` from all its documents.

    Language tags are trimmed and lowercased, and null or blank counts as a language of its own.
    Class frequencies are medians, so they are robust to a minority of low-quality documents. Common
    words are then counted in the documents close to those medians. A language needs
    ``min_documents`` with at least ``class_guard_chars`` characters, so that a few low-quality
    documents cannot become their own baseline. Any number of languages is supported.
    """
    tagged_docs = docs.select(_language_key(), "text")
    # Rounded frequencies have low cardinality, so their exact median needs little memory.
    medians = [
        F.median(F.round(col("shares")[i], _SHARE_DECIMALS)) for i in range(_CLASSES)
    ]
    language_stats = (
        _with_class_frequencies(tagged_docs, rules)
        .groupBy("tag")
        .agg(F.count("*").alias("documents"), array(*medians).alias("medians"))
        .where(col("documents") >= min_documents)
    )
    class_profiles = StagedTable(
        language_stats.select(
            "tag", _smooth_distribution(col("medians")).alias("class_shares")
        )
    )

    distance = jensen_shannon_distance(col("shares"), col("class_shares"))
    candidate_docs = _with_class_frequencies(
        class_profiles.lookup(tagged_docs, "tag"), rules
    )
    common_words = _find_common_words(
        candidate_docs.where(distance <= rules.max_class_distance), num_common_words
    )
    return common_words.attach(class_profiles.rows, "tag").select(
        nullif("tag", lit("")).alias("lang"),
        "class_shares",
        *(coalesce(name, array()).alias(name) for name in ("common", "word_shares")),
    )


def collect_language_profiles(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    num_common_words: int = 24,
    min_documents: int = 5,
) -> list[LanguageProfile]:
    """Collect the result of ``build_language_profiles`` to the driver for inspection or reuse."""
    profiles = build_language_profiles(docs, rules, num_common_words, min_documents)
    return [LanguageProfile(*row) for row in profiles.orderBy("lang").collect()]


def assess_quality(
    docs: DataFrame,
    references: DataFrame | Sequence[LanguageProfile] | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return quality metrics and a pass/fail verdict for each row of ``doc_id, text, lang``.

    If ``references`` is omitted, profiles are built from ``docs``. The columns after ``doc_id`` are:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in three-word windows that occur more than once in the text;
    - ``base_failed``: whether the document is too short or too repetitive;
    - ``kept``: whether it passes the base rules and both distance checks;
    - ``class_distance`` and ``word_distance``: distances to its own language's profile if both are
      within their thresholds, and otherwise to the nearest profile, so that a wrong or null
      language is not penalized. A distance is null, and passes, below its ``*_guard_*`` minimum. A
      named language without a profile is checked on character classes only, as its common words
      are unknown. For common words, the nearest profile is the one with the smallest distance
      relative to its own threshold.

    Null text is treated as empty and fails. Long texts are not truncated. Rows are assessed
    independently, so duplicate rows and null ids are preserved. Other columns are ignored.
    """
    return _assess_documents(docs, "doc_id", references, rules).select(
        "doc.doc_id", "verdict.*"
    )


def drop_low_quality(
    docs: DataFrame,
    references: DataFrame | Sequence[LanguageProfile] | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all their original columns."""
    return (
        _assess_documents(docs, "*", references, rules)
        .where("verdict.kept")
        .select("doc.*")
    )


def jensen_shannon_distance(one: Column, other: Column) -> Column:
    """Return the distance, from 0 to 1, between two equal-length arrays that each sum to 1."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    terms = zip_with(one, other, lambda p, q: kl_term(p, q) + kl_term(q, p))
    return sqrt(greatest(array_sum(terms, "double") / 2, lit(0.0)))


def _language_key() -> Column:
    """Normalize ``lang`` into a join key, which is empty for a null or blank language."""
    return lower(trim(null_to_empty("lang"))).alias("tag")


def _smooth_distribution(medians: Column) -> Column:
    smoothed = transform(medians, lambda median: median + 10**-_SHARE_DECIMALS)
    return transform(smoothed, lambda share: share / array_sum(smoothed, "double"))


def _with_class_frequencies(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Tokenize documents, drop those that are too short, and add class frequencies as ``shares``."""
    eligible_docs = _split(docs).where(col("length") >= rules.class_guard_chars)
    return eligible_docs.withColumn(
        "shares", evaluate_once(_class_frequencies(col("class_counts")))
    )


def _find_common_words(docs: DataFrame, top_k: int) -> StagedTable:
    """Find the top alphabetic words (``common``) and their ``word_shares`` for each ``tag``."""
    length = greatest(size("words"), lit(_WORDS_PER_VOTE))
    weight = F.ceil(_VOTE_UNITS * _WORDS_PER_VOTE / length).alias("vote")
    weighted_words = docs.select("tag", weight, "words").withColumn(
        "word", explode("words")
    )
    word_counts = weighted_words.groupBy("tag", lower("word").alias("word")).agg(
        F.sum("vote").alias("votes")
    )
    staged_counts = StagedTable(word_counts)
    totals = staged_counts.rows.groupBy("tag").agg(F.sum("votes").alias("total"))
    alphabetic_words = staged_counts.rows.where(col("word").rlike(r"^[\p{L}\p{M}]+\z"))
    shares = transform("leaders.votes", lambda count: count / col("total"))
    common_words = StagedTable(
        top_per_group(alphabetic_words, ["tag"], [desc("votes"), "word"], top_k)
        .groupBy("tag")
        .agg(
            sort_array(collect_list(struct("place", "word", "votes"))).alias("leaders")
        )
        .join(totals, "tag")
        .select("tag", col("leaders.word").alias("common"), shares.alias("word_shares"))
    )
    staged_counts.release()
    return common_words


def _group_profiles_by_language(
    spark: SparkSession, references: DataFrame | Sequence[LanguageProfile]
) -> StagedTable:
    """Return one row per ``tag``, with its profiles in the ``references`` array.

    Each profile gains a normalization factor, ``unit``: its distance to a text with none of its
    common words.
    """
    if not isinstance(references, DataFrame):
        schema = to_arrow_schema(StructType.fromDDL(_REFERENCE_SCHEMA))
        arrow_table = pa.Table.from_pylist(
            [asdict(profile) for profile in references], schema
        )
        references = spark.createDataFrame(arrow_table)
    no_match_shares = array_append(array_repeat(lit(0.0), size("common")), 1.0)
    no_match_distance = jensen_shannon_distance(
        no_match_shares, _append_remaining_mass(col("word_shares"))
    )
    fields = struct(
        "class_shares", "common", "word_shares", no_match_distance.alias("unit")
    )
    return StagedTable(
        references.groupBy(_language_key()).agg(
            collect_list(fields).alias("references")
        )
    )


def _split(docs: DataFrame) -> DataFrame:
    """Add each text's ``words``, their total ``length``, ``class_counts`` and symbols (``signs``).

    Each class is counted by removing it, so every later step scans a shorter remainder. The first
    remainder also shows whether the full text needs to be scanned for rare whitespace.
    """
    remainder = regexp_replace(null_to_empty("text"), _PLAIN_TEXT, "")
    has_rare_whitespace = reduce(
        or_, (col("rest").contains(char) for char in _RARE_GAPS)
    )
    tokens = when(has_rare_whitespace, words("text")).otherwise(
        words("text", _USUAL_GAPS)
    )
    without_whitespace = when(
        has_rare_whitespace, concat_ws("", words("rest"))
    ).otherwise(col("rest"))
    tokenized = (
        docs.withColumn("rest", evaluate_once(remainder))
        .withColumn("words", evaluate_once(tokens))
        .withColumn("rest", evaluate_once(without_whitespace))
        .withColumn("length", evaluate_once(F.length(concat_ws("", "words"))))
    )
    # Periods and commas make up most of the remainder and can be removed without a regex.
    symbols = replace(replace("rest", lit(".")), lit(","))
    lengths = [col("length"), F.length("rest")]
    for i, pattern in enumerate(_MARKED_CLASSES):
        tokenized = tokenized.withColumn(f"rest_{i}", evaluate_once(symbols))
        symbols = regexp_replace(f"rest_{i}", f"{pattern}+", "")
        lengths.append(F.length(f"rest_{i}"))
    lengths.append(F.length("signs"))
    lowercase, periods_and_commas, uppercase, digits, other_punctuation = (
        before - after for before, after in pairwise(lengths)
    )
    counts = array(
        lowercase,
        uppercase,
        digits,
        periods_and_commas + other_punctuation,
        lengths[-1],
        size("words"),
    )
    return tokenized.withColumn("signs", evaluate_once(symbols)).withColumn(
        "class_counts", counts
    )


def _assess_documents(
    docs: DataFrame,
    passthrough_cols: str,
    references: DataFrame | Sequence[LanguageProfile] | None,
    rules: QualityRules,
) -> DataFrame:
    """Return a ``doc`` struct of ``passthrough_cols`` and a ``verdict`` struct per document."""
    references = (
        build_language_profiles(docs, rules) if references is None else references
    )
    language_profiles = _group_profiles_by_language(docs.sparkSession, references)
    tagged_docs = docs.select(
        struct(passthrough_cols).alias("doc"), _language_key(), "text"
    )
    scored_docs = StagedTable(
        _compute_quality_metrics(
            language_profiles.lookup(tagged_docs, "tag", "left"), rules
        )
    ).rows
    if language_profiles.count:
        rescored_docs = _with_nearest_profile(
            scored_docs.where("misfit"), language_profiles, rules
        )
        scored_docs = scored_docs.where(~col("misfit")).unionByName(rescored_docs)

    counts, fit = col("counts"), col("fit")
    is_repetitive = (
        100 * counts.n_repeat_words > rules.max_repeat_percent * counts.n_words
    )
    base_failed = (counts.n_words < rules.min_words) | is_repetitive
    verdict = struct(
        "counts.*",
        base_failed.alias("base_failed"),
        (~base_failed & ~_is_outlier(rules)).alias("kept"),
        fit.classes.alias("class_distance"),
        _word_fit(rules).distance.alias("word_distance"),
    )
    return scored_docs.select("doc", verdict.alias("verdict"))


def _compute_quality_metrics(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each document's ``row`` id, ``counts`` and ``fit`` to its own language's profile.

    Documents that are far from that profile or have none are flagged as ``misfit`` and retain
    their ``text`` for rescoring.
    """
    counts = struct(
        size("words").cast("bigint").alias("n_words"),
        col("length").cast("bigint").alias("word_chars"),
        regexp_count("signs", lit(SYMBOL)).cast("bigint").alias("n_symbols"),
        _count_repeated_lines(col("text")).cast("bigint").alias("n_dup_lines"),
        _count_repeated_words(col("words"), col("keys"))
        .cast("bigint")
        .alias("n_repeat_words"),
    )
    has_common_words = exists("references", lambda profile: size(profile.common) > 0)
    tokenized = _split(
        docs.withColumn("by_words", (col("tag") == "") | has_common_words)
    )
    # Keep the duplicate-hash check and the sort outside lambdas and generators so they use codegen.
    tokenized = tokenized.withColumn("hashes", _window_hashes(col("words")))
    tokenized = tokenized.withColumn("keys", _sorted_keys(col("hashes")))
    metrics = inline(
        array(struct(counts.alias("counts"), _profile_fit(rules).alias("fit")))
    )
    is_unmatched = isnull("references") | _is_outlier(rules)
    return (
        tokenized.select("doc", "text", "references", "by_words", metrics)
        .withColumns({"misfit": is_unmatched, "text": when(is_unmatched, col("text"))})
        .withColumn("row", monotonically_increasing_id())
        .drop("references")
    )


def _with_nearest_profile(
    unmatched_docs: DataFrame, language_profiles: StagedTable, rules: QualityRules
) -> DataFrame:
    """Replace the ``fit`` of the staged ``unmatched_docs`` with the best across all languages."""
    block_id = random_index(
        0, lit(ceil(language_profiles.count / _REFERENCES_PER_BLOCK)), "tag"
    )
    block_profiles = flatten(collect_list("references")).alias("references")
    blocks = StagedTable(
        language_profiles.rows.groupBy(block_id.alias("block")).agg(block_profiles)
    )
    best_fit = struct(
        F.min("fit.classes").alias("classes"),
        F.max("fit.coverage").alias("coverage"),
        F.min("fit.common").alias("common"),
    )
    nearest = StagedTable(
        _split(unmatched_docs.select("row", "by_words", "text").crossJoin(blocks.rows))
        .select("row", evaluate_once(_profile_fit(rules)).alias("fit"))
        .groupBy("row")
        .agg(best_fit.alias("fit"))
    )
    blocks.release()
    return nearest.attach(unmatched_docs.drop("fit"), "row")


def _profile_fit(rules: QualityRules) -> Column:
    """Return the distances from a tokenized text to the nearest of its row's ``references``.

    ``coverage`` is the highest total common-word frequency among the profiles that are within
    ``max_class_distance`` of the text.
    """
    n_words = size("words").cast("bigint")
    profiles = col("references")
    class_distances = _class_distances(
        _class_frequencies(col("class_counts")), profiles
    )
    should_check_words = col("by_words") & (n_words >= rules.word_guard_words)

    def compute_coverage(distance: Column, profile: Column) -> Column:
        coverage = array_sum(profile.word_shares, "double")
        return when(distance <= rules.max_class_distance, coverage)

    def build_fit(distances: Column) -> Column:
        return struct(
            array_min(distances).alias("classes"),
            array_max(zip_with(distances, profiles, compute_coverage)).alias(
                "coverage"
            ),
            when(should_check_words, _word_distance(col("words"), profiles)).alias(
                "common"
            ),
        )

    return let(
        when(col("length") >= rules.class_guard_chars, class_distances), build_fit
    )


def _word_fit(rules: QualityRules) -> Column:
    """Return the common-word fit, or null if even typical text might contain no common words."""
    too_few_expected = (
        col("fit.coverage") * col("counts.n_words") < rules.word_guard_hits
    )
    return when(~too_few_expected.eqNullSafe(True), col("fit.common"))


def _is_outlier(rules: QualityRules) -> Column:
    is_class_outlier = col("fit.classes") > rules.max_class_distance
    return (
        is_class_outlier | (_word_fit(rules).fraction > rules.max_word_fraction)
    ).eqNullSafe(True)


def _count_repeated_lines(text: Column) -> Column:
    non_blank_lines = F.filter(lines(text), has_word)
    return let(
        non_blank_lines, lambda values: size(values) - size(array_distinct(values))
    )


def _window_words(tokens: Column, start: Column) -> list[Column]:
    # Inside a lambda, a slice would copy the whole token array on every call.
    return [get(tokens, start + i) for i in range(_WINDOW_WORDS)]


def _window_hashes(tokens: Column) -> Column:
    """Hash the window starting at each word. Trailing windows are shorter, so they are unique."""
    return transform(
        tokens, lambda word, i: xxhash64(word, *_window_words(tokens, i)[1:])
    )


def _sorted_keys(hashes: Column) -> Column:
    """Pack each hash with its start offset and sort, so that equal hashes are adjacent.

    Returns null if all hashes are distinct.
    """
    keys = transform(
        hashes, lambda window_hash, i: shiftleft(window_hash, _START_BITS).bitwiseOR(i)
    )
    return when(size(array_distinct(hashes)) < size(hashes), sort_array(keys))


def _candidate_window_starts(keys: Column) -> Column:
    """Return the zero-based start offsets of windows that share a hash with another window."""

    def matches_next_hash(i: Column) -> Column:
        return shiftright(keys[i].bitwiseXOR(keys[i + 1]), _START_BITS) == 0

    def unpack_starts(i: Column) -> Column:
        pair = (keys[i], keys[i + 1])
        return array(*(key.bitwiseAND(2**_START_BITS - 1).cast("int") for key in pair))

    match_indices = F.filter(sequence(lit(0), array_size(keys) - 2), matches_next_hash)
    return array_distinct(flatten(transform(match_indices, unpack_starts)))


def _count_repeated_words(tokens: Column, keys: Column) -> Column:
    """Count the words covered by windows that occur more than once in the text.

    Only windows that share a hash are built as strings. These are compared exactly, so hash
    collisions do not affect the count.
    """

    def build_window(start: Column) -> Column:
        window = concat_ws(" ", *_window_words(tokens, start))
        return struct(window.alias("words"), start.alias("start"))

    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(own: Column, i: Column) -> Column:
            return own.words.isin(get(windows, i - 1).words, get(windows, i + 1).words)

        return F.filter(windows, is_duplicate).start

    starts = let(
        sort_array(transform(_candidate_window_starts(keys), build_window)),
        find_duplicate_starts,
    )
    positions = transform(
        starts, lambda start: sequence(start, start + _WINDOW_WORDS - 1)
    )
    return zeroifnull(array_size(array_distinct(flatten(positions))))


def _class_frequencies(counts: Column) -> Column:
    return let(
        array_sum(counts),
        lambda total: transform(counts, lambda n: safe_divide(n, total)),
    )


def _class_distances(shares: Column, profiles: Column) -> Column:
    return _distances_to_profiles(
        shares,
        profiles,
        lambda own, profile: jensen_shannon_distance(own, profile.class_shares),
    )


def _word_distance(tokens: Column, profiles: Column) -> Column:
    """Return the common-word ``(fraction, distance)`` of the profile with the lowest ``fraction``.

    ``fraction`` is the distance normalized by that of a text with no common words.
    """

    def compute_word_shares(matches: Column) -> Column:
        """Map each word to its frequency, using its run length in the sorted matches."""

        def compute_run_shares(run_ends: Column) -> Column:
            run_lengths = transform(
                run_ends, lambda end, i: end - zeroifnull(get(run_ends, i - 1))
            )
            return transform(run_lengths, lambda run_length: run_length / size(tokens))

        def end_of_run(word: Column, i: Column) -> Column:
            return when(~word.eqNullSafe(get(matches, i + 1)), i + 1)

        run_ends = array_compact(transform(matches, end_of_run))
        return map_from_arrays(
            array_distinct(matches), let(run_ends, compute_run_shares)
        )

    def compute_distance(own: Column, profile: Column) -> Column:
        shares = transform(profile.common, lambda word: coalesce(own[word], lit(0.0)))

        def normalize(distance: Column) -> Column:
            return struct(
                (distance / profile.unit).alias("fraction"), distance.alias("distance")
            )

        distance = jensen_shannon_distance(
            let(shares, _append_remaining_mass),
            _append_remaining_mass(profile.word_shares),
        )
        return when(array_max(profile.word_shares) > 0, let(distance, normalize))

    def find_sorted_matches(vocabulary: Column) -> Column:
        # One substring search is faster than many comparisons. It also matches substrings of
        # common words, but their frequencies are never looked up.
        matches = F.filter(tokens, lambda word: contains(vocabulary, lower(word)))
        return sort_array(_lowercase_tokens(matches))

    common_words = flatten(profiles.common)
    search_words = when(
        size(profiles) > 1, array_intersect(_lowercase_tokens(tokens), common_words)
    )
    vocabulary = concat_ws(" ", search_words.otherwise(common_words))
    return array_min(
        _distances_to_profiles(
            let(let(vocabulary, find_sorted_matches), compute_word_shares),
            profiles,
            compute_distance,
        )
    )


def _append_remaining_mass(shares: Column) -> Column:
    return array_append(shares, greatest(1 - array_sum(shares, "double"), lit(0.0)))


def _lowercase_tokens(tokens: Column) -> Column:
    return transform(tokens, lambda word: lower(word))


def _distances_to_profiles(
    own: Column, profiles: Column, distance_fn: Callable[[Column, Column], Column]
) -> Column:
    return let(
        own,
        lambda doc_shares: transform(
            profiles, lambda profile: distance_fn(doc_shares, profile)
        ),
    )
