"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from fractions import Fraction
from itertools import combinations

from tightknit.llm.queries import SCHEMAS
from tightknit.plans.literals import literal_table

# Input column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = "doc id size kept words lines count root bucket repeats rule host payload offset".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two\x0bwords",
    "no\u00a0break É \U0001f600 \x00",
]


def tokenize_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text):
    return (text or "").encode().lower().decode()


def generate_words(seed, count):
    """Generate a deterministic sequence of random words that differs for each seed."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnoprstué"
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(count)]


def apply_random_edits(words, num_edits, rng):
    """Return a copy of ``words`` with ``num_edits`` random substitutions, deletions or insertions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        new_words = generate_words(rng.random(), 1)
        words[pos : pos + 1] = rng.choice([new_words, [], [words[pos], *new_words]])
    return words


def assign_doc_ids(texts):
    return dict(
        enumerate(
            text if not isinstance(text, list) else " ".join(text) for text in texts
        )
    )


def documents(spark, texts, lang="en", source=lambda doc_id: "web"):
    """Create a documents DataFrame from a ``{doc_id: text}`` mapping."""
    rows = [
        (doc_id, text, lang, source(doc_id), text and len(text) or 0)
        for doc_id, text in texts.items()
    ]
    return literal_table(spark, rows, SCHEMAS["documents"])


def make_dirty_df(df, id_col="doc_id"):
    """Duplicate every row, append another copy with null IDs, and add conflicting columns."""
    other_cols = [name for name in df.columns if name != id_col]
    null_id_df = df.selectExpr(f"CAST(NULL AS bigint) AS {id_col}", *other_cols)
    extra_cols = (f"'{name}' AS {name}" for name in CONFLICTING_COLUMNS)
    return df.union(df).unionByName(null_id_df).selectExpr("*", *extra_cols)


def find_component_roots(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_similarity_clusters(sets, threshold):
    """Cluster sets by all-pairs Jaccard similarity and return each key's cluster root."""
    min_similarity = Fraction(str(threshold))
    edges = (
        (left_id, right_id)
        for (left_id, x), (right_id, y) in combinations(sets.items(), 2)
        if x and len(x & y) >= min_similarity * len(x | y)
    )
    return find_component_roots(sets, edges)
