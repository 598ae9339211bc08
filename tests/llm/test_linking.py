"""Test bucket collision detection and exact candidate pair generation for oversized buckets."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from tests.support import collect_sorted_rows
from tightknit.llm import linking
from tightknit.llm.linking import (
    _PrefixFilterIndex,
    _compute_pivot_deltas,
    find_sparse_colliding_buckets,
    with_first_id,
)
from tightknit.llm.staging import StagedTable
from tightknit.llm.union_find import UnionFind
from tightknit.plans.literals import literal_table


def test_variants_that_only_share_an_edit_are_not_paired(spark):
    # Each variant drops a different 25 of the original's 250 shingles and adds the same 10.
    original = list(range(250))
    added_shingles = list(range(1000, 1010))
    variants = [
        original[:start] + original[start + 25 :] + added_shingles
        for start in range(0, 250, 25)
    ]
    shingle_sets = [*variants, variants[0][1:], original]
    items = StagedTable(
        literal_table(
            spark, enumerate(shingle_sets), "id bigint, content array<bigint>"
        )
    )
    bucket_members = items.rows.select(
        "id", (col("id") * 0).alias("first"), lit(12).alias("size")
    )
    index = _PrefixFilterIndex(
        _compute_pivot_deltas(bucket_members, items, lambda content: content),
        Fraction(9, 10),
    )
    clusters = UnionFind().union(literal_table(spark, [(11, 12)], "a bigint, b bigint"))
    assert collect_sorted_rows(index.pairs_across(clusters)) in (
        [(0, 10)],
        [(0, 10)] * 2,
    )


@pytest.mark.usefixtures("either_plan")
def test_finds_all_colliding_buckets_including_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(linking, "_LIST_ENTRIES", 100)
    rng = random.Random(0)
    buckets = [rng.randrange(-1000, 1000) for _ in range(700)] + [-(2**63)] * 300
    entries = literal_table(spark, enumerate(buckets), "id bigint, bucket bigint")
    members = with_first_id(find_sparse_colliding_buckets(entries, len(buckets)).rows)
    sizes = Counter(buckets)
    assert collect_sorted_rows(members.select("id", "size", "first")) == [
        (entry_id, sizes[bucket], buckets.index(bucket))
        for entry_id, bucket in enumerate(buckets)
        if sizes[bucket] > 1
    ]
