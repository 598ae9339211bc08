"""Tests for the Bloom filter applied before a shuffle join."""

import pytest

from tightknit.plans.sieve import BloomFilter


@pytest.mark.usefixtures("tight_broadcasts")
@pytest.mark.parametrize(
    "keys, most_passed", [(1000, 2000), (5000, 25_000), (40_000, 50_000)]
)
def test_no_false_negatives_under_tight_size_limit(spark, keys, most_passed):
    bloom_filter = BloomFilter(spark.range(keys), keys)
    df = spark.range(50_000).selectExpr("int(id) AS key")
    passed_df = bloom_filter.passed(df, "key")
    assert passed_df.filter(f"key < {keys}").count() == keys
    assert (
        50_000 - bloom_filter.stopped(df, "key").count()
        == passed_df.count()
        <= most_passed
    )
