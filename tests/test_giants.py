"""Tests that operators stay exact when they avoid enumerating all pairs in very large groups."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations, permutations

import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from tests import brute_force
from tests.support import (
    assert_rows_equal,
    collect_by_key,
    create_df,
    create_pairs_df,
    collect_sorted_rows,
    generate_skewed_pairs,
)
from tests.tables import START
from tightknit.operators import suggestions
from tightknit.operators.baskets import basket_clustering
from tightknit.operators.groups import membership_squares
from tightknit.operators.relays import relay_cycles
from tightknit.operators.suggestions import friend_suggestions


def brute_force_top_k_suggestions(pairs, k):
    follows = set(pairs)
    friends = brute_force.build_adjacency(
        pair for pair in follows if pair[::-1] in follows
    )
    for vertex, neighbors in friends.items():
        mutual_counts = Counter(
            candidate
            for friend in neighbors
            for candidate in friends[friend] - {vertex}
        )
        candidates = (
            candidate
            for candidate in mutual_counts
            if (vertex, candidate) not in follows
        )
        ranked = sorted(
            (-mutual_counts[candidate], candidate) for candidate in candidates
        )
        yield from (
            (vertex, rank, candidate, -n)
            for rank, (n, candidate) in enumerate(ranked[:k], 1)
        )


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("hub_degree", [0, 7])
def test_suggestions_are_exact_regardless_of_hub_threshold(spark, hub_degree):
    pairs = generate_skewed_pairs(6, vertices=120, pairs=200)
    result = friend_suggestions(
        create_pairs_df(spark, pairs), k=4, hub_degree=hub_degree
    )
    assert_rows_equal(result, brute_force_top_k_suggestions(pairs, k=4))


@pytest.mark.parametrize("hubs", [20, 100])
def test_suggestion_rankings_are_bounded_with_overlapping_hubs(
    spark, monkeypatch, hubs
):
    def rank_and_check_depth(classes, memberships):
        ranking = original_rank(classes, memberships)
        lengths = (
            ranking.groupBy("hub", "leader").count().join(classes, ["hub", "leader"])
        )
        assert lengths.filter("count > depth").isEmpty()
        return ranking

    original_rank = suggestions.rank_by_common_hubs
    rng = random.Random(hubs)
    monkeypatch.setattr(suggestions, "rank_by_common_hubs", rank_and_check_depth)
    pairs = [
        (-1 - hub, friend)
        for hub in range(hubs)
        for friend in rng.sample(range(500), 60)
    ]
    pairs += [pair[::-1] for pair in pairs]
    result = friend_suggestions(create_pairs_df(spark, pairs), hub_degree=40)
    assert collect_sorted_rows(result) == sorted(
        brute_force_top_k_suggestions(pairs, k=10)
    )


def test_suggestions_with_two_hubs_sharing_50k_friends(spark):
    hub_edges = spark.range(50_000).select(
        "id", explode(lit([-1, -2]).cast("array<bigint>"))
    )
    pairs = hub_edges.union(hub_edges.select("col", "id")).toDF("src", "dst")
    result = friend_suggestions(pairs, k=2)
    assert result.count() == 100_002
    assert collect_sorted_rows(result.filter(col("vertex").isin(-1, 1, 49_999))) == [
        (-1, 1, -2, 50_000),
        (1, 1, 0, 2),
        (1, 2, 2, 2),
        (49_999, 1, 0, 2),
        (49_999, 2, 1, 2),
    ]


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("giant_size", [1, 8])
def test_basket_clustering_is_exact_regardless_of_size_threshold(spark, giant_size):
    rng = random.Random(giant_size)
    baskets = [
        rng.sample(range(70), size) for size in (20, 15, 12, 9, 1, *[2, 3, 4] * 25)
    ]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    orders = create_df(
        spark, rows + rows[:9] + [(0, None)], "basket bigint, item bigint"
    )
    pairs = [pair for items in baskets for pair in combinations(items, 2)]
    result = basket_clustering(orders, "basket", "item", giant_size)
    assert_rows_equal(result, brute_force.clustering(pairs))


def test_basket_clustering_with_100k_item_basket(spark):
    orders = spark.range(100_000).withColumn("basket", lit(7).cast("bigint"))
    result = (
        basket_clustering(orders, "basket", "id").groupBy("degree", "tc", "lcc").count()
    )
    assert collect_sorted_rows(result) == [(99_999, 99_999 * 99_998 // 2, 1.0, 100_000)]


def test_basket_clustering_with_chain_of_200_large_baskets(spark):
    size = 5000
    orders = spark.range(200).select(
        "id", explode(sequence(col("id") * size, (col("id") + 1) * size)).alias("item")
    )
    result = basket_clustering(orders, "id", "item").groupBy("degree", "tc").count()
    single_basket_tc = size * (size - 1) // 2
    assert collect_sorted_rows(result) == [
        (size, single_basket_tc, 200 * size - 198),
        (2 * size, 2 * single_basket_tc, 199),
    ]


def test_basket_clustering_with_many_overlapping_large_baskets(spark):
    rng = random.Random(2)
    baskets = [rng.sample(range(400), 30) for _ in range(45)]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    orders = create_df(spark, rows, "basket bigint, item bigint")
    pairs = [pair for items in baskets for pair in combinations(items, 2)]
    assert_rows_equal(
        basket_clustering(orders, "basket", "item", 10), brute_force.clustering(pairs)
    )


def test_membership_squares_with_high_degree_groups_and_accounts(spark):
    size = 30_000
    links = spark.range(size).select("id", explode(lit([-1, -2]).cast("array<bigint>")))
    memberships = links.union(links.select("col", "id")).toDF("group_id", "account_id")
    result = (
        membership_squares(memberships)
        .groupBy("members", "squares", "coefficient")
        .count()
    )
    assert collect_sorted_rows(result) == [
        (2, size - 1, 1.0, size),
        (size, size * (size - 1) // 2, 1.0, 2),
    ]


def test_high_volume_relay_cycles_are_counted_without_enumeration(spark):
    seconds = 3000
    timestamps = [START + timedelta(seconds=second - 1000) for second in range(seconds)]
    rows = [
        (*pair, sent_at)
        for pair in permutations((1, 2, 3), 2)
        for sent_at in timestamps
    ]
    result = relay_cycles(
        create_df(spark, rows, "src bigint, dst bigint, sent_at timestamp")
    )
    cycles = 2 * seconds * (seconds - 1) * (seconds - 2) // 6
    assert collect_by_key(result) == dict.fromkeys((1, 2, 3), (cycles, 2, 2))
