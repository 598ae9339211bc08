"""Tests for model accuracy on held-out data and for label leakage."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, least

from tests import brute_force
from tests.support import (
    assert_rows_equal,
    create_df,
    create_pairs_df,
    collect_sorted_rows,
    create_simple_graph,
    generate_skewed_pairs,
)
from tightknit import Graph, local_clustering
from tightknit.models.classifier import is_held_out
from tightknit.models.links import fit_closure_model, fit_unfollow_model
from tightknit.models.outliers import egonet_outliers
from tightknit.models.roles import vertex_roles
from tightknit.models.spam import fit_spam_model
from tightknit.sources.tables import read_table


def area_under_curve(scores, label_col):
    held_out_pdf = scores.where("held_out").dropna(subset=label_col).toPandas()
    is_positive = held_out_pdf[label_col].astype(bool)
    u_statistic = (
        held_out_pdf.score.rank()[is_positive].sum()
        - is_positive.sum() * (is_positive.sum() + 1) / 2
    )
    return u_statistic / (is_positive.sum() * (~is_positive).sum())


@pytest.fixture(scope="module")
def follows(spark, medium_data):
    return read_table(spark, medium_data, "follow_edges").select("src", "dst")


@pytest.fixture(scope="module")
def events(spark, medium_data):
    return read_table(spark, medium_data, "follow_events")


def test_spam_model_meets_auc_threshold_without_label_leakage(
    spark, medium_data, follows
):
    accounts = read_table(spark, medium_data, "accounts")
    fitted = fit_spam_model(follows, accounts)
    assert fitted.scores.count() == accounts.count()
    assert fitted.auc == pytest.approx(
        area_under_curve(fitted.scores, "is_spam"), abs=0.005
    )
    assert fitted.auc >= 0.8

    flipped_accounts = accounts.withColumn(
        "is_spam", col("is_spam") != is_held_out("account_id")
    )
    refit_scores = fit_spam_model(follows, flipped_accounts).scores
    assert_rows_equal(
        refit_scores.drop("is_spam"), collect_sorted_rows(fitted.scores.drop("is_spam"))
    )


def test_single_class_training_set_gives_constant_scores(spark):
    labels = [(1, False), (2, None), (4, True)]
    accounts = create_df(spark, labels, "account_id bigint, is_spam boolean")
    fitted = fit_spam_model(create_pairs_df(spark, generate_skewed_pairs(1)), accounts)
    assert fitted.model is None and fitted.auc is None
    assert collect_sorted_rows(fitted.scores.select("score")) == [(0.5,)] * 3


def test_predicts_triadic_closures(follows, events):
    fitted = fit_closure_model(follows, events)
    assert area_under_curve(fitted.scores, "closed") >= 0.62

    pairs = set(collect_sorted_rows(follows))
    friends = brute_force.build_adjacency(pair for pair in pairs if pair[::-1] in pairs)
    followed = brute_force.edges(
        collect_sorted_rows(events.where("kind = 'follow'").select("src", "dst"))
    )
    candidates = {
        pair
        for neighbors in friends.values()
        for pair in combinations(sorted(neighbors), 2)
    }
    expected = [
        (a, b, len(friends[a] & friends[b]), (a, b) in followed)
        for a, b in candidates - brute_force.edges(pairs)
        if a % 4 == 0
    ]
    assert_rows_equal(fitted.scores.drop("held_out", "score"), expected)


def test_predicts_unfollows(follows, events):
    fitted = fit_unfollow_model(follows, events)
    assert area_under_curve(fitted.scores, "unfollowed") >= 0.68

    pairs = set(collect_sorted_rows(follows.where("src <> dst")))
    neighbors = brute_force.build_adjacency(pairs)
    unfollowed = set(
        collect_sorted_rows(events.where("kind = 'unfollow'").select("src", "dst"))
    )
    expected = [
        (s, d, len(neighbors[s] & neighbors[d]), (s, d) in unfollowed)
        for s, d in pairs
        if s % 4 == 0
    ]
    assert_rows_equal(fitted.scores.drop("held_out", "score"), expected)


def test_role_clusters_converge_with_low_inertia(follows):
    roles_pdf = vertex_roles(local_clustering(Graph.from_pairs(follows))).toPandas()
    features = np.column_stack(
        [np.log1p(roles_pdf.degree), np.log1p(roles_pdf.tc), roles_pdf.lcc]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(roles_pdf.role_id) == set(range(6))
    centroids = np.array(
        [features[roles_pdf.role_id == role].mean(axis=0) for role in range(6)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == roles_pdf.role_id).mean() >= 0.97
    assert (
        distances[roles_pdf.index, roles_pdf.role_id].sum()
        <= 0.35 * (features**2).sum()
    )


@pytest.mark.parametrize("points", [1, 6, 7])
def test_role_count_matches_distinct_points_up_to_limit(spark, points):
    rows = [(vertex, 2 + (vertex % points) ** 4, 0) for vertex in range(50)]
    result = vertex_roles(
        create_df(spark, rows, "vertex bigint, degree bigint, tc bigint")
    )
    assignments = set(collect_sorted_rows(result.select("degree", "role_id")))
    assert len(assignments) == points
    assert {role for _, role in assignments} == set(range(min(points, 6)))


def test_outlier_scores_are_null_when_all_degrees_are_equal(spark):
    vertices = local_clustering(
        create_simple_graph(spark, list(combinations(range(4), 2)))
    )
    assert collect_sorted_rows(egonet_outliers(vertices)) == [
        (v, 3, 6, None, None, None) for v in range(4)
    ]


@pytest.mark.parametrize("fit", [fit_closure_model, fit_unfollow_model])
def test_held_out_events_do_not_leak_into_scores(spark, small_data, fit):
    follows, events = (
        read_table(spark, small_data, f"follow_{n}") for n in ("edges", "events")
    )
    split_key = least("src", "dst") if fit is fit_closure_model else col("src")
    full_scores, masked_scores = (
        fit(follows, df).scores for df in (events, events.where(split_key % 4 != 0))
    )
    label_col = full_scores.columns[3]
    assert (
        masked_scores.where(label_col).isEmpty()
        and not full_scores.where(label_col).isEmpty()
    )
    assert_rows_equal(
        masked_scores.drop(label_col), collect_sorted_rows(full_scores.drop(label_col))
    )


def test_predicts_closures_with_capped_training_set(follows, events):
    scores = fit_closure_model(follows, events, training_pairs=30_000).scores
    assert area_under_curve(scores, "closed") >= 0.62
