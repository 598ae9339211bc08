"""Link prediction models for triadic closure and unfollows."""

from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    log1p,
    when,
)

from tightknit.functions.coefficients import count_unordered_pairs
from tightknit.functions.columns import safe_divide, total
from tightknit.functions.draws import uniform
from tightknit.models.classifier import FitResult, fit_and_score, is_held_out
from tightknit.models.features import follow_features
from tightknit.operators.circles import join_within_groups
from tightknit.operators.edges import (
    directed_arcs,
    edges_with_directions,
    mutual_edges,
    undirected_edges,
)
from tightknit.operators.graph import Graph
from tightknit.operators.ties import edge_overlap
from tightknit.plans.lookups import shuffled
from tightknit.plans.scratch import materialize

_FOLLOW_FEATURES = ("out_degree", "in_degree", "mutual")


def fit_closure_model(
    pairs: DataFrame, events: DataFrame, training_pairs: int = 2_000_000, seed: int = 0
) -> FitResult:
    """Fit a model that predicts follows between unlinked accounts ``a < b`` with a common friend.

    The label is ``closed``. Every held-out pair is scored, so the cost is quadratic in the friend
    counts; the pairs of a high-degree friend are spread across tasks. Accounts are sampled before
    the remaining pairs are generated, which caps those at roughly ``training_pairs``.
    """
    graph = Graph(edges_with_directions(pairs))
    friend_graph = Graph(mutual_edges(graph.edges))
    paths = _example_paths(friend_graph, training_pairs, seed)
    candidates = (
        paths.groupBy("a", "b")
        .agg(
            count("*").alias("common_friends"),
            F.sum(1 / col("size")).alias("resource_allocation"),
        )
        .join(graph.edges, ["a", "b"], "anti")
    )
    degrees = materialize(
        friend_graph.degrees.toDF("vertex", "friends").join(graph.degrees, "vertex")
    )
    new_follows = undirected_edges(events.filter(col("kind") == "follow"))
    examples = graph.vertices.lookup(
        _with_label(candidates, new_follows, "closed"), degrees, "a", "b"
    )
    union_size = col("friends_a") + col("friends_b") - col("common_friends")
    features = {
        "log_common_friends": log("common_friends"),
        "log_resource_allocation": log("resource_allocation"),
        "jaccard": col("common_friends") / union_size,
        "log_fewer_friends": log(least("friends_a", "friends_b")),
        "log_more_friends": log(greatest("friends_a", "friends_b")),
        "log_lower_degree": log(least("degree_a", "degree_b")),
        "log_higher_degree": log(greatest("degree_a", "degree_b")),
    }
    examples = examples.withColumn("held_out", is_held_out("a"))
    return fit_and_score(examples, features, "closed", ["a", "b", "common_friends"])


def fit_unfollow_model(pairs: DataFrame, events: DataFrame) -> FitResult:
    """Fit a model that predicts ``unfollowed`` for each follow ``src, dst`` from embeddedness."""
    examples = _labelled_follows(pairs, events)
    features = {
        "log_support": log1p("support"),
        "is_bridge": col("support") == 0,
        "overlap": col("overlap"),
        "returned": col("incoming"),
        "log_follower_out_degree": log1p("out_degree_src"),
        "log_follower_in_degree": log1p("in_degree_src"),
        "follower_followed_back": safe_divide("mutual_src", "out_degree_src"),
        "log_target_out_degree": log1p("out_degree_dst"),
        "log_target_in_degree": log1p("in_degree_dst"),
        "target_followed_back": safe_divide("mutual_dst", "out_degree_dst"),
    }
    examples = examples.withColumn("held_out", is_held_out("src"))
    return fit_and_score(examples, features, "unfollowed", ["src", "dst", "support"])


def _labelled_follows(pairs: DataFrame, events: DataFrame) -> DataFrame:
    """Return each follow with its ``unfollowed`` label, overlap, and ``src`` and ``dst`` features.

    Labels and features are joined to the edges in shuffles that the edges already require.
    """
    unfollows = edges_with_directions(events.filter(col("kind") == "unfollow"))
    labels = shuffled(unfollows.toDF("a", "b", "left_a", "left_b"), events.count())
    graph = Graph(edges_with_directions(pairs).join(labels, ["a", "b"], "left"))
    degree = col("out_degree") + col("in_degree") - col("mutual")
    features = materialize(
        follow_features(graph, with_neighbors=False).withColumn("degree", degree)
    )
    graph = Graph.from_stored(graph.edges, degrees=features.select("vertex", "degree"))
    follows = (
        directed_arcs(edge_overlap(graph, features))
        .filter("outgoing")
        .withColumnsRenamed({"vertex": "src", "neighbor": "dst"})
    )

    def endpoint_col(side: str, name: str) -> Column:
        is_a = col(side) == least("src", "dst")
        return when(is_a, col(f"{name}_a")).otherwise(col(f"{name}_b"))

    feature_cols = {
        f"{name}_{side}": endpoint_col(side, name)
        for side in ("src", "dst")
        for name in _FOLLOW_FEATURES
    }
    return follows.withColumns(
        feature_cols | {"unfollowed": coalesce(endpoint_col("src", "left"), lit(False))}
    )


def _example_paths(friend_graph: Graph, training_pairs: int, seed: int) -> DataFrame:
    """Return ``a, b, size`` per common friend of each held-out or sampled training pair.

    ``size`` is the friend count of the common friend.
    """
    sizes = friend_graph.degrees.toDF("vertex", "size")
    path_count = sizes.agg(total(count_unordered_pairs("size"))).first()[0]
    sample_fraction = sqrt(training_pairs / max(path_count, 1))
    is_sampled = {
        side: uniform(seed, lit(side), side) < sample_fraction for side in ("a", "b")
    }
    left = friend_graph.vertices.join(
        friend_graph.arcs.toDF("vertex", "a"), sizes, "vertex"
    )
    right = friend_graph.arcs.toDF("vertex", "b")
    held_out_paths = join_within_groups(left.filter(is_held_out("a")), right, sizes)
    samples = left.filter(~is_held_out("a") & is_sampled["a"]), right.filter(
        is_sampled["b"]
    )
    return held_out_paths.union(join_within_groups(*samples, sizes)).filter(
        col("a") < col("b")
    )


def _with_label(examples: DataFrame, positives: DataFrame, label_col: str) -> DataFrame:
    labelled = positives.withColumn(label_col, lit(True))
    return examples.join(labelled, positives.columns, "left").fillna(False, [label_col])
