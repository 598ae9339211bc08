"""Detection of spam accounts that mass-follow unrelated accounts or form mutual-follow rings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, log1p

from tightknit.functions.columns import safe_divide
from tightknit.models.classifier import FitResult, fit_and_score, is_held_out
from tightknit.models.features import follow_features
from tightknit.operators.clustering import local_clustering
from tightknit.operators.edges import edges_with_directions
from tightknit.operators.graph import Graph


def fit_spam_model(pairs: DataFrame, accounts: DataFrame) -> FitResult:
    """Fit an ``is_spam`` classifier on follow graph features only, and score every account."""
    graph = Graph(edges_with_directions(pairs, self_loops=True))
    graph_features = local_clustering(graph).join(follow_features(graph), "vertex")
    examples = (
        accounts.select(
            "account_id", "is_spam", is_held_out("account_id").alias("held_out")
        )
        .join(
            graph_features.withColumnRenamed("vertex", "account_id"),
            "account_id",
            "left",
        )
        .fillna(0)
    )
    features = {
        "log_out_degree": log1p("out_degree"),
        "log_in_degree": log1p("in_degree"),
        "log_triangles": log1p("tc"),
        "clustering": col("lcc"),
        "clustering_at_size": col("lcc") * log1p("degree"),
        "followed_back": safe_divide("mutual", "out_degree"),
        "follows_back": safe_divide("mutual", "in_degree"),
        "log_unreturned": log1p(col("out_degree") - col("mutual")),
        "neighbor_log_degree": col("neighbor_log_degree"),
        "isolated": col("degree") == 0,
    }
    output_cols = ["account_id", "degree", "lcc"]
    return fit_and_score(examples, features, "is_spam", output_cols, score_all=True)
