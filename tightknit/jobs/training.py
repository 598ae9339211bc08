"""Train a classifier and save its scores, metrics and model."""

from pyspark.sql import SparkSession

from tightknit.models.classifier import FitResult
from tightknit.models.links import fit_closure_model, fit_unfollow_model
from tightknit.models.spam import fit_spam_model
from tightknit.plans.literals import literal_table
from tightknit.sources.files import require_path_absent, write_table
from tightknit.sources.tables import read_table

# Maps each model name to its fit function and label table.
MODELS = {
    "spam": (fit_spam_model, "accounts"),
    "closure": (fit_closure_model, "follow_events"),
    "unfollow": (fit_unfollow_model, "follow_events"),
}


def train_model(
    spark: SparkSession, model_name: str, data_dir: str, output_dir: str
) -> FitResult:
    """Fit a model and write its ``scores``, ``metrics`` and ``model`` to a new directory.

    ``model`` is only written if the labels contain both classes.
    """
    require_path_absent(spark, output_dir)
    fit, label_table = MODELS[model_name]
    result = fit(
        read_table(spark, data_dir, "follow_edges"),
        read_table(spark, data_dir, label_table),
    )
    write_table(result.scores, f"{output_dir}/scores")
    metrics = literal_table(
        spark, [(model_name, result.auc)], "model string, held_out_auc double"
    )
    write_table(metrics, f"{output_dir}/metrics")
    if result.model:
        result.model.save(f"{output_dir}/model")
    return result
