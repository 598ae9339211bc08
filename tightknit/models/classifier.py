"""Shared training and evaluation for binary classifiers."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, lit

from tightknit.models.limits import MAX_ITERATIONS, warn_if_unsettled
from tightknit.plans.scratch import Checkpoint, materialize

log = logging.getLogger(__name__)

_DEFAULT_SCORE = 0.5


@dataclass(frozen=True)
class FitResult:
    """A fitted model with its scores and held-out ROC AUC.

    ``model`` is None unless the training set contains both classes, and ``auc`` is None unless the
    held-out set contains both classes.
    """

    scores: DataFrame
    auc: float | None
    model: PipelineModel | None


def is_held_out(account_col: str) -> Column:
    """Flag the quarter of accounts, selected by id, whose labels are used only for evaluation."""
    return col(account_col) % 4 == 0


def fit_and_score(
    examples: DataFrame,
    features: Mapping[str, Column],
    label_col: str,
    passthrough_cols: list[str],
    score_all: bool = False,
) -> FitResult:
    """Fit a logistic regression to the labelled examples that are not ``held_out``.

    The scores contain ``passthrough_cols``, ``label_col``, ``held_out`` and ``score``. Only
    held-out examples are scored unless ``score_all`` is set.
    """
    held_out = col("held_out")
    label = col(label_col)
    feature_exprs = [expr.cast("double").alias(name) for name, expr in features.items()]
    dataset = Checkpoint(
        examples.select(*passthrough_cols, label_col, "held_out", *feature_exprs)
    )
    can_train, can_evaluate = dataset.rows.agg(
        *(
            bool_or(split & label) & bool_or(split & ~label)
            for split in (~held_out, held_out)
        )
    ).first()
    to_score = dataset.rows if score_all else dataset.rows.filter(held_out)
    model = None
    if can_train:
        model = _fit(
            _with_target(dataset.rows.filter(~held_out), label_col), list(features)
        )
        scored = model.transform(to_score).withColumn(
            "score", vector_to_array("probability")[1]
        )
    else:
        scored = to_score.withColumn("score", lit(_DEFAULT_SCORE))
    scores = materialize(
        scored.select(*passthrough_cols, label_col, "held_out", "score")
    )
    dataset.release()

    auc = None
    if can_evaluate:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="score", labelCol="target"
        )
        auc = evaluator.evaluate(_with_target(scores.filter(held_out), label_col))
    log.info("held-out area under the ROC curve for %s: %s", label_col, auc)
    return FitResult(scores, auc, model)


def _with_target(examples: DataFrame, label_col: str) -> DataFrame:
    return examples.dropna(subset=label_col).withColumn(
        "target", col(label_col).cast("double")
    )


def _fit(train_df: DataFrame, feature_cols: list[str]) -> PipelineModel:
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    estimator = LogisticRegression(
        labelCol="target", regParam=0.001, maxIter=MAX_ITERATIONS, tol=1e-5
    )
    lr_model = estimator.fit(assembler.transform(train_df))
    warn_if_unsettled("logistic regression", lr_model.summary.totalIterations)
    return PipelineModel([assembler, lr_model])
