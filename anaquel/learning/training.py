"""Training, persistence and evaluation of the prediction models."""

import json
import logging
from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from anaquel.functions.relational import create_literal_df, union_by_name
from anaquel.sources.filesystem import write_text

log = logging.getLogger(__name__)

_RIDGE_PENALTY = 1e-4
_PRIOR_WEIGHT = 0.01
_NUM_HASH_FEATURES = 256


def train_classifier(
    examples: DataFrame,
    model_dir: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
) -> PipelineModel:
    """Fit a logistic regression on the ``label`` column, save it, and return the reloaded model.

    ``categorical_cols`` are hashed, so no vocabulary is collected and unseen values need no
    handling. An optional ``weight`` column gives the number of examples each row represents.
    """
    stages, feature_cols = [], list(numeric_cols)
    if categorical_cols:
        stages.append(
            FeatureHasher(
                inputCols=categorical_cols,
                outputCol="texts",
                numFeatures=_NUM_HASH_FEATURES,
            )
        )
        feature_cols.append("texts")
    regression = LogisticRegression(regParam=_RIDGE_PENALTY, weightCol="weight")
    stages += [
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        regression,
    ]
    return _fit_and_save(Pipeline(stages=stages), examples, numeric_cols, model_dir)


def train_regression(
    examples: DataFrame, model_dir: str, numeric_cols: Sequence[str]
) -> PipelineModel:
    """Fit a linear regression on ``label`` in one pass, save it, and return the reloaded model."""
    stages = [
        VectorAssembler(inputCols=list(numeric_cols), outputCol="features"),
        LinearRegression(regParam=_RIDGE_PENALTY, weightCol="weight", solver="normal"),
    ]
    return _fit_and_save(Pipeline(stages=stages), examples, numeric_cols, model_dir)


def positive_probability() -> Column:
    """Extract the positive-class probability from a classifier's output."""
    return vector_to_array(col("probability"))[1]


def area_under_roc(scored: DataFrame) -> float | None:
    """Return the ROC AUC, or None unless both classes are present."""
    min_label, max_label = scored.agg(F.min("label"), F.max("label")).first()
    return (
        None
        if min_label == max_label
        else BinaryClassificationEvaluator().evaluate(scored)
    )


def report_metrics(
    spark: SparkSession, model_dir: str, **metrics: float | None
) -> None:
    """Log a model's results on the held-out period, and keep them beside it as ``quality.json``."""
    log.info("Held-out quality of %s: %s", model_dir, metrics)
    write_text(spark, f"{model_dir}/quality.json", json.dumps(metrics))


def _fit_and_save(
    estimator: Estimator,
    examples: DataFrame,
    numeric_cols: Sequence[str],
    model_dir: str,
) -> PipelineModel:
    # A weak prior on both labels keeps the fit well defined on single-class or empty data.
    prior_rows = [(0.0, _PRIOR_WEIGHT), (1.0, _PRIOR_WEIGHT)]
    prior = create_literal_df(
        examples.sparkSession, prior_rows, "label double, weight double"
    )
    training_dfs = [
        (
            examples
            if "weight" in examples.columns
            else examples.withColumn("weight", lit(1.0))
        ),
        prior.coalesce(1).withColumns(dict.fromkeys(numeric_cols, lit(0.0))),
    ]
    path = f"{model_dir}/model"
    estimator.fit(union_by_name(training_dfs)).write().overwrite().save(path)
    return PipelineModel.load(path)
