"""Logistic regression over a few low-cardinality categorical features."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, lit

from tidemark.operators.constants import create_literal_df
from tidemark.storage import Folder, materialize

log = logging.getLogger(__name__)

_HASHED_FEATURES = 2**14
_FEATURE_PREFIX = "_feature_"


@dataclass(frozen=True)
class Evaluation:
    """A trained model, the holdout rows with their predicted `probability`, and the ROC AUC."""

    model: PipelineModel
    scored: DataFrame
    area_under_roc: float | None


def with_features(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Add features as the prefixed string columns that `train` and `score` expect.

    Nulls are encoded as the empty string, so they are treated as a category.
    """
    encoded = {
        name: coalesce(col.cast("string"), lit("")) for name, col in features.items()
    }
    return df.withColumns(
        {_FEATURE_PREFIX + name: col for name, col in encoded.items()}
    )


def train(df: DataFrame, label_col: str) -> PipelineModel:
    """Fit a logistic regression that predicts the boolean `label_col`.

    Rows with identical features and label are aggregated into one weighted example, so the data is
    read once and the solver iterates over a table whose size depends only on feature cardinality.
    """
    features = [name for name in df.columns if name.startswith(_FEATURE_PREFIX)]
    examples = df.groupBy(
        *features, F.col(label_col).cast("double").alias("label")
    ).count()
    # Add one example per class so the fit is well defined for single-class or empty input.
    prior = create_literal_df(
        df.sparkSession, [(0, 1), (1, 1)], "label double, count bigint"
    )
    hasher = FeatureHasher(
        inputCols=features, outputCol="_features", numFeatures=_HASHED_FEATURES
    )
    regression = LogisticRegression(
        featuresCol="_features",
        weightCol="count",
        probabilityCol="_probabilities",
        rawPredictionCol="",
        predictionCol="",
        regParam=1e-4,
        maxIter=20,
    )
    examples = materialize(
        examples.unionByName(prior, allowMissingColumns=True).hint("rebalance")
    )
    return Pipeline(stages=[hasher, regression]).fit(examples)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the predicted `probability` to each row and drop the feature columns."""
    passthrough_cols = [
        name for name in df.columns if not name.startswith(_FEATURE_PREFIX)
    ]
    probability = vector_to_array(F.col("_probabilities"))[1]
    return model.transform(df).select(
        *passthrough_cols, probability.alias("probability")
    )


def area_under_roc(scored: DataFrame, label_col: str) -> float | None:
    """Compute the ROC AUC, or return `None` if either class is absent.

    This is the probability that a positive row scores higher than a negative one, with ties
    counting as half. The window holds one row per distinct score, so its size is bounded by the
    number of feature combinations.
    """
    score_counts = scored.groupBy("probability").agg(
        count_if(label_col).alias("positives"),
        count_if(~F.col(label_col)).alias("negatives"),
    )
    neg_below = (
        F.sum("negatives").over(Window.orderBy("probability")) - F.col("negatives") / 2
    )
    auc_expr = "try_divide(try_divide(sum(positives * beaten), sum(positives)), sum(negatives))"
    return score_counts.withColumn("beaten", neg_below).selectExpr(auc_expr).first()[0]


def train_and_evaluate(
    train_df: DataFrame, holdout_df: DataFrame, label_col: str, folder: Folder
) -> Evaluation:
    """Train, score the held-out rows, and save `model` and `evaluation.json` in a new folder."""
    model_path = folder.child("model").path
    train(train_df, label_col).save(model_path)
    # Reload the model so that its training summary is not serialised to the executors.
    model = PipelineModel.load(model_path)
    scored = materialize(score(model, holdout_df), folder)
    auc = area_under_roc(scored, label_col)
    folder.write_record("evaluation.json", {"label": label_col, "area_under_roc": auc})
    log.info(
        "Saved a model of %s in %s; area under the ROC curve: %s",
        label_col,
        folder.path,
        auc,
    )
    return Evaluation(model, scored, auc)
