"""Training and persistence of MLlib linear models."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.base import Predictor
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from starhaul.functions.columns import union_all
from starhaul.session import checkpoint, new_work_folder

DEFAULT_CUTOFF = date(2024, 7, 1)

# Feature hashing fixes the model size, needs no indexing pass, and handles null and unseen categories.
_NUM_HASHED_FEATURES = 2**14

# Light L2 regularisation limits overfitting on rare categories and gives convergence in about 20 iterations.
_ESTIMATOR_PARAMS = {"weightCol": "weight", "regParam": 3e-3, "tol": 1e-4}


def fit_classifier(
    examples: DataFrame, features: Sequence[str], label: str
) -> PipelineModel:
    """Fit a logistic regression on a 0/1 label. String features are categorical; numeric features are continuous."""
    return _fit_pipeline(
        LogisticRegression(family="binomial", **_ESTIMATOR_PARAMS),
        examples,
        features,
        label,
    )


def fit_regressor(
    examples: DataFrame, features: Sequence[str], label: str
) -> PipelineModel:
    """Fit a linear regression, encoding features as in :func:`fit_classifier`."""
    return _fit_pipeline(
        LinearRegression(solver="l-bfgs", **_ESTIMATOR_PARAMS),
        examples,
        features,
        label,
    )


def probability() -> Column:
    """Return a classifier's predicted probability for the positive class."""
    return vector_to_array(col("probability"))[1]


def save_and_reload_model(
    spark: SparkSession, model: PipelineModel, path: str | None
) -> PipelineModel:
    """Save a model and reload it. ``path`` must not exist, and defaults to a new path in the shared directory."""
    path = path or new_work_folder(spark, "model")
    model.save(path)
    return PipelineModel.load(path)


def _fit_pipeline(
    estimator: Predictor, examples: DataFrame, features: Sequence[str], label: str
) -> PipelineModel:
    # Aggregate duplicate examples into weighted rows so each optimiser iteration scans a small table.
    weighted = examples.groupBy(*features, col(label).cast("double").alias("label"))
    weighted = weighted.agg(count("*").cast("double").alias("weight"))
    # Low-weight pseudo-examples labelled 0 and 1 keep the fit defined when the data is empty or has a single label.
    prior = examples.sparkSession.range(0, 2, 1, 1).selectExpr(
        "double(id) AS label", "0.5D AS weight"
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    return Pipeline(stages=[hasher, estimator]).fit(
        checkpoint(union_all([weighted, prior]))
    )
