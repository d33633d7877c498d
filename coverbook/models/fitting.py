"""Helpers to train Spark ML models on large tables and persist them in the warehouse."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame

from coverbook.operators.columns import union_all
from coverbook.runtime import materialize
from coverbook.sources.folders import create_marker, find_paths
from coverbook.sources.warehouse import Warehouse

LABEL_COLUMN = "label"
WEIGHT_COLUMN = "count"

# Feature hashing needs no category vocabulary and handles null and unseen categories.
_HASHED_FEATURES = 2**14
_SOLVER_PARAMS = {"weightCol": WEIGHT_COLUMN, "maxIter": 50, "tol": 1e-5}


def deduplicate_with_weights(examples: DataFrame) -> DataFrame:
    """Deduplicate ``examples``, storing each row's occurrence count in `WEIGHT_COLUMN`.

    With rounded features, the result stays small regardless of input size. The solver then avoids
    rescanning the large table on each iteration, while every example still contributes to the fit.
    """
    columns = examples.columns
    return materialize(
        examples.groupBy(*columns).count().sortWithinPartitions(*columns)
    )


def fit_classifier(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression of the 0/1 label in `LABEL_COLUMN` on all other columns."""
    return _fit(
        LogisticRegression(regParam=0.01, family="binomial", **_SOLVER_PARAMS), examples
    )


def fit_regressor(examples: DataFrame) -> PipelineModel:
    """Fit a linear regression of `LABEL_COLUMN` on all other columns."""
    return _fit(
        LinearRegression(regParam=0.001, solver="l-bfgs", **_SOLVER_PARAMS), examples
    )


def _fit(estimator: Estimator, examples: DataFrame) -> PipelineModel:
    feature_cols = [name for name in examples.columns if name != LABEL_COLUMN]
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=_HASHED_FEATURES
    )
    # A weak prior keeps the fit well defined when the training data is empty or has only one label.
    prior = examples.sparkSession.range(0, 2, numPartitions=1)
    prior = prior.selectExpr(
        f"double(id) AS {LABEL_COLUMN}", f"0.01D AS {WEIGHT_COLUMN}"
    )
    return Pipeline(stages=[hasher, estimator]).fit(
        union_all([deduplicate_with_weights(examples), prior])
    )


def probability() -> Column:
    """Return the positive-class probability from a classifier's output."""
    return vector_to_array("probability")[1]


def load_or_train_model(
    warehouse: Warehouse,
    name: str,
    train_fn: Callable[[], PipelineModel],
    *,
    retrain: bool = True,
) -> PipelineModel:
    """Load the latest model version, first training and saving one if requested or none exists."""
    model_dir = f"{warehouse.location}/_models/{name}"
    marker = max(find_paths(warehouse.spark, f"{model_dir}/*/_SUCCESS"), default=None)
    if retrain or marker is None:
        path = f"{model_dir}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        train_fn().save(path)
        marker = f"{path}/_SUCCESS"
        create_marker(warehouse.spark, marker)
    return PipelineModel.load(marker.removesuffix("/_SUCCESS"))
