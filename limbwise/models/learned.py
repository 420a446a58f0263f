"""Empirical models of temperature and instability, trained with Spark ML."""

import uuid
from typing import TypeVar

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limbwise.functions.axes import Axis
from limbwise.models.features import (
    with_instability_features,
    with_temperature_features,
)
from limbwise.operators.binning import assign_bins
from limbwise.operators.skew import join_lookup
from limbwise.settings import require_positive
from limbwise.storage.workspace import materialize

Model = TypeVar("Model", GeneralizedLinearRegressionModel, LogisticRegressionModel)

# The size of a training cell in km, degrees and hours; far finer than the features can resolve.
_CELL_STEPS = {"alt_temp": 2.0, "lat": 4.0, "lst": 0.5}


def is_held_out(orbit_interval: int) -> Column:
    """Flag holdout rows. The split is by orbit, because samples within an orbit are correlated."""
    require_positive(held_out_every=orbit_interval)
    return F.col("orbit") % orbit_interval == 0


def save_and_reload(model: Model, model_dir: str) -> tuple[Model, str]:
    """Save a model to a unique path in ``model_dir`` and return the reloaded model and its path."""
    path = f"{model_dir}/model-{uuid.uuid4().hex}"
    model.save(path)
    return type(model).load(path), path


def train_temperature_model(train_df: DataFrame) -> GeneralizedLinearRegressionModel:
    """Fit a ridge regression of ``temp`` from normal equations aggregated in a single pass."""
    regression = GeneralizedLinearRegression(
        family="gaussian", labelCol="temp", predictionCol="predicted", regParam=0.05
    )
    return regression.fit(with_temperature_features(train_df))


def predict_temperature(
    model: GeneralizedLinearRegressionModel, df: DataFrame
) -> DataFrame:
    """Add the ``predicted`` temperature."""
    return model.transform(with_temperature_features(df)).drop("features")


def evaluate_temperature_predictions(
    train_df: DataFrame, predictions: DataFrame, axis: Axis
) -> DataFrame:
    """Compute the mean absolute error of the model and of a baseline of per-bin training means."""
    baseline = materialize(
        assign_bins(train_df, bin=axis)
        .groupBy("bin")
        .agg(F.count("*").alias("count"), F.avg("temp").alias("guess"))
    )
    (global_mean,) = baseline.agg(
        F.sum(F.col("guess") * F.col("count")) / F.sum("count")
    ).first()

    def mean_absolute_error(prediction: Column) -> Column:
        return F.avg(F.abs(F.col("temp") - prediction))

    binned = assign_bins(predictions, bin=axis)
    return join_lookup(binned, baseline, ["bin"], "left", max_rows=axis.bins.count).agg(
        F.count("*").alias("held_out_count"),
        mean_absolute_error(F.col("predicted")).alias("model_error"),
        mean_absolute_error(F.coalesce("guess", F.lit(global_mean))).alias(
            "baseline_error"
        ),
    )


def count_samples_per_cell(train_df: DataFrame) -> DataFrame:
    """Count all stable and unstable samples in fine cells of altitude, latitude and local time.

    This lets the optimiser iterate over a table whose size does not grow with the mission's length.
    """
    cell_columns = [
        (F.rint(F.col(name) / step) * step).alias(name)
        for name, step in _CELL_STEPS.items()
    ]
    return materialize(train_df.groupBy(*cell_columns, "unstable").count())


def train_instability_model(cell_counts: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression of ``unstable`` on the output of ``count_samples_per_cell``."""
    regression = LogisticRegression(
        family="binomial", weightCol="count", regParam=1e-3, maxIter=50, tol=1e-4
    )
    return regression.fit(_with_label(with_instability_features(cell_counts)))


def score_instability(model: LogisticRegressionModel, df: DataFrame) -> DataFrame:
    """Add the ``probability`` of being unstable."""
    scored = model.transform(with_instability_features(df))
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )


def compute_instability_auc(scores: DataFrame) -> DataFrame:
    """Compute the area under the ROC curve of ``probability`` as a predictor of ``unstable``."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = evaluator.evaluate(_with_label(scores))
    return scores.agg(
        F.count("*").alias("held_out_count"), F.lit(auc).alias("area_under_curve")
    )


def _with_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col("unstable").cast("double"))
