"""Machine learning jobs over the full mission dataset: prediction, clustering and PCA."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limbwise.functions.axes import ALTITUDE_2KM, Axis, altitude_axis
from limbwise.models import learned
from limbwise.models.shapes import (
    compute_cluster_means,
    cluster_vectors,
    build_layer_vectors,
    compute_principal_components,
)
from limbwise.operators.climatology import with_geometry
from limbwise.operators.levels import deduplicate_samples
from limbwise.operators.selection import all_not_null
from limbwise.operators.stability import is_unstable, compute_sample_stability
from limbwise.schema import SAMPLE_KEY
from limbwise.sources.tables import read_geometry, read_profiles
from limbwise.storage.outputs import publish
from limbwise.storage.workspace import resolve_output_path, stage

_LOG = logging.getLogger(__name__)

_TEN_KM_LAYERS = altitude_axis(120, 190, 10)


def temperature_model(
    spark: SparkSession,
    source: str,
    *,
    held_out_every: int = 5,
    output: str | None = None,
) -> DataFrame:
    """Train a temperature model on location, time and season, and predict on held-out orbits.

    Writes the model, ``predictions`` from the reloaded model, and ``metrics`` that record the model
    path and compare its error against a mean-profile baseline.
    """
    root = resolve_output_path(spark, output)
    valid_samples = read_profiles(spark, source).filter(
        all_not_null("temp") & ALTITUDE_2KM.covers()
    )
    samples = stage(
        deduplicate_samples(
            valid_samples, ["alt_temp", "temp", "lat", "lon", "lst", "unixtime"]
        )
    )
    samples = with_geometry(samples, read_geometry(spark, source))
    is_held_out = learned.is_held_out(held_out_every)
    training = samples.filter(~is_held_out)
    if training.isEmpty():
        return samples.select(
            *SAMPLE_KEY, "temp", F.lit(None).cast("double").alias("predicted")
        )

    model, model_path = learned.save_and_reload(
        learned.train_temperature_model(training), root
    )
    predictions = learned.predict_temperature(model, samples.filter(is_held_out))
    predictions = predictions.select(*SAMPLE_KEY, "alt_temp", "temp", "predicted")
    predictions = publish(predictions, f"{root}/predictions")
    _write_metrics(
        learned.evaluate_temperature_predictions(training, predictions, ALTITUDE_2KM),
        model_path,
        root,
    )
    return predictions.drop("alt_temp")


def instability_model(
    spark: SparkSession,
    source: str,
    *,
    held_out_every: int = 5,
    output: str | None = None,
) -> DataFrame:
    """Train an atmospheric instability classifier on location and time, and score held-out orbits.

    Writes the model, ``scores`` from the reloaded model, and ``metrics`` that record the model path
    and the area under the ROC curve.
    """
    root = resolve_output_path(spark, output)
    stability = compute_sample_stability(
        read_profiles(spark, source), keep=["lat", "lst"]
    )
    labelled = stability.filter(all_not_null("n2")).withColumn(
        "unstable", is_unstable()
    )
    is_held_out = learned.is_held_out(held_out_every)
    training = learned.count_samples_per_cell(labelled.filter(~is_held_out))
    if training.isEmpty():
        return labelled.select(*SAMPLE_KEY, "unstable", F.lit(0.5).alias("probability"))

    model, model_path = learned.save_and_reload(
        learned.train_instability_model(training), root
    )
    scores = learned.score_instability(model, labelled.filter(is_held_out))
    scores = publish(
        scores.select(*SAMPLE_KEY, "unstable", "probability"), f"{root}/scores"
    )
    _write_metrics(learned.compute_instability_auc(scores), model_path, root)
    return scores


def profile_clusters(
    spark: SparkSession,
    source: str,
    *,
    clusters: int = 4,
    layers: Axis = _TEN_KM_LAYERS,
    output: str | None = None,
) -> DataFrame:
    """Cluster temperature profiles by shape, and write the mean of each cluster."""
    num_layers = layers.bins.count
    vectors = build_layer_vectors(read_profiles(spark, source), layers)
    clustered = cluster_vectors(vectors, num_layers, clusters)
    publish(compute_cluster_means(clustered, num_layers), output)
    return clustered.drop("vector")


def profile_modes(
    spark: SparkSession,
    source: str,
    *,
    components: int = 3,
    layers: Axis = _TEN_KM_LAYERS,
) -> DataFrame:
    """Compute the leading principal components (vertical modes) of the profiles."""
    vectors = build_layer_vectors(read_profiles(spark, source), layers)
    return compute_principal_components(vectors, layers.bins.count, components)


def _write_metrics(metrics: DataFrame, model_path: str, root: str) -> None:
    saved_metrics = publish(
        metrics.withColumn("model_path", F.lit(model_path)), f"{root}/metrics"
    )
    _LOG.info("held-out metrics: %s", saved_metrics.first().asDict())
