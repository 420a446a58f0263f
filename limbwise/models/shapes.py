"""K-means clustering and principal component analysis of profiles' layer temperatures."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limbwise.functions.axes import Axis
from limbwise.functions.numbers import array_mean, floor_div
from limbwise.operators.binning import assign_bins
from limbwise.operators.levels import deduplicate_samples
from limbwise.operators.ordering import with_position
from limbwise.operators.selection import all_not_null
from limbwise.schema import PROFILE_KEY
from limbwise.settings import require_positive
from limbwise.storage.workspace import cached, materialize

# Clustering has converged once at most this fraction of profiles would be reassigned.
_CONVERGENCE_FRACTION = 0.005

# A vector within this distance of its centre, in kelvin, is treated as equal to it.
_NOISE_TOLERANCE = 1e-9

_MODES_SCHEMA = (
    "component int, layer int, layer_mean double, loading double, variance double, "
    "variance_share double"
)


def build_layer_vectors(samples: DataFrame, layers: Axis) -> DataFrame:
    """Build a ``vector`` of mean layer temperatures for each profile with data in every layer."""
    binned = assign_bins(samples.filter(all_not_null("temp")), layer=layers)
    means = [
        F.avg(F.when(F.col("layer") == i, F.col("temp")))
        for i in range(layers.bins.count)
    ]
    return (
        deduplicate_samples(binned, ["layer", "temp"])
        .groupBy(*PROFILE_KEY)
        .agg(F.array(*means).alias("vector"))
        .filter(F.forall("vector", F.isnotnull))
    )


def compute_principal_components(
    vectors: DataFrame, num_layers: int, num_components: int
) -> DataFrame:
    """Compute the leading eigenvectors of the sample covariance matrix.

    Each is signed so that its largest-magnitude entry is positive. Spark computes the covariance;
    only that ``num_layers`` x ``num_layers`` matrix is decomposed on the driver.
    """
    require_positive(components=num_components)
    pairs = combinations_with_replacement(range(num_layers), 2)
    count, means, upper_triangle = vectors.agg(
        F.count("*"),
        _mean_vector(num_layers),
        F.array(*[F.expr(f"covar_samp(vector[{i}], vector[{j}])") for i, j in pairs]),
    ).first()

    rows = []
    if count >= 2:
        covariance = np.zeros((num_layers, num_layers))
        covariance[np.triu_indices(num_layers)] = upper_triangle
        variances, eigenvectors = np.linalg.eigh(covariance, UPLO="U")
        variances = variances.clip(min=0).tolist()
        for component in range(1, min(num_components, num_layers) + 1):
            variance, eigenvector = variances[-component], eigenvectors[:, -component]
            loadings = (
                eigenvector
                * np.sign(eigenvector[np.abs(eigenvector).round(12).argmax()])
            ).tolist()
            variance_share = variance / sum(variances) if any(variances) else None
            rows += [
                (component, i, means[i], loadings[i], variance, variance_share)
                for i in range(num_layers)
            ]
    return vectors.sparkSession.createDataFrame(rows, _MODES_SCHEMA)


def cluster_vectors(
    vectors: DataFrame, num_layers: int, num_clusters: int
) -> DataFrame:
    """Assign each profile a ``cluster`` by k-means, with its ``distance`` to the cluster's mean.

    Lloyd's algorithm starts from equal-sized groups ordered by ``layer_mean``. Unlike random
    initialisation, this does not depend on partitioning, and the result is never worse than that
    initial split.
    """
    require_positive(clusters=num_clusters)
    vectors = materialize(vectors.withColumn("layer_mean", array_mean("vector")))
    with cached(vectors):
        centres, means = _settle(
            vectors, _initialise_centres(vectors, num_layers, num_clusters)
        )
    clustered = vectors.withColumn("cluster", _nearest(centres))
    return clustered.withColumn(
        "distance", _distances_to_centres(means)[F.col("cluster")]
    )


def compute_cluster_means(clustered: DataFrame, num_layers: int) -> DataFrame:
    """Compute the profile count and mean vector of each cluster."""
    return clustered.groupBy("cluster").agg(
        F.count("*").alias("profile_count"),
        _mean_vector(num_layers).alias("mean_vector"),
    )


def _initialise_centres(
    vectors: DataFrame, num_layers: int, num_clusters: int
) -> np.ndarray:
    ranked = with_position(vectors, [], ["layer_mean", *PROFILE_KEY], "rank")
    group = floor_div(F.col("rank") * num_clusters, max(vectors.count(), 1)).alias(
        "group"
    )
    group_means = sorted(ranked.groupBy(group).agg(_mean_vector(num_layers)).collect())
    return np.resize([mean for _, mean in group_means], (num_clusters, num_layers))


def _settle(vectors: DataFrame, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run k-means to convergence; return the centres used for assignment and the cluster means."""
    prev_centres = None
    while True:
        means, sizes, num_reassigned = _run_lloyd_iteration(
            vectors, centres, prev_centres
        )
        if (
            not sizes.all()
            and (farthest_vector := _find_farthest_vector(vectors, centres)) is not None
        ):
            centres[sizes.argmin()], prev_centres = farthest_vector, None
        elif (
            prev_centres is not None
            and num_reassigned <= _CONVERGENCE_FRACTION * sizes.sum()
        ):
            return prev_centres, centres
        else:
            prev_centres, centres = centres, means


def _run_lloyd_iteration(
    vectors: DataFrame, centres: np.ndarray, prev_centres: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, int]:
    """Run one iteration; return the cluster means, sizes and number of reassigned profiles."""
    is_reassigned = (
        F.lit(True)
        if prev_centres is None
        else F.col("cluster") != _nearest(prev_centres)
    )
    cluster_stats = (
        vectors.withColumn("cluster", _nearest(centres))
        .groupBy("cluster")
        .agg(_mean_vector(centres.shape[1]), F.count("*"), F.count_if(is_reassigned))
    )
    means = centres.copy()
    sizes = np.zeros(len(centres), dtype=np.int64)
    total_reassigned = 0
    for cluster, mean, size, num_reassigned in cluster_stats.collect():
        means[cluster], sizes[cluster] = mean, size
        total_reassigned += num_reassigned
    return means, sizes, total_reassigned


def _find_farthest_vector(
    vectors: DataFrame, centres: np.ndarray
) -> list[float] | None:
    """Return the vector farthest from its nearest centre, for reseeding an empty cluster.

    Return None if every vector already coincides with a centre.
    """
    candidates = vectors.withColumn(
        "gap", F.array_min(_distances_to_centres(centres))
    ).filter(F.col("gap") > _NOISE_TOLERANCE)
    return candidates.agg(F.max(F.struct("gap", "vector"))["vector"]).first()[0]


def _mean_vector(num_layers: int) -> Column:
    return F.array(*[F.expr(f"avg(vector[{i}])") for i in range(num_layers)])


def _distances_to_centres(centres: np.ndarray) -> Column:
    squared_distances = (
        " + ".join(
            f"pow(vector[{i}] - ({value!r}D), 2)" for i, value in enumerate(centre)
        )
        for centre in centres.tolist()
    )
    return F.array(*[F.expr(f"sqrt({expr})") for expr in squared_distances])


def _nearest(centres: np.ndarray) -> Column:
    distances = _distances_to_centres(centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
