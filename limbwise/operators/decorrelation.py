"""Autocorrelation by orbit lag, and the correlation lengths derived from it."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from limbwise.functions.axes import Axis
from limbwise.functions.numbers import floor_div, snap_to_zero
from limbwise.operators.binning import assign_bins
from limbwise.operators.levels import deduplicate_samples
from limbwise.operators.selection import all_not_null
from limbwise.schema import PROFILE_KEY
from limbwise.settings import require_positive

# Block size as a multiple of the maximum lag; large enough that few rows are needed in two blocks.
_LAGS_PER_BLOCK = 20
_RELATIVE_TOLERANCE = 1e-9
_MIN_STDDEV = 1e-6


def compute_orbit_means(
    samples: DataFrame, axis: Axis, value_column: str = "temp"
) -> DataFrame:
    """Compute the mean ``value`` per profile and bin over the deduplicated samples."""
    binned = assign_bins(samples.filter(all_not_null(value_column)), bin=axis)
    deduplicated = deduplicate_samples(binned, ["bin", value_column])
    return deduplicated.groupBy(*PROFILE_KEY, "bin").agg(
        F.avg(value_column).alias("value")
    )


def compute_lagged_correlations(means: DataFrame, max_lag: int) -> DataFrame:
    """Compute the autocorrelation of ``compute_orbit_means`` output per leg, bin and orbit ``lag``.

    Return the ``pair_count``, ``rms_difference`` and Pearson ``correlation``, which is null for a
    single pair or when either side is nearly constant. Each value is paired with at most
    ``max_lag`` later values, and the pairs are aggregated map-side, so they are never shuffled.
    """
    difference = F.col("later") - F.col("earlier")
    stddevs = [F.stddev_samp(side) for side in ("earlier", "later")]
    pearson = F.try_divide(F.covar_samp("earlier", "later"), stddevs[0] * stddevs[1])
    clamped = F.greatest(F.least(pearson, F.lit(1.0)), F.lit(-1.0))
    correlation = F.when(F.least(*stddevs) >= _MIN_STDDEV, clamped)
    return (
        _build_lagged_pairs(means, max_lag)
        .groupBy("leg", "bin", "lag")
        .agg(
            F.count("*").alias("pair_count"),
            snap_to_zero(
                F.sqrt(F.avg(difference * difference)), _RELATIVE_TOLERANCE
            ).alias("rms_difference"),
            snap_to_zero(correlation, _RELATIVE_TOLERANCE).alias("correlation"),
        )
    )


def compute_correlation_lengths(
    correlations: DataFrame, width: int, min_pairs: int
) -> DataFrame:
    """Compute correlation lengths per leg and bin from ``compute_lagged_correlations`` output.

    Only lags with at least ``min_pairs`` pairs are used. ``efolding_lag`` is the first lag whose
    correlation is below 1/e, if any. ``independent_orbits`` is the effective sample size for the
    mean of a fully observed window of ``width`` orbits. It uses only the lags before the
    correlation first drops to zero, since later ones are mostly noise.
    """
    require_positive(width=width)
    lag = F.col("lag")
    correlation = F.col("correlation")
    first_zero = F.min(F.when(correlation <= 0, lag)).over(
        Window.partitionBy("leg", "bin")
    )
    is_before_cutoff = lag < F.least("first_zero", F.lit(width))
    variance_inflation = 1 + 2 * F.sum(
        F.when(is_before_cutoff, (1 - lag / width) * correlation).otherwise(0)
    )
    return (
        correlations.filter(
            (F.col("pair_count") >= min_pairs) & all_not_null("correlation")
        )
        .withColumn("first_zero", first_zero)
        .groupBy("leg", "bin")
        .agg(
            F.count("*").alias("lag_count"),
            F.min(F.when(correlation < math.exp(-1), lag)).alias("efolding_lag"),
            (width / variance_inflation).alias("independent_orbits"),
        )
    )


def _build_lagged_pairs(means: DataFrame, max_lag: int) -> DataFrame:
    """Pair each value with those up to ``max_lag`` orbits later, partitioned by blocks of orbits.

    A block's first values are replicated to the previous block, only as the later side of a pair.
    """
    require_positive(max_lag=max_lag)
    block_size = max_lag * _LAGS_PER_BLOCK
    offset = F.pmod("orbit", block_size) + F.col("visit") * block_size
    lookahead_window = (
        Window.partitionBy("leg", "bin", "block")
        .orderBy("place")
        .rangeBetween(1, max_lag)
    )
    later_values = F.collect_list(F.struct("place", "value")).over(lookahead_window)
    return (
        means.withColumn("visit", F.explode(F.lit([0, 1])))
        .withColumns(
            {"block": floor_div("orbit", block_size) - F.col("visit"), "place": offset}
        )
        .filter(F.col("place") < block_size + max_lag)
        .withColumn("partners", later_values)
        .filter(F.col("visit") == 0)
        .withColumn("partner", F.explode("partners"))
        .select(
            "leg",
            "bin",
            (F.col("partner.place") - F.col("place")).cast("int").alias("lag"),
            F.col("value").alias("earlier"),
            F.col("partner.value").alias("later"),
        )
    )
