"""Mean temperature profiles, with their dispersion, quantiles and uncertainty."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limbwise.functions.axes import (
    ALTITUDE_1KM,
    ALTITUDE_2KM,
    ALTITUDE_3KM,
    LATITUDE,
    Axis,
)
from limbwise.models.bootstrap import bootstrap_profile
from limbwise.operators.binning import assign_bins, with_midpoint
from limbwise.operators.clipping import sigma_clip
from limbwise.operators.selection import all_not_null, on_leg, with_month
from limbwise.operators.sketches import (
    build_monthly_sketches,
    estimate_percentiles,
    estimate_yearly_medians,
)
from limbwise.operators.summaries import (
    compare_with_previous_month,
    compute_mean_profile,
    compute_quartile_profile,
    join_summaries,
    filter_by_min_count,
    with_empty_bins,
    with_error_measures,
)
from limbwise.schema import INBOUND, LEGS, OUTBOUND
from limbwise.sources.tables import read_profiles, read_samples
from limbwise.storage.outputs import publish
from limbwise.storage.workspace import materialize


def complete_binned_profile(
    spark: SparkSession,
    source: str,
    *,
    axis: Axis = ALTITUDE_1KM,
    value: str = "temp",
    altitude: str = "alt_temp",
) -> DataFrame:
    """Compute the mean, standard deviation and standard error by leg and bin, including empty bins.

    For density, pass its column as ``value`` and use ``alt_den`` for both ``altitude`` and the
    axis column.
    """
    profile = compute_mean_profile(
        read_samples(spark, source), axis, ["leg"], value, altitude
    )
    return with_error_measures(
        with_empty_bins(profile, axis, {"leg": LEGS}, value), value
    )


def leg_comparison(
    spark: SparkSession, source: str, *, axis: Axis = ALTITUDE_2KM
) -> DataFrame:
    """Compare inbound and outbound statistics for latitude-altitude cells present in both legs."""
    samples = assign_bins(
        read_samples(spark, source).filter(all_not_null("temp")), lat_bin=LATITUDE
    )
    cells = materialize(
        compute_mean_profile(samples, axis, by=["leg", "lat_bin"]).drop("alt_mean")
    )
    inbound, outbound = (
        cells.filter(on_leg(leg)).drop("leg") for leg in (INBOUND, OUTBOUND)
    )
    joined = join_summaries(
        inbound, outbound, ["lat_bin", "bin", "bin_mid"], ("_in", "_out")
    )
    return joined.withColumn(
        "mean_difference", F.col("temp_mean_in") - F.col("temp_mean_out")
    )


def monthly_changes(
    spark: SparkSession, source: str, *, axis: Axis = ALTITUDE_1KM
) -> DataFrame:
    """Compare each month's mean profile with that of the previous observed month."""
    samples = with_month(read_samples(spark, source).filter(all_not_null("temp")))
    return compare_with_previous_month(
        compute_mean_profile(samples, axis, by=["year", "month"])
    )


def monthly_mean_profiles(
    spark: SparkSession, source: str, *, axis: Axis = ALTITUDE_2KM, min_count: int = 10
) -> DataFrame:
    """Compute the mean profile and exact quartiles for each month and leg."""
    samples = with_month(read_samples(spark, source))
    return filter_by_min_count(
        compute_quartile_profile(samples, axis, by=["year", "month", "leg"]), min_count
    )


def clipped_mean_profile(
    spark: SparkSession, source: str, *, axis: Axis = ALTITUDE_2KM, sigmas: float = 3
) -> DataFrame:
    """Compute each leg's mean profile after iterative sigma clipping of retrieval outliers."""
    binned = assign_bins(read_samples(spark, source), bin=axis)
    return with_midpoint(sigma_clip(binned, ["leg", "bin"], sigmas), axis)


def bootstrap_mean_error(
    spark: SparkSession,
    source: str,
    *,
    axis: Axis = ALTITUDE_3KM,
    min_profiles: int = 30,
    resamples: int = 400,
    seed: int = 0,
) -> DataFrame:
    """Compute the mean profile with bootstrap errors accounting for within-profile correlation."""
    profile = bootstrap_profile(read_profiles(spark, source), axis, resamples, seed)
    return profile.filter(F.col("profile_count") >= min_profiles)


def approx_bin_quantiles(
    spark: SparkSession,
    source: str,
    *,
    axis: Axis = ALTITUDE_1KM,
    percents: Sequence[int] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Estimate temperature percentiles per bin in a single pass, with at most 0.05% rank error."""
    return estimate_percentiles(read_samples(spark, source), axis, percents)


def approx_yearly_medians(
    spark: SparkSession,
    source: str,
    *,
    axis: Axis = ALTITUDE_2KM,
    output: str | None = None,
) -> DataFrame:
    """Write a quantile sketch per month and bin, and use them to estimate yearly medians."""
    return estimate_yearly_medians(
        publish(build_monthly_sketches(read_samples(spark, source), axis), output)
    )
