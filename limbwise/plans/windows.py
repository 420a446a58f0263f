"""Mean profiles over orbit windows, for tracking atmospheric change during the mission."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limbwise.functions.axes import ALTITUDE_2KM, ALTITUDE_3KM, Axis
from limbwise.operators.binning import with_midpoint
from limbwise.operators.orbit_windows import (
    compute_requested_profiles,
    compute_orbit_moments,
    compute_sliding_buoyancy,
    compute_sliding_profiles,
    split_into_runs,
    list_window_members,
    with_window_centres,
)
from limbwise.operators.selection import from_orbit, on_leg, get_first_orbits
from limbwise.operators.summaries import (
    TEMP_STATISTICS,
    compute_mean_profile,
    filter_by_min_count,
    with_relative_spread,
)
from limbwise.schema import INBOUND
from limbwise.settings import require_positive
from limbwise.sources.tables import read_orbit_windows, read_profiles, read_samples


def centred_window_profiles(
    spark: SparkSession,
    source: str,
    *,
    leg: str = INBOUND,
    centres: int | Sequence[int] = 50,
    width: int = 50,
    axis: Axis = ALTITUDE_3KM,
    min_count: int = 6,
) -> DataFrame:
    """Compute a leg's mean profile for each centred orbit window.

    ``centres`` is either a list of centre orbits or an integer whose multiples are the centres.
    """
    samples = with_window_centres(
        read_samples(spark, source, where=on_leg(leg)), width, centres
    )
    return with_relative_spread(
        filter_by_min_count(
            compute_mean_profile(samples, axis, by=["centre"]), min_count
        )
    )


def leading_window_profile(
    spark: SparkSession,
    source: str,
    *,
    leg: str = INBOUND,
    width: int = 20,
    axis: Axis = ALTITUDE_2KM,
    min_count: int = 10,
) -> DataFrame:
    """Compute a leg's mean profile over ``width`` orbit numbers from its first observed orbit."""
    require_positive(width=width)
    samples = read_samples(spark, source, where=on_leg(leg))
    # Collect the first orbit as a literal so the second scan can skip nearly all files.
    min_orbit = samples.agg(F.min("orbit")).first()[0] or 0
    profile = filter_by_min_count(
        compute_mean_profile(samples.filter(from_orbit(min_orbit, width)), axis),
        min_count,
    )
    first_orbit_col = F.lit(min_orbit).cast("long").alias("first_orbit")
    return profile.select("bin", "bin_mid", first_orbit_col, *TEMP_STATISTICS)


def sliding_window_profiles(
    spark: SparkSession,
    source: str,
    *,
    leg: str = INBOUND,
    width: int = 20,
    axis: Axis = ALTITUDE_2KM,
    min_count: int = 10,
    first_anchors: int | None = None,
) -> DataFrame:
    """Compute a leg's mean profile for the sliding window starting at each observed orbit.

    ``first_anchors`` limits the result to the first N windows.
    """
    samples = read_samples(spark, source, where=on_leg(leg))
    anchor_filter = F.lit(True)
    if first_anchors is not None:
        last_anchor = (
            get_first_orbits(samples, first_anchors).agg(F.max("orbit")).first()[0] or 0
        )
        anchor_filter = F.col("anchor") <= last_anchor
        samples = samples.filter(F.col("orbit") < last_anchor + width)
    profiles = compute_sliding_profiles(
        compute_orbit_moments(samples, axis), width
    ).filter(anchor_filter)
    return with_midpoint(filter_by_min_count(profiles, min_count).drop("leg"), axis)


def sliding_window_members(
    spark: SparkSession, source: str, *, leg: str = INBOUND, width: int = 20
) -> DataFrame:
    """List the raw profiles that belong to each sliding window."""
    return list_window_members(
        read_samples(spark, source, where=on_leg(leg)), width
    ).drop("leg")


def sliding_stability(
    spark: SparkSession,
    source: str,
    *,
    width: int = 20,
    axis: Axis = ALTITUDE_2KM,
    min_count: int = 10,
) -> DataFrame:
    """Compute mean buoyancy frequency and unstable fraction per leg, sliding window and bin."""
    return filter_by_min_count(
        compute_sliding_buoyancy(read_profiles(spark, source), axis, width), min_count
    )


def requested_window_profiles(
    spark: SparkSession, source: str, *, axis: Axis = ALTITUDE_3KM, min_count: int = 6
) -> DataFrame:
    """Compute a mean profile for each ``orbit_windows`` row, using its leg, centre and width."""
    profiles = compute_requested_profiles(
        read_samples(spark, source), read_orbit_windows(spark, source), axis
    )
    return with_relative_spread(filter_by_min_count(profiles, min_count))


def observing_runs(spark: SparkSession, source: str, *, width: int = 20) -> DataFrame:
    """Split each leg's orbits into runs wherever consecutive orbits differ by ``width`` or more."""
    return split_into_runs(read_samples(spark, source), gap=width)
