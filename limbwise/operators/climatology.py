"""Temperature climatology by season, latitude and altitude, and the mission's sampling coverage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limbwise.functions.axes import LATITUDE, LOCAL_TIME, SEASON, Axis
from limbwise.functions.moments import (
    merge_moments_to_statistics,
    aggregate_partial_moments,
)
from limbwise.functions.numbers import ColumnOrName, single_bit_mask
from limbwise.functions.time import utc_date
from limbwise.operators.binning import assign_bins
from limbwise.operators.levels import deduplicate_samples
from limbwise.operators.selection import all_not_null, with_month
from limbwise.operators.skew import join_lookup
from limbwise.schema import PROFILE_KEY

# Sentinel bin index for the marginal over all values on an axis, including those outside its bins.
ALL_VALUES = -1


def with_geometry(samples: DataFrame, geometry: DataFrame) -> DataFrame:
    """Left join each sample to its profile's solar geometry, with nulls if there is no match."""
    return join_lookup(samples, geometry, PROFILE_KEY, "left")


def compute_climatology(
    samples: DataFrame, geometry: DataFrame, axis: Axis
) -> DataFrame:
    """Compute statistics per season, latitude and vertical bin, with marginals as ``ALL_VALUES``.

    A profile has one season, so distinct profile counts are additive across seasons and that
    marginal is rolled up from the aggregated cells. A profile can span several latitude bins, so
    the latitude marginal must be computed from the samples.
    """
    valid_samples = with_geometry(samples, geometry).filter(
        all_not_null("temp", "lat", "ls")
    )
    per_season = (
        assign_bins(valid_samples, bin=axis)
        .withColumn("ls_bin", SEASON.index())
        .withColumn("lat_bin", _explode_with_marginal_bin(LATITUDE.index()))
        .groupBy("ls_bin", "lat_bin", "bin")
        .agg(
            *aggregate_partial_moments(),
            F.count_distinct(*PROFILE_KEY).alias("profile_count")
        )
    )
    return (
        per_season.withColumn("ls_bin", _explode_with_marginal_bin("ls_bin"))
        .filter(all_not_null("ls_bin", "lat_bin"))
        .groupBy("ls_bin", "lat_bin", "bin")
        .agg(
            *merge_moments_to_statistics(),
            F.sum("profile_count").alias("profile_count")
        )
    )


def compute_climatology_anomalies(
    samples: DataFrame, geometry: DataFrame, axis: Axis, min_count: int
) -> DataFrame:
    """Compute each profile's deviation from the means of cells with ``min_count`` or more rows."""
    cell_key = ["ls_bin", "lat_bin", "bin"]
    valid_samples = assign_bins(
        samples.filter(all_not_null("temp")), lat_bin=LATITUDE, bin=axis
    )
    deduplicated = deduplicate_samples(valid_samples, ["lat_bin", "bin", "temp"])
    binned = assign_bins(with_geometry(deduplicated, geometry), ls_bin=SEASON)
    cell_means = (
        binned.groupBy(*cell_key)
        .agg(F.count("*").alias("support"), F.avg("temp").alias("expected"))
        .filter(F.col("support") >= min_count)
    )
    cell_count = SEASON.bins.count * LATITUDE.bins.count * axis.bins.count
    anomaly = F.col("temp") - F.col("expected")
    return (
        join_lookup(binned, cell_means, cell_key, max_rows=cell_count)
        .groupBy(*PROFILE_KEY)
        .agg(
            F.count("*").alias("sample_count"),
            F.avg("temp").alias("temp_mean"),
            F.avg("expected").alias("expected_mean"),
            F.sqrt(F.avg(anomaly * anomaly)).alias("rms_departure"),
        )
    )


def coverage_by_month(samples: DataFrame) -> DataFrame:
    """Count samples, distinct orbits and distinct days per month, leg, latitude and local time."""
    cell_key = ["year", "month", "leg", "lat_bin", "lst_bin"]
    # Track the days of the month in a bitmask to avoid a second distinct count.
    day_bit = single_bit_mask(F.dayofmonth(utc_date()))
    return (
        assign_bins(with_month(samples), lat_bin=LATITUDE, lst_bin=LOCAL_TIME)
        .groupBy(*cell_key)
        .agg(
            F.count("*").alias("sample_count"),
            F.count_distinct("orbit").alias("profile_count"),
            F.bit_count(F.bit_or(day_bit)).cast("long").alias("day_count"),
        )
    )


def _explode_with_marginal_bin(bin_index: ColumnOrName) -> Column:
    return F.explode(F.array(bin_index, F.lit(ALL_VALUES)))
