"""Jobs for the seasonal climatology, profile anomalies and mission coverage."""

from pyspark.sql import DataFrame, SparkSession

from limbwise.functions.axes import ALTITUDE_2KM, Axis
from limbwise.operators.climatology import (
    compute_climatology,
    coverage_by_month,
    compute_climatology_anomalies,
)
from limbwise.sources.tables import read_geometry, read_profiles, read_samples
from limbwise.storage.outputs import publish


def seasonal_climatology(
    spark: SparkSession,
    source: str,
    *,
    axis: Axis = ALTITUDE_2KM,
    output: str | None = None
) -> DataFrame:
    """Write temperature statistics by season, latitude and altitude. Bin -1 rolls up an axis."""
    samples = read_samples(spark, source)
    geometry = read_geometry(spark, source)
    return publish(compute_climatology(samples, geometry, axis), output)


def profile_anomalies(
    spark: SparkSession, source: str, *, axis: Axis = ALTITUDE_2KM, min_count: int = 10
) -> DataFrame:
    """Score each profile against the climatology of its season, latitude and altitudes."""
    samples = read_profiles(spark, source)
    geometry = read_geometry(spark, source)
    return compute_climatology_anomalies(samples, geometry, axis, min_count)


def coverage_map(spark: SparkSession, source: str) -> DataFrame:
    """Summarize observation coverage by month, leg, latitude and local time."""
    return coverage_by_month(read_samples(spark, source))
