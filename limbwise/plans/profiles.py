"""Jobs that validate, summarize, transform or fit individual profiles."""

from pyspark.sql import DataFrame, SparkSession

from limbwise.functions.axes import ALTITUDE_3KM, Axis
from limbwise.models.exosphere import fit_exosphere
from limbwise.operators.coincidence import (
    find_nearest_neighbours,
    compute_profile_positions,
)
from limbwise.operators.density import (
    compare_with_delivered,
    fit_scale_heights,
    compute_hydrostatic_temperatures,
)
from limbwise.operators.profiles import (
    check_quality,
    find_coldest_samples,
    compute_mean_locations,
)
from limbwise.operators.regrid import regrid_samples
from limbwise.operators.scans import list_scans
from limbwise.sources.tables import read_profiles, read_samples


def profile_location(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean latitude and local solar time of each profile."""
    return compute_mean_locations(read_profiles(spark, source))


def profile_quality(spark: SparkSession, source: str) -> DataFrame:
    """Check each profile for duplicates, missing levels, invalid values and altitude ordering."""
    return check_quality(read_samples(spark, source))


def profile_scans(spark: SparkSession, source: str) -> DataFrame:
    """Split each profile into ascending and descending scans."""
    return list_scans(read_profiles(spark, source))


def coldest_levels(spark: SparkSession, source: str) -> DataFrame:
    """Locate each profile's temperature minimum, the candidate mesopause."""
    return find_coldest_samples(read_samples(spark, source))


def regrid_profiles(
    spark: SparkSession, source: str, *, grid: range = range(96, 230, 2)
) -> DataFrame:
    """Resample each profile's temperature and density onto a common altitude grid, in km."""
    return regrid_samples(read_profiles(spark, source), grid)


def density_scale_heights(
    spark: SparkSession, source: str, *, min_altitudes: int = 10
) -> DataFrame:
    """Estimate each profile's density scale height from its own density grid."""
    return fit_scale_heights(read_profiles(spark, source), min_altitudes)


def temperature_from_density(
    spark: SparkSession,
    source: str,
    *,
    top_temperature: float = 200,
    molecular_mass: float = 44,
) -> DataFrame:
    """Derive temperature from density by hydrostatic balance, to validate the delivered values."""
    return compute_hydrostatic_temperatures(
        read_samples(spark, source), top_temperature, molecular_mass
    )


def retrieval_bias(
    spark: SparkSession,
    source: str,
    *,
    top_temperature: float = 200,
    molecular_mass: float = 44,
    axis: Axis = ALTITUDE_3KM,
) -> DataFrame:
    """Compare density-derived temperatures with the delivered values, by leg and altitude."""
    samples = read_profiles(spark, source)
    retrieved = compute_hydrostatic_temperatures(
        samples, top_temperature, molecular_mass
    )
    return compare_with_delivered(retrieved, samples, axis)


def exosphere_temperature_fit(
    spark: SparkSession,
    source: str,
    *,
    base_km: float = 120,
    rise_range: tuple[float, float] = (5, 100),
    min_altitudes: int = 10,
) -> DataFrame:
    """Fit each profile's exponential rise above ``base_km`` towards its asymptotic temperature."""
    return fit_exosphere(
        read_profiles(spark, source), base_km, rise_range, min_altitudes
    )


def coincident_profiles(
    spark: SparkSession,
    source: str,
    *,
    max_km: float = 1000,
    max_seconds: float = 90_000,
) -> DataFrame:
    """Match each profile to its nearest neighbour from a different orbit.

    The default ``max_seconds`` is roughly one local day.
    """
    return find_nearest_neighbours(
        compute_profile_positions(read_samples(spark, source)), max_km, max_seconds
    )
