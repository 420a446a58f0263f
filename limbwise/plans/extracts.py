"""Jobs that filter, sort, summarize and bin samples."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limbwise.functions.axes import ALTITUDE_2KM, Axis, horizontal_axis
from limbwise.functions.numbers import missing_last
from limbwise.operators.binning import (
    VERTICAL_COLUMNS,
    summarize_columns,
    collect_extents,
)
from limbwise.operators.levels import deduplicate_samples
from limbwise.operators.ordering import with_position
from limbwise.operators.profiles import draw_per_month
from limbwise.operators.selection import (
    between_orbits,
    all_not_null,
    on_leg,
    project,
    get_first_orbits,
)
from limbwise.operators.skew import join_lookup
from limbwise.schema import INBOUND, MEASURES, OUTBOUND, PROFILE_KEY, SAMPLE_KEY
from limbwise.sources.tables import read_profiles, read_samples
from limbwise.storage.outputs import publish
from limbwise.storage.workspace import resolve_output_path, stage

ANALYSIS_COLUMNS = {
    **{name: name for name in SAMPLE_KEY},
    "alt": "alt_temp",
    **{name: name for name in ("temp", "pressure", "lat", "lon", "lst")},
}


def select_orbit_range(
    spark: SparkSession,
    source: str,
    *,
    leg: str = OUTBOUND,
    orbits: tuple[int, int] = (700, 1000),
    columns: Mapping[str, str] = ANALYSIS_COLUMNS,
) -> DataFrame:
    """Filter by leg and exclusive orbit range, then select ``{alias: source column}`` columns."""
    filtered = read_samples(spark, source, where=on_leg(leg) & between_orbits(*orbits))
    return project(filtered, columns)


def drop_incomplete(
    spark: SparkSession,
    source: str,
    *,
    required: Sequence[str] = ("temp", "lon", "alt_temp"),
) -> DataFrame:
    """Drop samples with a null required measure, and flag those with all nine as ``complete``."""
    valid_samples = read_samples(spark, source).filter(all_not_null(*required))
    return valid_samples.withColumn("complete", all_not_null(*MEASURES))


def sort_samples(spark: SparkSession, source: str) -> DataFrame:
    """Assign two global row numbers, one ordered by orbit and one by altitude."""
    samples = read_samples(spark, source).select(*SAMPLE_KEY, "alt_temp", "temp")
    by_orbit = stage(with_position(samples, [], SAMPLE_KEY, "orbit_position", start=1))
    altitude_order = [missing_last("alt_temp"), "orbit_position"]
    by_altitude = with_position(by_orbit, [], altitude_order, "alt_position", start=1)
    return by_altitude.select("orbit_position", "alt_position", *samples.columns)


def first_profiles(
    spark: SparkSession, source: str, *, leg: str = OUTBOUND, count: int = 30
) -> DataFrame:
    """Return all rows of a leg's first ``count`` profiles, as a preview or working subset."""
    samples = read_samples(spark, source, where=on_leg(leg))
    selected = join_lookup(
        samples, get_first_orbits(samples, count), ["orbit"], max_rows=count
    )
    rank = F.col("orbit_rank").alias("profile_rank")
    return selected.select(rank, *SAMPLE_KEY, "alt_temp", "temp", "pressure")


def first_orbits(
    spark: SparkSession, source: str, *, leg: str = INBOUND, count: int = 50
) -> DataFrame:
    """Return a leg's lowest observed orbit numbers, with their ranks and row counts."""
    return get_first_orbits(read_samples(spark, source, where=on_leg(leg)), count)


def sample_profiles_per_month(
    spark: SparkSession,
    source: str,
    *,
    size: int = 30,
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Randomly sample whole profiles, stratified by month and leg.

    Writes the selected profiles to ``draw`` and all of their rows to ``samples``.
    """
    root = resolve_output_path(spark, output)
    samples = read_samples(spark, source)
    selected = publish(draw_per_month(samples, size, seed), f"{root}/draw")
    publish(
        join_lookup(samples, selected.drop("group_size"), PROFILE_KEY),
        f"{root}/samples",
    )
    return selected


def sample_extents(spark: SparkSession, source: str) -> DataFrame:
    """Compute the range and completeness of the orbit column and each measure."""
    return summarize_columns(read_samples(spark, source), ["orbit", *MEASURES])


def fixed_bin_labels(
    spark: SparkSession, source: str, *, axis: Axis = ALTITUDE_2KM, x_bins: int = 10
) -> DataFrame:
    """Label each distinct sample with its altitude, longitude, latitude and local time bins."""
    labels = {"alt_bin": axis.index()}
    for name in ("lon", "lat", "lst"):
        labels[f"{name}_bin"] = horizontal_axis(name, x_bins).index()
    return deduplicate_samples(
        read_profiles(spark, source).withColumns(labels), list(labels)
    ).select(
        *SAMPLE_KEY,
        "alt_bin",
        axis.bins.lower("alt_bin").alias("alt_lo"),
        axis.bins.upper("alt_bin").alias("alt_hi"),
        axis.bins.midpoint("alt_bin").alias("alt_mid"),
        "lon_bin",
        "lat_bin",
        "lst_bin",
    )


def data_bin_labels(
    spark: SparkSession,
    source: str,
    *,
    altitude_step: float = 5,
    pressure_bins: int = 5,
    altitude_range: tuple[float, float] | None = None,
) -> DataFrame:
    """Label each distinct sample with bins derived from the table's min and max values.

    Fill values are treated as ordinary data. Altitudes more than 2e14 steps above the minimum
    get a null bin.
    """
    samples = read_profiles(spark, source)
    altitude_extent, pressure_extent = collect_extents(samples, VERTICAL_COLUMNS)
    altitude_extent = altitude_extent.unless_given(altitude_range)
    altitude_axis = altitude_extent.stepped_axis(altitude_step, wide=True)
    pressure_axis = pressure_extent.geometric_axis(pressure_bins)
    labels = {
        "alt_bin": altitude_axis.index(),
        "covering_bin": altitude_extent.covering_axis(altitude_step, wide=True).index(),
        "pressure_bin": pressure_axis.index(),
    }
    return deduplicate_samples(samples.withColumns(labels), list(labels)).select(
        *SAMPLE_KEY,
        "alt_bin",
        altitude_axis.bins.midpoint("alt_bin").alias("alt_mid"),
        "covering_bin",
        "pressure_bin",
        pressure_axis.bins.midpoint("pressure_bin").alias("pressure_mid"),
    )
