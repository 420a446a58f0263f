"""Cross-sections of mean temperature, temperature spread and static stability."""

from pyspark.sql import DataFrame, SparkSession

from limbwise.functions.axes import LOCATION_COLUMNS, SOLAR_COLUMNS, horizontal_axis
from limbwise.operators.binning import VERTICAL_COLUMNS, build_vertical_axes
from limbwise.operators.climatology import with_geometry
from limbwise.operators.grids import (
    GriddedSamples,
    GridLayout,
    grid,
    compute_grids,
    compute_marginal_profile,
    compute_spread_between_cells,
)
from limbwise.operators.sketches import estimate_profiles_per_cell
from limbwise.sources.exchange_csv import screened_lines
from limbwise.sources.tables import read_geometry, read_sample_lines, read_samples
from limbwise.storage.outputs import publish
from limbwise.storage.workspace import resolve_output_path


def read_gridded(
    spark: SparkSession, source: str, layout: GridLayout
) -> GriddedSamples:
    """Read the samples, join solar geometry if the x axis needs it, and fit the grid layout."""
    samples = read_samples(spark, source)
    if layout.x in SOLAR_COLUMNS:
        samples = with_geometry(samples, read_geometry(spark, source))
    return layout.fit(samples)


def cross_section(
    spark: SparkSession,
    source: str,
    *,
    layout: GridLayout = GridLayout(),
    output: str | None = None,
) -> DataFrame:
    """Write the mean temperature, spread, count and buoyancy frequency of every grid cell.

    By default the grid spans longitude and altitude over all orbits.
    """
    return publish(grid(*read_gridded(spark, source, layout)), output)


def cross_section_pressure(
    spark: SparkSession,
    source: str,
    *,
    layout: GridLayout = GridLayout(x="lst", y="pressure"),
    output: str | None = None,
) -> DataFrame:
    """Write the cross-section over local time and pressure.

    Stability is still computed from each cell's mean altitude, not from its pressure.
    """
    return cross_section(spark, source, layout=layout, output=output)


def cross_section_from_csv(
    spark: SparkSession,
    source: str,
    *,
    layout: GridLayout = GridLayout(x="lat"),
    output: str | None = None,
) -> DataFrame:
    """Build a cross-section from raw CSV exports. Writes ``grid`` and ``quarantine``."""
    if layout.x in SOLAR_COLUMNS:
        raise ValueError(
            f"CSV exports hold no solar geometry, so {layout.x!r} cannot be an axis"
        )
    root = resolve_output_path(spark, output)
    with screened_lines(
        read_sample_lines(spark, source), f"{root}/quarantine"
    ) as samples:
        return publish(grid(*layout.fit(samples)), f"{root}/grid")


def cross_section_all_axes(
    spark: SparkSession,
    source: str,
    *,
    x_bins: int = 10,
    altitude_step: float = 5,
    pressure_bins: int = 5,
    altitude_range: tuple[float, float] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write cross-sections of longitude, latitude and local time against altitude and pressure.

    The output is partitioned by ``x_axis`` and ``y_axis``.
    """
    samples = read_samples(spark, source)
    x_axes = [horizontal_axis(name, x_bins) for name in LOCATION_COLUMNS]
    y_axes = build_vertical_axes(
        samples, VERTICAL_COLUMNS, altitude_step, pressure_bins, altitude_range
    )
    return publish(
        compute_grids(samples, x_axes, y_axes),
        output,
        partition_by=["x_axis", "y_axis"],
    )


def cross_section_solar_axes(
    spark: SparkSession,
    source: str,
    *,
    x_bins: int = 10,
    altitude_step: float = 5,
    altitude_range: tuple[float, float] | None = None,
) -> DataFrame:
    """Compute cross-sections of altitude against season and against solar zenith angle."""
    samples = read_samples(spark, source)
    x_axes = [horizontal_axis(name, x_bins) for name in SOLAR_COLUMNS]
    y_axes = build_vertical_axes(
        samples, ["alt_temp"], altitude_step, altitude_range=altitude_range
    )
    enriched_samples = with_geometry(samples, read_geometry(spark, source))
    return compute_grids(enriched_samples, x_axes, y_axes).drop("y_axis")


def marginal_profile(
    spark: SparkSession, source: str, *, layout: GridLayout = GridLayout()
) -> DataFrame:
    """Compute the mean profile, spread and buoyancy frequency over the whole horizontal axis."""
    return compute_marginal_profile(*read_gridded(spark, source, layout))


def excess_spread(
    spark: SparkSession, source: str, *, layout: GridLayout = GridLayout()
) -> DataFrame:
    """Compute the overall minus the mean within-cell standard deviation for each vertical bin."""
    return compute_spread_between_cells(*read_gridded(spark, source, layout))


def approx_cell_profiles(
    spark: SparkSession, source: str, *, layout: GridLayout = GridLayout()
) -> DataFrame:
    """Estimate the number of distinct profiles in each grid cell."""
    return estimate_profiles_per_cell(*read_gridded(spark, source, layout))
