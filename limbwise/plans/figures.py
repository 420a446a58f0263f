"""Jobs that prepare data for figures. Rendering is left to an external plotting tool."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limbwise.functions.physics import N2_DISPLAY_SCALE
from limbwise.operators.grids import CELL_KEY, GridLayout, grid
from limbwise.operators.levels import flatten
from limbwise.operators.reshape import (
    SEGMENT_POINTS,
    select_every_nth_column,
    number_by_altitude,
    to_colour_bands,
    to_matrix,
    to_mesh,
    to_series,
)
from limbwise.operators.selection import (
    all_not_null,
    in_months,
    on_leg,
    with_month,
    in_orbits_and_months,
)
from limbwise.operators.summaries import TEMP_STATISTICS
from limbwise.plans.cross_sections import read_gridded
from limbwise.schema import INBOUND, SAMPLE_KEY, TEMPERATURE_MEASURES
from limbwise.sources.archive import Release, decode_files, quarantine_bad_files
from limbwise.sources.npz import decode_npz
from limbwise.sources.payload import Decoder
from limbwise.sources.tables import read_profile_files, read_samples
from limbwise.storage.outputs import rebalance_for_write, publish
from limbwise.storage.workspace import resolve_output_path


def pivot_grid(
    spark: SparkSession,
    source: str,
    *,
    layout: GridLayout = GridLayout(y="pressure"),
    statistic: str = "temp_mean",
) -> DataFrame:
    """Pivot a cross-section statistic into a matrix with one column per vertical bin."""
    gridded = read_gridded(spark, source, layout)
    return to_matrix(grid(*gridded), statistic, gridded.y.bins.count)


def mesh_grid(
    spark: SparkSession, source: str, *, layout: GridLayout = GridLayout()
) -> DataFrame:
    """Return a cross-section as a dense mesh for contour plots, including empty cells."""
    return to_mesh(grid(*read_gridded(spark, source, layout)), TEMP_STATISTICS)


def contour_bands(
    spark: SparkSession, source: str, *, layout: GridLayout = GridLayout()
) -> DataFrame:
    """Map each cell's mean, standard deviation, buoyancy frequency and count to colour bands."""
    return to_colour_bands(grid(*read_gridded(spark, source, layout)))


def strided_columns(
    spark: SparkSession,
    source: str,
    *,
    layout: GridLayout = GridLayout(),
    stride: int = 3,
) -> DataFrame:
    """Return vertical curves for every ``stride``-th non-empty horizontal bin.

    Each curve includes the mean temperature, its standard deviation and the static stability.
    """
    curves = select_every_nth_column(grid(*read_gridded(spark, source, layout)), stride)
    n2_scaled = (F.col("n2") * N2_DISPLAY_SCALE).alias("n2_scaled")
    return curves.select(
        *CELL_KEY,
        "curve",
        "x_mid",
        "y_mid",
        "temp_mean",
        "temp_std",
        "alt_mean",
        n2_scaled,
    )


def profile_series(
    spark: SparkSession,
    source: str,
    *,
    segment_points: int = SEGMENT_POINTS,
    orbits: tuple[int, int] | None = None,
    months: Sequence[tuple[int, int]] = (),
) -> DataFrame:
    """Collect altitude, temperature and pressure arrays per profile, by ascending altitude."""
    array_columns = {"alts": "alt_temp", "temps": "temp", "pressures": "pressure"}
    samples = read_samples(spark, source, where=in_orbits_and_months(orbits, months))
    return to_series(samples, array_columns, segment_points)


def ground_tracks(
    spark: SparkSession,
    source: str,
    *,
    leg: str = INBOUND,
    orbits: tuple[int, int] | None = None,
    months: Sequence[tuple[int, int]] = (),
) -> DataFrame:
    """Return each orbit's latitude and longitude points, numbered by ascending altitude."""
    filtered = read_samples(
        spark, source, where=on_leg(leg) & in_orbits_and_months(orbits, months)
    )
    points = number_by_altitude(
        filtered.filter(all_not_null("lat", "lon")), ["lat", "lon"]
    )
    return points.select("orbit", "point", "level", "alt_temp", "lat", "lon")


def coverage_points(
    spark: SparkSession,
    source: str,
    *,
    months: Sequence[tuple[int, int]] = ((2015, 2), (2016, 1)),
) -> DataFrame:
    """Return the local time and latitude of each sample in the given ``(year, month)`` pairs."""
    filtered = read_samples(spark, source, where=in_months(months)).filter(
        all_not_null("lst", "lat")
    )
    return with_month(filtered).select("year", "month", *SAMPLE_KEY, "lst", "lat")


def monthly_survey(
    spark: SparkSession,
    source: str,
    *,
    release: Release = Release(1, 0),
    decoder: Decoder = decode_npz,
    output: str | None = None,
) -> DataFrame:
    """Summarize each orbit's coverage by month and leg from a release's files.

    Writes the summary to ``overview`` and records bad files in ``quarantine``. Also writes two
    plotting tables partitioned by year, month and leg: ``coverage`` (local time and latitude) and
    ``curves`` (temperature against altitude and pressure).
    """
    root = resolve_output_path(spark, output)
    partition_cols = ["year", "month", "leg"]
    figure_columns = {
        "coverage": ["lst", "lat"],
        "curves": ["alt_temp", "pressure", "temp"],
    }
    range_columns = {"lat": "lat", "lst": "lst", "alt": "alt_temp", "temp": "temp"}

    files = read_profile_files(spark, source, release)
    decoded = decode_files(files, decoder, TEMPERATURE_MEASURES)
    profiles = quarantine_bad_files(decoded, f"{root}/quarantine")
    samples = with_month(flatten(profiles))
    for name, columns in figure_columns.items():
        points = samples.select(*partition_cols, "orbit", "path", "level", *columns)
        publish(
            rebalance_for_write(points, *partition_cols),
            f"{root}/{name}",
            partition_by=partition_cols,
        )
    overview = samples.groupBy(*partition_cols, "orbit").agg(
        F.count("*").alias("sample_count"),
        *[
            agg_func(column).alias(f"{name}_{suffix}")
            for name, column in range_columns.items()
            for suffix, agg_func in (("min", F.min), ("max", F.max))
        ],
    )
    return publish(overview, f"{root}/overview")
