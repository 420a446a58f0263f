"""Reshape grids and profiles for plotting.

Operators that take a grid work on one row per cell, so the bin layout bounds their size.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from limbwise.functions.bins import LinearBins
from limbwise.functions.numbers import ceil_div, floor_div
from limbwise.functions.physics import N2_DISPLAY_SCALE
from limbwise.operators.grids import CELL_KEY, CELL_STATISTICS
from limbwise.operators.ordering import GroupOrder
from limbwise.operators.selection import all_not_null
from limbwise.schema import PROFILE_KEY, SAMPLE_KEY
from limbwise.settings import require_choice, require_positive

# The colour scales of a cross-section: lowest value, highest value and number of bands.
MEAN_BANDS = LinearBins.spanning(90, 300, 20, include_lowest=True)
DEVIATION_BANDS = LinearBins.spanning(0, 80, 15, include_lowest=True)
SCALED_N2_BANDS = LinearBins.spanning(0, 2.5, 15, include_lowest=True)
COUNT_BAND_COUNT = 15

SEGMENT_POINTS = 10_000


def to_matrix(cells: DataFrame, statistic: str, num_y_bins: int) -> DataFrame:
    """Pivot one grid statistic into a row per x bin, with columns ``y0``, ``y1``, ..."""
    require_choice("statistic", statistic, CELL_STATISTICS)
    y_bins = list(range(num_y_bins))
    matrix = (
        cells.groupBy("x_bin", "x_mid").pivot("y_bin", y_bins).agg(F.max(statistic))
    )
    return matrix.toDF("x_bin", "x_mid", *[f"y{y_bin}" for y_bin in y_bins])


def to_mesh(cells: DataFrame, statistics: Sequence[str]) -> DataFrame:
    """Return the cross product of non-empty x and y bins, with null statistics for empty cells."""
    y_axis = F.collect_set(F.struct("y_bin", "y_mid")).over(Window.partitionBy())
    stats_by_y_bin = F.map_from_entries(
        F.collect_list(F.struct("y_bin", F.struct(*statistics)))
    )
    return (
        cells.withColumn("y_axis", y_axis)
        .groupBy("x_bin", "x_mid")
        .agg(F.first("y_axis").alias("y_axis"), stats_by_y_bin.alias("cells"))
        .select("x_bin", "x_mid", "cells", F.inline("y_axis"))
        .withColumn("cell", F.try_element_at("cells", "y_bin"))
        .select(*CELL_KEY, "x_mid", "y_mid", "cell.*")
    )


def to_colour_bands(cells: DataFrame) -> DataFrame:
    """Map each cell's mean, standard deviation, ``n2`` and count to colour bands.

    Values outside the colour scale get a null band.
    """
    max_count = F.max("temp_count").over(Window.partitionBy())
    count_band = ceil_div(F.col("temp_count") * COUNT_BAND_COUNT, F.col("fullest")) - 1
    return cells.withColumn("fullest", max_count).select(
        *CELL_KEY,
        MEAN_BANDS.index("temp_mean").alias("mean_band"),
        DEVIATION_BANDS.index("temp_std").alias("std_band"),
        SCALED_N2_BANDS.index(F.col("n2") * N2_DISPLAY_SCALE).alias("n2_band"),
        count_band.cast("int").alias("count_band"),
    )


def select_every_nth_column(cells: DataFrame, stride: int) -> DataFrame:
    """Keep the cells of every ``stride``-th non-empty x bin, adding a 0-based ``curve`` index."""
    require_positive(stride=stride)
    return (
        cells.withColumn("curve", F.dense_rank().over(Window.orderBy("x_bin")) - 1)
        .filter(F.col("curve") % stride == 0)
        .withColumn("curve", floor_div("curve", stride).cast("int"))
    )


def number_by_altitude(samples: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Number each profile's distinct samples by ascending altitude, in a ``point`` column.

    Samples with a null altitude are dropped.
    """
    return _number_profile_points(
        samples, columns, finish=lambda points, _ordering: points
    )


def to_series(
    samples: DataFrame,
    array_cols: Mapping[str, str],
    segment_points: int = SEGMENT_POINTS,
) -> DataFrame:
    """Collect each profile into arrays sorted by altitude, in segments of bounded size.

    ``array_cols`` maps each output array name to its source column.
    """
    require_positive(segment_points=segment_points)
    segment = floor_div("point", segment_points).cast("int")
    sorted_points = F.sort_array(
        F.collect_list(F.struct("point", *array_cols.values()))
    )

    def collect_segments(points: DataFrame, ordering: GroupOrder) -> DataFrame:
        segments = ordering.in_parts(points.withColumn("segment", segment), "segment")
        return segments.groupBy(*PROFILE_KEY, "segment").agg(
            sorted_points.alias("points")
        )

    return _number_profile_points(
        samples, list(array_cols.values()), finish=collect_segments
    ).select(
        *PROFILE_KEY,
        "segment",
        F.size("points").alias("point_count"),
        *[F.col(f"points.{column}").alias(name) for name, column in array_cols.items()],
    )


def _number_profile_points(
    samples: DataFrame,
    columns: Sequence[str],
    finish: Callable[[DataFrame, GroupOrder], DataFrame],
) -> DataFrame:
    """Number each profile's points, then apply ``finish`` while they are still co-located."""

    def number_points(df: DataFrame, ordering: GroupOrder) -> DataFrame:
        return finish(ordering.with_position(ordering.distinct(df), "point"), ordering)

    other_cols = [name for name in columns if name != "alt_temp"]
    valid_samples = samples.filter(all_not_null("alt_temp")).select(
        *SAMPLE_KEY, "alt_temp", *other_cols
    )
    return GroupOrder.fit(valid_samples, PROFILE_KEY, ["alt_temp", "level"]).apply(
        valid_samples, number_points
    )
