"""Cross-sections: temperature statistics over a horizontal and a vertical axis.

Each operator scans the samples once and shuffles only one partial aggregate per cell and task.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limbwise.functions.axes import DOMAINS, Axis, horizontal_axis
from limbwise.functions.moments import (
    finalise_statistics,
    merge_moments_to_statistics,
    aggregate_partial_moments,
)
from limbwise.operators.binning import (
    VERTICAL_COLUMNS,
    assign_bins,
    build_vertical_axes,
)
from limbwise.operators.selection import between_orbits, all_not_null
from limbwise.operators.stability import with_mean_buoyancy
from limbwise.operators.summaries import TEMP_STATISTICS, temperature_aggregates
from limbwise.settings import require_choice, require_positive

CELL_KEY = ("x_bin", "y_bin")
CELL_STATISTICS = (*TEMP_STATISTICS, "alt_mean", "n2")


class GriddedSamples(NamedTuple):
    """Samples and their two grid axes, in the argument order of the grid operators."""

    samples: DataFrame
    x: Axis
    y: Axis


@dataclass(frozen=True)
class GridLayout:
    """Axis and binning configuration for a cross-section.

    ``x`` is ``lon``, ``lat``, ``lst``, ``ls`` or ``sza``, in ``x_bins`` equal-width bins. ``y`` is
    ``alt_temp``, in steps of ``altitude_step`` km, or ``pressure``, in ``pressure_bins``
    log-spaced bins. ``orbits`` optionally filters to an orbit range with exclusive bounds.
    The altitude bins span the samples' minimum to maximum unless ``altitude_range`` is given.
    """

    x: str = "lon"
    y: str = "alt_temp"
    x_bins: int = 10
    altitude_step: float = 5
    pressure_bins: int = 5
    orbits: tuple[int, int] | None = None
    altitude_range: tuple[float, float] | None = None

    def __post_init__(self) -> None:
        require_choice("horizontal axis", self.x, DOMAINS)
        require_choice("vertical axis", self.y, VERTICAL_COLUMNS)
        require_positive(
            x_bins=self.x_bins,
            altitude_step=self.altitude_step,
            pressure_bins=self.pressure_bins,
        )

    def fit(self, samples: DataFrame) -> GriddedSamples:
        """Filter by orbit, then fit the vertical bins to all remaining samples, valid or not."""
        if self.orbits:
            samples = samples.filter(between_orbits(*self.orbits))
        (y,) = build_vertical_axes(
            samples,
            [self.y],
            self.altitude_step,
            self.pressure_bins,
            self.altitude_range,
        )
        return GriddedSamples(samples, horizontal_axis(self.x, self.x_bins), y)


def grid(samples: DataFrame, x: Axis, y: Axis) -> DataFrame:
    """Aggregate non-null temperatures per cell and compute ``n2`` from the cell means."""
    cells = (
        assign_bins(samples.filter(all_not_null("temp")), x_bin=x, y_bin=y)
        .groupBy(*CELL_KEY)
        .agg(*temperature_aggregates())
    )
    return with_mean_buoyancy(cells, ["x_bin"], "y_bin").select(
        *CELL_KEY,
        x.bins.midpoint("x_bin").alias("x_mid"),
        y.bins.midpoint("y_bin").alias("y_mid"),
        *CELL_STATISTICS,
    )


def compute_grids(
    samples: DataFrame, x_axes: Sequence[Axis], y_axes: Sequence[Axis]
) -> DataFrame:
    """Compute a grid for every pair of axes in one scan, keyed by ``x_axis`` and ``y_axis``."""

    def build_bin_array(axes: Sequence[Axis], prefix: str) -> Column:
        axis_col = f"{prefix}_axis"
        bin_col = f"{prefix}_bin"
        return F.array(
            *[
                F.struct(
                    F.lit(axis.column).alias(axis_col), axis.index().alias(bin_col)
                )
                for axis in axes
            ]
        )

    cells = (
        samples.filter(all_not_null("temp"))
        .withColumns(
            {"xs": build_bin_array(x_axes, "x"), "ys": build_bin_array(y_axes, "y")}
        )
        .select("temp", "alt_temp", "ys", F.inline("xs"))
        .select("*", F.inline("ys"))
        .filter(all_not_null(*CELL_KEY))
        .groupBy("x_axis", "y_axis", *CELL_KEY)
        .agg(*temperature_aggregates())
    )
    return with_mean_buoyancy(cells, ["x_axis", "y_axis", "x_bin"], "y_bin")


def compute_marginal_profile(samples: DataFrame, x: Axis, y: Axis) -> DataFrame:
    """Compute the vertical profile over all non-null ``x``, including values outside its bins."""
    binned = assign_bins(samples.filter(all_not_null("temp", x.column)), y_bin=y)
    profile = with_mean_buoyancy(
        binned.groupBy("y_bin").agg(*temperature_aggregates()), [], "y_bin"
    )
    return profile.select(
        "y_bin", y.bins.midpoint("y_bin").alias("y_mid"), *CELL_STATISTICS
    )


def compute_spread_between_cells(samples: DataFrame, x: Axis, y: Axis) -> DataFrame:
    """Compute the overall standard deviation minus its unweighted cell mean, per vertical bin.

    As in ``compute_marginal_profile``, samples outside the ``x`` bins are included, but they
    contribute only to the overall standard deviation.
    """
    cells = (
        assign_bins(samples.filter(all_not_null("temp", x.column)), y_bin=y)
        .groupBy(x.index().alias("x_bin"), "y_bin")
        .agg(*aggregate_partial_moments())
    )
    *_, std = finalise_statistics()
    *_, overall_std = merge_moments_to_statistics()
    cell_std = F.when(all_not_null("x_bin"), std)
    return (
        cells.groupBy("y_bin", y.bins.midpoint("y_bin").alias("y_mid"))
        .agg(
            overall_std.alias("overall_std"),
            F.count(cell_std).alias("cell_count"),
            F.avg(cell_std).alias("mean_cell_std"),
        )
        .withColumn("excess_std", F.col("overall_std") - F.col("mean_cell_std"))
    )
