"""Assign samples to bins and derive bin edges from the range of the data."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limbwise.functions.axes import Axis
from limbwise.functions.bins import EdgeBins, LinearBins
from limbwise.settings import require_choice, require_positive

VERTICAL_COLUMNS = ("alt_temp", "pressure")


@dataclass(frozen=True)
class Extent:
    """The value range of a column. If the column has no values, the derived axes match no rows."""

    column: str
    low: float | None
    high: float | None
    lowest_positive: float | None

    def unless_given(self, bounds: tuple[float, float] | None) -> "Extent":
        """Override the measured range with ``bounds``, if given, as fill values can distort it."""
        return replace(self, low=bounds[0], high=bounds[1]) if bounds else self

    def stepped_axis(self, step: float, *, wide: bool = False) -> Axis:
        """Build an axis from the minimum to below the maximum, so that neither falls in a bin."""
        bins = LinearBins.stepped(self.low or 0.0, self.high or 0.0, step, wide=wide)
        return Axis(self.column, bins)

    def covering_axis(self, step: float, *, wide: bool = False) -> Axis:
        """Build an axis from the minimum to at least the maximum, so that every value has a bin."""
        bins = LinearBins.covering(self.low or 0.0, self.high or 0.0, step, wide=wide)
        return Axis(self.column, bins)

    def geometric_axis(self, count: int) -> Axis:
        """Build an axis with log-spaced edges from the smallest positive value to the maximum."""
        low, high = (
            (self.lowest_positive, self.high) if self.lowest_positive else (1.0, 1.0)
        )
        return Axis(self.column, EdgeBins.geometric(low, high, count))


def assign_bins(df: DataFrame, **axes: Axis) -> DataFrame:
    """Add a bin index column per axis, named by its keyword, and drop rows outside any axis."""
    for axis in axes.values():
        df = df.filter(axis.covers())
    return df.withColumns({name: axis.index() for name, axis in axes.items()})


def with_midpoint(summary: DataFrame, axis: Axis) -> DataFrame:
    """Insert ``bin_mid`` right after the column ``bin``."""
    columns: list[Column | str] = list(summary.columns)
    columns.insert(
        summary.columns.index("bin") + 1, axis.bins.midpoint("bin").alias("bin_mid")
    )
    return summary.select(*columns)


def summarize_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per numeric column with its value count, null count and range, in one pass."""

    def build_column_stats(name: str) -> Column:
        value = F.col(name).cast("double")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("value_count"),
            F.count_if(value.isNull()).alias("missing_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.min(F.when(value > 0, value)).alias("min_positive"),
        )

    return df.agg(F.array(*map(build_column_stats, columns)).alias("columns")).select(
        F.inline("columns")
    )


def collect_extents(df: DataFrame, columns: Sequence[str]) -> list[Extent]:
    """Collect column ranges to the driver, so that bin edges are literals in later query plans."""
    return [
        Extent(row.column_name, row.min_value, row.max_value, row.min_positive)
        for row in summarize_columns(df, columns).collect()
    ]


def build_vertical_axes(
    samples: DataFrame,
    columns: Sequence[str] = VERTICAL_COLUMNS,
    altitude_step: float = 5,
    pressure_bins: int = 5,
    altitude_range: tuple[float, float] | None = None,
) -> list[Axis]:
    """Build vertical axes from the samples: fixed steps for altitude, log-spaced for pressure."""
    require_positive(altitude_step=altitude_step, pressure_bins=pressure_bins)
    for column in columns:
        require_choice("vertical axis", column, VERTICAL_COLUMNS)
    return [
        (
            extent.geometric_axis(pressure_bins)
            if extent.column == "pressure"
            else extent.unless_given(altitude_range).stepped_axis(altitude_step)
        )
        for extent in collect_extents(samples, columns)
    ]
