"""Group samples into periods and compare them with each period's mean profile.

Each period has a ``kind``. Tumbling orbit windows (``window``) start at each leg's first orbit and
are keyed by their first orbit number. Calendar months (``month``) are keyed as YYYYMM, e.g. 201502.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limbwise.functions.axes import ALTITUDE_2KM, Axis
from limbwise.functions.moments import aggregate_statistics
from limbwise.functions.numbers import missing_last
from limbwise.functions.time import year_month_key
from limbwise.operators.binning import assign_bins, with_midpoint
from limbwise.operators.ordering import with_position
from limbwise.operators.perturbations import relative_deviation
from limbwise.operators.selection import all_not_null
from limbwise.operators.skew import join_lookup
from limbwise.schema import MEASURES
from limbwise.settings import require_choice, require_positive

PERIOD_KEY = ("kind", "period", "leg")
CURVE_KEY = (*PERIOD_KEY, "orbit")
POINT_KEY = (*CURVE_KEY, "point")


@dataclass(frozen=True)
class PeriodStudy:
    """Analysis of ``value``, binned along ``axis``, by month and by window of ``width`` orbits."""

    width: int = 20
    axis: Axis = ALTITUDE_2KM
    value: str = "temp"

    def __post_init__(self) -> None:
        require_positive(width=self.width)
        require_choice("value", self.value, MEASURES)
        require_choice("altitude", self.axis.column, MEASURES)

    @property
    def measures(self) -> list[str]:
        """The measure columns of each point, in the order used to sort points within a curve."""
        return list(
            dict.fromkeys([self.axis.column, self.value, "pressure", "lat", "lon"])
        )

    def with_periods(self, samples: DataFrame) -> DataFrame:
        """Emit each sample once for its orbit window and once for its ``datetime``'s month.

        Samples with a null altitude are dropped, but still count when finding a leg's first orbit.
        """
        orbit, width = F.col("orbit"), self.width
        # Only the first orbit modulo the width matters, and using remainders avoids overflow.
        offsets = samples.groupBy("leg").agg(F.pmod(F.min(orbit), width).alias("phase"))
        periods = F.create_map(
            F.lit("window"),
            orbit - F.pmod(F.pmod(orbit, width) - F.col("phase"), width),
            F.lit("month"),
            year_month_key(),
        )
        return (
            join_lookup(
                samples.filter(all_not_null(self.axis.column)), offsets, ["leg"]
            )
            .select(
                F.explode(periods).alias("kind", "period"), "leg", orbit, *self.measures
            )
            .filter(all_not_null("period"))
        )

    def mean_profiles(self, df: DataFrame) -> DataFrame:
        """Compute count, mean and standard deviation per non-empty bin from ``with_periods``."""
        grouped = assign_bins(df, bin=self.axis).groupBy(*PERIOD_KEY, "bin")
        return with_midpoint(grouped.agg(*aggregate_statistics(self.value)), self.axis)

    def points(self, df: DataFrame, means: DataFrame) -> DataFrame:
        """Number each orbit's rows by altitude as ``point`` and compare them with the period mean.

        Skewed orbits and bins are distributed across tasks. Unbinned rows keep their ``point``,
        with null statistics and a null ``perturbation``.
        """
        order_by = [missing_last(name) for name in self.measures]
        numbered = with_position(df, CURVE_KEY, order_by, "point")
        binned = numbered.withColumn("bin", self.axis.index())
        stat_cols = [
            f"{self.value}_{statistic}" for statistic in ("count", "mean", "std")
        ]
        perturbation = relative_deviation(f"{self.value}_mean", self.value)
        return join_lookup(binned, means, [*PERIOD_KEY, "bin"], "left").select(
            *POINT_KEY, *self.measures, "bin", *stat_cols, perturbation
        )
