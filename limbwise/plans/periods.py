"""Jobs for per-period analysis and for sizing averaging windows from orbit autocorrelation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limbwise.functions.axes import ALTITUDE_2KM, ALTITUDE_3KM, Axis
from limbwise.functions.bins import Bins
from limbwise.functions.numbers import all_of
from limbwise.functions.time import year_month_key
from limbwise.operators.binning import with_midpoint
from limbwise.operators.decorrelation import (
    compute_correlation_lengths,
    compute_lagged_correlations,
    compute_orbit_means,
)
from limbwise.operators.periods import POINT_KEY, PeriodStudy
from limbwise.operators.selection import between_orbits, all_not_null, on_leg
from limbwise.operators.summaries import filter_by_min_count, with_error_measures
from limbwise.schema import MEASURES, PROFILE_KEY
from limbwise.settings import require_choice
from limbwise.sources.tables import dated_samples, read_profiles
from limbwise.storage.outputs import publish
from limbwise.storage.workspace import ScratchSpace, resolve_output_path, stage


def period_study(
    spark: SparkSession,
    source: str,
    *,
    leg: str = "",
    orbits: tuple[int, int] | None = None,
    months: Sequence[tuple[int, int]] = (),
    width: int = 20,
    bins: Bins = ALTITUDE_2KM.bins,
    min_count: int = 10,
    value: str = "temp",
    altitude: str = "alt_temp",
    output: str | None = None,
) -> DataFrame:
    """Compute curves, ground tracks, mean profiles and perturbations per orbit window and month.

    The source is the exchange CSV or a Parquet directory of samples, and is not deduplicated.
    The ``leg``, ``orbits`` (exclusive bounds) and ``months`` filters apply before any computation.
    Returns one row per sample and period kind, comparing the sample with that period's mean.

    Writes ``curves``, ``tracks``, ``perturbations`` and ``mean_profiles`` (only bins with at least
    ``min_count`` values), each partitioned by ``kind``. Rejected lines go to ``quarantine``, and
    the CSV ``report`` records the number of rejected lines and selected samples.
    """
    study = PeriodStudy(width, Axis(altitude, bins), value)
    root = resolve_output_path(spark, output)
    with ScratchSpace() as scratch:
        with dated_samples(spark, source, f"{root}/quarantine") as samples:
            filtered = samples.filter(_build_sample_filter(leg, orbits, months))
            filtered = scratch.stage(
                filtered.select(*PROFILE_KEY, "datetime", *study.measures)
            )
        _write_report(spark, root, filtered.count())
        period_samples = study.with_periods(filtered)
        means = scratch.stage(study.mean_profiles(period_samples))
        # Sorting lets a query for one period skip most Parquet pages in each file.
        points = stage(
            study.points(period_samples, means).sortWithinPartitions(*POINT_KEY)
        )

        def select_plot_columns(df: DataFrame, *columns: str) -> DataFrame:
            return df.select(*dict.fromkeys([*POINT_KEY, altitude, *columns]))

        figure_tables = {
            "curves": select_plot_columns(points, value, "pressure"),
            "tracks": select_plot_columns(points, "lat", "lon"),
            "perturbations": select_plot_columns(
                points.filter(all_not_null("perturbation")), "bin", "perturbation"
            ),
            "mean_profiles": with_error_measures(
                filter_by_min_count(means, min_count, value), value
            ),
        }
        for name, table in figure_tables.items():
            publish(table, f"{root}/{name}", partition_by=["kind"])
    return points


def orbit_decorrelation(
    spark: SparkSession,
    source: str,
    *,
    max_lag: int = 50,
    axis: Axis = ALTITUDE_3KM,
    value: str = "temp",
) -> DataFrame:
    """Compute the autocorrelation of ``value`` at orbit lags 1 to ``max_lag``, by leg and altitude.

    Each profile contributes one mean per bin, regardless of its sample count.
    """
    require_choice("value", value, MEASURES)
    return compute_lagged_correlations(
        compute_orbit_means(read_profiles(spark, source), axis, value), max_lag
    )


def window_independence(
    spark: SparkSession,
    source: str,
    *,
    width: int = 20,
    max_lag: int = 50,
    min_pairs: int = 3,
    axis: Axis = ALTITUDE_3KM,
) -> DataFrame:
    """Estimate an averaging window's effective sample size in orbits, by leg and altitude."""
    correlations = orbit_decorrelation(
        spark, source, max_lag=max(max_lag, width), axis=axis
    )
    return with_midpoint(
        compute_correlation_lengths(correlations, width, min_pairs), axis
    )


def _build_sample_filter(
    leg: str, orbits: tuple[int, int] | None, months: Sequence[tuple[int, int]]
) -> Column:
    conditions = [on_leg(leg)] if leg else []
    if orbits:
        conditions.append(between_orbits(*orbits))
    if months:
        conditions.append(
            year_month_key().isin([100 * year + month for year, month in months])
        )
    return all_of(conditions)


def _write_report(spark: SparkSession, root: str, chosen: int) -> None:
    counts = spark.read.parquet(f"{root}/quarantine").agg(
        F.lit(chosen).cast("long").alias("chosen_samples"),
        F.count("*").alias("rejected_lines"),
    )
    publish(counts, f"{root}/report", file_format="csv")
