"""Compute and compare mean profiles: temperature statistics per vertical bin."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limbwise.functions.axes import Axis
from limbwise.functions.moments import aggregate_statistics
from limbwise.operators.binning import assign_bins, with_midpoint
from limbwise.operators.quantiles import Quantile, aggregate_with_quantiles
from limbwise.operators.selection import all_not_null
from limbwise.operators.skew import stage_with_sizes
from limbwise.operators.stability import is_unstable
from limbwise.storage.workspace import materialize

TEMP_STATISTICS = ("temp_count", "temp_mean", "temp_std")


def temperature_aggregates(
    value_col: str = "temp", altitude_col: str = "alt_temp"
) -> list[Column]:
    """Return the count, mean and standard deviation of ``value_col``, and the mean altitude."""
    return [*aggregate_statistics(value_col), F.avg(altitude_col).alias("alt_mean")]


def compute_mean_profile(
    samples: DataFrame,
    axis: Axis,
    by: Sequence[str] = (),
    value_col: str = "temp",
    altitude_col: str = "alt_temp",
) -> DataFrame:
    """Compute ``temperature_aggregates`` for each non-empty ``bin`` in each ``by`` group."""
    groups = assign_bins(samples, bin=axis).groupBy(*by, "bin")
    return with_midpoint(
        groups.agg(*temperature_aggregates(value_col, altitude_col)), axis
    )


def filter_by_min_count(
    summary: DataFrame, min_count: int, value_col: str = "temp"
) -> DataFrame:
    """Keep the bins with at least ``min_count`` values."""
    return summary.filter(F.col(f"{value_col}_count") >= min_count)


def with_relative_spread(summary: DataFrame, value_col: str = "temp") -> DataFrame:
    """Add ``relative_spread``, the coefficient of variation (standard deviation / mean)."""
    return summary.withColumn(
        "relative_spread", F.try_divide(f"{value_col}_std", f"{value_col}_mean")
    )


def with_error_measures(summary: DataFrame, value_col: str = "temp") -> DataFrame:
    """Add the relative spread and the absolute and relative standard error of the mean."""
    return (
        with_relative_spread(summary, value_col)
        .withColumn(
            "standard_error",
            F.try_divide(f"{value_col}_std", F.sqrt(f"{value_col}_count")),
        )
        .withColumn(
            "relative_error", F.try_divide("standard_error", f"{value_col}_mean")
        )
    )


def with_empty_bins(
    summary: DataFrame,
    axis: Axis,
    by: Mapping[str, Sequence[str | int]],
    value_col: str = "temp",
) -> DataFrame:
    """Densify a mean profile to one row per bin and listed ``by`` value. Empty bins get count 0."""
    all_bins = summary.sparkSession.range(axis.bins.count).select(
        F.col("id").cast("int").alias("bin")
    )
    for name, values in by.items():
        all_bins = all_bins.withColumn(name, F.explode(F.lit(list(values))))
    densified = all_bins.join(summary.drop("bin_mid"), [*by, "bin"], "left")
    return with_midpoint(densified.fillna({f"{value_col}_count": 0}), axis)


def compute_quartile_profile(
    samples: DataFrame, axis: Axis, by: Sequence[str] = ()
) -> DataFrame:
    """Compute a mean profile with the exact temperature quartiles of each bin."""
    binned = assign_bins(samples.filter(all_not_null("temp")), bin=axis)
    quartiles = {
        "temp_q1": Quantile("temp", 0.25),
        "temp_median": Quantile("temp", 0.5),
        "temp_q3": Quantile("temp", 0.75),
    }
    summary = aggregate_with_quantiles(
        binned, [*by, "bin"], aggregate_statistics("temp"), quartiles
    )
    return with_midpoint(summary, axis)


def summarize_stability(
    stability: DataFrame, axis: Axis, value_col: str = "temp", by: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean, exact median and standard deviation of ``value_col``, altitude and ``n2``.

    Rows are grouped by bin and the ``by`` columns; samples with a null grouping key are dropped.
    ``unstable_fraction`` is the unstable sample count divided by the non-null temperature count,
    which includes samples with a null ``n2``. The input is staged so that stability is computed
    only once, and bin sizes are collected during staging.
    """
    measures = (value_col, "alt", "n2")
    group_cols = [*by, "bin"]
    binned = assign_bins(stability, bin=axis).withColumn("alt", F.col("alt_temp"))
    binned = binned.filter(all_not_null(*group_cols)).select(
        *group_cols, *dict.fromkeys(("temp", *measures))
    )
    binned, sizes = stage_with_sizes(binned, group_cols)
    unstable_fraction = F.try_divide(F.count_if(is_unstable()), F.count("temp"))
    summary = aggregate_with_quantiles(
        binned,
        group_cols,
        [
            *[
                aggregate
                for name in measures
                for aggregate in aggregate_statistics(name)
            ],
            unstable_fraction.alias("unstable_fraction"),
        ],
        {f"{name}_median": Quantile(name, 0.5) for name in measures},
        sizes=sizes,
    )
    stat_cols = [
        f"{name}_{stat}" for name in measures for stat in ("mean", "median", "std")
    ]
    summary = summary.select(
        *group_cols, f"{value_col}_count", *stat_cols, "unstable_fraction"
    )
    return with_midpoint(summary, axis)


def join_summaries(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    suffixes: tuple[str, str],
    how: str = "inner",
) -> DataFrame:
    """Join two summaries on their bins, appending ``suffixes`` to overlapping non-key columns."""
    overlapping_cols = set(left.columns) & set(right.columns) - set(on)
    left, right = (
        summary.withColumnsRenamed({name: name + suffix for name in overlapping_cols})
        for summary, suffix in zip((left, right), suffixes)
    )
    return left.join(right, list(on), how)


def compare_with_previous_month(monthly: DataFrame) -> DataFrame:
    """Compare each month's mean profile with that of the previous month with data.

    Bins present in only one of the two months are kept. The input has one row per month and bin,
    so its size is bounded by the number of months.
    """
    monthly = materialize(
        monthly.select("year", "month", "bin", "temp_count", "temp_mean")
    )
    window = Window.orderBy("year", "month")
    month_pairs = (
        monthly.select("year", "month")
        .distinct()
        .withColumns(
            {f"previous_{name}": F.lag(name).over(window) for name in ("year", "month")}
        )
        .filter(all_not_null("previous_year"))
    )
    previous_stats = monthly.toDF(
        "previous_year", "previous_month", "bin", "previous_count", "previous_mean"
    )
    current = month_pairs.join(monthly, ["year", "month"])
    previous = month_pairs.join(previous_stats, ["previous_year", "previous_month"])
    return (
        current.join(
            previous,
            ["year", "month", "bin", "previous_year", "previous_month"],
            "full",
        )
        .fillna({"temp_count": 0, "previous_count": 0})
        .withColumn("mean_change", F.col("temp_mean") - F.col("previous_mean"))
    )
