"""Count, mean and standard deviation, computed directly or merged from partial aggregates.

The partial moments of a column ``x`` are ``x_count``, ``x_sum`` and ``x_m2``, the sum of squared
deviations from the mean. Merging them is associative and commutative, so overlapping windows
and incremental batches never need to rescan the samples.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Schemas for tables that store partial moments or final statistics of temperature.
MOMENTS_SCHEMA = "temp_count long, temp_sum double, temp_m2 double"
STATISTICS_SCHEMA = "temp_count long, temp_mean double, temp_std double"


def aggregate_statistics(column: str = "temp") -> list[Column]:
    """Return aggregates for the count, mean and sample standard deviation of non-null values."""
    return [
        F.count(column).alias(f"{column}_count"),
        F.avg(column).alias(f"{column}_mean"),
        F.stddev_samp(column).alias(f"{column}_std"),
    ]


def aggregate_partial_moments(column: str = "temp") -> list[Column]:
    """Return aggregates that compute a column's partial moments."""
    count = F.count(column)
    return [
        count.alias(f"{column}_count"),
        F.sum(column).alias(f"{column}_sum"),
        (F.var_pop(column) * count).alias(f"{column}_m2"),
    ]


def merge_moments(column: str = "temp") -> list[Column]:
    """Return aggregates that merge rows of partial moments into one."""
    count, total, m2 = _build_merge_aggregates(*_moment_columns(column))
    return [
        count.alias(f"{column}_count"),
        total.alias(f"{column}_sum"),
        m2.alias(f"{column}_m2"),
    ]


def merge_moments_to_statistics(column: str = "temp") -> list[Column]:
    """Return aggregates that merge moments into a count, mean and sample standard deviation."""
    return _build_statistic_columns(
        column, *_build_merge_aggregates(*_moment_columns(column))
    )


def finalise_statistics(column: str = "temp") -> list[Column]:
    """Derive the count, mean and sample standard deviation from one row of partial moments."""
    return _build_statistic_columns(column, *_moment_columns(column))


def _moment_columns(column: str) -> tuple[Column, Column, Column]:
    return F.col(f"{column}_count"), F.col(f"{column}_sum"), F.col(f"{column}_m2")


def _build_merge_aggregates(
    count: Column, total: Column, m2: Column
) -> tuple[Column, Column, Column]:
    mean = F.try_divide(total, count)
    merged_count = F.sum(count)
    merged_total = F.sum(total)
    merged_mean = F.try_divide(merged_total, merged_count)
    # This equals sum(count * (mean - merged_mean)^2). The covariance form takes a single pass and
    # avoids the catastrophic cancellation of subtracting squares: equal means give exactly zero.
    between_m2 = F.count(mean) * (
        F.covar_pop(total, mean) - merged_mean * F.covar_pop(count, mean)
    )
    return merged_count, merged_total, F.sum(m2) + F.greatest(between_m2, F.lit(0.0))


def _build_statistic_columns(
    column: str, count: Column, total: Column, m2: Column
) -> list[Column]:
    return [
        count.alias(f"{column}_count"),
        F.try_divide(total, count).alias(f"{column}_mean"),
        F.when(count > 1, F.sqrt(m2 / (count - 1))).alias(f"{column}_std"),
    ]
