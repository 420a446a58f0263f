"""Outlier removal by iterative sigma clipping."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limbwise.functions.moments import merge_moments_to_statistics
from limbwise.operators.selection import all_not_null
from limbwise.operators.skew import join_lookup
from limbwise.storage.workspace import materialize, stage

_RESULT_COLUMNS = ("temp_count", "rounds", "kept_count", "kept_mean", "kept_std")


def sigma_clip(df: DataFrame, group_keys: Sequence[str], sigmas: float) -> DataFrame:
    """Iteratively drop temperatures more than ``sigmas`` standard deviations from the group mean.

    The samples are scanned once and reduced to counts per distinct temperature. Each iteration is
    a distributed aggregation over those counts, repeated until no outliers remain. The retained
    values always form an interval, so the iteration state is a single row per group.
    """
    if not sigmas >= 1:
        raise ValueError(
            f"sigmas below 1 could clip every value, and {sigmas} was given"
        )
    value_counts = stage(
        df.filter(all_not_null("temp")).groupBy(*group_keys, "temp").count()
    )
    temp = F.col("temp")
    mean = F.col("kept_mean")
    max_deviation = F.col("kept_std") * sigmas
    low, high = F.col("low"), F.col("high")
    has_outliers = (low < high) & (F.greatest(high - mean, mean - low) > max_deviation)

    initial_columns = {"total": F.col("kept_count"), "rounds": F.lit(0)}
    state = materialize(
        _summarize_value_counts(value_counts, group_keys).withColumns(initial_columns)
    )
    while num_unconverged := state.filter(has_outliers).count():
        inliers = (
            join_lookup(
                value_counts,
                state.filter(has_outliers),
                group_keys,
                max_rows=num_unconverged,
            )
            .filter(temp.between(low, high) & (F.abs(temp - mean) <= max_deviation))
            .withColumn("rounds", F.col("rounds") + 1)
        )
        clipped_stats = _summarize_value_counts(
            inliers, [*group_keys, "total", "rounds"]
        )
        state = materialize(state.filter(~has_outliers).unionByName(clipped_stats))
    return state.withColumnRenamed("total", "temp_count").select(
        *group_keys, *_RESULT_COLUMNS
    )


def _summarize_value_counts(
    value_counts: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    count = F.col("count")
    moments = {
        "kept_count": count,
        "kept_sum": F.col("temp") * count,
        "kept_m2": F.lit(0.0),
    }
    return (
        value_counts.withColumns(moments)
        .groupBy(*group_keys)
        .agg(
            *merge_moments_to_statistics("kept"),
            F.min("temp").alias("low"),
            F.max("temp").alias("high"),
        )
    )
