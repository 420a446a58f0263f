"""Single-pass approximate statistics, using a sketch of bounded size per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limbwise.functions.axes import Axis
from limbwise.operators.binning import assign_bins, with_midpoint
from limbwise.operators.selection import all_not_null, with_month
from limbwise.schema import PROFILE_KEY

# Guarantees a rank error of at most 0.05%.
_PERCENTILE_ACCURACY = 2000

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14

# A KLL sketch of this size takes about 12 kB and has a rank error of about 0.5%.
_KLL_SIZE = 512


def estimate_percentiles(
    samples: DataFrame, axis: Axis, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate temperature percentiles per bin, in columns such as ``p05``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx("temp", probabilities, _PERCENTILE_ACCURACY)
    bin_percentiles = (
        assign_bins(samples.filter(all_not_null("temp")), bin=axis)
        .groupBy("bin")
        .agg(
            F.count("*").alias("temp_count"),
            *[
                estimates[i].alias(f"p{percentile:02d}")
                for i, percentile in enumerate(percentiles)
            ],
        )
    )
    return with_midpoint(bin_percentiles, axis)


def estimate_profiles_per_cell(
    samples: DataFrame, x_axis: Axis, y_axis: Axis
) -> DataFrame:
    """Return each cell's exact temperature count and approximate distinct profile count."""
    sketch = F.hll_sketch_agg(F.xxhash64(*PROFILE_KEY), _REGISTER_BITS)
    return (
        assign_bins(samples.filter(all_not_null("temp")), x_bin=x_axis, y_bin=y_axis)
        .groupBy("x_bin", "y_bin")
        .agg(
            F.count("*").alias("temp_count"),
            F.hll_sketch_estimate(sketch).alias("profile_estimate"),
        )
    )


def build_monthly_sketches(samples: DataFrame, axis: Axis) -> DataFrame:
    """Build a mergeable KLL sketch of the temperatures in each month and bin."""
    return (
        assign_bins(with_month(samples.filter(all_not_null("temp"))), bin=axis)
        .groupBy("year", "month", "bin")
        .agg(
            F.count("*").alias("temp_count"),
            F.kll_sketch_agg_double("temp", _KLL_SIZE).alias("sketch"),
        )
    )


def estimate_yearly_medians(sketches: DataFrame) -> DataFrame:
    """Estimate the median temperature per year and bin from ``build_monthly_sketches`` output."""
    merged = F.kll_merge_agg_double("sketch", _KLL_SIZE)
    return sketches.groupBy("year", "bin").agg(
        F.sum("temp_count").alias("temp_count"),
        F.count("*").alias("month_count"),
        F.kll_sketch_get_quantile_double(merged, F.lit(0.5)).alias("temp_median"),
    )
