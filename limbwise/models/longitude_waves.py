"""Least-squares fits of the longitude waves, or tides, in temperature."""

from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from limbwise.functions.axes import LONGITUDE
from limbwise.functions.numbers import single_bit_mask, snap_to_zero
from limbwise.operators.selection import all_not_null
from limbwise.operators.skew import join_lookup
from limbwise.settings import require_positive
from limbwise.storage.workspace import materialize

# Amplitudes and residuals below this many kelvin are numerical noise.
_NOISE_TOLERANCE = 1e-6


def fit_longitude_waves(
    df: DataFrame, group_keys: Sequence[str], num_waves: int, min_lon_bins: int
) -> DataFrame:
    """Fit a baseline and wavenumbers 1 to ``num_waves`` to each group with enough longitude bins.

    ``crest_k`` is the first longitude at which wave ``k`` peaks, or null if its amplitude is zero.
    """
    require_positive(waves=num_waves)
    wavenumbers = range(1, num_waves + 1)
    terms = {"constant": F.lit(1.0)}
    for k in wavenumbers:
        terms |= {
            f"cos_{k}": F.cos(F.radians("lon") * k),
            f"sin_{k}": F.sin(F.radians("lon") * k),
        }
    design_matrix = df.where(all_not_null("temp") & LONGITUDE.covers()).withColumns(
        terms
    )
    occupied_lon_bins = F.bit_count(F.bit_or(single_bit_mask(LONGITUDE.index())))
    fits = _fit_least_squares(
        design_matrix, group_keys, list(terms), occupied_lon_bins >= min_lon_bins
    )

    amplitudes, crests = [], []
    for k in wavenumbers:
        amplitude = snap_to_zero(F.hypot(f"cos_{k}", f"sin_{k}"), _NOISE_TOLERANCE)
        phase = snap_to_zero(F.degrees(F.atan2(f"sin_{k}", f"cos_{k}")), 1e-9)
        amplitudes.append(amplitude.alias(f"amplitude_{k}"))
        crests.append(
            F.when(amplitude > 0, F.pmod(phase, 360.0) / k).alias(f"crest_{k}")
        )
    return fits.select(
        *group_keys,
        "temp_count",
        F.col("constant").alias("baseline"),
        *amplitudes,
        *crests,
        snap_to_zero("rmse", _NOISE_TOLERANCE).alias("rmse"),
    )


def _fit_least_squares(
    design_matrix: DataFrame,
    group_keys: Sequence[str],
    terms: list[str],
    is_eligible: Column,
) -> DataFrame:
    """Fit a coefficient per term for each group that meets the aggregate condition ``is_eligible``.

    Each group is reduced to its normal equations before the shuffle. A second pass sums the actual
    residuals, which gives a precise ``rmse`` and corrects rounding error in the first solution.
    """
    estimates = materialize(
        design_matrix.groupBy(*group_keys)
        .agg(
            is_eligible.alias("eligible"),
            _sums_of_products(combinations_with_replacement(terms, 2)).alias("gram"),
            _sums_of_products((term, "temp") for term in terms).alias("moments"),
        )
        .where("eligible")
        .select(
            *group_keys,
            "gram",
            _solve_normal_equations("gram", "moments").alias("estimate"),
        )
    )
    estimate = F.col("estimate")
    residual = F.col("temp") - sum(
        estimate[i] * F.col(term) for i, term in enumerate(terms)
    )
    residual_stats = (
        join_lookup(
            design_matrix,
            estimates.drop("gram"),
            group_keys,
            max_rows=estimates.count(),
        )
        .withColumn("residual", residual)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("temp_count"),
            F.sqrt(F.avg(F.col("residual") * F.col("residual"))).alias("rmse"),
            _sums_of_products((term, "residual") for term in terms).alias("moments"),
        )
    )
    coefficients = [
        (estimate[i] + F.col("change")[i]).alias(term) for i, term in enumerate(terms)
    ]
    return (
        residual_stats.join(estimates, list(group_keys))
        .withColumn("change", _solve_normal_equations("gram", "moments"))
        .select(*group_keys, "temp_count", "rmse", *coefficients)
    )


def _sums_of_products(pairs: Iterable[tuple[str, str]]) -> Column:
    return F.array(*[F.expr(f"sum({left} * {right})") for left, right in pairs])


@F.pandas_udf(ArrayType(DoubleType()))
def _solve_normal_equations(
    upper_triangles: pd.Series, moments: pd.Series
) -> pd.Series:
    rhs = np.stack(moments.to_numpy())
    batch_size, num_terms = rhs.shape
    row_idx, col_idx = np.triu_indices(num_terms)
    gram = np.empty((batch_size, num_terms, num_terms))
    gram[:, row_idx, col_idx] = gram[:, col_idx, row_idx] = np.stack(
        upper_triangles.to_numpy()
    )
    solutions = np.linalg.pinv(gram, hermitian=True) @ rhs[..., None]
    return pd.Series(list(solutions[..., 0]))
