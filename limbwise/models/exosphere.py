"""Fit each profile's temperature rise towards its asymptotic exospheric temperature.

The model is ``t_top - (t_top - t_base) * exp(-(altitude - base) / rise_km)`` (Bates 1959). For a
fixed ``rise_km`` it is linear in the two temperatures, so fitting reduces to a 1-D search.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limbwise.operators.levels import (
    CHUNK_KEY,
    pack_levels,
    find_profiles_with_min_distinct,
)
from limbwise.operators.selection import all_not_null
from limbwise.schema import PROFILE_KEY
from limbwise.settings import require_positive

_SLAB_FIELDS = ("count", "height", "temp", "height_m2", "comoment", "temp_m2")
_SLABS_PER_KM = 1024

# Extrapolating a deficit down over more e-foldings than this would overflow ``t_base``. A profile
# starting that high gets a constant fit for that ``rise_km``, so the search prefers a larger value.
_MAX_E_FOLDINGS = 680

_COARSE_GRID_POINTS = 24
_REFINEMENT_ITERATIONS = 42
_GOLDEN_SECTION = (3 - math.sqrt(5)) / 2


class _FitResult(NamedTuple):
    """Least-squares fit of each profile for a fixed ``rise_km``, relative to its lowest slab."""

    squared_error: np.ndarray
    t_top: np.ndarray
    deficit: np.ndarray


def fit_exosphere(
    samples: DataFrame,
    base_km: float,
    rise_range: tuple[float, float],
    min_altitudes: int,
) -> DataFrame:
    """Fit every profile with enough distinct altitudes from ``base_km`` up, by least squares."""
    min_rise, max_rise = rise_range
    require_positive(
        rise_km=min_rise, rise_span=max_rise - min_rise, min_altitudes=min_altitudes
    )
    valid_samples = samples.filter(
        all_not_null("temp") & (F.col("alt_temp") >= base_km)
    )
    packed = pack_levels(valid_samples, ["alt_temp", "temp"])
    points = packed.select(*CHUNK_KEY, F.inline("points"))

    @F.arrow_udf("t_top double, t_base double, rise_km double, rmse double")
    def fit_batch(profiles: pa.Array) -> pa.Array:
        return _fit_profiles(profiles, rise_range)

    return (
        _aggregate_slabs(points.withColumn("height", F.col("alt_temp") - base_km))
        .groupBy(*PROFILE_KEY)
        .agg(
            F.sum("count").alias("sample_count"),
            F.collect_list(F.struct(*_SLAB_FIELDS)).alias("slabs"),
        )
        .join(
            find_profiles_with_min_distinct(packed, "alt_temp", min_altitudes),
            list(PROFILE_KEY),
        )
        .select(*PROFILE_KEY, "sample_count", fit_batch("slabs").alias("fit"))
        .select(*PROFILE_KEY, "sample_count", "fit.*")
    )


def _aggregate_slabs(points: DataFrame) -> DataFrame:
    """Compute each profile's sample moments in altitude bins (slabs) about one metre thick.

    Over one metre the curve is linear to within 1e-6 K. Samples therefore keep equal weight, while
    the data a task holds per profile is bounded by its altitude range rather than its sample count.
    """
    count = F.count("*")
    return points.groupBy(*PROFILE_KEY, F.rint(F.col("height") * _SLABS_PER_KM)).agg(
        count.alias("count"),
        *[F.avg(name).alias(name) for name in ("height", "temp")],
        (F.var_pop("height") * count).alias("height_m2"),
        (F.covar_pop("height", "temp") * count).alias("comoment"),
        (F.var_pop("temp") * count).alias("temp_m2"),
    )


class _ProfileBatch:
    """The slabs of a batch of profiles, stored in flat arrays for vectorised fitting."""

    def __init__(self, profiles: pa.ListArray) -> None:
        self._lengths = profiles.value_lengths().to_numpy()
        self._starts = np.cumsum(self._lengths) - self._lengths
        count, height, temp, self._height_m2, self._comoment, temp_m2 = (
            field.to_numpy() for field in profiles.flatten().flatten()
        )
        self._weight = count.astype(np.float64)
        self.sample_count = self._total(self._weight)
        self.lowest = np.minimum.reduceat(height, self._starts)
        self._height = height - self._each(self.lowest)
        self._mean_temp = self._mean(temp)
        self._temp = temp - self._each(self._mean_temp)
        self._scatter = self._total(temp_m2)

    def fit(self, rise_km: np.ndarray) -> _FitResult:
        decay = np.exp(self._height * self._each(-1 / rise_km))
        mean_decay = self._mean(decay)
        centred = decay - self._each(mean_decay)
        # Linearise the curve within each slab using its slope, -decay / rise_km.
        within_sxx = self._total(decay * decay * self._height_m2) / rise_km**2
        within_sxy = -self._total(decay * self._comoment) / rise_km
        sxx = self._total(self._weight * centred * centred) + within_sxx
        sxy = self._total(self._weight * centred * self._temp) + within_sxy
        can_fit_decay = (sxx > 0) & (self.lowest <= _MAX_E_FOLDINGS * rise_km)
        coef = np.divide(sxy, sxx, out=np.zeros_like(sxy), where=can_fit_decay)

        residual = self._temp - self._each(coef) * centred
        within_sse = np.maximum(
            self._scatter - 2 * coef * within_sxy + coef**2 * within_sxx, 0
        )
        squared_error = self._total(self._weight * residual * residual) + within_sse
        return _FitResult(squared_error, self._mean_temp - coef * mean_decay, -coef)

    def _each(self, per_profile: np.ndarray) -> np.ndarray:
        return np.repeat(per_profile, self._lengths)

    def _total(self, per_slab: np.ndarray) -> np.ndarray:
        return np.add.reduceat(per_slab, self._starts)

    def _mean(self, per_slab: np.ndarray) -> np.ndarray:
        return self._total(self._weight * per_slab) / self.sample_count


def _fit_profiles(slabs: pa.ListArray, rise_range: tuple[float, float]) -> pa.Array:
    profiles = _ProfileBatch(slabs)
    rise_km = _find_best_rise(profiles, rise_range, len(slabs))
    fit = profiles.fit(rise_km)
    t_base = fit.t_top - fit.deficit * np.exp(
        np.minimum(profiles.lowest / rise_km, _MAX_E_FOLDINGS)
    )
    rmse = np.sqrt(fit.squared_error / profiles.sample_count)
    return pa.StructArray.from_arrays(
        [fit.t_top, t_base, rise_km, rmse], ["t_top", "t_base", "rise_km", "rmse"]
    )


def _find_best_rise(
    profiles: _ProfileBatch, rise_range: tuple[float, float], num_profiles: int
) -> np.ndarray:
    """Grid-search the range, which may have several minima, then refine by golden-section search."""
    grid = np.geomspace(*rise_range, _COARSE_GRID_POINTS)
    errors = np.array(
        [
            profiles.fit(np.full(num_profiles, candidate)).squared_error
            for candidate in grid
        ]
    )
    min_error = errors.min(axis=0)
    best_idx = errors.argmin(axis=0)
    low, best, high = (grid.take(best_idx + step, mode="clip") for step in (-1, 0, 1))
    for _ in range(_REFINEMENT_ITERATIONS):
        candidate = best + _GOLDEN_SECTION * (
            np.where(high - best > best - low, high, low) - best
        )
        error = profiles.fit(candidate).squared_error
        best, worse = np.where(error < min_error, (candidate, best), (best, candidate))
        min_error = np.minimum(error, min_error)
        low, high = np.where(worse < best, (worse, high), (low, worse))
    return best
