"""Estimate the uncertainty of a mean profile by resampling whole profiles.

Uses the Poisson bootstrap: each profile gets a Poisson(1) weight in each resample, the limiting
case of sampling with replacement. The weight is derived from a hash of the profile and the
resample, so tasks need no coordination and all resamples are computed in a single pass.
"""

import logging
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limbwise.functions.axes import Axis
from limbwise.operators.binning import assign_bins, with_midpoint
from limbwise.operators.levels import deduplicate_samples
from limbwise.operators.selection import all_not_null
from limbwise.schema import PROFILE_KEY
from limbwise.storage.workspace import materialize

_LOG = logging.getLogger(__name__)

# If one profile exceeds this share of a bin, the error mostly reflects resamples that omit it.
_MAX_PROFILE_SHARE = 0.5

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(20)])


def bootstrap_profile(
    samples: DataFrame, axis: Axis, resamples: int, seed: int
) -> DataFrame:
    """Compute each bin's mean temperature and its bootstrap standard error, ``mean_error``.

    Bins dominated by one of their profiles have an inflated error and are logged in a warning.
    """
    if resamples < 2:
        raise ValueError(f"a deviation needs at least two resamples, not {resamples}")
    binned = deduplicate_samples(
        assign_bins(samples.where(all_not_null("temp")), bin=axis), ["bin", "temp"]
    )
    bin_stats = materialize(
        binned.groupBy("bin", *PROFILE_KEY)
        .agg(F.count("*").alias("count"), F.sum("temp").alias("sum"))
        .groupBy("bin")
        .agg(
            F.count("*").alias("profile_count"),
            F.sum("count").alias("temp_count"),
            (F.sum("sum") / F.sum("count")).alias("temp_mean"),
            (F.max("count") / F.sum("count")).alias("top_share"),
        )
    )
    dominated = bin_stats.where(
        (F.col("top_share") > _MAX_PROFILE_SHARE) & (F.col("top_share") < 1)
    )
    if bins := sorted(row.bin for row in dominated.collect()):
        _LOG.warning(
            "one profile holds over half of bins %s, which inflates their error", bins
        )
    compute_totals = partial(
        _compute_weighted_totals, resamples=resamples, bin_count=axis.bins.count
    )
    standard_errors = (
        binned.select(
            F.xxhash64(F.lit(seed), *PROFILE_KEY).alias("profile"), "bin", "temp"
        )
        .mapInPandas(compute_totals, "resample int, bin int, count double, sum double")
        .groupBy("bin", "resample")
        .agg((F.sum("sum") / F.sum("count")).alias("mean"))
        .groupBy("bin")
        .agg(F.stddev_samp("mean").alias("mean_error"))
    )
    return with_midpoint(
        bin_stats.drop("top_share").join(standard_errors, "bin", "left"), axis
    )


def _compute_weighted_totals(
    batches: Iterator[pd.DataFrame], resamples: int, bin_count: int
) -> Iterator[pd.DataFrame]:
    counts, sums = np.zeros((2, resamples, bin_count))
    for batch in batches:
        profile_idx, profile_hashes = pd.factorize(batch["profile"].to_numpy())
        weights = _draw_poisson_weights(profile_hashes, resamples)
        flat_idx = profile_idx * bin_count + batch["bin"]
        shape = (len(profile_hashes), bin_count)
        counts += weights @ np.bincount(flat_idx, None, math.prod(shape)).reshape(shape)
        sums += weights @ np.bincount(
            flat_idx, batch["temp"], math.prod(shape)
        ).reshape(shape)
    nonzero = counts.nonzero()
    yield pd.DataFrame(
        {
            "resample": nonzero[0],
            "bin": nonzero[1],
            "count": counts[nonzero],
            "sum": sums[nonzero],
        }
    )


def _draw_poisson_weights(profile_hashes: np.ndarray, resamples: int) -> np.ndarray:
    """Draw a resamples x profiles matrix of Poisson(1) weights, seeding SplitMix64 per profile."""
    steps = np.arange(1, resamples + 1, dtype=np.uint64)[:, None]
    bits = profile_hashes.astype(np.uint64) + steps * np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
    return np.searchsorted(_POISSON_CDF, (bits ^ bits >> 31) / 2.0**64).astype(
        np.float64
    )
