"""Vertical wavenumber spectra of relative temperature perturbations."""

import numpy as np
import pandas as pd
from numpy.polynomial import legendre
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limbwise.functions.axes import Axis
from limbwise.operators.binning import assign_bins
from limbwise.operators.levels import with_chunk_index
from limbwise.operators.regrid import interpolate
from limbwise.operators.scans import SCAN_KEY, with_scans
from limbwise.schema import PROFILE_KEY
from limbwise.storage.workspace import stage

_BACKGROUND_DEGREE = 3


def compute_scan_spectra(
    samples: DataFrame,
    grid: range,
    latitude: Axis,
    max_perturbation: float,
    min_sampling: float,
) -> DataFrame:
    """Return each scan with its mean ``lat`` and either a ``spectrum`` or an exclusion ``reason``.

    The scan is interpolated onto the grid and divided by a cubic background fit. The spectrum is
    the one-sided, Hann-tapered power spectral density of the relative perturbations, per cycle/km.
    The exclusion reasons are:

    ``no_temperature``  the profile has no positive temperature with an altitude, and so no scan
    ``too_short``       the scan does not cover the grid
    ``too_sparse``      the scan has fewer than ``min_sampling`` samples per grid altitude
    ``spike``           a relative perturbation exceeds ``max_perturbation``
    ``no_latitude``     the scan does not fall in any ``latitude`` bin
    """
    if len(grid) <= 2 * (_BACKGROUND_DEGREE + 1):
        raise ValueError(f"a grid of {len(grid)} altitudes is too short for a spectrum")
    points = stage(with_scans(samples.where(F.col("temp") > 0), ["temp", "lat"]))
    in_grid_range = F.col("alt_temp").between(grid[0], grid[-1])
    scans = points.groupBy(*SCAN_KEY).agg(
        F.count_if(in_grid_range).alias("samples"),
        F.avg(F.when(in_grid_range, F.col("lat"))).alias("lat"),
    )
    curves = with_chunk_index(points).withColumnsRenamed(
        {"alt_temp": "altitude", "temp": "value"}
    )
    spectrum = _spectrum(F.col("nodes.value"), grid, max_perturbation)
    spectra = (
        interpolate(curves, SCAN_KEY, grid)
        .groupBy(*SCAN_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("alt", "value"))).alias("nodes"))
        .where(F.size("nodes") == len(grid))
        .select(*SCAN_KEY, spectrum.alias("spectrum"), F.lit(True).alias("covers"))
    )
    reason = (
        F.when(F.isnull("scan"), "no_temperature")
        .when(F.isnull("covers"), "too_short")
        .when(F.col("samples") < min_sampling * len(grid), "too_sparse")
        .when(F.isnull("spectrum"), "spike")
        .when(latitude.index().isNull(), "no_latitude")
    )
    return (
        samples.select(*PROFILE_KEY)
        .distinct()
        .join(scans.join(spectra, list(SCAN_KEY), "left"), list(PROFILE_KEY), "left")
        .select(*SCAN_KEY, "lat", "spectrum", reason.alias("reason"))
    )


def average_spectra(spectra: DataFrame, grid: range, latitude: Axis) -> DataFrame:
    """Average spectra by leg and latitude band, weighting profiles (not scans) equally."""
    wavelength = F.lit(float(len(grid) * grid.step)) / F.col("harmonic")
    return (
        assign_bins(spectra.where(F.isnull("reason")), lat_bin=latitude)
        .select(
            *PROFILE_KEY, "lat_bin", F.posexplode("spectrum").alias("harmonic", "power")
        )
        .withColumn("harmonic", F.col("harmonic") + 1)
        .groupBy(*PROFILE_KEY, "lat_bin", "harmonic")
        .agg(F.count("*").alias("scans"), F.avg("power").alias("power"))
        .groupBy(
            "leg",
            "lat_bin",
            latitude.bins.midpoint("lat_bin").alias("lat_mid"),
            "harmonic",
            (1 / wavelength).alias("wavenumber"),
            wavelength.alias("wavelength_km"),
        )
        .agg(
            F.count("*").alias("profile_count"),
            F.sum("scans").alias("scan_count"),
            F.avg("power").alias("power_mean"),
            F.stddev_samp("power").alias("power_std"),
        )
    )


def _spectrum(temperatures: Column, grid: range, max_perturbation: float) -> Column:
    size = len(grid)
    basis, _ = np.linalg.qr(
        legendre.legvander(np.linspace(-1, 1, size), _BACKGROUND_DEGREE)
    )
    taper = np.sin(np.pi * (np.arange(size) + 0.5) / size) ** 2
    harmonics = np.arange(1, size // 2 + 1)
    scale = np.where(2 * harmonics == size, 1, 2) * grid.step / (taper @ taper)

    @F.pandas_udf("array<double>")
    def power_density(scans: pd.Series) -> pd.Series:
        values = np.stack(scans.to_numpy())
        perturbations = values / (values @ basis @ basis.T) - 1
        power = np.abs(np.fft.rfft(perturbations * taper)[:, harmonics]) ** 2 * scale
        spike_mask = ~(np.abs(perturbations).max(axis=1) <= max_perturbation)
        return pd.Series(
            [None if has_spike else row for has_spike, row in zip(spike_mask, power)]
        )

    return power_density(temperatures)
