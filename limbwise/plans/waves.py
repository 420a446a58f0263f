"""Wave analysis jobs: temperature perturbations, wave energy, spectra and tides."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limbwise.functions.axes import (
    ALTITUDE_3KM,
    LATITUDE,
    WAVE_ALTITUDE,
    Axis,
    horizontal_axis,
)
from limbwise.models.longitude_waves import fit_longitude_waves
from limbwise.operators.binning import assign_bins
from limbwise.operators.perturbations import (
    compute_bin_perturbations,
    compute_local_perturbations,
    top_perturbations_per_bin,
    with_wave_energy,
)
from limbwise.operators.selection import all_not_null
from limbwise.operators.spectra import average_spectra, compute_scan_spectra
from limbwise.operators.summaries import compute_mean_profile, filter_by_min_count
from limbwise.schema import SAMPLE_KEY
from limbwise.sources.tables import read_profiles, read_samples
from limbwise.storage.outputs import publish
from limbwise.storage.workspace import stage

_LOG = logging.getLogger(__name__)


def relative_perturbation(
    spark: SparkSession,
    source: str,
    *,
    axis: Axis = WAVE_ALTITUDE,
    orbits: tuple[int, int] | None = None,
    months: Sequence[tuple[int, int]] = (),
) -> DataFrame:
    """Compute each sample's relative deviation from the mean temperature of its altitude bin.

    The ``orbits`` and ``months`` filters are applied before the means are computed.
    """
    return compute_bin_perturbations(read_profiles(spark, source, orbits, months), axis)


def extreme_perturbations(
    spark: SparkSession, source: str, *, axis: Axis = WAVE_ALTITUDE, count: int = 10
) -> DataFrame:
    """Return the top ``count`` samples per altitude bin, ranked by perturbation magnitude."""
    top_samples = top_perturbations_per_bin(
        compute_bin_perturbations(read_profiles(spark, source), axis), count
    )
    return top_samples.select("bin", "place", *SAMPLE_KEY, "temp", "perturbation")


def local_perturbations(
    spark: SparkSession,
    source: str,
    *,
    width: int = 50,
    axis: Axis = ALTITUDE_3KM,
    min_count: int = 6,
) -> DataFrame:
    """Compute each sample's relative deviation from the mean profile of the surrounding orbits."""
    perturbations = compute_local_perturbations(
        read_profiles(spark, source), axis, width
    )
    return perturbations.filter(F.col("background_count") >= min_count)


def wave_energy(
    spark: SparkSession, source: str, *, axis: Axis = ALTITUDE_3KM, min_count: int = 6
) -> DataFrame:
    """Compute wave potential energy by latitude and altitude from relative spread and stability."""
    samples = assign_bins(
        read_samples(spark, source).filter(all_not_null("temp")), lat_bin=LATITUDE
    )
    profiles = filter_by_min_count(
        compute_mean_profile(samples, axis, by=["lat_bin"]), min_count
    )
    return with_wave_energy(profiles.drop("bin_mid"), by=["lat_bin"])


def vertical_wave_spectra(
    spark: SparkSession,
    source: str,
    *,
    grid: range = range(120, 180, 2),
    lat_bins: int = 6,
    max_perturbation: float = 0.5,
    min_sampling: float = 2 / 3,
    output: str | None = None,
) -> DataFrame:
    """Compute mean vertical wavenumber spectra of relative perturbations by leg and latitude band.

    Each scan that covers the altitude ``grid`` (in km) produces one spectrum. Wavenumbers are in
    cycles per km, and each spectrum integrates to the variance of the perturbation. Excluded scans
    are written to ``output`` with the exclusion reason, and the counts per reason are logged.
    """
    samples = read_samples(spark, source)
    lat_axis = horizontal_axis("lat", lat_bins)
    spectra = stage(
        compute_scan_spectra(samples, grid, lat_axis, max_perturbation, min_sampling)
    )
    excluded_scans = publish(
        spectra.filter(all_not_null("reason")).drop("spectrum"), output
    )
    if counts_by_reason := dict(excluded_scans.groupBy("reason").count().collect()):
        _LOG.warning("scans without a spectrum, by reason: %s", counts_by_reason)
    return average_spectra(spectra, grid, lat_axis)


def longitude_wave_fit(
    spark: SparkSession,
    source: str,
    *,
    axis: Axis = ALTITUDE_3KM,
    waves: int = 3,
    min_lon_bins: int = 8,
) -> DataFrame:
    """Fit longitudinal tides per leg and altitude bin.

    Only groups with data in at least ``min_lon_bins`` of the ten longitude bins are fitted.
    """
    binned_samples = assign_bins(read_samples(spark, source), bin=axis)
    return fit_longitude_waves(binned_samples, ["leg", "bin"], waves, min_lon_bins)
