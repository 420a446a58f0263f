"""Test sigma clipping, curve fits and spectra against brute-force results and synthetic data."""

import numpy as np
import pytest

from limbwise.plans.mean_profiles import clipped_mean_profile
from limbwise.plans.profiles import exosphere_temperature_fit, temperature_from_density
from limbwise.plans.waves import longitude_wave_fit, vertical_wave_spectra
from tests.support.compare import assert_same_rows
from tests.support.tables import profile, read_samples_as_pandas, with_bin, write_tables


def rising_curve(
    altitudes: np.ndarray, t_top: float, t_base: float, rise_km: float
) -> np.ndarray:
    return t_top - (t_top - t_base) * np.exp(-(altitudes - 120) / rise_km)


def least_squares(design: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, float]:
    coefficients, *_ = np.linalg.lstsq(design, values)
    return coefficients, np.sqrt(np.mean((design @ coefficients - values) ** 2))


def test_sigma_clipping_matches_reference_loop(spark, source):
    samples = with_bin(
        read_samples_as_pandas(source).dropna(subset="temp"), np.arange(95, 230, 2)
    )
    expected = []
    for (leg, bin_index), temps in samples.groupby(["leg", "bin"])["temp"]:
        inliers, iterations = temps, 0
        while (
            is_outlier := (inliers - inliers.mean()).abs() > 3 * inliers.std()
        ).any():
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        stats = iterations, len(inliers), inliers.mean(), inliers.std()
        expected.append((leg, bin_index, 96.0 + 2 * bin_index, len(temps), *stats))
    assert_same_rows(clipped_mean_profile(spark, source), expected)


@pytest.mark.usefixtures("any_limits")
def test_sigma_clipping_removes_outliers_iteratively_and_keeps_constant_values(
    spark, tmp_path
):
    temps = [0.1] * 30 + [10.0**power for power in range(2, 28, 2)]
    source = write_tables(tmp_path, samples=profile(1, alt_temp=96.0, temp=temps))
    result = clipped_mean_profile(spark, source).select(
        "rounds", "kept_count", "kept_mean"
    )
    assert_same_rows(result, [(13, 30, 0.1)])


def test_exosphere_fit_is_no_worse_than_grid_search(spark, source):
    samples = read_samples_as_pandas(source, distinct=True).dropna(subset="temp")
    upper_profiles = samples.query("alt_temp >= 120").groupby(["orbit", "leg"])
    profiles = {
        key: rows for key, rows in upper_profiles if rows["alt_temp"].nunique() >= 10
    }
    fits = exosphere_temperature_fit(spark, source).collect()
    assert {(fit.orbit, fit.leg) for fit in fits} == set(profiles)
    for fit in fits:
        altitudes, temps = (
            profiles[fit.orbit, fit.leg][["alt_temp", "temp"]].to_numpy().T
        )
        residuals = temps - rising_curve(altitudes, fit.t_top, fit.t_base, fit.rise_km)
        decays = np.exp(
            (altitudes.min() - altitudes) / np.geomspace(5, 100, 150)[:, None]
        )
        best_rmse = min(
            least_squares(np.vander(decay, 2), temps)[1] for decay in decays
        )
        assert fit.sample_count == len(temps) and 5 <= fit.rise_km <= 100
        assert fit.rmse == pytest.approx(np.sqrt(np.mean(residuals**2)), rel=1e-8)
        assert fit.rmse <= best_rmse * (1 + 1e-6)


@pytest.mark.usefixtures("any_limits")
@pytest.mark.parametrize("step_km", [2, 3e-4])
def test_exosphere_fit_recovers_known_parameters_at_any_sample_spacing(
    spark, tmp_path, step_km
):
    altitudes = np.concatenate(
        [start + step_km * np.arange(10) for start in (121, 140, 170, 200)]
    )
    temps = rising_curve(altitudes, 250, 130, 17.3)
    rows = profile(1, alt_temp=altitudes.tolist(), temp=temps.tolist())
    rows += profile(2, alt_temp=altitudes.tolist(), temp=180.0)
    source = write_tables(tmp_path, samples=rows)
    rising, flat = sorted(exosphere_temperature_fit(spark, source).collect())
    assert (rising.t_top, rising.t_base, rising.rise_km) == pytest.approx(
        (250, 130, 17.3)
    )
    assert (flat.t_top, flat.t_base) == pytest.approx((180, 180))
    assert rising.rmse < 1e-6 and flat.rmse < 1e-6


def test_exosphere_fit_is_finite_far_above_base_altitude(spark, tmp_path):
    offsets_km = np.arange(0.0, 100, 5)
    rising_temps = (250 - 90 * np.exp(-offsets_km / 30)).tolist()
    rows = profile(1, alt_temp=(4000 + offsets_km).tolist(), temp=180.0)
    rows += profile(2, alt_temp=(4000 + offsets_km).tolist(), temp=rising_temps)
    rows += profile(3, alt_temp=(150_000 + offsets_km).tolist(), temp=rising_temps)
    fits = sorted(
        exosphere_temperature_fit(spark, write_tables(tmp_path, samples=rows)).collect()
    )
    assert np.isfinite([fit[2:] for fit in fits]).all()
    assert (fits[0].t_top, fits[0].t_base) == (180, 180)
    assert rising_curve(4000 + offsets_km, *fits[1][3:6]) == pytest.approx(rising_temps)


def test_longitude_wave_fit_matches_numpy_least_squares(spark, source):
    samples = with_bin(
        read_samples_as_pandas(source).dropna(subset="temp"), np.arange(100, 200, 3)
    )
    samples = with_bin(samples, np.linspace(0, 360, 11), "lon", "sector")
    wavenumbers, expected = np.arange(1, 4), []
    for key, rows in samples.groupby(["leg", "bin"]):
        if rows["sector"].nunique() >= 8:
            angles = np.radians(rows[["lon"]].to_numpy()) * wavenumbers
            design = np.column_stack(
                [np.ones(len(rows)), np.cos(angles), np.sin(angles)]
            )
            coefficients, rmse = least_squares(design, rows["temp"].to_numpy())
            harmonics = coefficients[1:4] + 1j * coefficients[4:]
            crests = np.angle(harmonics, deg=True) % 360 / wavenumbers
            expected.append(
                (*key, len(rows), coefficients[0], *np.abs(harmonics), *crests, rmse)
            )
    assert_same_rows(longitude_wave_fit(spark, source), expected)


def test_longitude_wave_fit_recovers_known_tide_with_skewed_longitudes(spark, tmp_path):
    longitudes = np.concatenate([np.arange(5.0, 360, 30), np.full(20_000, 77.7)])
    angles = np.radians(longitudes)
    temps = 180 + 12 * np.cos(2 * (angles - np.radians(100))) + 5 * np.cos(3 * angles)
    rows = profile(1, alt_temp=101.0, lon=longitudes.tolist(), temp=temps.tolist())
    fit = longitude_wave_fit(spark, write_tables(tmp_path, samples=rows))
    assert_same_rows(
        fit, [("i", 0, len(rows), 180.0, 0.0, 12.0, 5.0, None, 100.0, 0.0, 0.0)]
    )


@pytest.mark.usefixtures("any_limits")
def test_spectrum_recovers_wavelength_and_variance_of_synthetic_wave(spark, tmp_path):
    def make_scans(
        orbit: int, lat: float, phases: range, altitudes: np.ndarray
    ) -> list[dict]:
        waves = [0.05 * np.sin(2 * np.pi * altitudes / 10 + phase) for phase in phases]
        temps = np.concatenate([(altitudes + 20) * (1 + wave) for wave in waves])
        tiled_altitudes = np.tile(altitudes, len(phases))
        return profile(
            orbit, alt_temp=tiled_altitudes.tolist(), temp=temps.tolist(), lat=lat
        )

    full_range = np.arange(110.0, 190)
    spiked = make_scans(3, 10.0, range(1), full_range)
    spiked[40]["temp"] = 900.0
    too_short = make_scans(4, 10.0, range(1), full_range[:60])
    too_sparse = make_scans(5, 10.0, range(1), full_range[::7])
    rows = make_scans(1, 10.0, range(6), full_range) + make_scans(
        2, 20.0, range(1), full_range[::-1]
    )
    rows += make_scans(6, None, range(1), full_range) + profile(
        7, alt_temp=full_range.tolist()
    )
    source = write_tables(tmp_path, samples=rows + spiked + too_short + too_sparse)

    spectrum = vertical_wave_spectra(spark, source, output=f"{tmp_path}/excluded")
    excluded = spark.read.parquet(f"{tmp_path}/excluded").select("orbit", "reason")
    reasons = ["spike", "too_short", "too_sparse", "no_latitude", "no_temperature"]
    assert_same_rows(excluded, enumerate(reasons, 3))
    spectrum = spectrum.toPandas().set_index("wavelength_km")
    assert spectrum["power_mean"].idxmax() == 10
    assert spectrum["power_mean"].sum() / 60 == pytest.approx(0.05**2 / 2, rel=0.02)
    assert spectrum.loc[10, ["lat_mid", "profile_count", "scan_count"]].tolist() == [
        15,
        2,
        7,
    ]


def test_density_retrieval_recovers_isothermal_temperature(spark, tmp_path):
    altitudes = np.arange(120, 200, 0.1)
    potential = -6.67408e-11 * 6.4171e23 / (3_396_200 + 1000 * altitudes)
    densities = np.exp(
        -(potential - potential[0]) * 28 * 1.66053904e-27 / (1.38064852e-23 * 170)
    )
    rows = profile(1, alt_den=altitudes.tolist(), density=densities.tolist())
    source = write_tables(tmp_path, samples=rows)
    retrieved = temperature_from_density(
        spark, source, top_temperature=170, molecular_mass=28
    )
    assert retrieved.toPandas()["temp_retrieved"].to_numpy() == pytest.approx(
        170, rel=1e-5
    )
