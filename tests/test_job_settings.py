"""Test jobs and their settings on inputs small enough to verify by hand."""

import pytest
from pyspark.sql import functions as F

from limbwise.catalogue import all_jobs
from limbwise.functions.axes import Axis, altitude_axis
from limbwise.functions.bins import LinearBins
from limbwise.operators.grids import GridLayout
from limbwise.operators.selection import around_orbit
from limbwise.operators.summaries import join_summaries
from limbwise.plans import (
    cross_sections,
    extracts,
    figures,
    mean_profiles,
    stability,
    windows,
)
from limbwise.plans.profiles import profile_scans
from tests.support.compare import assert_same_rows
from tests.support.tables import MARCH_2015, profile, write_tables

TEN_KM_AXIS = altitude_axis(100, 200, 10)


@pytest.fixture(scope="module")
def gappy_orbits(tmp_path_factory) -> str:
    rows = [
        *profile(
            10, "o", alt_temp=105.0, temp=100.0, lat=1.0, lst=6.0, unixtime=MARCH_2015
        ),
        *profile(12, "o", alt_temp=[105.0, 115.0], temp=[110.0, 200.0]),
        *profile(30, "o", alt_temp=105.0, temp=130.0),
        *profile(11, "i", alt_temp=105.0, temp=999.0),
    ]
    return write_tables(tmp_path_factory.mktemp("gappy"), samples=rows)


@pytest.mark.parametrize(("first_anchors", "rows"), [(None, 5), (2, 4)])
def test_sliding_windows_use_orbit_range_not_orbit_count(
    spark, gappy_orbits, first_anchors, rows
):
    settings = {
        "leg": "o",
        "axis": TEN_KM_AXIS,
        "min_count": 1,
        "first_anchors": first_anchors,
    }
    profiles = windows.sliding_window_profiles(spark, gappy_orbits, **settings)
    expected = [
        (10, 0, 105.0),
        (10, 1, 200.0),
        (12, 0, 120.0),
        (12, 1, 200.0),
        (30, 0, 130.0),
    ]
    assert_same_rows(profiles.select("anchor", "bin", "temp_mean"), expected[:rows])


@pytest.mark.parametrize(
    ("centres", "width", "expected"),
    [
        ([20], 20, [(20, 1)]),
        ([20, 11], 23, [(20, 3), (11, 2)]),
        (20, 24, [(0, 1), (20, 3), (40, 1)]),
    ],
)
def test_centred_window_bounds_are_exclusive(
    spark, gappy_orbits, centres, width, expected
):
    settings = {
        "leg": "o",
        "centres": centres,
        "width": width,
        "axis": TEN_KM_AXIS,
        "min_count": 1,
    }
    profiles = windows.centred_window_profiles(spark, gappy_orbits, **settings)
    assert_same_rows(
        profiles.filter("bin = 0").select("centre", "temp_count"), expected
    )


def test_around_orbit_bounds_are_exclusive(spark):
    orbits = spark.range(1600, 1800).toDF("orbit").filter(around_orbit(1700, 50))
    assert orbits.agg(F.min("orbit"), F.max("orbit")).first() == (1676, 1724)


def test_full_join_of_summaries_keeps_unmatched_bins(spark):
    left = spark.createDataFrame([(0, 1.0), (1, 2.0)], ["bin", "mean"])
    right = spark.createDataFrame([(1, 3.0, 9)], ["bin", "mean", "count"])
    joined = join_summaries(left, right, ["bin"], ("_a", "_b"), how="full")
    assert joined.columns == ["bin", "mean_a", "mean_b", "count"]
    assert_same_rows(joined, [(0, 1.0, None, None), (1, 2.0, 3.0, 9)])


def test_leading_window_supports_custom_width(spark, gappy_orbits):
    settings = {"leg": "o", "width": 21, "axis": TEN_KM_AXIS, "min_count": 2}
    window = windows.leading_window_profile(spark, gappy_orbits, **settings)
    assert_same_rows(
        window.select("bin_mid", "first_orbit", "temp_count"), [(105.0, 10, 3)]
    )


def test_selection_jobs_apply_custom_settings(spark, gappy_orbits):
    settings = {"orbits": (10, 30), "columns": {"t": "temp"}}
    selected = extracts.select_orbit_range(spark, gappy_orbits, **settings)
    assert sorted(row.t for row in selected.collect()) == [110, 200]
    assert extracts.drop_incomplete(spark, gappy_orbits, required=["lat"]).count() == 1
    assert figures.coverage_points(spark, gappy_orbits, months=[(2015, 3)]).count() == 1


def test_bin_summary_supports_custom_axis(spark, gappy_orbits):
    latitude_axis = Axis("lat", LinearBins.stepped(0, 10, 4))
    summary = stability.bin_summary(spark, gappy_orbits, axis=latitude_axis)
    assert_same_rows(
        summary.select("bin_mid", "temp_median", "n2_median"), [(2.0, 100.0, None)]
    )


def test_long_series_are_split_into_segments(spark, tmp_path):
    rows = profile(1, alt_temp=[5.0, 4.0, None, 3.0], temp=[None, 40.0, 0.0, 30.0])
    series = figures.profile_series(
        spark, write_tables(tmp_path, samples=rows), segment_points=2
    )
    expected = [(0, [3.0, 4.0], [30.0, 40.0]), (1, [5.0], [None])]
    assert_same_rows(series.select("segment", "alts", "temps"), expected)


def test_scans_split_on_jumps_and_reversals_but_not_repeated_altitudes(spark, tmp_path):
    rows = profile(1, alt_temp=[9.0, 8.0, 8.0, 7.0, 20.0, 19.0, 18.0, 20.0, 22.0])
    scans = profile_scans(spark, write_tables(tmp_path, samples=rows))
    expected = [(0, "down", 0, 3), (1, "down", 4, 6), (2, "up", 7, 8)]
    assert_same_rows(
        scans.select("scan", "direction", "first_level", "last_level"), expected
    )


@pytest.mark.usefixtures("any_limits")
def test_constant_altitude_samples_are_assigned_to_a_scan(spark, tmp_path):
    rows = profile(1, alt_temp=5.0) + profile(2, alt_temp=[5.0] * 3)
    rows += profile(3, alt_temp=[1.0, 1.0, 1.0, 2.0, *[3.0] * 30, 2.0, 1.0])
    scans = profile_scans(spark, write_tables(tmp_path, samples=rows))
    expected = [(1, "flat", 1), (2, "flat", 3), (3, "up", 33), (3, "down", 3)]
    assert_same_rows(scans.select("orbit", "direction", "sample_count"), expected)


def test_requested_windows_do_not_overflow_at_int64_limits(spark, tmp_path):
    orbits = [3 * 10**18, 2**63 - 1, -(2**63)]
    rows = [
        row
        for orbit in orbits
        for row in profile(orbit, alt_temp=101.0, temp=[1.0] * 6)
    ]
    requests = [
        {"window_id": window_id, "leg": "i", "centre": centre, "width": 5000}
        for window_id, centre in enumerate([*orbits, 2**63 - 2500, 2**63 - 2501])
    ]
    source = write_tables(tmp_path, samples=rows, orbit_windows=requests)
    result = windows.requested_window_profiles(spark, source).select(
        "window_id", "temp_count"
    )
    assert_same_rows(result, [(window_id, 6) for window_id in range(4)])


def test_cross_section_raises_on_fill_value_unless_altitude_range_is_set(
    spark, tmp_path
):
    rows = profile(
        1, lon=5.0, alt_temp=[-9.9e10, 103.8, 108.8], temp=[1.0, 200.0, 210.0]
    )
    source = write_tables(tmp_path, samples=rows)
    with pytest.raises(ValueError, match="-99000000000"):
        cross_sections.cross_section(spark, source)
    grid = cross_sections.cross_section(
        spark, source, layout=GridLayout(altitude_range=(100, 115))
    )
    # At 3500 km from the planet's centre g is 3.49618 m/s^2, and at 200 K cp is 733.98 J/(kg K).
    n2 = (10 / 5000 + 3.49618 / 733.98) * 3.49618 / 200
    assert grid.count() == 2 and grid.filter("y_bin = 0").first().n2 == pytest.approx(
        n2, rel=1e-5
    )


@pytest.mark.parametrize(
    ("altitudes", "expected"),
    [
        (
            [-9.9e10, 103.0, 108.0],
            [(None, 0), (19_800_000_020,) * 2, (None, 19_800_000_021)],
        ),
        (
            [0.0, 1e15, 1e15 + 1, 1e30],
            [(None, 0), (2 * 10**14 - 1,) * 2, *[(None, None)] * 2],
        ),
        ([-1.7e308, 100.0, 1.7e308], [(None, 0), (None, None), (None, None)]),
    ],
)
def test_bin_labels_treat_fill_values_as_regular_values(
    spark, tmp_path, altitudes, expected
):
    source = write_tables(tmp_path, samples=profile(1, alt_temp=altitudes))
    labels = extracts.data_bin_labels(spark, source).orderBy("level")
    assert labels.select("alt_bin", "covering_bin").collect() == expected


def test_density_can_be_binned_by_density_altitude(spark, tmp_path):
    source = write_tables(
        tmp_path, samples=profile(1, alt_den=[101.0, 103.0], density=[2.0, 4.0])
    )
    settings = {
        "axis": Axis("alt_den", TEN_KM_AXIS.bins),
        "value": "density",
        "altitude": "alt_den",
    }
    summary = mean_profiles.complete_binned_profile(spark, source, **settings)
    non_empty_bins = summary.select(
        "density_mean", "alt_mean", "standard_error"
    ).dropna()
    assert_same_rows(non_empty_bins, [(3.0, 102.0, 1.0)])


def test_profile_series_filters_by_orbit_and_month(spark, gappy_orbits):
    series = figures.profile_series(
        spark, gappy_orbits, orbits=(9, 12), months=[(2015, 3)]
    )
    assert [row.orbit for row in series.collect()] == [10]


def test_vertical_bins_span_selected_orbits_including_incomplete_samples(
    spark, tmp_path
):
    rows = profile(700, alt_temp=0.0) + profile(701, alt_temp=[101.0, 120.0])
    rows += profile(702, alt_temp=[103.0, 104.5], temp=150.0, lon=200.0)
    layout = GridLayout(x_bins=2, altitude_step=3, orbits=(700, 1000))
    source = write_tables(tmp_path, samples=rows)
    grid = cross_sections.cross_section(spark, source, layout=layout)
    assert_same_rows(grid.select("x_mid", "y_mid"), [(270.0, 102.5), (270.0, 105.5)])
    counts = figures.pivot_grid(spark, source, layout=layout, statistic="temp_count")
    assert_same_rows(counts, [(1, 270.0, 1, 1, None, None, None, None)])


def test_unbinned_longitudes_contribute_only_to_overall_std(spark, tmp_path):
    rows = profile(1, alt_temp=[100.0, 110.0])
    rows += profile(
        2, alt_temp=102.0, lon=[0.0, 10.0, 20.0], temp=[100.0, 110.0, 150.0]
    )
    spread = cross_sections.excess_spread(spark, write_tables(tmp_path, samples=rows))
    assert_same_rows(spread, [(0, 102.5, 700**0.5, 1, 800**0.5, 700**0.5 - 800**0.5)])


def test_sza_cross_section_matches_subset_of_solar_axes_result(spark, mission):
    sza_only = cross_sections.cross_section(spark, mission, layout=GridLayout(x="sza"))
    combined = cross_sections.cross_section_solar_axes(spark, mission)
    assert_same_rows(
        sza_only.drop("x_mid", "y_mid"),
        combined.filter("x_axis = 'sza'").drop("x_axis"),
    )


@pytest.mark.parametrize(
    "setting",
    [
        {"x": "alt"},
        {"y": "lat"},
        {"x_bins": 0},
        {"altitude_step": -5},
        {"pressure_bins": 0},
    ],
)
def test_grid_layout_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        GridLayout(**setting)


@pytest.mark.parametrize(
    "name",
    [
        "approx_bin_quantiles",
        "approx_cell_profiles",
        "approx_yearly_medians",
        "bootstrap_mean_error",
        "instability_model",
        "monthly_survey",
        "profile_clusters",
        "profile_modes",
        "sample_profiles_per_month",
        "stability_report",
        "temperature_model",
        "vertical_wave_spectra",
    ],
)
def test_empty_input_returns_empty_result(spark, empty_mission, name):
    assert all_jobs()[name](spark, empty_mission).collect() == []
