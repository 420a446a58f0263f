"""Test that larger tables add tasks rather than rows per task, regardless of compression ratio."""

import numpy as np
import pytest
from pyspark.sql import DataFrame

from limbwise.plans import figures, figures_sql, profiles, profiles_sql
from tests.support.compare import assert_matches_sql
from tests.support.tables import profile, write_tables

LEVELS, PROFILES, ROWS_PER_TASK = 10, 600, 400


@pytest.fixture(scope="module")
def many_profiles(tmp_path_factory) -> str:
    """Write synthetic profiles whose levels all lie on the same grid altitudes."""
    steps = np.arange(float(LEVELS))
    coords = {
        "alt_temp": 100 + 2 * steps,
        "alt_den": 100 + 2 * steps,
        "lat": 1.0,
        "lon": 2.0,
    }
    rows = [
        row
        for orbit in range(PROFILES)
        for row in profile(
            orbit, temp=150 + orbit % 7 + steps, density=0.8**steps, **coords
        )
    ]
    return write_tables(tmp_path_factory.mktemp("many"), samples=rows)


@pytest.fixture(
    params=["distinct altitudes", "a crowded altitude", "a much copied row"]
)
def long_profile(request, tmp_path, configure) -> str:
    """Write one synthetic profile that spans many tasks and contains duplicate rows."""
    configure("spark.limbwise.maxGroupRows", ROWS_PER_TASK // 4)
    configure("spark.limbwise.stretchLevels", ROWS_PER_TASK // 8)
    steps = np.arange(float(LEVELS * PROFILES))
    altitudes = 100 + steps / 64
    if request.param == "a crowded altitude":
        altitudes[::3] = 150
    coords = {"alt_temp": altitudes, "alt_den": altitudes, "lat": 1.0, "lon": 2.0}
    rows = profile(1, temp=steps, density=0.999**steps, **coords)
    rows += rows[::50]
    if request.param == "a much copied row":
        rows += [rows[7]] * (5 * ROWS_PER_TASK)
    return write_tables(tmp_path, samples=rows)


@pytest.fixture(autouse=True)
def small_tasks(configure) -> None:
    configure("spark.limbwise.taskRows", ROWS_PER_TASK)


def max_partition_rows(df: DataFrame) -> int:
    return max(df.rdd.glom().map(len).collect())


def test_retrieval_bias_bounds_intermediate_partition_size(
    spark, many_profiles, monkeypatch
):
    partition_sizes = []
    original_compare = profiles.compare_with_delivered

    def compare_spy(retrieved, *args):
        partition_sizes.append(max_partition_rows(retrieved))
        return original_compare(retrieved, *args)

    monkeypatch.setattr(profiles, "compare_with_delivered", compare_spy)
    bias = profiles.retrieval_bias(spark, many_profiles)
    assert max(partition_sizes) < 1.5 * ROWS_PER_TASK
    assert_matches_sql(bias, profiles_sql.RETRIEVAL_BIAS, many_profiles)


def test_temperature_retrieval_bounds_partition_size_with_skewed_profiles(
    spark, tmp_path, configure
):
    configure("spark.limbwise.maxGroupRows", ROWS_PER_TASK // 4)
    lengths = [ROWS_PER_TASK, *[LEVELS] * PROFILES]
    rows = [
        row
        for orbit, length in enumerate(lengths)
        for row in profile(orbit, alt_den=np.linspace(100, 200, length), density=1e9)
    ]
    source = write_tables(tmp_path, samples=rows)
    retrieved = profiles.temperature_from_density(spark, source)
    assert max_partition_rows(retrieved) < 1.5 * ROWS_PER_TASK
    assert_matches_sql(retrieved, profiles_sql.TEMPERATURE_FROM_DENSITY, source)


def test_temperature_retrieval_bounds_partition_size_for_long_profile(
    spark, long_profile
):
    retrieved = profiles.temperature_from_density(spark, long_profile)
    assert max_partition_rows(retrieved) < 2 * ROWS_PER_TASK
    assert_matches_sql(retrieved, profiles_sql.TEMPERATURE_FROM_DENSITY, long_profile)


def test_regrid_profiles_bounds_partition_size(spark, many_profiles):
    regridded = profiles.regrid_profiles(spark, many_profiles)
    assert max_partition_rows(regridded) < ROWS_PER_TASK
    assert_matches_sql(regridded, profiles_sql.REGRID_PROFILES, many_profiles)


def test_profile_series_bounds_partition_size(spark, many_profiles):
    series = figures.profile_series(spark, many_profiles)
    assert LEVELS * max_partition_rows(series) < 1.5 * ROWS_PER_TASK
    assert_matches_sql(series, figures_sql.PROFILE_SERIES, many_profiles)


def test_ground_tracks_bounds_partition_size(spark, many_profiles):
    tracks = figures.ground_tracks(spark, many_profiles)
    assert max_partition_rows(tracks) < 1.5 * ROWS_PER_TASK
    assert_matches_sql(tracks, figures_sql.GROUND_TRACKS, many_profiles)


def test_profile_series_bounds_partition_size_for_long_profile(spark, long_profile):
    segments = figures.profile_series(spark, long_profile, segment_points=LEVELS)
    assert LEVELS * max_partition_rows(segments) < 2 * ROWS_PER_TASK
    series = figures.profile_series(spark, long_profile)
    assert_matches_sql(series, figures_sql.PROFILE_SERIES, long_profile)
    concatenated = [
        temp for row in segments.orderBy("segment").collect() for temp in row.temps
    ]
    assert concatenated == series.first().temps


def test_ground_tracks_bounds_partition_size_for_long_profile(spark, long_profile):
    track = figures.ground_tracks(spark, long_profile)
    assert 0 < max_partition_rows(track) < 2 * ROWS_PER_TASK
    assert_matches_sql(track, figures_sql.GROUND_TRACKS, long_profile)
