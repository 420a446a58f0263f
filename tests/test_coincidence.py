"""Test that nearest-neighbour search is exact for dense clusters, ties and longitude wraparound."""

import numpy as np
import pytest

from limbwise.plans.profiles import coincident_profiles
from limbwise.plans.profiles_sql import COINCIDENT_PROFILES
from tests.support.compare import assert_same_rows, run_sql
from tests.support.tables import profile, write_tables


def test_handles_thresholds_ties_and_longitude_wraparound(spark, tmp_path):
    points = [
        (1, "i", 0.0, 359.9, 0.0),
        (1, "o", 0.0, 359.9, 0.0),
        (3, "i", 0.0, 0.1, 90_000.0),
        (2, "o", 0.0, -359.9, -90_000.0),
        (4, "i", 0.0, 0.1, 180_000.5),
        (5, "i", 90.0, 10.0, 0.0),
        (6, "i", 90.0, 200.0, 5.0),
    ]
    rows = [
        profile(*key, lat=lat, lon=lon, unixtime=time)[0]
        for *key, lat, lon, time in points
    ]
    distance_km = 3396.2 * np.radians(0.2)
    assert_same_rows(
        coincident_profiles(spark, write_tables(tmp_path, samples=rows)),
        [
            (1, "i", 2, "o", distance_km, -90_000.0),
            (1, "o", 2, "o", distance_km, -90_000.0),
            (2, "o", 1, "i", distance_km, 90_000.0),
            (3, "i", 1, "i", distance_km, -90_000.0),
            (5, "i", 6, "i", 0.0, 5.0),
            (6, "i", 5, "i", 0.0, -5.0),
        ],
    )


def test_large_colocated_cluster_avoids_all_pairs_comparison(spark, tmp_path):
    constant_cols = ["'i' AS leg", "0L AS level", "20D AS lat", "30D AS lon"]
    df = spark.range(200_000).selectExpr(
        "id AS orbit", *constant_cols, "id * 0.4D AS unixtime"
    )
    df.write.parquet(f"{tmp_path}/samples.parquet")
    match_counts = (
        coincident_profiles(spark, str(tmp_path)).groupBy("match_orbit").count()
    )
    assert_same_rows(match_counts, [(0, 199_999), (1, 1)])


@pytest.mark.parametrize(
    "in_time_order", [False, True], ids=["random orbits", "orbits by time"]
)
def test_matches_brute_force_search_at_varying_densities(
    spark, tmp_path, request, in_time_order
):
    if in_time_order:
        request.getfixturevalue("tiny_limits")
    rng, count = np.random.default_rng(4), 1500
    spread = rng.choice([0, 0, 1e-5, 1e-3, 0.5, 40], count)
    lats = (20 + spread * rng.normal(size=count)).clip(-90, 90)
    lons = 359 + spread * rng.normal(size=count)
    times = np.sort(
        rng.uniform(0, 400_000, count) * rng.choice([0, 1], count, p=[0.2, 0.8])
    )
    profile_ids = np.arange(count) if in_time_order else rng.permutation(count)
    rows = [
        profile(
            int(profile_id) // 2, "io"[profile_id % 2], lat=lat, lon=lon, unixtime=time
        )[0]
        for profile_id, lat, lon, time in zip(profile_ids, lats, lons, times)
    ]
    source = write_tables(tmp_path, samples=rows)
    expected = run_sql(COINCIDENT_PROFILES, source).to_pandas().itertuples(index=False)
    assert_same_rows(coincident_profiles(spark, source), expected, tolerance=1e-7)
