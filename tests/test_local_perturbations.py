"""Test local backgrounds on synthetic data: shuffle volume, and irregular and long profiles."""

from statistics import fmean

import pytest

from limbwise.plans.waves import local_perturbations
from limbwise.plans.waves_sql import LOCAL_PERTURBATIONS
from limbwise.settings import MAX_BROADCAST_ROWS, CHUNK_LEVELS
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.tables import profile, write_tables


def test_short_profiles_use_one_window_and_no_join(
    spark, tmp_path, configure, stage_total
):
    configure(MAX_BROADCAST_ROWS.key, 100)
    altitudes = range(101, 199, 3)
    rows = [
        row
        for k in range(900, 1100)
        for row in profile(k, alt_temp=altitudes, temp=k % 7 + 9)
    ]
    source = write_tables(tmp_path, samples=rows)
    assert_matches_sql(local_perturbations(spark, source), LOCAL_PERTURBATIONS, source)
    assert stage_total("shuffleWriteRecords") < 1.5 * len(rows)
    assert stage_total("inputRecords") < 1.5 * len(rows)


def test_long_profile_is_aggregated_before_window(
    spark, tmp_path, configure, stage_total
):
    configure(CHUNK_LEVELS.key, 100)
    rows = profile(1000, alt_temp=150.0, temp=range(1, 5001))
    for orbit in (975, 976, 999, 1024, 1025):
        rows += profile(orbit, alt_temp=150.0, temp=range(orbit, orbit + 6))
    source = write_tables(tmp_path, samples=rows)
    row_count = assert_matches_sql(
        local_perturbations(spark, source), LOCAL_PERTURBATIONS, source
    )
    assert row_count == len(rows)
    assert stage_total("shuffleWriteRecords") < len(rows) / 5


@pytest.mark.usefixtures("any_limits")
@pytest.mark.parametrize("width", [2, 6])
def test_counts_irregular_levels_once_and_drops_null_profile_keys(
    spark, tmp_path, width
):
    short_levels = (0, 0, 4)
    long_levels = (0, 4, None, -3, 5, 5, 10**6)
    samples = [
        (orbit, leg, level, altitude, 100.0 + index + (orbit or 0) % 5)
        for orbit in (None, -1, 0, 2, 3, 119, 120)
        for leg in ("i", "o", None)
        for index, level in enumerate(
            long_levels if orbit in (None, 0, 120) else short_levels
        )
        for altitude in (101.0, 102.0)
    ]
    valid = [sample for sample in samples if None not in sample[:2]]
    expected = []
    for orbit, leg, level, _, temp in valid:
        temps = [
            row[-1]
            for row in valid
            if row[1] == leg and abs(row[0] - orbit) < width // 2
        ]
        expected.append(
            (orbit, leg, level, 0, len(temps), fmean(temps), temp / fmean(temps) - 1)
        )

    rows = [
        dict(zip(("orbit", "leg", "level", "alt_temp", "temp"), row)) for row in samples
    ]
    source = write_tables(tmp_path, samples=rows * 2)
    assert_same_rows(local_perturbations(spark, source, width=width), expected)
