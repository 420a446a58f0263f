"""Tests for time conversion, physics functions and mergeable moments."""

import math
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from limbwise.functions.moments import (
    merge_moments,
    merge_moments_to_statistics,
    aggregate_partial_moments,
)
from limbwise.functions.numbers import ceil_div, floor_div
from limbwise.functions.time import is_in_month, utc_date, utc_datetime
from limbwise.operators.selection import clean_measures
from limbwise.operators.stability import compute_sample_stability, with_mean_buoyancy
from limbwise.plans.stability import sample_stability
from limbwise.schema import SAMPLES
from tests.support.compare import assert_same_rows
from tests.support.tables import MARCH_2015, profile, write_tables


def test_unix_time_converts_to_utc_with_microsecond_rounding(spark):
    cases = [
        (MARCH_2015, datetime(2015, 3, 1), date(2015, 3, 1), True),
        (
            MARCH_2015 - 1.6e-6,
            datetime(2015, 2, 28, 23, 59, 59, 999998),
            date(2015, 2, 28),
            False,
        ),
        (MARCH_2015 + 31 * 86400, datetime(2015, 4, 1), date(2015, 4, 1), False),
        (-0.25, datetime(1969, 12, 31, 23, 59, 59, 750000), date(1969, 12, 31), False),
        (-62_135_596_800.0, datetime(1, 1, 1), date(1, 1, 1), False),
        (253_402_300_800.0, None, None, False),
        (math.inf, None, None, False),
    ]
    times = spark.createDataFrame([case[:1] for case in cases], "unixtime double")
    assert (
        times.select("*", utc_datetime(), utc_date(), is_in_month(2015, 3)).collect()
        == cases
    )


def test_floor_div_and_ceil_div_are_exact(spark):
    values = [-41, -40, -1, 0, 19, 20, 10**18 - 1]
    df = spark.createDataFrame([(value,) for value in values], "value long")
    quotients = df.select(floor_div("value", 20), ceil_div("value", 20)).collect()
    assert quotients == [(value // 20, -(-value // 20)) for value in values]


@pytest.mark.parametrize(("mean", "deviation"), [(200, 30), (1e6, 1e-2), (180.5, 0)])
def test_moments_merge_without_losing_precision(spark, mean, deviation):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {"part": rng.geometric(0.2, 2000), "temp": rng.normal(mean, deviation, 2000)}
    )
    pdf.loc[pdf["part"] == 3, "temp"] = None
    partials = (
        clean_measures(spark.createDataFrame(pdf))
        .groupBy("part")
        .agg(*aggregate_partial_moments())
    )
    merged = (
        partials.groupBy(F.col("part") % 3)
        .agg(*merge_moments())
        .agg(*merge_moments_to_statistics())
    )
    expected = pdf["temp"].agg(["count", "mean", "std"]).tolist()
    assert list(merged.first()) == pytest.approx(expected, rel=1e-6, abs=0)


def test_sample_stability_matches_worked_example(spark, tmp_path):
    rows = profile(
        1, alt_temp=[120.0, 121.0, 123.0, 126.0, 127.0], temp=[150, 140, 130, 160, 170]
    )
    result = sample_stability(spark, write_tables(tmp_path, samples=rows))
    assert_same_rows(
        result.select(
            "level", "gradient", "cp", "g", "stability", "n2", "n2_constant_g"
        ),
        [
            (
                0,
                -0.01,
                689.81,
                3.46404142,
                -4.97826732e-3,
                -1.14966161e-4,
                -1.13709195e-4,
            ),
            (
                1,
                -1 / 120,
                682.956,
                3.46207193,
                -3.2640874e-3,
                -8.07178954e-5,
                -7.4965643e-5,
            ),
            (
                2,
                0.001,
                676.762,
                3.45813798,
                6.10982883e-3,
                1.62527932e-4,
                1.94302635e-4,
            ),
            (3, 0.01, 697.324, 3.45224961, 1.4950711e-2, 3.22584915e-4, 3.6823041e-4),
            (4, 0.01, 705.498, 3.45029017, 1.4890574e-2, 3.02216477e-4, 3.4515105e-4),
        ],
        tolerance=1e-7,
    )


@pytest.mark.usefixtures("any_limits")
def test_gradient_matches_numpy_on_uneven_descending_levels(spark):
    rng = np.random.default_rng(1)
    altitudes = 200 - rng.uniform(0.2, 3, 40).cumsum()
    temps = rng.uniform(100, 250, 40)
    rows = profile(1, alt_temp=altitudes.tolist(), temp=temps.tolist())
    stability = compute_sample_stability(spark.createDataFrame(rows * 2, SAMPLES))
    expected = enumerate(np.gradient(temps, altitudes * 1000))
    assert_same_rows(stability.select("level", "gradient"), expected)


def test_gradient_is_null_where_undefined(spark):
    rows = [
        *profile(1, alt_temp=[120.0], temp=150.0),
        *profile(2, alt_temp=[120.0, 121.0, 121.0, 122.0], temp=150.0),
        *profile(3, alt_temp=[120.0, 121.0, 120.0], temp=150.0),
        *profile(
            4, alt_temp=[120.0, 121.0, 122.0, 123.0], temp=[150.0, 150.0, None, 150.0]
        ),
    ]
    stability = compute_sample_stability(spark.createDataFrame(rows, SAMPLES))
    non_null = stability.where(F.isnotnull("n2")).select("orbit", "level")
    assert_same_rows(non_null, [(2, 0), (2, 3), (3, 0), (3, 2), (4, 0)])


def test_mean_buoyancy_is_computed_independently_per_grid_column(spark):
    grid_column = [
        (0, 120.0, 150.0),
        (1, 125.0, 160.0),
        (2, None, 900.0),
        (4, 130.0, 170.0),
    ]
    schema = "x_bin int, y_bin int, alt_mean double, temp_mean double"
    cells = spark.createDataFrame(
        [(x, *cell) for x in (0, 1) for cell in grid_column], schema
    )
    combined = with_mean_buoyancy(cells, ["x_bin"], "y_bin").where(
        "x_bin = 1 AND n2 IS NOT NULL"
    )
    isolated = with_mean_buoyancy(
        cells.where("x_bin = 1 AND y_bin != 2"), ["x_bin"], "y_bin"
    )
    assert_same_rows(combined, isolated)
