"""Test how the monthly bin summary differs from running `bin_summary` once per month."""

import calendar

import pandas as pd
import pytest

from limbwise.plans.stability import bin_summary, monthly_bin_summary
from tests.support.compare import assert_same_rows
from tests.support.tables import profile, write_tables

NEW_YEAR = calendar.timegm((2016, 1, 1, 0, 0, 0))


@pytest.fixture
def across_new_year(tmp_path) -> str:
    """Write a profile with one level per bin: two in December, two in January and one undated."""
    levels = profile(
        1,
        alt_temp=[100.5, 101.5, 102.5, 103.5, 104.5],
        temp=[120.0, 150.0, 110.0, 170.0, 100.0],
        unixtime=[NEW_YEAR - 2.0, NEW_YEAR - 0.5, NEW_YEAR + 0.0, NEW_YEAR + 1.0, None],
    )
    return write_tables(tmp_path / "tables", samples=levels)


def test_gradients_span_month_boundaries_and_undated_levels(spark, across_new_year):
    monthly = monthly_bin_summary(spark, across_new_year)
    overall = bin_summary(spark, across_new_year).where("bin < 24")
    assert_same_rows(monthly.select(overall.columns), overall)
    expected = [(2015, 12, 20), (2015, 12, 21), (2016, 1, 22), (2016, 1, 23)]
    assert_same_rows(monthly.select("year", "month", "bin"), expected)


def test_month_partition_is_single_standalone_csv(spark, across_new_year, tmp_path):
    for _ in range(2):
        monthly_bin_summary(spark, across_new_year, output=str(tmp_path / "report"))
    (file,) = (tmp_path / "report/year=2016/month=1").glob("*.csv")
    assert sorted(pd.read_csv(file).temp_median) == [110.0, 170.0]
