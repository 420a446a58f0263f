import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from limbwise.functions.axes import ALTITUDE_2KM, LOCAL_TIME, horizontal_axis
from limbwise.functions.bins import Bins, EdgeBins, LinearBins


def compute_bin_indices(spark, bins: Bins, values) -> list[int | None]:
    df = spark.createDataFrame([(value,) for value in values], "value double")
    return [index for (index,) in df.select(bins.index("value")).collect()]


def test_bins_are_right_closed(spark):
    values = [95.0, 95.5, 97.0, 97.0001, 229.0, 229.5, math.nan, math.inf, -1e300, None]
    assert compute_bin_indices(spark, ALTITUDE_2KM.bins, values) == [
        None,
        0,
        0,
        1,
        66,
        *[None] * 5,
    ]


@pytest.mark.parametrize(
    ("bins", "edges"),
    [
        (LOCAL_TIME.bins, np.linspace(0, 24, 11)),
        (LinearBins.spanning(-90, 90, 7), np.linspace(-90, 90, 8)),
        (LinearBins.stepped(76.3, 120, 0.1), 76.3 + 0.1 * np.arange(437)),
        (EdgeBins.geometric(3e-9, 0.4, 5), np.geomspace(3e-9, 0.4, 6)),
    ],
)
def test_boundary_value_binning_matches_pandas_cut(spark, bins, edges):
    values = np.concatenate(
        [edges, np.nextafter(edges, -np.inf), np.nextafter(edges, np.inf)]
    )
    expected = [None if code < 0 else code for code in pd.cut(values, edges).codes]
    assert compute_bin_indices(spark, bins, values.tolist()) == expected


def test_covering_bins_include_min_and_max(spark):
    assert compute_bin_indices(
        spark, LinearBins.covering(100, 111, 5), [100.0, 105.0, 111.0]
    ) == [0, 0, 2]
    assert compute_bin_indices(spark, LinearBins.covering(100, 100, 5), [100.0]) == [0]


def test_range_within_one_step_has_no_bins(spark):
    assert (
        compute_bin_indices(
            spark, LinearBins.stepped(100, 105, 5), [100.0, 103.0, 105.0]
        )
        == [None] * 3
    )
    assert compute_bin_indices(spark, EdgeBins.geometric(0.1, 0.1, 5), [0.1]) == [None]


@pytest.mark.parametrize("layout", [LinearBins.stepped, LinearBins.covering])
@pytest.mark.parametrize(("low", "high"), [(100, 1e37), (-9.9e10, 200)])
def test_fill_value_bound_is_reported_in_error_message(layout, low, high):
    with pytest.raises(ValueError) as exc_info:
        layout(low, high, 5)
    assert f"from {low} to {high}" in str(exc_info.value)


@given(st.floats(-500, 500), st.floats(0.01, 500), st.floats(0.01, 50))
def test_stepped_bins_end_at_last_edge_below_stop(start, span, step):
    bins = LinearBins.stepped(start, start + span, step)
    assert bins.end < start + span <= start + (bins.count + 1) * step


@pytest.mark.parametrize(
    "make",
    [
        lambda: LinearBins.stepped(0, 10, 0),
        lambda: LinearBins.stepped(0, 10, math.nan),
        lambda: LinearBins.spanning(0, 10, -1),
        lambda: EdgeBins.geometric(0, 1, 5),
        lambda: horizontal_axis("height"),
    ],
)
def test_invalid_layouts_raise_value_error(make):
    with pytest.raises(ValueError):
        make()
