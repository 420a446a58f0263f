"""Test period studies and orbit autocorrelation against pandas and hand-computed values."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from limbwise.functions.bins import LinearBins
from limbwise.operators.decorrelation import compute_correlation_lengths
from limbwise.operators.periods import CURVE_KEY, PERIOD_KEY, POINT_KEY, PeriodStudy
from limbwise.plans.periods import orbit_decorrelation, period_study
from limbwise.settings import MAX_GROUP_ROWS
from limbwise.sources.exchange_csv import HEADER
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    MARCH_2015,
    read_exports_as_pandas,
    profile,
    read_samples_as_pandas,
    with_bin,
    write_tables,
)

PLOTTED_COLUMNS = ["alt_temp", "temp", "pressure", "lat", "lon"]


def study_in_pandas(df: pd.DataFrame) -> pd.DataFrame:
    first_orbit = df.groupby("leg")["orbit"].transform("min")
    dated = df.dropna(subset="datetime")
    months = dated["datetime"].str[:7].str.replace("-", "").astype(int)
    dfs = [
        df.assign(
            kind="window", period=first_orbit + (df["orbit"] - first_orbit) // 20 * 20
        ),
        dated.assign(kind="month", period=months),
    ]
    points = (
        pd.concat(dfs, ignore_index=True)
        .dropna(subset="alt_temp")
        .sort_values(PLOTTED_COLUMNS)
    )
    points["point"] = points.groupby(list(CURVE_KEY)).cumcount()
    points["bin"] = pd.cut(points["alt_temp"], np.arange(95, 230, 2), labels=False)
    layers = points.groupby([*PERIOD_KEY, "bin"])["temp"]
    statistics = {
        f"temp_{name}": layers.transform(name) for name in ("count", "mean", "std")
    }
    perturbation = points["temp"] / statistics["temp_mean"].replace(0, np.nan) - 1
    return points[[*POINT_KEY, *PLOTTED_COLUMNS, "bin"]].assign(
        **statistics, perturbation=perturbation
    )


def assert_same_frame(
    actual: pd.DataFrame, expected: pd.DataFrame, key: tuple[str, ...]
) -> None:
    actual, expected = (
        df.astype({"kind": str}).set_index(list(key)).sort_index().astype(float)
        for df in (actual, expected)
    )
    assert len(expected)
    pd.testing.assert_frame_equal(
        actual, expected[actual.columns], check_index_type=False, rtol=1e-9, atol=1e-11
    )


@pytest.mark.parametrize("source", ["mission", "awkward_mission"], indirect=True)
def test_period_study_and_output_files_match_pandas(spark, source, tmp_path):
    valid_df, rejected_count = read_exports_as_pandas(source)
    expected = study_in_pandas(valid_df)
    result = period_study(spark, source, output=str(tmp_path)).toPandas()
    assert list(result.columns) == list(expected.columns)
    assert_same_frame(result, expected, POINT_KEY)

    for figure in ("curves", "tracks"):
        assert_same_frame(pd.read_parquet(tmp_path / figure), expected, POINT_KEY)
    perturbations = expected.dropna(subset="perturbation")
    assert_same_frame(
        pd.read_parquet(tmp_path / "perturbations"), perturbations, POINT_KEY
    )
    bin_key = (*PERIOD_KEY, "bin")
    means = pd.read_parquet(tmp_path / "mean_profiles")[
        [*bin_key, "temp_mean", "temp_std"]
    ]
    assert_same_frame(
        means, expected.query("temp_count >= 10").drop_duplicates(bin_key), bin_key
    )
    (report,) = map(pd.read_csv, (tmp_path / "report").glob("*.csv"))
    assert report.values.tolist() == [[len(valid_df), rejected_count]]


def test_samples_are_filtered_before_aggregation_and_rerun_overwrites_output(
    spark, tmp_path
):
    rows = profile(3, alt_temp=96.0, temp=900.0, unixtime=MARCH_2015)
    rows += profile(
        7, alt_temp=96.0, temp=[100.0, 800.0], unixtime=[MARCH_2015, MARCH_2015 - 1]
    )
    rows += profile(7, "o", alt_temp=96.0, temp=700.0, unixtime=MARCH_2015)
    rows += profile(9, alt_temp=96.0, temp=300.0, unixtime=MARCH_2015)
    rows += profile(10, alt_temp=96.0, temp=200.0, unixtime=MARCH_2015)
    source = write_tables(tmp_path / "in", samples=rows) + "/samples.parquet"
    period_study(spark, source, output=f"{tmp_path}/out")

    filters = {"leg": "i", "orbits": (3, 11), "months": [(2015, 3)]}
    points = period_study(
        spark, source, **filters, width=3, min_count=2, output=f"{tmp_path}/out"
    )
    window_rows = [(7, 7, -0.5), (7, 9, 0.5), (10, 10, 0.0)]
    month_rows = [
        (201503, orbit, perturbation) for _, orbit, perturbation in window_rows
    ]
    assert_same_rows(
        points.select("period", "orbit", "perturbation"), window_rows + month_rows
    )
    assert len(pd.read_parquet(tmp_path / "out" / "curves")) == 6
    assert sorted(pd.read_parquet(tmp_path / "out" / "mean_profiles").temp_count) == [
        2,
        3,
    ]


def test_period_study_bins_csv_density_by_density_altitude(spark, tmp_path):
    lines = [
        f",,,,,,,{altitude},{density},5,o,"
        for altitude, density in [(109, 1), (101, 3)]
    ]
    (tmp_path / "export.csv").write_text(
        "\n".join([HEADER, *lines, "100,200,,,,,,,,4,o,"])
    )
    settings = {
        "value": "density",
        "altitude": "alt_den",
        "bins": LinearBins.stepped(100, 200, 10),
    }
    points = period_study(spark, f"{tmp_path}/export.csv", **settings)
    columns = ["period", "point", "alt_den", "density_mean", "perturbation"]
    assert_same_rows(
        points.select(columns), [(4, 0, 101.0, 2.0, 0.5), (4, 1, 109.0, 2.0, -0.5)]
    )


def test_point_numbering_distributes_skewed_orbit_across_tasks(spark, configure):
    configure(MAX_GROUP_ROWS.key, 200)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    measures = {
        name: (F.col("id") % 2 + 100).cast("double") for name in PLOTTED_COLUMNS
    }
    keys = {
        "orbit": F.lit(812),
        "leg": F.lit("i"),
        "datetime": F.lit(None).cast("timestamp_ntz"),
    }
    study = PeriodStudy()
    df = study.with_periods(spark.range(4000).withColumns(measures | keys))
    points = study.points(df, study.mean_profiles(df))
    numbered = points.select(
        "point", "alt_temp", F.spark_partition_id().alias("task")
    ).toPandas()
    assert numbered["task"].value_counts(normalize=True).max() < 0.3
    assert sorted(numbered["point"]) == list(range(4000))
    assert numbered.sort_values("point")["alt_temp"].is_monotonic_increasing


@pytest.mark.parametrize(("max_lag", "shift"), [(50, 0), (2, -777)])
def test_lagged_correlations_match_pandas_regardless_of_orbit_offset(
    spark, mission, tmp_path, max_lag, shift
):
    samples = read_samples_as_pandas(mission, distinct=True)
    binned = with_bin(samples.dropna(subset="temp"), np.arange(100, 200, 3))
    expected = []
    for (leg, bin_index), group in binned.groupby(["leg", "bin"]):
        means = group.groupby("orbit")["temp"].mean().to_dict()
        for lag in range(1, max_lag + 1):
            if pairs := [(means[k], means[k + lag]) for k in means if k + lag in means]:
                series = np.array(pairs).T
                has_variance = (
                    len(pairs) > 1 and series.std(axis=1, ddof=1).min() >= 1e-6
                )
                correlation = np.corrcoef(series)[0, 1] if has_variance else None
                rms = np.sqrt(np.mean((series[1] - series[0]) ** 2))
                expected.append((leg, bin_index, lag, len(pairs), rms, correlation))

    samples.assign(orbit=samples["orbit"] + shift).to_parquet(
        tmp_path / "samples.parquet"
    )
    actual = orbit_decorrelation(spark, str(tmp_path), max_lag=max_lag)
    assert_same_rows(actual, expected, tolerance=1e-6)


def test_effective_sample_size_decreases_with_correlation_length(spark):
    curves = {0: [1.0, 1.0, 1.0, 1.0], 1: [0.5, 0.25, -0.1, 0.9], 2: [-0.2, 0.9]}
    rows = [
        ("i", bin_index, lag, 9, correlation)
        for bin_index, curve in curves.items()
        for lag, correlation in enumerate(curve, start=1)
    ]
    columns = ["leg", "bin", "lag", "pair_count", "correlation"]
    lengths = compute_correlation_lengths(
        spark.createDataFrame(rows, columns), width=4, min_pairs=9
    )
    expected = [(0, 4, None, 1.0), (1, 4, 2, 2.0), (2, 2, 1, 4.0)]
    assert_same_rows(lengths.drop("leg"), expected)
