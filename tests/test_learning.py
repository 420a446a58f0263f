"""Test models on held-out orbits, and clustering and principal components against NumPy."""

import numpy as np
import pandas as pd
import pytest

from limbwise.plans import learning
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    profile,
    read_samples_as_pandas,
    write_shuffled_copy,
    with_bin,
    write_tables,
)

LAYER_MIDPOINTS = [125.0, 135.0, 145.0, 155.0, 165.0, 175.0]
parametrize_models = pytest.mark.parametrize(
    "job", [learning.temperature_model, learning.instability_model]
)


@pytest.fixture(scope="module")
def long_mission(data_folder) -> str:
    return str(data_folder / "sf0.1")


def make_isothermal_profiles(temps: list[float]) -> list[dict]:
    profiles = (
        profile(i, alt_temp=LAYER_MIDPOINTS, temp=temp) for i, temp in enumerate(temps)
    )
    return [row for rows in profiles for row in rows]


def layer_vectors(source: str) -> pd.DataFrame:
    samples = with_bin(
        read_samples_as_pandas(source, distinct=True), np.arange(120, 190, 10)
    )
    return samples.groupby(["orbit", "leg", "bin"])["temp"].mean().unstack().dropna()


def test_temperature_model_beats_mean_profile_baseline(spark, long_mission, tmp_path):
    samples = read_samples_as_pandas(long_mission, distinct=True).dropna(subset="temp")
    samples = with_bin(samples, np.arange(95, 230, 2))
    training = samples.query("orbit % 5 != 0")
    held_out = samples.query("orbit % 5 == 0")
    baseline_predictions = held_out["bin"].map(training.groupby("bin")["temp"].mean())
    baseline_mae = (held_out["temp"] - baseline_predictions).abs().mean()

    result = learning.temperature_model(
        spark, long_mission, output=str(tmp_path)
    ).toPandas()
    mae = (result["temp"] - result["predicted"]).abs().mean(skipna=False)
    assert mae < 0.75 * baseline_mae
    metrics = spark.read.parquet(f"{tmp_path}/metrics").drop("model_path")
    assert_same_rows(metrics, [(len(held_out), mae, baseline_mae)])


def test_instability_model_ranks_unstable_samples_higher(spark, long_mission, tmp_path):
    scores = learning.instability_model(
        spark, long_mission, output=str(tmp_path)
    ).toPandas()
    unstable_count = scores["unstable"].sum()
    mean_rank = scores["probability"].rank()[scores["unstable"]].mean()
    auc = (mean_rank - (unstable_count + 1) / 2) / (len(scores) - unstable_count)

    assert auc > 0.76
    assert (
        scores["probability"].between(0, 1).all() and (scores["orbit"] % 5 == 0).all()
    )
    metrics = spark.read.parquet(f"{tmp_path}/metrics").first()
    assert metrics.area_under_curve == pytest.approx(auc, abs=0.005)


@parametrize_models
def test_predictions_are_finite_and_ignore_held_out_temps(
    spark, awkward_mission, tmp_path, job
):
    samples = read_samples_as_pandas(awkward_mission)
    original = write_tables(tmp_path / "original", samples=samples.to_dict("records"))
    samples.loc[samples["orbit"] % 5 == 0, "temp"] *= 3
    altered = write_tables(tmp_path / "altered", samples=samples.to_dict("records"))
    before, after = (
        job(spark, path).drop("temp", "unstable") for path in (original, altered)
    )
    predictions = before.toPandas().iloc[:, -1]
    assert len(predictions) and np.isfinite(predictions).all()
    assert_same_rows(before, after, tolerance=1e-6)


@parametrize_models
@pytest.mark.parametrize("orbits", [(5,), (4,), (4, 5)])
def test_models_handle_empty_splits_and_constant_input(spark, tmp_path, job, orbits):
    rows = [
        row
        for orbit in orbits
        for row in profile(orbit, alt_temp=[130.0, 131.0], temp=150.0)
    ]
    predictions = [
        row[-1] for row in job(spark, write_tables(tmp_path, samples=rows)).collect()
    ]
    trained, untrained = (150, None) if job is learning.temperature_model else (0, 0.5)
    assert predictions == [trained if 4 in orbits else untrained] * 2 * (5 in orbits)


@pytest.mark.parametrize("source", ["mission", "awkward_mission"], indirect=True)
def test_clusters_converge_and_are_tighter_than_quartiles(spark, source, tmp_path):
    vectors = layer_vectors(source)
    result = learning.profile_clusters(spark, source, output=str(tmp_path)).toPandas()
    result = result.set_index(["orbit", "leg"]).sort_index()
    centroids = vectors.groupby(result["cluster"]).mean()
    distances = np.linalg.norm(
        vectors.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    quartiles = pd.qcut(vectors.mean(axis=1).rank(method="first"), 4, labels=False)
    quartile_sse = (
        np.linalg.norm(vectors - vectors.groupby(quartiles).transform("mean")) ** 2
    )

    assert result.index.equals(vectors.index) and list(centroids.index) == [0, 1, 2, 3]
    assert np.allclose(result["layer_mean"], vectors.mean(axis=1))
    assert np.allclose(
        result["distance"], distances[np.arange(len(result)), result["cluster"]]
    )
    assert (distances.argmin(axis=1) == result["cluster"]).mean() >= 0.99
    assert (result["distance"] ** 2).sum() <= quartile_sse
    written = spark.read.parquet(str(tmp_path)).select("cluster", "mean_vector")
    assert_same_rows(written, enumerate(centroids.to_numpy().tolist()))


def test_clusters_are_independent_of_row_order(spark, mission, tmp_path):
    shuffled = write_shuffled_copy(mission, tmp_path)
    assert_same_rows(
        *(learning.profile_clusters(spark, path) for path in (mission, shuffled))
    )


@pytest.mark.parametrize(
    "temps", [[150.1], [150.1] * 9 + [170.0], [150.1] * 30 + [151.0, 152.0, 300.0]]
)
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, tmp_path, temps):
    rows = make_isothermal_profiles(temps)
    result = learning.profile_clusters(
        spark, write_tables(tmp_path, samples=rows)
    ).toPandas()
    assert result["cluster"].nunique() == len(set(temps))
    assert result["distance"].max() < 1e-9


@pytest.mark.parametrize("source", ["mission", "awkward_mission"], indirect=True)
def test_modes_match_numpy_svd(spark, source):
    vectors = layer_vectors(source).to_numpy()
    means = vectors.mean(axis=0)
    _, singular_values, modes = np.linalg.svd(vectors - means, full_matrices=False)
    variances = singular_values**2 / (len(vectors) - 1)
    expected = [
        (
            mode_number,
            layer,
            means[layer],
            loading,
            variance,
            variance / variances.sum(),
        )
        for mode_number, mode, variance in zip((1, 2, 3), modes, variances)
        for layer, loading in enumerate(mode * np.sign(max(mode, key=abs)))
    ]
    assert_same_rows(learning.profile_modes(spark, source), expected)


@pytest.mark.parametrize(("profiles", "expected"), [(1, []), (2, [(0.0, None)] * 18)])
def test_modes_handle_zero_variance_profiles(spark, tmp_path, profiles, expected):
    rows = make_isothermal_profiles([150.0] * profiles)
    modes = learning.profile_modes(spark, write_tables(tmp_path, samples=rows))
    assert modes.select("variance", "variance_share").collect() == expected
