"""The sorted sample table matches unsorted results without a shuffle or a preliminary Spark job."""

import shutil

import pandas as pd
import pytest

from limbwise.catalogue import all_jobs
from limbwise.plans import stability, stability_sql
from limbwise.plans.maintenance import store_sorted_samples
from limbwise.schema import SAMPLE_KEY
from limbwise.settings import CHUNK_LEVELS
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.tables import (
    MARCH_2015,
    profile,
    read_samples_as_pandas,
    write_tables,
)

SHORT_SEGMENT_LENGTH = 5


@pytest.fixture(scope="module")
def stored(spark, awkward_mission, tmp_path_factory) -> str:
    """Write the edge-case samples, sorted into segments short enough to split most profiles."""
    output_dir = str(tmp_path_factory.mktemp("sorted") / "it's sorted")
    spark.conf.set(CHUNK_LEVELS.key, SHORT_SEGMENT_LENGTH)
    store_sorted_samples(spark, awkward_mission, buckets=4, output=output_dir)
    spark.conf.unset(CHUNK_LEVELS.key)
    return output_dir


@pytest.fixture(autouse=True)
def short_stretches(stored, configure) -> None:
    configure(CHUNK_LEVELS.key, SHORT_SEGMENT_LENGTH)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gradients_need_no_shuffle_sort_or_preliminary_job(spark, stored, job_count):
    plan = get_executed_plan(stability.sample_stability(spark, stored))
    assert job_count() == 0
    assert "Bucketed: true" in plan and plan.count("FileScan") == 1
    assert "Exchange" not in plan and "Sort " not in plan


def test_deduplication_shuffles_only_partial_aggregates(spark, stored):
    plan = get_executed_plan(all_jobs()["profile_location"](spark, stored))
    assert (
        plan.count("Exchange") == 1 and "partial_avg" in plan.partition("Exchange")[2]
    )


@pytest.mark.parametrize("name", ["fixed_bin_labels", "data_bin_labels"])
def test_labelling_distinct_samples_needs_no_shuffle(spark, stored, name):
    assert "Exchange" not in get_executed_plan(all_jobs()[name](spark, stored))


def test_instability_model_trains_on_same_samples(spark, stored, awkward_mission):
    job = all_jobs()["instability_model"]
    assert_same_rows(job(spark, stored), job(spark, awkward_mission), tolerance=1e-3)


def test_gradients_span_segment_boundaries(spark, stored, awkward_mission):
    gradients = stability.sample_stability(spark, stored)
    assert_matches_sql(gradients, stability_sql.SAMPLE_STABILITY, awkward_mission)


@pytest.mark.parametrize(
    "name",
    [
        "bin_summary",
        "bootstrap_mean_error",
        "data_bin_labels",
        "density_scale_heights",
        "exosphere_temperature_fit",
        "fixed_bin_labels",
        "local_perturbations",
        "monthly_bin_summary",
        "profile_location",
        "profile_scans",
        "regrid_profiles",
        "relative_perturbation",
        "retrieval_bias",
        "sliding_stability",
        "unstable_layers",
    ],
)
def test_job_results_match_for_sorted_and_unsorted_tables(
    spark, stored, awkward_mission, name
):
    job = all_jobs()[name]
    assert_same_rows(job(spark, stored), job(spark, awkward_mission), tolerance=1e-6)


def test_sorted_table_is_detected_alongside_other_tables(
    spark, stored, awkward_mission, tmp_path
):
    shutil.copytree(stored, tmp_path / "samples.parquet")
    shutil.copy(f"{awkward_mission}/profile_geometry.parquet", tmp_path)
    assert "Exchange" not in get_executed_plan(
        stability.sample_stability(spark, str(tmp_path))
    )
    job = all_jobs()["profile_anomalies"]
    assert_same_rows(
        job(spark, str(tmp_path)), job(spark, awkward_mission), tolerance=1e-6
    )


def test_parquet_files_are_sorted_deduplicated_and_balanced(
    stored, awkward_mission, tmp_path
):
    dfs = [
        pd.read_parquet(file)
        for file in sorted(tmp_path.joinpath(stored).glob("*.parquet"))
    ]
    keys = [pd.MultiIndex.from_frame(df[list(SAMPLE_KEY)]) for df in dfs]
    assert len(dfs) == 4 and all(key.is_monotonic_increasing for key in keys)
    assert sum(map(len, dfs)) == len(
        read_samples_as_pandas(awkward_mission, distinct=True)
    )
    longest_profile_counts = [
        len(df.query("orbit == 712 and leg == 'i'")) for df in dfs
    ]
    assert max(longest_profile_counts) < 0.4 * sum(longest_profile_counts)


def test_month_filter_excludes_neighbours_across_month_boundary(spark, tmp_path):
    altitudes = [100.5 + level for level in range(12)]
    times = [MARCH_2015 + level - SHORT_SEGMENT_LENGTH for level in range(12)]
    rows = profile(
        1, alt_temp=altitudes, temp=[150.0 + k**3 for k in range(12)], unixtime=times
    )
    unsorted_dir = write_tables(tmp_path / "plain", samples=rows)
    store_sorted_samples(spark, unsorted_dir, output=f"{tmp_path}/sorted")
    summaries = [
        stability.bin_summary(spark, source, months=[(2015, 3)])
        for source in (f"{tmp_path}/sorted", unsorted_dir)
    ]
    assert_same_rows(*summaries)


def test_segment_length_mismatch_falls_back_to_shuffle(
    spark, stored, awkward_mission, configure
):
    configure(CHUNK_LEVELS.key, 7)
    layers = stability.unstable_layers(spark, stored)
    assert_matches_sql(layers, stability_sql.UNSTABLE_LAYERS, awkward_mission)


def test_overwritten_or_copied_table_returns_no_stale_data(spark, tmp_path):
    def read_orbits(path: str) -> list[int]:
        return [row.orbit for row in stability.sample_stability(spark, path).collect()]

    for orbit in (1, 2):
        source = write_tables(
            tmp_path / str(orbit), samples=profile(orbit, alt_temp=100.0)
        )
        store_sorted_samples(spark, source, buckets=orbit, output=f"{tmp_path}/sorted")
        assert read_orbits(f"{tmp_path}/sorted") == [orbit]
        shutil.copytree(tmp_path / "sorted", tmp_path / f"copy{orbit}")
    assert read_orbits(f"{tmp_path}/copy1") == [1]


def test_survey_reuses_sorted_source(spark, stored, awkward_mission, tmp_path):
    profiles = stability.stability_survey(spark, stored, output=str(tmp_path))
    assert_matches_sql(profiles, stability_sql.STABILITY_SURVEY, awkward_mission)
    layers = spark.read.parquet(f"{tmp_path}/layers")
    assert_matches_sql(layers, stability_sql.UNSTABLE_LAYERS, awkward_mission)
    assert {path.name for path in tmp_path.iterdir()} == {"bins", "layers", "profiles"}
