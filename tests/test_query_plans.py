"""Test physical plan properties that affect performance at scale but do not show in results."""

import re

import pytest
from pyspark.sql import functions as F

from limbwise.catalogue import all_jobs
from limbwise.operators.grids import GridLayout, grid
from limbwise.plans import stability
from limbwise.settings import CHUNK_LEVELS
from limbwise.sources.tables import read_samples


@pytest.fixture
def plan_of(spark, mission, capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)

    def explain(query) -> str:
        (
            all_jobs()[query](spark, mission) if isinstance(query, str) else query
        ).explain()
        return capsys.readouterr().out

    return explain


def test_grid_prunes_columns_and_aggregates_before_shuffle(spark, mission, plan_of):
    plan = plan_of(grid(*GridLayout().fit(read_samples(spark, mission))))
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert read_schema == "struct<alt_temp:double,temp:double,lon:double>"
    assert "partial_stddev_samp" in plan.rpartition("Exchange")[2]


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (
            "select_orbit_range",
            "EqualTo(leg,o), GreaterThan(orbit,700), LessThan(orbit,1000)",
        ),
        ("leading_window_profile", "LessThan(orbit,"),
        ("coverage_points", "GreaterThanOrEqual(unixtime,"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, job, pushed):
    assert pushed in plan_of(job).partition("PushedFilters")[2]


@pytest.mark.parametrize(
    "job",
    [
        "mesh_grid",
        "complete_binned_profile",
        "sliding_window_profiles",
        "sliding_stability",
        "local_perturbations",
        "coincident_profiles",
        "regrid_profiles",
        "unstable_layers",
    ],
)
def test_analyses_use_only_equi_joins_and_no_python_udfs(plan_of, job):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|Arrow|Pandas", plan_of(job)
    )


def test_orbit_and_month_filters_are_pushed_down_to_every_scan(spark, mission, plan_of):
    filters = {"orbits": (700, 1000), "months": [(2015, 2)]}
    plan = plan_of(all_jobs()["relative_perturbation"](spark, mission, **filters))
    scans = re.findall("PushedFilters.*", plan)
    assert scans and all(
        "LessThan(orbit,1000)" in scan and "(unixtime," in scan for scan in scans
    )


@pytest.mark.parametrize("job", ["sliding_window_profiles", "sliding_window_members"])
def test_sliding_windows_scan_once_and_shuffle_twice(plan_of, job):
    plan = plan_of(job)
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 2


def test_temperature_retrieval_uses_one_sort_and_no_hash_aggregate(plan_of):
    plan = plan_of("temperature_from_density")
    assert plan.count("Sort [") == 1 and "HashAggregate" not in plan


@pytest.mark.parametrize("job", ["profile_series", "ground_tracks"])
def test_point_numbering_uses_one_sort_and_no_hash_aggregate(plan_of, job):
    plan = plan_of(job)
    assert plan.count("Sort [") == 1 and not re.search(r"\bHashAggregate", plan)


def test_neighbour_lookup_rescans_only_long_orbits(plan_of, configure):
    configure(CHUNK_LEVELS.key, 10**9)
    assert plan_of("sample_stability").count("FileScan") == 1
    configure(CHUNK_LEVELS.key, 500)
    _, second_scan = re.findall("PushedFilters.*", plan_of("sample_stability"))
    assert re.search(r"(EqualTo|In)\(orbit,", second_scan)


@pytest.mark.usefixtures("any_limits")
def test_bin_summary_reads_samples_once(spark, mission, monkeypatch, configure):
    configure(CHUNK_LEVELS.key, 10**9)
    samples = read_samples(spark, mission)
    rows_read = spark.sparkContext.accumulator(0)

    @F.arrow_udf("boolean")
    def count_rows(levels):
        rows_read.add(len(levels))
        return levels.is_valid()

    monkeypatch.setattr(
        stability, "read_profiles", lambda *_: samples.where(count_rows("level"))
    )
    stability.bin_summary(spark, mission)
    assert 0 < rows_read.value <= samples.count()


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of("extreme_perturbations"))


@pytest.mark.usefixtures("tiny_limits")
def test_lookup_over_limit_is_not_broadcast(plan_of):
    assert "SortMergeJoin [bin" in plan_of("relative_perturbation")
