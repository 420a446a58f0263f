"""Streaming job results are unaffected by failures, lost commits and arrival order."""

from contextlib import nullcontext

import pyarrow.parquet as pq
import pytest

from limbwise.sources.archive import stream_folder
from limbwise.sources.exchange_csv import HEADER
from limbwise.streaming import replays, replays_sql
from limbwise.streaming.alerts import InstabilityAlerts
from limbwise.streaming.coverage import LiveCoverage
from limbwise.streaming.files import LiveSamples
from limbwise.streaming.grid import LiveGrid
from limbwise.streaming.revised_profile import LiveMeanProfile
from limbwise.streaming.windows import LiveWindows
from tests.support.compare import (
    assert_matches_sql,
    assert_readable_without_spark,
    assert_same_rows,
)
from tests.support.failures import stopped_after_commit, stopped_before_commit
from tests.support.files import npz_bytes, make_profile_variables, write_files
from tests.support.tables import (
    SCHEMAS,
    make_archive_row,
    make_feed_row,
    profile,
    write_shuffled_copy,
    write_table,
)


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a helper that lands rows, then restarts a job from its checkpoint to process them."""
    landing = tmp_path / "landing"
    landing.mkdir()

    def land_and_run(job_type, table: str, rows: list[dict]):
        if rows:
            write_table(
                landing / f"{len(list(landing.iterdir()))}.parquet", table, rows
            )
        job = job_type(spark, str(tmp_path / "job"))
        job.start(
            spark.readStream.schema(SCHEMAS[table]).parquet(str(landing))
        ).awaitTermination()
        return job

    return land_and_run


@pytest.mark.parametrize(
    ("job_type", "table", "last_written", "sql"),
    [
        (LiveGrid, "samples", "grid", replays_sql.STREAM_CROSS_SECTION),
        (LiveWindows, "samples", "windows", replays_sql.STREAM_SLIDING_WINDOWS),
        (LiveCoverage, "samples", "days", replays_sql.STREAM_DAILY_COVERAGE),
        (
            LiveMeanProfile,
            "profile_feed",
            "summary",
            replays_sql.STREAM_REVISED_MEAN_PROFILE,
        ),
    ],
    ids=["grid", "windows", "coverage", "mean profile"],
)
def test_job_recovers_from_failures_before_and_after_commit(
    arrive, awkward_mission, tmp_path, job_type, table, last_written, sql
):
    rows = pq.read_table(f"{awkward_mission}/{table}.parquet").to_pylist()
    with stopped_after_commit(last_written):
        arrive(job_type, table, rows[0::3])
    arrive(job_type, table, [])
    with stopped_before_commit(last_written):
        arrive(job_type, table, rows[1::3])
    result = arrive(job_type, table, rows[2::3]).read()
    assert_matches_sql(result, sql, awkward_mission)
    assert_readable_without_spark(tmp_path / "job" / last_written, result)


@pytest.mark.parametrize("sink_committed", [True, False])
def test_alerts_recover_from_lost_commit(
    arrive, awkward_mission, tmp_path, sink_committed
):
    rows = pq.read_table(f"{awkward_mission}/profile_feed.parquet").to_pylist()
    arrive(InstabilityAlerts, "profile_feed", rows[0::3])
    arrive(InstabilityAlerts, "profile_feed", rows[1::3])
    for log in ["checkpoint/commits"] + ["alerts/_spark_metadata"] * (
        not sink_committed
    ):
        (tmp_path / "job" / log / "1").unlink()
        (tmp_path / "job" / log / ".1.crc").unlink(missing_ok=True)
    job = arrive(InstabilityAlerts, "profile_feed", rows[2::3] + rows[0::3])
    assert_matches_sql(
        job.read(), replays_sql.STREAM_INSTABILITY_ALERTS, awkward_mission
    )


@pytest.mark.parametrize(
    ("name", "last_written"),
    [
        ("stream_cross_section", "grid"),
        ("stream_sliding_windows", "windows"),
        ("stream_daily_coverage", "days"),
        ("stream_revised_mean_profile", "summary"),
        ("stream_consolidate_files", "samples"),
        ("stream_instability_alerts", None),
    ],
)
def test_job_resumes_from_existing_output(
    spark, awkward_mission, tmp_path, name, last_written
):
    job = getattr(replays, name)
    with stopped_after_commit(last_written) if last_written else nullcontext():
        job(spark, awkward_mission, batches=2, output=str(tmp_path))
    resumed_df = job(spark, awkward_mission, batches=2, output=str(tmp_path))
    if sql := getattr(replays_sql, name.upper(), None):
        assert_matches_sql(resumed_df, sql, awkward_mission)
    else:
        assert_same_rows(resumed_df, job(spark, awkward_mission, batches=1))


def test_directory_is_streamed_in_place_and_rerun_ingests_new_files(
    spark, mission, tmp_path
):
    def run_and_count() -> int:
        grid = replays.stream_cross_section(spark, source, output=f"{tmp_path}/job")
        return grid.groupBy().sum("temp_count").first()[0]

    source = write_shuffled_copy(mission, tmp_path)
    count_before = run_and_count()
    late_rows = profile(1, lon=5.0, alt_temp=96.0, temp=100.0)
    write_table(tmp_path / "samples.parquet" / "late.parquet", "samples", late_rows)
    assert (
        run_and_count() == count_before + 1
        and not (tmp_path / "job" / "landing").exists()
    )


def test_rerun_ingests_appended_rows_and_rejects_modified_rows(spark, tmp_path):
    def run_and_count(temps: list[float]) -> int:
        rows = profile(1, lon=5.0, alt_temp=96.0, temp=temps)
        write_table(tmp_path / "samples.parquet", "samples", rows)
        grid = replays.stream_cross_section(
            spark, str(tmp_path), output=f"{tmp_path}/job"
        )
        return grid.first().temp_count

    assert run_and_count([100.0]) == 1
    assert run_and_count([100.0, 110.0]) == 2
    with pytest.raises(ValueError, match="1 rows .* changed or gone"):
        run_and_count([100.0, 120.0])


def test_rerun_ingests_new_csv_file_extending_existing_profile(spark, tmp_path):
    def run_and_count(filename: str, samples: list[tuple[int, int]]) -> tuple[int, int]:
        lines = [f"{value}," * 9 + f"{orbit},i," for orbit, value in samples]
        (source / filename).write_text("\n".join([HEADER, *lines]))
        job = replays.stream_daily_coverage
        day = job(spark, str(source), batches=1, output=f"{tmp_path}/job").first()
        return day.sample_count, day.profile_count

    source = tmp_path / "exports"
    source.mkdir()
    assert run_and_count("first.csv", [(1, 20)]) == (1, 1)
    assert run_and_count("second.csv", [(1, 10), (1, 20), (2, 30)]) == (4, 2)


def test_rows_are_deduplicated_across_batches(spark, tmp_path):
    write_table(tmp_path / "samples.parquet", "samples", profile(1, unixtime=0.0) * 3)
    coverage = replays.stream_daily_coverage(
        spark, str(tmp_path), output=f"{tmp_path}/job"
    )
    landing_files = (tmp_path / "job" / "landing").rglob("*.parquet")
    assert [pq.read_metadata(file).num_rows for file in landing_files] == [1, 1, 1]
    assert coverage.first().sample_count == 1


def test_late_anchor_window_includes_previously_ingested_orbits_from_another_bucket(
    arrive,
):
    arrive(LiveWindows, "samples", profile(10_005, alt_temp=96.0, temp=[100.0] * 10))
    job = arrive(
        LiveWindows, "samples", profile(9_986, temp=None) + profile(9_985, temp=None)
    )
    assert_same_rows(
        job.read().select("anchor", "temp_count"), [(9_986, 10), (10_005, 10)]
    )


def test_empty_revision_acts_as_profile_tombstone(arrive):
    def make_row(
        delivery_id: int, orbit: int, revision: int, temps: list[float]
    ) -> dict:
        return make_feed_row(
            delivery_id, orbit, revision, alt_temp=[96.0] * len(temps), temp=temps
        )

    arrive(
        LiveMeanProfile,
        "profile_feed",
        [make_row(1, 7, 0, [1e15]), make_row(2, 20_000, 0, [0.1])],
    )
    arrive(LiveMeanProfile, "profile_feed", [make_row(3, 7, 2, [])])
    job = arrive(LiveMeanProfile, "profile_feed", [make_row(4, 7, 1, [500.0])])
    assert job.read().collect() == [("i", 0, 96.0, 1, 0.1, None)]


def test_only_newer_valid_file_replaces_profile(arrive, tmp_path):
    def make_row(folder: str, levels: int) -> dict:
        return make_archive_row(
            f"{folder}/temp_7in.npz", npz_bytes(make_profile_variables(levels, 0))
        )

    # The truncated file is synthetic test data.
    truncated = make_archive_row("t_v09r00/temp_7in.npz", b"PK\x03\x04")
    arrive(LiveSamples, "profile_files", [make_row("t_v01r00", 5)])
    with stopped_before_commit("samples"):
        arrive(LiveSamples, "profile_files", [make_row("t_v02r00", 2), truncated])
    job = arrive(
        LiveSamples, "profile_files", [make_row("t_v01r07", 9), make_row("loose", 9)]
    )

    assert_same_rows(job.read().select("version", "level"), [(2, 0), (2, 1)])
    assert_readable_without_spark(tmp_path / "job" / "samples", job.read())
    assert_same_rows(
        job.quarantined(),
        [(truncated["path"], "unreadable"), ("loose/temp_7in.npz", "no_release")],
    )


def test_watched_directory_is_ingested_as_files_arrive(spark, tmp_path):
    release_dir = tmp_path / "archive" / "temperatures_v01r00"
    release_dir.mkdir(parents=True)
    job = LiveSamples(spark, f"{tmp_path}/job")
    query = job.start(stream_folder(spark, f"{tmp_path}/archive"), every="0 seconds")
    try:
        for orbit in (1, 2):
            upload = tmp_path / f"temp_{orbit}in.npz"
            upload.write_bytes(npz_bytes(make_profile_variables(3, 3)))
            upload.rename(release_dir / upload.name)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.read().groupBy("orbit").count(), [(1, 3), (2, 3)])


def test_empty_files_in_watched_directory_are_quarantined(spark, tmp_path):
    files = {
        "t_v01r00/temp_1in.npz": npz_bytes(make_profile_variables()),
        "t_v01r00/temp_2in.npz": b"",
    }
    source = write_files(tmp_path / "archive", files)
    output = f"{tmp_path}/job"
    assert replays.stream_consolidate_files(spark, source, output=output).count() == 1
    (row,) = LiveSamples(spark, output).quarantined().collect()
    assert row.path.endswith("temp_2in.npz") and row.reason == "unreadable"
