"""Tests for persistent tables with interrupted writes, replayed batches and late data."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from limbwise.plans.maintenance import (
    _compute_digest,
    _observe_digest,
    incremental_bin_summaries,
    monthly_leg_archive,
    upsert_profile_revisions,
)
from limbwise.schema import PROFILE_FEED, SAMPLES
from limbwise.sources.tables import read_profile_files, read_samples
from limbwise.stores.block_summaries import BlockSummaries
from limbwise.stores.consolidated_archive import ConsolidatedArchive
from limbwise.stores.monthly_archive import MonthlyArchive
from limbwise.stores.revised_samples import RevisedSamples
from tests.support.archive import read_archive, read_valid_files
from tests.support.compare import assert_readable_without_spark, assert_same_rows
from tests.support.failures import stopped_before_commit
from tests.support.files import make_counting_decoder
from tests.support.tables import MARCH_2015, make_feed_row, profile, write_tables


@pytest.mark.parametrize("stop_at", ["samples", "ledger"])
def test_ingest_resumes_without_data_loss_or_duplicates(
    spark, awkward_mission, tmp_path, stop_at
):
    files = read_profile_files(spark, awkward_mission)
    archive = ConsolidatedArchive(spark, str(tmp_path))
    archive.ingest(files, loads=3, stop_after=1)
    committed_row_count = archive.samples().count()
    ingested_paths = {row.path for row in archive.ledger().collect()}
    with stopped_before_commit(stop_at):
        archive.ingest(files)
    assert archive.samples().count() == committed_row_count

    decoder, calls = make_counting_decoder(spark)
    restarted = ConsolidatedArchive(spark, str(tmp_path), decoder)
    restarted.ingest(files, loads=2)
    stored_files = sorted(tmp_path.rglob("*"))
    restarted.ingest(files)

    assert sorted(tmp_path.rglob("*")) == stored_files
    all_files = read_archive(awkward_mission)
    assert calls.value == sum(
        file.path not in ingested_paths for file in all_files if file.leg
    )
    assert_same_rows(
        restarted.ledger(), [(file.path, file.status) for file in all_files]
    )
    expected = [
        (file.path, file.release and "v{:02d}r{:02d}".format(*file.release), level)
        for file in read_valid_files(awkward_mission)
        for level in file.samples.index
    ]
    assert_same_rows(restarted.samples().select("path", "release", "level"), expected)
    assert_readable_without_spark(
        tmp_path / "samples", restarted.samples().drop("release")
    )


def test_month_partition_is_read_and_overwritten_independently(spark, tmp_path):
    times = [MARCH_2015 - 1, MARCH_2015, MARCH_2015 + 1, None]
    rows = profile(1, "i", unixtime=times, temp=100.0) + profile(
        1, "o", unixtime=MARCH_2015
    )
    samples = spark.createDataFrame(rows, SAMPLES)
    archive = MonthlyArchive(spark, str(tmp_path))
    archive.write(samples)
    february_files = archive.read_month(2015, 2).inputFiles()
    assert february_files and all(
        "year=2015/month=2/" in path for path in february_files
    )

    archive.rewrite_month(
        samples.filter("leg = 'i'").withColumn("temp", F.lit(200.0)), 2015, 3
    )
    assert archive.read_month(2015, 2).inputFiles() == february_files
    assert_same_rows(
        archive.read().select("month", "leg", "level", "temp"),
        [
            (2, "i", 0, 100.0),
            (3, "i", 1, 200.0),
            (3, "i", 2, 200.0),
            (0, "i", 3, 100.0),
        ],
    )
    assert_readable_without_spark(tmp_path, archive.read())
    assert archive.read_month(2015, 4).collect() == []


def test_plain_spark_reads_month_partition_after_rerun(spark, mission, tmp_path):
    for _ in range(2):
        inventory = monthly_leg_archive(spark, mission, output=f"{tmp_path}/archive")
    month_df = spark.read.parquet(f"{tmp_path}/archive/year=2015/month=2")
    expected = (
        inventory.filter("year = 2015 AND month = 2")
        .select("leg", "row_count")
        .collect()
    )
    assert expected
    assert_same_rows(month_df.groupBy("leg").count(), expected)
    archive_df = spark.read.parquet(f"{tmp_path}/archive", recursiveFileLookup=True)
    assert archive_df.count() == read_samples(spark, mission).count()


@pytest.mark.parametrize("stop_at", ["partials", "summary"])
def test_block_summaries_count_each_batch_exactly_once_after_failure(
    spark, tmp_path, stop_at
):
    first_df, second_df = (
        spark.createDataFrame(profile(-1, alt_temp=96.0, temp=temps), SAMPLES)
        for temps in ([100.0, 110.0], [150.0])
    )
    path = f"{tmp_path}/summaries"
    BlockSummaries(spark, path).add(first_df, "first")
    with stopped_before_commit(stop_at):
        BlockSummaries(spark, path).add(second_df, "second")
    for name, batch in [
        ("first", first_df),
        ("second", second_df),
        ("second", second_df),
    ]:
        BlockSummaries(spark, path).add(batch, name)
    assert_same_rows(
        BlockSummaries(spark, path).read(), [("i", -20, 0, 96.0, 3, 120.0, 700**0.5)]
    )
    assert_readable_without_spark(f"{path}/summary", BlockSummaries(spark, path).read())


def test_revisions_replace_whole_profiles_in_any_order(spark, tmp_path):
    def make_feed(*deliveries: dict):
        return spark.createDataFrame(list(deliveries), PROFILE_FEED)

    def read_store():
        return store.read().select("orbit", "level", "revision", "temp")

    store = RevisedSamples(spark, str(tmp_path))
    initial_rows = [
        row for orbit in (1, 2, 3) for row in profile(orbit, temp=[100.0, 101.0])
    ]
    store.initialise(spark.createDataFrame(initial_rows, SAMPLES))
    rows_before = read_store().collect()
    newer = make_feed(
        make_feed_row(5, 1, 2, temp=[200.0]),
        make_feed_row(6, 2, 1, temp=[]),
        make_feed_row(7, None),
    )
    late = make_feed(
        make_feed_row(8, 1, 1, temp=[1.0] * 3),
        make_feed_row(4, 2, 1, temp=[1.0]),
        make_feed_row(9, 4, temp=[400.0]),
    )

    store.publish()
    with stopped_before_commit("versions"):
        store.merge(newer, "newer")
    assert_same_rows(read_store(), rows_before)
    for name, batch in [
        ("newer", newer),
        ("late", late),
        ("newer", newer),
        ("resent", late),
    ]:
        store.merge(batch, name)

    expected = [
        (1, 0, 2, 200.0),
        (3, 0, None, 100.0),
        (3, 1, None, 101.0),
        (4, 0, 0, 400.0),
    ]
    assert_same_rows(read_store(), expected)
    assert_same_rows(store.quarantined().select("delivery_id"), [(7,)])
    with stopped_before_commit("samples"):
        store.publish()
    assert_same_rows(store.publish(), store.read())
    assert_readable_without_spark(tmp_path / "samples", read_store())
    assert read_samples(spark, f"{tmp_path}/samples").count() == len(expected)


def test_merging_one_profile_writes_only_its_own_rows(spark, mission, tmp_path):
    def count_rows_on_disk() -> int:
        return sum(
            pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
        )

    store = RevisedSamples(spark, str(tmp_path))
    store.initialise(read_samples(spark, mission))
    count_before = count_rows_on_disk()
    store.merge(
        spark.createDataFrame([make_feed_row(1, 812, temp=[1.0] * 55)], PROFILE_FEED),
        "one",
    )
    assert count_rows_on_disk() == count_before + 55


def test_finding_revised_profiles_does_not_scan_initial_samples(
    spark, tmp_path, stage_total
):
    samples = spark.range(50_000).selectExpr(
        "id div 50 AS orbit", "'i' AS leg", "id % 50 AS level"
    )
    store = RevisedSamples(spark, str(tmp_path))
    store.initialise(samples)
    store.merge(
        spark.createDataFrame([make_feed_row(1, 7, temp=[1.0])], PROFILE_FEED), "one"
    )
    input_records_before = stage_total("inputRecords")
    assert store.read().count() == 50_000 - 49
    assert stage_total("inputRecords") - input_records_before < 1.5 * 50_000


@pytest.mark.usefixtures("any_limits")
@pytest.mark.parametrize("feed_first", [False, True])
def test_edge_case_sample_and_feed_precedence_ignores_load_order(
    spark, tmp_path, feed_first
):
    first_rows = [
        row for orbit in (1, 2, 3, 4) for row in profile(orbit, temp=[100.0, 101.0])
    ]
    first_rows += profile(1, None, temp=102.0)
    second_rows = (
        profile(1, temp=110.0) + profile(2, temp=120.0) + profile(1, None, temp=103.0)
    )
    feed = [make_feed_row(1, 1, temp=[200.0])] * 2 + [
        make_feed_row(2, 4),
        make_feed_row(3, 5, None, temp=[5.0]),
    ]
    store = RevisedSamples(spark, str(tmp_path))
    steps = [
        (store.initialise, first_rows, SAMPLES),
        (store.initialise, second_rows, SAMPLES),
        (store.merge, [], PROFILE_FEED),
    ]
    steps.insert(0 if feed_first else 1, (store.merge, feed, PROFILE_FEED))
    for batch_id, (ingest, rows, schema) in enumerate(steps):
        ingest(spark.createDataFrame(rows, schema), str(batch_id))

    keyed_rows = [
        (1, "i", 200.0),
        (2, "i", 120.0),
        (3, "i", 100.0),
        (3, "i", 101.0),
        (5, "i", 5.0),
    ]
    null_leg_rows = [(1, None, 102.0), (1, None, 103.0)]
    assert_same_rows(
        store.publish().select("orbit", "leg", "temp"), keyed_rows + null_leg_rows
    )


def test_new_store_scans_source_samples_once(spark, tmp_path, stage_total):
    source = write_tables(tmp_path / "in", samples=profile(1, temp=range(50_000)))
    upsert_profile_revisions(spark, source, batches=1, output=f"{tmp_path}/merged")
    # Expect one scan to store the samples and one scan of the stored versions to publish them.
    assert stage_total("inputRecords") < 2.5 * 50_000


@pytest.mark.parametrize("tables", ["awkward_mission", "empty_mission"])
def test_rerun_skips_batches_committed_by_initial_load(
    spark, tmp_path, request, tables
):
    source = request.getfixturevalue(tables)
    upsert_profile_revisions(spark, source, output=str(tmp_path))
    stored_files = sorted(tmp_path.rglob("*"))
    upsert_profile_revisions(spark, source, output=str(tmp_path))
    assert sorted(tmp_path.rglob("*")) == stored_files


def test_initial_batch_digest_includes_null_keys_and_duplicates(spark, tmp_path):
    rows = profile(1, temp=[100.0, None]) * 2 + profile(2, None, temp=2.0)
    source = write_tables(tmp_path / "in", samples=[*rows, {"orbit": 3, "leg": "i"}])
    upsert_profile_revisions(spark, source, output=f"{tmp_path}/merged")
    (batch_dir,) = (tmp_path / "merged" / "versions").glob("batch=samples-*")
    assert (
        batch_dir.name
        == f"batch=samples-{_compute_digest(read_samples(spark, source))}"
    )


def test_samples_with_null_orbit_are_not_published(spark, tmp_path):
    source = write_tables(
        tmp_path / "in", samples=profile(1, temp=1.0) + profile(None, temp=2.0)
    )
    with pytest.raises(ValueError):
        upsert_profile_revisions(spark, source, output=f"{tmp_path}/merged")
    assert not (tmp_path / "merged" / "samples").exists()


def test_task_retries_do_not_change_batch_digest(spark, awkward_mission):
    samples = read_samples(spark, awkward_mission)
    observed_df, get_digest = _observe_digest(samples)
    # Sorting runs the scan tasks twice, which simulates recomputation after executor loss.
    observed_df.orderBy("temp").write.save(format="noop", mode="append")
    assert get_digest() == _compute_digest(samples)


def test_incremental_runs_merge_new_data_and_are_idempotent(spark, tmp_path):
    first_source, second_source = (
        write_tables(
            tmp_path / str(orbit),
            samples=profile(orbit, alt_temp=96.0, temp=[100.0] * orbit),
            profile_feed=[make_feed_row(orbit, 10 + orbit, temp=[1.0])],
        )
        for orbit in (1, 2)
    )
    for source in (first_source, second_source, second_source):
        summary = incremental_bin_summaries(
            spark, source, batches=1, output=f"{tmp_path}/sums"
        )
        samples = upsert_profile_revisions(
            spark, source, batches=1, output=f"{tmp_path}/merged"
        )
    assert_same_rows(summary.select("temp_count"), [(3,)])
    assert_same_rows(
        samples.groupBy("orbit").count(), [(1, 1), (2, 2), (11, 1), (12, 1)]
    )
