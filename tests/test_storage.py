from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from limbwise.settings import BUCKET_ORBITS
from limbwise.storage.batches import (
    BatchPartitionedTable,
    BucketPartitionedTable,
    orbit_buckets,
)
from limbwise.storage.outputs import publish
from limbwise.storage.workspace import (
    CHECKPOINT_SETTING,
    ScratchSpace,
    get_shared_folder,
    stage,
)
from limbwise.stores.profile_table import ProfileVersions
from tests.support.compare import assert_readable_without_spark, assert_same_rows
from tests.support.failures import stopped_before_commit


@pytest.fixture
def table(spark, tmp_path) -> BatchPartitionedTable:
    return BatchPartitionedTable(spark, f"{tmp_path}/table", "id long")


def orbits(spark, *orbit_numbers: int):
    return spark.range(1).select(F.explode(F.lit(list(orbit_numbers))).alias("orbit"))


def session_stub(master: str, settings: dict[str, str]) -> SimpleNamespace:
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_replace_preserves_other_buckets_and_old_versions(spark, tmp_path):
    table = BucketPartitionedTable(
        spark, f"{tmp_path}/table", "orbit long", orbit_buckets(spark)
    )
    table.replace(orbits(spark, 1, 1001, 2001), {0, 1, 2})
    (untouched_file,) = (tmp_path / "table" / "orbits_by_1000=2").iterdir()
    table.replace(orbits(spark, 2, 2002), {0, 1})

    assert_same_rows(table.read(), [(2,), (2001,)])
    assert_readable_without_spark(tmp_path / "table", table.read())
    assert_readable_without_spark(tmp_path / "_table.versions", orbits(spark, 1, 1001))
    assert untouched_file.exists()


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(spark.range(2), "a")
    failing_df = spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull())
    with pytest.raises(PySparkException):
        table.append(failing_df, batch="b")
    assert "b" not in table
    assert_same_rows(table.read(), [(0,), (1,)])


def test_append_is_idempotent_per_batch_name(spark, table):
    for batch in ("2015/03: a", "a", "2015/03: a", "a"):
        table.append(spark.range(1), batch)
    assert table.read().count() == 2 and table.names() == ["2015/03: a", "a"]


def test_uncommitted_batch_is_invisible_to_all_readers(spark, table, tmp_path):
    with stopped_before_commit("table"):
        table.append(spark.range(5), "stopped")
    table.append(spark.range(1), "other")
    assert "other" in table and "stopped" not in table
    assert_readable_without_spark(tmp_path / "table", spark.range(1))


def test_reading_missing_table_raises_file_not_found(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_new_version_supersedes_profile_without_rewriting_files(
    spark, tmp_path, configure
):
    schema = "orbit long, leg string, note string"
    table = ProfileVersions(spark, str(tmp_path), schema)
    initial_df = spark.createDataFrame(
        [(1, "i", "a"), (2, "i", "a"), (50_000, "i", "a")], schema
    )
    updates_df = spark.createDataFrame([(2, "i", "b"), (3, "i", "b")], schema)
    table.offer(initial_df, "1")
    files_before = set(table.read().inputFiles())
    table.offer(updates_df, "2")

    assert_same_rows(
        table.newest().drop("leg"), [(1, "a"), (2, "b"), (3, "b"), (50_000, "a")]
    )
    assert files_before < set(table.read().inputFiles())
    configure(BUCKET_ORBITS.key, 7)
    with pytest.raises(ValueError, match="is split by"):
        ProfileVersions(spark, str(tmp_path), schema).offer(updates_df, "3")


def test_read_prunes_unrequested_buckets(spark, tmp_path):
    table = BatchPartitionedTable(
        spark, f"{tmp_path}/table", "orbit long", orbit_buckets(spark)
    )
    for batch in ("1", "2", "2"):
        table.append(orbits(spark, 7, 50_000), batch)
    for file in tmp_path.glob("table/*/orbits_by_1000=50/*"):
        file.write_text("spoilt for the test")
    assert table.buckets_of("2") == {0, 50}
    assert_same_rows(table.read({0}), [(7,), (7,)])


def test_scratch_tables_are_deleted_on_discard_or_exit_unless_kept(spark):
    with ScratchSpace() as scratch:
        tables = [scratch.stage(spark.range(1).coalesce(1)) for _ in range(3)]
        files = [Path.from_uri(table.inputFiles()[0]) for table in tables]
        scratch.discard(tables[0])
        scratch.keep(tables[1])
        assert [file.exists() for file in files] == [False, True, True]
    assert [file.exists() for file in files] == [False, True, False]


def test_scratch_and_default_output_use_checkpoint_dir(spark):
    for df in (stage(spark.range(3)), publish(spark.range(3), None)):
        assert all(
            spark.conf.get(CHECKPOINT_SETTING) in path for path in df.inputFiles()
        )


def test_only_local_session_falls_back_to_temp_dir():
    configured_session = session_stub("yarn", {CHECKPOINT_SETTING: "hdfs:///work/"})
    assert get_shared_folder(configured_session) == "hdfs:///work"
    assert get_shared_folder(session_stub("local[2]", {})).startswith("file:")
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(session_stub("yarn", {}))
