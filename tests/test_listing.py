"""Test distributed archive listing, directory pruning, and parity of folder and table sources."""

import logging
import os
from pathlib import Path

import pandas as pd
import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark.sql import functions as F

from limbwise.plans import archive
from limbwise.plans.figures import monthly_survey
from limbwise.plans.stability import stability_report
from limbwise.sources import listing
from limbwise.sources.archive import Release, decode_files, scan_folder
from limbwise.sources.listing import SCHEMES_SETTING, FileOpener, Listing, list_tree
from tests.support.compare import assert_same_rows
from tests.support.files import npz_bytes, make_profile_variables, write_files

VALID_CONTENT = npz_bytes(make_profile_variables(3, 5))


@pytest.fixture(scope="module")
def awkward_folder(awkward_mission, tmp_path_factory) -> str:
    table = pd.read_parquet(f"{awkward_mission}/profile_files.parquet")
    return write_files(
        tmp_path_factory.mktemp("archive"), dict(zip(table.path, table.content))
    )


@pytest.fixture
def examined(monkeypatch, tmp_path_factory):
    """Provide a function that returns every path that tasks have listed or stat-ed so far."""
    log = tmp_path_factory.mktemp("log") / "examined.txt"
    examine = listing._examine

    def log_paths(batches):
        for batch in batches:
            with log.open("a") as log_file:
                log_file.write(
                    "".join(f"{path}\n" for path in batch["path"].to_pylist())
                )
            yield batch

    monkeypatch.setattr(
        listing, "_examine", lambda batches: examine(log_paths(batches))
    )
    return lambda: log.read_text().splitlines()


def list_all_files(spark, root) -> Listing:
    return list_tree(spark, str(root), enter=F.lit(True), keep=F.lit(True))


def get_file_names(file_listing: Listing) -> list[str]:
    return sorted(Path(row.path).name for row in file_listing.files.collect())


def test_lists_visible_files_recursively_with_metadata(spark, tmp_path):
    names = ["top", "a/empty", "a/b c/5%+ü\n.npz", "a/b c/d/e/deep.gz", "x=1/[odd]*"]
    contents = {name: b"x" * (len(name) * (name != "a/empty")) for name in names}
    write_files(tmp_path, contents | {"_hidden/file": b"x", "a/.crc": b"x"})
    (tmp_path / "bare").mkdir()
    (tmp_path / "broken").symlink_to(tmp_path / "nowhere")
    for name in names:
        os.utime(tmp_path / name, (0, 86_400.25))

    file_listing = list_all_files(spark, tmp_path)
    mtime = pd.Timestamp("1970-01-02 00:00:00.25")
    expected = [
        (f"file:{tmp_path}/{name}", mtime, len(contents[name])) for name in names
    ]
    assert_same_rows(file_listing.files, expected)
    assert file_listing[1:] == (len(names), sum(map(len, contents.values())))


def test_follows_symlinks_and_skips_cycles(spark, tmp_path):
    write_files(tmp_path, {"tree/a/1": b"x", "tree/b/2": b"x", "elsewhere/3": b"x"})
    links = {
        "a/up": "..",
        "a/here": ".",
        "a/to_b": "../b",
        "b/to_a": "../a",
        "knot": "knot",
    }
    for name, target in (links | {"out": "../elsewhere"}).items():
        (tmp_path / "tree" / name).symlink_to(target)
    paths = list_all_files(spark, tmp_path / "tree").files.select("path")
    expected = ["a/1", "a/to_b/2", "b/2", "b/to_a/1", "out/3"]
    assert_same_rows(paths, [(f"file:{tmp_path}/tree/{name}",) for name in expected])


def test_file_deleted_after_listing_does_not_fail_job(spark, tmp_path):
    names = ["temp_1in.npz", "temp_2in.npz", "notes"]
    files = scan_folder(
        spark, write_files(tmp_path, dict.fromkeys(names, VALID_CONTENT))
    )
    (tmp_path / "temp_2in.npz").unlink()
    statuses = decode_files(files).select("orbit", "status")
    assert_same_rows(statuses, [(1, "ok"), (2, "vanished"), (None, "bad_name")])


def test_missing_mount_is_not_treated_as_deleted_files(tmp_path):
    with pytest.raises(FileNotFoundError):
        FileOpener().read(f"file:{tmp_path}/unmounted/temp_1in.npz")


def test_root_may_be_empty_or_single_file_but_must_exist(spark, tmp_path):
    assert list_all_files(spark, tmp_path).spread().collect() == []
    write_files(tmp_path, {"one": b"x", "two": b"x"})
    assert get_file_names(list_all_files(spark, tmp_path / "one")) == ["one"]
    with pytest.raises(FileNotFoundError):
        list_all_files(spark, tmp_path / "three")


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [("*/b", ["1", "3"]), ("[ab]/?", ["1", "2", "3"]), ("a/b/*", ["1"]), ("z*", [])],
)
def test_wildcards_match_single_directory_level(spark, tmp_path, pattern, expected):
    write_files(tmp_path, dict.fromkeys(["a/b/1", "a/2", "b/b/c/3", "4", "c/55"], b"x"))
    assert get_file_names(list_all_files(spark, f"{tmp_path}/{pattern}")) == expected


def test_large_listing_is_partitioned_and_not_collected_to_driver(
    spark, tmp_path, monkeypatch
):
    write_files(tmp_path, {f"t_v01r00/temp_{orbit}in.npz": b"" for orbit in range(200)})
    monkeypatch.setattr(listing, "_FILES_PER_TASK", 10)
    client = spark.sparkContext._gateway._gateway_client
    messages = []
    send = client.send_command

    def record_command(command, *args, **kwargs):
        messages.extend([command, send(command, *args, **kwargs)])
        return messages[-1]

    monkeypatch.setattr(client, "send_command", record_command)
    result = list_all_files(spark, tmp_path)
    assert result.files.count() == result.file_count == 200
    assert messages and not any("in.npz" in str(message) for message in messages)
    max_per_task = (
        result.files.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    )
    assert max_per_task == 10 and result.spread().rdd.getNumPartitions() == 20


@pytest.mark.parametrize(
    "job",
    [
        archive.consolidate_release,
        archive.sync_release,
        archive.scan_matching,
        stability_report,
        monthly_survey,
    ],
)
def test_single_release_job_prunes_other_releases(spark, tmp_path, examined, job):
    folders = [
        f"orbiter_{n}/temps_{name}" for n in range(2) for name in ("v01r00", "v01r01")
    ]
    job(
        spark,
        write_files(
            tmp_path, {f"{folder}/temp_701out.npz": VALID_CONTENT for folder in folders}
        ),
    )
    assert sum(path.endswith("temps_v01r00") for path in examined()) == 2
    assert not any("v01r01" in path for path in examined())


def test_release_impact_lists_two_releases_and_quarantines_empty_files(
    spark, tmp_path, examined
):
    files = {
        f"t_v01r0{n}/temp_{name}.npz": VALID_CONTENT
        for n in range(3)
        for name in ("1in", "2in")
    }
    source = write_files(tmp_path / "archive", files | {"t_v01r01/temp_2in.npz": b""})
    report = archive.release_impact(spark, source, output=f"{tmp_path}/out")
    assert_same_rows(report.select("old_count", "new_count").distinct(), [(2, 1)])
    assert pd.read_parquet(tmp_path / "out" / "quarantine").reason.tolist() == [
        "unreadable"
    ]
    assert not any("v01r02" in path for path in examined())


def test_skips_stat_for_files_not_matching_pattern(spark, tmp_path, examined):
    names = ["temp_701out.npz", "temp_701in.npz", "temp_901out.npz"]
    source = write_files(
        tmp_path, {f"temps_v01r00/{name}": VALID_CONTENT for name in names}
    )
    assert archive.scan_matching(spark, source).count() == 1
    assert [Path(path).name for path in examined() if path.endswith(".npz")] == names[
        :1
    ]


def test_release_listing_filters_by_release(spark, awkward_folder, examined):
    releases = [Release(2, 0), Release(3, 0)]
    catalogue = archive.release_listing(spark, awkward_folder, releases=releases)
    assert_same_rows(catalogue.select("version", "orbit"), [(2, 703), (3, 701)])
    assert not any("_v01" in path for path in examined())


@pytest.mark.parametrize(
    "job",
    [
        archive.release_listing,
        archive.release_inventory,
        archive.release_audit,
        archive.scan_matching,
        archive.release_changes,
        archive.release_impact,
        archive.consolidate_release,
        archive.resume_consolidation,
        stability_report,
    ],
)
def test_folder_and_table_sources_give_same_result(
    spark, awkward_mission, awkward_folder, job
):
    result = job(spark, awkward_folder)
    if "path" in result.columns:
        result = result.withColumn(
            "path", F.replace("path", F.lit(f"file:{awkward_folder}/"))
        )
    assert_same_rows(result, job(spark, awkward_mission))


def test_object_store_listing_includes_file_sizes(tmp_path, monkeypatch):
    class FakeS3FileSystem:
        @staticmethod
        def from_uri(uri: str):
            assert uri == "s3://bucket/"
            return SubTreeFileSystem(str(tmp_path), LocalFileSystem()), "bucket"

    monkeypatch.setattr(listing, "FileSystem", FakeS3FileSystem)
    write_files(
        tmp_path,
        {"bucket/a/file.gz": b"raw", "bucket/a/empty": b"", "bucket/a/b/c": b""},
    )
    opener = FileOpener()
    assert sorted(entry[:3] for entry in opener.children("s3a://bucket/a")) == [
        ("s3a://bucket/a/b", True, None),
        ("s3a://bucket/a/empty", False, 0),
        ("s3a://bucket/a/file.gz", False, 3),
    ]
    assert opener.read("s3a://bucket/a/file.gz") == b"raw"


def test_other_file_systems_fall_back_to_spark_with_warning(
    spark, tmp_path, configure, caplog
):
    source = write_files(
        tmp_path, {f"a b_v01r0{n}/temp_{n}in.npz": VALID_CONTENT for n in range(2)}
    )
    expected = archive.consolidate_release(spark, source)
    configure(SCHEMES_SETTING, "hdfs")
    with caplog.at_level(logging.WARNING):
        assert "content" in scan_folder(spark, source).columns
    assert "passes over empty files" in caplog.text
    assert_same_rows(archive.consolidate_release(spark, source), expected)
    assert archive.release_listing(spark, source).count() == 2


@pytest.mark.parametrize("ending", ["", "/*", "/*/*_v01r0?"])
def test_spark_fallback_scans_only_requested_release(
    spark, tmp_path, configure, ending
):
    configure(SCHEMES_SETTING, "hdfs")
    folders = [
        f"{parent}/t_v01r0{n}" for parent in ("plain", "o[d]d {a,b}*") for n in range(2)
    ]
    root = (
        write_files(
            tmp_path, {f"{folder}/temp_1in.npz": VALID_CONTENT for folder in folders}
        )
        + ending
    )
    files = scan_folder(spark, root, Release(1, 0))
    assert ["v01r00" in path for path in files.inputFiles()] == [True, True]
    assert files.count() == 2
    assert scan_folder(spark, root, Release(9, 9)).collect() == []
    with pytest.raises(FileNotFoundError):
        scan_folder(spark, f"{tmp_path}/absent", Release(1, 0))


def test_inventory_counts_file_issues_per_release(spark, tmp_path):
    sizes = {
        "temp_7in": 2,
        "temp_7out": 0,
        "temp_07out (1)": 3,
        "temp_9in": 4,
        "notes": 5,
    }
    files = {f"t_v01r00/{name}": b"x" * size for name, size in sizes.items()}
    source = write_files(tmp_path, files | {"t_v01r01/log": b"", "temp_1in": b"x"})
    assert_same_rows(
        archive.release_inventory(spark, source),
        [
            (1, 0, 5, 14, 1, 1, 1, 3, 2, 1, 7, 9),
            (1, 1, 1, 0, 1, 1, 0, 0, 0, 0, None, None),
            (None, None, 1, 1, 0, 0, 0, 1, 1, 1, 1, 1),
        ],
    )
