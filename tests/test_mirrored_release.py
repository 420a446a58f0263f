"""Test that an incremental sync matches a full rebuild while processing only changed files."""

import os
from pathlib import Path

import pandas as pd
import pytest

from limbwise.plans.archive import consolidate_release, sync_release
from limbwise.schema import MEASURES, SAMPLE_KEY
from limbwise.settings import BUCKET_ORBITS
from limbwise.sources.archive import BadFilesError
from limbwise.stores.mirrored_release import MassRemovalError
from tests.support.archive import read_valid_files
from tests.support.compare import assert_readable_without_spark, assert_same_rows
from tests.support.failures import stopped_after_commit, stopped_before_commit
from tests.support.files import (
    make_counting_decoder,
    npz_bytes,
    make_profile_variables,
    write_files,
)

COLUMNS = ["path", *SAMPLE_KEY, *MEASURES]
ORBITS = (1, 2, 3, 1001, 2001, 3001)


def content(levels: int = 4, warmth: float = 0) -> bytes:
    return npz_bytes(make_profile_variables(levels, 2, warmth=warmth))


def orbit_file_path(tree: str, orbit: int) -> Path:
    return Path(tree, f"t_v01r00/temp_{orbit}in.npz")


def list_stored_files(output: str) -> set[Path]:
    return set(Path(output, "samples").glob("*/*.parquet"))


def read_changes(output: str) -> dict[int, str]:
    changes = pd.read_parquet(f"{output}/changes")
    return dict(
        zip(changes.path.str.extract(r"temp_(\d+)in")[0].astype(int), changes.change)
    )


def assert_matches_full_rebuild(spark, tree: str, output: str) -> None:
    rebuilt = consolidate_release(spark, tree).select(COLUMNS)
    assert_readable_without_spark(f"{output}/samples", rebuilt)


@pytest.fixture
def tree(tmp_path) -> str:
    files = {f"t_v01r00/temp_{orbit}in.npz": content() for orbit in ORBITS}
    return write_files(tmp_path / "tree", files)


@pytest.fixture
def output(spark, tree, tmp_path) -> str:
    sync_release(spark, tree, output=f"{tmp_path}/mirror")
    return f"{tmp_path}/mirror"


def test_initial_sync_loads_all_valid_files(spark, source):
    expected = [
        (file.path, file.orbit, file.leg, *row)
        for file in read_valid_files(source, (1, 0))
        for row in file.samples.itertuples()
    ]
    assert_same_rows(sync_release(spark, source).select(COLUMNS), expected)


@pytest.mark.usefixtures("any_limits")
def test_sync_processes_only_changed_files_and_partitions(spark, tree, output):
    before = list_stored_files(output)
    orbit_file_path(tree, 1).write_bytes(content(levels=2))
    orbit_file_path(tree, 2).write_bytes(content(warmth=9))
    os.utime(orbit_file_path(tree, 2), (0, 1000))
    orbit_file_path(tree, 1001).unlink()
    orbit_file_path(tree, 2002).write_bytes(content())
    decoder, calls = make_counting_decoder(spark)

    sync_release(spark, tree, decoder=decoder, output=output)
    expected_changes = {1: "changed", 2: "changed", 1001: "removed", 2002: "added"}
    assert read_changes(output) == dict.fromkeys(ORBITS, "same") | expected_changes
    assert calls.value == 3
    assert {file.parent.name for file in before & list_stored_files(output)} == {
        "orbits_by_1000=3"
    }
    assert_matches_full_rebuild(spark, tree, output)


def test_truncated_file_is_quarantined_until_replaced(spark, tree, output):
    orbit_file_path(tree, 2).write_bytes(content()[:50])
    assert sync_release(spark, tree, output=output).where("orbit = 2").isEmpty()
    assert pd.read_parquet(f"{output}/quarantine").reason.tolist() == ["unreadable"]
    orbit_file_path(tree, 2).write_bytes(content(levels=7))
    assert sync_release(spark, tree, output=output).where("orbit = 2").count() == 7
    assert pd.read_parquet(f"{output}/quarantine").empty


@pytest.mark.parametrize("stopped", [stopped_before_commit, stopped_after_commit])
def test_sync_recovers_from_interrupted_commit_even_if_files_change_again(
    spark, tree, output, stopped
):
    for orbit in (4, 1002):
        orbit_file_path(tree, orbit).write_bytes(content())
    with stopped("samples"):
        sync_release(spark, tree, output=output)
    for orbit in (4, 1002):
        orbit_file_path(tree, orbit).unlink()
    sync_release(spark, tree, output=output)
    assert_matches_full_rebuild(spark, tree, output)


def test_noop_and_rejected_syncs_leave_samples_unchanged(
    spark, tree, output, configure
):
    before = list_stored_files(output)
    sync_release(spark, tree, output=output)
    orbit_file_path(tree, 1).write_bytes(b"")
    with pytest.raises(BadFilesError):
        sync_release(spark, tree, strict=True, output=output)
    for orbit in ORBITS[:4]:
        orbit_file_path(tree, orbit).unlink()
    with pytest.raises(MassRemovalError, match="4 of 6"):
        sync_release(spark, tree, output=output)
    configure(BUCKET_ORBITS.key, 100)
    with pytest.raises(ValueError, match="other buckets"):
        sync_release(spark, tree, max_removed=1, output=output)
    assert list_stored_files(output) == before
