"""Test file checksums and duplicate classification in the release manifest."""

import hashlib

import pytest
from pyspark.sql import functions as F

from limbwise.plans.archive import release_manifest
from limbwise.sources.archive import checksum_files, scan_folder
from tests.support.compare import assert_same_rows
from tests.support.files import write_files

# Maps each test file's path to (content, expected copy_of, expected copy_kind).
FILES = {
    "z_v01r00/temp_1in": (b"one", None, None),
    "z_v01r00/temp_1in (1)": (b"one", "z_v01r00/temp_1in", "second_copy"),
    "z_v01r00/temp_1out": (b"one", "z_v01r00/temp_1in", "misnamed"),
    "a_v01r01/temp_1in": (b"one", "z_v01r00/temp_1in", "carried_over"),
    "a/temp_1in": (b"one", "z_v01r00/temp_1in", "carried_over"),
    "z_v01r00/notes": (b"one", None, None),
    "z_v01r00/temp_2in": (b"", None, None),
    "z_v01r00/temp_3in": (b"", None, None),
    "z_v01r00/temp_4in.gz": (bytes(3 * 2**20), None, None),
}


@pytest.mark.usefixtures("any_limits")
def test_duplicates_reference_earliest_release(spark, tmp_path):
    root = write_files(
        tmp_path, {path: content for path, (content, *_) in FILES.items()}
    )
    path, copy_of = (
        F.replace(name, F.lit(f"file:{root}/")) for name in ("path", "copy_of")
    )
    expected = [
        (path, len(content), hashlib.sha256(content).hexdigest(), *copy_fields)
        for path, (content, *copy_fields) in FILES.items()
    ]
    manifest = release_manifest(spark, root)
    assert_same_rows(
        manifest.select(path, "size_bytes", "sha256", copy_of, "copy_kind"), expected
    )


def test_deleted_file_has_null_checksum(spark, tmp_path):
    files = scan_folder(spark, write_files(tmp_path, {"temp_1in": b"x"}))
    (tmp_path / "temp_1in").unlink()
    assert [row.sha256 for row in checksum_files(files).collect()] == [None]
