"""A ledger of the expected checksums of an archive's files.

Each check is staged and then renamed to a plain Parquet folder ``check=<number>``, so an interrupted
check has no effect. The latest folder is a full snapshot of the ledger and the others are its
history. A corrupted or missing file keeps its expected checksum and is reported until restored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limbwise.operators.file_changes import is_fixity_failure, check_fixity
from limbwise.sources.archive import (
    Release,
    checksum_files,
    in_releases,
    parse_release_name_from_path,
)
from limbwise.storage.folder import Folder
from limbwise.storage.outputs import mark_output_folder, new_staging_folder
from limbwise.storage.workspace import ScratchSpace

_CHECK_PARTITION_PREFIX = "check="
_ENTRY_SCHEMA = """path string, state string, modified_at timestamp_ntz, size_bytes long, sha256 string,
    found_sha256 string, renamed_to string, checked_in int"""


class FixityLedger:
    """The fixity check history of one archive, stored in one folder. Assumes a single writer."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)

    def entries(self) -> DataFrame:
        """Return each path's latest ``check_fixity`` result and check number (``checked_in``)."""
        if check_id := self._latest():
            return self._spark.read.schema(_ENTRY_SCHEMA).parquet(
                self._path_of(check_id)
            )
        return self._spark.createDataFrame([], _ENTRY_SCHEMA)

    def check(
        self,
        files: DataFrame,
        releases: Sequence[Release] = (),
        *,
        accept_faults: bool = False,
    ) -> None:
        """Checksum each archive file once, compare it with the ledger and record the result.

        If ``releases`` is given, only their files are read and all other entries are unchanged.
        ``accept_faults`` first drops the entries that an earlier check found missing or
        corrupted. New failures are still reported.
        """
        mark_output_folder(self._folder)
        check_id = self._latest() + 1
        in_scope = in_releases(releases).eqNullSafe(True)
        ledger = self.entries().filter(F.isnull("renamed_to"))
        expected_df = ledger.filter(
            in_scope & ~is_fixity_failure() if accept_faults else in_scope
        )
        staging = new_staging_folder(self._spark, self._folder)
        with ScratchSpace() as scratch:
            actual_df = scratch.stage(checksum_files(files.filter(in_scope)))
            results = check_fixity(
                expected_df, actual_df, renames_within=_release_from_path()
            )
            checked_df = results.withColumn("checked_in", F.lit(check_id))
            checked_df.unionByName(ledger.filter(~in_scope)).write.parquet(staging.path)
        staging.move_to(self._path_of(check_id))

    def _latest(self) -> int:
        names = (
            name
            for name in self._folder.entries("")
            if name.startswith(_CHECK_PARTITION_PREFIX)
        )
        return max(
            (int(name.removeprefix(_CHECK_PARTITION_PREFIX)) for name in names),
            default=0,
        )

    def _path_of(self, check_id: int) -> str:
        return f"{self._folder.path}/{_CHECK_PARTITION_PREFIX}{check_id:d}"


def _release_from_path() -> Column:
    """Return the release to scope rename detection, so a later release's copy can't mask a loss."""
    return F.coalesce(parse_release_name_from_path(), F.lit(""))
