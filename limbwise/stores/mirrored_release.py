"""A sample table kept in sync with a folder of profile files as they are added, changed or removed.

Every sample carries the ``path``, ``modified_at`` and ``size_bytes`` of its source file, which add
negligible storage after compression. The table therefore tracks its own files and needs no ledger
that could drift out of sync: the next run's comparison picks up any work an interrupted run left.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limbwise.operators.file_changes import compare_listings
from limbwise.operators.levels import flatten
from limbwise.operators.skew import join_lookup
from limbwise.schema import SAMPLE_COLUMNS
from limbwise.sources.archive import (
    decode_files,
    parse_profile_key_from_path,
    quarantine_bad_files,
)
from limbwise.sources.npz import decode_npz
from limbwise.sources.payload import Decoder
from limbwise.storage.batches import BucketPartitionedTable, orbit_buckets
from limbwise.storage.outputs import publish
from limbwise.storage.workspace import stage_with_totals

_SAMPLES_SCHEMA = (
    f"path string, modified_at timestamp_ntz, size_bytes long, {SAMPLE_COLUMNS}"
)
_CHANGE_TYPES = ("added", "changed", "removed", "same")


class MassRemovalError(RuntimeError):
    """Raised when so many files are missing that a wrong source is more likely than a deletion."""


class MirroredRelease:
    """A ``samples`` table partitioned by orbit bucket, plus the latest ``changes`` and ``quarantine``.

    After each ``sync``, the table matches a full reload of the files. A change that preserves both
    a file's size and its modification time is not detected.
    """

    def __init__(
        self, spark: SparkSession, path: str, decoder: Decoder = decode_npz
    ) -> None:
        self._path, self._decoder = path, decoder
        self._buckets = orbit_buckets(spark)
        self._samples = BucketPartitionedTable(
            spark, f"{path}/samples", _SAMPLES_SCHEMA, self._buckets
        )

    def samples(self) -> DataFrame:
        """Return all samples with their source file metadata."""
        return self._samples.read()

    def sync(
        self, files: DataFrame, *, max_removed: float = 0.5, strict: bool = False
    ) -> DataFrame:
        """Sync to a complete table of files with ``size_bytes``, and return each path's ``change``.

        Only added or changed files are read, and only affected orbit buckets are rewritten. A bad
        file has its existing samples deleted and is retried as ``added`` on every run. The run fails
        before modifying any samples if the fraction of tracked files removed exceeds
        ``max_removed``, or if any file is bad in strict mode.
        """
        if not 0 <= max_removed <= 1:
            raise ValueError(f"max_removed must be from 0 to 1, not {max_removed!r}")
        self._samples.create()
        change = F.col("change")
        tracked_files = self.samples().filter(F.col("level") == 0)
        changes, counts = stage_with_totals(
            compare_listings(tracked_files, files),
            **{name: F.count_if(change == name) for name in _CHANGE_TYPES},
        )
        stale_count = counts["changed"] + counts["removed"]
        if counts["removed"] > max_removed * (stale_count + counts["same"]):
            raise MassRemovalError(
                f"{counts['removed']} of {stale_count + counts['same']} files are gone; "
                "raise max_removed if that is intended"
            )
        decoded_df = decode_files(
            _filter_added_or_changed(files, changes, counts), self._decoder
        )
        new_samples = flatten(
            quarantine_bad_files(decoded_df, f"{self._path}/quarantine", strict=strict)
        )
        self._exchange(
            changes.filter(change.isin("changed", "removed")), stale_count, new_samples
        )
        return publish(changes, f"{self._path}/changes")

    def _exchange(
        self, stale_files: DataFrame, stale_count: int, new_samples: DataFrame
    ) -> None:
        """Delete the samples of the ``stale_count`` stale files and insert the new samples."""
        orbits = new_samples.select("orbit").union(
            stale_files.select(parse_profile_key_from_path()["orbit"])
        )
        affected_buckets = [
            bucket_id
            for (bucket_id,) in orbits.select(self._buckets.value).distinct().collect()
        ]
        if affected_buckets:
            existing_df = self._samples.read(affected_buckets)
            stale_paths = stale_files.select("path")
            unchanged_df = join_lookup(
                existing_df, stale_paths, ["path"], "left_anti", max_rows=stale_count
            )
            self._samples.replace(
                unchanged_df.unionByName(new_samples.select(unchanged_df.columns)),
                affected_buckets,
            )


def _filter_added_or_changed(
    files: DataFrame, changes: DataFrame, counts: dict[str, int]
) -> DataFrame:
    """Return added and changed files, joining the smaller path set to avoid shuffling content."""
    is_mostly_new = counts["same"] < counts["added"] + counts["changed"]
    change_types, join_type = (
        (["same"], "left_anti")
        if is_mostly_new
        else (["added", "changed"], "left_semi")
    )
    paths = changes.filter(F.col("change").isin(change_types)).select("path")
    return join_lookup(
        files,
        paths,
        ["path"],
        join_type,
        max_rows=sum(counts[name] for name in change_types),
    )
