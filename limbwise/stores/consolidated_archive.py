"""A sample table ingested from a full archive in resumable loads."""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limbwise.operators.levels import flatten
from limbwise.operators.selection import batch_number, all_not_null
from limbwise.operators.skew import join_lookup
from limbwise.schema import SAMPLE_COLUMNS
from limbwise.sources.archive import (
    decode_files,
    parse_release_name_from_path,
    filter_valid_profiles,
)
from limbwise.sources.npz import decode_npz
from limbwise.sources.payload import Decoder
from limbwise.storage.batches import BatchPartitionedTable, Buckets
from limbwise.storage.workspace import cached, materialize


class ConsolidatedArchive:
    """A ``samples`` table partitioned by release, and a ``ledger`` of ingested and rejected files.

    Each load writes a numbered batch to both, samples first, and is committed by the ledger write.
    If it fails between the two writes, the next load reuses its number and replaces its samples.
    """

    def __init__(
        self, spark: SparkSession, path: str, decoder: Decoder = decode_npz
    ) -> None:
        columns = f"path string, {SAMPLE_COLUMNS}, release string"
        release_buckets = Buckets("release", F.col("release"))
        self._samples = BatchPartitionedTable(
            spark, f"{path}/samples", columns, release_buckets
        )
        self._ledger = BatchPartitionedTable(
            spark, f"{path}/ledger", "path string, status string"
        )
        self._decoder = decoder

    def ingest(
        self, files: DataFrame, loads: int = 1, stop_after: int | None = None
    ) -> None:
        """Ingest files not yet in the ledger, in up to ``loads`` separately committed batches.

        A failure loses at most one load. ``stop_after`` limits the number of loads in this run.
        """
        for batch_files in islice(
            self._pending_parts(files.drop("modified_at"), loads), stop_after
        ):
            self._load(batch_files)

    def ledger(self) -> DataFrame:
        """Return the ``path`` and ``status`` of every processed file."""
        return self._ledger.read()

    def samples(self) -> DataFrame:
        """Return the samples from all committed loads, with their ``path`` and ``release``."""
        return self._samples.read(but_not=self._next_load())

    def _pending_parts(self, files: DataFrame, loads: int) -> Iterator[DataFrame]:
        """Yield the unprocessed files of each batch, skipping batches that are already complete.

        Files are anti-joined to the processed paths or semi-joined to the pending ones, whichever
        set is smaller. That set can almost always be broadcast, which avoids shuffling file content.
        """
        batch_expr = batch_number(["path"], loads)
        is_processed = all_not_null("status")
        if not self._ledger.names():
            yield from (
                files.filter(batch_expr == batch_id) for batch_id in range(loads)
            )
            return
        paths = materialize(files.select("path").join(self.ledger(), "path", "left"))
        progress = paths.groupBy(batch_expr).agg(
            F.count_if(is_processed), F.count_if(~is_processed)
        )
        for batch_id, processed_count, pending_count in sorted(progress.collect()):
            if not pending_count:
                continue
            join_type = "left_anti" if processed_count < pending_count else "left_semi"
            lookup_df = paths.filter(
                (batch_expr == batch_id)
                & (is_processed == (processed_count < pending_count))
            )
            batch_files = files.filter(batch_expr == batch_id)
            yield join_lookup(
                batch_files,
                lookup_df,
                ["path"],
                join_type,
                max_rows=min(processed_count, pending_count),
            )

    def _next_load(self) -> str:
        return str(len(self._ledger.names()))

    def _load(self, files: DataFrame) -> None:
        load_id = self._next_load()
        self._samples.withdraw(load_id)
        with cached(decode_files(files, self._decoder)) as decoded_df:
            profiles = filter_valid_profiles(decoded_df).withColumn(
                "release", parse_release_name_from_path()
            )
            self._samples.append(flatten(profiles), load_id)
            self._ledger.append(decoded_df, load_id)
