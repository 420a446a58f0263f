"""Streaming ingestion of profile files into a sample table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from limbwise.operators.levels import flatten
from limbwise.operators.revisions import FILE_PRECEDENCE
from limbwise.operators.selection import all_not_null, deduplicate_by_precedence
from limbwise.schema import PROFILE_KEY
from limbwise.sources.archive import (
    decode_files,
    list_folder,
    get_rejected_files,
    parse_release_from_path,
    filter_valid_profiles,
)
from limbwise.sources.npz import decode_npz
from limbwise.sources.payload import Decoder
from limbwise.storage.batches import BatchPartitionedTable
from limbwise.storage.folder import Folder
from limbwise.storage.outputs import publish
from limbwise.storage.workspace import cached
from limbwise.stores.profile_table import VersionedSamples
from limbwise.streaming.job import StreamJob


class LiveSamples(StreamJob):
    """Loads each profile's latest valid file into ``samples``; lists rejects in ``quarantine``.

    Precedence is by highest version, then revision, write time and path. Files outside any release
    are quarantined as ``no_release``. Each batch's top-ranked files are retained in ``versions``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        decoder: Decoder = decode_npz,
    ) -> None:
        super().__init__(spark, output)
        self._samples = VersionedSamples(spark, self.output, FILE_PRECEDENCE)
        self._quarantine = BatchPartitionedTable(
            spark, f"{self.output}/quarantine", "path string, reason string"
        )
        self._decoder = decoder

    def read(self) -> DataFrame:
        return self._samples.published()

    def quarantined(self) -> DataFrame:
        """Return the ``path`` and ``reason`` of every rejected file."""
        rejected = self._quarantine.read()
        if not Folder(self.spark, self.output).contains("empty_files"):
            return rejected
        return rejected.union(self.spark.read.parquet(f"{self.output}/empty_files"))

    def report_empty_files(self, folder: str) -> None:
        """Record a watched folder's empty files, which streaming reads skip, in ``empty_files``.

        An empty file may be an upload in progress, so each call overwrites the previous list.
        """
        empty_files = list_folder(self.spark, folder).filter(F.col("size_bytes") == 0)
        validated = self._judged(empty_files.withColumn("content", F.lit(b"")))
        publish(get_rejected_files(validated), f"{self.output}/empty_files")

    def absorb(self, files: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of files."""
        batch_key = str(batch_id)
        with cached(self._judged(files)) as validated:
            self._quarantine.append(get_rejected_files(validated), batch_key)
            latest = deduplicate_by_precedence(
                filter_valid_profiles(validated), PROFILE_KEY, FILE_PRECEDENCE
            )
            self._samples.versions.offer(flatten(latest, keep_empty=True), batch_key)
        self._samples.publish([batch_key])

    def _judged(self, files: DataFrame) -> DataFrame:
        status = F.when(all_not_null("version"), F.col("status")).otherwise(
            "no_release"
        )
        decoded = decode_files(
            files.withColumns(parse_release_from_path()), self._decoder
        )
        return decoded.withColumn("status", status)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.absorb)
