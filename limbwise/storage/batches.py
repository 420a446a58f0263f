"""Two plain Parquet table layouts used by the stores and streaming jobs.

``BatchPartitionedTable`` ingests data. Each batch is written to a staging folder and renamed to
``batch=<name>``, so the write is atomic and the folder's existence marks the batch as committed.
``BucketPartitionedTable`` holds data derived from those batches and is overwritten per bucket.
Buckets can always be recomputed, so replaying a batch recovers from an interrupted run. Both
assume a single writer and require a file system with atomic folder renames.
"""

from collections.abc import Callable, Collection
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from limbwise.functions.numbers import floor_div
from limbwise.settings import BUCKET_ORBITS
from limbwise.storage.folder import Folder
from limbwise.storage.outputs import (
    mark_output_folder,
    new_staging_folder,
    rebalance_for_write,
    replace_partitions,
    move_to_versions,
)

BUCKET_COUNT = 4096

_DAYS_PER_BUCKET = 256

# A batch that is never replayed may be named by a callable, evaluated after its data is written.
BatchName = str | Callable[[], str]


class Buckets(NamedTuple):
    """A partition column with bounded cardinality and the expression that computes it."""

    name: str
    value: Column

    def filed(self, rows: DataFrame) -> DataFrame:
        """Add the bucket column and rebalance the rows for a write partitioned by it."""
        return rebalance_for_write(rows.withColumn(self.name, self.value), self.name)


def orbit_buckets(spark: SparkSession, orbit_col: str = "orbit") -> Buckets:
    """Bucket by orbit range, so a batch of recent orbits affects few partitions."""
    width = BUCKET_ORBITS.get(spark)
    return Buckets(
        f"orbits_by_{width}", F.pmod(floor_div(orbit_col, width), BUCKET_COUNT)
    )


def day_buckets() -> Buckets:
    """Bucket by ranges of the ``day`` column."""
    bucket_id = F.pmod(floor_div(F.unix_date("day"), _DAYS_PER_BUCKET), BUCKET_COUNT)
    return Buckets(f"days_by_{_DAYS_PER_BUCKET}", bucket_id)


class BatchPartitionedTable:
    """A table with the schema ``columns``, partitioned by batch and optionally by bucket.

    Rows are rebalanced by bucket before writing, unless the bucket column is part of the schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        buckets: Buckets | None = None,
    ) -> None:
        self._spark = spark
        self._root = Folder(spark, path)
        self._schema = StructType.fromDDL(columns)
        self._buckets = buckets

    def __contains__(self, batch: str) -> bool:
        return self._root.contains(_batch_partition_name(batch))

    def names(self) -> list[str]:
        """Return the names of the committed batches."""
        return [unquote(entry.partition("=")[2]) for entry in self._root.entries("")]

    def folder(self, batch: str) -> Folder:
        """Return the partition folder for a batch."""
        return Folder(self._spark, f"{self._root.path}/{_batch_partition_name(batch)}")

    def buckets_of(self, batch: str) -> set[int]:
        """Return the numeric IDs of the buckets in which a batch has rows."""
        entries = (entry.partition("=") for entry in self.folder(batch).entries(""))
        return {int(bucket_id) for _, _, bucket_id in entries}

    def append(self, rows: DataFrame, batch: BatchName) -> None:
        """Append a batch, skipping it if one with the same name is already committed."""
        if not callable(batch) and batch in self:
            return
        rows, partition_by = rows.to(self._schema), []
        if self._buckets:
            self._require_same_buckets()
            partition_by = [self._buckets.name]
            if self._buckets.name not in rows.columns:
                rows = self._buckets.filed(rows)
        staging = new_staging_folder(self._spark, self._root)
        rows.write.parquet(staging.path, partitionBy=partition_by)
        staging.move_to(self.folder(batch() if callable(batch) else batch).path)

    def withdraw(self, batch: str) -> None:
        """Move a batch out of the table, if present, so its name can be reused."""
        move_to_versions(self._spark, self._root, _batch_partition_name(batch))

    def read(
        self, buckets: Collection[int] | None = None, *, but_not: str | None = None
    ) -> DataFrame:
        """Read the table, optionally pruning to ``buckets`` and excluding batch ``but_not``."""
        if not self._root.contains(""):
            raise FileNotFoundError(f"no batch has been written to {self._root.path}")
        read_schema = StructType([*self._schema]).add("batch", "string")
        if buckets is not None:
            read_schema.add(self._buckets.name, "long")
        rows = self._spark.read.schema(read_schema).parquet(self._root.path)
        if buckets is not None:
            rows = rows.filter(F.col(self._buckets.name).isin(*buckets))
        if but_not is not None:
            rows = rows.filter(F.col("batch") != but_not)
        return rows.select(self._schema.names)

    def _require_same_buckets(self) -> None:
        marker = f"_{self._buckets.name}"
        if not self._root.contains(marker) and self._root.entries(""):
            raise ValueError(
                f"{self._root.path} is split by other buckets than {marker[1:]}"
            )
        self._root.touch(marker)


class BucketPartitionedTable:
    """The current state of a derived table with the schema ``columns``, partitioned by bucket."""

    def __init__(
        self, spark: SparkSession, path: str, columns: str, buckets: Buckets
    ) -> None:
        self._spark, self._path = spark, path
        self._schema = StructType.fromDDL(columns)
        self._buckets = buckets

    def create(self) -> None:
        """Create an empty table, or validate the partition column if the table already exists."""
        folder = Folder(self._spark, self._path)
        bucket_col = self._buckets.name
        mark_output_folder(folder)
        if not all(entry.startswith(f"{bucket_col}=") for entry in folder.entries("")):
            raise ValueError(
                f"{self._path} is split by other buckets than {bucket_col}"
            )

    def replace(self, rows: DataFrame, buckets: Collection[int]) -> None:
        """Overwrite the given buckets with their matching rows, leaving other buckets unchanged."""
        filtered_df = rows.to(self._schema).filter(self._buckets.value.isin(*buckets))
        bucketed_df = self._buckets.filed(filtered_df)
        column = self._buckets.name
        replace_partitions(
            bucketed_df,
            self._path,
            [column],
            [{column: bucket_id} for bucket_id in buckets],
        )

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the table, optionally pruning to ``buckets``."""
        read_schema = StructType([*self._schema]).add(self._buckets.name, "long")
        rows = self._spark.read.schema(read_schema).parquet(self._path)
        if buckets is not None:
            rows = rows.filter(F.col(self._buckets.name).isin(*buckets))
        return rows.select(self._schema.names)


def _batch_partition_name(batch: str) -> str:
    return f"batch={quote(batch, safe='')}"
