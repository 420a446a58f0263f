"""A sample table bucketed and sorted at write time, so traversing a profile needs no shuffle.

The table is a plain Parquet folder of deduplicated samples. It is bucketed by orbit, leg and chunk
(*stretch*; see ``operators.levels``), and each bucket is sorted by those keys and level. Bucketing
by chunk prevents a long profile from skewing a single file. So that gradients can be computed across
chunk boundaries, every row of a long profile carries the nearest sample with an altitude on either
side of its chunk, which adds negligible storage after compression.

Spark gets bucketing metadata only from its catalog, so reading registers the folder as an
external table.
"""

import json
import logging
import math
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from limbwise.operators.levels import (
    CHUNK_KEY,
    pack_with_boundary_samples,
    unpack_levels,
)
from limbwise.schema import MEASURES, SAMPLES
from limbwise.settings import CHUNK_LEVELS, require_positive
from limbwise.storage.folder import Folder
from limbwise.storage.outputs import replace_folder

_LOG = logging.getLogger(__name__)

_LAYOUT_FILE = "_LAYOUT"
_MAX_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"
_ROWS_PER_BUCKET = 4_000_000


@dataclass(frozen=True)
class _Layout:
    """The metadata needed to register the table in a later session."""

    table: str
    columns: str
    buckets: int
    stretch_levels: int

    def declare(self, spark: SparkSession, path: str) -> None:
        bucket_cols = ", ".join(CHUNK_KEY)
        location = (
            Folder(spark, path).full_path().replace("\\", "\\\\").replace("'", "\\'")
        )
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.name_at(path)} ({self.columns}) USING parquet
            CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}, level) INTO {self.buckets:d} BUCKETS
            LOCATION '{location}'"""
        )

    def name_at(self, path: str) -> str:
        """Return the catalog table name, which changes when the table is rewritten or copied."""
        return f"limbwise_{uuid.uuid5(uuid.UUID(self.table), path).hex}"


class SortedSamples:
    """A bucketed and sorted sample table stored in one folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)

    def exists(self) -> bool:
        """Return whether the folder contains a fully written sorted table."""
        return not self._folder.is_file() and self._folder.contains(_LAYOUT_FILE)

    def write(self, samples: DataFrame, num_buckets: int | None = None) -> None:
        """Overwrite the table. Each bucket is one file and one task (millions of rows by default)."""
        spark = self._spark
        num_buckets = (
            _choose_bucket_count(samples) if num_buckets is None else num_buckets
        )
        require_positive(buckets=num_buckets)
        # Repartition whole chunks with the same hash as bucketing to get one file per bucket.
        packed_df = pack_with_boundary_samples(samples, MEASURES).repartition(
            num_buckets, *CHUNK_KEY
        )
        unpacked_df = unpack_levels(packed_df)
        columns = ", ".join(
            f"{name} {data_type}" for name, data_type in unpacked_df.dtypes
        )
        layout = _Layout(
            uuid.uuid4().hex, columns, num_buckets, CHUNK_LEVELS.get(spark)
        )

        def write_files(folder: Folder) -> None:
            layout.declare(spark, folder.path)
            try:
                unpacked_df.write.insertInto(layout.name_at(folder.path))
            finally:
                spark.sql(f"DROP TABLE {layout.name_at(folder.path)}")
            folder.write_text(_LAYOUT_FILE, json.dumps(asdict(layout)))

        replace_folder(spark, self._folder.path, write_files)

    def read(self) -> DataFrame:
        """Read the samples with the layout columns that let ``operators.levels`` avoid a shuffle.

        Filter the result by whole profiles only, or drop ``LAYOUT_COLUMNS`` first.
        """
        spark, path = self._spark, self._folder.path
        layout = _Layout(**json.loads(self._folder.read_text(_LAYOUT_FILE)))
        if layout.stretch_levels != CHUNK_LEVELS.get(spark):
            _LOG.warning(
                "%s was sorted with another %s, and is shuffled", path, CHUNK_LEVELS.key
            )
            return spark.read.schema(SAMPLES).parquet(path)
        layout.declare(spark, path)
        return spark.table(layout.name_at(path))


def _choose_bucket_count(samples: DataFrame) -> int:
    spark = samples.sparkSession
    buckets_by_size = math.ceil(samples.count() / _ROWS_PER_BUCKET)
    target_buckets = max(buckets_by_size, spark.sparkContext.defaultParallelism)
    return min(target_buckets, int(spark.conf.get(_MAX_BUCKETS_SETTING)))
