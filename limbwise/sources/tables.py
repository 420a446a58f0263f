"""Locate and read a job's input tables.

A ``source`` is a folder containing the input tables as ``<name>.parquet``. It may also point
directly to a single input: samples in Parquet or exchange CSV format, or a directory tree of files.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from limbwise import schema
from limbwise.functions.time import utc_datetime
from limbwise.operators.selection import clean_measures, in_orbits_and_months
from limbwise.sources.archive import (
    Release,
    in_releases,
    list_folder,
    scan_folder,
    scan_with_sizes,
)
from limbwise.sources.exchange_csv import scan_lines, screened_lines, with_levels
from limbwise.storage.folder import Folder
from limbwise.storage.workspace import new_scratch_path, stage
from limbwise.stores.sorted_samples import SortedSamples

# Columns that Parquet files must have to be recognised as each table.
_KEYS = {
    "samples": schema.SAMPLE_KEY,
    "profile_feed": ["delivery_id"],
    "profile_files": ["path"],
}


def read_samples(
    spark: SparkSession, source: str, *, where: Column | None = None
) -> DataFrame:
    """Read the sample key and measure columns, replacing NaN and infinities with null.

    ``where`` is applied to the raw values, so predicates on measures can be used to skip files.
    """
    if path := find_parquet_path(spark, source, "samples"):
        samples = spark.read.schema(schema.SAMPLES).parquet(path)
    else:
        with screened_lines(
            scan_lines(spark, source), new_scratch_path(spark)
        ) as valid_rows:
            samples = stage(with_levels(valid_rows))
    if where is not None:
        samples = samples.filter(where)
    return clean_measures(samples.select(schema.SAMPLES.names))


def read_profiles(
    spark: SparkSession,
    source: str,
    orbits: tuple[int, int] | None = None,
    months: Sequence[tuple[int, int]] = (),
) -> DataFrame:
    """Read samples for per-profile jobs, using a sorted table if available to avoid a shuffle.

    A profile can span a month boundary, so filtering by ``months`` falls back to ``read_samples``.
    """
    table = find_sorted_table(spark, source)
    if months or table is None:
        return read_samples(spark, source, where=in_orbits_and_months(orbits, months))
    return clean_measures(table.read().filter(in_orbits_and_months(orbits, months)))


def find_sorted_table(spark: SparkSession, source: str) -> SortedSamples | None:
    """The sorted table that a source is, or holds as its ``samples.parquet``, if there is one."""
    path = (
        f"{source}/samples.parquet" if _has_table(spark, source, "samples") else source
    )
    table = SortedSamples(spark, path)
    return table if table.exists() else None


@contextmanager
def dated_samples(
    spark: SparkSession, source: str, quarantine: str
) -> Iterator[DataFrame]:
    """Yield samples with a ``datetime`` column from CSV exports, falling back to Parquet samples.

    Rejected lines are written to ``quarantine``, which is empty for Parquet samples.
    """
    if _has_table(spark, source, "sample_lines") or not find_parquet_path(
        spark, source, "samples"
    ):
        with screened_lines(read_sample_lines(spark, source), quarantine) as valid_rows:
            yield valid_rows
    else:
        with screened_lines(spark.createDataFrame([], schema.SAMPLE_LINES), quarantine):
            yield read_samples(spark, source).withColumn("datetime", utc_datetime())


def find_parquet_path(spark: SparkSession, source: str, table_name: str) -> str | None:
    """Return the path of a table's plain Parquet file or folder in ``source``, or None."""
    if _has_table(spark, source, table_name):
        return f"{source}/{table_name}.parquet"
    if not Folder(spark, source).first_file().endswith(".parquet"):
        return None
    if missing := set(_KEYS[table_name]) - set(spark.read.parquet(source).columns):
        raise FileNotFoundError(
            f"{source} has no {table_name}.parquet, and lacks {sorted(missing)}"
        )
    return source


def read_profile_files(
    spark: SparkSession, source: str, *releases: Release, where: Column | None = None
) -> DataFrame:
    """Read one row per archive file, filtered by ``releases`` and the path predicate ``where``."""
    if not _has_table(spark, source, "profile_files"):
        return scan_folder(spark, source, *releases, where=where)
    files = _repartition_for_decoding(
        _read_table(spark, source, "profile_files", schema.PROFILE_FILES), "path"
    )
    return files.filter(
        in_releases(releases) if where is None else in_releases(releases) & where
    )


def read_profile_files_with_size(
    spark: SparkSession, source: str, *releases: Release
) -> DataFrame:
    """Like ``read_profile_files``, but include each file's ``size_bytes``."""
    if not _has_table(spark, source, "profile_files"):
        return scan_with_sizes(spark, source, *releases)
    files = read_profile_files(spark, source, *releases)
    return files.withColumn("size_bytes", F.length("content").cast("long"))


def read_file_sizes(spark: SparkSession, source: str, *releases: Release) -> DataFrame:
    """Return each archive file's ``path`` and ``size_bytes``, optionally filtered by release."""
    if not _has_table(spark, source, "profile_files"):
        return list_folder(spark, source, *releases)
    files = _read_table(spark, source, "profile_files", schema.PROFILE_FILES).filter(
        in_releases(releases)
    )
    return files.select("path", F.length("content").cast("long").alias("size_bytes"))


def read_sample_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read CSV exports as one row per line of text."""
    if _has_table(spark, source, "sample_lines"):
        lines = _read_table(spark, source, "sample_lines", schema.SAMPLE_LINES)
        return _repartition_for_decoding(lines, "file_name", "line_no")
    return scan_lines(spark, source)


def read_profile_feed(spark: SparkSession, source: str) -> DataFrame:
    """Read the raw feed of decoded profile deliveries."""
    return _read_table(spark, source, "profile_feed", schema.PROFILE_FEED)


def read_geometry(spark: SparkSession, source: str) -> DataFrame:
    """Read the season ``ls`` and solar zenith angle ``sza``, deduplicated by profile key."""
    geometry = _read_table(spark, source, "profile_geometry", schema.PROFILE_GEOMETRY)
    return clean_measures(geometry, ("ls", "sza")).dropDuplicates(
        list(schema.PROFILE_KEY)
    )


def read_orbit_windows(spark: SparkSession, source: str) -> DataFrame:
    """Read the centred orbit windows for which mean profiles are requested."""
    return _read_table(spark, source, "orbit_windows", schema.ORBIT_WINDOWS)


def _repartition_for_decoding(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a medium-sized table whose rows are expensive to decode.

    It may have only a few row groups, which would leave most cores idle. A tiny table is not
    worth the shuffle, and a large one already has enough input splits.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 1 < df.rdd.getNumPartitions() <= parallelism:
        return df.repartition(parallelism, *unique_key)
    return df


def _has_table(spark: SparkSession, source: str, table_name: str) -> bool:
    return Folder(spark, source).contains(f"{table_name}.parquet")


def _read_table(
    spark: SparkSession, source: str, table_name: str, table_schema: StructType
) -> DataFrame:
    return spark.read.schema(table_schema).parquet(f"{source}/{table_name}.parquet")
