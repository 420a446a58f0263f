"""Replay a stored table through each streaming job until all available input is processed.

When rerun with the same ``output``, a job resumes from its checkpoint and processes only new
input. A single-file or CSV folder source is rejected if any rows were deleted or modified.
To consume a live source, instantiate the job and pass a stream to its ``start`` method.
"""

import hashlib
import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limbwise.operators.ordering import with_position
from limbwise.operators.profiles import fingerprint_aggregates
from limbwise.operators.skew import join_lookup
from limbwise.schema import PROFILE_KEY, SAMPLE_KEY
from limbwise.settings import require_positive
from limbwise.sources.archive import stream_folder
from limbwise.sources.npz import decode_npz
from limbwise.sources.payload import Decoder
from limbwise.sources.tables import (
    find_parquet_path,
    read_profile_feed,
    read_profile_files,
    read_samples,
)
from limbwise.storage.folder import Folder
from limbwise.storage.workspace import stage
from limbwise.streaming.alerts import InstabilityAlerts
from limbwise.streaming.coverage import LiveCoverage
from limbwise.streaming.files import LiveSamples
from limbwise.streaming.grid import LiveGrid
from limbwise.streaming.job import StreamJob
from limbwise.streaming.revised_profile import LiveMeanProfile
from limbwise.streaming.windows import LiveWindows


def stream_consolidate_files(
    spark: SparkSession,
    source: str,
    *,
    batches: int = 3,
    decoder: Decoder = decode_npz,
    output: str | None = None,
) -> DataFrame:
    """Ingest files as they arrive and summarise the latest version of each stored profile."""
    job = LiveSamples(spark, output, decoder)
    if Folder(spark, source).contains("profile_files.parquet"):
        samples = _replay(
            job, source, "profile_files", read_profile_files(spark, source), batches
        )
    else:
        samples = job.catch_up(stream_folder(spark, source))
        job.report_empty_files(source)
    return samples.groupBy(*PROFILE_KEY, "path", "version", "revision").agg(
        *fingerprint_aggregates()
    )


def stream_cross_section(
    spark: SparkSession, source: str, *, batches: int = 3, output: str | None = None
) -> DataFrame:
    """Update a longitude-altitude grid of temperature statistics as samples arrive."""
    return _replay_samples(
        LiveGrid(spark, output), source, ["lon", "alt_temp", "temp"], batches
    )


def stream_sliding_windows(
    spark: SparkSession, source: str, *, batches: int = 3, output: str | None = None
) -> DataFrame:
    """Update each leg's sliding-window mean profiles as orbits arrive in any order."""
    return _replay_samples(
        LiveWindows(spark, output), source, ["alt_temp", "temp"], batches
    )


def stream_daily_coverage(
    spark: SparkSession, source: str, *, batches: int = 3, output: str | None = None
) -> DataFrame:
    """Count the distinct samples and profiles received for each observation date."""
    job = LiveCoverage(spark, output)
    return _replay_samples(job, source, ["unixtime", "temp", "lat"], batches)


def stream_revised_mean_profile(
    spark: SparkSession, source: str, *, batches: int = 3, output: str | None = None
) -> DataFrame:
    """Update each leg's mean profile as revisions supersede earlier deliveries."""
    return _replay_feed(LiveMeanProfile(spark, output), source, batches)


def stream_instability_alerts(
    spark: SparkSession, source: str, *, batches: int = 3, output: str | None = None
) -> DataFrame:
    """Emit one alert for each delivery that contains an unstable level."""
    return _replay_feed(InstabilityAlerts(spark, output), source, batches)


def _replay_samples(
    job: StreamJob, source: str, columns: Sequence[str], batches: int
) -> DataFrame:
    samples = read_samples(job.spark, source).select(*SAMPLE_KEY, *columns)
    return _replay(job, source, "samples", samples, batches)


def _replay_feed(job: StreamJob, source: str, batches: int) -> DataFrame:
    columns = ("delivery_id", *PROFILE_KEY, "revision", "alt_temp", "temp")
    feed = read_profile_feed(job.spark, source).select(*columns)
    return _replay(job, source, "profile_feed", feed, batches)


def _replay(
    job: StreamJob, source: str, table: str, rows: DataFrame, batches: int
) -> DataFrame:
    """Stream a Parquet directory in place, or any other input from a copy in the landing area."""
    require_positive(batches=batches)
    spark = job.spark
    path = find_parquet_path(job.spark, source, table)
    num_files = len(rows.inputFiles()) or 1
    if path and not Folder(spark, path).is_file():
        num_files = math.ceil(num_files / batches)
    else:
        path = _write_replay_files(
            rows, source, f"{job.output}/landing", num_files * batches
        )
    reader = spark.readStream.schema(rows.schema).option(
        "maxFilesPerTrigger", num_files
    )
    return job.catch_up(reader.parquet(path))


def _write_replay_files(
    rows: DataFrame, source: str, landing_dir: str, files: int
) -> str:
    """Write rows round-robin in a single scan, so that duplicates are spread across files.

    A rerun appends only the source's new rows. Returns a glob pattern matching all copies.
    """
    spark = rows.sparkSession
    subdir = hashlib.sha256(Folder(spark, source).full_path().encode()).hexdigest()
    if Folder(spark, landing_dir).contains(subdir):
        rows = _find_new_rows(
            rows,
            spark.read.schema(rows.schema).parquet(f"{landing_dir}/{subdir}*"),
            source,
        )
        if rows.isEmpty():
            return f"{landing_dir}/*"
        subdir = f"{subdir}-{uuid.uuid4().hex}"
    staging_dir = Folder(spark, f"{landing_dir}.draft-{uuid.uuid4().hex}")
    rows.repartition(files).write.parquet(staging_dir.path)
    staging_dir.move_to(f"{landing_dir}/{subdir}")
    return f"{landing_dir}/*"


def _find_new_rows(rows: DataFrame, ingested: DataFrame, source: str) -> DataFrame:
    """Return rows not yet ingested. The source must be append-only, as streams cannot retract rows.

    CSV has no ``level`` column, and new rows shift the derived levels. CSV rows are therefore
    compared without it, and new rows are numbered after their profile's existing levels.
    """
    spark = rows.sparkSession
    is_csv = "level" in rows.columns and not find_parquet_path(spark, source, "samples")
    current, previous = (df.drop("level") if is_csv else df for df in (rows, ingested))
    if missing_count := previous.exceptAll(current).count():
        raise ValueError(
            f"{missing_count} rows taken from {source} have changed or gone; name a new output"
        )
    new_rows = stage(current.exceptAll(previous))
    if not is_csv:
        return new_rows
    sort_columns = [name for name in new_rows.columns if name not in PROFILE_KEY]
    level_offsets = ingested.groupBy(*PROFILE_KEY).agg(F.count("*").alias("taken"))
    numbered = with_position(new_rows, PROFILE_KEY, sort_columns, "level")
    numbered = join_lookup(numbered, level_offsets, list(PROFILE_KEY), "left")
    return numbered.withColumn("level", F.col("level") + F.zeroifnull("taken")).select(
        rows.columns
    )
