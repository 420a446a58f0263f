"""Import and export jobs for the exchange CSV format and the profile delivery feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limbwise.functions.time import utc_datetime, year_and_month
from limbwise.operators.levels import flatten
from limbwise.operators.selection import union_sources
from limbwise.schema import MEASURES, PROFILE_KEY, SAMPLE_KEY
from limbwise.sources.exchange_csv import (
    select_valid_rows,
    parse_lines,
    rejected_lines,
    screened_lines,
    to_exchange_format,
    with_levels,
)
from limbwise.sources.tables import read_profile_feed, read_sample_lines, read_samples
from limbwise.storage.outputs import publish
from limbwise.storage.workspace import resolve_output_path


def export_samples_csv(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Write all samples as exchange CSV files in orbit order, and return the rows read back."""
    # A row ID as the last sort key avoids skew by letting duplicate rows span multiple files.
    ordered = (
        read_samples(spark, source)
        .withColumn("row_id", F.monotonically_increasing_id())
        .orderBy(*SAMPLE_KEY, "row_id")
    )
    return publish(to_exchange_format(ordered), output, file_format="csv")


def load_samples_csv(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Load CSV exports into a typed table with levels. Writes ``samples`` and ``quarantine``."""
    root = resolve_output_path(spark, output)
    with screened_lines(
        read_sample_lines(spark, source), f"{root}/quarantine"
    ) as valid_rows:
        return publish(with_levels(valid_rows), f"{root}/samples")


def csv_rejects(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Write each malformed CSV line, excluding headers, with its location and first error."""
    return publish(
        rejected_lines(parse_lines(read_sample_lines(spark, source))), output
    )


def flatten_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Flatten each delivery into one timestamped row per level.

    Deliveries are deduplicated by ``delivery_id``, and all revisions are kept.
    """
    deliveries = read_profile_feed(spark, source).dropDuplicates(["delivery_id"])
    return (
        flatten(deliveries)
        .select(
            "delivery_id",
            *SAMPLE_KEY,
            "revision",
            *MEASURES,
            utc_datetime().alias("datetime"),
        )
        .withColumns(year_and_month("datetime"))
    )


def union_samples(spark: SparkSession, source: str) -> DataFrame:
    """Union the stored samples, CSV exports and deliveries without deduplicating."""
    feed = read_profile_feed(spark, source).select(*PROFILE_KEY, *MEASURES)
    csv_samples = select_valid_rows(parse_lines(read_sample_lines(spark, source)))
    return union_sources(
        {
            "samples": read_samples(spark, source),
            "sample_lines": csv_samples.drop("datetime"),
            "profile_feed": flatten(feed),
        }
    )
