"""Jobs that catalogue, validate and consolidate an archive of profile files."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limbwise.functions.axes import ALTITUDE_2KM, Axis
from limbwise.functions.numbers import array_mean
from limbwise.functions.time import utc_datetime
from limbwise.operators.file_changes import is_fixity_failure, flag_duplicate_files
from limbwise.operators.gaps import find_missing_ranges
from limbwise.operators.levels import flatten
from limbwise.operators.profiles import fingerprint_aggregates
from limbwise.operators.revisions import (
    compare_versions,
    deduplicate_profile_files,
    inventory,
    decompose_mean_profile_shift,
)
from limbwise.schema import MEASURES, PROFILE_KEY
from limbwise.settings import require_choice
from limbwise.sources.archive import (
    BadFilesError,
    Release,
    checksum_files,
    decode_files,
    parse_profile_key_from_path,
    parse_release_name_from_path,
    parse_release_from_path,
    quarantine_bad_files,
    filter_valid_profiles,
)
from limbwise.sources.exchange_csv import to_exchange_format
from limbwise.sources.listing import name_matches
from limbwise.sources.npz import decode_npz
from limbwise.sources.payload import OK, Decoder
from limbwise.sources.tables import (
    read_file_sizes,
    read_profile_files,
    read_profile_files_with_size,
)
from limbwise.storage.outputs import publish
from limbwise.storage.workspace import resolve_output_path, stage
from limbwise.stores.consolidated_archive import ConsolidatedArchive
from limbwise.stores.fixity_ledger import FixityLedger
from limbwise.stores.mirrored_release import MirroredRelease

_LOG = logging.getLogger(__name__)


def release_listing(
    spark: SparkSession, source: str, *, releases: Sequence[Release] = ()
) -> DataFrame:
    """List each file's release, orbit, leg and size without decoding it.

    If ``releases`` is given, only those directories are listed.
    """
    files = read_file_sizes(spark, source, *releases)
    keyed_files = files.withColumns(
        parse_release_from_path() | parse_profile_key_from_path()
    )
    return keyed_files.select("path", "version", "revision", *PROFILE_KEY, "size_bytes")


def release_inventory(
    spark: SparkSession, source: str, *, releases: Sequence[Release] = ()
) -> DataFrame:
    """Summarize each release from file names and sizes, as a completeness check.

    No file is opened. If ``releases`` is given, only those directories are listed.
    """
    return inventory(release_listing(spark, source, releases=releases))


def release_gaps(
    spark: SparkSession,
    source: str,
    *,
    releases: Sequence[Release] = (),
    output: str | None = None,
) -> DataFrame:
    """Write a CSV of the orbit ranges missing from one release but present in another.

    Use it to request the missing data. No file is opened. If ``releases`` is given, only those
    directories are listed and compared.
    """
    missing_ranges = find_missing_ranges(
        release_listing(spark, source, releases=releases)
    )
    return publish(missing_ranges, output, file_format="csv")


def release_manifest(
    spark: SparkSession,
    source: str,
    *,
    releases: Sequence[Release] = (),
    output: str | None = None,
) -> DataFrame:
    """Write each file's checksum and the earlier file it exactly duplicates, if any.

    This identifies files carried over unchanged between releases, and data delivered under the
    wrong profile's name. Each file is read once and none is decoded. If ``releases`` is given,
    only those directories are listed and compared.
    """
    files = checksum_files(read_profile_files_with_size(spark, source, *releases))
    keyed_files = files.withColumns(
        parse_release_from_path() | parse_profile_key_from_path()
    )
    manifest = keyed_files.select(
        "path", "version", "revision", *PROFILE_KEY, "size_bytes", "sha256"
    )
    return publish(flag_duplicate_files(stage(manifest)), output)


def archive_fixity(
    spark: SparkSession,
    source: str,
    *,
    releases: Sequence[Release] = (),
    accept_faults: bool = False,
    strict: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Detect files that were silently corrupted or lost since the last run on the same output.

    The first run records every file's checksum, and each run returns the full ledger. If
    ``releases`` is given, only those directories are listed and read, so a large archive can be
    checked in batches. A failure is reported until the file is restored or a run sets
    ``accept_faults``. In strict mode, any failure in the ledger raises ``BadFilesError`` after the
    check has been recorded.
    """
    root = resolve_output_path(spark, output)
    ledger = FixityLedger(spark, root)
    ledger.check(
        read_profile_files_with_size(spark, source, *releases),
        releases,
        accept_faults=accept_faults,
    )
    entries = ledger.entries()
    if failure_count := entries.filter(is_fixity_failure()).count():
        message = f"{failure_count} files are corrupted or missing; see {root}"
        if strict:
            raise BadFilesError(message)
        _LOG.warning(message)
    return entries


def release_audit(
    spark: SparkSession,
    source: str,
    *,
    decoder: Decoder = decode_npz,
    output: str | None = None,
) -> DataFrame:
    """Validate each file and write its rejection reason or, if it is valid, its level counts."""
    decoded = decode_files(
        read_profile_files(spark, source), decoder, ["temp", "density"]
    )

    def null_if_invalid(count: Column) -> Column:
        return F.when(F.col("status") == OK, count.cast("long"))

    audit = decoded.select(
        "path",
        "status",
        *PROFILE_KEY,
        null_if_invalid(F.size("temp")).alias("temp_levels"),
        null_if_invalid(F.size("density")).alias("density_levels"),
        null_if_invalid(F.size(F.filter("temp", F.isnull))).alias("missing_temps"),
    )
    return publish(audit, output)


def scan_matching(
    spark: SparkSession,
    source: str,
    *,
    pattern: str = "temp_[7-8][0-9][0-9]out*",
    release: Release = Release(1, 0),
    decoder: Decoder = decode_npz,
) -> DataFrame:
    """Decode only the files whose names match a glob, and return each profile's mean location."""
    files = read_profile_files(spark, source, release, where=name_matches(pattern))
    return filter_valid_profiles(
        decode_files(files, decoder, ["temp", "lat", "lst"])
    ).select(
        "path",
        "orbit",
        F.size("temp").cast("long").alias("temp_levels"),
        array_mean("lat").alias("lat_mean"),
        array_mean("lst").alias("lst_mean"),
    )


def decode_profiles(
    spark: SparkSession,
    source: str,
    *,
    decoder: Decoder = decode_npz,
    output: str | None = None,
) -> DataFrame:
    """Decode each valid file into one row of arrays. Writes ``profiles`` and ``quarantine``."""
    root = resolve_output_path(spark, output)
    decoded = decode_files(read_profile_files(spark, source), decoder)
    profiles = quarantine_bad_files(decoded, f"{root}/quarantine")
    return publish(profiles.select("path", *PROFILE_KEY, *MEASURES), f"{root}/profiles")


def release_changes(
    spark: SparkSession,
    source: str,
    *,
    old: Release = Release(1, 0),
    new: Release = Release(1, 1),
    decoder: Decoder = decode_npz,
) -> DataFrame:
    """Report which profiles are added, removed, changed or unchanged in a new release."""
    profiles = filter_valid_profiles(
        decode_files(read_profile_files(spark, source, old, new), decoder)
    )
    return compare_versions(profiles, old.holds_file(), new.holds_file())


def release_impact(
    spark: SparkSession,
    source: str,
    *,
    old: Release = Release(1, 0),
    new: Release = Release(1, 1),
    axis: Axis = ALTITUDE_2KM,
    value: str = "temp",
    decoder: Decoder = decode_npz,
    output: str | None = None,
) -> DataFrame:
    """Decompose the mean profile shift between two releases into reprocessing and coverage effects.

    No other release is listed or decoded. Writes the compared ``samples`` partitioned by release,
    invalid files to ``quarantine``, and the returned ``report`` as CSV.
    """
    require_choice("value", value, MEASURES)
    root = resolve_output_path(spark, output)
    release = F.col("release")
    files = read_profile_files(spark, source, old, new).drop("modified_at")
    decoded = decode_files(
        files.withColumn("release", parse_release_name_from_path()), decoder
    )
    profiles = deduplicate_profile_files(
        quarantine_bad_files(decoded, f"{root}/quarantine")
    )
    samples = publish(flatten(profiles), f"{root}/samples", partition_by=["release"])
    report = decompose_mean_profile_shift(
        samples, release == old.name, release == new.name, axis, value
    )
    return publish(report, f"{root}/report", file_format="csv")


def consolidate_release(
    spark: SparkSession,
    source: str,
    *,
    version: int = 1,
    revision: int = 0,
    decoder: Decoder = decode_npz,
    strict: bool = False,
    file_format: str = "parquet",
    output: str | None = None,
) -> DataFrame:
    """Consolidate the files of one release into a single sample table, ordered by orbit."""
    release = Release(version, revision)
    files = read_profile_files(spark, source, release)
    return consolidate(
        files, release, decoder, strict=strict, file_format=file_format, output=output
    )


def consolidate(
    files: DataFrame,
    release: Release,
    decoder: Decoder,
    *,
    strict: bool = False,
    file_format: str = "parquet",
    output: str | None = None,
) -> DataFrame:
    """Decode one release from ``files``, write it as ``samples``, and return the written rows.

    Invalid files go to ``quarantine`` with a reason; in strict mode they fail the job before any
    sample is written. The ``csv`` format writes the exchange columns, with a header.
    """
    root = resolve_output_path(files.sparkSession, output)
    decoded = decode_files(
        files.filter(release.holds_file()).drop("modified_at"), decoder
    )
    profiles = quarantine_bad_files(decoded, f"{root}/quarantine", strict=strict)
    # Sorting before flattening gives the same order as sorting the samples, and is much cheaper.
    samples = flatten(profiles.orderBy(*PROFILE_KEY, "path"))
    if file_format == "csv":
        samples = to_exchange_format(samples)
    else:
        samples = samples.withColumn("datetime", utc_datetime())
    return publish(samples, f"{root}/samples", file_format=file_format)


def sync_release(
    spark: SparkSession,
    source: str,
    *,
    release: Release = Release(1, 0),
    decoder: Decoder = decode_npz,
    max_removed: float = 0.5,
    strict: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Incrementally sync a release's sample table, decoding only new or changed files.

    Rerun it with the same ``output`` whenever files have been added, modified or removed. Writes
    the returned ``samples``, per-path ``changes``, and ``quarantine``. Aborts if the fraction of
    removed files exceeds ``max_removed``.
    """
    mirror = MirroredRelease(spark, resolve_output_path(spark, output), decoder)
    mirror.sync(
        read_profile_files_with_size(spark, source, release),
        max_removed=max_removed,
        strict=strict,
    )
    return mirror.samples()


def resume_consolidation(
    spark: SparkSession,
    source: str,
    *,
    loads: int = 2,
    decoder: Decoder = decode_npz,
    output: str | None = None,
) -> DataFrame:
    """Consolidate the archive files not yet in ``output``, and return a fingerprint per file.

    Ingestion runs three times. The first run stops after one load and the second completes the
    rest. The third ingests any newly arrived files, and otherwise writes nothing. The runs share
    only persisted state, as if the job had been killed and restarted between them.
    """
    archive = ConsolidatedArchive(spark, resolve_output_path(spark, output), decoder)
    for stop_after in (1, None, None):
        archive.ingest(read_profile_files(spark, source), loads, stop_after)
    return (
        archive.samples().groupBy("path", *PROFILE_KEY).agg(*fingerprint_aggregates())
    )
