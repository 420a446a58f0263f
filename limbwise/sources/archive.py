"""Profile file archives: listing, filtering by name, decoding and quarantine.

A files DataFrame has the columns ``path`` and ``modified_at``, and optionally ``content``. Without
``content``, the decoding tasks read the files directly. Filter by path before decoding, because
predicates are not pushed down through the decoder.
"""

import logging
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType

from limbwise.functions.numbers import any_of
from limbwise.functions.time import micros_to_datetime
from limbwise.operators.skew import join_lookup
from limbwise.schema import MEASURES, schema_of
from limbwise.settings import require_positive
from limbwise.sources.listing import (
    FileOpener,
    base_name,
    list_tree,
    supports_executor_listing,
)
from limbwise.sources.npz import decode_npz
from limbwise.sources.payload import BAD_NAME, OK, VANISHED, Decoder, decode_content
from limbwise.storage.folder import Folder
from limbwise.storage.outputs import publish
from limbwise.storage.workspace import stage

_LOG = logging.getLogger(__name__)

# Example release folder suffix: "_v01r00". Example profile file name: "temp_701out_v01r00.sav".
_RELEASE_PATTERN = r"_v([0-9]{2})r([0-9]{2})"
_PROFILE_NAME_PATTERN = r"\A[^_]*_([0-9]{1,18})(in|out)"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp_ltz, length long, content binary"
)
_DECODE_BATCH_FILES = 256
_DECODE_BATCH_VALUES = 2**18

_Decoded = tuple[str, dict[str, np.ndarray]]


class BadFilesError(ValueError):
    """Raised in strict mode when an archive contains files that cannot be ingested."""


@dataclass(frozen=True)
class Release:
    """A processing version of the mission data, stored in folders with the suffix ``_vVVrRR``."""

    version: int
    revision: int

    def __post_init__(self) -> None:
        if not (0 <= self.version <= 99 and 0 <= self.revision <= 99):
            raise ValueError(
                f"version and revision must lie between 0 and 99, not {self!r}"
            )

    @property
    def name(self) -> str:
        """The release name as it appears in folder names, such as ``v01r00``."""
        return f"v{self.version:02d}r{self.revision:02d}"

    def holds_file(self) -> Column:
        """Return a predicate matching files directly inside a folder of this release."""
        version, revision = parse_release_from_path().values()
        # Unlike the regex, this substring filter can be pushed down to a Parquet scan.
        contains_name = F.col("path").contains(f"_{self.name}/")
        return contains_name & (version == self.version) & (revision == self.revision)


def in_releases(releases: Sequence[Release]) -> Column:
    """Return a predicate matching files in any of ``releases``, or all files if it is empty."""
    return (
        any_of(release.holds_file() for release in releases)
        if releases
        else F.lit(True)
    )


def scan_folder(
    spark: SparkSession, root: str, *releases: Release, where: Column | None = None
) -> DataFrame:
    """Recursively scan a folder into a files DataFrame for decoding, including empty files.

    If ``releases`` are given, the folders of other releases are pruned without being listed.
    ``where`` is an additional predicate on ``path``, applied during listing.
    """
    return scan_with_sizes(spark, root, *releases, where=where).drop("size_bytes")


def scan_with_sizes(
    spark: SparkSession, root: str, *releases: Release, where: Column | None = None
) -> DataFrame:
    """Like ``scan_folder``, but include each file's ``size_bytes`` at listing time."""
    file_filter = (
        in_releases(releases) if where is None else in_releases(releases) & where
    )
    if not supports_executor_listing(spark, root):
        return _scan_with_spark_reader(spark, root, releases).filter(file_filter)
    return list_tree(
        spark, root, enter=_may_contain_releases(releases), keep=file_filter
    ).spread()


def list_folder(spark: SparkSession, root: str, *releases: Release) -> DataFrame:
    """List ``path`` and ``size_bytes`` for the files ``scan_folder`` finds, without opening them."""
    file_filter = in_releases(releases)
    if supports_executor_listing(spark, root):
        files = list_tree(
            spark, root, enter=_may_contain_releases(releases), keep=file_filter
        ).files
    else:
        files = _scan_with_spark_reader(spark, root, releases).filter(file_filter)
    return files.select("path", "size_bytes")


def stream_folder(
    spark: SparkSession, root: str, *, files_per_batch: int = 100_000
) -> DataFrame:
    """Recursively read a folder as a streaming files DataFrame. Spark skips empty files."""
    options = {"recursiveFileLookup": True, "maxFilesPerTrigger": files_per_batch}
    files = spark.readStream.load(root, "binaryFile", _BINARY_FILE_SCHEMA, **options)
    return _described(files).drop("size_bytes")


def parse_release_from_path() -> dict[str, Column]:
    """Parse ``version`` and ``revision`` from a file's parent folder; null if not a release."""
    return {
        name: F.regexp_extract("path", rf"{_RELEASE_PATTERN}/[^/]*\z", group).try_cast(
            "int"
        )
        for group, name in enumerate(("version", "revision"), start=1)
    }


def parse_release_name_from_path() -> Column:
    """Parse the ``Release.name`` from a file's parent folder; null if not a release."""
    version, revision = parse_release_from_path().values()
    return F.when(version.isNotNull(), F.format_string("v%02dr%02d", version, revision))


def parse_profile_key_from_path() -> dict[str, Column]:
    """Parse ``orbit`` and ``leg`` from a file name; null if it is not a valid profile name."""
    orbit, direction = (
        F.regexp_extract(base_name(), _PROFILE_NAME_PATTERN, group) for group in (1, 2)
    )
    return {
        "orbit": orbit.try_cast("long"),
        "leg": F.nullif(direction.substr(1, 1), F.lit("")),
    }


def take_first_files(files: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` files by orbit, leg and path. The sort excludes file content."""
    require_positive(file_limit=limit)
    paths = (
        files.select("path")
        .orderBy(*parse_profile_key_from_path().values(), "path")
        .limit(limit)
    )
    return join_lookup(files, paths, ["path"], "left_semi", max_rows=limit)


def decode_files(
    files: DataFrame, decoder: Decoder = decode_npz, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Replace each file's content with its profile key, a ``status`` and one array per measure.

    NaN and infinities become null elements. Files whose status is not ``ok`` have empty arrays,
    and files without a valid profile name are not opened. Files deleted after listing get the
    status ``vanished``.
    """
    keyed = files.withColumns(parse_profile_key_from_path())
    if "content" in files.columns:
        keyed = keyed.withColumn(
            "content", F.when(F.isnotnull("orbit"), F.col("content"))
        )
    schema = schema_of(
        **{
            field.name: field.dataType
            for field in keyed.schema
            if field.name != "content"
        },
        status=StringType(),
        **dict.fromkeys(measures, ArrayType(DoubleType())),
    )
    return keyed.mapInArrow(
        partial(_decode_batches, decoder=decoder, measures=measures), schema
    )


def checksum_files(files: DataFrame) -> DataFrame:
    """Replace each file's content with its ``sha256``, or null if the file no longer exists."""
    if "content" in files.columns:
        return files.withColumn("sha256", F.sha2("content", 256)).drop("content")
    # Mark the UDF nondeterministic so the optimiser does not re-read a file per checksum reference.
    checksum_udf = F.arrow_udf(_compute_checksums, "string").asNondeterministic()
    return files.withColumn("sha256", checksum_udf("path"))


def filter_valid_profiles(decoded: DataFrame) -> DataFrame:
    """Return the decoded files that can be ingested."""
    return decoded.filter(F.col("status") == OK).drop("status")


def get_rejected_files(decoded: DataFrame) -> DataFrame:
    """Return the ``path`` and rejection ``reason`` of each file that cannot be ingested."""
    return decoded.filter(F.col("status") != OK).select(
        "path", F.col("status").alias("reason")
    )


def quarantine_bad_files(
    decoded: DataFrame, quarantine_path: str, *, strict: bool = False
) -> DataFrame:
    """Record the rejected files in a quarantine folder and return the valid ones.

    The decoded files are staged, so each is decoded once even if an executor is lost, and later
    steps read only the columns they need. In strict mode any bad file raises ``BadFilesError``.
    """
    staged = stage(decoded)
    if rejected_count := publish(get_rejected_files(staged), quarantine_path).count():
        message = f"{rejected_count} files cannot be ingested; see {quarantine_path}"
        if strict:
            raise BadFilesError(message)
        _LOG.warning(message)
    return filter_valid_profiles(staged)


def _described(files: DataFrame) -> DataFrame:
    """Normalise ``binaryFile`` columns. Only the ``_metadata`` path supports file pruning."""
    modified_at = micros_to_datetime(F.unix_micros("modificationTime")).alias(
        "modified_at"
    )
    size = F.col("length").alias("size_bytes")
    return files.select(
        _url_to_path("_metadata.file_path"), modified_at, "content", size
    )


def _may_contain_releases(releases: Sequence[Release]) -> Column:
    """Return a predicate excluding other releases' folders; always true without ``releases``."""
    if not releases:
        return F.lit(True)
    path = F.col("path")
    is_requested = any_of(path.endswith(f"_{release.name}") for release in releases)
    return is_requested | ~path.rlike(rf"{_RELEASE_PATTERN}\z")


def _scan_with_spark_reader(
    spark: SparkSession, root: str, releases: Sequence[Release]
) -> DataFrame:
    _LOG.warning(
        "tasks cannot list %s; Spark lists it, and passes over empty files", root
    )
    paths = (
        list(map(_escape_glob, _find_release_folders(spark, root, releases)))
        if releases
        else [root]
    )
    scan = spark.read.load(
        paths, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    return _described(scan)


def _find_release_folders(
    spark: SparkSession, root: str, releases: Sequence[Release]
) -> Iterator[str]:
    """Yield the folders of the given releases, without descending into any release folder."""
    suffixes = tuple(f"_{release.name}" for release in releases)
    pending = Folder(spark, root).matching_folders()
    while pending:
        path = pending.pop()
        if path.endswith(suffixes):
            yield path
        elif not re.search(rf"{_RELEASE_PATTERN}\Z", path):
            pending += Folder(spark, path).subfolders()


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def _url_to_path(url_col: str) -> Column:
    """Percent-decode a URL, preserving plus signs and collapsing ``scheme:///`` to ``scheme:/``."""
    normalised = F.regexp_replace(url_col, r"\A([^:/]+):///", "$1:/")
    return F.url_decode(F.replace(normalised, F.lit("+"), F.lit("%2B"))).alias("path")


def _compute_checksums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    opener = FileOpener()
    for paths in batches:
        yield pa.array(map(opener.checksum, paths.to_pylist()), "string")


def _decode_batches(
    batches: Iterator[pa.RecordBatch], decoder: Decoder, measures: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    opener, empty_array = FileOpener(), np.empty(0)
    for batch in batches:
        remaining = batch.select(
            [name for name in batch.schema.names if name != "content"]
        )
        for chunk in _chunk_by_size(_decode_files(batch, decoder, opener)):
            statuses = pa.array([status for status, _ in chunk], "string")
            result = remaining.slice(0, len(chunk)).append_column("status", statuses)
            for name in measures:
                column = _to_list_array(
                    [arrays.get(name, empty_array) for _, arrays in chunk]
                )
                result = result.append_column(name, column)
            remaining = remaining.slice(len(chunk))
            yield result


def _decode_files(
    batch: pa.RecordBatch, decoder: Decoder, opener: FileOpener
) -> Iterator[_Decoded]:
    """Decode files one at a time, lazily loading their content from the batch or from storage."""
    orbits = batch["orbit"].to_pylist()
    if "content" in batch.schema.names:
        contents = (content.as_py() for content in batch["content"])
    else:
        path_orbit_pairs = zip(batch["path"].to_pylist(), orbits)
        contents = (
            None if orbit is None else opener.read(path)
            for path, orbit in path_orbit_pairs
        )
    for orbit, content in zip(orbits, contents):
        missing_status = BAD_NAME if orbit is None else VANISHED
        yield (
            (missing_status, {})
            if content is None
            else decode_content(content, decoder)
        )


def _chunk_by_size(files: Iterable[_Decoded]) -> Iterator[list[_Decoded]]:
    """Chunk files by count and decoded size, since a small file may decompress to any size."""
    chunk, value_count = [], 0
    for status, arrays in files:
        chunk.append((status, arrays))
        value_count += sum(map(len, arrays.values()))
        if len(chunk) == _DECODE_BATCH_FILES or value_count >= _DECODE_BATCH_VALUES:
            yield chunk
            chunk, value_count = [], 0
    if chunk:
        yield chunk


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    values = np.concatenate([[], *arrays], dtype=np.float64)
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.array(values, mask=~np.isfinite(values))
    )
