"""Distributed file listing and reading, without collecting file names to the driver.

Spark's built-in file sources keep every file's status on the driver and skip empty files. This
module traverses a directory tree breadth-first instead. Tasks list the folders at one level and
stage their entries as the input to the next level; the driver sees only totals. On a mounted file
system, listing a folder returns only names, and the next level's tasks fetch the file sizes, so
even a single very large folder is mostly processed in parallel.

Tasks access files through PyArrow, using the credentials available on the executors. Paths use
Hadoop's format, such as ``file:/data/a b.sav`` or ``s3a://bucket/a b.sav``.
"""

import fnmatch
import hashlib
import math
import os
import re
from collections.abc import Iterator
from functools import reduce
from itertools import batched, filterfalse, takewhile
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limbwise.functions.time import micros_to_datetime
from limbwise.storage.folder import Folder
from limbwise.storage.workspace import stage_with_totals

SCHEMES_SETTING = "spark.limbwise.taskListedSchemes"

_SCHEMES = "file,hdfs,s3,s3a,gs,abfs,abfss"
_MAX_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_PATH = re.compile(r"(?P<scheme>[^:/]+):(?://(?P<host>[^/]*))?(?P<rest>.*)", re.DOTALL)
_WILDCARD = re.compile(r"[*?[]")

_FILES_PER_TASK = 10_000
_BYTES_PER_TASK = 64 * 2**20
_ENTRY_SCHEMA = "path string, is_folder boolean, size_bytes long, modified_micros long"
_ENTRY_TYPE = pa.struct(
    {
        "path": "string",
        "is_folder": "bool",
        "size_bytes": "int64",
        "modified_micros": "int64",
    }
)

# (path, is_folder, size_bytes, modified_micros). The last two are None until a file is stat'ed.
Entry = tuple[str, bool, int | None, int | None]


class Listing(NamedTuple):
    """A staged DataFrame of ``path``, ``modified_at`` and ``size_bytes``, with its totals."""

    files: DataFrame
    file_count: int
    total_bytes: int

    def spread(self) -> DataFrame:
        """Repartition by path, scaling the partition count with file count and total size."""
        parallelism = self.files.sparkSession.sparkContext.defaultParallelism
        estimated_tasks = (
            self.file_count / _FILES_PER_TASK + self.total_bytes / _BYTES_PER_TASK
        )
        return self.files.repartition(
            max(math.ceil(estimated_tasks), min(self.file_count, parallelism), 1),
            "path",
        )


class FileOpener:
    """Per-task file access that caches one connection per file system."""

    def __init__(self) -> None:
        self._connections: dict[str, tuple[FileSystem, str]] = {}

    def read(self, path: str) -> bytes | None:
        """Return a file's content, or None if it was moved or deleted after listing."""
        if (stream := self._open(path)) is None:
            return None
        with stream:
            return stream.read()

    def checksum(self, path: str) -> str | None:
        """Return a file's SHA-256 without loading it into memory, or None if it is missing."""
        if (stream := self._open(path)) is None:
            return None
        with stream:
            return hashlib.file_digest(stream, "sha256").hexdigest()

    def measure(self, path: str) -> Iterator[Entry]:
        """Stat a path and yield its entry, or nothing for a broken symlink or missing file."""
        fs, fs_path = self._locate(path)
        return _entries_from_file_info(path, fs.get_file_info(fs_path))

    def children(self, folder: str) -> Iterator[Entry]:
        """Yield a folder's direct children, skipping broken and cyclic symlinks."""
        fs, fs_path = self._locate(folder)
        if not isinstance(fs, LocalFileSystem):
            for info in fs.get_file_info(FileSelector(fs_path)):
                yield from _entries_from_file_info(f"{folder}/{info.base_name}", info)
            return
        with os.scandir(os.fsencode(fs_path)) as entries:
            for entry in filterfalse(_is_broken_or_cyclic_link, entries):
                yield f"{folder}/{entry.name.decode(errors='replace')}", entry.is_dir(), None, None

    def _open(self, path: str) -> pa.NativeFile | None:
        fs, fs_path = self._locate(path)
        try:
            return fs.open_input_stream(fs_path, compression=None)
        except FileNotFoundError:
            # If the parent folder is also missing, the executor probably lacks a mount, so fail.
            if (
                fs.get_file_info(fs_path.rpartition("/")[0] or "/").type
                != FileType.Directory
            ):
                raise
            return None

    def _locate(self, path: str) -> tuple[FileSystem, str]:
        scheme, host, uri_path = _PATH.fullmatch(path).groups("")
        root_uri = f"{'s3' if scheme == 's3a' else scheme}://{host}/"
        if root_uri not in self._connections:
            self._connections[root_uri] = FileSystem.from_uri(root_uri)
        fs, base_path = self._connections[root_uri]
        return fs, base_path.rstrip("/") + uri_path or "/"


def supports_executor_listing(spark: SparkSession, root: str) -> bool:
    """Return whether the path's file system scheme is enabled for direct access from executors."""
    scheme = _PATH.fullmatch(Folder(spark, root).full_path())["scheme"]
    return scheme in spark.conf.get(SCHEMES_SETTING, _SCHEMES).split(",")


def list_tree(
    spark: SparkSession, root: str, *, enter: Column, keep: Column
) -> Listing:
    """Recursively list files under ``root``, which may use the wildcards ``*``, ``?``, ``[...]``.

    Both predicates apply to ``path``. Subfolders that fail ``enter`` are not listed, and files
    that fail ``keep`` are not staged. Names starting with a dot or an underscore are skipped.
    """
    parts = Folder(spark, root).full_path().rstrip("/").split("/")
    prefix_parts = list(takewhile(lambda part: not _WILDCARD.search(part), parts))
    patterns = iter(parts[len(prefix_parts) :])
    base = Folder(spark, "/".join(prefix_parts))
    if not base.contains(""):
        raise FileNotFoundError(f"{root} does not exist")

    is_folder = F.col("is_folder")
    is_pending = F.isnull("size_bytes")
    seed_columns = [
        F.lit(base.path).alias("path"),
        F.lit(not base.is_file()).alias("is_folder"),
    ]
    pending = spark.range(0, 1, 1, 1).select(*seed_columns)
    levels = []
    while True:
        entry_filter = F.when(is_folder, enter).otherwise(keep) & ~base_name().rlike(
            r"\A[._]"
        )
        if pattern := next(patterns, None):
            is_last_pattern = len(prefix_parts) + len(levels) + 1 == len(parts)
            entry_filter &= name_matches(pattern) & (is_folder | is_last_pattern)
        entries, totals = stage_with_totals(
            pending.mapInArrow(_examine, _ENTRY_SCHEMA).filter(entry_filter),
            folders=F.count_if(is_folder),
            names=F.count_if(is_pending & ~is_folder),
            files=F.count("size_bytes"),
            size=F.sum("size_bytes"),
        )
        levels.append(
            Listing(entries.filter(~is_pending), totals["files"], totals["size"] or 0)
        )
        task_count = totals["folders"] + math.ceil(totals["names"] / _FILES_PER_TASK)
        if not task_count:
            return _merge_listings(levels)
        pending = entries.filter(is_pending).select("path", "is_folder")
        pending = pending.repartition(
            min(task_count, int(spark.conf.get(_MAX_LISTING_TASKS)))
        )


def name_matches(pattern: str) -> Column:
    """Return a predicate matching the full base name of ``path`` against a case-sensitive glob."""
    unanchored = fnmatch.translate(pattern).removesuffix(r"\Z")
    return base_name().rlike(rf"\A{unanchored}\z")


def base_name() -> Column:
    """Return the last component of ``path``."""
    return F.substring_index("path", "/", -1)


def _merge_listings(levels: list[Listing]) -> Listing:
    dfs, counts, sizes = zip(*levels)
    modified_at = micros_to_datetime(F.col("modified_micros")).alias("modified_at")
    files = reduce(DataFrame.union, dfs).select("path", modified_at, "size_bytes")
    return Listing(files, sum(counts), sum(sizes))


def _examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """List each folder and stat each file."""
    opener = FileOpener()
    entries = (
        entry
        for batch in batches
        for path, is_folder in zip(
            batch["path"].to_pylist(), batch["is_folder"].to_pylist()
        )
        for entry in (opener.children(path) if is_folder else opener.measure(path))
    )
    for chunk in batched(entries, _FILES_PER_TASK):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, _ENTRY_TYPE))


def _is_broken_or_cyclic_link(name: os.DirEntry) -> bool:
    """Return whether an entry is a symlink that is broken or points to one of its ancestors."""
    if not name.is_symlink():
        return False
    link = Path(os.fsdecode(name.path))
    return not link.exists() or any(map(link.samefile, link.parents))


def _entries_from_file_info(path: str, info: FileInfo) -> Iterator[Entry]:
    if info.type == FileType.Directory:
        yield path, True, None, None
    elif info.type == FileType.File:
        yield path, False, info.size, info.mtime_ns and info.mtime_ns // 1000
