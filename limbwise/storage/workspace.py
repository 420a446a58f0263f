"""Shared scratch space that lets intermediate results survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from limbwise.storage.folder import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the path of the folder shared by all executors.

    It must be configured on a cluster. Only local mode falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="limbwise-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(Path(temp_dir).as_uri())
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder that is cleaned up on application exit."""
    return f"{TemporaryFolder(spark, get_shared_folder(spark)).path}/content"


def resolve_output_path(spark: SparkSession, output_path: str | None) -> str:
    """Return ``output_path``, falling back to ``new_scratch_path``."""
    return output_path or new_scratch_path(spark)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a summary once and checkpoint it in the shared folder."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize rows as Parquet, which is much faster to reread than a large checkpoint."""
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession))


def stage_with_totals(
    rows: DataFrame,
    stage_fn: Callable[[DataFrame], DataFrame] = stage,
    /,
    **aggregates: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Store rows with ``stage_fn`` and compute global aggregates in the same pass."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return stage_fn(rows.observe(observation, *metrics)), observation.get


class ScratchSpace:
    """Context manager for temporary staged tables, which are deleted on exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, TemporaryFolder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.discard(*self._folders)

    def stage(self, rows: DataFrame) -> DataFrame:
        """Write rows to the shared folder and read them back."""
        folder = TemporaryFolder(
            rows.sparkSession, get_shared_folder(rows.sparkSession)
        )
        table = _write_and_reload(rows, f"{folder.path}/content")
        self._folders[table] = folder
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Delete the given staged tables. They must not be read by any later action."""
        for table in tables:
            self._folders.pop(table).remove()

    def keep(self, table: DataFrame) -> DataFrame:
        """Retain a staged table beyond the ``with`` block, until the application exits."""
        del self._folders[table]
        return table


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows within a ``with`` block. Lost cache blocks are recomputed from lineage."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
