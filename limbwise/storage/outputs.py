"""Write outputs as plain folders of Parquet or CSV files that any tool can read.

Spark's overwrite mode deletes existing data before writing the new files. Here a rerun writes to a
staging folder and then swaps it in, so a failed run leaves the previous output intact. That output
is moved to the sibling folder ``_<name>.versions`` and retained until you expire it.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limbwise.settings import require_choice
from limbwise.storage.folder import Folder
from limbwise.storage.workspace import resolve_output_path

_MARKER_FILE = "_LIMBWISE"
_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "FAILFAST",
    },
}


def publish(
    df: DataFrame,
    output_path: str | None,
    *,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Write ``df`` to ``output_path`` or a scratch folder, and read it back.

    Any previous output is replaced. A folder that contains unrelated files is rejected.
    """
    require_choice("file format", file_format, _FORMAT_OPTIONS)
    spark = df.sparkSession
    options = _FORMAT_OPTIONS[file_format]
    path = resolve_output_path(spark, output_path)

    def write_files(folder: Folder) -> None:
        df.write.options(**options).save(
            folder.path, file_format, "append", list(partition_by)
        )

    replace_folder(spark, path, write_files)
    return spark.read.load(path, file_format, df.schema, **options).select(*df.columns)


def replace_folder(
    spark: SparkSession, path: str, write_fn: Callable[[Folder], None]
) -> None:
    """Populate an empty folder with ``write_fn``, replacing any previous output at ``path``."""
    target = Folder(spark, path)
    if mark_output_folder(target):
        write_fn(target)
        return
    staging = new_staging_folder(spark, target)
    staging.touch(_MARKER_FILE)
    write_fn(staging)
    move_to_versions(spark, target)
    staging.move_to(target.path)
    spark.catalog.refreshByPath(target.path)


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    partitions: Sequence[Mapping[str, int]],
) -> None:
    """Overwrite the given partitions with ``df``, clearing those for which it has no rows.

    Each partition spec gives values for the leading partition columns, such as year and month. All
    rows are staged before any folder is moved. If the job is interrupted during the moves, rerun it.
    """
    spark = df.sparkSession
    target = Folder(spark, path)
    mark_output_folder(target)
    if not partitions:
        return
    staging = new_staging_folder(spark, target)
    df.write.parquet(staging.path, partitionBy=list(partition_by))
    for partition_spec in partitions:
        subpath = "/".join(
            f"{column}={value:d}" for column, value in partition_spec.items()
        )
        move_to_versions(spark, target, subpath)
        if staging.contains(subpath):
            Folder(spark, f"{staging.path}/{subpath}").move_to(
                f"{target.path}/{subpath}"
            )
    spark.catalog.refreshByPath(target.path)


def move_to_versions(spark: SparkSession, target: Folder, subpath: str = "") -> None:
    """Move an output or one of its subfolders, if it exists, to the sibling versions folder."""
    if target.contains(subpath):
        Folder(spark, f"{target.path}/{subpath}").move_to(
            f"{_new_version_path(target, 'superseded')}/{subpath}"
        )


def new_staging_folder(spark: SparkSession, target: Folder) -> Folder:
    """Return a unique staging folder on the target's file system, hidden from its readers."""
    return Folder(spark, _new_version_path(target, "draft"))


def rebalance_for_write(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Rebalance rows by key before a partitioned write to avoid producing many small files.

    Rows with equal keys are co-located, but Spark splits a skewed key across multiple tasks.
    """
    return (
        df.withColumn("_keys", F.hash(*keys)).hint("rebalance", "_keys").drop("_keys")
    )


def mark_output_folder(target: Folder) -> bool:
    """Ensure a folder has the output marker file, and return whether it was newly created."""
    if target.contains(_MARKER_FILE):
        return False
    if target.entries(""):
        raise FileExistsError(
            f"{target.path} holds other files; name a new or empty folder"
        )
    target.touch(_MARKER_FILE)
    return True


def _new_version_path(target: Folder, prefix: str) -> str:
    parent, _, name = target.full_path().rpartition("/")
    return f"{parent}/_{name}.versions/{prefix}-{uuid.uuid4().hex}"
