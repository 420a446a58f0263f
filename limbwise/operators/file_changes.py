"""Detect changed and duplicate archive files from metadata or checksums, without decoding them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limbwise.operators.skew import join_lookup
from limbwise.schema import PROFILE_KEY

_FILE_METADATA_COLUMNS = ("modified_at", "size_bytes")


def compare_listings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two listings, returning each ``path``'s ``change``: added, removed, changed or same."""
    old, new = F.col("old"), F.col("new")
    change = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old == new, "same")
        .otherwise("changed")
    )
    metadata = F.struct(*_FILE_METADATA_COLUMNS)
    return (
        before.select("path", metadata.alias("old"))
        .join(after.select("path", metadata.alias("new")), "path", "full")
        .select("path", change.alias("change"))
    )


def flag_duplicate_files(files: DataFrame) -> DataFrame:
    """Add ``copy_of`` and ``copy_kind`` to flag files with the same ``sha256`` as an earlier file.

    Files are ordered by ``version``, ``revision`` and ``path``, with unversioned files last.
    Empty files and files without a profile key are never flagged. ``copy_kind`` is one of:

    ``misnamed``      the original has a different profile key, so one file has the wrong data
    ``carried_over``  the original is the same profile in an earlier release
    ``second_copy``   the original is the same profile in the same release
    """
    release = F.struct("version", "revision")
    profile = F.struct(*PROFILE_KEY)
    sort_key = F.struct(
        F.isnull("version"), release.alias("release"), "path", profile.alias("profile")
    )
    is_comparable = F.isnotnull("orbit") & (F.col("size_bytes") > 0)
    keyed = files.withColumn("_content", F.when(is_comparable, F.col("sha256")))
    originals = (
        keyed.filter(F.isnotnull("_content"))
        .groupBy("_content")
        .agg(F.min(sort_key).alias("_original"), F.count("*").alias("_files"))
        .filter(F.col("_files") > 1)
    )
    copy_of = F.nullif("_original.path", "path")
    copy_kind = (
        F.when(copy_of.isNull(), None)
        .when(F.col("_original.profile") != profile, "misnamed")
        .when(F.col("_original.release") != release, "carried_over")
        .otherwise("second_copy")
    )
    joined = join_lookup(keyed, originals, ["_content"], "left")
    return joined.select(
        *files.columns, copy_of.alias("copy_of"), copy_kind.alias("copy_kind")
    )


def check_fixity(
    baseline: DataFrame, current: DataFrame, *, renames_within: Column
) -> DataFrame:
    """Compare current metadata and ``sha256`` with the baseline to get each ``path``'s ``state``.

    ``new``        the file is not in the baseline
    ``intact``     the checksum matches, regardless of modification time
    ``rewritten``  both the checksum and the modification time changed
    ``corrupted``  the checksum changed but the modification time did not
    ``renamed``    the file is gone, but the new, non-empty file ``renamed_to`` has its checksum
    ``missing``    the file is gone with no rename, even if deleted between listing and reading

    A rename requires both paths to have the same ``renames_within`` value. The returned metadata
    and ``sha256`` form the new baseline, and ``found_sha256`` is the file's current checksum.
    """
    old = F.col("old")
    new = F.col("new")
    state = F.col("state")
    entry = F.struct(*_FILE_METADATA_COLUMNS, "sha256")
    joined = baseline.select("path", entry.alias("old")).join(
        current.dropna(subset="sha256").select("path", entry.alias("new")),
        "path",
        "full",
    )
    unmatched = F.when(old.isNull(), new).when(new.isNull(), old)
    content_key = F.when(
        unmatched["size_bytes"] > 0, F.concat(unmatched["sha256"], renames_within)
    )
    added = (
        joined.filter(old.isNull() & content_key.isNotNull())
        .groupBy(content_key.alias("_content"))
        .agg(F.min("path").alias("renamed_to"))
    )
    keyed = joined.withColumn("_content", F.when(new.isNull(), content_key))
    removed = join_lookup(keyed.dropna(subset="_content"), added, ["_content"], "left")
    files = removed.unionByName(
        keyed.filter(F.isnull("_content")), allowMissingColumns=True
    )
    classified = files.withColumn(
        "state",
        F.when(old.isNull(), "new")
        .when(F.isnotnull("renamed_to"), "renamed")
        .when(new.isNull(), "missing")
        .when(old["sha256"] == new["sha256"], "intact")
        .when(old["modified_at"].eqNullSafe(new["modified_at"]), "corrupted")
        .otherwise("rewritten"),
    )
    new_baseline = F.when(new.isNull() | is_fixity_failure(), old).otherwise(new)
    baseline_cols = [
        new_baseline[name].alias(name) for name in (*_FILE_METADATA_COLUMNS, "sha256")
    ]
    found_sha256 = new["sha256"].alias("found_sha256")
    return classified.select("path", state, *baseline_cols, found_sha256, "renamed_to")


def is_fixity_failure() -> Column:
    """Return whether a file's ``state`` means it needs to be restored."""
    return F.col("state").isin("corrupted", "missing")
