"""Rank, deduplicate and compare profile versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limbwise.functions.axes import Axis
from limbwise.functions.numbers import snap_to_zero
from limbwise.operators.binning import assign_bins, with_midpoint
from limbwise.operators.selection import all_not_null, deduplicate_by_precedence
from limbwise.operators.skew import join_lookup
from limbwise.schema import LEGS, MEASURES, PROFILE_KEY

# The columns that rank the versions of a profile, highest priority first, with their types.
DELIVERY_PRECEDENCE = {"revision": "int", "delivery_id": "long"}
FILE_PRECEDENCE = {
    "version": "int",
    "revision": "int",
    "modified_at": "timestamp_ntz",
    "path": "string",
}

_TOLERANCE = 1e-9


def get_latest_deliveries(feed: DataFrame) -> DataFrame:
    """Return the latest delivery for each profile, ignoring rows with a null key column."""
    return deduplicate_by_precedence(
        feed.filter(all_not_null(*PROFILE_KEY)), PROFILE_KEY, DELIVERY_PRECEDENCE
    )


def get_latest_versions(df: DataFrame, is_seed: Column | None = None) -> DataFrame:
    """Keep the rows with the highest ``precedence`` in each profile.

    The lookup table holds only revised profiles. Rows matching ``is_seed`` must form a single
    version that ranks below all others. If any exist, they are excluded from the ranking, and
    every profile with a non-seed version is treated as revised.
    """
    has_seed = is_seed is not None and bool(df.filter(is_seed).take(1))
    candidates = df.filter(~is_seed) if has_seed else df
    revised = (
        candidates.select(*PROFILE_KEY, "precedence")
        .distinct()
        .groupBy(*PROFILE_KEY)
        .agg(F.max("precedence").alias("_newest"), F.count("*").alias("_versions"))
        .filter(F.col("_versions") > (0 if has_seed else 1))
    )
    is_current = F.isnull("_newest") | (F.col("precedence") == F.col("_newest"))
    return (
        join_lookup(df, revised, PROFILE_KEY, "left")
        .filter(is_current)
        .select(*df.columns)
    )


def inventory(catalogue: DataFrame) -> DataFrame:
    """Aggregate a file catalogue by ``version`` and ``revision``.

    The catalogue must include the profile key and ``size_bytes``. ``unnamed_files`` counts files
    with no profile key, ``surplus_files`` counts a profile's files beyond the first, and
    ``one_leg_orbits`` counts orbits with files for only one leg. Files outside any release are
    grouped into one row.
    """
    orbit = F.col("orbit")
    file_count = F.col("files")
    leg_count = F.col("legs")
    per_orbit = catalogue.groupBy("version", "revision", orbit).agg(
        F.count("*").alias("files"),
        F.sum("size_bytes").alias("size_bytes"),
        F.count_if(F.col("size_bytes") == 0).alias("empty_files"),
        sum(F.max(F.col("leg").eqNullSafe(leg).cast("int")) for leg in LEGS).alias(
            "legs"
        ),
    )
    return per_orbit.groupBy("version", "revision").agg(
        *[F.sum(name).alias(name) for name in ("files", "size_bytes", "empty_files")],
        F.sum(F.when(orbit.isNull(), file_count).otherwise(0)).alias("unnamed_files"),
        F.sum(F.when(orbit.isNull(), 0).otherwise(file_count - leg_count)).alias(
            "surplus_files"
        ),
        F.sum(leg_count).alias("profiles"),
        F.count(orbit).alias("orbits"),
        F.count_if(leg_count == 1).alias("one_leg_orbits"),
        F.min(orbit).alias("first_orbit"),
        F.max(orbit).alias("last_orbit"),
    )


def compare_versions(profiles: DataFrame, is_old: Column, is_new: Column) -> DataFrame:
    """Compare each profile between two sets of decoded files.

    If a set has several files for a profile, the one whose path sorts first is used.
    """

    def select_version(condition: Column) -> Column:
        return F.min_by(F.struct(*MEASURES), F.when(condition, F.col("path")))

    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "dropped")
        .when(old == new, "same")
        .otherwise("changed")
    )
    differences = F.zip_with(
        "old.temp", "new.temp", lambda before, after: F.abs(after - before)
    )
    return (
        profiles.groupBy(*PROFILE_KEY)
        .agg(select_version(is_old).alias("old"), select_version(is_new).alias("new"))
        .select(
            *PROFILE_KEY,
            change_type.alias("change"),
            F.array_size("old.temp").cast("long").alias("old_levels"),
            F.array_size("new.temp").cast("long").alias("new_levels"),
            F.array_max(differences).alias("max_temp_change"),
        )
    )


def deduplicate_profile_files(profiles: DataFrame) -> DataFrame:
    """Deduplicate decoded files by ``release`` and profile, keeping the path that sorts first.

    Only keys are compared, and the lookup table holds only profiles with multiple files.
    """
    key_cols = ["release", *PROFILE_KEY]
    duplicates = (
        profiles.groupBy(*key_cols)
        .agg(F.min("path").alias("_first"), F.count("*").alias("_files"))
        .filter(F.col("_files") > 1)
    )
    is_first = F.col("path") == F.coalesce("_first", "path")
    return (
        join_lookup(profiles, duplicates, key_cols, "left")
        .filter(is_first)
        .select(*profiles.columns)
    )


def decompose_mean_profile_shift(
    samples: DataFrame,
    is_old: Column,
    is_new: Column,
    axis: Axis,
    value_col: str = "temp",
) -> DataFrame:
    """Decompose the change in each leg's mean profile into reprocessing and coverage effects.

    Each profile contributes one value per bin: its mean in that bin. ``shift_mean`` is the change
    in profiles present in both the old and new sets, so it measures the effect of reprocessing.
    ``coverage_shift`` is the remainder, caused by profiles present in only one set.
    """
    old, new = F.col("old"), F.col("new")
    version_filters = {"old": is_old, "new": is_new}
    per_profile = (
        assign_bins(samples.filter(all_not_null(value_col)), bin=axis)
        .groupBy(*PROFILE_KEY, "bin")
        .agg(
            *[
                F.avg(F.when(condition, F.col(value_col))).alias(name)
                for name, condition in version_filters.items()
            ]
        )
    )

    def build_statistic(name: str, aggregate: Column) -> Column:
        return snap_to_zero(aggregate, _TOLERANCE).alias(name)

    summary = per_profile.groupBy("leg", "bin").agg(
        F.count(old).alias("old_count"),
        build_statistic("old_mean", F.avg(old)),
        F.count(new).alias("new_count"),
        build_statistic("new_mean", F.avg(new)),
        F.count(new - old).alias("pair_count"),
        build_statistic("shift_mean", F.avg(new - old)),
        build_statistic("shift_std", F.stddev_samp(new - old)),
        build_statistic("coverage_shift", F.avg(new) - F.avg(old) - F.avg(new - old)),
    )
    return with_midpoint(summary, axis)
