"""Convert between one row per level and arrays of levels.

A table can be heavily skewed by one profile or by duplicates of a single row. Samples are
therefore grouped into *chunks*, fixed ranges of level numbers indexed by the ``stretch`` column,
and collected as a set. This removes duplicates before the shuffle, bounds the group size, and
keeps each chunk's levels co-located so that later per-profile aggregates can combine map-side.

Rows with the same orbit, leg and level are assumed to be duplicates. Samples that have the
``LAYOUT_COLUMNS`` come from ``stores.sorted_samples`` and are processed without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from limbwise.functions.numbers import ColumnOrName, finite_or_null, floor_div
from limbwise.schema import MEASURES, PROFILE_KEY
from limbwise.settings import MAX_GROUP_ROWS, CHUNK_LEVELS

CHUNK_KEY = (*PROFILE_KEY, "stretch")
LAYOUT_COLUMNS = ("stretch", "lent_before", "lent_after")

# Maximum number of multi-chunk orbits in an IN filter. At the limit, all later orbits also pass.
_MAX_LISTED_ORBITS = 200


def chunk_index(spark: SparkSession, level: ColumnOrName = "level") -> Column:
    """Return the index of the chunk containing a level."""
    return floor_div(level, CHUNK_LEVELS.get(spark))


def in_first_chunk(spark: SparkSession) -> Column:
    """Return whether a sample's level is in chunk 0, as a range predicate that supports pushdown."""
    return F.isnotnull("level") & F.col("level").between(0, CHUNK_LEVELS.get(spark) - 1)


def with_chunk_index(samples: DataFrame) -> DataFrame:
    """Add each sample's chunk index as the ``stretch`` column."""
    if _has_layout_columns(samples):
        return samples
    return samples.withColumn("stretch", chunk_index(samples.sparkSession))


def oversized_profile_salt(spark: SparkSession) -> Column:
    """Return a salt that splits oversized profiles and is 0 for all other profiles."""
    return floor_div("level", MAX_GROUP_ROWS.get(spark))


def pack_levels(samples: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per chunk, with its distinct levels in the unordered array ``points``."""
    return _collect_chunk_points(with_chunk_index(samples), columns)


def deduplicate_samples(samples: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return distinct samples with their key, ``stretch`` and the given columns."""
    return pack_levels(samples, columns).select(*CHUNK_KEY, F.inline("points"))


def find_profiles_with_min_distinct(
    packed: DataFrame, column: str, min_count: int
) -> DataFrame:
    """Return the keys of packed profiles with at least ``min_count`` distinct ``column`` values."""
    # Taking min_count distinct values per chunk is enough for an exact result.
    capped_values = F.slice(F.array_distinct(f"points.{column}"), 1, min_count)
    return (
        packed.select(*PROFILE_KEY, F.explode(capped_values).alias(column))
        .groupBy(*PROFILE_KEY)
        .agg(F.count_distinct(column).alias("found"))
        .filter(F.col("found") >= min_count)
        .select(*PROFILE_KEY)
    )


def with_neighbours(samples: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return distinct samples with their neighbours in the ``before`` and ``after`` structs.

    Neighbours follow level order, skipping gaps in the level numbers. For a sorted table, pass
    only the samples with a non-null altitude; that path needs no shuffle and triggers no job.
    """
    if _has_layout_columns(samples):
        return _with_stored_neighbours(samples, columns)
    chunked = with_chunk_index(samples).select(*CHUNK_KEY, "level", *columns)
    exploded = explode_with_neighbours(_pack_with_boundaries(chunked, chunked, columns))
    return exploded.filter(_in_own_chunk(exploded))


def pack_with_boundary_samples(samples: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pack chunks for ``unpack_levels``, with boundary samples ``lent_before`` and ``lent_after``.

    These are the nearest samples with a non-null altitude in the preceding and following chunks.
    """
    spark = samples.sparkSession
    chunk = F.col("stretch")
    chunked = with_chunk_index(samples).select(*CHUNK_KEY, "level", *columns)
    first = F.element_at("points", 1)
    last = F.element_at("points", -1)
    return _pack_with_boundaries(
        chunked, chunked.filter(F.isnotnull("alt_temp")), columns
    ).withColumns(
        {
            "lent_before": F.when(chunk_index(spark, first["level"]) < chunk, first),
            "lent_after": F.when(chunk_index(spark, last["level"]) > chunk, last),
        }
    )


def unpack_levels(packed: DataFrame) -> DataFrame:
    """Explode ``pack_with_boundary_samples`` to one row per sample, with ``LAYOUT_COLUMNS`` last."""
    exploded = packed.select(*PROFILE_KEY, F.inline("points"), *LAYOUT_COLUMNS)
    return exploded.filter(_in_own_chunk(exploded))


def explode_with_neighbours(packed: DataFrame) -> DataFrame:
    """Explode ``points`` to one row per struct, with its fields and its neighbours in the array."""
    other_cols = [name for name in packed.columns if name != "points"]
    triples = packed.select(*other_cols, F.inline(neighbour_triples()))
    return triples.select(*other_cols, "here.*", "before", "after")


def neighbour_triples() -> Column:
    """Zip each element of ``points`` (``here``) with the elements ``before`` and ``after`` it."""
    size = F.array_size("points")
    # Zip shifted arrays to avoid copying the whole array into every exploded row.
    return F.arrays_zip(
        F.slice(F.concat(F.array(F.lit(None)), "points"), 1, size).alias("before"),
        F.col("points").alias("here"),
        F.slice("points", 2, size).alias("after"),
    )


def flatten(profiles: DataFrame, *, keep_empty: bool = False) -> DataFrame:
    """Explode each profile's measure arrays into one row per ``level``.

    Arrays are zipped by position, never by altitude, and shorter or null ones are null-padded.
    With ``keep_empty``, an empty profile produces one row with a null level.
    """
    measures = [name for name in MEASURES if name in profiles.columns]
    other_cols = [name for name in profiles.columns if name not in measures]
    levels = F.arrays_zip(
        *[F.coalesce(name, F.array()).alias(name) for name in measures]
    )
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return profiles.select(
        *other_cols, explode(levels).alias("level", "_values")
    ).select(
        *other_cols,
        F.col("level").cast("long"),
        *[finite_or_null(f"_values.{name}").alias(name) for name in measures],
    )


def _collect_chunk_points(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    points = F.collect_set(F.struct("level", *columns))
    return df.groupBy(*CHUNK_KEY).agg(points.alias("points"))


def _has_layout_columns(samples: DataFrame) -> bool:
    return set(LAYOUT_COLUMNS) <= set(samples.columns)


def _in_own_chunk(df: DataFrame) -> Column:
    return chunk_index(df.sparkSession) == F.col("stretch")


def _with_stored_neighbours(samples: DataFrame, columns: Sequence[str]) -> DataFrame:
    fields = ("level", *columns)
    chunk_window = Window.partitionBy(*CHUNK_KEY).orderBy("level")

    def get_neighbour(side: str, offset_expr: Column) -> Column:
        boundary_sample = F.struct(*[f"lent_{side}.{name}" for name in fields])
        fallback = F.when(F.isnotnull(f"lent_{side}.level"), boundary_sample)
        return F.coalesce(offset_expr.over(chunk_window), fallback).alias(side)

    point = F.struct(*fields)
    before = get_neighbour("before", F.lag(point))
    after = get_neighbour("after", F.lead(point))
    return samples.select(*CHUNK_KEY, *fields, before, after)


def _pack_with_boundaries(
    df: DataFrame, candidates: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Pack each chunk's ``points`` in level order, plus the nearest candidate beyond each end."""
    # Only multi-chunk orbits need boundary samples. Both filters let the scan skip other orbits.
    outside_first_chunk = (F.col("level") < 0) | (
        F.col("level") >= CHUNK_LEVELS.get(df.sparkSession)
    )
    multi_chunk_orbits = (
        candidates.filter(outside_first_chunk)
        .select("orbit")
        .distinct()
        .orderBy("orbit")
    )
    if orbit_ids := [row.orbit for row in multi_chunk_orbits.take(_MAX_LISTED_ORBITS)]:
        orbit_filter = F.col("orbit").isin(orbit_ids)
        if len(orbit_ids) == _MAX_LISTED_ORBITS:
            orbit_filter |= F.col("orbit") > orbit_ids[-1]
        df = df.unionByName(
            _find_boundary_samples(candidates.filter(orbit_filter), columns)
        )
    return _collect_chunk_points(df, columns).withColumn(
        "points", F.sort_array("points")
    )


def _find_boundary_samples(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each chunk, return the nearest sample from the previous and next non-empty chunks."""
    fields = ("level", *columns)
    endpoints = df.groupBy(*CHUNK_KEY).agg(
        F.struct(*[F.min_by(name, "level").alias(name) for name in fields]).alias(
            "first"
        ),
        F.struct(*[F.max_by(name, "level").alias(name) for name in fields]).alias(
            "last"
        ),
    )
    profile_window = Window.partitionBy(*PROFILE_KEY).orderBy("stretch")
    adjacent = F.array(
        F.lag("last").over(profile_window), F.lead("first").over(profile_window)
    )
    return (
        endpoints.select(*CHUNK_KEY, adjacent.alias("adjacent"))
        .select(*CHUNK_KEY, F.inline("adjacent"))
        .filter(F.col("level").isNotNull())
    )
