"""Find the orbit ranges missing from each release."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limbwise.operators.ordering import with_position
from limbwise.operators.selection import all_not_null
from limbwise.operators.skew import join_lookup
from limbwise.schema import LEGS, PROFILE_KEY
from limbwise.storage.workspace import stage

_SERIES_KEY = ("version", "revision", "leg")


def find_missing_ranges(catalogue: DataFrame) -> DataFrame:
    """Return one row per release, leg and maximal range of profiles found only in other releases.

    A release contains a profile if it has a non-empty file named for it. Orbits absent from every
    release were never observed, so they neither count as missing nor end a gap. ``is_enclosed``
    is true if the release has profiles on both sides of the gap, which suggests data loss rather
    than a release that covers less of the mission.

    Gaps are derived from consecutive existing profiles, so the cost scales with the number of
    files rather than with releases times profiles.
    """
    is_present = all_not_null(*_SERIES_KEY) & (F.col("size_bytes") > 0)
    present = stage(
        catalogue.filter(is_present).select(*_SERIES_KEY, "orbit").distinct()
    )
    profile_index = stage(
        with_position(
            present.select(*PROFILE_KEY).distinct(), ["leg"], ["orbit"], "place"
        )
    )
    markers = present.join(profile_index, list(PROFILE_KEY))
    gaps = _find_gaps_between_markers(
        stage(
            markers.unionByName(
                _build_boundary_markers(present, profile_index),
                allowMissingColumns=True,
            )
        )
    )
    for bound in ("first", "last"):
        orbits = profile_index.withColumnsRenamed(
            {"place": bound, "orbit": f"{bound}_orbit"}
        )
        gaps = gaps.join(orbits, ["leg", bound])
    missing_count = (F.col("last") - F.col("first") + 1).alias("missing_profiles")
    return gaps.select(
        *_SERIES_KEY, "first_orbit", "last_orbit", missing_count, "is_enclosed"
    )


def _build_boundary_markers(present: DataFrame, profile_index: DataFrame) -> DataFrame:
    """Build sentinel rows just before the first profile and after the last, per release and leg."""
    releases = present.select("version", "revision").distinct()
    series = releases.withColumn("leg", F.explode(F.lit(list(LEGS))))
    counts = join_lookup(
        series, profile_index.groupBy("leg").count(), ["leg"], max_rows=len(LEGS)
    )
    return counts.select(
        *_SERIES_KEY, F.explode(F.array(F.lit(-1), "count")).alias("place")
    )


def _find_gaps_between_markers(markers: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` position of each gap between consecutive markers."""
    rank = F.col("rank")
    return (
        with_position(markers, _SERIES_KEY, ["place"], "rank")
        .withColumn("interval", F.explode(F.array(rank, rank + 1)))
        .groupBy(*_SERIES_KEY, "interval")
        .agg(
            (F.min("place") + 1).alias("first"),
            (F.max("place") - 1).alias("last"),
            (F.count("orbit") == 2).alias("is_enclosed"),
        )
        .filter(F.col("first") <= F.col("last"))
    )
