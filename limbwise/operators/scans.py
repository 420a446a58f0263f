"""Split profiles into scans, the segments over which altitude is monotonic.

Most profiles are a single scan, but campaigns store many consecutive scans under one key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limbwise.operators.levels import with_neighbours
from limbwise.operators.ordering import GroupOrder
from limbwise.operators.selection import all_not_null
from limbwise.schema import PROFILE_KEY, SAMPLE_KEY
from limbwise.storage.workspace import stage

SCAN_KEY = (*PROFILE_KEY, "scan")


def with_scans(samples: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a 0-based ``scan`` index within each profile and a ``heading`` (1 up, -1 down).

    A sample's heading is the sign of the shorter of its two adjacent altitude steps, since the
    longer may be the jump between scans. A scan starts where the heading changes, or after a step
    opposite to the heading. A sample with no altitude change on either side has a null heading and
    belongs to the preceding scan, or to the first scan if none precedes it.
    """
    altitude = F.col("alt_temp")
    heading = F.col("heading")
    prev_step = F.nullifzero(altitude - F.col("before.alt_temp"))
    next_step = F.nullifzero(F.col("after.alt_temp") - altitude)
    shorter_step = F.coalesce(
        F.when(F.abs(next_step) < F.abs(prev_step), next_step), prev_step, next_step
    )
    with_heading = stage(
        with_neighbours(
            samples.filter(all_not_null("alt_temp")), ["alt_temp", *columns]
        )
        .withColumn("heading", F.signum(shorter_step).cast("int"))
        .select(
            *SAMPLE_KEY,
            altitude,
            *columns,
            heading,
            (prev_step * heading < 0).alias("jumped")
        )
    )

    def flag_scan_start(prev_heading: Column) -> Column:
        return F.when((heading != prev_heading) | F.col("jumped"), 1).otherwise(0)

    ordering = GroupOrder.fit(with_heading, PROFILE_KEY, ["level"])
    return ordering.with_summed_steps(
        with_heading, "scan", "heading", flag_scan_start
    ).drop("jumped")


def list_scans(samples: DataFrame) -> DataFrame:
    """Return one row per scan, with its direction, levels and altitude range.

    Every distinct sample with an altitude belongs to exactly one scan. A profile with constant
    altitude is a single ``flat`` scan.
    """
    heading = F.max("heading")
    direction = F.when(heading > 0, "up").when(heading < 0, "down").otherwise("flat")
    return (
        with_scans(samples, [])
        .groupBy(*SCAN_KEY)
        .agg(
            direction.alias("direction"),
            F.min("level").alias("first_level"),
            F.max("level").alias("last_level"),
            F.count("*").alias("sample_count"),
            F.min("alt_temp").alias("alt_min"),
            F.max("alt_temp").alias("alt_max"),
        )
    )
