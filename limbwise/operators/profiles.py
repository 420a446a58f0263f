"""Per-profile summaries, quality checks and sampling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limbwise.functions.axes import DOMAINS
from limbwise.functions.time import is_in_calendar_range
from limbwise.operators.levels import CHUNK_KEY, deduplicate_samples, with_chunk_index
from limbwise.operators.selection import all_not_null, with_month
from limbwise.schema import PROFILE_KEY
from limbwise.settings import require_positive


def fingerprint_aggregates() -> list[Column]:
    """Return aggregates that fingerprint a profile's rows, to reconcile a load with its input."""
    return [
        F.count("*").alias("row_count"),
        F.count("temp").alias("temp_count"),
        F.avg("temp").alias("temp_mean"),
    ]


def compute_mean_locations(samples: DataFrame) -> DataFrame:
    """Compute each profile's level count, mean latitude and mean local time.

    The means are arithmetic, not circular.
    """
    return (
        deduplicate_samples(samples, ["lat", "lst"])
        .groupBy(*PROFILE_KEY)
        .agg(
            F.count("*").alias("level_count"),
            F.avg("lat").alias("lat_mean"),
            F.avg("lst").alias("lst_mean"),
        )
    )


def find_coldest_samples(samples: DataFrame) -> DataFrame:
    """Find the sample with the lowest positive temperature in each profile.

    ``interior`` is true if there are valid samples both above and below it.
    """
    coldest = F.min(F.struct("temp", "alt_temp", "level", "pressure", "lat"))
    is_interior = (F.col("bottom") < F.col("alt_temp")) & (
        F.col("alt_temp") < F.col("top")
    )
    return (
        samples.filter(all_not_null("alt_temp") & (F.col("temp") > 0))
        .groupBy(*PROFILE_KEY)
        .agg(
            coldest.alias("coldest"),
            F.min("alt_temp").alias("bottom"),
            F.max("alt_temp").alias("top"),
        )
        .select("*", "coldest.*")
        .withColumn("interior", is_interior)
        .select(
            *PROFILE_KEY, "level", "alt_temp", "temp", "pressure", "lat", "interior"
        )
    )


def check_quality(samples: DataFrame) -> DataFrame:
    """Report each profile's duplicate rows, missing and invalid levels, and altitude direction."""
    lat_ok, lon_ok, lst_ok = (
        F.col(name).between(*DOMAINS[name]) for name in ("lat", "lon", "lst")
    )
    failure_conditions = {
        "missing_temps": all_not_null("alt_temp") & F.isnull("temp"),
        "nonpositive_levels": (F.col("temp") <= 0) | (F.col("pressure") <= 0),
        "misplaced_levels": ~(lat_ok & lon_ok & lst_ok),
    }
    profile_window = Window.partitionBy(*PROFILE_KEY).orderBy("stretch")
    preceding_chunks = profile_window.rowsBetween(Window.unboundedPreceding, -1)
    boundary_step = F.col("first_altitude") - F.last(
        "last_altitude", ignorenulls=True
    ).over(preceding_chunks)
    no_step = F.isnull("step_in")
    direction = (
        F.when(F.sum("altitudes") < 2, "short")
        .when(F.bool_and(F.col("rises") & (no_step | (F.col("step_in") > 0))), "up")
        .when(F.bool_and(F.col("falls") & (no_step | (F.col("step_in") < 0))), "down")
        .otherwise("mixed")
    )
    level_count = F.sum("levels")
    return (
        _summarize_chunks(samples, failure_conditions)
        .withColumn("step_in", boundary_step)
        .groupBy(*PROFILE_KEY)
        .agg(
            level_count.alias("level_count"),
            (F.sum("rows") - level_count).alias("repeated_rows"),
            (F.max("last_level") - F.min("first_level") + 1 - level_count).alias(
                "lost_levels"
            ),
            *[F.sum(name).alias(name) for name in failure_conditions],
            direction.alias("direction"),
        )
    )


def draw_per_month(samples: DataFrame, size: int, seed: int) -> DataFrame:
    """Draw a uniform sample of up to ``size`` profiles from each month and leg.

    A profile belongs to the month of its earliest sample. Sampling takes the smallest seeded
    hashes of the profile keys, so it does not depend on row order or partitioning.
    """
    require_positive(size=size)
    group_cols = ["year", "month", "leg"]
    profiles = with_month(
        samples.filter(is_in_calendar_range())
        .groupBy(*PROFILE_KEY)
        .agg(F.min("unixtime").alias("unixtime"))
    )
    group_window = Window.partitionBy(*group_cols)
    hash_rank = F.row_number().over(
        group_window.orderBy(F.xxhash64(F.lit(seed), *PROFILE_KEY), "orbit")
    )
    return (
        profiles.withColumn("lot", hash_rank)
        .filter(F.col("lot") <= size)
        .withColumn("pick", F.row_number().over(group_window.orderBy("orbit")))
        .join(
            profiles.groupBy(*group_cols).agg(F.count("*").alias("group_size")),
            group_cols,
        )
        .select(*group_cols, "pick", "group_size", "orbit")
    )


def _summarize_chunks(
    samples: DataFrame, failure_conditions: dict[str, Column]
) -> DataFrame:
    """Aggregate quality metrics per chunk, counting each level once."""
    chunks = (
        with_chunk_index(samples)
        .groupBy(*CHUNK_KEY)
        .agg(
            F.count("*").alias("rows"),
            F.min("level").alias("first_level"),
            F.max("level").alias("last_level"),
            F.sort_array(F.collect_set(F.struct("level", "alt_temp"))).alias("points"),
            *[
                F.size(F.collect_set(F.when(condition, F.col("level")))).alias(name)
                for name, condition in failure_conditions.items()
            ],
        )
        .withColumn("track", F.array_compact("points.alt_temp"))
    )
    altitudes = F.col("track")
    ascending = F.sort_array(F.array_distinct(altitudes))
    return chunks.withColumns(
        {
            "levels": F.size("points"),
            "altitudes": F.size(altitudes),
            "first_altitude": F.try_element_at(altitudes, F.lit(1)),
            "last_altitude": F.try_element_at(altitudes, F.lit(-1)),
            "rises": altitudes == ascending,
            "falls": altitudes == F.reverse(ascending),
        }
    ).drop("points", "track")
