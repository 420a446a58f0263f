"""Static stability and buoyancy frequency along profiles and vertical grid columns.

The per-sample operators add these columns:

``gradient``   dT/dz, in K/m
``cp``         specific heat, in J/(kg K)
``g``          gravity, in m/s^2
``stability``  the temperature gradient minus the adiabatic gradient, in K/m
``n2``         the squared buoyancy frequency, in 1/s^2; negative where convectively unstable
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limbwise.functions.numbers import finite_or_null, snap_to_zero
from limbwise.functions.physics import (
    GravityModel,
    Point,
    gravity_at_height,
    km_to_metres,
    specific_heat,
    three_point_slope,
)
from limbwise.operators.levels import (
    CHUNK_KEY,
    explode_with_neighbours,
    neighbour_triples,
    chunk_index,
    with_neighbours,
)
from limbwise.operators.selection import all_not_null
from limbwise.schema import MEASURES, PROFILE_KEY


def compute_sample_stability(
    samples: DataFrame,
    gravity: GravityModel = gravity_at_height,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute stability for each distinct sample with an altitude.

    ``keep`` lists additional measure columns to retain.
    """
    measures = [name for name in MEASURES if name in ("alt_temp", "temp", *keep)]
    df = with_neighbours(samples.filter(all_not_null("alt_temp")), measures)
    return with_buoyancy(_with_gradient(df), gravity)


def compute_stability_from_arrays(
    profiles: DataFrame,
    gravity: GravityModel = gravity_at_height,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute stability for each level with an altitude from array columns, without a shuffle."""
    df = explode_with_neighbours(
        profiles.select(*keep, _zip_profile_points().alias("points"))
    )
    return with_buoyancy(_with_gradient(df), gravity)


def with_unstable_levels(profiles: DataFrame) -> DataFrame:
    """Add an ``unstable`` array with the ``alt_temp`` and ``n2`` of each unstable level.

    Works on array columns and keeps one row per input row, so streaming needs no aggregation.
    """

    def with_n2(triple: Column) -> Column:
        before, current, after = (
            Point(km_to_metres(triple[position]["alt_temp"]), triple[position]["temp"])
            for position in ("before", "here", "after")
        )
        g = gravity_at_height(current.height)
        cp = specific_heat(current.value)
        stability = three_point_slope(before, current, after) + F.try_divide(g, cp)
        return triple["here"].withField(
            "n2", F.try_divide(stability * g, current.value)
        )

    unstable = F.filter(
        F.transform(neighbour_triples(), with_n2), lambda level: level["n2"] < 0
    )
    return (
        profiles.withColumn("points", _zip_profile_points())
        .withColumn("unstable", unstable)
        .drop("points")
    )


def with_mean_buoyancy(
    cells: DataFrame, column_key: Sequence[str], vertical_bin: str
) -> DataFrame:
    """Add ``n2``, computed from ``temp_mean`` and ``alt_mean`` along each vertical grid column.

    Neighbours are the adjacent cells of the same grid column that have an altitude. Each window
    partition has one row per vertical bin, so it stays small regardless of the sample count.
    """
    window = Window.partitionBy(*column_key, F.isnull("alt_mean")).orderBy(vertical_bin)
    point = F.struct("alt_temp", "temp")
    curve = cells.withColumns(
        {"alt_temp": F.col("alt_mean"), "temp": F.col("temp_mean")}
    )
    curve = curve.withColumns(
        {"before": F.lag(point).over(window), "after": F.lead(point).over(window)}
    )
    return with_buoyancy(_with_gradient(curve)).select(*cells.columns, "n2")


def with_buoyancy(
    df: DataFrame, gravity: GravityModel = gravity_at_height, suffix: str = ""
) -> DataFrame:
    """Derive stability from ``gradient``, appending ``suffix`` to gravity-dependent columns."""
    g_col = f"g{suffix}"
    stability_col = f"stability{suffix}"
    return (
        df.withColumns(
            {"cp": specific_heat("temp"), g_col: gravity(km_to_metres("alt_temp"))}
        )
        .withColumn(stability_col, F.col("gradient") + F.try_divide(g_col, "cp"))
        .withColumn(
            f"n2{suffix}", F.try_divide(F.col(stability_col) * F.col(g_col), "temp")
        )
    )


def is_unstable() -> Column:
    """Return whether a sample is convectively unstable, or null if ``n2`` is null."""
    return F.col("n2") < 0


def summarize_profile_stability(stability: DataFrame) -> DataFrame:
    """Aggregate stability per profile. Ties on minimum ``n2`` resolve to the lowest altitude."""
    least_stable = F.min(F.when(all_not_null("n2"), F.struct("n2", "alt_temp")))
    unstable_count = F.count_if(is_unstable())
    return stability.groupBy(*PROFILE_KEY).agg(
        F.count("*").alias("sample_count"),
        F.count("n2").alias("n2_count"),
        F.avg("n2").alias("n2_mean"),
        least_stable["n2"].alias("n2_min"),
        least_stable["alt_temp"].alias("n2_min_alt"),
        F.try_divide(unstable_count, F.count("temp")).alias("unstable_fraction"),
    )


def find_unstable_layers(samples: DataFrame) -> DataFrame:
    """Return one row per maximal run of consecutive unstable samples in a profile.

    Runs are first merged within each chunk. Only those at a chunk boundary, at most two per
    chunk, are then merged in a single task per profile.
    """
    spark = samples.sparkSession
    segments = (
        compute_sample_stability(samples)
        .filter(is_unstable())
        .select(
            *CHUNK_KEY,
            F.col("before.level").alias("level_before"),
            F.col("after.level").alias("level_after"),
            F.col("level").alias("first_level"),
            F.col("level").alias("last_level"),
            F.lit(1).alias("sample_count"),
            F.col("alt_temp").alias("alt_min"),
            F.col("alt_temp").alias("alt_max"),
            F.col("n2").alias("n2_min"),
        )
    )
    chunk = F.col("stretch")
    at_chunk_boundary = (chunk_index(spark, "level_before") != chunk) | (
        chunk_index(spark, "level_after") != chunk
    )
    partial_layers = _merge_adjacent_layers(segments).withColumn(
        "stretch", F.when(at_chunk_boundary, None).otherwise(chunk)
    )
    return _merge_adjacent_layers(partial_layers).drop(
        "stretch", "level_before", "level_after"
    )


def _zip_profile_points() -> Column:
    def to_point(altitude: Column, temperature: Column) -> Column:
        return F.struct(
            finite_or_null(altitude).alias("alt_temp"),
            finite_or_null(temperature).alias("temp"),
        )

    return F.filter(
        F.zip_with("alt_temp", "temp", to_point), lambda p: p["alt_temp"].isNotNull()
    )


def _with_gradient(df: DataFrame) -> DataFrame:
    before, current, after = (
        Point(km_to_metres(f"{prefix}alt_temp"), F.col(f"{prefix}temp"))
        for prefix in ("before.", "", "after.")
    )
    # Exploding a one-element array acts as an optimizer barrier. Otherwise a later filter on n2
    # would inline the expression several times, making the generated code too large to JIT-compile.
    gradients = df.withColumn(
        "gradient", F.explode(F.array(three_point_slope(before, current, after)))
    )
    return gradients.withColumn("gradient", snap_to_zero("gradient"))


def _merge_adjacent_layers(segments: DataFrame) -> DataFrame:
    """Merge contiguous layer segments within each chunk."""
    window = Window.partitionBy(*CHUNK_KEY).orderBy("first_level")
    is_contiguous = F.lag("last_level").over(window) == F.col("level_before")
    return (
        segments.withColumn("starts", F.when(is_contiguous, 0).otherwise(1))
        .withColumn("layer", F.sum("starts").over(window))
        .groupBy(*CHUNK_KEY, "layer")
        .agg(
            F.min_by("level_before", "first_level").alias("level_before"),
            F.max_by("level_after", "first_level").alias("level_after"),
            F.min("first_level").alias("first_level"),
            F.max("last_level").alias("last_level"),
            F.sum("sample_count").alias("sample_count"),
            F.min("alt_min").alias("alt_min"),
            F.max("alt_max").alias("alt_max"),
            F.min("n2_min").alias("n2_min"),
        )
        .drop("layer")
    )
