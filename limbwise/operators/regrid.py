"""Linear interpolation of unevenly sampled curves onto a common altitude grid."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limbwise.functions.numbers import integer_sequence
from limbwise.operators.levels import CHUNK_KEY, deduplicate_samples
from limbwise.operators.selection import all_not_null
from limbwise.operators.skew import repartition_by_group
from limbwise.schema import PROFILE_KEY
from limbwise.settings import require_positive


def interpolate(
    points: DataFrame,
    key_cols: Sequence[str],
    grid: range,
    *,
    max_points: int | None = None,
    together: Sequence[str] = (),
) -> DataFrame:
    """Interpolate ``value`` at every ``alt`` of a grid, for each curve identified by ``key_cols``.

    ``points`` are distinct samples with a ``stretch`` (chunk index), ``altitude`` and ``value``.
    Values at equal altitudes are averaged, and nothing is extrapolated. Points beyond a profile's
    first chunk are downsampled first, which bounds the rows per curve in a task.

    The partition count scales with ``max_points``, an upper bound on the number of points. If it
    is omitted, the points are counted. ``together`` is a subset of ``key_cols`` to partition by,
    which co-locates curves that share those values.
    """
    require_positive(grid_length=len(grid), grid_step=grid.step)
    is_first_chunk = F.col("stretch") == 0
    weighted = (
        points.filter(is_first_chunk)
        .select(
            *key_cols,
            "altitude",
            F.col("value").alias("total"),
            F.lit(1).alias("count"),
        )
        .unionByName(
            _keep_step_extremes(points.filter(~is_first_chunk), key_cols, grid)
        )
    )
    point_count = points.count() if max_points is None else max_points
    weighted = repartition_by_group(weighted, together or key_cols, point_count)
    altitude_window = Window.partitionBy(*key_cols).orderBy("altitude")
    same_altitude = altitude_window.rangeBetween(Window.currentRow, Window.currentRow)

    altitude, value, previous, grid_alt = map(
        F.col, ("altitude", "value", "below", "alt")
    )
    # Each point emits the grid nodes in the interval (previous altitude, current altitude].
    first_node = F.when(
        previous.isNull(), F.ceil(_grid_position(altitude, grid))
    ).otherwise(F.floor(_grid_position(previous["altitude"], grid)) + 1)
    nodes = integer_sequence(first_node, F.floor(_grid_position(altitude, grid)))
    slope = (value - previous["value"]) / (altitude - previous["altitude"])
    interpolated = F.when(grid_alt == altitude, value).otherwise(
        value - slope * (altitude - grid_alt)
    )
    return (
        weighted.withColumn(
            "value",
            F.sum("total").over(same_altitude) / F.sum("count").over(same_altitude),
        )
        .withColumn("below", F.lag(F.struct(altitude, value)).over(altitude_window))
        .withColumn("node", F.explode(nodes))
        .filter(F.col("node").between(0, len(grid) - 1))
        .withColumn("alt", (F.col("node") * grid.step + grid.start).cast("int"))
        .select(*key_cols, "alt", interpolated.alias("value"))
    )


def regrid_samples(samples: DataFrame, grid: range) -> DataFrame:
    """Interpolate each profile onto a grid: temperature linearly, density in log space."""
    curves = F.array(
        F.struct(F.col("alt_temp").alias("altitude"), F.col("temp").alias("value")),
        F.struct(F.col("alt_den").alias("altitude"), F.log("density").alias("value")),
    )
    points = (
        deduplicate_samples(samples, ["alt_temp", "temp", "alt_den", "density"])
        .select(*CHUNK_KEY, F.posexplode(curves).alias("curve", "point"))
        .select(*CHUNK_KEY, "curve", "point.*")
        .filter(all_not_null("altitude", "value"))
    )
    temp, log_density = (
        F.max(F.when(F.col("curve") == i, F.col("value"))) for i in range(2)
    )
    key_cols = [*PROFILE_KEY, "curve"]
    max_points = 2 * samples.count()
    return (
        interpolate(points, key_cols, grid, max_points=max_points, together=PROFILE_KEY)
        .groupBy(*PROFILE_KEY, "alt")
        .agg(temp.alias("temp"), F.exp(log_density).alias("density"))
    )


def _grid_position(altitude: Column, grid: range) -> Column:
    """Convert an altitude to a fractional grid index, clamped to one step beyond either end."""
    return F.least(
        F.greatest((altitude - grid.start) / grid.step, F.lit(-1)), F.lit(len(grid))
    )


def _keep_step_extremes(
    points: DataFrame, key_cols: Sequence[str], grid: range
) -> DataFrame:
    """Keep the lowest and highest altitude in each grid step; only these affect interpolation."""
    fields = ("altitude", "total", "count")
    endpoints = [
        F.struct(*[agg_func(name, "altitude").alias(name) for name in fields])
        for agg_func in (F.min_by, F.max_by)
    ]
    return (
        points.groupBy(*key_cols, "altitude")
        .agg(F.sum("value").alias("total"), F.count("*").alias("count"))
        .groupBy(*key_cols, F.floor(_grid_position(F.col("altitude"), grid)))
        .agg(F.array_distinct(F.array(*endpoints)).alias("ends"))
        .select(*key_cols, F.inline("ends"))
    )
