"""Scale heights and hydrostatic temperatures derived from density profiles."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limbwise.functions.axes import Axis
from limbwise.functions.numbers import finite_or_null, floor_div, snap_to_zero
from limbwise.functions.physics import (
    ATOMIC_MASS_UNIT,
    BOLTZMANN_CONSTANT,
    gravity_at_height,
    km_to_metres,
)
from limbwise.operators.binning import assign_bins, with_midpoint
from limbwise.operators.levels import (
    deduplicate_samples,
    pack_levels,
    find_profiles_with_min_distinct,
)
from limbwise.operators.ordering import GroupOrder
from limbwise.operators.selection import all_not_null
from limbwise.schema import PROFILE_KEY, SAMPLE_KEY
from limbwise.settings import CHUNK_LEVELS, require_positive
from limbwise.storage.workspace import stage

# The slope of log density, per km, must be below this for the scale height to be meaningful.
_MAX_SLOPE = -1e-9


def filter_valid_densities(samples: DataFrame) -> DataFrame:
    """Return the samples with a non-null density altitude and a positive density."""
    return samples.filter(all_not_null("alt_den") & (F.col("density") > 0))


def fit_scale_heights(samples: DataFrame, min_altitudes: int) -> DataFrame:
    """Fit each profile's slope of log density against altitude and derive scale height in km."""
    require_positive(min_altitudes=min_altitudes)
    packed = pack_levels(filter_valid_densities(samples), ["alt_den", "density"])
    eligible_profiles = find_profiles_with_min_distinct(
        packed, "alt_den", min_altitudes
    )
    slope = F.col("slope")
    return (
        packed.select(*PROFILE_KEY, F.inline("points"))
        .groupBy(*PROFILE_KEY)
        .agg(
            F.count("*").alias("sample_count"),
            snap_to_zero(F.regr_slope(F.log("density"), "alt_den")).alias("slope"),
        )
        .join(eligible_profiles, list(PROFILE_KEY))
        .withColumn("scale_height", F.when(slope < _MAX_SLOPE, -1 / slope))
    )


def compute_hydrostatic_temperatures(
    samples: DataFrame, top_temperature: float, molecular_mass: float
) -> DataFrame:
    """Derive the temperature at each altitude from density, assuming hydrostatic equilibrium.

    The pressure at the top of a profile is set by ``top_temperature`` in K, then integrated
    downwards with the trapezoid rule, using ``molecular_mass`` in atomic mass units.
    """
    require_positive(top_temperature=top_temperature, molecular_mass=molecular_mass)
    mass_over_k = molecular_mass * ATOMIC_MASS_UNIT / BOLTZMANN_CONSTANT

    def compute_pressure_increment(above: Column) -> Column:
        """Return a layer's pressure increment divided by Boltzmann's constant.

        An undefined increment is NaN, so that it propagates to the cumulative sums below.
        """
        layer_weight = (
            (above["weight"] + F.col("weight"))
            / 2
            * (above["height"] - F.col("height"))
        )
        top_pressure = F.when(above.isNull(), F.col("density") * top_temperature)
        return F.coalesce(top_pressure, layer_weight * mass_over_k, F.lit(math.nan))

    def with_pressure(df: DataFrame, order: GroupOrder) -> DataFrame:
        layers = (
            _average_densities(df, order)
            .withColumn("alt_den", 0.0 - F.col("depth"))
            .withColumn("height", km_to_metres("alt_den"))
            .withColumn("weight", F.col("density") * gravity_at_height(F.col("height")))
        )
        layer = F.struct("height", "weight")
        return order.with_summed_steps(
            layers, "pressure", layer, compute_pressure_increment
        )

    # Windows ordered by a column share one sort, whereas ordering by an expression forces another.
    depth = (-F.col("alt_den")).alias("depth")
    valid_samples = filter_valid_densities(samples).select(
        *SAMPLE_KEY, depth, "density"
    )
    temperature = finite_or_null(F.try_divide("pressure", "density")).alias(
        "temp_retrieved"
    )
    return (
        GroupOrder.fit(valid_samples, PROFILE_KEY, ["depth"])
        .apply(valid_samples, with_pressure)
        .select(*PROFILE_KEY, "alt_den", "density", temperature)
    )


def compare_with_delivered(
    retrieved: DataFrame, samples: DataFrame, axis: Axis
) -> DataFrame:
    """Compare ``compute_hydrostatic_temperatures`` output with delivered values, per leg and bin.

    The two use different altitude grids, so each is averaged per profile and bin before they are
    paired. All profiles are weighted equally.
    """
    delivered = deduplicate_samples(
        samples.filter(all_not_null("temp")), ["alt_temp", "temp"]
    )
    combined = delivered.select(*PROFILE_KEY, "alt_temp", "temp").unionByName(
        retrieved.withColumnRenamed("alt_den", "alt_temp"), allowMissingColumns=True
    )
    difference = F.col("retrieved") - F.col("delivered")
    summary = (
        assign_bins(combined, bin=axis)
        .groupBy(*PROFILE_KEY, "bin")
        .agg(
            F.avg("temp").alias("delivered"), F.avg("temp_retrieved").alias("retrieved")
        )
        .filter(all_not_null("delivered", "retrieved"))
        .groupBy("leg", "bin")
        .agg(
            F.count("*").alias("profile_count"),
            F.avg("delivered").alias("temp_mean"),
            F.avg(difference).alias("bias"),
            F.sqrt(F.avg(difference * difference)).alias("rms_difference"),
        )
    )
    return with_midpoint(summary, axis)


def _average_densities(df: DataFrame, order: GroupOrder) -> DataFrame:
    """Average density over the distinct samples at each ``depth``, partitioned by slice."""
    if order.crowded:
        return _average_densities_by_chunk(df, order)
    depth_window = Window.partitionBy(*order.slice_key).orderBy("depth")
    mean = F.avg("density").over(
        depth_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    is_first = ~F.col("depth").eqNullSafe(F.lag("depth").over(depth_window))
    return (
        order.distinct(df)
        .select(
            *order.slice_key, "depth", mean.alias("density"), is_first.alias("is_first")
        )
        .filter("is_first")
        .drop("is_first")
    )


def _average_densities_by_chunk(df: DataFrame, order: GroupOrder) -> DataFrame:
    """Average density via partial sums per level chunk, as slicing cannot split a skewed depth."""
    chunk_index = floor_div("level", CHUNK_LEVELS.get(df.sparkSession))
    partial_sums = stage(
        order.in_parts(
            order.with_fewer_copies(df).withColumn("stretch", chunk_index), "stretch"
        )
        .distinct()
        .groupBy(*PROFILE_KEY, "stretch", "depth")
        .agg(F.sum("density").alias("total"), F.count("*").alias("count"))
    )
    mean = F.sum("total") / F.sum("count")
    return (
        order.in_slices(partial_sums)
        .groupBy(*order.slice_key, "depth")
        .agg(mean.alias("density"))
    )
