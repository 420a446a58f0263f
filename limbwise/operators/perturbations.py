"""Per-sample temperature perturbations relative to a mean profile, for wave analysis."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limbwise.functions.axes import Axis
from limbwise.functions.numbers import floor_div, snap_to_zero
from limbwise.functions.physics import gravity_at_height, km_to_metres
from limbwise.operators.binning import assign_bins
from limbwise.operators.levels import deduplicate_samples, in_first_chunk
from limbwise.operators.selection import all_not_null
from limbwise.operators.skew import join_lookup
from limbwise.operators.stability import with_mean_buoyancy
from limbwise.schema import PROFILE_KEY, SAMPLE_KEY
from limbwise.settings import require_positive
from limbwise.storage.workspace import stage

# Block size for local backgrounds, in windows. Large blocks duplicate few rows at their boundaries.
_WINDOWS_PER_BLOCK = 20

_BACKGROUND = ("background_count", "background_mean")


def relative_deviation(mean_col: str, value_col: str = "temp") -> Column:
    """Return ``(value - mean) / mean`` as ``perturbation``, or null if the mean is zero or null."""
    return snap_to_zero(
        F.try_divide(F.col(value_col) - F.col(mean_col), mean_col)
    ).alias("perturbation")


def compute_bin_perturbations(samples: DataFrame, axis: Axis) -> DataFrame:
    """Compute each distinct sample's relative deviation from the mean temperature of its bin."""
    binned = _bin_distinct_samples(samples, axis)
    bin_means = binned.groupBy("bin").agg(F.avg("temp").alias("bin_mean"))
    return join_lookup(binned, bin_means, ["bin"], max_rows=axis.bins.count).select(
        *SAMPLE_KEY,
        "bin",
        axis.column,
        "temp",
        "bin_mean",
        relative_deviation("bin_mean")
    )


def top_perturbations_per_bin(perturbations: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` perturbations per bin by magnitude, ranked from 1 in ``place``.

    Spark limits each task's rows to ``count`` per bin before the shuffle.
    """
    require_positive(count=count)
    magnitude_window = Window.partitionBy("bin").orderBy(
        F.abs("perturbation").desc(), *SAMPLE_KEY
    )
    return (
        perturbations.filter(all_not_null("perturbation"))
        .withColumn("place", F.row_number().over(magnitude_window))
        .filter(F.col("place") <= count)
    )


def compute_local_perturbations(
    samples: DataFrame, axis: Axis, width: int
) -> DataFrame:
    """Compute each distinct sample's relative deviation from a rolling mean centred on its orbit.

    This background covers the sample's leg and bin, over the orbits strictly within ``width // 2``.
    A profile's first chunk (the head) goes through the window function directly and needs no join.
    The remaining chunks (the tail) of a long profile could overload a task, so they are
    pre-aggregated per bin and windowed together with nearby heads. The resulting backgrounds are
    then joined back to the tail samples.
    """
    require_positive(half_width=width // 2)
    radius = width // 2 - 1
    key_cols = [*PROFILE_KEY, "bin"]
    keyed = samples.filter(all_not_null(*PROFILE_KEY))
    is_head = in_first_chunk(samples.sparkSession)
    heads = keyed.filter(is_head)
    tails = stage(
        _bin_distinct_samples(keyed.filter(~is_head), axis).select(
            *key_cols, "level", "temp"
        )
    )
    tail_totals = stage(
        tails.groupBy(*key_cols).agg(
            F.count("*").alias("count"), F.sum("temp").alias("sum")
        )
    )

    def with_backgrounds(head_samples: DataFrame) -> DataFrame:
        head_rows = _bin_distinct_samples(head_samples, axis).select(
            *key_cols, "level", F.lit(1).alias("count"), F.col("temp").alias("sum")
        )
        combined = head_rows.unionByName(tail_totals, allowMissingColumns=True)
        return _with_background_mean(combined, radius, width * _WINDOWS_PER_BLOCK)

    tail_backgrounds = (
        with_backgrounds(_filter_near_profiles(heads, tail_totals, radius))
        .filter(F.isnull("level"))
        .select(*key_cols, *_BACKGROUND)
    )
    head_results = (
        with_backgrounds(heads)
        .filter(all_not_null("level"))
        .withColumnRenamed("sum", "temp")
    )
    columns = [*SAMPLE_KEY, "bin", *_BACKGROUND, relative_deviation("background_mean")]
    return head_results.select(columns).unionByName(
        join_lookup(tails, tail_backgrounds, key_cols).select(columns)
    )


def with_wave_energy(profiles: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``n2`` and wave potential ``energy`` (J/kg, null unless ``n2 > 0``) to mean profiles."""
    amplitude = gravity_at_height(km_to_metres("alt_mean")) * F.try_divide(
        "temp_std", "temp_mean"
    )
    energy = F.when(F.col("n2") > 0, amplitude * amplitude / F.col("n2") / 2)
    return with_mean_buoyancy(profiles, by, "bin").withColumn("energy", energy)


def _bin_distinct_samples(samples: DataFrame, axis: Axis) -> DataFrame:
    valid_samples = samples.filter(all_not_null("temp") & axis.covers())
    return assign_bins(
        deduplicate_samples(valid_samples, [axis.column, "temp"]), bin=axis
    )


def _filter_near_profiles(
    samples: DataFrame, profiles: DataFrame, radius: int
) -> DataFrame:
    """Keep samples at most ``radius`` orbits from any of ``profiles`` on the same leg."""
    low = F.col("orbit") - radius
    high = F.col("orbit") + radius
    nearby_keys = profiles.select(
        F.explode(F.sequence(low, high)).alias("orbit"), "leg"
    ).distinct()
    # Unlike the join, a range predicate lets the scan skip files.
    in_range = F.col("orbit").between(*profiles.agg(F.min(low), F.max(high)).first())
    return join_lookup(samples.filter(in_range), nearby_keys, PROFILE_KEY, "left_semi")


def _with_background_mean(
    df: DataFrame, radius: int, orbits_per_block: int
) -> DataFrame:
    """Add the background count and mean from ``count`` and ``sum`` within ``radius`` orbits."""
    orbit = F.col("orbit")
    partition_cols = ["block", "leg", "bin"]
    overlapping_blocks = F.sequence(
        floor_div(orbit - radius, orbits_per_block),
        floor_div(orbit + radius, orbits_per_block),
    )
    orbit_window = (
        Window.partitionBy(*partition_cols).orderBy(orbit).rangeBetween(-radius, radius)
    )
    count = F.sum("count").over(orbit_window)
    total = F.sum("sum").over(orbit_window)
    # These rows compress so well that adaptive execution would put too many in one task's sort.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.withColumn("block", F.explode(overlapping_blocks))
        .repartition(num_partitions, *partition_cols)
        .withColumns({"background_count": count, "background_mean": total / count})
        .filter(F.col("block") == floor_div(orbit, orbits_per_block))
    )
