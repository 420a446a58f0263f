"""Windowed aggregations over orbit numbers, which serve as the mission's time axis.

Windows overlap, so samples are first reduced to partial aggregates per orbit and bin. An orbit
with many samples then costs no more than any other, however many windows contain it.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limbwise.functions.axes import Axis
from limbwise.functions.moments import (
    merge_moments,
    merge_moments_to_statistics,
    aggregate_partial_moments,
)
from limbwise.functions.numbers import (
    ceil_div,
    floor_div,
    integer_sequence,
    single_bit_mask,
)
from limbwise.operators.binning import assign_bins, with_midpoint
from limbwise.operators.ordering import GroupOrder
from limbwise.operators.selection import all_not_null
from limbwise.operators.skew import join_lookup
from limbwise.operators.stability import is_unstable, compute_sample_stability
from limbwise.operators.summaries import TEMP_STATISTICS
from limbwise.schema import PROFILE_KEY
from limbwise.settings import require_positive
from limbwise.storage.workspace import materialize, stage

# Each rollup block spans 2 ** _TIER_BITS blocks of the tier below.
_TIER_BITS = 3


def with_window_centres(
    samples: DataFrame, width: int, centres: int | Sequence[int]
) -> DataFrame:
    """Replicate each sample for every ``centre`` less than ``width // 2`` from its orbit.

    ``centres`` is a list of orbit numbers, or a step whose multiples are the centres.
    """
    require_positive(width=width)
    orbit, radius = F.col("orbit"), width // 2 - 1
    if isinstance(centres, int):
        require_positive(centres=centres)
        indices = integer_sequence(
            ceil_div(orbit - radius, centres), floor_div(orbit + radius, centres)
        )
        exploded = samples.withColumn("centre", F.explode(indices))
        return exploded.withColumn("centre", F.col("centre") * centres)
    centre_array = F.lit(sorted(set(centres))).cast("array<long>")
    return (
        samples.filter(orbit.between(min(centres) - radius, max(centres) + radius))
        .withColumn("centre", F.explode(centre_array))
        .filter(F.abs(orbit - F.col("centre")) <= radius)
    )


def compute_orbit_moments(samples: DataFrame, axis: Axis) -> DataFrame:
    """Compute partial temperature moments per profile and bin.

    Unbinned samples go to a null bin, so that every observed orbit has a row.
    """
    return samples.groupBy(*PROFILE_KEY, axis.index().alias("bin")).agg(
        *aggregate_partial_moments()
    )


def with_window_anchors(per_orbit: DataFrame, width: int) -> DataFrame:
    """Replicate each row for every anchor orbit in its leg with ``anchor <= orbit < anchor + width``.

    Anchors are bucketed into a ``block`` of ``width`` orbit numbers. A row can only match anchors
    in its own block or the previous one, so it is copied to both and matched within those bounded
    partitions. Grouping the result by keys that include ``leg`` and ``block`` adds no shuffle.
    """
    require_positive(width=width)
    orbit_block = floor_div("orbit", width)
    anchors = F.collect_set(F.when(F.col("block") == orbit_block, F.col("orbit")))
    return (
        per_orbit.withColumn("block", F.explode(F.array(orbit_block - 1, orbit_block)))
        .withColumn("anchor", anchors.over(Window.partitionBy("leg", "block")))
        .withColumn("anchor", F.explode("anchor"))
        .filter((F.col("orbit") - F.col("anchor")).between(0, width - 1))
    )


def compute_sliding_profiles(moments: DataFrame, width: int) -> DataFrame:
    """Merge ``compute_orbit_moments`` into a mean profile for the window at each observed orbit."""
    return (
        with_window_anchors(moments, width)
        .filter(all_not_null("bin"))
        .groupBy("leg", "block", "anchor", "bin")
        .agg(*merge_moments_to_statistics())
        .drop("block")
    )


def compute_sliding_buoyancy(samples: DataFrame, axis: Axis, width: int) -> DataFrame:
    """Compute mean ``n2`` and unstable fraction per bin for the window at each observed orbit."""
    per_orbit = (
        assign_bins(compute_sample_stability(samples), bin=axis)
        .groupBy(*PROFILE_KEY, "bin")
        .agg(
            F.count("temp").alias("temp_count"),
            F.count("n2").alias("n2_count"),
            F.sum("n2").alias("n2_sum"),
            F.count_if(is_unstable()).alias("unstable_count"),
        )
    )
    # An orbit with no binned samples still anchors a window.
    profile_keys = samples.select(*PROFILE_KEY).distinct()
    return (
        with_window_anchors(
            per_orbit.unionByName(profile_keys, allowMissingColumns=True), width
        )
        .filter(all_not_null("bin"))
        .groupBy("leg", "block", "anchor", "bin")
        .agg(
            F.sum("temp_count").alias("temp_count"),
            F.try_divide(F.sum("n2_sum"), F.sum("n2_count")).alias("n2_mean"),
            F.try_divide(F.sum("unstable_count"), F.sum("temp_count")).alias(
                "unstable_fraction"
            ),
        )
        .drop("block")
    )


def list_window_members(samples: DataFrame, width: int) -> DataFrame:
    """List the profiles in each observed orbit's window, with row count and temperature range."""
    profiles = samples.groupBy(*PROFILE_KEY).agg(
        F.count("*").alias("row_count"),
        F.min("temp").alias("temp_min"),
        F.max("temp").alias("temp_max"),
    )
    members = F.collect_list(F.struct("orbit", "row_count", "temp_min", "temp_max"))
    return (
        with_window_anchors(profiles, width)
        .groupBy("leg", "block", "anchor")
        .agg(members.alias("members"), F.count("*").alias("window_orbits"))
        .select("leg", "anchor", F.inline("members"), "window_orbits")
    )


def compute_requested_profiles(
    samples: DataFrame, requests: DataFrame, axis: Axis
) -> DataFrame:
    """Compute the mean profile for each requested ``leg``, ``centre`` and ``width``.

    Samples are aggregated per orbit and rolled up into aligned blocks of 8, 64, ... orbits. Each
    window is merged from the largest blocks that tile it, so a request's cost is logarithmic in
    its width. Duplicate requests are computed only once.
    """
    window_key = ["leg", "centre", "width"]
    requests = requests.filter(all_not_null("leg", "centre") & (F.col("width") >= 2))
    (max_width,) = requests.agg(F.max("width")).first()
    tiers = [
        stage(
            assign_bins(samples, bin=axis)
            .groupBy(
                "leg", F.lit(0).alias("bits"), F.col("orbit").alias("block"), "bin"
            )
            .agg(
                *aggregate_partial_moments(),
                F.count("*").alias("rows"),
                F.sum("alt_temp").alias("alt_sum")
            )
        )
    ]
    parent_keys = {
        "bits": F.col("bits") + _TIER_BITS,
        "block": F.shiftright("block", _TIER_BITS),
    }
    totals = [F.sum(name).alias(name) for name in ("rows", "alt_sum")]
    while 2 ** (_TIER_BITS * len(tiers)) < (max_width or 0):
        grouped = (
            tiers[-1].withColumns(parent_keys).groupBy("leg", "bits", "block", "bin")
        )
        tiers.append(stage(grouped.agg(*merge_moments(), *totals)))
    blocks = reduce(DataFrame.unionByName, tiers)

    tier_bits = F.explode(F.lit([_TIER_BITS * tier for tier in range(len(tiers))]))
    windows = requests.select(*window_key).distinct().withColumn("bits", tier_bits)
    tiles = _with_tiling_blocks(windows)
    # Use a sort-merge join: both sides grow with the data, and Spark underestimates exploded sizes.
    window_stats = (
        tiles.join(blocks.hint("merge"), ["leg", "bits", "block"])
        .groupBy(*window_key, "bin")
        .agg(
            *merge_moments_to_statistics(),
            (F.sum("alt_sum") / F.sum("rows")).alias("alt_mean")
        )
    )
    joined = join_lookup(requests, window_stats, window_key)
    return with_midpoint(
        joined.select("window_id", "bin", *TEMP_STATISTICS, "alt_mean"), axis
    )


def split_into_runs(samples: DataFrame, gap: int) -> DataFrame:
    """Summarise each leg's runs of orbits, starting a new run at a step of ``gap`` or more."""
    require_positive(gap=gap)
    orbits = materialize(
        samples.groupBy(*PROFILE_KEY).agg(
            F.count("*").alias("rows"),
            F.min("lat").alias("south"),
            F.max("lat").alias("north"),
        )
    )

    def flag_run_start(previous_orbit: Column) -> Column:
        return F.when(F.col("orbit") - previous_orbit < gap, 0).otherwise(1)

    return (
        GroupOrder.fit(orbits, ["leg"], ["orbit"])
        .with_summed_steps(orbits, "run", "orbit", flag_run_start)
        .groupBy("leg", "run")
        .agg(
            F.min("orbit").alias("first_orbit"),
            F.max("orbit").alias("last_orbit"),
            F.count("*").alias("orbit_count"),
            F.sum("rows").alias("row_count"),
            F.min("south").alias("lat_min"),
            F.max("north").alias("lat_max"),
        )
        .drop("run")
    )


def _with_tiling_blocks(windows: DataFrame) -> DataFrame:
    """Add each ``block`` of ``2 ** bits`` orbits that fits in the window while its parent does not.

    Only siblings of the first and last full block can qualify. Window bounds are clamped to the
    64-bit integer range, and no step can overflow.
    """
    radius = floor_div("width", 2) - 1
    bits = F.col("bits")
    sibling_mask = 2**_TIER_BITS - 1
    bounds = {
        "low": F.coalesce(F.try_subtract("centre", radius), F.lit(-(2**63))),
        "high": F.coalesce(F.try_add("centre", radius), F.lit(2**63 - 1)),
    }
    first, last = F.col("first"), F.col("last")
    candidate_blocks = F.array_union(
        integer_sequence(first, F.least(first.bitwiseOR(sibling_mask), last)),
        integer_sequence(F.greatest(last.bitwiseAND(~sibling_mask), first), last),
    )
    return (
        windows.withColumns(bounds)
        .withColumns(dict(zip(("first", "last"), _full_block_range(bits))))
        .withColumn("block", F.explode(candidate_blocks))
        .filter(
            ~F.shiftright("block", _TIER_BITS).between(
                *_full_block_range(bits + _TIER_BITS)
            )
        )
        .select(*windows.columns, "block")
    )


def _full_block_range(bits: Column) -> tuple[Column, Column]:
    """Return the first and last block of ``2 ** bits`` orbits fully within ``[low, high]``."""
    low = F.col("low")
    high = F.col("high")
    mask = single_bit_mask(bits) - 1
    return (
        F.call_function("shiftright", low, bits)
        + (low.bitwiseAND(mask) > 0).cast("int"),
        F.call_function("shiftright", high, bits)
        - (high.bitwiseAND(mask) < mask).cast("int"),
    )
