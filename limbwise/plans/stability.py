"""Atmospheric stability, computed per sample and then aggregated.

These jobs average the per-sample buoyancy frequencies. The result differs from that of the
cross-sections, which compute buoyancy frequency from averaged values.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limbwise.functions.axes import ALTITUDE_1KM, Axis, altitude_axis
from limbwise.functions.numbers import array_mean
from limbwise.functions.physics import N2_DISPLAY_SCALE, GravityModel, constant_gravity
from limbwise.functions.time import utc_date, year_and_month
from limbwise.operators.stability import (
    find_unstable_layers,
    compute_stability_from_arrays,
    compute_sample_stability,
    summarize_profile_stability,
    with_buoyancy,
)
from limbwise.operators.summaries import (
    summarize_stability,
    filter_by_min_count,
    with_error_measures,
)
from limbwise.schema import OUTBOUND, PROFILE_KEY, SAMPLE_KEY, TEMPERATURE_MEASURES
from limbwise.settings import require_choice
from limbwise.sources.archive import (
    Release,
    decode_files,
    take_first_files,
    parse_profile_key_from_path,
    quarantine_bad_files,
)
from limbwise.sources.listing import name_matches
from limbwise.sources.npz import decode_npz
from limbwise.sources.payload import Decoder
from limbwise.sources.tables import (
    read_profile_files,
    read_profiles,
    read_samples,
    find_sorted_table,
)
from limbwise.storage.outputs import rebalance_for_write, publish
from limbwise.storage.workspace import resolve_output_path
from limbwise.stores.sorted_samples import SortedSamples

_BELOW_180_KM = altitude_axis(80, 181, 1)


def sample_stability(spark: SparkSession, source: str) -> DataFrame:
    """Compute gradient, specific heat, gravity, stability and buoyancy frequency per sample."""
    stability = compute_sample_stability(read_profiles(spark, source))
    n2_scaled = (F.col("n2") * N2_DISPLAY_SCALE).alias("n2_scaled")
    return with_buoyancy(stability, constant_gravity, suffix="_constant_g").select(
        *SAMPLE_KEY,
        "gradient",
        "cp",
        "g",
        "stability",
        "n2",
        n2_scaled,
        "n2_constant_g",
    )


def unstable_layers(spark: SparkSession, source: str) -> DataFrame:
    """Find the convectively unstable layers within each profile."""
    return find_unstable_layers(read_profiles(spark, source))


def bin_summary(
    spark: SparkSession,
    source: str,
    *,
    axis: Axis = ALTITUDE_1KM,
    value: str = "temp",
    orbits: tuple[int, int] | None = None,
    months: Sequence[tuple[int, int]] = (),
    gravity: GravityModel = constant_gravity,
    output: str | None = None,
) -> DataFrame:
    """Write a CSV of temperature, altitude and stability statistics per bin, with exact medians.

    ``axis`` can bin on any measure. ``value`` selects which of ``TEMPERATURE_MEASURES`` to
    aggregate in place of temperature. ``orbits`` and ``months`` filter the input samples.
    """
    require_choice("value", value, TEMPERATURE_MEASURES)
    samples = read_profiles(spark, source, orbits, months)
    stability = compute_sample_stability(samples, gravity, keep=[axis.column, value])
    summary = filter_by_min_count(summarize_stability(stability, axis, value), 1, value)
    return publish(summary, output, file_format="csv")


def monthly_bin_summary(
    spark: SparkSession,
    source: str,
    *,
    axis: Axis = ALTITUDE_1KM,
    orbits: tuple[int, int] | None = None,
    min_count: int = 1,
    gravity: GravityModel = constant_gravity,
    output: str | None = None,
) -> DataFrame:
    """Write ``bin_summary`` with error measures for every month and leg in a single run.

    Gradients are computed over whole profiles, even those that span a month boundary. Each sample
    is then assigned to its own UTC month, and samples without a timestamp are dropped. The CSV
    output is partitioned by year and month.
    """
    samples = read_profiles(spark, source, orbits)
    stability = compute_sample_stability(
        samples, gravity, keep=[axis.column, "unixtime"]
    )
    date_cols = year_and_month(utc_date())
    summary = summarize_stability(
        stability.withColumns(date_cols), axis, by=[*date_cols, "leg"]
    )
    report = rebalance_for_write(
        with_error_measures(filter_by_min_count(summary, min_count)), *date_cols
    )
    return publish(report, output, partition_by=list(date_cols), file_format="csv")


def stability_survey(
    spark: SparkSession,
    source: str,
    *,
    axis: Axis = ALTITUDE_1KM,
    output: str | None = None,
) -> DataFrame:
    """Sort the samples once, then compute stability per profile, layer and bin.

    Writes the sorted table to ``samples`` unless the source is already a sorted table. Then writes
    the unstable ``layers``, ``bins`` (as CSV) and ``profiles``, and returns ``profiles``. All
    results use altitude-dependent gravity.
    """
    output_root = resolve_output_path(spark, output)
    if find_sorted_table(spark, source) is None:
        SortedSamples(spark, f"{output_root}/samples").write(
            read_samples(spark, source)
        )
        source = f"{output_root}/samples"
    samples = read_profiles(spark, source)
    stability = compute_sample_stability(samples)
    publish(find_unstable_layers(samples), f"{output_root}/layers")
    publish(
        filter_by_min_count(summarize_stability(stability, axis), 1),
        f"{output_root}/bins",
        file_format="csv",
    )
    return publish(summarize_profile_stability(stability), f"{output_root}/profiles")


def stability_report(
    spark: SparkSession,
    source: str,
    *,
    release: Release = Release(1, 0),
    leg: str = OUTBOUND,
    pattern: str = "*",
    file_limit: int | None = None,
    axis: Axis = _BELOW_180_KM,
    min_count: int = 11,
    gravity: GravityModel = constant_gravity,
    decoder: Decoder = decode_npz,
    output: str | None = None,
) -> DataFrame:
    """Compute temperature, stability and errors per altitude bin from one leg's profile files.

    Writes ``report`` as CSV, each file's mean latitude and local time to ``locations``, and bad
    files to ``quarantine``. ``file_limit`` keeps only the first N matching files, in orbit order.
    """
    output_root = resolve_output_path(spark, output)
    leg_filter = parse_profile_key_from_path()["leg"] == leg
    files = read_profile_files(
        spark, source, release, where=name_matches(pattern) & leg_filter
    )
    if file_limit is not None:
        files = take_first_files(files, file_limit)

    decoded = decode_files(files, decoder, ["alt_temp", "temp", "lat", "lst"])
    profiles = quarantine_bad_files(decoded, f"{output_root}/quarantine")
    mean_cols = [array_mean(name).alias(f"{name}_mean") for name in ("lat", "lst")]
    publish(
        profiles.select("path", *PROFILE_KEY, *mean_cols), f"{output_root}/locations"
    )
    summary = summarize_stability(
        compute_stability_from_arrays(profiles, gravity), axis
    )
    report = with_error_measures(filter_by_min_count(summary, min_count))
    return publish(report, f"{output_root}/report", file_format="csv")
