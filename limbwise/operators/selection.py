"""Filter samples by leg, orbit, month and completeness."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limbwise.functions.numbers import all_of, any_of, finite_or_null, floor_div
from limbwise.functions.time import (
    is_in_calendar_range,
    is_in_month,
    micros_to_datetime,
    utc_date,
    year_and_month,
)
from limbwise.schema import MEASURES
from limbwise.settings import require_positive


def clean_measures(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Replace NaN and infinities with null, the only missing value that operators expect."""
    return df.withColumns(
        {name: finite_or_null(name) for name in df.columns if name in measures}
    )


def on_leg(leg: str) -> Column:
    """Match rows on the given leg: inbound (``i``) or outbound (``o``)."""
    return F.col("leg") == leg


def between_orbits(low: int, high: int) -> Column:
    """Match rows where ``low < orbit < high``; both bounds are exclusive."""
    return (F.col("orbit") > low) & (F.col("orbit") < high)


def around_orbit(centre: int, width: int) -> Column:
    """Match orbits strictly within ``width // 2`` of ``centre``."""
    return between_orbits(centre - width // 2, centre + width // 2)


def from_orbit(start: int, width: int) -> Column:
    """Match the ``width`` consecutive orbit numbers beginning at ``start``."""
    return between_orbits(start - 1, start + width)


def in_months(months: Sequence[tuple[int, int]]) -> Column:
    """Match samples whose own timestamp falls in any of the given UTC ``(year, month)`` pairs."""
    return any_of(is_in_month(year, month) for year, month in months)


def in_orbits_and_months(
    orbits: tuple[int, int] | None, months: Sequence[tuple[int, int]]
) -> Column:
    """Combine the ``between_orbits`` and ``in_months`` filters, skipping any that is unset."""
    orbit_filter = between_orbits(*orbits) if orbits else F.lit(True)
    return orbit_filter & in_months(months) if months else orbit_filter


def all_not_null(*columns: str) -> Column:
    """Match rows where all the given columns are non-null."""
    return all_of(map(F.isnotnull, columns))


def with_month(samples: DataFrame) -> DataFrame:
    """Keep samples with a valid calendar date, and add their UTC ``year`` and ``month``."""
    return samples.filter(is_in_calendar_range()).withColumns(
        year_and_month(utc_date())
    )


def project(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select and rename columns, given as ``{target name: source name}``."""
    return df.select(
        *[F.col(source).alias(target) for target, source in columns.items()]
    )


def get_first_orbits(samples: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` lowest orbits, with a 1-based ``orbit_rank`` and a ``row_count``."""
    require_positive(count=count)
    orbits = samples.groupBy("orbit").agg(F.count("*").alias("row_count"))
    rank = F.row_number().over(Window.orderBy("orbit")).alias("orbit_rank")
    return orbits.orderBy("orbit").limit(count).select("orbit", rank, "row_count")


def deduplicate_by_precedence(
    df: DataFrame, key_cols: Sequence[str], precedence: Iterable[str]
) -> DataFrame:
    """Keep the row with the highest ``precedence`` per key, pre-aggregating before the shuffle."""
    payload = F.struct(*[name for name in df.columns if name not in key_cols])
    top_row = F.max_by(payload, F.struct(*precedence)).alias("_winner")
    return df.groupBy(*key_cols).agg(top_row).select(*key_cols, "_winner.*")


def union_sources(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates and tagging each row with its ``source``."""
    tagged = [
        df.select(F.lit(name).alias("source"), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )


def batch_number(key_cols: Sequence[str], num_batches: int) -> Column:
    """Return each row's batch index, from a deterministic hash of ``key_cols``."""
    require_positive(batches=num_batches)
    return F.pmod(F.xxhash64(*key_cols), num_batches)


def split_into_batches(
    df: DataFrame, key_cols: Sequence[str], num_batches: int
) -> list[DataFrame]:
    """Split rows into batches by their ``batch_number``."""
    batch = batch_number(key_cols, num_batches)
    return [df.filter(batch == index) for index in range(num_batches)]


def split_into_periods(
    df: DataFrame, time_col: str, num_periods: int
) -> list[DataFrame]:
    """Split rows into equal-length periods by a non-null timestamp column, earliest first."""
    require_positive(batches=num_periods)
    seconds = F.timestamp_diff("second", micros_to_datetime(F.lit(0)), time_col)
    start, end = (
        bound or 0 for bound in df.agg(F.min(seconds), F.max(seconds)).first()
    )
    period = floor_div((seconds - start) * num_periods, end - start + 1)
    return [df.filter(period == index) for index in range(num_periods)]
