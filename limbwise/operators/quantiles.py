"""Exact quantiles of groups that are too large for one task.

Spark's exact ``percentile`` holds all distinct values of a group in memory, so it is used only
when the groups are known to be small. For larger ones, a sketch with a guaranteed rank error
brackets each quantile. A second pass counts the values on either side of the bracket and keeps
only the few inside it, which are then ranked exactly.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limbwise.operators.ordering import GroupOrder
from limbwise.operators.skew import GroupSizes, measure_group_sizes, join_lookup
from limbwise.settings import MAX_GROUP_ROWS
from limbwise.storage.workspace import materialize

# The sketch's relative rank error is at most 1 / accuracy; brackets allow twice that on each side.
_SKETCH_ACCURACY = 1000
_RANK_ERROR_MARGIN = 2 / _SKETCH_ACCURACY


class Quantile(NamedTuple):
    """The value at position ``share * (count - 1)`` of a sorted column, interpolated linearly."""

    column: str
    share: float


def aggregate_with_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    aggregates: Sequence[Column],
    quantiles: Mapping[str, Quantile],
    *,
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Aggregate by non-null keys, adding a column for each named quantile. Nulls are skipped.

    The input is scanned once or twice, plus once more if ``sizes`` is not given. If it is
    expensive to recompute, pass it through ``stage_with_sizes`` first.
    """
    sizes = sizes or measure_group_sizes(df, group_cols)
    if sizes.largest <= MAX_GROUP_ROWS.get(df.sparkSession):
        return df.groupBy(*group_cols).agg(
            *aggregates, *_in_memory_quantiles(quantiles)
        )

    summary = materialize(
        df.groupBy(*group_cols).agg(*aggregates, _brackets(quantiles))
    )
    bracketed = join_lookup(df, summary.select(*group_cols, "_brackets"), group_cols)
    value_counts = materialize(
        _count_bracketed_values(bracketed, group_cols, quantiles)
    )
    return summary.drop("_brackets").join(
        _interpolate_quantiles(value_counts, group_cols, quantiles),
        list(group_cols),
        "left",
    )


def _probabilities_for_column(
    column: str, quantiles: Mapping[str, Quantile]
) -> list[float]:
    """List the probabilities requested for a column, so Spark can compute them from one buffer."""
    return [
        quantile.share for quantile in quantiles.values() if quantile.column == column
    ]


def _in_memory_quantiles(quantiles: Mapping[str, Quantile]) -> list[Column]:
    results = []
    for name, (column, probability) in quantiles.items():
        probabilities = _probabilities_for_column(column, quantiles)
        results.append(
            F.percentile(column, probabilities)[probabilities.index(probability)].alias(
                name
            )
        )
    return results


def _brackets(quantiles: Mapping[str, Quantile]) -> Column:
    """Build an array of each quantile's lower bound, upper bound and target position."""
    brackets = []
    for column, probability in quantiles.values():
        probabilities = _probabilities_for_column(column, quantiles)
        bound_probs = [
            min(max(q + margin, 0.0), 1.0)
            for q in probabilities
            for margin in (-_RANK_ERROR_MARGIN, _RANK_ERROR_MARGIN)
        ]
        bounds = F.percentile_approx(column, bound_probs, _SKETCH_ACCURACY)
        offset = 2 * probabilities.index(probability)
        position = (F.count(column) - 1) * float(probability)
        brackets.append(
            F.struct(
                bounds[offset].alias("low"),
                bounds[offset + 1].alias("high"),
                position.alias("at"),
            )
        )
    return F.array(*brackets).alias("_brackets")


def _count_bracketed_values(
    bracketed: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, Quantile]
) -> DataFrame:
    """Count each distinct value inside a bracket, collapsing those on each side into one row.

    Each collapsed row keeps the exact value nearest the bracket, because interpolation may need
    one rank beyond it.
    """
    values = F.array(*[quantile.column for quantile in quantiles.values()])
    value = F.col("_value")
    bracket = F.col("_brackets")[F.col("_quantile")]
    side = (
        F.when(value < bracket["low"], -1).when(value > bracket["high"], 1).otherwise(0)
    )
    nearest = F.when(F.col("_side") < 0, F.max(value)).otherwise(F.min(value))
    return (
        bracketed.select(
            *group_cols, "_brackets", F.posexplode(values).alias("_quantile", "_value")
        )
        .filter(value.isNotNull())
        .withColumns({"_at": bracket["at"], "_side": side})
        .groupBy(
            *group_cols, "_quantile", "_at", "_side", F.when(F.col("_side") == 0, value)
        )
        .agg(F.count("*").alias("_copies"), nearest.alias("_nearest"))
        .select(*group_cols, "_quantile", "_at", "_nearest", "_copies")
    )


def _interpolate_quantiles(
    value_counts: DataFrame,
    group_cols: Sequence[str],
    quantiles: Mapping[str, Quantile],
) -> DataFrame:
    """Interpolate each quantile between the two values whose ranks enclose its position."""
    ordering = GroupOrder.fit(value_counts, [*group_cols, "_quantile"], ["_nearest"])
    ranked = ordering.with_running_total(value_counts, "_through", "_copies")

    def value_at(rank: Column) -> Column:
        return F.min(F.when(F.col("_through") > rank, F.col("_nearest")))

    lower = value_at(F.floor("_at"))
    upper = value_at(F.ceil("_at"))
    interpolated = lower + (upper - lower) * (F.col("_at") - F.floor("_at"))
    quantile_values = ranked.groupBy(*group_cols, "_quantile", "_at").agg(
        interpolated.alias("_found")
    )
    return quantile_values.groupBy(*group_cols).agg(
        *[
            F.max(F.when(F.col("_quantile") == index, F.col("_found"))).alias(name)
            for index, name in enumerate(quantiles)
        ]
    )
