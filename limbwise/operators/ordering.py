"""Skew-tolerant row numbers, running totals and lagged values within groups.

A plain window sends each group to one task. Here, oversized groups are first range-partitioned
into slices at sampled keys. Windows run within each slice, and one summary row per slice carries
totals and last values across the boundaries. Sampling affects only load balance, never results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from limbwise.functions.numbers import ColumnOrName, all_of, as_column
from limbwise.operators.skew import (
    MAX_PIECES,
    measure_group_sizes,
    repartition_by_group,
)
from limbwise.settings import MAX_GROUP_ROWS
from limbwise.storage.workspace import materialize, stage

_SAMPLED_KEYS_PER_SLICE = 20

# Target a slice size well below the group size limit, because actual sizes vary.
_SLICES_PER_LIMIT = 4


@dataclass(frozen=True)
class _SliceBoundaries:
    """A table with one row per oversized group, holding the sorted upper bounds of its slices.

    ``may_apply`` is a predicate on literals that matches at least those groups. Unlike a join, it
    is pushed down to the scan, so aggregating the slices reads little other data.
    """

    table: DataFrame
    may_apply: Column
    most_per_group: int
    repeated: bool


@dataclass(frozen=True)
class GroupOrder:
    """An ascending sort order within groups, with slice boundaries for oversized groups.

    Group columns must not be null. Rows with equal keys always share a slice; see the module-level
    ``with_position`` for handling hot keys.
    """

    group: tuple[str, ...]
    order: tuple[ColumnOrName, ...]
    cuts: _SliceBoundaries | None
    row_count: int

    @classmethod
    def fit(
        cls, df: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName]
    ) -> GroupOrder:
        """Measure groups and choose slice boundaries. An empty ``group_by`` slices the whole table.

        ``df`` only needs to approximate the data being ordered, so pass its cheapest form.
        """
        limit = MAX_GROUP_ROWS.get(df.sparkSession)
        sizes = measure_group_sizes(df, group_by)
        boundaries = None
        if sizes.largest > limit or not group_by:
            target_rows = min(limit, sizes.largest) // _SLICES_PER_LIMIT
            boundaries = _sample_slice_boundaries(
                df, group_by, order_by, max(target_rows, sizes.total // MAX_PIECES, 1)
            )
        return cls(tuple(group_by), tuple(order_by), boundaries, sizes.total)

    @property
    def slice_key(self) -> tuple[str, ...]:
        """The columns that identify a slice. A group without boundaries is a single slice."""
        return self.group if self.cuts is None else (*self.group, "_slice")

    @property
    def crowded(self) -> bool:
        """Whether a single hot key has enough rows to fill entire slices."""
        return self.cuts is not None and self.cuts.repeated

    def apply(
        self, df: DataFrame, transform: Callable[[DataFrame, GroupOrder], DataFrame]
    ) -> DataFrame:
        """Run a multi-step, per-group ``transform`` that takes the rows and their ordering.

        Unsliced groups are shuffled once and stay co-located through all steps. Oversized groups
        reach ``transform`` unshuffled, to be repartitioned by ``distinct``, ``in_slices`` or
        ``in_parts``. In both cases, a larger table gets more tasks rather than larger ones.
        """

        def transform_unsliced(groups: DataFrame) -> DataFrame:
            partitioned = repartition_by_group(groups, self.group, self.row_count)
            return transform(partitioned, replace(self, cuts=None))

        if self.cuts is None:
            return transform_unsliced(df)
        oversized = self.cuts.may_apply
        return transform_unsliced(df.filter(~oversized)).unionByName(
            transform(df.filter(oversized), self)
        )

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows within ``apply``, leaving each slice co-located and sorted.

        Duplicates are adjacent after sorting, and later windows reuse that sort when ordering by
        plain columns. ``DataFrame.distinct`` would also hold a task's rows in two hash tables.
        """
        value_cols = [name for name in df.columns if name not in self.group]
        row = F.struct(*value_cols)
        previous = F.lag(row).over(
            self._within_slice().orderBy(*self.order, *value_cols)
        )
        # Adding zero normalises -0.0 to 0.0, so it does not matter which duplicate is kept.
        normalised = {
            name: F.col(name) + 0.0 for name, dtype in df.dtypes if dtype == "double"
        }
        return (
            self.in_slices(self.with_fewer_copies(df.withColumns(normalised)))
            .withColumn("_repeat", row.eqNullSafe(previous))
            .filter(~F.col("_repeat"))
            .drop("_repeat")
        )

    def in_slices(self, df: DataFrame) -> DataFrame:
        """Repartition by slice within ``apply``, keeping task sizes bounded.

        Subsequent windows, and aggregations whose keys include ``slice_key``, add no shuffle.
        """
        return (
            df if self.cuts is None else self.in_parts(self._with_slice(df), "_slice")
        )

    def in_parts(self, df: DataFrame, partition_col: str) -> DataFrame:
        """Repartition like ``in_slices``, but split each group by ``partition_col``."""
        if self.cuts is None:
            return df
        return repartition_by_group(df, [*self.group, partition_col], self.row_count)

    def with_fewer_copies(self, df: DataFrame) -> DataFrame:
        """Partially deduplicate within ``apply`` so one row's duplicates cannot overload a task.

        If there is a hot key, rows are deduplicated per input partition.
        """
        if not self.crowded:
            return df
        salted = df.withColumn("_salt", F.hash(*df.columns, F.spark_partition_id()))
        return self.in_parts(salted, "_salt").distinct().drop("_salt")

    def with_position(
        self, df: DataFrame, output_col: str, start: int = 0
    ) -> DataFrame:
        """Add consecutive row numbers within each group, beginning at ``start``."""
        within_slice = F.row_number().over(self._within_slice()).cast("long") + (
            start - 1
        )
        return self._add_earlier_slices(df, output_col, within_slice, F.count("*"))

    def with_running_total(
        self, df: DataFrame, output_col: str, amount: ColumnOrName
    ) -> DataFrame:
        """Add the per-group cumulative sum of a non-null ``amount``, including the current row."""
        frame = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self._add_earlier_slices(
            df, output_col, F.sum(amount).over(frame), F.sum(amount)
        )

    def with_summed_steps(
        self,
        df: DataFrame,
        output_col: str,
        value: ColumnOrName,
        step: Callable[[Column], Column],
    ) -> DataFrame:
        """Add a running total of ``step`` applied to the previous non-null ``value``, if any."""
        lagged = self._with_previous(df, value)
        return self.with_running_total(
            lagged, output_col, step(F.col("_previous"))
        ).drop("_previous")

    def with_earlier_minimum(
        self, df: DataFrame, output_col: str, value: ColumnOrName
    ) -> DataFrame:
        """Add the minimum non-null ``value`` over the preceding rows in the group, if any."""
        within_slice = F.min(value).over(_preceding_rows_frame(self._within_slice()))
        if self.cuts is None:
            return df.withColumn(output_col, within_slice)
        carry = F.min("_summary").over(_preceding_rows_frame(self._across_slices()))
        with_carry = self._with_carry(df, F.min(value), carry)
        return with_carry.select(
            *df.columns, F.least(within_slice, "_carry").alias(output_col)
        )

    def _with_previous(self, df: DataFrame, value: ColumnOrName) -> DataFrame:
        """Add ``_previous``. Rows keep their ``_slice``, so the next window needs no shuffle."""
        previous = F.last(value, ignorenulls=True).over(
            _preceding_rows_frame(self._within_slice())
        )
        if self.cuts is None:
            return df.withColumn("_previous", previous)
        last_value = F.max_by(value, F.when(F.isnotnull(value), _sort_key(self.order)))
        carry = F.last("_summary", ignorenulls=True).over(
            _preceding_rows_frame(self._across_slices())
        )
        with_carry = self._with_carry(df, last_value, carry)
        return with_carry.withColumn("_previous", F.coalesce(previous, "_carry")).drop(
            "_carry"
        )

    def _add_earlier_slices(
        self, df: DataFrame, output_col: str, within_slice: Column, slice_total: Column
    ) -> DataFrame:
        if self.cuts is None:
            return df.withColumn(output_col, within_slice)
        preceding_slices = _preceding_rows_frame(self._across_slices())
        with_carry = self._with_carry(
            df, slice_total, F.sum("_summary").over(preceding_slices)
        )
        total = within_slice + F.coalesce("_carry", F.lit(0))
        return with_carry.select(*df.columns, total.alias(output_col)).drop("_slice")

    def _with_carry(self, df: DataFrame, summary: Column, carry: Column) -> DataFrame:
        """Add ``_slice`` and ``_carry``, the value carried forward from preceding slices."""
        keys = [*self.group, "_slice"]
        sliced = self._with_slice(df.filter(self.cuts.may_apply))
        summaries = sliced.groupBy(*keys).agg(summary.alias("_summary"))
        carries = summaries.select(*keys, carry.alias("_carry"))
        carry_lookup = materialize(carries.filter(F.col("_slice") > 0))
        return self._with_slice(df).join(F.broadcast(carry_lookup), keys, "left")

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``, the count of boundaries below each key, via an unrolled binary search."""
        if "_slice" in df.columns:
            return df
        if self.group:
            df = df.join(F.broadcast(self.cuts.table), list(self.group), "left")
        else:
            df = df.withColumn("_cuts", self.cuts.table.scalar())
        df = df.withColumns({"_key": _sort_key(self.order), "_slice": F.lit(0)})
        for bit in reversed(range(self.cuts.most_per_group.bit_length())):
            increment = F.expr(
                f"if(get(_cuts, _slice + {2**bit - 1}) < _key, {2**bit}, 0)"
            )
            df = df.withColumn("_slice", F.col("_slice") + increment)
        return df.drop("_cuts", "_key")

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.slice_key).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy("_slice")


def with_position(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
    start: int = 0,
) -> DataFrame:
    """Add row numbers within each group in ascending order. Ties get consecutive numbers."""
    ordering = GroupOrder.fit(df, group_by, order_by)
    if ordering.crowded:
        # A hot key fills entire slices. Persist row IDs as a tiebreaker so its rows can be split.
        df = stage(df.withColumn("_copy", F.monotonically_increasing_id()))
        ordering = GroupOrder.fit(df, group_by, [*order_by, "_copy"])
    return ordering.with_position(df, output_col, start).drop("_copy")


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sort_key(order_by: Sequence[ColumnOrName]) -> Column:
    return F.struct(
        *[as_column(column).alias(f"part_{i}") for i, column in enumerate(order_by)]
    )


def _sample_slice_boundaries(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    rows_per_slice: int,
) -> _SliceBoundaries:
    stride = min(_SAMPLED_KEYS_PER_SLICE, rows_per_slice)
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy("_key"))
    boundaries = materialize(
        df.sample(stride / rows_per_slice, seed=0)
        .select(*group_by, _sort_key(order_by).alias("_key"))
        .withColumn("_rank", rank)
        .filter(F.col("_rank") % stride == 0)
        .groupBy(*group_by)
        .agg(F.sort_array(F.collect_list("_key")).alias("_cuts"))
    )
    has_duplicates = F.size(F.array_distinct("_cuts")) < F.size("_cuts")
    max_boundaries, has_hot_key, *group_values = boundaries.agg(
        F.max(F.size("_cuts")), F.bool_or(has_duplicates), *map(F.collect_set, group_by)
    ).first()
    group_filter = all_of(
        F.col(name).isin(values) for name, values in zip(group_by, group_values)
    )
    return _SliceBoundaries(
        boundaries, group_filter, max_boundaries or 0, bool(has_hot_key)
    )
