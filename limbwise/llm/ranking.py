"""Exact global ranks and quantiles, without moving all rows to a single partition.

Rows are range-partitioned and materialised. Only one total per partition is collected to the
driver, and the cumulative totals are broadcast back as partition offsets.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limbwise.llm.arrays import bounds_of
from limbwise.storage.workspace import stage

# monotonically_increasing_id() stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def with_rank(df: DataFrame, sort_cols: Sequence[str]) -> tuple[DataFrame, int]:
    """Add a gapless, 0-based ``rank`` and also return the row count. Ties get consecutive ranks."""
    # The input partition id lets a range boundary split a long run of ties, and is stable across
    # task retries.
    sorted_df = stage(
        df.withColumn("origin", F.spark_partition_id())
        .repartitionByRange(*sort_cols, "origin")
        .sortWithinPartitions(*sort_cols, "origin")
        .withColumns(
            {"part": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    offset_df, total = _with_offset(sorted_df, F.count("*"))
    rank = F.col("offset") + F.col("serial") % 2**_ROW_BITS
    return offset_df.select(*df.columns, rank.alias("rank")), total


def compute_quantile_buckets(
    df: DataFrame, value: Column, num_buckets: int
) -> DataFrame:
    """Split the non-null values into equal-frequency buckets, keeping equal values together.

    Returns the index (``cell``) and minimum value (``lowest``) of each non-empty bucket, in
    ascending order.
    """
    counts = stage(
        df.groupBy(value.alias("value"))
        .count()
        .filter(F.col("value").isNotNull())
        .repartitionByRange("value")
        .withColumn("part", F.spark_partition_id())
    )
    offset_df, total = _with_offset(counts, F.sum("count"))
    running_count = F.col("offset") + F.sum("count").over(
        Window.partitionBy("part").orderBy("value")
    )
    bucket = F.floor((running_count - F.col("count") / 2) * num_buckets / max(total, 1))
    return (
        offset_df.withColumn("cell", bucket)
        .groupBy("cell")
        .agg(F.min("value").alias("lowest"))
        .orderBy("cell")
        .limit(num_buckets)
    )


def _with_offset(df: DataFrame, agg_expr: Column) -> tuple[DataFrame, int]:
    totals = df.groupBy("part").agg(agg_expr.alias("amount")).toArrow().sort_by("part")
    prefix_sums = bounds_of(totals["amount"].to_numpy())
    offsets = pa.table(
        {"part": totals["part"].combine_chunks(), "offset": prefix_sums[:-1]}
    )
    offset_df = df.join(F.broadcast(df.sparkSession.createDataFrame(offsets)), "part")
    return offset_df, int(prefix_sums[-1])
