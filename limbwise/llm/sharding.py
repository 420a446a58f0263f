"""Hilbert curve sharding over multiple metadata columns.

Sorting by one column enables data skipping on that column only. Contiguous ranges of a Hilbert
curve preserve locality in every dimension, so min/max statistics can prune files on any of them.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from limbwise.functions.numbers import ColumnOrName, as_column
from limbwise.llm.frames import wrap_in_struct, unwrap_struct
from limbwise.llm.ranking import compute_quantile_buckets, with_rank
from limbwise.settings import require_positive


def assign_shards(
    docs: DataFrame, dimensions: Sequence[ColumnOrName], shards: int, *, bits: int = 8
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``, the gapless row position within the shard.

    Each dimension, of any orderable scalar type, is quantised into ``2**bits`` buckets using its
    exact quantiles over all rows. The rows are sorted along the curve and split into shards whose
    row counts differ by at most one, even when most rows have the same curve index.

    Nulls go in a dimension's first bucket. Ties are broken by ``doc_id``, nulls first, and
    duplicate rows get consecutive slots. With fewer rows than shards, some shards are empty.
    The text, regardless of length, is not read unless a dimension uses it. Existing columns with
    the same name as an output column are replaced and all others are preserved. Empty input
    produces empty output.
    """
    require_positive(shards=shards, bits=bits, dimensions=len(dimensions))
    if bits * len(dimensions) > 63:
        raise ValueError("the curve index holds 63 bits; use fewer bits or dimensions")

    @F.arrow_udf("long")
    def compute_curve_index(*coords: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(np.stack([axis.to_numpy() for axis in coords]), bits)
        )

    coords = [
        _quantise(docs, as_column(dimension), 2**bits) for dimension in dimensions
    ]
    indexed_df = wrap_in_struct(
        docs, curve_index=compute_curve_index(*coords), doc_id=F.col("doc_id")
    )
    ranked_df, total = with_rank(indexed_df, ["curve_index", "doc_id"])
    shard_sql = f"(rank * {shards} div {max(total, 1)})"
    first_rank_sql = f"(({shard_sql} * {total} + {shards - 1}) div {shards})"
    return unwrap_struct(
        ranked_df,
        curve_index=F.col("curve_index"),
        shard=F.expr(shard_sql).cast("int"),
        slot=F.col("rank") - F.expr(first_rank_sql),
    )


def write_shards(
    sharded_df: DataFrame, path: str, *, rows_per_file: int = 1_000_000
) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard.

    The rows are already range-partitioned by curve index, so no further shuffle is needed.
    """
    writer = sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard")
    writer.option("maxRecordsPerFile", rows_per_file).parquet(path)


def hilbert_index(coords: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each column of ``coords`` using Skilling's transform (2004)."""
    axes = coords.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            reflect = (axis >> level & 1) == 1
            swap = np.where(reflect, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(reflect, low_mask, swap)
            axis ^= swap
    # The interleaved bits now form the Gray code of the index.
    index = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _quantise(docs: DataFrame, value: Column, num_buckets: int) -> Column:
    buckets_df = compute_quantile_buckets(docs, value, num_buckets)
    # Cast the bounds to strings so they round-trip through Python regardless of type or time zone.
    buckets = buckets_df.select("cell", F.col("lowest").cast("string")).collect()
    if not buckets:
        return F.lit(0)
    lower_bounds = F.lit([bucket.lowest for bucket in buckets]).cast(
        ArrayType(buckets_df.schema["lowest"].dataType)
    )
    position = F.size(F.filter(lower_bounds, lambda bound: bound <= value))
    return F.get(F.lit([0, *(bucket.cell for bucket in buckets)]), position)
