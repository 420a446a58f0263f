"""Data skew utilities: group size checks, repartitioning by row count and salted joins."""

import math
import struct
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limbwise.settings import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS, MAX_TASKS, TASK_ROWS
from limbwise.storage.workspace import materialize, stage_with_totals

# Oversized groups are split into pieces of at least 1 / MAX_PIECES of the table. This bounds the
# metadata tables describing the pieces, so they can be broadcast regardless of data volume.
MAX_PIECES = 20_000

# The relative error and confidence that give a count-min sketch of depth 1 and width 1024.
_SKETCH_ERROR, _SKETCH_CONFIDENCE = 2 / 1024, 0.5
# Spark's serialised sketch begins with its version, total, depth and width, and ends with counters.
_SKETCH_HEADER = struct.Struct(">iqii")


class GroupSizes(NamedTuple):
    """A table's total row count and an upper bound on the size of its largest group."""

    total: int
    largest: int


def measure_group_sizes(df: DataFrame, group_cols: Sequence[str]) -> GroupSizes:
    """Measure group sizes in one pass that shuffles only partial counts."""
    total, largest = (
        df.groupBy(*group_cols).count().agg(F.sum("count"), F.max("count")).first()
    )
    return GroupSizes(total or 0, largest or 0)


def stage_with_sizes(
    df: DataFrame, group_cols: Sequence[str]
) -> tuple[DataFrame, GroupSizes]:
    """Stage a DataFrame and estimate its largest group size without an extra pass or shuffle.

    The write tasks also build a small count-min sketch. Groups may hash to the same counter, so
    the estimate can be too high, but never too low.
    """
    sketch = F.count_min_sketch(
        F.xxhash64(*group_cols), _SKETCH_ERROR, _SKETCH_CONFIDENCE, seed=0
    )
    staged, metrics = stage_with_totals(df, sketch=sketch)
    _, total, depth, width = _SKETCH_HEADER.unpack_from(metrics["sketch"])
    counters = np.frombuffer(metrics["sketch"][-8 * depth * width :], ">i8").reshape(
        depth, width
    )
    return staged, GroupSizes(total, int(counters.max(axis=1).min()))


def repartition_by_group(
    df: DataFrame, group_cols: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``group_cols``, deriving the partition count from an estimated ``row_count``.

    Adaptive execution sizes partitions by compressed bytes and never exceeds the session's shuffle
    partition count. That can leave millions of narrow rows in one task, where every sort and
    aggregate buffers them again.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(row_count / TASK_ROWS.get(spark))
    if num_partitions <= 1:
        return df.repartition(*group_cols)
    num_partitions = max(num_partitions, spark.sparkContext.defaultParallelism)
    return df.repartition(min(num_partitions, MAX_TASKS.get(spark)), *group_cols)


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    max_rows: int | None = None,
) -> DataFrame:
    """Join a fact table with possibly skewed keys to a lookup with a few narrow rows per key.

    A small lookup is broadcast. Its rows are counted unless the upper bound ``max_rows`` is within
    the broadcast limit. For a large lookup, both sides are shuffled and hot keys are salted across
    several tasks. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    broadcast_limit = MAX_BROADCAST_ROWS.get(facts.sparkSession)
    if max_rows is None or max_rows > broadcast_limit:
        lookup = materialize(lookup)
        if lookup.count() > broadcast_limit:
            return _salted_join(facts, lookup, list(on), how)
    return facts.join(F.broadcast(lookup), list(on), how)


def _salted_join(
    facts: DataFrame, lookup: DataFrame, on: list[str], how: str
) -> DataFrame:
    skew_threshold = MAX_GROUP_ROWS.get(facts.sparkSession)
    hot_keys = materialize(
        facts.groupBy(*on).count().filter(F.col("count") > skew_threshold)
    )
    (hot_row_count,) = hot_keys.agg(F.sum("count")).first()
    if not hot_row_count:
        return facts.join(lookup.hint("merge"), on, how)

    rows_per_salt = max(skew_threshold, hot_row_count // MAX_PIECES)
    salt_counts = hot_keys.select(
        *on, F.ceil(F.col("count") / rows_per_salt).alias("_pieces")
    )
    salt_counts = F.broadcast(salt_counts.filter(F.col("_pieces") > 1))
    num_salts = F.coalesce("_pieces", F.lit(1))
    # Salting by input partition ID spreads even identical rows and, unlike a random salt, is
    # deterministic across task retries.
    salt = F.pmod(F.spark_partition_id(), num_salts)
    salted_facts = (
        facts.join(salt_counts, on, "left").withColumn("_salt", salt).drop("_pieces")
    )
    replicated_lookup = (
        lookup.join(salt_counts, on, "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
        .drop("_pieces")
    )
    return salted_facts.join(replicated_lookup.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )
