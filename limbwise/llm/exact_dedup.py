"""Exact deduplication that never shuffles a large group of duplicates.

Misra-Gries summaries identify candidate heavy-hitter digests. An exact count verifies them and
selects the row to keep for each. That result is broadcast, so those groups are deduplicated without
a shuffle. Every other group holds at most ``1 / (counters + 1)`` of the rows and is shuffled.

Texts are hashed in full, whatever their length. Other columns may have any name:
``mark_exact_duplicates`` ignores them and ``drop_exact_duplicates`` preserves them. Empty input
produces empty output.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limbwise.llm.frames import wrap_in_struct, unwrap_struct, text_or_empty
from limbwise.settings import require_positive
from limbwise.storage.workspace import stage

DEFAULT_NUM_COUNTERS = 4096

_SUMMARY_SCHEMA = pa.schema({"digest": pa.binary(), "count": pa.int64()})


def mark_exact_duplicates(
    docs: DataFrame, *, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each input row.

    Texts are duplicates when their SHA-256 digests match; null is treated as empty. Each group
    keeps exactly one row: the one with the largest id. Null ids sort lowest, and ties are broken
    arbitrarily.
    """
    digests = _stage_digests(docs)
    heavy_hitters = F.broadcast(find_heavy_hitters(digests, counters))
    digest_window = Window.partitionBy("digest")
    small_groups = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "winner": _winner().over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    return (
        digests.join(heavy_hitters, "digest")
        .unionByName(small_groups)
        .select(
            "doc_id",
            F.col("winner.doc_id").alias("keep_id"),
            "group_size",
            (F.col("serial") == F.col("winner.serial")).alias("kept"),
            "digest",
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, *, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` keeps, with all columns unchanged."""
    heavy_hitters = F.broadcast(find_heavy_hitters(_stage_digests(docs), counters))
    is_candidate = F.col("winner").isNull() | F.col("doc_id").eqNullSafe(
        F.col("winner.doc_id")
    )
    row_number = F.row_number().over(
        Window.partitionBy("digest").orderBy(F.desc("doc_id"))
    )
    return unwrap_struct(
        wrap_in_struct(docs, doc_id=F.col("doc_id"), digest=_text_digest())
        .join(heavy_hitters, "digest", "left")
        .filter(is_candidate)
        .withColumn("place", row_number)
        .filter(F.col("place") == 1)
    )


def find_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return ``winner`` and exact ``group_size`` for each digest above the Misra-Gries threshold.

    The result has at most ``counters`` rows, so it can always be broadcast.
    """
    require_positive(counters=counters)
    candidates = (
        digests.select("digest")
        .mapInArrow(
            partial(misra_gries, counters=counters), "digest binary, count long"
        )
        .groupBy("digest")
        .agg(F.sum("count").alias("count"))
        .orderBy(F.desc("count"), "digest")
        .limit(counters)
    )
    return stage(
        digests.join(F.broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(_winner().alias("winner"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > max(1, digests.count() // (counters + 1)))
    )


def misra_gries(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Summarise a stream of digests in at most ``counters`` rows, merging one batch at a time."""
    summary = _SUMMARY_SCHEMA.empty_table()
    for batch in batches:
        new_rows = pa.table(
            [batch["digest"], np.ones(len(batch), np.int64)], schema=_SUMMARY_SCHEMA
        )
        grouped = pa.concat_tables([summary, new_rows]).group_by(
            "digest", use_threads=False
        )
        totals = grouped.aggregate([("count", "sum")])
        counts = totals["count_sum"].to_numpy()
        if len(counts) > counters:
            counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
        summary = pa.table([totals["digest"], counts], schema=_SUMMARY_SCHEMA).filter(
            counts > 0
        )
    yield from summary.to_batches()


def _stage_digests(docs: DataFrame) -> DataFrame:
    row_id = F.monotonically_increasing_id()
    return stage(
        docs.select("doc_id", _text_digest().alias("digest"), row_id.alias("serial"))
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _winner() -> Column:
    return F.max(F.struct("doc_id", "serial"))
