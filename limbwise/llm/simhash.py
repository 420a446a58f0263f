"""Near-duplicate detection using exact, tiled comparison of SimHash fingerprints.

Fingerprints within Hamming distance ``radius`` share at least one of ``radius + 1`` bands, so
comparing within each band's buckets misses no matches. A bucket's distinct fingerprints are ordered
by popcount and split into tiles. Tile pairs whose popcounts differ by more than the radius cannot
contain a match and are never generated. The remaining pairs are distributed across the cluster and
compared using XOR and popcount.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limbwise.llm.components import connected_components, compute_spanning_stars
from limbwise.llm.frames import apply_text_udf
from limbwise.llm.survivors import keep_representatives, row_key
from limbwise.operators.skew import join_lookup
from limbwise.settings import require_positive
from limbwise.storage.workspace import stage

_SEED = 42
_SHINGLES_PER_BATCH = 2**16 - 1
_EDGES_PER_BATCH = 2**20
_BUCKET_KEY = ["band", "bits"]


def group_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, radius: int = 2, tile_size: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed long) and ``component_id`` for each input row.

    Fingerprints match at a Hamming distance of ``radius`` or less. ``component_id`` is the smallest
    id in the connected component, and is null only if all of its ids are null. Null, empty and
    blank texts have fingerprint zero and are matched like any other. Duplicate rows share a
    component. Texts are never truncated, other columns are ignored, and empty input produces empty
    output.
    """
    fingerprints = stage(docs.select("doc_id", _compute_fingerprints(shingle_words)))
    return _with_representative(
        fingerprints, F.col("doc_id"), radius, tile_size
    ).select("doc_id", "fingerprint", F.col("leader").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, radius: int = 2, tile_size: int = 512
) -> DataFrame:
    """Keep exactly one row, unchanged, from each component of ``group_near_duplicates``.

    The row with the smallest id is kept, with nulls last and ties broken arbitrarily. All columns
    are preserved, regardless of name. Only the keys of the dropped rows are joined to the texts.
    """
    fingerprints = stage(
        docs.select(row_key().alias("key"), _compute_fingerprints(shingle_words))
    )
    return keep_representatives(
        docs, _with_representative(fingerprints, F.col("key"), radius, tile_size)
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash: the bitwise majority of all word shingles' XXH64 hashes.

    Only A to Z are lowercased, and words are split on ASCII whitespace only. A text with too few
    words is treated as a single shingle.
    """
    words = text.lower().split()
    columns = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*columns)), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def build_tile_pairs(fingerprints: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Return the tile pairs that may contain a match, as array columns ``left`` and ``right``.

    ``fingerprints`` must be distinct. Each tile holds about ``tile_size`` fingerprints.
    """
    value = F.col("fingerprint")
    banded_df = fingerprints.select(
        value,
        F.bit_count(value).alias("ones"),
        F.posexplode(_split_into_bands(value, radius)).alias(*_BUCKET_KEY),
    )
    # A bucket has at most 65 distinct popcounts, so these windows stay small even with skew.
    bucket_window = Window.partitionBy(*_BUCKET_KEY)
    popcount_window = bucket_window.orderBy("ones")
    radius_window = popcount_window.rangeBetween(Window.unboundedPreceding, radius)
    layout_df = (
        banded_df.groupBy(*_BUCKET_KEY, "ones")
        .count()
        .withColumn("before", F.sum("count").over(popcount_window) - F.col("count"))
        .withColumn(
            "last_partner",
            F.floor((F.sum("count").over(radius_window) - 1) / tile_size),
        )
        .withColumn("bucket_size", F.sum("count").over(bucket_window))
        .filter(F.col("bucket_size") > 1)
    )
    position = F.col("before") + F.pmod(F.xxhash64(value), F.col("count"))
    tiles = stage(
        join_lookup(banded_df, layout_df, [*_BUCKET_KEY, "ones"])
        .groupBy(*_BUCKET_KEY, F.floor(position / tile_size).alias("tile"))
        .agg(
            F.collect_list(value).alias("left"),
            F.max("last_partner").alias("last_partner"),
        )
    )
    right_tiles = tiles.select(
        *_BUCKET_KEY, F.col("tile").alias("partner"), F.col("left").alias("right")
    )
    return (
        tiles.withColumn("partner", F.explode(F.sequence("tile", "last_partner")))
        .join(right_tiles, [*_BUCKET_KEY, "partner"])
        .repartition(*_BUCKET_KEY, "tile", "partner")
        .select("left", "right")
    )


def _with_representative(
    fingerprints: DataFrame, key: Column, radius: int, tile_size: int
) -> DataFrame:
    """Add the smallest ``key`` in each row's connected component as ``leader``."""
    require_positive(tile_size=tile_size)
    if not 0 <= radius < 64:
        raise ValueError(f"radius must be from 0 to 63, not {radius!r}")
    distinct_df = stage(
        fingerprints.groupBy("fingerprint").agg(
            F.min(key).alias("leader"), F.count("*").alias("rows")
        )
    )
    tile_pairs = build_tile_pairs(distinct_df.select("fingerprint"), radius, tile_size)
    edges = tile_pairs.mapInArrow(
        partial(_compare_tiles, radius=radius), "a long, b long"
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")

    def with_root(df: DataFrame) -> DataFrame:
        joined_df = join_lookup(
            df, roots, ["fingerprint"], "left", max_rows=roots.count()
        )
        return joined_df.withColumn("root", F.coalesce("root", "fingerprint"))

    representatives = (
        with_root(distinct_df)
        .groupBy("root")
        .agg(F.min("leader").alias("leader"), F.sum("rows").alias("rows"))
        .filter(F.col("rows") > 1)
    )
    assigned_df = join_lookup(
        with_root(fingerprints), representatives, ["root"], "left"
    )
    return assigned_df.withColumn("leader", F.coalesce("leader", key))


def _compute_fingerprints(shingle_words: int) -> Column:
    require_positive(shingle_words=shingle_words)

    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [fingerprint(text, shingle_words) for text in encoded], pa.int64()
        )

    return apply_text_udf(fingerprint_texts, "long", 2**22).alias("fingerprint")


def _split_into_bands(value: Column, radius: int) -> Column:
    """Return ``radius + 1`` copies of the fingerprint, each masked to a single band of bits."""
    offsets = [64 * band // (radius + 1) for band in range(radius + 2)]
    masks = np.array(
        [2**high - 2**low for low, high in zip(offsets, offsets[1:])], np.uint64
    )
    return F.array(*[value.bitwiseAND(mask) for mask in masks.view(np.int64).tolist()])


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    edge_buffer, buffer_size = [], 0
    for batch in batches:
        for left, right in zip(
            *(side.to_numpy(zero_copy_only=False) for side in batch.columns)
        ):
            distance = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            rows, columns = (distance <= radius).nonzero()
            edge_buffer.append((left[rows], right[columns]))
            buffer_size += len(rows) + 16
            if buffer_size > _EDGES_PER_BATCH:
                yield _to_star_edges(edge_buffer)
                edge_buffer, buffer_size = [], 0
    if edge_buffer:
        yield _to_star_edges(edge_buffer)


def _to_star_edges(edges: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    return pa.record_batch(
        list(compute_spanning_stars(*map(np.concatenate, zip(*edges)))), ["a", "b"]
    )
