"""Near-duplicate detection using MinHash LSH, sequential Bayesian pruning and exact verification.

Each distinct text is a *node*. Nodes whose signatures match on a band share a *bucket* and form
candidate pairs. Every pair is either pruned by the test in ``signatures``, verified on its full
shingle sets, or skipped because it is already connected. Skipping connected pairs keeps the cost
linear for very large groups of near-duplicates, without capping bucket size:

1. In a *pivot round*, each bucket samples one member as its pivot, and each node is compared only
   with the pivot it shares the most bands with. Rounds repeat while they eliminate enough pairs.
2. The *all-pairs pass* then compares the pairs in each bucket that still span components. Buckets
   are split into bounded tiles and tested in memory; a task emits only the pairs that pass.

Texts are fetched only for pairs that pass, and are shuffled once per verification *job* using them.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limbwise.llm.arrays import (
    group_batches_by,
    to_binary_array,
    flatten_bytes,
    concat_ranges,
    run_bounds,
    slice_by_weight,
)
from limbwise.llm.components import (
    connected_components,
    contract_edges,
    compute_spanning_stars,
)
from limbwise.llm.frames import apply_text_udf, text_or_empty
from limbwise.llm.signatures import MinHash, ShingleSets, run_sequential_test
from limbwise.llm.survivors import keep_representatives, row_key
from limbwise.operators.skew import join_lookup
from limbwise.settings import require_positive
from limbwise.storage.workspace import ScratchSpace, stage, stage_with_totals

_SLICE_BYTES = 2**20
_TILE_SHINGLES = 2**20
_PAIRS_PER_BATCH = 2**16
_ANY_BAND = -1
_MEMBER_COLUMNS = ("node", "root", "signature")
_JOBS_SCHEMA = "job long, node long, partners array<long>"


def group_by_jaccard(
    docs: DataFrame, minhash: MinHash = MinHash(), *, tile_size: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Only A to Z are lower-cased, and words are split on ASCII whitespace only. A text with too few
    words is a single shingle; null, empty and blank texts have none and never match.
    ``component_id`` is the smallest id in the connected component, null only if all its ids are
    null, and ``kept`` flags the rows with that id. Duplicate rows share a component. Texts are
    loaded in full, using about 15 bytes of memory per input byte. Other columns are ignored, and
    empty input produces an empty result.

    There are no false positives. Banding and each stage of the sequential test miss a pair exactly
    at the threshold with about ``minhash.miss_probability``, and more similar pairs far less often.
    """
    require_positive(tile_size=tile_size)
    sketch = apply_text_udf(
        partial(_compute_signatures, minhash),
        "struct<n_shingles long, signature binary>",
        _SLICE_BYTES,
    )
    sketched = docs.select("doc_id", _text_digest(), sketch.alias("sketch"))
    sketches = stage(sketched.select("doc_id", "digest", "sketch.*"))
    with ScratchSpace() as scratch:
        search = _ComponentSearch(docs, sketches, minhash, tile_size, scratch)
        search.link()
    labelled = search.with_leader(sketches)
    component = F.coalesce("leader", "doc_id")
    is_representative = component.eqNullSafe(F.col("doc_id"))
    return labelled.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        is_representative.alias("kept"),
    )


def drop_by_jaccard(
    docs: DataFrame, minhash: MinHash = MinHash(), *, tile_size: int = 256
) -> DataFrame:
    """Deduplicate documents, keeping one unchanged row per ``group_by_jaccard`` component.

    The row with the smallest id is kept; nulls sort last and ties are broken arbitrarily. Rows
    without words never match, so all of them are kept. All columns are preserved.
    """
    keyed = docs.select(row_key().alias("doc_id"), "text")
    groups = group_by_jaccard(keyed, minhash, tile_size=tile_size).filter(
        F.col("n_shingles") > 0
    )
    return keep_representatives(
        docs, groups.select("doc_id", "component_id").toDF("key", "leader")
    )


class _CandidateBuckets(NamedTuple):
    """Buckets that span multiple components, with the number of cross-component ``pairs``.

    ``members`` has one row per bucket and node, with the node's ``root`` and the bucket metadata.
    """

    members: DataFrame
    size: float
    pairs: float


class _ComponentSearch:
    """State for one component search. ``_roots`` maps each linked node to its component."""

    def __init__(
        self,
        docs: DataFrame,
        sketches: DataFrame,
        minhash: MinHash,
        tile_size: int,
        scratch: ScratchSpace,
    ) -> None:
        self._docs, self._minhash = docs, minhash
        self._tile_size = tile_size
        self._scratch = scratch
        tile_fraction = F.greatest(
            F.lit(1 / tile_size), F.max("n_shingles") / _TILE_SHINGLES
        )
        self._nodes, totals = stage_with_totals(
            sketches.filter(F.col("n_shingles") > 0)
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("doc_id"),
                F.count("*").alias("rows"),
                F.least(tile_fraction, F.lit(1.0)).alias("weight"),
                F.first("signature").alias("signature"),
            )
            .withColumn("node", F.monotonically_increasing_id()),
            copied=F.count_if(F.col("rows") > 1),
        )
        self._copied, self._linked = totals["copied"], 0
        self._roots = self._nodes.select("node", F.col("node").alias("root")).limit(0)
        self._signatures = self._nodes.select("node", "signature").hint("merge")

    def link(self) -> None:
        """Add edges until every candidate pair is pruned, verified or already connected."""
        buckets = self._banded()
        while buckets.pairs:
            self._judge(self._pivot_meetings(buckets.members))
            previous = buckets
            buckets = self._still_mixed(buckets.members)
            # The all-pairs pass is cheap once each member has at most one tile of candidates.
            if not self._tile_size * buckets.size < buckets.pairs < previous.pairs / 2:
                break
        if buckets.pairs:
            self._judge(self._tile_meetings(buckets.members))

    def with_leader(self, sketches: DataFrame) -> DataFrame:
        """Add ``leader``, the smallest id in each row's component, or null for singletons."""
        max_rows = self._copied + 2 * self._linked
        nodes = self._with_root(self._nodes.select("node", "digest", "doc_id", "rows"))
        groups = (
            nodes.groupBy("root")
            .agg(F.min("doc_id").alias("leader"), F.sum("rows").alias("size"))
            .filter(F.col("size") > 1)
        )
        representatives = join_lookup(
            nodes, groups, ["root"], max_rows=max_rows
        ).select("digest", "leader")
        return join_lookup(
            sketches, representatives, ["digest"], "left", max_rows=max_rows
        )

    def _with_root(self, df: DataFrame) -> DataFrame:
        joined = join_lookup(df, self._roots, ["node"], "left", max_rows=self._linked)
        return joined.withColumn("root", F.coalesce("root", "node"))

    def _banded(self) -> _CandidateBuckets:
        band_rows = self._minhash.band_rows
        band = F.col("band")
        bucket = F.xxhash64(
            band, F.substring("signature", band * band_rows + 1, band_rows)
        ).alias("bucket")
        banded = self._nodes.withColumn(
            "band", F.explode(F.lit(list(range(self._minhash.bands))))
        )
        members = banded.select(
            bucket, band, "node", "weight", F.col("node").alias("root")
        )
        # Nearly all buckets are singletons, so shuffle only the bucket keys to find collisions.
        collisions = (
            members.groupBy("bucket")
            .count()
            .filter(F.col("count") > 1)
            .select("bucket")
        )
        collisions, totals = stage_with_totals(
            collisions, self._scratch.stage, rows=F.count("*")
        )
        members = join_lookup(
            members, collisions, ["bucket"], "left_semi", max_rows=totals["rows"]
        )
        members = self._scratch.stage(members)
        return self._described(members, members.withColumn("size", F.lit(1)))

    def _still_mixed(self, members: DataFrame) -> _CandidateBuckets:
        members = self._with_root(members.select("bucket", "band", "node", "weight"))
        components = members.groupBy("bucket", "root").agg(
            F.count("*").alias("size"),
            F.sum("weight").alias("weight"),
            F.min("node").alias("node"),
        )
        return self._described(members, components)

    def _described(
        self, members: DataFrame, components: DataFrame
    ) -> _CandidateBuckets:
        """Assign pivots and tiles. In a large bucket, the largest component gets its own tiles."""
        size = F.col("size").cast("double")
        total_weight = F.sum("weight")
        max_weight = F.max("weight")
        sample_key = F.xxhash64("root", F.lit(self._linked))
        buckets, totals = stage_with_totals(
            components.groupBy("bucket")
            .agg(
                F.sum(size).alias("members"),
                ((F.sum(size) ** 2 - F.sum(size * size)) / 2).alias("pairs"),
                F.min_by("node", sample_key).alias("pivot"),
                F.min_by("root", sample_key).alias("pivot_root"),
                F.when(total_weight > 1, F.max_by("root", "weight")).alias("largest"),
                F.greatest(F.ceil(total_weight - max_weight), F.lit(1)).alias(
                    "mixed_tiles"
                ),
                F.when(total_weight > 1, F.ceil(max_weight))
                .otherwise(0)
                .alias("pure_tiles"),
            )
            .filter(F.col("pairs") > 0),
            self._scratch.stage,
            rows=F.count("*"),
            size=F.sum("members"),
            pairs=F.sum("pairs"),
        )
        layouts = buckets.drop("members", "pairs")
        mixed_tiles = F.col("mixed_tiles")
        pure_tiles = F.col("pure_tiles")
        node_hash = F.xxhash64("node")
        tile = F.when(
            F.col("root") == F.col("largest"),
            mixed_tiles + F.pmod(node_hash, pure_tiles),
        )
        with_layout = join_lookup(members, layouts, ["bucket"], max_rows=totals["rows"])
        tiled = with_layout.withColumn(
            "tile", tile.otherwise(F.pmod(node_hash, mixed_tiles))
        )
        return _CandidateBuckets(tiled, totals["size"] or 0, totals["pairs"] or 0)

    def _pivot_meetings(self, members: DataFrame) -> DataFrame:
        """Pair each pivot (``left``) with its assigned nodes (``right``), up to a tile per row."""
        first_job = F.min_by(F.xxhash64("bucket", "tile"), "band").alias("job")
        best_pivot = F.max(F.struct("bands", "pivot", "pivot_root", "job")).alias(
            "chosen"
        )
        return (
            members.filter(F.col("root") != F.col("pivot_root"))
            .repartition("node")
            .groupBy("node", "root", "pivot", "pivot_root")
            .agg(F.count("*").alias("bands"), first_job)
            .groupBy("node", "root")
            .agg(best_pivot)
            .join(self._signatures, "node")
            .groupBy("chosen.job", "chosen.pivot", "chosen.pivot_root")
            .agg(F.collect_list(F.struct(*_MEMBER_COLUMNS)).alias("right"))
            .toDF("job", "node", "root", "right")
            .join(self._signatures, "node")
            .withColumns(
                {"left": F.array(F.struct(*_MEMBER_COLUMNS)), "is_own": F.lit(False)}
            )
            .withColumn("band", F.lit(_ANY_BAND))
        )

    def _tile_meetings(self, members: DataFrame) -> DataFrame:
        """Return all tile pairs in each bucket, except those within its largest component."""
        tiles = self._scratch.stage(
            members.join(self._signatures, "node")
            .groupBy("bucket", "band", "tile", "mixed_tiles", "pure_tiles")
            .agg(F.collect_list(F.struct(*_MEMBER_COLUMNS)).alias("left"))
        )
        right_tiles = tiles.select(
            "bucket", F.col("tile").alias("other"), F.col("left").alias("right")
        )
        last_tile = F.col("mixed_tiles") + F.col("pure_tiles") - 1
        return (
            tiles.filter(F.col("tile") < F.col("mixed_tiles"))
            .withColumn("other", F.explode(F.sequence("tile", last_tile)))
            .join(right_tiles.hint("merge"), ["bucket", "other"])
            .withColumn("job", F.xxhash64("bucket", "tile", "other"))
            .withColumn("is_own", F.col("tile") == F.col("other"))
        )

    def _judge(self, candidates: DataFrame) -> None:
        """Prune candidate pairs, verify the rest on full shingle sets, and merge components."""
        minhash = self._minhash
        filter_pairs = partial(
            _filter_candidate_pairs,
            schedule=minhash.schedule(),
            band_rows=minhash.band_rows,
        )
        filtered = candidates.select(
            "job", "is_own", "band", "left", "right"
        ).mapInArrow(filter_pairs, _JOBS_SCHEMA)
        jobs, totals = stage_with_totals(
            filtered, self._scratch.stage, rows=F.count("*")
        )
        if not (num_rows := totals["rows"]):
            return
        id_hash = F.xxhash64("doc_id").alias("name")
        keys = self._nodes.select(id_hash, "digest", "node")
        candidate_keys = join_lookup(
            keys, jobs.select("node"), ["node"], "left_semi", max_rows=num_rows
        )
        docs = self._docs.select(id_hash, _text_digest(), text_or_empty().alias("text"))
        texts = join_lookup(
            docs, candidate_keys, ["name", "digest"], max_rows=num_rows
        ).select("node", "text")
        edges = (
            jobs.join(texts.dropDuplicates(["node"]).hint("merge"), "node")
            .repartition("job")
            .sortWithinPartitions("job", "node")
            .mapInArrow(
                partial(_verify_candidate_pairs, minhash=minhash), "a long, b long"
            )
        )
        stars = contract_edges(
            edges.union(self._roots), at_most=num_rows + self._linked
        )
        self._roots = connected_components(stars)
        self._linked = self._roots.count()


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256).substr(1, 32)).alias("digest")


def _compute_signatures(minhash: MinHash, texts: pa.Array) -> pa.Array:
    shingle_counts, signatures = minhash.sketch(texts)
    packed = to_binary_array(
        signatures.ravel(), np.arange(len(texts) + 1) * minhash.length
    )
    return pa.StructArray.from_arrays(
        [shingle_counts, packed.cast("binary")], ["n_shingles", "signature"]
    )


def _filter_candidate_pairs(
    batches: Iterator[pa.RecordBatch], schedule: list[tuple[slice, int]], band_rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [batch[side].value_lengths().to_numpy() for side in ("left", "right")]
        for row_slice in slice_by_weight(
            np.multiply(*sizes, dtype=np.int64), _PAIRS_PER_BATCH
        ):
            yield _build_verification_jobs(batch[row_slice], schedule, band_rows)


def _build_verification_jobs(
    tiles: pa.RecordBatch, schedule: list[tuple[slice, int]], band_rows: int
) -> pa.RecordBatch:
    """Test a batch of tile pairs. The all-pairs pass emits a pair only in its first shared band."""
    sides = pa.concat_arrays([tiles["left"], tiles["right"]])
    nodes, roots, signatures = sides.flatten().flatten()
    nodes, roots = nodes.to_numpy(), roots.to_numpy()
    signatures = flatten_bytes(signatures)[0].reshape(len(nodes), -1)
    parent_rows = sides.value_parent_indices().to_numpy() % len(tiles)
    bounds = sides.offsets.to_numpy()
    right_tiles = parent_rows[: bounds[len(tiles)]] + len(tiles)
    right_sizes = np.diff(bounds)[right_tiles]
    left = np.arange(len(right_tiles)).repeat(right_sizes)
    right = concat_ranges(bounds[right_tiles], right_sizes)

    is_same_tile = tiles["is_own"].to_numpy(zero_copy_only=False)[parent_rows[left]]
    is_candidate = (roots[left] != roots[right]) & (
        ~is_same_tile | (nodes[left] < nodes[right])
    )
    left = left[is_candidate]
    right = right[is_candidate]
    passed, _ = run_sequential_test(schedule, signatures, left, right)
    left, right = left[passed], right[passed]
    bands = signatures.view(f"V{band_rows}")
    band = tiles["band"].to_numpy()[parent_rows[left]]
    is_first_band = (bands[left] == bands[right]).argmax(axis=1) >= band
    left = left[is_first_band]
    right = right[is_first_band]

    endpoints = np.union1d(left, right)
    partner_bounds = np.append(left.searchsorted(endpoints), len(left)).astype(np.int32)
    partners = pa.ListArray.from_arrays(partner_bounds, nodes[right])
    jobs = tiles["job"].take(parent_rows[endpoints])
    return pa.record_batch(
        {"job": jobs, "node": nodes[endpoints], "partners": partners}
    )


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    for job_batches in group_batches_by(batches, "job"):
        job = pa.concat_batches(list(job_batches))
        nodes, shingle_sets = job["node"].to_numpy(), ShingleSets(
            job["text"], minhash.shingle_words
        )
        left = job["partners"].value_parent_indices().to_numpy()
        right = nodes.searchsorted(job["partners"].flatten().to_numpy())
        match_masks = [
            shingle_sets.reach(minhash.percent, left[start], right[start:stop])
            for start, stop in pairwise(run_bounds(left))
        ]
        is_match = np.concatenate(match_masks)
        stars = compute_spanning_stars(nodes[left[is_match]], nodes[right[is_match]])
        yield pa.record_batch(list(stars), ["a", "b"])
