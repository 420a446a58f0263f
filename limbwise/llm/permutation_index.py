"""Approximate nearest-neighbour search by cosine similarity, using a permutation index.

Similar vectors rank a fixed set of *pivots* in nearly the same order. Each vector is therefore
represented by its nearest pivots, in order, and added to the inverted files of the first few. A
query probes the files of its own nearest pivots, ranks the candidates by Spearman's footrule
distance between the two permutations, and reranks a fixed number by exact cosine similarity.

The files are concatenated and split into equal-sized *shards* (the ``shelf`` column), so a large
file spans several. A query is routed only to the shards that hold its files. The number of postings
to scan depends on how clustered the vectors are, and is calibrated first by brute-force search on
a sample of the queries.

Rows are excluded if the id is null, or if the vector is null, all zero, not of the most common
dimension, or has a null or non-finite component. Ids are deduplicated, keeping the smallest vector.
Other columns are ignored, whatever their names, and empty input produces an empty result.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from limbwise.functions.numbers import floor_div
from limbwise.llm.arrays import bounds_of, distinct, concat_ranges, run_bounds
from limbwise.llm.frames import bounded_sample, get_num_partitions
from limbwise.operators.skew import join_lookup
from limbwise.settings import require_positive
from limbwise.storage.workspace import stage, stage_with_totals

_LOG = logging.getLogger(__name__)

# Limits the size of the broadcast pivots, and of the queries and postings held by each task.
_COMPONENTS_PER_BATCH = 2**22
_COSINES_PER_BATCH = 2**20
_RESULT_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_ROUTE_TYPE = pa.list_(pa.struct({"shelf": pa.int64(), "files": pa.list_(pa.int64())}))


@dataclass(frozen=True)
class PermutationIndex:
    """Unit-norm ``pivots`` and staged ``entries`` (``vec_id``, ``embedding``, ``permutation``)."""

    pivots: np.ndarray
    depth: int
    entries: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, *, pivots: int | None = None, depth: int = 128
    ) -> "PermutationIndex":
        """Index each valid row of ``vec_id`` and ``embedding`` by its ``depth`` nearest pivots.

        The pivots are a sample of at most ``pivots`` distinct vectors. More pivots raise the build
        cost but reduce the postings scanned per query. The default balances the two at
        ``4 * rows ** (2 / 3)``, capped at about four million vector components in total.
        """
        valid_vectors = _filter_valid_vectors(vectors)
        dim_counts = valid_vectors.groupBy(F.size("embedding").alias("length")).count()
        most_common_dim = F.max_by("length", F.struct("count", -F.col("length")))
        dim, rows, total = dim_counts.agg(
            most_common_dim, F.max("count"), F.sum("count")
        ).first()
        if rows != total:
            _LOG.warning(
                "%d vectors are left out for another length than %d", total - rows, dim
            )
        dim = dim or 1
        if pivots is None:
            pivots = math.ceil(
                min(4 * (rows or 1) ** (2 / 3), _COMPONENTS_PER_BATCH / dim)
            )
        require_positive(pivots=pivots, depth=depth)
        candidates = valid_vectors.filter(F.size("embedding") == dim).select(
            "embedding"
        )
        pivot_vectors = _normalise_rows(
            bounded_sample(candidates, pivots).toArrow()["embedding"], dim
        )
        depth = max(1, min(depth, len(pivot_vectors)))
        return cls(
            pivot_vectors,
            depth,
            stage(_compute_permutations(vectors, pivot_vectors, depth)),
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        reach: float = 0.97,
        trial_queries: int = 256,
        rerank: int = 2000,
        files_per_row: int = 4,
        shelf_rows: int = 16_384,
        block_rows: int = 16_384,
    ) -> DataFrame:
        """Return each query's ``k`` nearest neighbours (all if fewer), excluding its own id.

        Returns ``query_id``, a one-based ``rank``, ``vec_id`` and the exact cosine ``score``; ties
        go to the smaller id. Each query scans enough postings to achieve a candidate recall of
        ``reach``, measured on a sample of ``trial_queries``, and reranks about ``rerank`` of them.
        A task holds at most about ``shelf_rows`` postings and ``block_rows`` queries.
        """
        require_positive(k=k, reach=reach, trial_queries=trial_queries, rerank=rerank)
        require_positive(
            files_per_row=files_per_row, shelf_rows=shelf_rows, block_rows=block_rows
        )
        max_rows = math.ceil(_COMPONENTS_PER_BATCH / self.pivots.shape[1])
        encoded_queries = stage(_compute_permutations(queries, self.pivots, self.depth))
        file_ids = F.slice("permutation", 1, files_per_row)
        entries = stage(self._contenders(k)).withColumn("files", file_ids)
        files = InvertedFiles.measure(entries, self.pivots, min(shelf_rows, max_rows))
        postings_needed = _count_postings_needed(
            entries, files, bounded_sample(encoded_queries, trial_queries), k
        )
        budget = max(
            int(np.quantile(postings_needed or [0], reach)),
            rerank,
            files_per_row * (k + 1),
        )
        _LOG.info("each query reads about %d of %d postings", budget, files.sizes.sum())

        searcher = _ShardSearch(*self.pivots.shape, self.depth, k, rerank / budget)
        block_rows = min(block_rows, max_rows)
        candidates = _search_shards(
            files.visitors(encoded_queries, budget),
            files.postings(entries),
            searcher,
            block_rows,
        )
        deduplicated = candidates.repartition("query_id").dropDuplicates(
            ["query_id", "vec_id"]
        )
        return _nearest(deduplicated, k).select("query_id", "rank", "vec_id", "score")

    def _contenders(self, k: int) -> DataFrame:
        """Keep the ``k + 1`` smallest ids per distinct vector; tie-breaking excludes the rest."""
        row_number = F.row_number().over(
            Window.partitionBy("embedding").orderBy("vec_id")
        )
        return (
            self.entries.withColumn("place", row_number)
            .filter(F.col("place") <= k + 1)
            .drop("place")
        )


@dataclass(frozen=True)
class InvertedFiles:
    """Inverted file layout: the posting count for each pivot, and the shard size."""

    pivots: np.ndarray
    sizes: np.ndarray
    shelf_rows: int

    @classmethod
    def measure(
        cls, entries: DataFrame, pivots: np.ndarray, shelf_rows: int
    ) -> "InvertedFiles":
        """Build the layout by counting each pivot's postings in the ``files`` column."""
        sizes = np.zeros(len(pivots), np.int64)
        counts = (
            entries.select(F.explode("files").alias("file"))
            .groupBy("file")
            .count()
            .toArrow()
        )
        sizes[counts["file"].to_numpy()] = counts["count"].to_numpy()
        return cls(pivots, sizes, shelf_rows)

    def postings(self, entries: DataFrame) -> DataFrame:
        """Explode each entry into one posting per ``file``, and assign its shard (``shelf``)."""
        starts = bounds_of(self.sizes)[:-1]
        layout = pa.table(
            {"file": np.arange(len(starts)), "start": starts, "size": self.sizes}
        )
        position = F.col("start") + F.pmod(F.xxhash64("vec_id"), "size")
        return (
            entries.withColumn("file", F.explode("files"))
            .join(F.broadcast(entries.sparkSession.createDataFrame(layout)), "file")
            .withColumn("shelf", floor_div(position, self.shelf_rows))
            .drop("files", "start", "size")
        )

    def visitors(self, queries: DataFrame, budget: int) -> DataFrame:
        """Return one row per query and target shard (``shelf``), with the ``files`` to probe."""
        broadcast_layout = queries.sparkSession.sparkContext.broadcast(vars(self))

        @F.arrow_udf("array<struct<shelf long, files array<long>>>")
        def compute_routes(embeddings: pa.Array) -> pa.Array:
            files = InvertedFiles(**broadcast_layout.value)
            vectors = _normalise_rows(embeddings, files.pivots.shape[1])
            return pa.array(
                [files.route(vector, budget) for vector in vectors], _ROUTE_TYPE
            )

        routed = stage(queries.withColumn("route", compute_routes("embedding")))
        return routed.select(*queries.columns, F.inline("route"))

    def read_before(self, vector: np.ndarray) -> np.ndarray:
        """For each file, count the postings in all files whose pivots are nearer to ``vector``."""
        order = np.argsort(-(self.pivots @ vector))
        preceding_counts = np.empty_like(self.sizes)
        preceding_counts[order] = bounds_of(self.sizes[order])[:-1]
        return preceding_counts

    def route(self, vector: np.ndarray, budget: int) -> list[tuple[int, np.ndarray]]:
        """Return the nearest files by shard: enough to exceed ``budget`` postings, or all files."""
        files = ((self.read_before(vector) <= budget) & (self.sizes > 0)).nonzero()[0]
        ends = self.sizes.cumsum()[files]
        first_shards = (ends - self.sizes[files]) // self.shelf_rows
        shard_counts = (ends - 1) // self.shelf_rows - first_shards + 1
        shards, files = concat_ranges(first_shards, shard_counts), files.repeat(
            shard_counts
        )
        return [
            (shards[start], files[start:stop])
            for start, stop in pairwise(run_bounds(shards))
        ]


def footrule_distance(
    permutation: np.ndarray, candidates: np.ndarray, pivots: int
) -> np.ndarray:
    """Return Spearman's footrule distance to each candidate; missing pivots rank ``depth + 1``.

    Disjoint lists have distance ``depth * (depth + 1)``. Each shared pivot subtracts twice the
    smaller of its two ranks, counted from the end of the list.
    """
    depth = len(permutation)
    reverse_ranks = np.arange(depth, 0, -1, dtype=np.min_scalar_type(depth))
    rank_lookup = np.zeros(pivots, reverse_ranks.dtype)
    rank_lookup[permutation] = reverse_ranks
    return depth * (depth + 1) - 2 * np.minimum(
        rank_lookup.take(candidates), reverse_ranks
    ).sum(1, np.int64)


@dataclass(frozen=True)
class _ShardSearch:
    """Top-k search of one shard for one block of queries."""

    pivots: int
    length: int
    depth: int
    k: int
    rerank_share: float

    def nearest(self, block: pa.Table, shard: pa.Table) -> pa.Table:
        """Return each query's top ``k`` rows from the files it probes in this shard."""
        if not (len(block) and len(shard)):
            return _RESULT_ARROW_SCHEMA.empty_table()
        results = self._search(block, shard.sort_by("file"))
        return pa.table(
            list(map(np.concatenate, zip(*results))), schema=_RESULT_ARROW_SCHEMA
        )

    def _search(
        self, block: pa.Table, shard: pa.Table
    ) -> Iterator[tuple[np.ndarray, ...]]:
        ids, vectors, permutations = self._unpack(shard)
        _, first_indices, inverse = np.unique(
            ids, return_index=True, return_inverse=True
        )
        file_ids = shard["file"].to_numpy().astype(np.int64)
        canonical_rows = first_indices[inverse]
        for query_id, vector, permutation, files in zip(
            *self._unpack(block), block["files"]
        ):
            starts = file_ids.searchsorted(files.values)
            scanned = canonical_rows[
                concat_ranges(
                    starts, file_ids.searchsorted(files.values, "right") - starts
                )
            ]
            candidates = distinct(scanned[ids[scanned] != query_id])
            if (
                rerank_limit := max(self.k, math.ceil(self.rerank_share * len(scanned)))
            ) < len(candidates):
                distances = footrule_distance(
                    permutation, permutations[candidates], self.pivots
                )
                candidates = candidates[
                    distances
                    <= np.partition(distances, rerank_limit - 1)[rerank_limit - 1]
                ]
            # Unlike a matrix product, this gives identical rows identical scores, preserving ties.
            scores = (vectors[candidates] * vector).sum(axis=1)
            top_k = np.lexsort((ids[candidates], -scores))[: self.k]
            yield np.full(len(top_k), query_id), ids[candidates][top_k], scores[top_k]

    def _unpack(self, table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        permutations = (
            pc.list_flatten(table["permutation"]).to_numpy().reshape(-1, self.depth)
        )
        return (
            table["vec_id"].to_numpy(),
            _normalise_rows(table["embedding"], self.length),
            permutations,
        )


def _search_shards(
    routed_queries: DataFrame,
    postings: DataFrame,
    searcher: _ShardSearch,
    block_rows: int,
) -> DataFrame:
    """Search each shard that has queries, replicating its postings once per query block."""
    num_blocks = F.ceil(F.count("*") / block_rows).alias("blocks")
    block_counts, totals = stage_with_totals(
        routed_queries.groupBy("shelf").agg(num_blocks), tiles=F.sum("blocks")
    )
    num_tiles = totals["tiles"] or 1
    num_partitions = get_num_partitions(routed_queries.sparkSession, num_tiles)
    hashed_block = F.pmod(F.xxhash64("vec_id"), "blocks") + 1
    all_blocks = F.explode(F.sequence(F.lit(1), "blocks"))
    grouped_queries, grouped_postings = (
        join_lookup(df, block_counts, ["shelf"], max_rows=num_tiles)
        .select(*df.columns, block.alias("block"))
        .repartition(num_partitions, "shelf", "block")
        .groupBy("shelf", "block")
        for df, block in ((routed_queries, hashed_block), (postings, all_blocks))
    )
    return grouped_queries.cogroup(grouped_postings).applyInArrow(
        lambda block, shard: searcher.nearest(block, shard), _RESULT_SCHEMA
    )


def _count_postings_needed(
    entries: DataFrame, files: InvertedFiles, query_sample: DataFrame, k: int
) -> list[int]:
    """Count the postings a sampled query scans before the first file with each exact neighbour."""
    queries = query_sample.toArrow()
    ids = queries["vec_id"]
    vectors = _normalise_rows(queries["embedding"], files.pivots.shape[1])
    find_neighbours = partial(
        _find_exact_neighbours, query_ids=ids.to_numpy(), queries=vectors, k=k
    )
    candidates = entries.drop("permutation").mapInArrow(
        find_neighbours, f"{_RESULT_SCHEMA}, files array<int>"
    )
    neighbour_files = (
        _nearest(candidates, k)
        .groupBy("query_id")
        .agg(F.collect_list("files"))
        .collect()
    )
    vectors_by_id = dict(zip(ids.to_pylist(), vectors))
    return [
        num_postings
        for query_id, file_ids in neighbour_files
        for num_postings in files.read_before(vectors_by_id[query_id])[file_ids].min(
            axis=1
        )
    ]


def _find_exact_neighbours(
    batches: Iterator[pa.RecordBatch],
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["vec_id"].to_numpy()
        count = min(k + 1, len(batch))
        scores = queries @ _normalise_rows(batch["embedding"], queries.shape[1]).T
        top_indices = scores.argpartition(-count, axis=1)[:, -count:]
        query_idx, candidate_idx = (ids[top_indices] != query_ids[:, None]).nonzero()
        row_idx = top_indices[query_idx, candidate_idx]
        neighbours = pa.record_batch(
            [query_ids[query_idx], ids[row_idx], scores[query_idx, row_idx]],
            schema=_RESULT_ARROW_SCHEMA,
        )
        yield neighbours.append_column(
            "files", batch["files"].take(row_idx).cast(pa.list_(pa.int32()))
        )


def _nearest(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return candidates.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid rows. Single-precision vectors keep their type and are upcast only in tasks."""
    embedding = F.col("embedding")
    ((_, input_type),) = vectors.select(embedding).dtypes
    storage_type = input_type if input_type == "array<float>" else "array<double>"
    return vectors.select(
        F.col("vec_id").cast("long"), embedding.cast(storage_type)
    ).filter(
        F.col("vec_id").isNotNull()
        & F.forall(embedding, lambda value: F.abs(value) < math.inf)
        & F.exists(embedding, lambda value: value != 0)
    )


def _compute_permutations(
    vectors: DataFrame, pivots: np.ndarray, depth: int
) -> DataFrame:
    broadcast_pivots = vectors.sparkSession.sparkContext.broadcast(pivots)
    dim = pivots.shape[1]

    @F.arrow_udf("array<int>")
    def find_nearest_pivots(embeddings: pa.Array) -> pa.Array:
        rows = _normalise_rows(embeddings, dim)
        nearest = np.empty((len(rows), depth), np.int32)
        batch_size = math.ceil(_COSINES_PER_BATCH / len(broadcast_pivots.value))
        for start in range(0, len(rows), batch_size):
            neg_scores = -rows[start : start + batch_size] @ broadcast_pivots.value.T
            top_indices = neg_scores.argpartition(depth - 1)[:, :depth]
            order = np.take_along_axis(neg_scores, top_indices, 1).argsort()
            nearest[start : start + batch_size] = np.take_along_axis(
                top_indices, order, 1
            )
        return pa.FixedSizeListArray.from_arrays(nearest.ravel(), depth).cast(
            pa.list_(pa.int32())
        )

    permutation_type = "array<short>" if len(pivots) <= 2**15 else "array<int>"
    return (
        _filter_valid_vectors(vectors)
        .filter(F.size("embedding") == (dim if len(pivots) else 0))
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .withColumn(
            "permutation", find_nearest_pivots("embedding").cast(permutation_type)
        )
    )


def _normalise_rows(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    rows = pc.list_flatten(embeddings).to_numpy().reshape(-1, dim).astype(np.float64)
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring.
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))
