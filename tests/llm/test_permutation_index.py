import logging
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from limbwise.llm.permutation_index import (
    InvertedFiles,
    PermutationIndex,
    footrule_distance,
)
from limbwise.llm.queries import find_nearest_embeddings


def make_vectors_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    conflicting_columns = [
        "permutation",
        "files",
        "shelf",
        "block",
        "score",
        "rank",
        "length",
        "count",
    ]
    return spark.createDataFrame(table).withColumns(
        dict.fromkeys(conflicting_columns, F.lit("mine"))
    )


def compute_recall(result_df, matrix, queries, k=5):
    """Validate each score and rank, then return recall@k against exact cosine neighbours."""
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    results_by_query = (
        result_df.toArrow().to_pandas().sort_values("rank").groupby("query_id")
    )
    hits = 0
    assert sorted(results_by_query.groups) == list(queries)
    for query_id, rows in results_by_query:
        similarities = unit_vectors @ unit_vectors[query_id]
        similarities[query_id] = -2
        assert (
            rows["rank"].tolist() == list(range(1, k + 1))
            and rows.score.is_monotonic_decreasing
        )
        assert rows.score.to_numpy() == pytest.approx(
            similarities[rows.vec_id], abs=1e-12
        )
        hits += len(set(rows.vec_id) & set(np.argsort(-similarities)[:k]))
    return hits / (k * len(queries))


def test_footrule_distance_sums_absolute_rank_differences():
    rng = np.random.default_rng(0)
    permutations = np.array([rng.permutation(30)[:6] for _ in range(50)])
    ranks = np.full((50, 30), 6)
    np.put_along_axis(ranks, permutations, np.arange(6), axis=1)
    distances = footrule_distance(permutations[0], permutations, 30)
    assert distances.tolist() == np.abs(ranks - ranks[0]).sum(axis=1).tolist()


def test_nearest_embeddings_job_recall(spark, data_folder):
    table = pd.read_parquet(data_folder / "sf0.1" / "embeddings.parquet").sort_values(
        "vec_id"
    )
    result_df = find_nearest_embeddings(spark, str(data_folder / "sf0.1"))
    assert (
        compute_recall(
            result_df, np.stack(table.embedding).astype(float), range(0, len(table), 50)
        )
        > 0.95
    )


def test_recall_across_shards_and_blocks(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(12_000, 64)) * rng.lognormal(size=(12_000, 1))
    vectors_df = make_vectors_df(spark, enumerate(matrix))
    result_df = PermutationIndex.build(vectors_df).search(
        vectors_df.where("vec_id % 100 = 0"), 5, block_rows=50
    )
    assert compute_recall(result_df, matrix, range(0, 12_000, 100)) > 0.9


def test_results_are_independent_of_block_size(spark):
    vectors_df = make_vectors_df(
        spark, enumerate(np.random.default_rng(2).normal(size=(6000, 16)))
    )
    index = PermutationIndex.build(vectors_df, pivots=64, depth=8)
    queries = vectors_df.where("vec_id < 30")
    small_block_results = index.search(
        queries, 2, shelf_rows=2000, block_rows=8
    ).collect()
    assert len(small_block_results) == 60
    assert sorted(small_block_results) == sorted(
        index.search(queries, 2, shelf_rows=2000).collect()
    )


def test_route_includes_nearest_files_and_all_shards_of_oversized_file():
    inverted_files = InvertedFiles(np.eye(4), np.array([3, 25, 0, 9]), shelf_rows=10)
    vector = np.array([0.5, 0.4, 0.7, 0.1])
    assert inverted_files.read_before(vector).tolist() == [0, 3, 0, 28]
    for budget, expected in [(2, [(0, [0])]), (3, [(0, [0, 1]), (1, [1]), (2, [1])])]:
        assert [
            (shard, file_ids.tolist())
            for shard, file_ids in inverted_files.route(vector, budget)
        ] == expected


def test_search_on_clustered_vectors_scans_small_fraction_of_postings(spark, caplog):
    rng = np.random.default_rng(3)
    matrix = (
        rng.normal(size=(200, 32)).repeat(40, axis=0) + rng.normal(size=(8000, 32)) / 3
    )
    vectors_df = make_vectors_df(spark, enumerate(matrix))
    with caplog.at_level(logging.INFO, "limbwise"):
        queries = vectors_df.where("vec_id % 50 = 0")
        result_df = PermutationIndex.build(vectors_df).search(
            queries, 5, rerank=100, trial_queries=40
        )
    scanned_postings, total_postings = caplog.records[-1].args
    assert scanned_postings < total_postings / 100
    assert compute_recall(result_df, matrix, range(0, 8000, 50)) > 0.9


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [1.0] * 3,
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [1e300, 1e300]),
        (3, [-1e-300, 0.0]),
        (3, [-1e-300, 0.0]),
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    result_df = PermutationIndex.build(vectors_df).search(
        vectors_df.where("vec_id NOT IN (2, 3)"), 5
    )
    assert sorted(result_df.collect()) == [
        (1, 1, 2, pytest.approx(0.5**0.5)),
        (1, 2, 3, -1.0),
    ]


def test_ties_among_duplicate_vectors_are_broken_by_smallest_id(spark):
    vectors_df = make_vectors_df(
        spark, [(n, [0.3, 0.7, n % 3 * n]) for n in range(3000)]
    )
    result_df = PermutationIndex.build(vectors_df).search(
        vectors_df.where("vec_id = 6"), 4, shelf_rows=2000
    )
    assert [row.vec_id for row in result_df.orderBy("rank").collect()] == [0, 3, 9, 12]


def test_empty_index_returns_no_rows(spark):
    empty_df = make_vectors_df(spark, [])
    assert (
        PermutationIndex.build(empty_df)
        .search(make_vectors_df(spark, [(1, [1.0])]), 5)
        .collect()
        == []
    )
