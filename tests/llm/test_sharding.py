import itertools
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from limbwise.llm.queries import hilbert_shards
from limbwise.llm.ranking import compute_quantile_buckets
from limbwise.llm.sharding import assign_shards, hilbert_index, write_shards
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
)


def assert_balanced_contiguous_shards(rows, num_shards):
    counts = Counter(row.shard for row in rows)
    sizes = [counts[shard] for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    ordered = sorted(rows, key=lambda row: (row.shard, row.slot))
    assert [row.slot for row in ordered] == [
        slot for size in sizes for slot in range(size)
    ]
    assert [row.curve_index for row in ordered] == sorted(
        row.curve_index for row in rows
    )


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 4), (3, 3), (4, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[index.argsort()], axis=0)).sum(axis=1) == 1).all()


def reference_shard_assignments(
    corpus: str, num_shards: int
) -> dict[int, tuple[int, int, int]]:
    """Return the expected Hilbert index, shard and slot for each document ID."""
    docs = pd.read_parquet(f"{corpus}/documents.parquet")
    docs["size"] = docs.text.str.encode("utf-8").str.len()
    midranks = docs[["lang", "source", "size"]].rank() - 0.5
    cells = (midranks * 256 // midranks.count()).fillna(0)
    docs["curve"] = hilbert_index(cells.to_numpy().T, 8)
    docs = docs.sort_values(["curve", "doc_id"], ignore_index=True)
    docs["shard"] = docs.index * num_shards // len(docs)
    return dict(
        zip(docs.doc_id, zip(docs.curve, docs.shard, docs.groupby("shard").cumcount()))
    )


def test_job_matches_reference_for_every_document(spark, corpus, corpus_texts):
    rows = hilbert_shards(spark, corpus).collect()
    assert_balanced_contiguous_shards(rows, 16)
    assignments = {row.doc_id: (row.curve_index, row.shard, row.slot) for row in rows}
    assert assignments == reference_shard_assignments(corpus, 16)
    encoded = {doc_id: text.encode() for doc_id, text in corpus_texts.items()}
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded.items()
    }


def test_written_shards_allow_data_skipping_on_either_dimension(spark, tmp_path):
    grid = spark.range(1024).selectExpr(
        "id AS doc_id", "id % 32 AS x", "exp(id div 32) AS y"
    )
    write_shards(assign_shards(grid, ["x", "y"], 16), str(tmp_path / "shards"))
    for shard in range(16):
        table = pq.read_table(tmp_path / "shards" / f"shard={shard}")
        assert len(table["x"].unique()) == len(table["y"].unique()) == 8


def test_shards_are_balanced_with_edge_case_rows_and_skew(spark):
    docs = documents(spark, [*make_edge_case_documents(), *[(9, "same")] * 50])
    rows = assign_shards(
        docs, [F.length("text"), F.lit(None).cast("date")], 7
    ).collect()
    assert len(rows) == 61
    assert_balanced_contiguous_shards(rows, 7)
    assert_columns_preserved(rows, "shard")


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    rows = assign_shards(
        documents(spark, make_edge_case_documents()[:count]), ["text"], 16
    ).collect()
    assert len(rows) == count
    assert_balanced_contiguous_shards(rows, 16)


def test_quantile_buckets_keep_equal_values_together(spark):
    df = spark.range(100).select(F.greatest("id", F.lit(49)).alias("x"))
    buckets = compute_quantile_buckets(df, F.col("x"), 4).collect()
    assert [tuple(bucket) for bucket in buckets] == [(1, 49), (2, 50), (3, 75)]
