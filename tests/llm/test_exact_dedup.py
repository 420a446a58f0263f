import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from limbwise.llm.exact_dedup import (
    drop_exact_duplicates,
    find_heavy_hitters,
    mark_exact_duplicates,
    misra_gries,
)
from limbwise.llm.queries import find_exact_duplicates
from limbwise.llm.queries_sql import EXACT_DUPLICATES
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
)
from tests.support.compare import assert_matches_sql


def test_exact_dedup_job_matches_sql(spark, corpus):
    assert (
        assert_matches_sql(
            find_exact_duplicates(spark, corpus), EXACT_DUPLICATES, corpus
        )
        > 0
    )


def test_misra_gries_respects_size_and_error_bounds():
    stream = [
        b"%d" % int(random.Random(seed).paretovariate(0.7)) for seed in range(3000)
    ]
    batches = pa.table({"digest": stream}).to_batches(max_chunksize=170)
    summary = dict(
        zip(*pa.Table.from_batches(misra_gries(batches, 9)).to_pydict().values())
    )
    assert len(summary) <= 9
    for digest, count in Counter(stream).items():
        assert count - len(stream) / 10 <= summary.get(digest, 0) <= count


def test_only_verified_frequent_digests_are_heavy_hitters(spark):
    digest = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    digests_df = spark.range(300).select("id", "id", digest.cast("binary"))
    digests_df = digests_df.toDF("doc_id", "serial", "digest")
    (heavy_hitter,) = find_heavy_hitters(digests_df, 5).collect()
    assert (
        heavy_hitter.digest,
        heavy_hitter.winner.doc_id,
        heavy_hitter.group_size,
    ) == (b"hot", 297, 100)


@pytest.mark.parametrize("counters", [2, 4096])
def test_keeps_one_row_per_text_on_broadcast_and_shuffle_paths(spark, counters):
    rows = [
        *make_edge_case_documents(),
        *[(index // 2, "hot") for index in range(40)],
        (None, "hot"),
    ]
    ids_by_text = {}
    for doc_id, text in rows:
        ids_by_text.setdefault(text or "", []).append(doc_id)
    max_id_by_text = {
        text: max(set(ids) - {None}, default=None) for text, ids in ids_by_text.items()
    }

    marked_rows = mark_exact_duplicates(
        documents(spark, rows), counters=counters
    ).collect()
    assert Counter(
        (row.doc_id, row.keep_id, row.group_size) for row in marked_rows
    ) == Counter(
        (doc_id, max_id_by_text[text or ""], len(ids_by_text[text or ""]))
        for doc_id, text in rows
    )
    assert Counter(row.doc_id for row in marked_rows if row.kept) == Counter(
        max_id_by_text.values()
    )

    deduped_rows = drop_exact_duplicates(
        documents(spark, rows), counters=counters
    ).collect()
    assert Counter((row.text or "", row.doc_id) for row in deduped_rows) == Counter(
        max_id_by_text.items()
    )
    assert_columns_preserved(deduped_rows)


def test_empty_corpus_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        mark_exact_duplicates(empty_df).collect()
        == drop_exact_duplicates(empty_df).collect()
        == []
    )
