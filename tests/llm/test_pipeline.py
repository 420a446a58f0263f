import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from limbwise.llm.pii_patterns import pattern_spans
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
)


def test_pipeline_applies_all_stages_and_retains_clean_documents(
    spark, corpus, tmp_path
):
    labels_df = pd.read_parquet(f"{corpus}/labels.parquet")
    raw = pd.read_parquet(f"{corpus}/documents.parquet")
    near_duplicates = raw.head(50).assign(
        doc_id=lambda d: d.doc_id + 10**6, text=lambda d: " " + d.text
    )
    pd.concat([raw, near_duplicates]).to_parquet(
        tmp_path / "documents.parquet", index=False
    )
    labels_df.to_parquet(tmp_path / "labels.parquet")

    pieces = (
        corpus_pipeline.run(spark, str(tmp_path), output=str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    raw = raw.set_index("doc_id")
    filtered, exact_deduped, near_deduped, redacted = (
        pd.read_parquet(tmp_path / name).set_index("doc_id").sort_index()
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert all(
        df.dtypes.equals(raw.dtypes)
        for df in (filtered, exact_deduped, near_deduped, redacted)
    )

    retention_rates = (
        labels_df.doc_id.isin(filtered.index).groupby(labels_df.quality).mean()
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.05
    assert exact_deduped.index.equals(
        filtered.drop_duplicates("text", keep="last").index
    )
    assert set(near_deduped.index) < set(exact_deduped.index) and len(
        near_deduped
    ) > 0.9 * len(exact_deduped)
    assert (
        near_duplicates.doc_id.isin(exact_deduped.index).any()
        and near_deduped.index.max() < 10**6
    )

    assert redacted.index.equals(near_deduped.index)
    has_pii = near_deduped.text.map(pattern_spans).map(bool)
    is_changed = redacted.text != near_deduped.text
    assert (
        has_pii.any()
        and is_changed[has_pii].all()
        and is_changed[~has_pii].mean() < 0.003
    )
    assert not redacted.text.map(pattern_spans).map(bool).any()
    assert (redacted.n_chars == redacted.text.str.len())[is_changed].all()

    assert set(pieces.doc_id) == set(redacted.index)
    assert (pieces.ids.map(len) == 4 * pieces.length).all()


@pytest.mark.parametrize(
    ("rows", "survivors"), [(make_edge_case_documents(), 7), ([], 0)]
)
def test_pipeline_handles_edge_case_and_empty_corpora(spark, tmp_path, rows, survivors):
    pq.write_table(documents(spark, rows).toArrow(), tmp_path / "documents.parquet")
    invalid_labels = pa.table({"doc_id": [4, None], "quality": [None, 1]})
    pq.write_table(invalid_labels, tmp_path / "labels.parquet")
    pieces_df = corpus_pipeline.run(spark, str(tmp_path), output=str(tmp_path / "out"))
    assert pieces_df.where("start = 0").count() == survivors
    if survivors:
        assert_columns_preserved(
            spark.read.parquet(str(tmp_path / "out" / "pii")).collect()
        )


def test_failed_run_resumes_after_last_completed_stage(
    spark, data_folder, tmp_path, monkeypatch
):
    executed_stages = []

    def make_stage(name: str):
        def apply_stage(spark, docs, sf_dir):
            executed_stages.append(name)
            return docs.where(F.assert_true(F.lit(len(executed_stages) != 2)).isNull())

        return name, apply_stage

    monkeypatch.setattr(corpus_pipeline, "STAGES", [make_stage(name) for name in "abc"])
    small_source, large_source = (
        str(data_folder / name) for name in ("sf0.001", "sf0.01")
    )
    with pytest.raises(PySparkException):
        corpus_pipeline.run(spark, small_source, output=str(tmp_path))
    for source in (small_source, small_source, large_source):
        result_df = corpus_pipeline.run(spark, source, output=str(tmp_path))
        assert result_df.count() == len(pd.read_parquet(f"{source}/documents.parquet"))
    assert "".join(executed_stages) == "ab" + "bc" + "abc"
