import pandas as pd

from limbwise.llm.__main__ import main


def test_cli_runs_corpus_job_with_options(
    spark, corpus, corpus_texts, tmp_path, capsys
):
    main(["hilbert_shards", corpus, "--shards", "3", "--save", f"{tmp_path}/shards"])

    output_df = pd.read_parquet(tmp_path / "shards")
    assert sorted(output_df.doc_id) == sorted(corpus_texts) and set(
        output_df.shard
    ) == {0, 1, 2}
    assert "curve_index" in capsys.readouterr().out
