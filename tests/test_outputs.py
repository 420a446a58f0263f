"""Test that outputs are plain directories that expose only the latest run to any reader."""

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from limbwise.plans.archive import consolidate_release
from limbwise.plans.exchange import export_samples_csv
from limbwise.storage.outputs import publish
from tests.support.compare import assert_same_rows


def test_csv_export_is_idempotent(spark, awkward_mission, tmp_path):
    for _ in range(2):
        exported = export_samples_csv(spark, awkward_mission, output=f"{tmp_path}/csv")
    files = list((tmp_path / "csv").rglob("*.csv"))
    assert len(pd.concat(map(pd.read_csv, files))) == exported.count()
    assert {file.parent for file in files} == {tmp_path / "csv"}


def test_consolidation_is_idempotent(spark, awkward_mission, tmp_path):
    for _ in range(2):
        samples = consolidate_release(spark, awkward_mission, output=str(tmp_path))
    assert_same_rows(spark.read.parquet(f"{tmp_path}/samples"), samples)
    assert len(pd.read_parquet(tmp_path / "samples")) == samples.count()


def test_rerun_drops_stale_partitions_and_archives_previous_version(spark, tmp_path):
    for part in "ab":
        df = spark.range(2).withColumn("part", F.lit(part))
        publish(df, f"{tmp_path}/out", partition_by=["part"])
    assert set(pd.read_parquet(tmp_path / "out").part) == {"b"}
    (previous_version,) = (tmp_path / "_out.versions").iterdir()
    assert set(pd.read_parquet(previous_version).part) == {"a"}


def test_failed_rerun_preserves_previous_output(spark, tmp_path):
    publish(spark.range(2), f"{tmp_path}/out")
    with pytest.raises(PySparkException):
        publish(
            spark.range(9).where(F.assert_true(F.col("id") < 8).isNull()),
            f"{tmp_path}/out",
        )
    assert sorted(pd.read_parquet(tmp_path / "out").id) == [0, 1]


def test_publish_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    with pytest.raises(FileExistsError):
        publish(spark.range(1), str(tmp_path))
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]
