"""Test that executors need only the third-party dependencies, not this package."""

import os
import subprocess
import sys
from pathlib import Path

import corpus_pipeline

DRIVER_SCRIPT = """
import importlib.util, sys

sys.path.insert(0, sys.argv[1])
import corpus_pipeline
from limbwise.catalogue import jobs_of
from limbwise.llm import queries
from limbwise.session import build_session

spark = build_session("local[2]", {"spark.sql.shuffle.partitions": "2"})
found = spark.sparkContext.parallelize(["limbwise"], 1).map(importlib.util.find_spec).collect()
assert found == [None], "the workers can import the package"
for job in [*jobs_of(queries).values(), corpus_pipeline.run]:
    assert job(spark, sys.argv[2]).collect(), job
"""


def test_corpus_jobs_run_without_package_on_executors(data_folder, tmp_path):
    root = Path(corpus_pipeline.__file__).parent
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [sys.executable, "-c", DRIVER_SCRIPT, root, data_folder / "sf0.001"]
    result = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, text=True
    )
    assert result.returncode == 0, result.stderr[-3000:]
