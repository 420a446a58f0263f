import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from limbwise.session import build_session
from limbwise.settings import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS, CHUNK_LEVELS
from tests.support.tables import write_edge_case_mission, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Create a local session in a time zone far from UTC to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g",
            # Tests write thousands of small files, so avoid creating a checksum file for each.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override session config for the duration of one test."""
    original_conf = {}

    def set_option(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_option
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def job_count(spark, request) -> Iterator[Callable[[], int]]:
    """Yield a function that counts the Spark jobs the test has started so far."""
    sc = spark.sparkContext
    sc.setJobGroup(request.node.nodeid, "")

    def count_jobs() -> int:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(request.node.nodeid))

    yield count_jobs
    sc.setLocalProperty("spark.jobGroup.id", None)


@pytest.fixture
def stage_total(spark, job_count, request) -> Callable[[str], int]:
    """Return a function that sums a metric, e.g. ``inputRecords``, over the test's stages."""
    tracker = spark.sparkContext.statusTracker()
    status_store = spark._jsc.sc().statusStore()

    def sum_metric(metric: str) -> int:
        job_count()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(request.node.nodeid))
        stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
        return sum(
            getattr(status_store.lastStageAttempt(stage_id), metric)()
            for stage_id in stage_ids
        )

    return sum_metric


@pytest.fixture
def tiny_limits(configure) -> None:
    """Lower the thresholds so small inputs exercise the code paths for large and skewed tables."""
    configure(MAX_GROUP_ROWS.key, 12)
    configure(MAX_BROADCAST_ROWS.key, 2)
    configure(CHUNK_LEVELS.key, 5)


@pytest.fixture(params=["default_limits", "tiny_limits"])
def any_limits(request) -> None:
    """Run a test against both the default and the large-table code paths."""
    if request.param == "tiny_limits":
        request.getfixturevalue("tiny_limits")


@pytest.fixture(scope="session")
def data_folder() -> Path:
    """Return the directory of realistic test tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def mission(data_folder) -> str:
    """Return the path to a realistic dataset of a few hundred profiles."""
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def awkward_mission(tmp_path_factory) -> str:
    return write_edge_case_mission(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_mission(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["mission", "awkward_mission", "empty_mission"])
def source(request) -> str:
    """Run a test against each dataset. The edge-case dataset uses the large-table code paths."""
    if request.param == "awkward_mission":
        request.getfixturevalue("tiny_limits")
    return request.getfixturevalue(request.param)
