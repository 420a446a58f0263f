"""Compare each job with its reference SQL, if any, on realistic, edge-case and empty input."""

import importlib
import importlib.util

import pytest

from limbwise.catalogue import Job, all_jobs
from tests.support.compare import assert_matches_sql


def get_reference_sql(job: Job) -> str | None:
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


JOBS_WITH_SQL = {
    name: job for name, job in all_jobs().items() if get_reference_sql(job)
}


@pytest.mark.parametrize("job", JOBS_WITH_SQL.values(), ids=JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, source, empty_mission, job):
    rows_compared = assert_matches_sql(
        job(spark, source), get_reference_sql(job), source
    )
    assert rows_compared or source == empty_mission
