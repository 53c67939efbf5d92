"""Test that every job with reference SQL returns the same rows as that SQL does in DuckDB."""

import pytest

from musterbook.jobs import JOBS, get_reference_sql
from tests.support import assert_same_rows, query_duckdb, started_jobs


@pytest.fixture(
    scope="module", params=["sample_dir", "awkward_dir"], ids=["sample", "awkward"]
)
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def runs(request, spark, data_dir):
    with started_jobs(request, spark, data_dir) as futures:
        yield futures


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_reference_sql(job)]
)
def test_job_matches_reference_sql(runs, data_dir, name):
    result_df, rows = runs[name].result()
    expected = query_duckdb(data_dir, get_reference_sql(JOBS[name]))
    assert result_df.columns == list(expected[0])
    assert_same_rows(rows, expected)
