"""Test that every job handles empty tables and avoids Cartesian products, nested loop joins and row-at-a-time UDFs."""

import re

import pytest

from tests.support import RUNNABLE_JOBS, get_final_plan, started_jobs, write_tables

SUMMARY_ROW_COUNTS = {
    "reconciliation_report": 1,
    "org_sheet_check": 1,
    "user_key_audit": 4,
    "column_diff": 18,
}


@pytest.fixture(scope="module")
def runs(request, spark, tmp_path_factory):
    with started_jobs(
        request, spark, write_tables(tmp_path_factory.mktemp("empty"))
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", RUNNABLE_JOBS)
def test_job_handles_empty_tables_and_plan_avoids_slow_operators(runs, name):
    result_df, rows = runs[name].result()
    assert len(rows) == SUMMARY_ROW_COUNTS.get(name, 0)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        get_final_plan(result_df),
    )
