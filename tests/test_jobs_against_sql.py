"""Tests that every built-in job matches its reference SQL query run in DuckDB."""

import pytest

from tests.jobs import jobs_with_sql
from tests.oracle import assert_tables_equal, run_sql
from tidemark.plans.runner import MODULES

UNSCALABLE_OPERATORS = "CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"


@pytest.mark.parametrize(("job", "statement"), jobs_with_sql(*MODULES))
@pytest.mark.parametrize("data", ["awkward", "small", "empty"])
def test_job_matches_reference_sql(job_pool, data_dirs, job, statement, data):
    result = job_pool.result(job, data)
    assert_tables_equal(result.rows, run_sql(data_dirs[data], statement))
    assert not [
        operator for operator in UNSCALABLE_OPERATORS if operator in result.plan
    ]
