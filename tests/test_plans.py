"""Every job's physical plan avoids cartesian products and row-at-a-time Python UDFs."""

from __future__ import annotations

import os

import pytest

from reelrank.__main__ import jobs

JOBS = jobs()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_cartesian_or_row_udf(spark, name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    df = JOBS[name](spark, root)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
