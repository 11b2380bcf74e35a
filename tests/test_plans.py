"""Physical plans of the read-only jobs: no quadratic joins, no Python evaluation, partitioned windows.

Windows without a partition key are allowed only where their input is bounded by design
(a top-n result, a per-type summary, a handful of report lines).
"""

import inspect
import json
import os

import pytest

from fleetcare.plans import alerts, readings
SMALL_UNPARTITIONED = {
    "latest_readings_topn",  # ranks the 10 rows of the top-n
    "severity_distribution",  # shares over one row per severity
    "optimization_opportunities",  # numbers a few code rows
}
FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def unpartitioned_windows(plan) -> list[str]:
    """Window operators of a physical plan that have no partition keys (they run in one task)."""
    found = []

    def walk(x):
        if isinstance(x, dict):
            if x.get("class", "").endswith(".WindowExec") and not x.get("partitionSpec"):
                found.append(x["class"])
            for v in x.values():
                walk(v)
        elif isinstance(x, list):
            for v in x:
                walk(v)

    walk(json.loads(plan.toJSON()))
    return found


def test_detector_sees_unpartitioned_window(spark):
    df = spark.range(10).selectExpr("id", "row_number() OVER (ORDER BY id) AS r")
    assert unpartitioned_windows(df._jdf.queryExecution().executedPlan())
    df = spark.range(10).selectExpr("id", "row_number() OVER (PARTITION BY id % 2 ORDER BY id) AS r")
    assert not unpartitioned_windows(df._jdf.queryExecution().executedPlan())
