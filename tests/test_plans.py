"""Plan checks: reports stay in JVM expressions and never pair rows without a key."""

from __future__ import annotations

import os

import pytest

from appmetrics.plans import reports

CHECKED = ["launch_facts", "app_daily_kpis", "version_daily_kpis", "hourly_kpis", "daily_cohort_retention",
           "monthly_channel_active_users", "page_transitions", "launch_frequency", "location_breakdown"]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct"]


@pytest.mark.parametrize("name", CHECKED)
def test_no_python_udf_or_cartesian_product(spark, data_dir, name):
    df = getattr(reports, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = [op for op in FORBIDDEN if op in plan]
    assert not found, f"{name} plan has {found}"


def test_feed_scans_prune_columns(spark, data_dir):
    df = reports.location_breakdown(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "stacktrace" not in plan and "session_id" not in plan.split("ReadSchema")[-1]
