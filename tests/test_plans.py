"""Plan checks: jobs stay in the JVM, avoid Cartesian products and prune columns."""

import os

import pytest

from ciwatch import jobs

FLAGSHIP = ["new_issues", "issue_details", "affected_platforms", "last_clean_pass", "last_pass_before",
            "recent_test_history", "status_changes", "classify_status_sequences", "build_issue_reports",
            "boot_issue_reports", "branch_status_reports", "status_backfill"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", FLAGSHIP)
def test_no_python_udf_or_cartesian(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert bad not in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = jobs.platform_daily_failures(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<id:string,start_time:timestamp,status:string,environment_misc:string>" in plan
