"""Properties: answers do not depend on row order or partitioning, and issues do not affect each other."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ciwatch.operators import impact, issues, status
from ciwatch.plans import issue_reports
from ciwatch.sources.config import read_watchlist
from ciwatch.sources.results import ResultTables
from ciwatch.options import RunOptions
from tests.tables import AS_OF

OPTS = RunOptions(as_of=AS_OF)
HOT_ISSUE = "ci:7f3e00c0ffee0000hot"


def _rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def _reshuffled(tables: ResultTables, parts: int, seed: int) -> ResultTables:
    return ResultTables(**{
        name: getattr(tables, name).orderBy(F.rand(seed)).repartition(parts)
        for name in ("checkouts", "builds", "tests", "incidents", "issues")
    })


JOBS = {
    "issue_details": lambda t, spark, folder: issues.issue_details(t),
    "affected_platforms": lambda t, spark, folder: impact.affected_platforms(t.incidents, t.tests, OPTS),
    "last_clean_pass": lambda t, spark, folder: impact.last_clean_pass(t, OPTS),
    "recent_pass_candidates": lambda t, spark, folder: impact.recent_pass_candidates(t, OPTS),
    "status_series": lambda t, spark, folder: status.status_series(status.recent_test_history(
        t, status.settled_checkouts(read_watchlist(spark, folder), t.checkouts, OPTS), OPTS)),
    "classify_status_sequences": lambda t, spark, folder: status.classify_status_sequences(t),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_row_order_and_partitions_do_not_matter(spark, data_dir, name):
    folder = os.path.join(data_dir, "odd")
    base = ResultTables.read(spark, folder)
    want = _rows(JOBS[name](base, spark, folder))
    for parts, seed in ((1, 7), (13, 11)):
        assert _rows(JOBS[name](_reshuffled(base, parts, seed), spark, folder)) == want


def _only_issue(tables: ResultTables, issue_id: str) -> ResultTables:
    return ResultTables(tables.checkouts, tables.builds, tables.tests,
                        tables.incidents.filter(F.col("issue_id") == issue_id),
                        tables.issues.filter(F.col("id") == issue_id))


def test_each_issue_alone_gives_its_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    tables = ResultTables.read(spark, folder)
    sample = [HOT_ISSUE] + [r["id"] for r in tables.issues.select("id").distinct().orderBy("id").limit(4).collect()]
    whole = {
        "platforms": impact.platform_pass_status(tables, OPTS),
        "builds": impact.affected_builds(tables.incidents, tables.builds),
        "kinds": issue_reports.all_issue_reports(tables),
    }
    for issue_id in sample:
        alone = _only_issue(tables, issue_id)
        parts = {
            "platforms": impact.platform_pass_status(alone, OPTS),
            "builds": impact.affected_builds(alone.incidents, alone.builds),
            "kinds": issue_reports.all_issue_reports(alone),
        }
        for key, df in parts.items():
            assert _rows(df) == _rows(whole[key].filter(F.col("issue_id") == issue_id)), (key, issue_id)
