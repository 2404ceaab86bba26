"""Sketch-based spread estimates stay within their error bound of the exact counts."""

import os

from pyspark.sql import functions as F

from ciwatch.operators import impact
from ciwatch.operators.lineage import incident_lineage
from ciwatch.sources.results import ResultTables


def test_estimates_close_to_exact(spark, data_dir):
    tables = ResultTables.read(spark, os.path.join(data_dir, "sf0.1"))
    lin = incident_lineage(tables.incidents, tables.tests, tables.builds, tables.checkouts)
    exact = lin.groupBy("issue_id").agg(
        F.countDistinct("incident_id").alias("incidents_x"), F.countDistinct(F.when(F.col("kind") == "test", F.col("test_id"))).alias("tests_x"),
        F.countDistinct(F.when(F.col("kind") == "test", F.col("platform"))).alias("platforms_x"),
        F.countDistinct("git_commit_hash").alias("commits_x"))
    rows = impact.approx_issue_spread(tables).join(exact, "issue_id").collect()
    errors = []
    for r in rows:
        assert r["incidents"] == r["incidents_x"]
        for est, ex in (("tests_est", "tests_x"), ("platforms_est", "platforms_x"), ("commits_est", "commits_x")):
            errors.append(abs(r[est] - r[ex]) / max(r[ex], 1))
    assert max(errors) <= 0.20
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
