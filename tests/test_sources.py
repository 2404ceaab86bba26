"""Readers: declared types with extra columns kept."""

import os

from ciwatch.plans.load import load_results
from ciwatch.sources.results import RESULT_SCHEMAS, ResultTables, read_relation


def test_unparsable_timestamp_is_quarantined_and_extras_pass(spark, scratch):
    folder = os.path.join(scratch, "extract")
    rows = [("c1", "2026-11-30 10:00:00", "ci", "t", "u", "b", "h", "n", "x1"),
            ("c2", "not a time", "ci", "t", "u", "b", "h", "n", "x2")]
    spark.createDataFrame(rows, "id string, _timestamp string, origin string, tree_name string, "
                          "git_repository_url string, git_repository_branch string, git_commit_hash string, "
                          "git_commit_name string, extra string").write.parquet(f"{folder}/checkouts.parquet")
    checkouts = read_relation(spark, folder, "checkouts")
    assert checkouts.schema["_timestamp"].dataType.typeName() == "timestamp"
    assert "extra" in checkouts.columns
    tables = ResultTables(checkouts=checkouts, **{
        n: spark.createDataFrame([], s) for n, s in RESULT_SCHEMAS.items() if n != "checkouts"})
    counts = {(r["relation"], r["outcome"]): r["row_count"]
              for r in load_results(spark, tables, os.path.join(scratch, "out")).collect()}
    assert counts[("checkouts", "clean")] == 1 and counts[("checkouts", "quarantined")] == 1
    reasons = [r["reason"] for r in spark.read.parquet(os.path.join(scratch, "out", "quarantine", "checkouts")).collect()]
    assert reasons == ["missing__timestamp"]
