"""More hand-written cases: contexts, last passes, anchors, origins and report text."""

import os
from dataclasses import replace

from ciwatch.operators import impact, issues, status, triage
from ciwatch.operators.filters import boot_filter
from ciwatch.operators.reports import render_digest
from ciwatch.options import RunOptions
from ciwatch.plans import branch_reports, issue_reports
from ciwatch.sources.config import read_recipients, read_watchlist
from ciwatch.sources.results import ResultTables
from tests.tables import AS_OF, ago, build, checkout, incident, issue, run_row, tables

OPTS = RunOptions(as_of=AS_OF)
WATCH_DDL = "name string, giturl string, branch string, path string"
RECIPIENTS_DDL = "tree_name string, addresses array<string>"


def test_non_boot_test_incident_has_context_only_in_details(spark):
    t = tables(spark, checkouts=[checkout("c1", ago(days=2))], builds=[build("b1", "c1", ago(days=2))],
               tests=[run_row("t1", "b1", ago(days=2), path="suite.case")], issues=[issue("i1", 1, ago(days=1))],
               incidents=[incident("n1", "i1", ago(days=1), test_id="t1")])
    new = issues.new_issues(t, OPTS).collect()
    details = issues.issue_details(t).collect()
    assert [r["context_kind"] for r in new] == [None]
    assert [(r["context_kind"], r["tree_name"]) for r in details] == [("boot", "t1")]
    assert impact.affected_platforms(t.incidents, t.tests, OPTS).count() == 0


def test_issue_stamped_after_as_of_is_new(spark):
    t = tables(spark, issues=[issue("i1", 1, AS_OF.replace(hour=5))])
    assert [r["id"] for r in issues.new_issues(t, OPTS).collect()] == ["i1"]


def test_passes_around_onset(spark):
    # Clean passes before, at and after the onset, built in that order.
    co = [checkout("cf", ago(days=6), hash_="bad"), checkout("c1", ago(days=5), hash_="g1"),
          checkout("c2", ago(days=4), hash_="g2"), checkout("c3", ago(days=3), hash_="g3")]
    bu = [build("bf", "cf", ago(days=6), start=ago(days=6)), build("b1", "c1", ago(days=5), start=ago(days=5)),
          build("b2", "c2", ago(days=4), start=ago(days=4)), build("b3", "c3", ago(days=3), start=ago(days=3))]
    onset = ago(days=4)
    te = [run_row("tf", "bf", onset, status="FAIL"), run_row("p1", "b1", ago(days=5)), run_row("p2", "b2", onset),
          run_row("p3", "b3", ago(days=3))]
    t = tables(spark, checkouts=co, builds=bu, tests=te, issues=[issue("A", 1, onset)],
               incidents=[incident("n1", "A", onset, test_id="tf")])
    assert [r["test_id"] for r in impact.last_pass_before(t, OPTS).collect()] == ["p1"]
    assert [r["test_id"] for r in impact.last_clean_pass(t, OPTS).collect()] == ["p3"]


def test_other_origin_pass_counts_only_for_clean_pass(spark):
    co = [checkout("cf", ago(days=3), hash_="bad"), checkout("c1", ago(days=4), hash_="g1")]
    bu = [build("bf", "cf", ago(days=3)), build("b1", "c1", ago(days=4))]
    te = [run_row("tf", "bf", ago(days=3), status="FAIL"), run_row("p1", "b1", ago(days=4), origin="lab")]
    t = tables(spark, checkouts=co, builds=bu, tests=te, issues=[issue("A", 1, ago(days=3))],
               incidents=[incident("n1", "A", ago(days=3), test_id="tf")])
    assert impact.last_pass_before(t, OPTS).count() == 0
    assert [r["test_id"] for r in impact.last_clean_pass(t, OPTS).collect()] == ["p1"]


def test_platform_that_never_passed_keeps_null_last_pass(spark):
    co = [checkout("cf", ago(days=3))]
    bu = [build("bf", "cf", ago(days=3))]
    te = [run_row("tf", "bf", ago(days=3), status="FAIL")]
    t = tables(spark, checkouts=co, builds=bu, tests=te, issues=[issue("A", 1, ago(days=3))],
               incidents=[incident("n1", "A", ago(days=3), test_id="tf")])
    rows = impact.platform_pass_status(t, OPTS).collect()
    assert [(r["platform"], r["last_pass"], r["last_pass_id"]) for r in rows] == [("board-a", None, None)]
    recipients = spark.createDataFrame([], RECIPIENTS_DDL)
    report = issue_reports.boot_issue_reports(t, recipients, OPTS).collect()
    assert len(report) == 1 and report[0]["never_passed"] == 1 and "none found" in report[0]["body"]


def test_recheckout_of_anchor_commit_repeats_older_runs(spark):
    co = [checkout("c0", ago(days=2), hash_="h0"), checkout("ca", ago(hours=10), hash_="anchor"),
          checkout("cx", ago(hours=8), hash_="anchor", tree="other", url="https://git.example.org/b.git")]
    bu = [build("b0", "c0", ago(days=2)), build("ba", "ca", ago(hours=10))]
    te = [run_row("t0", "b0", ago(days=2)), run_row("ta", "ba", ago(hours=9))]
    t = tables(spark, checkouts=co, builds=bu, tests=te)
    watch = spark.createDataFrame([("w", "https://git.example.org/a.git", "main", None)], WATCH_DDL)
    settled = status.settled_checkouts(watch, t.checkouts, OPTS)
    runs = [r["test_id"] for r in status.history_before_anchor(t, settled, OPTS).collect()]
    assert sorted(runs) == ["t0", "t0", "ta"]
    dedup = replace(OPTS, dedupe_anchor=True)
    runs = [r["test_id"] for r in status.history_before_anchor(t, settled, dedup).collect()]
    assert sorted(runs) == ["t0", "ta"]


def test_report_text_survives_null_fields(spark):
    co = [checkout("c1", ago(days=2), tree=None)]
    bu = [build("b1", "c1", ago(days=2), config=None)]
    t = tables(spark, checkouts=co, builds=bu, issues=[issue("A", 1, ago(days=1), comment=None, misc=None)],
               incidents=[incident("n1", "A", ago(days=1), build_id="b1")])
    rows = issue_reports.build_issue_reports(t, spark.createDataFrame([], RECIPIENTS_DDL), OPTS).collect()
    assert len(rows) == 1 and rows[0]["body"] is not None and "unknown" in rows[0]["body"]
    assert rows[0]["has_excerpt"] is False and "From the log" not in rows[0]["body"]


def test_excerpt_appears_when_present(spark):
    misc = '{"logspec":{"error":{"log_excerpt":"line one\\nline two"}}}'
    co = [checkout("c1", ago(days=2))]
    bu = [build("b1", "c1", ago(days=2))]
    t = tables(spark, checkouts=co, builds=bu, issues=[issue("A", 1, ago(days=1), misc=misc)],
               incidents=[incident("n1", "A", ago(days=1), build_id="b1")])
    row = issue_reports.build_issue_reports(t, spark.createDataFrame([], RECIPIENTS_DDL), OPTS).first()
    assert row["has_excerpt"] and "line one\nline two" in row["body"]


def test_steady_branch_still_gets_a_summary(spark):
    co = [checkout("c0", ago(days=2), hash_="h0"), checkout("ca", ago(hours=10), hash_="anchor")]
    bu = [build("b0", "c0", ago(days=2))]
    te = [run_row("t0", "b0", ago(days=2)), run_row("t1", "b0", ago(days=2, minutes=5))]
    t = tables(spark, checkouts=co, builds=bu, tests=te)
    watch = spark.createDataFrame([("w", "https://git.example.org/a.git", "main", None)], WATCH_DDL)
    recipients = spark.createDataFrame([("t1", ["dev@example.org"])], RECIPIENTS_DDL)
    rows = branch_reports.branch_status_reports(t, watch, recipients, OPTS).collect()
    assert len(rows) == 1
    row = rows[0]
    assert row["has_changes"] is False and row["recipients"] == "dev@example.org"
    assert "No regressions found." in row["body"] and "No unstable found." in row["body"]


def test_two_versions_keep_higher_versions_json(spark):
    t = tables(spark, issues=[issue("A", 1, ago(days=9), misc='{"a":1}'), issue("A", 2, ago(days=8), misc='{"b": 2}'),
                              issue("A", 2, ago(days=8), misc='{"b": 2}')])
    rows = issues.latest_issue_version(t.issues).collect()
    assert [(r["version"], r["misc"]) for r in rows] == [(2, '{"b": 2}')]


def test_boot_filter_is_exact(spark):
    df = spark.createDataFrame([("boot",), ("boot.nfs",), ("boot.other",), ("Boot",), ("boot ",)], "path string")
    assert [r["path"] for r in boot_filter(df, "path", OPTS.boot_paths).collect()] == ["boot", "boot.nfs"]


def test_digest_orders_build_before_boot(spark):
    digest = spark.createDataFrame([
        ("i1", "boot", 1, ago(days=1), "c1", "t", "h", 1, "d1"), ("i2", "build", 1, ago(days=2), None, "t", "h", 2, "d2"),
        ("i3", "build", 1, ago(days=1), "c3", "t", "h", 3, "d3")],
        "issue_id string, type string, version int, first_seen timestamp, comment string, tree_name string, "
        "git_commit_hash string, incident_count long, dashboard string")
    row = render_digest(digest, OPTS).first()
    body = row["body"]
    assert (row["build_count"], row["boot_count"]) == (2, 1)
    assert body.index("i3, ") < body.index("i2, ") < body.index("i1, ")
    assert "\n  unknown\n" in body
    empty = render_digest(digest.limit(0), OPTS)
    assert empty.count() == 0


def test_every_section_has_text_on_every_branch(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = branch_reports.branch_status_reports(ResultTables.read(spark, folder), read_watchlist(spark, folder),
                                       read_recipients(spark, folder), OPTS).collect()
    for r in rows:
        for title, count in (("Regressions", r["regressions"]), ("Fixed", r["fixed"]), ("Unstable", r["unstable"])):
            section = r["body"].split(f"## {title}\n", 1)[1].split("\n", 1)[0]
            assert section.strip() != ""
            assert (section == f"No {title.lower()} found.") == (count == 0)


def test_fix_comes_behind_any_number_of_passes_on_tainted_commits(spark):
    """The issue also shows on another path of twelve later commits, on which the first path passes."""
    days = range(14)
    t = tables(spark, checkouts=[checkout(f"c{k:02}", ago(days=20 - k), hash_=f"h{k}") for k in days],
               builds=[build(f"b{k}", f"c{k:02}", ago(days=20 - k)) for k in days],
               tests=[run_row(f"a{k}", f"b{k}", ago(days=20 - k), path="a", status="PASS" if k else "FAIL") for k in days]
               + [run_row(f"z{k}", f"b{k}", ago(days=20 - k), path="z", status="FAIL") for k in days],
               incidents=[incident("n", "i1", ago(days=1), test_id="a0"), incident("m", "i2", ago(days=1), test_id="a0")]
               + [incident(f"n{k}", "i1", ago(days=1), test_id=f"z{k}") for k in days[1:-1]]
               + [incident(f"m{k}", "i2", ago(days=1), test_id=f"z{k}") for k in days[1:]])
    fixes = {(r.issue_id, r.path): r.fix_checkout_id for r in triage.issue_fixes(t, OPTS).collect()}
    assert fixes == {("i1", "a"): "c13", ("i1", "z"): None, ("i2", "a"): None, ("i2", "z"): None}
