"""Hand-written cases: boundaries, NULL handling and tie-breaks of each job."""

from dataclasses import replace

from pyspark.sql import functions as F

from ciwatch.functions.text import comment_snippet, form_encode, format_instant
from ciwatch.operators import impact, issues, ledger, status
from ciwatch.operators.routing import route_reports
from ciwatch.options import RunOptions
from tests.tables import AS_OF, ago, build, checkout, incident, issue, tables, run_row

OPTS = RunOptions(as_of=AS_OF)


def test_new_issue_takes_highest_recent_version(spark):
    t = tables(spark, issues=[issue("i1", 3, ago(days=5)), issue("i1", 2, ago(days=1))],
               incidents=[incident("n1", "i1", ago(days=1))])
    new = {r["id"]: r["version"] for r in issues.new_issues(t, OPTS).collect()}
    details = {r["id"]: r["version"] for r in issues.issue_details(t).collect()}
    assert new == {"i1": 2} and details == {"i1": 3}


def test_old_incident_of_any_origin_disqualifies(spark):
    t = tables(spark, issues=[issue("i1", 1, ago(days=1)), issue("i2", 1, ago(days=1))],
               incidents=[incident("n1", "i1", ago(days=5), origin="other"), incident("n2", "i2", ago(days=4))])
    assert {r["id"] for r in issues.new_issues(t, OPTS).collect()} == {"i2"}


def test_issue_without_incident_counts_zero(spark):
    t = tables(spark, issues=[issue("i1", 1, ago(days=1))])
    rows = issues.new_issues(t, OPTS).collect()
    assert len(rows) == 1 and rows[0]["incident_count"] == 0 and rows[0]["context_kind"] is None


def test_build_and_boot_context_give_two_rows(spark):
    t = tables(spark,
               checkouts=[checkout("c1", ago(days=2))], builds=[build("b1", "c1", ago(days=2))],
               tests=[run_row("t1", "b1", ago(days=2))], issues=[issue("i1", 1, ago(days=1))],
               incidents=[incident("n1", "i1", ago(days=1), build_id="b1"),
                          incident("n2", "i1", ago(days=1), test_id="t1")])
    rows = issues.new_issues(t, OPTS).collect()
    assert sorted(r["context_kind"] for r in rows) == ["boot", "build"]
    assert {r["incident_count"] for r in rows} == {2}
    kinded = issues.kinded_new_issues(issues.new_issues(t, OPTS)).collect()
    assert [r["type"] for r in kinded] == ["build"]


def test_settle_window_is_closed_at_both_ends(spark):
    hours = {"a": 4 + 59 / 60, "b": 5, "c": 29, "d": 29 + 1 / 60}
    t = tables(spark, checkouts=[checkout(f"c{k}", ago(hours=h), url=f"u{k}", branch="m") for k, h in hours.items()])
    watch = spark.createDataFrame([(k, f"u{k}", "m", None) for k in hours], "name string, giturl string, "
                                  "branch string, path string")
    got = {r["name"] for r in status.settled_checkouts(watch, t.checkouts, OPTS).collect()}
    assert got == {"b", "c"}


def test_null_tainted_hash_blocks_every_clean_pass(spark):
    # Issue A failed on a checkout without a hash; issue B on commit h2.
    co = [checkout("c1", ago(days=3), hash_=None), checkout("c2", ago(days=3), hash_="h2"),
          checkout("c3", ago(days=2), hash_="h3")]
    bu = [build("b1", "c1", ago(days=3)), build("b2", "c2", ago(days=3)), build("b3", "c3", ago(days=2))]
    te = [run_row("t1", "b1", ago(days=3), status="FAIL"), run_row("t2", "b2", ago(days=3), status="FAIL"),
          run_row("t3", "b3", ago(days=2), status="PASS")]
    inc = [incident("n1", "A", ago(days=3), test_id="t1"), incident("n2", "B", ago(days=3), test_id="t2")]
    t = tables(spark, checkouts=co, builds=bu, tests=te, incidents=inc,
               issues=[issue("A", 1, ago(days=3)), issue("B", 1, ago(days=3))])
    got = {r["issue_id"]: r["test_id"] for r in impact.last_clean_pass(t, OPTS).collect()}
    assert got == {"B": "t3"}


def test_clean_pass_prefers_build_without_start_time(spark):
    co = [checkout("c1", ago(days=4), hash_="bad"), checkout("c2", ago(days=3), hash_="g1"),
          checkout("c3", ago(days=2), hash_="g2")]
    bu = [build("b1", "c1", ago(days=4)), build("b2", "c2", ago(days=3), start=None),
          build("b3", "c3", ago(days=2), start=ago(days=2))]
    te = [run_row("t1", "b1", ago(days=4), status="FAIL"), run_row("t2", "b2", ago(days=3)), run_row("t3", "b3", ago(days=2))]
    t = tables(spark, checkouts=co, builds=bu, tests=te, incidents=[incident("n1", "A", ago(days=4), test_id="t1")],
               issues=[issue("A", 1, ago(days=4))])
    assert [r["test_id"] for r in impact.last_clean_pass(t, OPTS).collect()] == ["t2"]


def test_last_pass_before_is_strictly_before_onset(spark):
    co = [checkout("c1", ago(days=5))]
    bu = [build("b1", "c1", ago(days=5))]
    te = [run_row("p1", "b1", ago(days=4)), run_row("p2", "b1", ago(days=3)), run_row("f1", "b1", ago(days=3), status="FAIL"),
          run_row("p3", "b1", ago(days=1))]
    t = tables(spark, checkouts=co, builds=bu, tests=te, incidents=[incident("n1", "A", ago(days=3), test_id="f1")],
               issues=[issue("A", 1, ago(days=3))])
    cands = impact.recent_pass_candidates(t, OPTS).orderBy("rank").collect()
    assert [r["test_id"] for r in cands] == ["p1"]


def test_two_incidents_on_one_boot_test_count_twice(spark):
    co = [checkout("c1", ago(days=5))]
    bu = [build("b1", "c1", ago(days=5))]
    te = [run_row("t1", "b1", ago(days=3)), run_row("t2", "b1", ago(days=3), platform=None)]
    inc = [incident("n1", "A", ago(days=3), test_id="t1"), incident("n2", "A", ago(days=3), test_id="t1"),
           incident("n3", "A", ago(days=3), test_id="t2")]
    t = tables(spark, tests=te, incidents=inc)
    rows = impact.affected_platforms(t.incidents, t.tests, OPTS).collect()
    assert [(r["platform"], r["platform_count"]) for r in rows] == [("board-a", 2)]


def test_equal_build_times_pick_smaller_id(spark):
    bu = [build("b2", "c1", ago(days=1)), build("b1", "c1", ago(days=1))]
    inc = [incident("n1", "A", ago(days=1), build_id="b1"), incident("n2", "A", ago(days=1), build_id="b2")]
    t = tables(spark, builds=bu, incidents=inc)
    assert [r["build_id"] for r in impact.affected_builds(t.incidents, t.builds).collect()] == ["b1"]


def test_history_cap_is_shared_by_platforms_of_a_path(spark):
    anchor = checkout("ca", ago(hours=10), hash_="anchor")
    co = [anchor] + [checkout(f"c{i}", ago(days=2, minutes=i), hash_=f"h{i}") for i in range(10)]
    bu = [build(f"b{i}", f"c{i}", ago(days=2, minutes=i)) for i in range(10)]
    te = [run_row(f"t{i}", f"b{i}", ago(days=2, minutes=i), platform=f"p{i}") for i in range(10)]
    t = tables(spark, checkouts=co, builds=bu, tests=te)
    watch = spark.createDataFrame([("w", "https://git.example.org/a.git", "main", None)],
                                  "name string, giturl string, branch string, path string")
    settled = status.settled_checkouts(watch, t.checkouts, OPTS)
    series = status.status_series(status.recent_test_history(t, settled, OPTS)).collect()
    assert len(series) == 9 and {r["verdict"] for r in series} == {"steady"}


def test_anchor_runs_are_left_out_unless_included(spark):
    co = [checkout("c0", ago(days=2), hash_="h0"), checkout("ca", ago(hours=10), hash_="anchor")]
    bu = [build("b0", "c0", ago(days=2)), build("ba", "ca", ago(hours=10))]
    te = [run_row("t0", "b0", ago(days=2)), run_row("ta", "ba", ago(hours=9), status="FAIL")]
    t = tables(spark, checkouts=co, builds=bu, tests=te)
    watch = spark.createDataFrame([("w", "https://git.example.org/a.git", "main", None)],
                                  "name string, giturl string, branch string, path string")
    for opts, verdict in ((OPTS, "steady"), (replace(OPTS, include_anchor=True), "regression")):
        settled = status.settled_checkouts(watch, t.checkouts, opts)
        got = [r["verdict"] for r in status.status_series(status.recent_test_history(t, settled, opts)).collect()]
        assert got == [verdict]


def test_snippet_and_encoding_and_instant(spark):
    df = spark.createDataFrame([("x" * 70,), ("y" * 71,), (None,)], "c string")
    got = [r[0] for r in df.select(comment_snippet(F.col("c"))).collect()]
    assert got == ["x" * 70, "y" * 67 + "...", None]
    enc = spark.createDataFrame([("a b~*/:é+",)], "u string").select(form_encode(F.col("u"))).first()[0]
    assert enc == "a+b~%2A%2F%3A%C3%A9%2B"
    ts = spark.createDataFrame([(AS_OF,), (AS_OF.replace(microsecond=1500),)], "t timestamp")
    assert [r[0] for r in ts.select(format_instant(F.col("t"))).collect()] == [
        "2026-12-01 00:00:00+00:00", "2026-12-01 00:00:00.001500+00:00"]


LEDGER_DDL = ("issue_id string, comment string, type string, first_seen timestamp, dashboard string, "
              "sent boolean, ignore boolean, message_id string")
ACTIONS_DDL = "action_id string, run_id string, issue_id string, action string, message_id string, action_time timestamp"


def test_ledger_actions_fold(spark):
    led = spark.createDataFrame([("i1", "c", "build", AS_OF, "d", None, None, None),
                                 ("i2", "c", "boot", AS_OF, "d", True, False, "m0")], LEDGER_DDL)
    acts = spark.createDataFrame([
        ("a1", "r1", "i1", "sent", "m1", ago(hours=2)), ("a2", "r1", "i1", "sent", "m2", ago(hours=1)),
        ("a2", "r1", "i1", "sent", "m2", ago(hours=1)), ("a3", "r2", "i1", "sent", None, ago(hours=0)),
        ("a4", "r2", "i2", "ignored", None, ago(hours=1)), ("a5", "r2", "zz", "sent", "m9", ago(hours=1))], ACTIONS_DDL)
    got = {r["issue_id"]: (r["sent"], r["ignore"], r["message_id"])
           for r in ledger.apply_ledger_actions(led, acts).collect()}
    assert got == {"i1": (True, False, "m2"), "i2": (True, True, "m0")}
    twice = ledger.fold_ledger(ledger.ledger_events(led).unionByName(ledger.action_events(acts))
                               .unionByName(ledger.action_events(acts)))
    assert {r["issue_id"]: (r["sent"], r["ignore"], r["message_id"]) for r in twice.collect()} == got
    assert {r["issue_id"]: r["receipts"] for r in ledger.mark_sent(led, acts).collect()} == {"i1": 2}


def test_register_twice_adds_once(spark):
    led = spark.createDataFrame([("i1", "c", "build", AS_OF, "d", None, None, None)], LEDGER_DDL)
    kinded = spark.createDataFrame([("i1", "c", "build", AS_OF), ("i2", "c2", "boot", AS_OF)],
                                   "id string, comment string, type string, first_seen timestamp")
    first = ledger.register_new_issues(led, kinded, OPTS)
    assert {r["issue_id"]: r["added"] for r in first.collect()} == {"i1": False, "i2": True}
    again = ledger.register_new_issues(first.drop("added"), kinded, OPTS)
    assert not any(r["added"] for r in again.collect())


def test_route_cc_order(spark):
    # Addresses and tree names are made up for the test.
    recipients = spark.createDataFrame([("trunk", ["a@example.org", " B@example.org"]), ("empty", [])],
                                       "tree_name string, addresses array<string>")
    reports = spark.createDataFrame([("r1", "issue", "trunk"), ("r2", "summary", "empty"), ("r3", "digest", None)],
                                    "report_key string, kind string, tree_name string")
    opts = replace(OPTS, list_mode=True, caller_cc=("me@example.org",))
    got = {r["report_key"]: (r["to"], r["cc"], r["reply_to"]) for r in route_reports(reports, recipients, opts).collect()}
    assert got["r1"] == (opts.list_address, f"{opts.regression_list}, me@example.org, a@example.org,  B@example.org",
                         opts.list_address)
    assert got["r2"] == (opts.list_address, "me@example.org", opts.list_address)
    plain = {r["report_key"]: r["cc"] for r in route_reports(reports, recipients, OPTS).collect()}
    assert plain == {"r1": "a@example.org,  B@example.org", "r2": None, "r3": None}


def test_history_cap_can_be_per_series(spark):
    anchor = checkout("ca", ago(hours=10), hash_="anchor")
    co = [anchor] + [checkout(f"c{i}", ago(days=2, minutes=i), hash_=f"h{i}") for i in range(10)]
    bu = [build(f"b{i}", f"c{i}", ago(days=2, minutes=i)) for i in range(10)]
    te = [run_row(f"t{i}", f"b{i}", ago(days=2, minutes=i), platform=f"p{i % 2}") for i in range(10)]
    t = tables(spark, checkouts=co, builds=bu, tests=te)
    watch = spark.createDataFrame([("w", "https://git.example.org/a.git", "main", None)],
                                  "name string, giturl string, branch string, path string")
    opts = replace(OPTS, history_cap_keys=("platform", "config_name", "path"))
    settled = status.settled_checkouts(watch, t.checkouts, opts)
    runs = {r["platform"]: r["runs"] for r in status.status_series(status.recent_test_history(t, settled, opts)).collect()}
    assert runs == {"p0": 5, "p1": 5}
