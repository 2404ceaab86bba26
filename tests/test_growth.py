"""Jobs whose work grows with their tables, not with the square of a busy platform's runs."""

from datetime import timedelta

import pytest

from ciwatch.operators import impact, triage
from ciwatch.options import RunOptions
from ciwatch.plans import branch_reports, notices
from tests.tables import AS_OF, ago, build, checkout, incident, run_row, tables

OPTS = RunOptions(as_of=AS_OF)
N = 40


def busy_platform(spark):
    """One platform where every commit passes once and fails once, each failure with an issue of its own."""
    days = [ago(hours=2 + k) for k in range(N)]
    return tables(
        spark, checkouts=[checkout(f"c{k}", t, hash_=f"h{k}") for k, t in enumerate(days)],
        builds=[build(f"b{k}", f"c{k}", t, t) for k, t in enumerate(days)],
        tests=[run_row(f"{kind}{k}", f"b{k}", t, status=status) for k, t in enumerate(days) for kind, status in (("p", "PASS"), ("f", "FAIL"))],
        incidents=[incident(f"n{k}", f"i{k}", t, test_id=f"f{k}") for k, t in enumerate(days)])


def most(df, metric: str, skip: str = "") -> int:
    """The highest value of a metric among the plan's steps, once the rows were collected."""
    def steps(node):
        kind = node.getClass().getSimpleName()
        metrics = node.metrics()
        yield metrics.apply(metric).value() if metrics.contains(metric) and kind != skip else 0
        inner = [node.executedPlan()] if kind == "AdaptiveSparkPlanExec" else [node.plan()] if kind.endswith("QueryStageExec") else []
        children = node.children()
        for child in inner + [children.apply(k) for k in range(children.size())]:
            yield from steps(child)
    return max(steps(df._jdf.queryExecution().executedPlan()))


def most_rows(df) -> int:
    return most(df, "numOutputRows")


def test_issues_do_not_meet_every_pass_of_their_platform(spark):
    clean = impact.last_clean_pass(busy_platform(spark), OPTS)
    assert {r.issue_id: r.test_id for r in clean.collect()} == {f"i{k}": "p0" if k else "p1" for k in range(N)}
    assert most_rows(clean) < 4 * N


def test_incidents_and_tests_meet_once_for_clean_passes(spark, monkeypatch):
    met, lineage = [], impact.incident_lineage
    monkeypatch.setattr(impact, "incident_lineage", lambda *tables: met.append(1) or lineage(*tables))
    assert impact.last_clean_pass(busy_platform(spark), OPTS).count() == N
    assert len(met) == 1


def test_incidents_and_tests_meet_once_for_fixes(spark, monkeypatch):
    met, lineage = [], impact.incident_lineage
    for module in (impact, triage):
        monkeypatch.setattr(module, "incident_lineage", lambda *tables: met.append(1) or lineage(*tables))
    assert triage.issue_fixes(busy_platform(spark), OPTS).count() == N
    assert len(met) == 1


def test_only_passing_runs_meet_their_builds_for_fixes(spark, monkeypatch):
    met, runs = [], triage.test_runs
    monkeypatch.setattr(triage, "test_runs", lambda tests, *rest: met.append(tests) or runs(tests, *rest))
    assert triage.issue_fixes(busy_platform(spark), OPTS).count() == N
    assert [{r.status for r in tests.collect()} for tests in met] == [{"PASS"}]


def test_fixes_do_not_meet_every_pass_of_a_commit(spark, monkeypatch):
    """N paths break on one commit, each with an issue of its own, pass on it later and then on a clean one."""
    days = [("bad", "h1", "FAIL"), ("again", "h1", "PASS"), ("clean", "h2", "PASS")]
    broken = tables(
        spark, checkouts=[checkout(c, ago(days=9 - k), hash_=h) for k, (c, h, _) in enumerate(days)],
        builds=[build(f"b-{c}", c, ago(days=9 - k)) for k, (c, *_) in enumerate(days)],
        tests=[run_row(f"{c}{n}", f"b-{c}", ago(days=9 - k), path=f"p{n}", status=s) for k, (c, _, s) in enumerate(days) for n in range(N)],
        incidents=[incident(f"n{n}", f"i{n}", ago(days=9), test_id=f"bad{n}") for n in range(N)])
    rows, write = [], triage.materialize

    def measured(df):
        df.collect()
        rows.append(most_rows(df))
        return write(df)

    monkeypatch.setattr(triage, "materialize", measured)
    fixes = triage.issue_fixes(broken, OPTS)
    assert {(r.issue_id, r.fix_checkout_id) for r in fixes.collect()} == {(f"i{n}", "clean") for n in range(N)}
    assert max(*rows, most_rows(fixes)) < 10 * N


def test_issues_with_few_incidents_have_small_sketches(spark):
    spread = impact.approx_issue_spread(busy_platform(spark))
    assert {(r.tests_est, r.platforms_est, r.commits_est) for r in spread.collect()} == {(1.0, 1.0, 1.0)}
    assert most(spread, "dataSize", skip="BroadcastExchangeExec") < 1000 * N


DAYS = 12


def busy_path(spark):
    """A watched branch with one checkout a day, on each of which one path passes N times; on the last but one it fails."""
    days = [ago(days=DAYS - k, hours=-12) for k in range(DAYS)]
    status = lambda k: "FAIL" if k == DAYS - 2 else "PASS"
    t = tables(
        spark, checkouts=[checkout(f"c{k}", t, hash_=f"h{k}") for k, t in enumerate(days)],
        builds=[build(f"b{k}", f"c{k}", t, t) for k, t in enumerate(days)],
        tests=[run_row(f"t{k}-{n:02}", f"b{k}", t + timedelta(minutes=n), status=status(k)) for k, t in enumerate(days) for n in range(N)])
    watchlist = spark.createDataFrame([("main", "https://git.example.org/a.git", "main", None)], "name string, giturl string, branch string, path string")
    return spark, t, watchlist, OPTS, ago(days=DAYS - 1), AS_OF


@pytest.mark.parametrize("replay", [branch_reports.status_backfill, branch_reports.summary_corrections, notices.notices_of_days])
def test_days_do_not_meet_every_run_of_a_busy_path(spark, replay):
    found = replay(*busy_path(spark))
    rows = found.collect()
    assert len(rows) == (DAYS if replay is branch_reports.status_backfill else 0)
    assert most_rows(found) <= DAYS * N


@pytest.mark.parametrize("replay", [branch_reports.status_backfill, branch_reports.summary_corrections, notices.notices_of_days])
def test_days_do_not_meet_every_copy_of_a_commit(spark, replay):
    days = [ago(days=DAYS - k, hours=-12) for k in range(DAYS)]
    copies = [checkout(f"c{k}-{n:02}", t + timedelta(minutes=n), url="https://git.example.org/b.git", hash_=f"h{k}")
              for k, t in enumerate(days) for n in range(N)]
    t = tables(
        spark, checkouts=[checkout(f"c{k}", t, hash_=f"h{k}") for k, t in enumerate(days)] + copies,
        builds=[build(f"b{k}", f"c{k}", t, t) for k, t in enumerate(days)],
        tests=[run_row(f"t{k}", f"b{k}", t, status="FAIL" if k == DAYS - 2 else "PASS") for k, t in enumerate(days)])
    found = replay(spark, t, *busy_path(spark)[2:])
    rows = found.collect()
    # The newest run has a place for each copy, which leaves none to older runs.
    assert [r.steady for r in rows] == [1] * DAYS if replay is branch_reports.status_backfill else rows == []
    assert most_rows(found) <= 2 * DAYS * N
