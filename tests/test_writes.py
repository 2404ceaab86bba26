"""Written outputs: retries replace a run's rows, other runs see them, previews write nothing."""

import os
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from ciwatch import jobs
from ciwatch.operators.ledger import EVENT_SCHEMA
from ciwatch.plans import issue_reports as issue_reports_plan, ledger_runs, load, outbox
from ciwatch.sources.config import read_recipients, read_watchlist
from ciwatch.sources.ledger_store import OUTBOX_SCHEMA, NotificationStore
from ciwatch.sources.results import ResultTables
from tests.tables import AS_OF


@pytest.fixture()
def store(spark, scratch):
    return NotificationStore(spark, f"{scratch}/store")


def test_outbox_retry_replaces_the_run(spark, data_dir, store):
    folder = os.path.join(data_dir, "sf0.01")
    args = (ResultTables.read(spark, folder), read_watchlist(spark, folder), read_recipients(spark, folder),
            spark.read.parquet(f"{folder}/ledger.parquet"), jobs.options())
    first = outbox.run_outbox(*args, "r1", store).count()
    again = outbox.run_outbox(*args, "r1", store).count()
    outbox.run_outbox(*args, "r2", store)
    assert first == again == store.reports("r1").count() > 0
    assert store.reports().groupBy("run_id").count().count() == 2
    preview = outbox.run_outbox(*args, "r3", store, preview=True).count()
    assert preview == first and store.reports("r3").count() == 0


def test_digest_announces_once_and_retry_is_stable(spark, data_dir, store):
    folder = os.path.join(data_dir, "sf0.01")
    tables = ResultTables.read(spark, folder)
    base = spark.read.parquet(f"{folder}/ledger.parquet")
    recipients = read_recipients(spark, folder)

    def run(rid):
        return ledger_runs.run_new_issue_digest(tables, recipients, jobs.options(), rid, store, base_ledger=base)

    first = {r["issue_id"] for r in run("d1").collect()}
    retry = {r["issue_id"] for r in run("d1").collect()}
    later = run("d2").count()
    assert first == retry and later == 0
    found = store.events().filter(F.col("action") == "found")
    assert found.count() == found.select("issue_id").distinct().count() == len(first)
    assert store.ledger(base).count() == base.count() + len(first)
    registered = ledger_runs.run_register_new_issues(tables, base, jobs.options(), "d3", store)
    assert registered.filter("added").count() == 0 and registered.count() == base.count() + len(first)
    assert store.reports("d1").count() == 1 and store.reports("d2").count() == 0


def test_load_results_rerun_overwrites(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    tables = ResultTables.read(spark, folder)
    first = sorted(load.load_results(spark, tables, scratch).collect())
    again = sorted(load.load_results(spark, tables, scratch).collect())
    assert first == again
    total = {r["relation"]: 0 for r in first}
    for r in first:
        total[r["relation"]] += r["row_count"]
    assert total["tests"] == tables.tests.distinct().count()
    quarantined = {r["relation"]: r["row_count"] for r in first if r["outcome"] == "quarantined"}
    assert quarantined["builds"] > 0
    assert "reason" in spark.read.parquet(f"{scratch}/quarantine/builds").columns


def test_publish_issue_reports_once_per_issue(spark, data_dir, store):
    folder = os.path.join(data_dir, "sf0.01")
    tables = ResultTables.read(spark, folder)
    recipients = read_recipients(spark, folder)
    reports = issue_reports_plan.boot_issue_reports(tables, recipients, jobs.options())
    for _ in range(2):
        outbox.publish_reports(reports, "boot", "issue", "issue_id", recipients, jobs.options(), "b1", store)
    written = store.reports("b1")
    assert written.count() == written.select("report_key").distinct().count() == reports.count()


def test_applying_actions_twice_adds_no_events(spark, data_dir, store):
    folder = os.path.join(data_dir, "odd")
    ledger = spark.read.parquet(f"{folder}/ledger.parquet")
    actions = spark.read.parquet(f"{folder}/ledger_actions.parquet")
    apply = lambda ledger, run: sorted(tuple(map(str, r)) for r in ledger_runs.run_apply_ledger_actions(ledger, actions, run, store).collect())
    first = apply(ledger, "a1")
    known = actions.join(ledger, "issue_id", "left_semi").select("action_id").distinct().count()
    assert store.events().count() == known
    assert apply(ledger, "a1") == apply(ledger, "a2") == first and store.events().count() == known
    gone = ledger.first().issue_id
    changed = apply(ledger.filter(F.col("issue_id") != gone).withColumn("comment", F.lit("new")), "a3")
    assert len(changed) == len(first) - 1 and {row[1] for row in changed} == {"new"}


def test_receipt_of_the_announcing_run_keeps_the_issue(spark, store):
    """The issue, runs and receipts are made up for the test."""
    found = spark.createDataFrame([("d1", "found:i1", "i1", "found", AS_OF, "broken", "boot", AS_OF, "d", False, False, None)], EVENT_SCHEMA)
    receipt = lambda action, message: spark.createDataFrame(
        [("d1", action, "i1", "sent", AS_OF, None, None, None, None, True, None, message)], EVENT_SCHEMA)
    for job, events in enumerate((found, receipt("a1", "m1"), receipt("a2", "m2"), receipt("a2", "m2"))):
        store.save("d1", str(job), events)
    assert store.events().count() == 3
    row = store.ledger().first()
    assert (row.issue_id, row.sent) == ("i1", True)


def test_outbox_keeps_other_jobs_and_clears_an_empty_retry(spark, store):
    """The reports are made up for the test."""
    row = lambda kind: ("r1", kind, "k", "t", "a@example.org", None, None, "s", "b")
    reports = spark.createDataFrame([row("issue"), row("summary")], OUTBOX_SCHEMA)
    store.save("r1", "issues", reports=reports.filter("kind = 'issue'"))
    store.save("r1", "branches", reports=reports.filter("kind = 'summary'"))
    assert sorted(r.kind for r in store.reports("r1").collect()) == ["issue", "summary"]
    store.save("r1", "issues", reports=reports.filter("false"))
    assert [r.kind for r in store.reports("r1").collect()] == ["summary"]


def test_a_job_that_dies_halfway_leaves_nothing(spark, store):
    """The events are made up for the test; the second frame fails while it is written."""
    found = spark.createDataFrame([("r", "found:i1", "i1", "found", AS_OF, "x", "boot", AS_OF, "d", False, False, None)], EVENT_SCHEMA)
    broken = spark.createDataFrame([("r", "issue", "k", "t", "a", None, None, "s", "b")], OUTBOX_SCHEMA).withColumn(
        "body", F.raise_error(F.lit("made to fail")).cast("string"))
    with pytest.raises(Exception, match="made to fail"):
        store.save("r", "run", found, broken)
    assert store.events().count() == store.reports().count() == 0
    store.save("r", "run", found, broken.withColumn("body", F.lit("b")))
    assert store.events().count() == store.reports().count() == 1


def test_jobs_share_what_they_store(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    store = jobs.notifications(spark, folder)
    for job, key in ((jobs.build_issue_reports, "issue_id"), (jobs.boot_issue_reports, "issue_id"),
                     (jobs.pending_issue_reports, "issue_id"), (jobs.branch_status_reports, "name")):
        expected = sorted(r[key] for r in job(spark, folder, preview=True).collect())
        for _ in range(2):
            assert sorted(r[key] for r in job(spark, folder, run_id=job.__name__).collect()) == expected
        assert sorted(r.report_key for r in store.reports(job.__name__).collect()) == expected
    ledger = spark.read.parquet(f"{folder}/ledger.parquet")
    for _ in range(2):  # jobs of one run, started again
        digest = jobs.new_issue_digest(spark, folder).count()
        added = jobs.register_new_issues(spark, folder).filter("added").count()
        sent = jobs.mark_sent(spark, folder).agg(F.sum("receipts")).first()[0]
        ignored = jobs.mark_ignored(spark, folder)
    events = store.events()
    assert added == digest == events.filter("action = 'found'").count() > 0
    assert sent == events.filter("action = 'sent'").count() > 0
    assert store.ledger(ledger).join(ignored, "issue_id").filter("ignore").count() == ignored.count() > 0
    later = replace(jobs.options(), as_of=jobs.EXTRACT_AS_OF + timedelta(hours=1))
    assert jobs.new_issue_digest(spark, folder, later).count() == 0
    assert jobs.register_new_issues(spark, folder, later).filter("added").count() == 0


def test_complete_run_agrees_with_its_parts(spark, data_dir, store, scratch, monkeypatch):
    folder = os.path.join(data_dir, "sf0.01")
    # The single jobs start from an empty store too, whatever other tests announced for this folder.
    monkeypatch.setattr(jobs, "notifications", lambda *_: NotificationStore(spark, f"{scratch}/parts"))
    t, ledger = ResultTables.read(spark, folder), spark.read.parquet(f"{folder}/ledger.parquet")
    actions, recipients = spark.read.parquet(f"{folder}/ledger_actions.parquet"), read_recipients(spark, folder)

    def run(run_id, preview=False):
        rows = ledger_runs.notification_run(t, read_watchlist(spark, folder), recipients, ledger, actions, jobs.options(), run_id, store, preview)
        return {r.issue_id: r for r in rows.collect()}

    after = run("n1", preview=True)
    assert store.events().count() == store.reports().count() == 0
    assert run("n1") == run("n1") == after
    digest = {r.issue_id for r in jobs.new_issue_digest(spark, folder, preview=True, run_id="p").collect()}
    before = {r.issue_id: r for r in jobs.ledger_current_view(spark, folder).collect()}
    assert {i for i, r in after.items() if r.announced} == digest == set(after) - set(before) != set()
    for issue, row in before.items():
        assert row.asDict().items() <= after[issue].asDict().items()
    reportable = {r.issue_id for r in jobs.build_issue_reports(spark, folder, preview=True).collect()}
    waiting = {i for i, r in after.items() if not r.sent and not r.ignore and r.type == "build"} & reportable
    assert {i for i, r in after.items() if r.reported} == waiting != set()
    branches = {r.name for r in jobs.branch_status_reports(spark, folder, preview=True).collect()}
    kinds = lambda run_id: {(r.kind, r.report_key) for r in store.reports(run_id).collect()}
    assert kinds("n1") == {("digest", "digest")} | {("issue", i) for i in waiting} | {("summary", n) for n in branches}
    later = run("n2")
    assert not any(r.announced for r in later.values()) and set(later) == set(after)
    assert kinds("n2") == kinds("n1") - {("digest", "digest")}


def test_failed_deliveries_are_prepared_again(spark, data_dir, store, monkeypatch):
    folder = os.path.join(data_dir, "sf0.01")
    t, recipients = ResultTables.read(spark, folder), read_recipients(spark, folder)
    ids = sorted(r.issue_id for r in jobs.build_issue_reports(spark, folder, preview=True).collect())[:4] + sorted(
        r.issue_id for r in jobs.boot_issue_reports(spark, folder, preview=True).collect())[:3]
    flags = [(True, False, None), (True, False, "m"), (None, None, None), (False, True, None), (None, None, None), (True, None, None), (None, None, None)]
    rows = [(i, None, "boot", AS_OF, "d", *f) for i, f in zip(ids, flags)]
    ledger = spark.createDataFrame(rows, spark.read.parquet(f"{folder}/ledger.parquet").schema)
    acts = [("a1", ids[2], None), ("a1", ids[2], None), ("a2", ids[2], None), ("a3", ids[4], "m4"), ("a4", ids[3], None)]
    actions = spark.createDataFrame([(a, "r", i, "sent", m, AS_OF) for a, i, m in acts],
                                    "action_id string, run_id string, issue_id string, action string, message_id string, action_time timestamp")
    found = []
    for named in (1000, 1):  # the chosen issues as values in the filter, or joined
        monkeypatch.setattr(ledger_runs, "NAMED_ISSUES", named)
        found.append(sorted(ledger_runs.resend_failed_reports(t, ledger, actions, recipients, jobs.options(), "f1", store).collect()))
    assert found[0] == found[1]
    assert {r.issue_id: (r.kind, r.attempts) for r in found[0]} == {ids[0]: ("build", 0), ids[2]: ("build", 2), ids[5]: ("boot", 0)}
    whole = {r.issue_id: r for job in (jobs.build_issue_reports, jobs.boot_issue_reports) for r in job(spark, folder, preview=True).collect()}
    assert all((r.subject, r.body, r.recipients) == (whole[r.issue_id].subject, whole[r.issue_id].body, whole[r.issue_id].recipients) for r in found[0])
    assert {r.report_key for r in store.reports("f1").collect()} == {r.issue_id for r in found[0]} and store.events().count() == 0


def test_jobs_run_as_of_the_given_date(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    later = replace(jobs.options(), as_of=jobs.EXTRACT_AS_OF + timedelta(days=400))
    assert jobs.new_issues(spark, folder).count() > 0
    assert jobs.new_issues(spark, folder, later).count() == 0
