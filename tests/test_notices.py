"""Checkout reports and regression notices."""

import os
from datetime import timedelta

import pytest

from ciwatch import jobs
from ciwatch.operators.status import SERIES
from ciwatch.plans import checkout_changes, notices
from ciwatch.sources.config import read_recipients, read_watchlist
from ciwatch.sources.ledger_store import NotificationStore
from ciwatch.sources.results import ResultTables
from tests.compare import compare, duck_connection
from tests.tables import AS_OF, ago, build, checkout, run_row, tables
from tests.test_replays import known_at


@pytest.mark.parametrize("extract", ["sf0.001", "odd"])
def test_checkout_figures_match_sql(spark, data_dir, extract):
    folder = os.path.join(data_dir, extract)
    reports = jobs.checkout_reports(spark, folder, preview=True)
    assert reports.filter("body IS NULL OR subject IS NULL").count() == 0
    ok, message = compare(reports.drop("subject", "body"), duck_connection(folder), checkout_changes.CHECKOUT_CHANGES_SQL)
    assert ok, message


def test_checkout_reports_name_what_changed(spark, data_dir):
    """The results are made up for the test; the third checkout skips a test that the fourth repairs."""
    status = {"a": "PFFP", "b": "FF-P", "c": "--FF"}
    results = tables(
        spark, checkouts=[checkout(f"c{k}", ago(days=9 - k)) for k in range(4)], builds=[build(f"b{k}", f"c{k}", ago(days=9 - k), config=None) for k in range(4)],
        tests=[run_row(f"{path}{k}", f"b{k}", ago(days=9 - k), path, {"P": "PASS", "F": "FAIL"}[s]) for path, runs in status.items()
               for k, s in enumerate(runs) if s != "-"] * 2)
    got = {r.checkout_id: r for r in checkout_changes.checkout_reports(results, read_recipients(spark, os.path.join(data_dir, "odd")), jobs.options()).collect()}
    figures = {k: (r.passes, r.fails, r.broken, r.still_failing, r.first_seen, r.repaired) for k, r in got.items()}
    assert figures == {"c0": (1, 1, 0, 0, 1, 0), "c1": (0, 2, 1, 1, 0, 0), "c2": (0, 2, 0, 1, 1, 0), "c3": (2, 1, 0, 1, 0, 2)}
    assert "- a on board-a" in got["c1"].body and "- b on board-a" in got["c3"].body and "- c on" not in got["c3"].body


def test_notices_of_a_period_equal_daily_runs(spark, data_dir, scratch):
    """One plan, stored daily runs with a retry, and a fold over the summaries' own series agree."""
    folder = os.path.join(data_dir, "odd")
    results, watchlist, recipients = ResultTables.read(spark, folder), read_watchlist(spark, folder), read_recipients(spark, folder)
    days = [AS_OF - timedelta(days=n) for n in range(7, -1, -1)]
    store = NotificationStore(spark, f"{scratch}/notice-store")
    expected, open_notices = [], {}
    for day in days:
        opts = jobs.options().at(day)
        for _ in range(2 if day == days[4] else 1):
            stored = notices.notify_day(spark, results, watchlist, recipients, opts, f"{scratch}/notices", day.isoformat(), store)
        today = jobs.status.status_series(jobs.status.recent_test_history(
            known_at(results, day), jobs.status.settled_checkouts(watchlist, known_at(results, day).checkouts, opts), opts))
        before = len(expected)
        closed = 0
        for r in today.collect():
            key, when = tuple(r[c] for c in SERIES), day.replace(tzinfo=None)
            if key in open_notices and r.statuses[0] == "PASS":
                open_notices.pop(key)[-2:] = [when, r.last_test_id]
                closed += 1
            elif r.verdict == "regression":
                if key not in open_notices:
                    open_notices[key] = [*key, when, r.last_test_id, 0, None, None]
                    expected.append(open_notices[key])
                open_notices[key][-3] += 1
        assert (store.reports(day.isoformat()).count() > 0) == (len(expected) > before or closed > 0)
    whole = notices.notices_of_days(spark, results, watchlist, jobs.options(), days[0], days[-1])
    expected = sorted(map(str, map(tuple, expected)))
    assert len(expected) > 3 and any("None, None" not in e for e in expected)
    assert sorted(str(tuple(r)) for r in whole.select(*notices.NOTICE).collect()) == expected
    assert sorted(str(tuple(r)) for r in stored.select(*notices.NOTICE).collect()) == expected


def test_daily_run_goes_on_after_catching_up(spark, data_dir):
    folder, before = os.path.join(data_dir, "odd"), jobs.options().at(AS_OF - timedelta(days=1))
    whole = jobs.regression_notices(spark, folder, preview=True).select(*notices.NOTICE).collect()
    jobs.regression_notices(spark, folder, before)
    daily = jobs.notify_regressions(spark, folder).select(*notices.NOTICE).collect()
    assert len(whole) > 3 and sorted(map(str, daily)) == sorted(map(str, whole))
