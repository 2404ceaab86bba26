"""Named jobs over a folder of result extracts: each takes ``(spark, folder)``.

Jobs that depend on a date or a setting also take ``opts``; without it they run as of
the extract's date. Jobs that announce something take ``preview``, which writes nothing, and
``run_id``: what a run stored is replaced when it is started again, and other runs see it.

``folder`` holds one Parquet table per relation (``checkouts.parquet``,
``tests.parquet``, ...). Jobs that write (loads, outbox runs, streams) write
below the session's checkpoint folder, in a sub-folder named for the job and
the input folder, so reruns replace their own output.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F

from ciwatch.functions.text import format_instant, format_minute
from ciwatch.operators import impact, issues, ledger as ledger_ops, links, quality, similarity, status, trends, triage
from ciwatch.operators.lineage import incident_lineage_table, test_runs_table
from ciwatch.operators.ranking import materialize
from ciwatch.operators.reports import render_digest as render_digest_rows
from ciwatch.options import RunOptions
from ciwatch.plans import branch_reports, checkout_changes, digest_replay, issue_reports, ledger_runs, load, notices, outbox, rollup
from ciwatch.session import checkpoint_root, configure, ensure_checkpoint_dir
from ciwatch.sources.config import read_recipients, read_watchlist, recipient_lists as recipient_lists_of
from ciwatch.sources.config import watchlist_entries as watchlist_entries_of
from ciwatch.sources.ledger_store import NotificationStore
from ciwatch.sources.results import ResultTables
from ciwatch.streaming import jobs as stream_jobs
from ciwatch.streaming.common import arriving

# The instant the result extracts were cut at; jobs run "as of" it.
EXTRACT_AS_OF = datetime(2026, 12, 1, tzinfo=timezone.utc)
# The daily replay covers every midnight of the extract's month.
BACKFILL_FIRST_DAY = datetime(2026, 11, 2, tzinfo=timezone.utc)
BACKFILL_LAST_DAY = datetime(2026, 12, 1, tzinfo=timezone.utc)


def options() -> RunOptions:
    return RunOptions(as_of=EXTRACT_AS_OF)


def _prepare(spark: SparkSession) -> None:
    configure(spark)
    ensure_checkpoint_dir(spark)


def _tables(spark: SparkSession, folder: str) -> ResultTables:
    _prepare(spark)
    return ResultTables.read(spark, folder)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    _prepare(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def work_dir(spark: SparkSession, folder: str, job: str) -> str:
    """A job's own folder below the checkpoint root, distinct per input folder."""
    _prepare(spark)
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/ciwatch/{job}/{tag}"


def notifications(spark: SparkSession, folder: str) -> NotificationStore:
    """The ledger events and reports that all jobs over this folder share."""
    return NotificationStore(spark, f"{work_dir(spark, folder, 'notifications')}/store")


def run_name(opts: RunOptions) -> str:
    """Jobs started for one instant belong to one run, unless told otherwise: starting one again is a retry."""
    return opts.as_of.isoformat()


# Sources -----------------------------------------------------------------

def watchlist_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Watched branches with their path pattern ('%' when unset)."""
    _prepare(spark)
    return watchlist_entries_of(read_watchlist(spark, folder))


def recipient_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers per tree as one address text, in subscription order."""
    _prepare(spark)
    return recipient_lists_of(read_recipients(spark, folder))


def load_results(spark: SparkSession, folder: str) -> DataFrame:
    """Validated load: clean and quarantined tables written for this folder, with row counts."""
    return load.load_results(spark, _tables(spark, folder), work_dir(spark, folder, "load_results"))


def test_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct test with its build, checkout and platform."""
    t = _tables(spark, folder)
    return test_runs_table(t.tests, t.builds, t.checkouts)


def incident_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Every incident joined to its build or test and checkout, per kind."""
    t = _tables(spark, folder)
    return incident_lineage_table(t.incidents, t.tests, t.builds, t.checkouts)


def origin_scope_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rows per relation and submitting origin."""
    return quality.origin_scope_counts(_tables(spark, folder))


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeats, dangling references, late and malformed rows per relation."""
    return quality.data_quality_report(_tables(spark, folder))


# Issues ------------------------------------------------------------------

def latest_issue_version(spark: SparkSession, folder: str) -> DataFrame:
    """The highest-version row of every issue."""
    return issues.latest_issue_version(_tables(spark, folder).issues)


def incident_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per known issue, 0 for issues without any."""
    t = _tables(spark, folder)
    return issues.incident_counts(t.issues, t.incidents)


def first_incident(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest build and test incident of every issue, with lineage."""
    return issues.first_incident(_tables(spark, folder))


def new_issues(spark: SparkSession, folder: str, opts: RunOptions | None = None) -> DataFrame:
    """Issues new in the last 4 days with first-incident context and counts."""
    return issues.new_issues(_tables(spark, folder), opts or options())


def issue_details(spark: SparkSession, folder: str) -> DataFrame:
    """Every issue at its highest version with first build and test context."""
    return issues.issue_details(_tables(spark, folder))


def previously_seen_issues(spark: SparkSession, folder: str, opts: RunOptions | None = None) -> DataFrame:
    """Recently written issues that already had an incident before the cutoff."""
    t = _tables(spark, folder)
    return issues.previously_seen_issues(t.issues, t.incidents, opts or options())


def recent_except_seen(spark: SparkSession, folder: str, opts: RunOptions | None = None) -> DataFrame:
    """Recently written issue ids without an incident before the cutoff."""
    t = _tables(spark, folder)
    return issues.recent_except_seen(t.issues, t.incidents, opts or options())


def issue_kind(spark: SparkSession, folder: str) -> DataFrame:
    """Report kind (build or boot) of each issue with context."""
    return issues.issue_kind(issues.issue_details(_tables(spark, folder)))


def issues_newest_first(spark: SparkSession, folder: str, opts: RunOptions | None = None) -> DataFrame:
    """New issues numbered in digest order."""
    return issues.issues_newest_first(issues.new_issues(_tables(spark, folder), opts or options()))


def comment_snippets(spark: SparkSession, folder: str) -> DataFrame:
    """Subject-line form of every issue's latest comment."""
    return issues.comment_snippets(_tables(spark, folder).issues)


def issue_log_excerpts(spark: SparkSession, folder: str) -> DataFrame:
    """Error log excerpt of every issue's latest version."""
    return issues.issue_log_excerpts(_tables(spark, folder).issues)


# Impact ------------------------------------------------------------------

def affected_builds(spark: SparkSession, folder: str) -> DataFrame:
    """Newest affected build per issue and build variant."""
    t = _tables(spark, folder)
    return impact.affected_builds(t.incidents, t.builds)


def affected_platforms(spark: SparkSession, folder: str, opts: RunOptions | None = None) -> DataFrame:
    """Per issue and boot platform: incident count, onset and newest test."""
    t = _tables(spark, folder)
    return impact.affected_platforms(t.incidents, t.tests, opts or options())


def platform_onset(spark: SparkSession, folder: str, opts: RunOptions | None = None) -> DataFrame:
    """Per issue and boot platform: first and last incident time and count."""
    t = _tables(spark, folder)
    return impact.platform_onset(t.incidents, t.tests, opts or options())


def hardware_compatibles(spark: SparkSession, folder: str, opts: RunOptions | None = None) -> DataFrame:
    """Hardware compatibles of each affected platform as report text."""
    t = _tables(spark, folder)
    return impact.hardware_compatibles(impact.affected_platforms(t.incidents, t.tests, opts or options()))


def tainted_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Commits whose tests carried each issue."""
    return impact.tainted_commits(_tables(spark, folder))


def last_pass_before(spark: SparkSession, folder: str, opts: RunOptions | None = None) -> DataFrame:
    """Newest pass strictly before each onset on the same platform, path and branch."""
    return impact.last_pass_before(_tables(spark, folder), opts or options())


def recent_pass_candidates(spark: SparkSession, folder: str, opts: RunOptions | None = None) -> DataFrame:
    """The ten newest passes before each onset, ranked."""
    return impact.recent_pass_candidates(_tables(spark, folder), opts or options())


def last_clean_pass(spark: SparkSession, folder: str, opts: RunOptions | None = None) -> DataFrame:
    """Last pass on a commit that never showed the issue, per affected platform."""
    return impact.last_clean_pass(_tables(spark, folder), opts or options())


def platform_pass_status(spark: SparkSession, folder: str, opts: RunOptions | None = None) -> DataFrame:
    """Each affected platform with its last clean pass, if any."""
    return impact.platform_pass_status(_tables(spark, folder), opts or options())


def issue_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct trees, platforms, variants and commits per issue."""
    return impact.issue_spread(_tables(spark, folder))


def approx_issue_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimates of the distinct tests, platforms and commits per issue."""
    return impact.approx_issue_spread(_tables(spark, folder))


def first_bad_commit_per_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest checkout per issue and tree whose runs carried the issue."""
    return impact.first_bad_commit_per_tree(_tables(spark, folder))


def issue_lifetime(spark: SparkSession, folder: str, opts: RunOptions | None = None) -> DataFrame:
    """First and last incident, active days and still-firing flag per issue."""
    return impact.issue_lifetime(_tables(spark, folder).incidents, opts or options())


def tree_weekly_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Issues first seen, incidents and commits per tree and ISO week."""
    return impact.tree_weekly_issues(_tables(spark, folder))


def platform_health(spark: SparkSession, folder: str, opts: RunOptions | None = None) -> DataFrame:
    """Boot runs, passes, fails, pass rate and issues per platform and day."""
    t = _tables(spark, folder)
    return impact.platform_health(t.incidents, t.tests, opts or options())


def config_failure_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Builds, builds hit by an issue and issues per configuration and architecture."""
    t = _tables(spark, folder)
    return impact.config_failure_matrix(t.incidents, t.builds)


def issue_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per issue and UTC day."""
    return impact.issue_daily_activity(_tables(spark, folder).incidents)


def likely_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every issue, the earlier issue that hit the most similar tests and platforms."""
    t = _tables(spark, folder)
    return similarity.likely_duplicates(t.incidents, t.tests)


def issue_fixes(spark: SparkSession, folder: str, opts: RunOptions | None = None) -> DataFrame:
    """For every issue and place it hit, the first later checkout that passes there."""
    return triage.issue_fixes(_tables(spark, folder), opts or options())


def untriaged_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Failures that no incident names, per branch and platform, with the likeliest known issue."""
    return triage.untriaged_failures(_tables(spark, folder))


def tree_regression_rate(spark: SparkSession, folder: str, opts: RunOptions | None = None) -> DataFrame:
    """New issues, regressed and fixed series per tree and ISO week."""
    return trends.tree_regression_rate(_tables(spark, folder), opts or options())


def result_delays(spark: SparkSession, folder: str, opts: RunOptions | None = None) -> DataFrame:
    """How long after a checkout its results arrive, per branch."""
    return trends.result_delays(_tables(spark, folder), opts or options())


def stopped_tests(spark: SparkSession, folder: str, opts: RunOptions | None = None) -> DataFrame:
    """Tests that have been away from their branch for longer than ever before."""
    return trends.stopped_tests(_tables(spark, folder), opts or options())


def pass_rate_shifts(spark: SparkSession, folder: str, opts: RunOptions | None = None) -> DataFrame:
    """When each test's pass rate changed most, also for flaky tests."""
    return trends.pass_rate_shifts(_tables(spark, folder), opts or options())


# Branch status -----------------------------------------------------------

def _settled(spark: SparkSession, folder: str, opts: RunOptions | None = None):
    t = _tables(spark, folder)
    opts = opts or options()
    return t, opts, status.settled_checkouts(read_watchlist(spark, folder), t.checkouts, opts)


def settled_checkouts(spark: SparkSession, folder: str, opts: RunOptions | None = None) -> DataFrame:
    """The settled anchor checkout of each watched branch."""
    return _settled(spark, folder, opts)[2].select(*status.SETTLED_COLUMNS)


def history_before_anchor(spark: SparkSession, folder: str, opts: RunOptions | None = None) -> DataFrame:
    """Runs on each watched branch older than a checkout of its anchor commit."""
    t, opts, settled = _settled(spark, folder, opts)
    return status.history_before_anchor(t, settled, opts)


def recent_test_history(spark: SparkSession, folder: str, opts: RunOptions | None = None) -> DataFrame:
    """The newest runs per watched branch and path before the anchor."""
    t, opts, settled = _settled(spark, folder, opts)
    return status.recent_test_history(t, settled, opts).select(*status.HISTORY_COLUMNS)


def _series(spark: SparkSession, folder: str, opts: RunOptions | None = None):
    t, opts, settled = _settled(spark, folder, opts)
    return settled, status.status_series(status.recent_test_history(t, settled, opts))


def status_series(spark: SparkSession, folder: str, opts: RunOptions | None = None) -> DataFrame:
    """Status series of each watched branch with their verdicts."""
    return _series(spark, folder, opts)[1]


def status_changes(spark: SparkSession, folder: str, opts: RunOptions | None = None) -> DataFrame:
    """Regressed, fixed and unstable series of each watched branch."""
    settled, series = _series(spark, folder, opts)
    return status.status_changes(series, settled)


def verdict_presence(spark: SparkSession, folder: str, opts: RunOptions | None = None) -> DataFrame:
    """Series counts by verdict per anchored branch."""
    settled, series = _series(spark, folder, opts)
    return status.verdict_presence(series, settled)


def status_timeline(spark: SparkSession, folder: str, opts: RunOptions | None = None) -> DataFrame:
    """Oldest-to-newest timeline of every changed series."""
    return status.status_timeline(_series(spark, folder, opts)[1])


def regression_window(spark: SparkSession, folder: str, opts: RunOptions | None = None) -> DataFrame:
    """Last passing and first failing run of each regressed series."""
    t, opts, settled = _settled(spark, folder, opts)
    return status.regression_window(status.status_series_detail(status.recent_test_history(t, settled, opts)))


def classify_status_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts of whole-month series on every branch."""
    return status.classify_status_sequences(_tables(spark, folder))


def flaky_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Test paths ranked by their unstable series."""
    return status.flaky_paths(status.classify_status_sequences(_tables(spark, folder)))


def watch_path_match(spark: SparkSession, folder: str) -> DataFrame:
    """Test paths each watch entry selects, with run counts."""
    return status.watch_path_match(read_watchlist(spark, folder), _tables(spark, folder).tests)


def checkout_links(spark: SparkSession, folder: str, opts: RunOptions | None = None) -> DataFrame:
    """Dashboard link of each settled checkout."""
    _, opts, settled = _settled(spark, folder, opts)
    return status.checkout_links(settled, opts)


def platform_daily_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Runs and failures per platform and UTC day."""
    return status.platform_daily_failures(_tables(spark, folder).tests)


def status_backfill(spark: SparkSession, folder: str, opts: RunOptions | None = None) -> DataFrame:
    """The daily branch summary replayed at every midnight of the month."""
    return branch_reports.status_backfill(spark, _tables(spark, folder), read_watchlist(spark, folder),
                                          opts or options(),
                                          BACKFILL_FIRST_DAY, BACKFILL_LAST_DAY)


def summary_corrections(spark: SparkSession, folder: str, opts: RunOptions | None = None) -> DataFrame:
    """Verdicts of the month's daily summaries that late results have changed."""
    return branch_reports.summary_corrections(spark, _tables(spark, folder), read_watchlist(spark, folder), opts or options(),
                                              BACKFILL_FIRST_DAY, BACKFILL_LAST_DAY)


def refresh_daily_rollup(spark: SparkSession, folder: str, opts: RunOptions | None = None) -> DataFrame:
    """Load the folder's results, then recount the tree-days that the last day's arrivals touched."""
    load_results(spark, folder)
    clean = load.read_clean_tables(spark, work_dir(spark, folder, "load_results"))
    return rollup.refresh_daily_rollup(clean, f"{work_dir(spark, folder, 'refresh_daily_rollup')}/statistics", opts or options())


def render_status_sections(spark: SparkSession, folder: str, opts: RunOptions | None = None) -> DataFrame:
    """Text of each branch summary's status sections."""
    return branch_reports.render_status_sections(_tables(spark, folder), read_watchlist(spark, folder),
                                                 opts or options())


def render_branch_summary(spark: SparkSession, folder: str, opts: RunOptions | None = None) -> DataFrame:
    """Body text of each branch summary."""
    return branch_reports.render_branch_summary(_tables(spark, folder), read_watchlist(spark, folder),
                                                read_recipients(spark, folder), opts or options())


def branch_status_reports(spark: SparkSession, folder: str, opts: RunOptions | None = None,
                          preview: bool = False, run_id: str | None = None) -> DataFrame:
    """One status report per watched branch with a settled checkout, put into the run's outbox."""
    opts = opts or options()
    reports = branch_reports.branch_status_reports(_tables(spark, folder), read_watchlist(spark, folder),
                                                   read_recipients(spark, folder), opts)
    return reports if preview else _published(spark, folder, "branch_status_reports", reports, "summary", "name", opts, run_id)


def checkout_reports(spark: SparkSession, folder: str, opts: RunOptions | None = None,
                     preview: bool = False, run_id: str | None = None) -> DataFrame:
    """What every checkout broke and repaired, one report each, put into the run's outbox."""
    opts = opts or options()
    reports = checkout_changes.checkout_reports(_tables(spark, folder), read_recipients(spark, folder), opts)
    return reports if preview else _published(spark, folder, "checkout_reports", reports, "summary", "checkout_id", opts, run_id)


def regression_notices(spark: SparkSession, folder: str, opts: RunOptions | None = None,
                       preview: bool = False, run_id: str | None = None) -> DataFrame:
    """Every regression notice of the month, found at once and stored; daily runs go on with ``notify_regressions``."""
    t, watchlist, opts = _tables(spark, folder), read_watchlist(spark, folder), opts or options()
    if preview:
        return notices.notices_of_days(spark, t, watchlist, opts, BACKFILL_FIRST_DAY, opts.as_of)
    return notices.catch_up(spark, t, watchlist, read_recipients(spark, folder), opts, BACKFILL_FIRST_DAY,
                            _notices_path(spark, folder), run_id or run_name(opts), notifications(spark, folder))


def notify_regressions(spark: SparkSession, folder: str, opts: RunOptions | None = None, run_id: str | None = None) -> DataFrame:
    """One day's run: report regressions that opened and tests that pass again, each once; returns all notices so far."""
    opts = opts or options()
    return notices.notify_day(spark, _tables(spark, folder), read_watchlist(spark, folder), read_recipients(spark, folder), opts,
                              _notices_path(spark, folder), run_id or run_name(opts), notifications(spark, folder))


def _notices_path(spark: SparkSession, folder: str) -> str:
    return f"{work_dir(spark, folder, 'regression_notices')}/notices"


# Ledger ------------------------------------------------------------------

def pending_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger entries neither sent nor ignored."""
    return ledger_ops.pending_issues(_table(spark, folder, "ledger"))


def mark_sent(spark: SparkSession, folder: str, preview: bool = False, run_id: str | None = None) -> DataFrame:
    """Delivery receipts per known issue, latest message id and count; the receipts join the ledger's events."""
    ledger, actions = _table(spark, folder, "ledger"), _table(spark, folder, "ledger_actions")
    if not preview:
        ledger_runs.store_receipts(ledger, actions, run_id or run_name(options()), notifications(spark, folder))
    return ledger_ops.mark_sent(ledger, actions)


def mark_ignored(spark: SparkSession, folder: str, preview: bool = False, run_id: str | None = None) -> DataFrame:
    """Ignore requests per known issue with the first request time; the requests join the ledger's events."""
    ledger, actions = _table(spark, folder, "ledger"), _table(spark, folder, "ledger_actions")
    if not preview:
        ledger_runs.store_ignores(ledger, actions, run_id or run_name(options()), notifications(spark, folder))
    return ledger_ops.mark_ignored(ledger, actions)


def ledger_current_view(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger folded from stored rows and actions."""
    return ledger_ops.apply_ledger_actions(_table(spark, folder, "ledger"), _table(spark, folder, "ledger_actions"))


def apply_ledger_actions(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Store the actions as events and return the ledger with them applied."""
    return ledger_runs.run_apply_ledger_actions(_table(spark, folder, "ledger"), _table(spark, folder, "ledger_actions"),
                                                run_id or run_name(options()), notifications(spark, folder))


def register_new_issues(spark: SparkSession, folder: str, opts: RunOptions | None = None,
                        preview: bool = False, run_id: str | None = None) -> DataFrame:
    """The ledger with unseen new issues added; each added one becomes an event of the ledger."""
    opts = opts or options()
    return ledger_runs.run_register_new_issues(
        _tables(spark, folder), _table(spark, folder, "ledger"), opts, run_id or run_name(opts), notifications(spark, folder), preview)


# Reports -----------------------------------------------------------------

def _published(spark: SparkSession, folder: str, job: str, reports: DataFrame, kind: str, key: str,
               opts: RunOptions, run_id: str | None) -> DataFrame:
    """The reports, after each was addressed and put into the outbox."""
    reports = materialize(reports)
    outbox.publish_reports(reports, job, kind, key, read_recipients(spark, folder), opts, run_id or run_name(opts),
                           notifications(spark, folder))
    return reports


def new_issue_digest(spark: SparkSession, folder: str, opts: RunOptions | None = None,
                     preview: bool = False, run_id: str | None = None) -> DataFrame:
    """New issues the ledger has not seen, one row each; they are announced in one digest and registered."""
    opts = opts or options()
    return ledger_runs.run_new_issue_digest(
        _tables(spark, folder), read_recipients(spark, folder), opts, run_id or run_name(opts), notifications(spark, folder),
        _table(spark, folder, "ledger"), preview)


def notification_run(spark: SparkSession, folder: str, opts: RunOptions | None = None,
                     preview: bool = False, run_id: str | None = None) -> DataFrame:
    """One complete scheduled run: receipts, digest, issue reports and branch summaries; returns the ledger afterwards."""
    opts = opts or options()
    return ledger_runs.notification_run(
        _tables(spark, folder), read_watchlist(spark, folder), read_recipients(spark, folder), _table(spark, folder, "ledger"),
        _table(spark, folder, "ledger_actions"), opts, run_id or run_name(opts), notifications(spark, folder), preview)


def resend_failed_reports(spark: SparkSession, folder: str, opts: RunOptions | None = None,
                          preview: bool = False, run_id: str | None = None) -> DataFrame:
    """Reports again for just the issues whose earlier delivery left no message id."""
    opts = opts or options()
    return ledger_runs.resend_failed_reports(
        _tables(spark, folder), _table(spark, folder, "ledger"), _table(spark, folder, "ledger_actions"),
        read_recipients(spark, folder), opts, run_id or run_name(opts), notifications(spark, folder), preview)


def entity_links(spark: SparkSession, folder: str, opts: RunOptions | None = None) -> DataFrame:
    """Dashboard link of every issue, build and test, and metrics link of every issue."""
    return links.entity_links(_tables(spark, folder), opts or options())


def digest_backfill(spark: SparkSession, folder: str, opts: RunOptions | None = None) -> DataFrame:
    """Which issue the digest would have announced on which day of the month."""
    return digest_replay.digest_backfill(spark, _tables(spark, folder), opts or options(), BACKFILL_FIRST_DAY, BACKFILL_LAST_DAY)


def render_digest(spark: SparkSession, folder: str, opts: RunOptions | None = None) -> DataFrame:
    """The new-issue digest message, when there is anything to announce."""
    opts = opts or options()
    return render_digest_rows(issue_reports.new_issue_digest(_tables(spark, folder), _table(spark, folder, "ledger"),
                                                              opts), opts)


def report_time_text(spark: SparkSession, folder: str) -> DataFrame:
    """Report time texts of each digest entry."""
    digest = new_issue_digest(spark, folder, preview=True)
    return digest.select("issue_id", format_minute(F.col("first_seen")).alias("minute_text"),
                         format_instant(F.col("first_seen")).alias("full_text"))


def build_issue_reports(spark: SparkSession, folder: str, opts: RunOptions | None = None,
                        preview: bool = False, run_id: str | None = None) -> DataFrame:
    """One report per build issue, put into the run's outbox."""
    opts = opts or options()
    reports = issue_reports.build_issue_reports(_tables(spark, folder), read_recipients(spark, folder), opts)
    return reports if preview else _published(spark, folder, "build_issue_reports", reports, "issue", "issue_id", opts, run_id)


def boot_issue_reports(spark: SparkSession, folder: str, opts: RunOptions | None = None,
                       preview: bool = False, run_id: str | None = None) -> DataFrame:
    """One report per boot issue, put into the run's outbox."""
    opts = opts or options()
    reports = issue_reports.boot_issue_reports(_tables(spark, folder), read_recipients(spark, folder), opts)
    return reports if preview else _published(spark, folder, "boot_issue_reports", reports, "issue", "issue_id", opts, run_id)


def render_build_issue(spark: SparkSession, folder: str) -> DataFrame:
    """Body text of each build issue report."""
    return build_issue_reports(spark, folder, preview=True).select("issue_id", "body")


def render_boot_issue(spark: SparkSession, folder: str) -> DataFrame:
    """Body text of each boot issue report."""
    return boot_issue_reports(spark, folder, preview=True).select("issue_id", "body")


def pending_issue_reports(spark: SparkSession, folder: str, opts: RunOptions | None = None,
                          preview: bool = False, run_id: str | None = None) -> DataFrame:
    """Build reports for pending ledger entries of type build, put into the run's outbox."""
    opts = opts or options()
    reports = issue_reports.pending_issue_reports(_tables(spark, folder), _table(spark, folder, "ledger"),
                                                  read_recipients(spark, folder), opts)
    return reports if preview else _published(spark, folder, "pending_issue_reports", reports, "issue",
                                              "issue_id", opts, run_id)


def all_issue_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Report kind of every known issue: build, boot or none."""
    return issue_reports.all_issue_reports(_tables(spark, folder))


def report_subjects(spark: SparkSession, folder: str, opts: RunOptions | None = None) -> DataFrame:
    """Subject line of every report: the digest, each build and boot issue, each branch summary."""
    t, opts = _tables(spark, folder), opts or options()
    recipients, watch = read_recipients(spark, folder), read_watchlist(spark, folder)
    details = issues.issue_details(t)
    digest = render_digest_rows(issue_reports.new_issue_digest(t, _table(spark, folder, "ledger"), opts), opts)
    parts = [
        digest.select(F.lit("digest").alias("kind"), F.lit("digest").alias("report_key"), "subject"),
        issue_reports.build_issue_reports(t, recipients, opts, details).select(
            F.lit("issue").alias("kind"), F.col("issue_id").alias("report_key"), "subject"),
        issue_reports.boot_issue_reports(t, recipients, opts, details).select(
            F.lit("issue").alias("kind"), F.col("issue_id").alias("report_key"), "subject"),
        branch_reports.branch_status_reports(t, watch, recipients, opts).select(
            F.lit("summary").alias("kind"), F.col("name").alias("report_key"), "subject"),
    ]
    return reduce(DataFrame.unionByName, parts)


def write_outbox(spark: SparkSession, folder: str, opts: RunOptions | None = None, run_id: str | None = None) -> DataFrame:
    """Every report of a run, addressed and put into the outbox."""
    opts = opts or options()
    return outbox.run_outbox(_tables(spark, folder), read_watchlist(spark, folder), read_recipients(spark, folder),
                             _table(spark, folder, "ledger"), opts, run_id or run_name(opts), notifications(spark, folder))


# Streams -----------------------------------------------------------------
# Each stream reads its relation, one file or a folder of files that arrive over time; a
# second call resumes from the checkpoint and returns the same stored result.

def stream_load_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest test results as a stream into the clean results table."""
    base = work_dir(spark, folder, "stream_load_tests")
    return stream_jobs.load_tests_stream(spark, arriving(folder, "tests"), f"{base}/results", f"{base}/quarantine",
                                         f"{base}/checkpoint")


def stream_incident_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running incident counts per issue from an incident stream."""
    base = work_dir(spark, folder, "stream_incident_counts")
    return stream_jobs.incident_counts_stream(spark, arriving(folder, "incidents"), f"{base}/counts", f"{base}/checkpoint")


def stream_new_issues(spark: SparkSession, folder: str, opts: RunOptions | None = None,
                      store: NotificationStore | None = None) -> DataFrame:
    """Announce each new issue once from an issue stream.

    The stream announces instead of the daily digest, so it keeps a store of its own; pass
    ``notifications(...)`` to make the other jobs see what it registers.
    """
    base = work_dir(spark, folder, "stream_new_issues")
    return stream_jobs.new_issues_stream(spark, arriving(folder, "issues"), _table(spark, folder, "ledger"),
                                         _tables(spark, folder).incidents, f"{base}/announced",
                                         store or NotificationStore(spark, f"{base}/store"), f"{base}/checkpoint", opts or options())


def stream_settled_checkouts(spark: SparkSession, folder: str, opts: RunOptions | None = None) -> DataFrame:
    """Each watched branch's newest checkout per settled UTC day, as a stream."""
    base = work_dir(spark, folder, "stream_settled_checkouts")
    return stream_jobs.settled_checkouts_stream(spark, arriving(folder, "checkouts"), read_watchlist(spark, folder),
                                                f"{base}/settled", f"{base}/checkpoint", opts or options())


def stream_status_changes(spark: SparkSession, folder: str, opts: RunOptions | None = None) -> DataFrame:
    """Live status series verdicts from a test stream."""
    t = _tables(spark, folder)
    base = work_dir(spark, folder, "stream_status_changes")
    return stream_jobs.status_changes_stream(spark, arriving(folder, "tests"), t.builds, t.checkouts, f"{base}/history",
                                             f"{base}/updates", f"{base}/checkpoint", opts or options())
