"""Each job against independently written DuckDB SQL over the same tables."""

import os

import pytest

from ciwatch import jobs
from ciwatch.operators import impact, issues, ledger, lineage, links, quality, similarity, status, trends, triage
from ciwatch.plans import branch_reports, issue_reports, rollup
from ciwatch.sources import config
from ciwatch.streaming import jobs as stream_jobs
from tests.compare import compare, duck_connection

CASES = {
    "watchlist_entries": config.WATCHLIST_ENTRIES_SQL, "recipient_lists": config.RECIPIENT_LISTS_SQL,
    "test_runs": lineage.TEST_RUNS_SQL, "incident_lineage": lineage.INCIDENT_LINEAGE_SQL,
    "origin_scope_counts": quality.ORIGIN_SCOPE_COUNTS_SQL, "data_quality_report": quality.DATA_QUALITY_REPORT_SQL,
    "latest_issue_version": issues.LATEST_ISSUE_VERSION_SQL, "incident_counts": issues.INCIDENT_COUNTS_SQL,
    "first_incident": issues.FIRST_INCIDENT_SQL, "new_issues": issues.NEW_ISSUES_SQL,
    "issue_details": issues.ISSUE_DETAILS_SQL, "previously_seen_issues": issues.PREVIOUSLY_SEEN_ISSUES_SQL,
    "recent_except_seen": issues.RECENT_EXCEPT_SEEN_SQL, "issue_kind": issues.ISSUE_KIND_SQL,
    "issues_newest_first": issues.ISSUES_NEWEST_FIRST_SQL, "comment_snippets": issues.COMMENT_SNIPPETS_SQL,
    "issue_log_excerpts": issues.ISSUE_LOG_EXCERPTS_SQL,
    "affected_builds": impact.AFFECTED_BUILDS_SQL, "affected_platforms": impact.AFFECTED_PLATFORMS_SQL,
    "platform_onset": impact.PLATFORM_ONSET_SQL, "hardware_compatibles": impact.HARDWARE_COMPATIBLES_SQL,
    "tainted_commits": impact.TAINTED_COMMITS_SQL, "last_pass_before": impact.LAST_PASS_BEFORE_SQL,
    "recent_pass_candidates": impact.RECENT_PASS_CANDIDATES_SQL, "last_clean_pass": impact.LAST_CLEAN_PASS_SQL,
    "platform_pass_status": impact.PLATFORM_PASS_STATUS_SQL, "issue_spread": impact.ISSUE_SPREAD_SQL,
    "first_bad_commit_per_tree": impact.FIRST_BAD_COMMIT_PER_TREE_SQL,
    "issue_daily_activity": impact.ISSUE_DAILY_ACTIVITY_SQL,
    "issue_lifetime": impact.ISSUE_LIFETIME_SQL,
    "platform_health": impact.PLATFORM_HEALTH_SQL,
    "tree_weekly_issues": impact.TREE_WEEKLY_ISSUES_SQL,
    "config_failure_matrix": impact.CONFIG_FAILURE_MATRIX_SQL,
    "settled_checkouts": status.SETTLED_CHECKOUTS_SQL, "history_before_anchor": status.HISTORY_BEFORE_ANCHOR_SQL,
    "recent_test_history": status.RECENT_TEST_HISTORY_SQL, "status_series": status.STATUS_SERIES_SQL,
    "status_changes": status.STATUS_CHANGES_SQL, "verdict_presence": status.VERDICT_PRESENCE_SQL,
    "status_timeline": status.STATUS_TIMELINE_SQL, "regression_window": status.REGRESSION_WINDOW_SQL,
    "classify_status_sequences": status.CLASSIFY_STATUS_SEQUENCES_SQL, "flaky_paths": status.FLAKY_PATHS_SQL,
    "watch_path_match": status.WATCH_PATH_MATCH_SQL, "platform_daily_failures": status.PLATFORM_DAILY_FAILURES_SQL,
    "pending_issues": ledger.PENDING_ISSUES_SQL, "mark_sent": ledger.MARK_SENT_SQL,
    "mark_ignored": ledger.MARK_IGNORED_SQL, "ledger_current_view": ledger.LEDGER_CURRENT_VIEW_SQL,
    "apply_ledger_actions": ledger.LEDGER_CURRENT_VIEW_SQL,
    "all_issue_reports": issue_reports.ALL_ISSUE_REPORTS_SQL, "new_issue_digest": issue_reports.NEW_ISSUE_DIGEST_SQL,
    "register_new_issues": issue_reports.REGISTER_NEW_ISSUES_SQL,
    "report_time_text": issue_reports.REPORT_TIME_TEXT_SQL,
    "status_backfill": branch_reports.STATUS_BACKFILL_SQL, "summary_corrections": branch_reports.SUMMARY_CORRECTIONS_SQL,
    "refresh_daily_rollup": rollup.REFRESH_DAILY_ROLLUP_SQL, "entity_links": links.ENTITY_LINKS_SQL,
    "likely_duplicates": similarity.LIKELY_DUPLICATES_SQL, "tree_regression_rate": trends.TREE_REGRESSION_RATE_SQL,
    "result_delays": trends.RESULT_DELAYS_SQL, "stopped_tests": trends.STOPPED_TESTS_SQL,
    "pass_rate_shifts": trends.PASS_RATE_SHIFTS_SQL,
    "issue_fixes": triage.ISSUE_FIXES_SQL, "untriaged_failures": triage.UNTRIAGED_FAILURES_SQL,
    "stream_load_tests": stream_jobs.LOAD_TESTS_SQL, "stream_incident_counts": stream_jobs.INCIDENT_COUNTS_SQL,
    "stream_new_issues": stream_jobs.NEW_ISSUES_SQL, "stream_settled_checkouts": stream_jobs.SETTLED_CHECKOUTS_SQL,
    "stream_status_changes": stream_jobs.STATUS_CHANGES_SQL,
}

_CONNECTIONS = {}


@pytest.mark.parametrize("extract", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, extract, name):
    folder = os.path.join(data_dir, extract)
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duck_connection(folder)
    ok, message = compare(getattr(jobs, name)(spark, folder), _CONNECTIONS[folder], CASES[name])
    assert ok, message


def test_every_job_runs_on_smallest_extract(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for name in ("render_digest", "render_build_issue", "render_boot_issue", "render_branch_summary",
                 "render_status_sections", "report_subjects", "branch_status_reports", "build_issue_reports",
                 "boot_issue_reports", "pending_issue_reports", "checkout_links", "approx_issue_spread",
                 "status_backfill", "load_results", "write_outbox"):
        df = getattr(jobs, name)(spark, folder)
        assert df.count() >= 0
