"""Issue reports for every issue at once: digest, build reports and boot reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ciwatch.functions.json import log_excerpt
from ciwatch.operators.impact import AFFECTED_BUILDS_SQL, affected_builds, affected_platforms, last_clean_pass
from ciwatch.operators.issues import (
    ISSUE_DETAILS_SQL, NEW_ISSUES_SQL, issue_details, kinded_new_issues, new_issues,
)
from ciwatch.operators.ledger import pending_issues
from ciwatch.operators.ranking import materialize
from ciwatch.operators.reports import (
    boot_issue_body, build_issue_body, issue_subject, platform_blocks, variant_blocks,
)
from ciwatch.options import RunOptions
from ciwatch.sources.config import recipient_lists
from ciwatch.sources.results import ResultTables


BUILD_REPORT_COLUMNS = [
    "issue_id", "version", "tree_name", "git_repository_branch", "variant_count", "has_excerpt",
    "recipients", "subject", "body",
]
BOOT_REPORT_COLUMNS = [
    "issue_id", "version", "tree_name", "git_repository_branch", "platform_count", "incident_total",
    "never_passed", "recipients", "subject", "body",
]


def subscriber_text(recipients: DataFrame) -> DataFrame:
    """Tree name to its joined subscriber addresses."""
    return recipient_lists(recipients).select(
        "tree_name", F.col("joined").alias("recipients"))


def build_issue_reports(tables: ResultTables, recipients: DataFrame, opts: RunOptions,
                        details: DataFrame | None = None) -> DataFrame:
    """One report per build issue, listing every affected build variant.

    An issue qualifies through its first build incident (its build context); the
    report's tree and branch are that incident's. Issues without an affected
    variant get no report.
    """
    details = details if details is not None else issue_details(tables)
    ctx = details.filter(F.col("context_kind") == "build")
    blocks = variant_blocks(affected_builds(tables.incidents, tables.builds), opts)
    rows = (ctx.join(blocks, ctx["id"] == blocks["issue_id"]).drop("issue_id")
            .join(subscriber_text(recipients), "tree_name", "left"))
    return rows.select(
        F.col("id").alias("issue_id"), "version", "tree_name", "git_repository_branch", "variant_count",
        log_excerpt(F.col("misc")).isNotNull().alias("has_excerpt"), "recipients",
        issue_subject("build issue").alias("subject"), build_issue_body(opts).alias("body"))


def issue_platforms(tables: ResultTables, opts: RunOptions) -> DataFrame:
    """Affected boot platforms of every issue with their last clean pass, if any."""
    plat = materialize(affected_platforms(tables.incidents, tables.tests, opts))
    clean = last_clean_pass(tables, opts, plat).select(
        "issue_id", "platform", F.col("start_time").alias("last_pass"),
        F.col("git_commit_hash").alias("last_pass_commit"), F.col("test_id").alias("last_pass_id"))
    return plat.join(clean, ["issue_id", "platform"], "left")


def boot_issue_reports(tables: ResultTables, recipients: DataFrame, opts: RunOptions,
                       details: DataFrame | None = None) -> DataFrame:
    """One report per boot issue: per platform its count, onset and last clean pass.

    An issue qualifies with a test context and no build context. An issue whose
    incidents hit no boot platform still gets a report saying so.
    """
    details = details if details is not None else issue_details(tables)
    build_ids = details.filter(F.col("context_kind") == "build").select("id")
    ctx = details.filter(F.col("context_kind") == "boot").join(build_ids, "id", "left_anti")
    blocks = platform_blocks(issue_platforms(tables, opts), opts)
    rows = (ctx.join(blocks, ctx["id"] == blocks["issue_id"], "left").drop("issue_id")
            .join(subscriber_text(recipients), "tree_name", "left"))
    for c in ("platform_count", "incident_total", "never_passed"):
        rows = rows.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("long"))
    return rows.select(
        F.col("id").alias("issue_id"), "version", "tree_name", "git_repository_branch",
        "platform_count", "incident_total", "never_passed", "recipients",
        issue_subject("boot issue").alias("subject"), boot_issue_body(opts).alias("body"))


def pending_issue_reports(tables: ResultTables, ledger: DataFrame, recipients: DataFrame,
                          opts: RunOptions) -> DataFrame:
    """Build reports for ledger issues of type build that are neither sent nor ignored."""
    pending = pending_issues(ledger).filter(F.col("type") == "build").select("issue_id")
    return build_issue_reports(tables, recipients, opts).join(pending, "issue_id", "left_semi")


def all_issue_reports(tables: ResultTables) -> DataFrame:
    """The report kind of every known issue: build, boot or none."""
    details = issue_details(tables)
    flags = details.groupBy(F.col("id").alias("issue_id"), "version").agg(
        F.max((F.col("context_kind") == "build").cast("int")).alias("_b"),
        F.max((F.col("context_kind") == "boot").cast("int")).alias("_t"))
    with_variants = (affected_builds(tables.incidents, tables.builds).select("issue_id").distinct()
                     .withColumn("_v", F.lit(1)))
    j = flags.join(with_variants, "issue_id", "left")
    kind = (F.when((F.col("_b") == 1) & (F.col("_v") == 1), "build")
            .when((F.col("_t") == 1) & (F.coalesce(F.col("_b"), F.lit(0)) == 0), "boot")
            .otherwise("none"))
    return j.select("issue_id", "version", kind.alias("kind"))


DIGEST_COLUMNS = [
    "issue_id", "type", "version", "first_seen", "comment", "tree_name", "git_commit_hash",
    "incident_count", "dashboard",
]


def new_issue_digest(tables: ResultTables, ledger: DataFrame, opts: RunOptions) -> DataFrame:
    """New issues the ledger has not seen, one row each, build context preferred."""
    kinded = kinded_new_issues(new_issues(tables, opts))
    fresh = kinded.join(ledger.select(F.col("issue_id").alias("id")), "id", "left_anti")
    return fresh.select(
        F.col("id").alias("issue_id"), "type", "version", "first_seen", "comment", "tree_name",
        "git_commit_hash", "incident_count", F.concat(F.lit(opts.issue_link_base), "id").alias("dashboard"))


# Independent DuckDB SQL over the raw tables, stating what each job returns.
ALL_ISSUE_REPORTS_SQL = """
WITH details AS (""" + ISSUE_DETAILS_SQL + """),
variants AS (SELECT DISTINCT issue_id FROM (""" + AFFECTED_BUILDS_SQL + """))
SELECT d.id AS issue_id, d.version,
       CASE WHEN bool_or(d.context_kind = 'build') AND bool_or(v.issue_id IS NOT NULL) THEN 'build'
            WHEN bool_or(d.context_kind = 'boot') AND NOT coalesce(bool_or(d.context_kind = 'build'), false) THEN 'boot'
            ELSE 'none' END AS kind
FROM details d LEFT JOIN variants v ON v.issue_id = d.id GROUP BY d.id, d.version"""

_KINDED_NEW_SQL = """
WITH new AS (""" + NEW_ISSUES_SQL + """),
kinded AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY (type = 'build') DESC, (context_kind = 'build') DESC) AS kr
    FROM (SELECT *, CASE WHEN coalesce(build_id, '') <> '' THEN 'build'
                         WHEN coalesce(test_id, '') <> '' THEN 'boot' END AS type FROM new)
    WHERE type IS NOT NULL)
  WHERE kr = 1
)"""

NEW_ISSUE_DIGEST_SQL = _KINDED_NEW_SQL + """
SELECT id AS issue_id, type, version, first_seen, comment, tree_name, git_commit_hash, incident_count,
       'https://dash.example.org/issue/' || id AS dashboard
FROM kinded WHERE id NOT IN (SELECT issue_id FROM ledger)"""

REGISTER_NEW_ISSUES_SQL = _KINDED_NEW_SQL + """
SELECT issue_id, comment, type, first_seen, dashboard, sent, "ignore", message_id, false AS added FROM ledger
UNION ALL
SELECT id, comment, type, first_seen, 'https://dash.example.org/issue/' || id, false, false, NULL, true
FROM kinded WHERE id NOT IN (SELECT issue_id FROM ledger)"""

REPORT_TIME_TEXT_SQL = """
SELECT issue_id, strftime(first_seen AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M') || ' UTC' AS minute_text,
       strftime(first_seen AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')
         || CASE WHEN microsecond(first_seen) % 1000000 <> 0
                 THEN '.' || lpad(CAST(microsecond(first_seen) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
         || '+00:00' AS full_text
FROM (""" + NEW_ISSUE_DIGEST_SQL + ")"
