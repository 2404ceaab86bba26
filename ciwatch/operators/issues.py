"""Issue-level queries: versions, first incidents, new issues and issue details.

An issue is a versioned failure description; incidents tie it to builds and
tests. These jobs answer "which issues are new, and where did each first
appear?" for all issues in one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ciwatch.functions.json import has_top_level_key, line_count, log_excerpt
from ciwatch.functions.text import comment_snippet
from ciwatch.operators.filters import report_kind, time_cutoff
from ciwatch.operators.lineage import LINEAGE_CTE_SQL, incident_lineage
from ciwatch.operators.ranking import first_per_key, global_position
from ciwatch.options import RunOptions
from ciwatch.sources.results import ResultTables

CONTEXT_COLUMNS = [
    "first_seen", "build_id", "test_id", "tree_name", "git_repository_url",
    "git_repository_branch", "git_commit_hash", "git_commit_name",
]

def earliest_incident() -> list:
    return [F.asc_nulls_last("incident_timestamp"), F.asc("incident_id")]


def latest_issue_version(issues: DataFrame) -> DataFrame:
    """The highest-version row of every issue id, columns unchanged."""
    return first_per_key(issues, ["id"], [F.desc("version"), F.asc("_timestamp")])


def incident_totals(incidents: DataFrame) -> DataFrame:
    """Distinct incident ids per issue id, over all time, origins and versions."""
    return (incidents.select("issue_id", "id").dropDuplicates(["issue_id", "id"])
            .groupBy("issue_id").agg(F.count(F.lit(1)).alias("incident_count")))


def incident_counts(issues: DataFrame, incidents: DataFrame) -> DataFrame:
    """Incident count of every known issue id, 0 when it has none."""
    ids = issues.select(F.col("id").alias("issue_id")).distinct()
    totals = incident_totals(incidents)
    return (ids.join(totals, "issue_id", "left")
            .select("issue_id", F.coalesce("incident_count", F.lit(0)).cast("long").alias("incident_count")))


def first_incident(tables: ResultTables) -> DataFrame:
    """The earliest build incident and earliest test incident of every issue, with lineage."""
    lin = incident_lineage(tables.incidents, tables.tests, tables.builds, tables.checkouts)
    first = first_per_key(lin, ["issue_id", "kind"], earliest_incident())
    return first.select(
        "issue_id", "kind", "incident_id", F.col("incident_timestamp").alias("first_seen"),
        "build_id", "test_id", "checkout_id", "tree_name", "git_repository_url",
        "git_repository_branch", "git_commit_hash",
    )


def _context_rows(lineage: DataFrame, boot_paths: tuple[str, ...] | None) -> DataFrame:
    """First build and first boot incident per issue, as report context rows.

    ``boot_paths`` limits boot context to those test paths; None takes any path.
    """
    boot = F.col("kind") == "test"
    if boot_paths is not None:
        boot = boot & F.col("test_path").isin(list(boot_paths))
    ctx = (lineage.filter((F.col("kind") == "build") | boot)
           .withColumn("context_kind", F.when(F.col("kind") == "build", "build").otherwise("boot")))
    first = first_per_key(ctx, ["issue_id", "context_kind"], earliest_incident())
    return first.select(
        "issue_id", "context_kind", F.col("incident_timestamp").alias("first_seen"), "build_id",
        "test_id", "tree_name", "git_repository_url", "git_repository_branch", "git_commit_hash",
        "git_commit_name",
    )


def recent_issue_ids(issues: DataFrame, opts: RunOptions) -> DataFrame:
    """Ids with a version of our origin written within the new-issue window."""
    cutoff = time_cutoff(opts.as_of, opts.new_issue_window)
    return (issues.filter((F.col("origin") == opts.origin) & (F.col("_timestamp") >= cutoff))
            .select("id").distinct())


def previously_seen_issues(issues: DataFrame, incidents: DataFrame, opts: RunOptions) -> DataFrame:
    """Recently written issues that already had an incident before the cutoff."""
    cutoff = time_cutoff(opts.as_of, opts.new_issue_window)
    recent = recent_issue_ids(issues, opts)
    old = (incidents.groupBy("issue_id").agg(F.min("_timestamp").alias("oldest_incident"))
           .filter(F.col("oldest_incident") < cutoff))
    return recent.join(old.withColumnRenamed("issue_id", "id"), "id")


def recent_except_seen(issues: DataFrame, incidents: DataFrame, opts: RunOptions) -> DataFrame:
    """Recently written issue ids minus those with an incident before the cutoff."""
    cutoff = time_cutoff(opts.as_of, opts.new_issue_window)
    old = incidents.filter(F.col("_timestamp") < cutoff).select(F.col("issue_id").alias("id")).distinct()
    return recent_issue_ids(issues, opts).join(old, "id", "left_anti")


NEW_ISSUE_COLUMNS = [
    "id", "version", "comment", "misc", "context_kind", *CONTEXT_COLUMNS, "incident_count",
]


def new_issues(tables: ResultTables, opts: RunOptions) -> DataFrame:
    """Issues new within the window, at their highest recent version, with context.

    Candidates are versions of our origin written since the cutoff; one incident
    of any origin or version before the cutoff disqualifies the id. Context is the
    earliest recent incident of our origin per kind (boot context only from the
    exact boot paths). The count spans all incidents of the issue.
    """
    cutoff = time_cutoff(opts.as_of, opts.new_issue_window)
    cand = tables.issues.filter((F.col("origin") == opts.origin) & (F.col("_timestamp") >= cutoff))
    latest = latest_issue_version(cand)
    # Distinct ids are combined per map task first, so a hot issue is sent once per task.
    old = tables.incidents.filter(F.col("_timestamp") < cutoff).select(F.col("issue_id").alias("id")).distinct()
    fresh = latest.join(old, "id", "left_anti")
    fresh_ids = fresh.select(F.col("id").alias("issue_id"))

    issue_incidents = tables.incidents.join(fresh_ids, "issue_id", "left_semi")
    recent_incidents = issue_incidents.filter(
        (F.col("origin") == opts.origin) & (F.col("_timestamp") >= cutoff))
    lin = incident_lineage(recent_incidents, tables.tests, tables.builds, tables.checkouts)
    ctx = _context_rows(lin, opts.boot_paths)
    totals = incident_totals(issue_incidents)
    return (fresh.join(ctx, fresh["id"] == ctx["issue_id"], "left").drop("issue_id")
            .join(totals, fresh["id"] == totals["issue_id"], "left")
            .withColumn("incident_count", F.coalesce("incident_count", F.lit(0)).cast("long"))
            .select(*NEW_ISSUE_COLUMNS))


ISSUE_DETAIL_COLUMNS = [
    "id", "version", "issue_timestamp", "comment", "misc", "context_kind", *CONTEXT_COLUMNS,
    "incident_count",
]


def issue_details(tables: ResultTables) -> DataFrame:
    """Every issue at its highest version with first build and first test context.

    No time, origin or path condition applies. An issue without context gets one
    row with NULL context columns.
    """
    latest = latest_issue_version(tables.issues).withColumnRenamed("_timestamp", "issue_timestamp")
    lin = incident_lineage(tables.incidents, tables.tests, tables.builds, tables.checkouts)
    ctx = _context_rows(lin, None)
    totals = incident_totals(tables.incidents)
    return (latest.join(ctx, latest["id"] == ctx["issue_id"], "left").drop("issue_id")
            .join(totals, latest["id"] == totals["issue_id"], "left")
            .withColumn("incident_count", F.coalesce("incident_count", F.lit(0)).cast("long"))
            .select(*ISSUE_DETAIL_COLUMNS))


def issue_kind(details: DataFrame) -> DataFrame:
    """Report kind per issue: build if any detail row names a build, else boot."""
    kinded = details.withColumn("_kind", report_kind(F.col("build_id"), F.col("test_id")))
    return (kinded.filter(F.col("_kind").isNotNull())
            .groupBy(F.col("id").alias("issue_id"))
            .agg(F.max((F.col("_kind") == "build").cast("int")).alias("_b"))
            .select("issue_id", F.when(F.col("_b") == 1, "build").otherwise("boot").alias("type")))


def issues_newest_first(new: DataFrame) -> DataFrame:
    """New-issue rows numbered as the digest lists them: newest first incident first."""
    return global_position(
        new.select("id", "context_kind", "first_seen"),
        [F.desc_nulls_first("first_seen"), F.asc("id"), F.asc_nulls_first("context_kind")],
    )


def comment_snippets(issues: DataFrame) -> DataFrame:
    """Subject-line form of every issue's latest comment."""
    return latest_issue_version(issues).select("id", comment_snippet(F.col("comment")).alias("snippet"))


def issue_log_excerpts(issues: DataFrame) -> DataFrame:
    """Error log excerpt of each issue's latest version, with its line count."""
    latest = latest_issue_version(issues)
    excerpt = log_excerpt(F.col("misc"))
    return latest.select(
        "id", "version", has_top_level_key(F.col("misc"), "logspec").alias("has_logspec"),
        excerpt.alias("excerpt"), line_count(excerpt).alias("excerpt_lines"),
    )


def kinded_new_issues(new: DataFrame) -> DataFrame:
    """One new-issue row per id with its report type; build context preferred.

    A row is ``build`` when it names a build, else ``boot`` when it names a test;
    rows naming neither are dropped.
    """
    kinded = new.withColumn("type", report_kind(F.col("build_id"), F.col("test_id"))).filter(
        F.col("type").isNotNull())
    return first_per_key(kinded, ["id"], [
        F.desc((F.col("type") == "build").cast("int")),
        F.desc((F.col("context_kind") == "build").cast("int")),
    ])


# Independent DuckDB SQL over the raw tables, stating what each job returns.
AS_OF_SQL = "TIMESTAMPTZ '2026-12-01 00:00:00+00'"
NEW_ISSUE_CUTOFF_SQL = f"({AS_OF_SQL} - INTERVAL 4 DAY)"

LATEST_ISSUE_VERSION_SQL = """
SELECT id, version, _timestamp, origin, comment, misc FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) AS rn FROM (SELECT DISTINCT * FROM issues))
WHERE rn = 1"""

INCIDENT_COUNTS_SQL = """
SELECT i.id AS issue_id, count(DISTINCT n.id) AS incident_count
FROM (SELECT DISTINCT id FROM issues) i LEFT JOIN incidents n ON n.issue_id = i.id
GROUP BY i.id"""

FIRST_INCIDENT_SQL = "WITH " + LINEAGE_CTE_SQL + """
SELECT issue_id, kind, incident_id, incident_timestamp AS first_seen, build_id, test_id, checkout_id, tree_name,
       git_repository_url, git_repository_branch, git_commit_hash
FROM (SELECT *, row_number() OVER (PARTITION BY issue_id, kind ORDER BY incident_timestamp, incident_id) AS rn
      FROM lineage) WHERE rn = 1"""

PREVIOUSLY_SEEN_ISSUES_SQL = f"""
SELECT r.id, min(n._timestamp) AS oldest_incident
FROM (SELECT DISTINCT id FROM issues WHERE origin = 'ci' AND _timestamp >= {NEW_ISSUE_CUTOFF_SQL}) r
JOIN incidents n ON n.issue_id = r.id
GROUP BY r.id HAVING min(n._timestamp) < {NEW_ISSUE_CUTOFF_SQL}"""

RECENT_EXCEPT_SEEN_SQL = f"""
SELECT DISTINCT id FROM issues WHERE origin = 'ci' AND _timestamp >= {NEW_ISSUE_CUTOFF_SQL}
EXCEPT
SELECT issue_id FROM incidents WHERE _timestamp < {NEW_ISSUE_CUTOFF_SQL}"""

_CONTEXT_SQL = """
ctx AS (
  SELECT * FROM (
    SELECT l.*, CASE WHEN kind = 'build' THEN 'build' ELSE 'boot' END AS context_kind,
           row_number() OVER (PARTITION BY issue_id, CASE WHEN kind = 'build' THEN 'build' ELSE 'boot' END
                              ORDER BY incident_timestamp, incident_id) AS crn
    FROM lineage l WHERE {where})
  WHERE crn = 1
),
counts AS (SELECT issue_id, count(DISTINCT id) AS n FROM incidents GROUP BY issue_id)"""

NEW_ISSUES_SQL = "WITH " + LINEAGE_CTE_SQL + "," + _CONTEXT_SQL.format(
    where=f"origin = 'ci' AND incident_timestamp >= {NEW_ISSUE_CUTOFF_SQL} "
          "AND (kind = 'build' OR test_path IN ('boot', 'boot.nfs'))") + f""",
cand AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) AS rn
    FROM (SELECT DISTINCT * FROM issues) WHERE origin = 'ci' AND _timestamp >= {NEW_ISSUE_CUTOFF_SQL})
  WHERE rn = 1
    AND id NOT IN (SELECT issue_id FROM incidents WHERE _timestamp < {NEW_ISSUE_CUTOFF_SQL})
)
SELECT c.id, c.version, c.comment, c.misc, x.context_kind, x.incident_timestamp AS first_seen, x.build_id,
       x.test_id, x.tree_name, x.git_repository_url, x.git_repository_branch, x.git_commit_hash,
       x.git_commit_name, coalesce(k.n, 0) AS incident_count
FROM cand c LEFT JOIN ctx x ON x.issue_id = c.id LEFT JOIN counts k ON k.issue_id = c.id"""

ISSUE_DETAILS_SQL = "WITH " + LINEAGE_CTE_SQL + "," + _CONTEXT_SQL.format(where="true") + """,
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) AS rn
                 FROM (SELECT DISTINCT * FROM issues)) WHERE rn = 1
)
SELECT c.id, c.version, c._timestamp AS issue_timestamp, c.comment, c.misc, x.context_kind,
       x.incident_timestamp AS first_seen, x.build_id, x.test_id, x.tree_name, x.git_repository_url,
       x.git_repository_branch, x.git_commit_hash, x.git_commit_name, coalesce(k.n, 0) AS incident_count
FROM latest c LEFT JOIN ctx x ON x.issue_id = c.id LEFT JOIN counts k ON k.issue_id = c.id"""

ISSUE_KIND_SQL = "WITH details AS (" + ISSUE_DETAILS_SQL.replace("WITH ", "WITH ", 1) + """),
kinded AS (
  SELECT id, CASE WHEN coalesce(build_id, '') <> '' THEN 'build'
                  WHEN coalesce(test_id, '') <> '' THEN 'boot' END AS k
  FROM details)
SELECT id AS issue_id, CASE WHEN bool_or(k = 'build') THEN 'build' ELSE 'boot' END AS type
FROM kinded WHERE k IS NOT NULL GROUP BY id"""

COMMENT_SNIPPETS_SQL = "SELECT id, CASE WHEN length(comment) <= 70 THEN comment " \
    "ELSE substring(comment, 1, 67) || '...' END AS snippet FROM (" + LATEST_ISSUE_VERSION_SQL + ")"

ISSUE_LOG_EXCERPTS_SQL = """
SELECT id, version,
       coalesce(json_valid(misc) AND json_type(misc) = 'OBJECT' AND list_contains(json_keys(misc), 'logspec'), false)
         AS has_logspec,
       CASE WHEN json_valid(misc) THEN json_extract_string(misc, '$.logspec.error.log_excerpt') END AS excerpt,
       CAST(len(string_split(CASE WHEN json_valid(misc) THEN json_extract_string(misc, '$.logspec.error.log_excerpt')
                                  END, chr(10))) AS INTEGER) AS excerpt_lines
FROM (""" + LATEST_ISSUE_VERSION_SQL + ")"

ISSUES_NEWEST_FIRST_SQL = "SELECT id, context_kind, first_seen, CAST(row_number() OVER (" \
    "ORDER BY first_seen DESC NULLS FIRST, id ASC, context_kind ASC NULLS FIRST) AS INTEGER) AS position FROM (" \
    + NEW_ISSUES_SQL + ")"
