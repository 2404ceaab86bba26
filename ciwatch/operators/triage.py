"""Failures nobody explained yet, and where an issue was fixed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from ciwatch.operators.filters import non_empty, passing_filter
from ciwatch.operators.impact import PASS_KEYS, TAINTED_COMMITS_SQL
from ciwatch.operators.lineage import RUNS_CTE_SQL, incident_lineage, test_runs
from ciwatch.operators.ranking import materialize, newest_first_key
from ciwatch.options import RunOptions
from ciwatch.sources.results import ResultTables


def untriaged_failures(tables: ResultTables) -> DataFrame:
    """Failing tests without an incident, per branch, path and platform, with the likeliest known issue.

    ``failures`` counts all failed runs of the group and ``unexplained`` those that no incident
    names; groups without such a run are left out. The likeliest issue is the one with most
    distinct incidents on the same path and platform, on any branch. Incidents are counted per
    issue before they meet, so an issue with a large share of them stays spread out.
    """
    named = tables.incidents.filter(non_empty(F.col("test_id"))).select(
        "test_id", "issue_id", F.col("id").alias("incident_id")).distinct()
    runs = test_runs(tables.tests, tables.builds, tables.checkouts).select(
        "test_id", "status", "start_time", "path", "platform", "git_repository_url", "git_repository_branch")
    fails = runs.filter(F.col("status") == "FAIL").join(
        named.select("test_id", F.lit(True).alias("known")).distinct(), "test_id", "left")
    open_run = F.when(F.col("known").isNull(), F.col("test_id"))
    groups = fails.groupBy("git_repository_url", "git_repository_branch", "path", "platform").agg(
        F.count(F.lit(1)).alias("failures"), F.count(open_run).alias("unexplained"),
        F.min_by("test_id", F.when(F.col("known").isNull(), newest_first_key(F.col("start_time"), F.col("test_id")))).alias("newest_test_id"))

    causes = (runs.filter(F.col("platform").isNotNull()).select("test_id", "path", "platform").join(named, "test_id")
              .select("path", "platform", "issue_id", "incident_id").distinct()
              .groupBy("path", "platform", "issue_id").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("path", "platform").agg(F.min_by("issue_id", F.struct(-F.col("n"), "issue_id")).alias("likely_issue_id")))
    return groups.filter("unexplained > 0").join(causes, ["path", "platform"], "left").select(
        "git_repository_url", "git_repository_branch", "path", "platform", "failures", "unexplained", "newest_test_id", "likely_issue_id")


def issue_fixes(tables: ResultTables, opts: RunOptions) -> DataFrame:
    """For every issue and place it hit, the first later checkout that passes there on a clean commit.

    A place is a platform, path, repository and branch. The search starts behind the newest
    checkout on which the issue showed there, and skips commits that carried the issue anywhere.

    Each place's passes are put in line with its bad checkouts, which shows the next pass behind
    each of them. Only where its commit is tainted does the search go on, by the passes' numbers
    and eight times as far each time. So an issue meets neither all later passes of a place nor
    all passes of a commit.
    """
    checkout = F.struct("checkout_id", "git_commit_hash", "checkout_timestamp")
    newest = lambda c: F.min_by(c, newest_first_key(c["checkout_timestamp"], c["checkout_id"])).alias("bad")
    # Incidents meet the tests once, for the commits that carried an issue as well as for the places it hit.
    hits = materialize(incident_lineage(tables.incidents.filter(non_empty(F.col("test_id"))), tables.tests, tables.builds, tables.checkouts)
                       .filter(F.col("kind") == "test").withColumnRenamed("test_path", "path")
                       .groupBy("issue_id", *PASS_KEYS, "git_commit_hash").agg(newest(checkout)))
    bad = materialize(hits.filter(F.col("platform").isNotNull()).groupBy("issue_id", *PASS_KEYS).agg(newest(F.col("bad"))))

    # Other results are left out before the joins, as a filter doesn't move below the removal of copies.
    runs = test_runs(passing_filter(tables.tests), tables.builds, tables.checkouts).filter(F.col("platform").isNotNull())
    places = bad.select(*PASS_KEYS).distinct()
    passes = (runs.filter((F.col("checkout_origin") == opts.origin) & F.col("git_commit_hash").isNotNull())
              .join(places, PASS_KEYS, "left_semi").select(*PASS_KEYS, checkout.alias("good")).distinct())
    # From the newest on, per place: each pass gets a number, each bad checkout that of the next pass behind it.
    line = passes.select(*PASS_KEYS, "good", F.lit(None).cast("string").alias("issue_id"), F.col("good.checkout_timestamp").alias("at"),
                         F.col("good.checkout_id").alias("tie")).unionByName(
        bad.select(*PASS_KEYS, F.lit(None).cast(passes.schema["good"].dataType).alias("good"), "issue_id",
                   F.col("bad.checkout_timestamp").alias("at"), F.lit(None).cast("string").alias("tie")))
    order = Window.partitionBy(*PASS_KEYS).orderBy(F.desc("at"), F.desc_nulls_first("tie")).rowsBetween(Window.unboundedPreceding, 0)
    line = materialize(line.select(*PASS_KEYS, "issue_id", "good", F.count("good").over(order).alias("position"),
                                   F.when(F.col("good").isNull(), F.last("good", ignorenulls=True).over(order)).alias("next")))
    passes = line.filter("good IS NOT NULL").select(*PASS_KEYS, "position", "good", "good.git_commit_hash")
    starts = line.filter("next IS NOT NULL").select("issue_id", *PASS_KEYS, "position", "next")

    place = ["issue_id", *PASS_KEYS]
    tainted = materialize(hits.filter(F.col("git_commit_hash").isNotNull())
                          .select("issue_id", "git_commit_hash", F.lit(True).alias("tainted")).distinct())
    searches = materialize(starts.withColumn("git_commit_hash", F.col("next.git_commit_hash"))
                           .join(tainted, ["issue_id", "git_commit_hash"], "left_semi").select(*place, "position"))
    found, width = [starts.join(searches, place, "left_anti").select(*place, F.col("next").alias("good"))], 8
    while not (searches := searches.filter("position > 1")).isEmpty():
        ahead = searches.withColumn("position", F.explode(F.sequence(F.col("position") - 1, F.col("position") - width)))
        seen = materialize(ahead.join(passes, [*PASS_KEYS, "position"]).join(tainted, ["issue_id", "git_commit_hash"], "left")
                           .groupBy(*place).agg(F.min("position").alias("position"),
                                                F.max_by("good", F.when(F.col("tainted").isNull(), F.col("position"))).alias("good")))
        found.append(seen.filter("good IS NOT NULL").drop("position"))
        searches, width = seen.filter("good IS NULL").drop("good"), 8 * width
    fixes = reduce(DataFrame.unionByName, found)
    return bad.join(fixes, ["issue_id", *PASS_KEYS], "left").select(
        "issue_id", *PASS_KEYS, F.col("bad.checkout_id").alias("bad_checkout_id"), F.col("bad.git_commit_hash").alias("bad_commit"),
        F.col("good.checkout_id").alias("fix_checkout_id"), F.col("good.git_commit_hash").alias("fix_commit"),
        F.col("good.checkout_timestamp").alias("fix_timestamp"))


# Independent DuckDB SQL over the raw tables, stating what each job returns.
UNTRIAGED_FAILURES_SQL = "WITH " + RUNS_CTE_SQL + """,
hits AS (
  SELECT path, platform, issue_id, count(DISTINCT incident_id) AS n
  FROM (SELECT r.path, r.platform, i.issue_id, i.id AS incident_id FROM runs r JOIN incidents i ON i.test_id = r.test_id)
  WHERE platform IS NOT NULL GROUP BY path, platform, issue_id
),
likely AS (
  SELECT path, platform, issue_id FROM (
    SELECT *, row_number() OVER (PARTITION BY path, platform ORDER BY n DESC, issue_id) AS rn FROM hits) WHERE rn = 1
),
fails AS (
  SELECT *, test_id IN (SELECT test_id FROM incidents WHERE test_id IS NOT NULL) AS known FROM runs WHERE status = 'FAIL'
),
newest AS (
  SELECT *, row_number() OVER (PARTITION BY git_repository_url, git_repository_branch, path, platform
                               ORDER BY start_time DESC NULLS LAST, test_id) AS rn FROM fails WHERE NOT known
),
counted AS (
  SELECT git_repository_url, git_repository_branch, path, platform, count(*) AS failures,
         count(*) FILTER (WHERE NOT known) AS unexplained
  FROM fails GROUP BY ALL
)
SELECT c.*, n.test_id AS newest_test_id, l.issue_id AS likely_issue_id
FROM counted c
JOIN newest n ON n.rn = 1 AND n.git_repository_url = c.git_repository_url AND n.path = c.path
             AND n.git_repository_branch = c.git_repository_branch AND n.platform IS NOT DISTINCT FROM c.platform
LEFT JOIN likely l ON l.path = c.path AND l.platform = c.platform"""

ISSUE_FIXES_SQL = "WITH " + RUNS_CTE_SQL + """,
tainted AS (""" + TAINTED_COMMITS_SQL + """),
bad AS (
  SELECT * FROM (
    SELECT i.issue_id, r.*, row_number() OVER (
             PARTITION BY i.issue_id, r.platform, r.path, r.git_repository_url, r.git_repository_branch
             ORDER BY r.checkout_timestamp DESC, r.checkout_id) AS rn
    FROM runs r JOIN (SELECT DISTINCT issue_id, test_id FROM incidents) i ON i.test_id = r.test_id
    WHERE r.platform IS NOT NULL)
  WHERE rn = 1
),
later AS (
  SELECT b.issue_id, b.platform, b.path, b.git_repository_url, b.git_repository_branch, p.checkout_id, p.git_commit_hash,
         p.checkout_timestamp, row_number() OVER (
           PARTITION BY b.issue_id, b.platform, b.path, b.git_repository_url, b.git_repository_branch
           ORDER BY p.checkout_timestamp, p.checkout_id) AS rn
  FROM bad b JOIN runs p ON p.platform = b.platform AND p.path = b.path AND p.git_repository_url = b.git_repository_url
                        AND p.git_repository_branch = b.git_repository_branch
                        AND p.checkout_timestamp > b.checkout_timestamp
  WHERE p.status = 'PASS' AND p.checkout_origin = 'ci' AND p.git_commit_hash IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM tainted t WHERE t.issue_id = b.issue_id AND t.git_commit_hash = p.git_commit_hash)
)
SELECT b.issue_id, b.platform, b.path, b.git_repository_url, b.git_repository_branch, b.checkout_id AS bad_checkout_id,
       b.git_commit_hash AS bad_commit, l.checkout_id AS fix_checkout_id, l.git_commit_hash AS fix_commit,
       l.checkout_timestamp AS fix_timestamp
FROM bad b LEFT JOIN later l
  ON l.rn = 1 AND l.issue_id = b.issue_id AND l.platform = b.platform AND l.path = b.path
 AND l.git_repository_url = b.git_repository_url AND l.git_repository_branch = b.git_repository_branch"""
