"""How trees and branches develop over the weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ciwatch.operators.filters import hardware_filter
from ciwatch.operators.lineage import LINEAGE_CTE_SQL, RUNS_CTE_SQL, incident_lineage, test_runs
from ciwatch.operators.ranking import materialize, newest_first_key
from ciwatch.operators.status import classify
from ciwatch.options import RunOptions
from ciwatch.sources.results import ResultTables

TREE_SERIES = ["tree_name", "platform", "config_name", "path"]


def tree_regression_rate(tables: ResultTables, opts: RunOptions) -> DataFrame:
    """Per tree and ISO week: new issues, series that ran, and how many regressed or were fixed.

    A series' verdict for a week takes in the last run before that week, so a flip between two
    weeks counts in the later one. Each run finds the next newer run of its series; when that
    one ran in another week, the older run joins that week as well.
    """
    week = lambda time: F.to_date(F.date_trunc("week", time))
    runs = test_runs(tables.tests.filter(F.col("origin") == opts.origin), tables.builds, tables.checkouts)
    runs = hardware_filter(runs, "platform", opts.excluded_platforms).filter(F.col("tree_name").isNotNull() & F.col("start_time").isNotNull())
    runs = runs.select(*TREE_SERIES, "start_time", "test_id", "status", week(F.col("start_time")).alias("ran"))
    newer = F.lag("ran").over(Window.partitionBy(*TREE_SERIES).orderBy(F.desc("start_time"), F.asc("test_id")))
    runs = runs.withColumn("newer", newer)
    weeks = F.when(F.col("newer") != F.col("ran"), F.array("ran", "newer")).otherwise(F.array("ran"))
    verdicts = classify(runs.withColumn("week", F.explode(weeks)), [*TREE_SERIES, "week"], newest_first_key(F.col("start_time"), F.col("test_id")))
    series = verdicts.groupBy("tree_name", "week").agg(
        F.count(F.lit(1)).alias("series"), F.count_if(F.col("verdict") == "regression").alias("regressed"),
        F.count_if(F.col("verdict") == "fixed").alias("fixed"))

    lineage = incident_lineage(tables.incidents, tables.tests, tables.builds, tables.checkouts)
    first = lineage.groupBy("issue_id").agg(F.min(F.struct("incident_timestamp", "incident_id", "kind", "tree_name")).alias("first"))
    found = (first.select("first.tree_name", week(F.col("first.incident_timestamp")).alias("week")).filter(F.col("tree_name").isNotNull())
             .groupBy("tree_name", "week").agg(F.count(F.lit(1)).alias("new_issues")))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return found.join(series, ["tree_name", "week"], "full").select(
        "tree_name", "week", count("new_issues"), count("series"), count("regressed"), count("fixed"),
        (F.col("regressed") / F.col("series")).alias("regression_rate"))


BRANCH = ["git_repository_url", "git_repository_branch"]
MICROS_PER_HOUR = 3_600_000_000


def _own_runs(tables: ResultTables, opts: RunOptions) -> DataFrame:
    """Runs of our origin on checkouts of our origin."""
    return test_runs(tables.tests.filter(F.col("origin") == opts.origin), tables.builds,
                     tables.checkouts.filter(F.col("origin") == opts.origin))


def result_delays(tables: ResultTables, opts: RunOptions) -> DataFrame:
    """Per branch, how long after a checkout its results arrive.

    Returns the share of runs that arrived within the ages between which a checkout is summarised, and the
    delays, in hours, that half, 95 and 99 percent of the runs don't exceed. The delays are exact
    and found in two steps, so that a busy branch is never sorted in one task: counts per minute tell
    in which minute each one lies, and only the runs of that minute are ranked.
    """
    delay = F.unix_micros("test_timestamp") - F.unix_micros("checkout_timestamp")
    runs = materialize(_own_runs(tables, opts).select(*BRANCH, "checkout_id", delay.alias("delay")).withColumn(
        "minute", F.floor(F.col("delay") / 60_000_000)))
    within = lambda age: (F.count_if(F.col("delay") <= int(age.total_seconds() * 1_000_000)) / F.count(F.lit(1)))
    totals = runs.groupBy(*BRANCH).agg(
        F.countDistinct("checkout_id").alias("checkouts"), F.count(F.lit(1)).alias("runs"),
        within(opts.settle_min_age).alias("share_5h"), within(opts.settle_max_age).alias("share_29h"))

    minutes = runs.groupBy(*BRANCH, "minute").agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*BRANCH).orderBy("minute"))
    minutes = minutes.withColumn("before", upto - F.col("n")).join(totals.select(*BRANCH, "runs"), BRANCH)
    percent = F.explode(F.array(*map(F.lit, (50, 95, 99))))
    rank = F.floor((F.col("percent") * F.col("runs") + 99) / 100) - F.col("before")
    wanted = minutes.withColumn("percent", percent).withColumn("rank", rank).filter("rank BETWEEN 1 AND n")
    order = F.row_number().over(Window.partitionBy(*BRANCH, "percent").orderBy("delay"))
    found = (runs.join(wanted.select(*BRANCH, "minute", "percent", "rank"), [*BRANCH, "minute"]).withColumn("place", order)
             .filter("place = rank").groupBy(*BRANCH)
             .agg(*[(F.max(F.when(F.col("percent") == p, F.col("delay"))) / MICROS_PER_HOUR).alias(f"hours_{p}") for p in (50, 95, 99)]))
    return totals.join(found, BRANCH)


def stopped_tests(tables: ResultTables, opts: RunOptions) -> DataFrame:
    """Tests that have been away from their branch for longer than ever before.

    A branch's checkouts with runs are numbered in time, so a test's gaps are differences of numbers.
    Checkouts too young to have all results don't count, and neither do container runs.
    """
    runs = hardware_filter(_own_runs(tables, opts), "platform", opts.excluded_platforms).filter(
        F.col("checkout_timestamp") <= F.lit(opts.as_of - opts.settle_min_age))
    runs = materialize(runs.select(*BRANCH, "platform", "path", "checkout_id", "checkout_timestamp", "git_commit_hash").distinct())
    checkouts = runs.select(*BRANCH, "checkout_id", "checkout_timestamp").distinct()
    checkouts = checkouts.withColumn("number", F.row_number().over(Window.partitionBy(*BRANCH).orderBy("checkout_timestamp", "checkout_id")))
    latest = checkouts.groupBy(*BRANCH).agg(F.max("number").alias("latest"))
    series = [*BRANCH, "platform", "path"]
    placed = runs.join(checkouts.select(*BRANCH, "checkout_id", "number"), [*BRANCH, "checkout_id"])
    skipped = F.col("number") - F.lag("number").over(Window.partitionBy(*series).orderBy("number")) - 1
    last = F.max(F.struct("number", "checkout_id", "checkout_timestamp", "git_commit_hash"))
    found = placed.withColumn("skipped", skipped).groupBy(*series).agg(
        F.count(F.lit(1)).alias("checkouts"), F.max("skipped").cast("long").alias("longest_gap"), last.alias("last"))
    missed = (F.col("latest") - F.col("last.number")).cast("long")
    return found.join(latest, BRANCH).withColumn("missed", missed).filter("checkouts >= 2 AND missed > longest_gap").select(
        *series, "checkouts", "missed", "longest_gap", F.col("last.checkout_id").alias("last_checkout_id"),
        F.col("last.checkout_timestamp").alias("last_checkout_timestamp"), F.col("last.git_commit_hash").alias("last_commit"))


def pass_rate_shifts(tables: ResultTables, opts: RunOptions) -> DataFrame:
    """Where each test's pass rate changed most: its runs are cut in two at every place and the strongest cut is kept.

    ``strength`` is the share of the results' variance that the cut explains: 1 when a test only passed
    before and only failed after (or the reverse), near 0 for a test that is as flaky as ever. Tests
    with one status only have no cut. Cuts that are equal up to rounding tie, and the earliest wins.

    Runs are counted per series and hour first, so a busy series is split over the tasks: the hours'
    running sums tell how many runs came before each hour, and only an hour's own runs are sorted.
    """
    series, hour = [*BRANCH, "platform", "path"], [*BRANCH, "platform", "path", "hour"]
    runs = test_runs(tables.tests.filter(F.col("status").isin("PASS", "FAIL") & F.col("start_time").isNotNull()), tables.builds, tables.checkouts)
    runs = hardware_filter(runs, "platform", opts.excluded_platforms).select(
        *series, F.date_trunc("hour", "start_time").alias("hour"), "start_time", "test_id", "git_commit_hash",
        (F.col("status") == "PASS").cast("long").alias("passed"))

    hours = runs.groupBy(*hour).agg(F.count(F.lit(1)).alias("n"), F.sum("passed").alias("p"),
                                    F.max(F.struct("start_time", "test_id"))["test_id"].alias("newest"))
    whole, upto = Window.partitionBy(*series), Window.partitionBy(*series).orderBy("hour")
    hours = hours.select(
        *hour, F.sum("n").over(whole).alias("runs"), F.sum("p").over(whole).alias("passes"), F.lag("newest").over(upto).alias("newest_before"),
        (F.sum("n").over(upto) - F.col("n")).alias("n_before"), (F.sum("p").over(upto) - F.col("p")).alias("p_before"),
    ).filter("passes BETWEEN 1 AND runs - 1")

    # Each run but a series' first is the first one after a cut.
    order = Window.partitionBy(*hour).orderBy("start_time", "test_id")
    earlier = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cuts = runs.join(hours, hour).select(
        *hour, "runs", (F.col("n_before") + F.row_number().over(order) - 1).alias("runs_before"),
        (F.col("p_before") + F.sum("passed").over(earlier) - F.col("passed")).alias("passes_before"), "passes",
        F.coalesce(F.lag("test_id").over(order), "newest_before").alias("last_before_id"),
        F.col("test_id").alias("first_after_id"), F.col("git_commit_hash").alias("first_after_commit")).filter("runs_before > 0")
    cuts = (cuts.withColumn("runs_after", F.col("runs") - F.col("runs_before"))
            .withColumn("rate_before", F.col("passes_before") / F.col("runs_before"))
            .withColumn("rate_after", (F.col("passes") - F.col("passes_before")) / F.col("runs_after")))
    rate = F.col("passes") / F.col("runs")
    explained = F.col("runs_before") / F.col("runs") * (F.col("runs_after") / F.col("runs")) * F.pow(F.col("rate_before") - F.col("rate_after"), F.lit(2))
    cuts = cuts.withColumn("strength", explained / (rate * (1 - rate)))
    # What is weaker than its own hour's best can't win, so few rows per hour are left to compare.
    for keys in (hour, series):
        best = F.max("strength").over(Window.partitionBy(*keys))
        cuts = cuts.withColumn("best", best).filter(F.col("strength") >= F.col("best") * (1 - 1e-9))
    columns = ["runs_before", "runs_after", "rate_before", "rate_after", "strength", "last_before_id", "first_after_id", "first_after_commit"]
    return cuts.groupBy(*series).agg(F.min_by(F.struct(*columns), "runs_before").alias("cut")).select(*series, "cut.*")


# Independent DuckDB SQL over the raw tables, stating what each job returns.
TREE_REGRESSION_RATE_SQL = "WITH " + RUNS_CTE_SQL + "," + LINEAGE_CTE_SQL + """,
kept AS (
  SELECT tree_name, platform, config_name, path, start_time, test_id, status,
         CAST(date_trunc('week', start_time AT TIME ZONE 'UTC') AS DATE) AS week
  FROM runs WHERE origin = 'ci' AND tree_name IS NOT NULL AND start_time IS NOT NULL
              AND platform IS NOT NULL AND platform <> 'kubernetes'
),
active AS (SELECT DISTINCT tree_name, platform, config_name, path, week FROM kept),
in_week AS (
  SELECT a.*, k.start_time, k.test_id, k.status, k.week AS ran,
         row_number() OVER (PARTITION BY a.tree_name, a.platform, a.config_name, a.path, a.week, k.week = a.week
                            ORDER BY k.start_time DESC, k.test_id) AS rn
  FROM active a JOIN kept k ON k.tree_name = a.tree_name AND k.platform = a.platform AND k.path = a.path
                           AND k.config_name IS NOT DISTINCT FROM a.config_name AND k.week <= a.week
),
coded AS (
  SELECT tree_name, platform, config_name, path, week,
         string_agg(CASE WHEN status = 'PASS' THEN 'P' WHEN status = 'FAIL' THEN 'F' ELSE 'O' END, ''
                    ORDER BY start_time DESC, test_id) AS code,
         count(DISTINCT status) + CAST(bool_or(status IS NULL) AS INTEGER) AS n_status
  FROM in_week WHERE ran = week OR rn = 1 GROUP BY ALL
),
series AS (
  SELECT tree_name, week, count(*) AS series,
         count(*) FILTER (WHERE n_status > 1 AND regexp_matches(code, '^F+P+$')) AS regressed,
         count(*) FILTER (WHERE n_status > 1 AND regexp_matches(code, '^P+F+$')) AS fixed
  FROM coded GROUP BY tree_name, week
),
firsts AS (
  SELECT tree_name, CAST(date_trunc('week', incident_timestamp AT TIME ZONE 'UTC') AS DATE) AS week, count(*) AS new_issues
  FROM (SELECT *, row_number() OVER (PARTITION BY issue_id ORDER BY incident_timestamp, incident_id, kind) AS rn FROM lineage)
  WHERE rn = 1 AND tree_name IS NOT NULL GROUP BY ALL
)
SELECT coalesce(s.tree_name, f.tree_name) AS tree_name, coalesce(s.week, f.week) AS week,
       coalesce(f.new_issues, 0) AS new_issues, coalesce(s.series, 0) AS series, coalesce(s.regressed, 0) AS regressed,
       coalesce(s.fixed, 0) AS fixed, s.regressed / s.series AS regression_rate
FROM series s FULL JOIN firsts f ON f.tree_name = s.tree_name AND f.week = s.week"""


RESULT_DELAYS_SQL = "WITH " + RUNS_CTE_SQL + """,
late AS (
  SELECT git_repository_url, git_repository_branch, checkout_id, epoch_us(test_timestamp) - epoch_us(checkout_timestamp) AS delay
  FROM runs WHERE origin = 'ci' AND checkout_origin = 'ci'
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY git_repository_url, git_repository_branch ORDER BY delay) AS rn,
         count(*) OVER (PARTITION BY git_repository_url, git_repository_branch) AS n
  FROM late
)
SELECT git_repository_url, git_repository_branch, count(DISTINCT checkout_id) AS checkouts, count(*) AS runs,
       count(*) FILTER (WHERE delay <= 18000000000) / count(*) AS share_5h,
       count(*) FILTER (WHERE delay <= 104400000000) / count(*) AS share_29h,
       min(delay) FILTER (WHERE rn * 100 >= n * 50) / 3600000000.0 AS hours_50,
       min(delay) FILTER (WHERE rn * 100 >= n * 95) / 3600000000.0 AS hours_95,
       min(delay) FILTER (WHERE rn * 100 >= n * 99) / 3600000000.0 AS hours_99
FROM ranked GROUP BY git_repository_url, git_repository_branch"""

STOPPED_TESTS_SQL = "WITH " + RUNS_CTE_SQL + """,
kept AS (
  SELECT DISTINCT git_repository_url, git_repository_branch, platform, path, checkout_id, checkout_timestamp, git_commit_hash
  FROM runs WHERE origin = 'ci' AND checkout_origin = 'ci' AND platform <> 'kubernetes'
              AND checkout_timestamp <= TIMESTAMPTZ '2026-11-30 19:00:00+00'
),
numbered AS (
  SELECT *, dense_rank() OVER (PARTITION BY git_repository_url, git_repository_branch
                               ORDER BY checkout_timestamp, checkout_id) AS number FROM kept
),
gaps AS (
  SELECT *, number - 1 - lag(number) OVER (PARTITION BY git_repository_url, git_repository_branch, platform, path
                                           ORDER BY number) AS gap,
         max(number) OVER (PARTITION BY git_repository_url, git_repository_branch) AS latest,
         max(number) OVER (PARTITION BY git_repository_url, git_repository_branch, platform, path) AS newest
  FROM numbered
)
SELECT git_repository_url, git_repository_branch, platform, path, count(*) AS checkouts,
       max(latest) - max(number) AS missed, max(gap) AS longest_gap, arg_max(checkout_id, number) AS last_checkout_id,
       max(checkout_timestamp) AS last_checkout_timestamp,
       max(git_commit_hash) FILTER (WHERE number = newest) AS last_commit
FROM gaps GROUP BY git_repository_url, git_repository_branch, platform, path
HAVING count(*) >= 2 AND max(latest) - max(number) > max(gap)"""

PASS_RATE_SHIFTS_SQL = "WITH " + RUNS_CTE_SQL + """,
kept AS (
  SELECT git_repository_url, git_repository_branch, platform, path, test_id, git_commit_hash, CAST(status = 'PASS' AS INTEGER) AS ok,
         row_number() OVER s AS k, lag(test_id) OVER s AS previous
  FROM runs WHERE status IN ('PASS', 'FAIL') AND start_time IS NOT NULL AND platform <> 'kubernetes'
  WINDOW s AS (PARTITION BY git_repository_url, git_repository_branch, platform, path ORDER BY start_time, test_id)
),
cuts AS (
  SELECT b.git_repository_url, b.git_repository_branch, b.platform, b.path, b.k, b.previous, b.test_id, b.git_commit_hash,
         count(*) FILTER (WHERE a.k < b.k) AS n1, count(*) FILTER (WHERE a.k >= b.k) AS n2,
         avg(a.ok) FILTER (WHERE a.k < b.k) AS r1, avg(a.ok) FILTER (WHERE a.k >= b.k) AS r2, avg(a.ok) AS r
  FROM kept b JOIN kept a USING (git_repository_url, git_repository_branch, platform, path)
  WHERE b.k > 1 GROUP BY ALL
),
rated AS (
  SELECT *, n1 * n2 * (r1 - r2) ** 2 / ((n1 + n2) ** 2 * r * (1 - r)) AS strength FROM cuts WHERE r > 0 AND r < 1
),
tied AS (
  SELECT * FROM rated
  QUALIFY strength >= (1 - 1e-9) * max(strength) OVER (PARTITION BY git_repository_url, git_repository_branch, platform, path)
)
SELECT git_repository_url, git_repository_branch, platform, path, n1 AS runs_before, n2 AS runs_after, r1 AS rate_before,
       r2 AS rate_after, strength, previous AS last_before_id, test_id AS first_after_id, git_commit_hash AS first_after_commit
FROM tied QUALIFY row_number() OVER (PARTITION BY git_repository_url, git_repository_branch, platform, path ORDER BY k) = 1"""
