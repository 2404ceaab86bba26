"""What an issue breaks: build variants, boot platforms, onsets and last passes.

All jobs answer for every issue at once. Skewed issues are expected (one issue
may own a large share of all incidents), so per-issue results come from
aggregates with map-side partial aggregation or from rank filters that Spark
limits per map task before the shuffle.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, functions as F

from ciwatch.functions.json import platform_of
from ciwatch.functions.text import join_list
from ciwatch.operators.filters import (
    boot_filter, lookback_filter, non_empty, passing_filter, scope_filter,
)
from ciwatch.operators.lineage import (
    BRANCH_KEYS, LINEAGE_CTE_SQL, PLATFORM_SQL, RUNS_CTE_SQL, builds_view, incident_lineage, runs_on_branches, tests_view,
)
from ciwatch.operators.ranking import (
    first_per_key, materialize, newest_first_key, oldest_first_key, rank_within, top_n_per_key,
)
from ciwatch.options import RunOptions
from ciwatch.sources.results import ResultTables

VARIANT = ["config_name", "architecture", "compiler"]
PASS_KEYS = ["platform", "path", "git_repository_url", "git_repository_branch"]
def newest_pass() -> list:
    return [F.desc("test_timestamp"), F.asc("test_id")]


def affected_builds(incidents: DataFrame, builds: DataFrame) -> DataFrame:
    """Per issue and build variant, the newest build the issue hit, across all trees.

    NULL variant parts form their own value; ties on arrival go to the smaller id.
    """
    hits = (incidents.filter(non_empty(F.col("build_id"))).select("issue_id", "build_id")
            .join(builds_view(builds), "build_id"))
    newest = first_per_key(hits, ["issue_id", *VARIANT], [F.desc("build_timestamp"), F.asc("build_id")])
    return newest.select("issue_id", *VARIANT, "build_id", "checkout_id", "build_timestamp",
                         F.col("build_start_time").alias("start_time"))


def _boot_incident_tests(incidents: DataFrame, tests: DataFrame, opts: RunOptions) -> DataFrame:
    inc = incidents.filter(non_empty(F.col("test_id"))).select(
        F.col("id").alias("incident_id"), "issue_id", "test_id")
    boot = tests_view(boot_filter(tests, "path", opts.boot_paths)).filter(F.col("platform").isNotNull())
    return inc.join(boot, "test_id").dropDuplicates(["test_id", "incident_id"])


def platform_summary(incidents: DataFrame, tests: DataFrame, opts: RunOptions) -> DataFrame:
    """One aggregate per issue and boot platform: count, first and last time, newest test."""
    rows = _boot_incident_tests(incidents, tests, opts)
    newest = F.struct("test_id", "build_id", "path", "status", "start_time", "environment_compatible")
    return rows.groupBy("issue_id", "platform").agg(
        F.count(F.lit(1)).alias("platform_count"),
        F.min("test_timestamp").alias("oldest_timestamp"),
        F.max("test_timestamp").alias("last_seen"),
        F.min_by(newest, newest_first_key(F.col("test_timestamp"), F.col("test_id"))).alias("newest"),
    )


AFFECTED_PLATFORM_COLUMNS = [
    "issue_id", "platform", "platform_count", "oldest_timestamp", "test_id", "build_id", "path",
    "status", "start_time", "environment_compatible",
]


def affected_platforms(incidents: DataFrame, tests: DataFrame, opts: RunOptions) -> DataFrame:
    """Per issue, each boot platform it hit: incident count, oldest time, newest test."""
    return platform_summary(incidents, tests, opts).select(
        "issue_id", "platform", "platform_count", "oldest_timestamp", "newest.*",
    ).select(*AFFECTED_PLATFORM_COLUMNS)


def platform_onset(incidents: DataFrame, tests: DataFrame, opts: RunOptions) -> DataFrame:
    """Per issue and boot platform, first and last incident time and incident count."""
    return platform_summary(incidents, tests, opts).select(
        "issue_id", "platform", F.col("platform_count").alias("incident_count"),
        F.col("oldest_timestamp").alias("first_seen"), "last_seen",
    )


def hardware_compatibles(affected: DataFrame) -> DataFrame:
    """Hardware compatible strings of each affected platform as report text."""
    arr = F.col("environment_compatible")
    return affected.select(
        "issue_id", "platform",
        F.coalesce(F.when(arr.isNotNull(), F.size(arr)), F.lit(0)).cast("int").alias("compatible_count"),
        join_list(arr, " | ").alias("compatibles"),
    )


def tainted_commits(tables: ResultTables) -> DataFrame:
    """Distinct commits whose tests carried an incident of each issue; NULL hash included."""
    lin = incident_lineage(tables.incidents.filter(non_empty(F.col("test_id"))), tables.tests,
                           tables.builds, tables.checkouts)
    return lin.filter(F.col("kind") == "test").select("issue_id", "git_commit_hash").distinct()


def commits_hit(tables: ResultTables) -> DataFrame:
    """Per issue and commit that its test incidents ran on, the earliest of them with its branch; any path.

    Holds both the tainted commits and the first context of each issue, so tests and incidents meet only once.
    """
    lin = incident_lineage(tables.incidents.filter(non_empty(F.col("test_id"))), tables.tests,
                           tables.builds, tables.checkouts).filter(F.col("kind") == "test")
    return materialize(lin.groupBy("issue_id", "git_commit_hash").agg(
        F.min(F.struct("incident_timestamp", "incident_id", *BRANCH_KEYS)).alias("first")))


def onsets(tables: ResultTables, opts: RunOptions, affected: DataFrame | None = None,
           commits: DataFrame | None = None) -> DataFrame:
    """Per issue and affected platform: onset time and the keys a last pass must share."""
    plat = affected if affected is not None else affected_platforms(tables.incidents, tables.tests, opts)
    hit = commits if commits is not None else commits_hit(tables)
    context = hit.groupBy("issue_id").agg(F.min("first").alias("first")).select("issue_id", *[f"first.{c}" for c in BRANCH_KEYS])
    return materialize(plat.join(context, "issue_id").select(
        "issue_id", "platform", "path", "git_repository_url", "git_repository_branch",
        F.col("oldest_timestamp").alias("onset"),
    ))


def _candidate_tests(tests: DataFrame, keys: DataFrame) -> DataFrame:
    """Tests on a path some onset needs; the path filter reaches the scan side of the join."""
    return tests.join(keys.select("path").distinct(), "path", "left_semi")


def pass_candidates(tables: ResultTables, opts: RunOptions, onset_rows: DataFrame | None = None) -> DataFrame:
    """Up to ``pass_candidates`` newest passes strictly before each onset, ranked.

    A backward as-of join done in day buckets: for an onset on day d the answer
    lies among the passes of day d before the onset and the top-n passes of each
    earlier day. Passes are first reduced to the top-n per key and day, so a busy
    platform never multiplies its whole history against every onset.
    """
    n = opts.pass_candidates
    ons = (onset_rows if onset_rows is not None else onsets(tables, opts)).withColumn(
        "day", F.to_date("onset"))
    keys = ons.select(*PASS_KEYS).distinct()
    passes = (runs_on_branches(_candidate_tests(passing_filter(scope_filter(tables.tests, "origin", opts.origin)),
                                                keys), tables.builds, tables.checkouts, keys)
              .join(keys, PASS_KEYS, "left_semi")
              .select(*PASS_KEYS, "test_id", "test_timestamp", "start_time", "git_commit_hash",
                      "tree_name")
              .withColumn("day", F.to_date("test_timestamp")))
    same_day = ons.join(passes, [*PASS_KEYS, "day"]).filter(F.col("test_timestamp") < F.col("onset"))
    daily_top = top_n_per_key(passes, [*PASS_KEYS, "day"], newest_pass(), n, "_drn").drop("_drn")
    earlier = (ons.join(daily_top.withColumnRenamed("day", "pass_day"), PASS_KEYS)
               .filter(F.col("pass_day") < F.col("day")).drop("pass_day"))
    cols = ["issue_id", "platform", "test_id", "test_timestamp", "start_time", "git_commit_hash", "tree_name"]
    cands = same_day.select(*cols).unionByName(earlier.select(*cols))
    return top_n_per_key(cands, ["issue_id", "platform"], newest_pass(), n, "rank")


def recent_pass_candidates(tables: ResultTables, opts: RunOptions) -> DataFrame:
    return pass_candidates(tables, opts).select("issue_id", "platform", "rank", "test_id", "test_timestamp")


def last_pass_before(tables: ResultTables, opts: RunOptions) -> DataFrame:
    """The newest pass strictly before each onset on the same platform, path and branch."""
    return pass_candidates(tables, opts).filter(F.col("rank") == 1).select(
        "issue_id", "platform", "test_id", "test_timestamp", "start_time", "git_commit_hash", "tree_name")


def clean_pass_order() -> list:
    return [F.desc_nulls_first("build_start_time"), F.asc("test_id")]


def last_clean_pass(tables: ResultTables, opts: RunOptions, affected: DataFrame | None = None) -> DataFrame:
    """Per issue and affected platform, the recent pass on the newest build of a clean commit.

    A commit is clean for an issue when none of the issue's test incidents ran on
    it. As in SQL ``NOT IN``: a NULL tainted hash disqualifies every candidate of
    that issue, and a NULL candidate hash qualifies only when nothing is tainted.
    Passes are first reduced to the best one per key and commit, since the
    exclusion acts on whole commits, and numbered per key, best first. The tainted
    ones are found by their commit and numbered too: as long as both numberings run
    in step every pass so far is tainted, so the first clean one comes right behind
    them. So issues never meet all the passes of their platforms.
    """
    tainted = commits_hit(tables)
    ons = onsets(tables, opts, affected, tainted).drop("onset")
    keys = ons.select(*PASS_KEYS).distinct()
    recent = lookback_filter(passing_filter(tables.tests), "_timestamp", opts.as_of, opts.clean_pass_window)
    passes = (runs_on_branches(_candidate_tests(recent, keys), tables.builds,
                               scope_filter(tables.checkouts, "origin", opts.origin), keys)
              .join(keys, PASS_KEYS, "left_semi"))
    # An issue with an onset has a tainted commit, so a pass without a hash never qualifies.
    best = first_per_key(passes.filter(F.col("git_commit_hash").isNotNull()), [*PASS_KEYS, "git_commit_hash"], clean_pass_order())
    best = materialize(rank_within(best, PASS_KEYS, clean_pass_order(), "position").select(
        *PASS_KEYS, "position", "git_commit_hash", "test_id", "start_time"))
    ons = ons.join(tainted.filter(F.col("git_commit_hash").isNull()).select("issue_id"), "issue_id", "left_anti")
    branches = ons.select("issue_id", *BRANCH_KEYS).distinct()
    skipped = (tainted.join(branches, "issue_id").join(best.drop("test_id", "start_time"), ["git_commit_hash", *BRANCH_KEYS])
               .join(ons, ["issue_id", *PASS_KEYS], "left_semi"))
    in_step = (rank_within(skipped, ["issue_id", *PASS_KEYS], [F.asc("position")], "rank").filter("position = rank")
               .groupBy("issue_id", *PASS_KEYS).agg(F.count(F.lit(1)).alias("skipped")))
    target = ons.join(in_step, ["issue_id", *PASS_KEYS], "left").withColumn("position", F.coalesce("skipped", F.lit(0)) + 1)
    return target.join(best, [*PASS_KEYS, "position"]).select("issue_id", "platform", "test_id", "start_time", "git_commit_hash")


def platform_pass_status(tables: ResultTables, opts: RunOptions) -> DataFrame:
    """Each affected platform with its last clean pass; platforms that never passed kept."""
    plat = materialize(affected_platforms(tables.incidents, tables.tests, opts))
    clean = last_clean_pass(tables, opts, plat).select(
        "issue_id", "platform", F.col("start_time").alias("last_pass"),
        F.col("git_commit_hash").alias("last_pass_commit"), F.col("test_id").alias("last_pass_id"))
    return plat.join(clean, ["issue_id", "platform"], "left").select(
        "issue_id", "platform", "platform_count", "oldest_timestamp", "last_pass", "last_pass_commit",
        "last_pass_id")


def issue_spread(tables: ResultTables) -> DataFrame:
    """How widely each issue reaches: distinct trees, platforms, variants and commits."""
    lin = incident_lineage(tables.incidents, tables.tests, tables.builds, tables.checkouts)
    return lin.groupBy("issue_id").agg(
        F.countDistinct("incident_id").alias("incidents"),
        F.countDistinct("tree_name").alias("trees"),
        F.countDistinct("git_commit_hash").alias("commits"),
        F.countDistinct(F.when(F.col("kind") == "test", F.col("platform"))).alias("platforms"),
        F.countDistinct(F.when(F.col("kind") == "build", F.col("config_name"))).alias("variants"),
    )


# Base 2 logarithm of a full sketch's size: 0.8% relative standard deviation.
SKETCH_LOG_SIZE = 14


def approx_issue_spread(tables: ResultTables) -> DataFrame:
    """Sketch-based distinct counts per issue (HyperLogLog), exact incident count.

    Each sketch is merged map-side, so the hottest issue costs no more shuffle
    than a cold one. A sketch grows with what it has seen up to its full size,
    so the many issues with few incidents take little memory.
    """
    lin = incident_lineage(tables.incidents, tables.tests, tables.builds, tables.checkouts)
    exact = (lin.select("issue_id", "incident_id").dropDuplicates(["issue_id", "incident_id"])
             .groupBy("issue_id").agg(F.count(F.lit(1)).alias("incidents")))
    distinct = lambda c: F.hll_sketch_estimate(F.hll_sketch_agg(c, F.lit(SKETCH_LOG_SIZE))).cast("double")
    est = lin.groupBy("issue_id").agg(
        distinct(F.when(F.col("kind") == "test", F.col("test_id"))).alias("tests_est"),
        distinct(F.when(F.col("kind") == "test", F.col("platform"))).alias("platforms_est"),
        distinct(F.col("git_commit_hash")).alias("commits_est"),
    )
    return exact.join(est, "issue_id").select("issue_id", "incidents", "tests_est", "platforms_est",
                                               "commits_est")


def first_bad_commit_per_tree(tables: ResultTables) -> DataFrame:
    """Per issue and tree, the earliest checkout whose runs carried the issue."""
    lin = incident_lineage(tables.incidents, tables.tests, tables.builds, tables.checkouts).filter(
        F.col("tree_name").isNotNull())
    first = F.struct("checkout_id", "checkout_timestamp", "git_commit_hash")
    return (lin.groupBy("issue_id", "tree_name").agg(
        F.min_by(first, oldest_first_key(F.col("checkout_timestamp"), F.col("checkout_id"))).alias("f"),
        F.countDistinct("incident_id").alias("incidents"))
        .select("issue_id", "tree_name", "f.checkout_id", F.col("f.checkout_timestamp"),
                "f.git_commit_hash", "incidents"))


def issue_daily_activity(incidents: DataFrame) -> DataFrame:
    """Incidents per issue per UTC day, split into build and test incidents."""
    distinct = incidents.dropDuplicates(["issue_id", "id"])
    return distinct.groupBy("issue_id", F.to_date("_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_if(non_empty(F.col("build_id"))).alias("builds"),
        F.count_if(non_empty(F.col("test_id"))).alias("tests"),
    )


def issue_lifetime(incidents: DataFrame, opts: RunOptions, firing_window: timedelta | None = None) -> DataFrame:
    """How long each issue has been firing: first and last incident, active days, still firing.

    ``still_firing`` is true when the issue had an incident within
    ``firing_window`` (one day by default) before ``as_of``, or later.
    """
    window = firing_window or timedelta(days=1)
    distinct = incidents.dropDuplicates(["issue_id", "id"])
    days = (distinct.select("issue_id", F.to_date("_timestamp").alias("day")).distinct()
            .groupBy("issue_id").agg(F.count(F.lit(1)).alias("active_days")))
    spans = distinct.groupBy("issue_id").agg(
        F.min("_timestamp").alias("first_incident"), F.max("_timestamp").alias("last_incident"),
        F.count(F.lit(1)).alias("incidents"))
    return spans.join(days, "issue_id").select(
        "issue_id", "first_incident", "last_incident", "incidents", "active_days",
        (F.col("last_incident") >= F.lit(opts.as_of - window)).alias("still_firing"))


def platform_health(incidents: DataFrame, tests: DataFrame, opts: RunOptions) -> DataFrame:
    """Boot health per hardware platform and UTC day of test start.

    Boot runs, passes and fails of each platform and day, the pass rate, and
    how many distinct issues had an incident on those boot runs.
    """
    boot = (boot_filter(tests, "path", opts.boot_paths)
            .select("id", "status", "start_time", platform_of(F.col("environment_misc")).alias("platform"))
            .filter(F.col("platform").isNotNull() & F.col("start_time").isNotNull())
            .dropDuplicates(["id"])
            .withColumn("day", F.to_date("start_time")))
    st = F.col("status")
    runs = boot.groupBy("platform", "day").agg(
        F.count(F.lit(1)).alias("boot_runs"), F.count_if(st == "PASS").alias("boot_passes"),
        F.count_if(st == "FAIL").alias("boot_fails"))
    hit = (incidents.filter(non_empty(F.col("test_id"))).select("issue_id", F.col("test_id").alias("id"))
           .join(boot.select("id", "platform", "day"), "id")
           .select("platform", "day", "issue_id").distinct()
           .groupBy("platform", "day").agg(F.count(F.lit(1)).alias("issues")))
    return (runs.join(hit, ["platform", "day"], "left")
            .select("platform", "day", "boot_runs", "boot_passes", "boot_fails",
                    (F.col("boot_passes") / F.col("boot_runs")).alias("pass_rate"),
                    F.coalesce("issues", F.lit(0)).alias("issues")))


def config_failure_matrix(incidents: DataFrame, builds: DataFrame) -> DataFrame:
    """Per build configuration and architecture: builds, builds hit by an issue, distinct issues.

    NULL configuration or architecture is a value of its own.
    """
    hits = (incidents.filter(non_empty(F.col("build_id"))).select("build_id", "issue_id").distinct())
    per_build = (builds.select(F.col("id").alias("build_id"), "config_name", "architecture")
                 .join(hits.groupBy("build_id").agg(F.lit(True).alias("_hit")), "build_id", "left"))
    counts = per_build.groupBy("config_name", "architecture").agg(
        F.count(F.lit(1)).alias("builds"), F.count_if(F.col("_hit")).alias("failing_builds"))
    issues = (hits.join(builds.select(F.col("id").alias("build_id"), "config_name", "architecture"), "build_id")
              .select("config_name", "architecture", "issue_id").distinct()
              .groupBy("config_name", "architecture").agg(F.count(F.lit(1)).alias("issues")))
    keys = [counts["config_name"].eqNullSafe(issues["config_name"]),
            counts["architecture"].eqNullSafe(issues["architecture"])]
    return (counts.join(issues, keys, "left")
            .select(counts["config_name"], counts["architecture"], "builds", "failing_builds",
                    F.coalesce(issues["issues"], F.lit(0)).alias("issues"),
                    (F.col("failing_builds") / F.col("builds")).alias("failure_rate")))


def tree_weekly_issues(tables: ResultTables) -> DataFrame:
    """Issue trend per tree and ISO week (weeks start on Monday, UTC).

    ``new_issues`` counts issues whose earliest incident (by time, ties to the
    smaller incident id, either kind) ran on a checkout of that tree that week;
    ``incidents`` and ``commits`` count distinct incidents and commit hashes
    of the tree's lineage rows that week.
    """
    full = incident_lineage(tables.incidents, tables.tests, tables.builds, tables.checkouts)
    lin = full.filter(F.col("tree_name").isNotNull()).withColumn(
        "week", F.to_date(F.date_trunc("week", "incident_timestamp")))
    first = first_per_key(full, ["issue_id"], [F.asc("incident_timestamp"), F.asc("incident_id"), F.asc("kind")])
    new = (first.filter(F.col("tree_name").isNotNull())
           .groupBy("tree_name", F.to_date(F.date_trunc("week", "incident_timestamp")).alias("week"))
           .agg(F.count(F.lit(1)).alias("new_issues")))
    activity = lin.groupBy("tree_name", "week").agg(
        F.countDistinct("incident_id").alias("incidents"), F.countDistinct("git_commit_hash").alias("commits"))
    return (activity.join(new, ["tree_name", "week"], "left")
            .select("tree_name", "week", F.coalesce("new_issues", F.lit(0)).alias("new_issues"), "incidents",
                    "commits"))


# Independent DuckDB SQL over the raw tables, stating what each job returns.
AFFECTED_BUILDS_SQL = """
SELECT issue_id, config_name, architecture, compiler, build_id, checkout_id, build_timestamp, start_time FROM (
  SELECT n.issue_id, b.config_name, b.architecture, b.compiler, b.id AS build_id, b.checkout_id,
         b._timestamp AS build_timestamp, b.start_time,
         row_number() OVER (PARTITION BY n.issue_id, b.config_name, b.architecture, b.compiler
                            ORDER BY b._timestamp DESC, b.id) AS rn
  FROM (SELECT DISTINCT issue_id, build_id FROM incidents) n JOIN builds b ON b.id = n.build_id)
WHERE rn = 1"""

_BOOT_HITS_SQL = """
hits AS (
  SELECT DISTINCT n.id AS incident_id, n.issue_id, t.id AS test_id, t._timestamp AS ts, t.build_id, t.path,
         t.status, t.start_time, t.environment_compatible,
         """ + PLATFORM_SQL.format(c="t.environment_misc") + """ AS platform
  FROM incidents n JOIN tests t ON t.id = n.test_id
  WHERE t.path IN ('boot', 'boot.nfs')
),
plat AS (
  SELECT issue_id, platform, count(DISTINCT incident_id) AS platform_count, min(ts) AS oldest_timestamp,
         max(ts) AS last_seen
  FROM hits WHERE platform IS NOT NULL GROUP BY issue_id, platform
),
newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY issue_id, platform ORDER BY ts DESC, test_id) AS rn
                 FROM hits WHERE platform IS NOT NULL) WHERE rn = 1
),
affected AS (
  SELECT p.issue_id, p.platform, p.platform_count, p.oldest_timestamp, p.last_seen, w.test_id, w.build_id,
         w.path, w.status, w.start_time, w.environment_compatible
  FROM plat p JOIN newest w ON w.issue_id = p.issue_id AND w.platform = p.platform
)"""

AFFECTED_PLATFORMS_SQL = "WITH " + _BOOT_HITS_SQL + """
SELECT issue_id, platform, platform_count, oldest_timestamp, test_id, build_id, path, status, start_time,
       environment_compatible FROM affected"""

PLATFORM_ONSET_SQL = "WITH " + _BOOT_HITS_SQL + """
SELECT issue_id, platform, platform_count AS incident_count, oldest_timestamp AS first_seen, last_seen
FROM affected"""

HARDWARE_COMPATIBLES_SQL = "WITH " + _BOOT_HITS_SQL + """
SELECT issue_id, platform, CAST(coalesce(len(environment_compatible), 0) AS INTEGER) AS compatible_count,
       CASE WHEN len(environment_compatible) > 0 THEN array_to_string(environment_compatible, ' | ') END
         AS compatibles
FROM affected"""

TAINTED_COMMITS_SQL = "WITH " + LINEAGE_CTE_SQL + """
SELECT DISTINCT issue_id, git_commit_hash FROM lineage WHERE kind = 'test'"""

_ONSET_SQL = LINEAGE_CTE_SQL + "," + _BOOT_HITS_SQL + """,
test_ctx AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY issue_id ORDER BY incident_timestamp, incident_id) AS r
                 FROM lineage WHERE kind = 'test') WHERE r = 1
),
onsets AS (
  SELECT a.issue_id, a.platform, a.path, x.git_repository_url, x.git_repository_branch,
         a.oldest_timestamp AS onset
  FROM affected a JOIN test_ctx x ON x.issue_id = a.issue_id
),
""" + RUNS_CTE_SQL

_PASS_CANDIDATES_SQL = "WITH " + _ONSET_SQL + """,
cands AS (
  SELECT o.issue_id, o.platform, r.test_id, r.test_timestamp, r.start_time, r.git_commit_hash, r.tree_name,
         row_number() OVER (PARTITION BY o.issue_id, o.platform ORDER BY r.test_timestamp DESC, r.test_id) AS rank
  FROM onsets o JOIN runs r
    ON r.platform = o.platform AND r.path = o.path AND r.git_repository_url = o.git_repository_url
   AND r.git_repository_branch = o.git_repository_branch AND r.test_timestamp < o.onset
  WHERE r.origin = 'ci' AND r.status = 'PASS'
)"""

LAST_PASS_BEFORE_SQL = _PASS_CANDIDATES_SQL + """
SELECT issue_id, platform, test_id, test_timestamp, start_time, git_commit_hash, tree_name
FROM cands WHERE rank = 1"""

RECENT_PASS_CANDIDATES_SQL = _PASS_CANDIDATES_SQL + """
SELECT issue_id, platform, CAST(rank AS INTEGER) AS rank, test_id, test_timestamp FROM cands WHERE rank <= 10"""

_CLEAN_PASS_SQL = "WITH " + _ONSET_SQL + """,
tainted AS (SELECT DISTINCT issue_id, git_commit_hash FROM lineage WHERE kind = 'test'),
clean AS (
  SELECT o.issue_id, o.platform, r.test_id, r.start_time, r.git_commit_hash,
         row_number() OVER (PARTITION BY o.issue_id, o.platform
                            ORDER BY r.build_start_time DESC NULLS FIRST, r.test_id) AS rn
  FROM onsets o JOIN runs r
    ON r.platform = o.platform AND r.path = o.path AND r.git_repository_url = o.git_repository_url
   AND r.git_repository_branch = o.git_repository_branch
  WHERE r.status = 'PASS' AND r.checkout_origin = 'ci'
    AND r.test_timestamp >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 18 DAY
    AND NOT EXISTS (SELECT 1 FROM tainted x WHERE x.issue_id = o.issue_id AND x.git_commit_hash IS NULL)
    AND (CASE WHEN r.git_commit_hash IS NULL
              THEN NOT EXISTS (SELECT 1 FROM tainted x WHERE x.issue_id = o.issue_id)
              ELSE NOT EXISTS (SELECT 1 FROM tainted x WHERE x.issue_id = o.issue_id
                                                         AND x.git_commit_hash = r.git_commit_hash) END)
)"""

LAST_CLEAN_PASS_SQL = _CLEAN_PASS_SQL + """
SELECT issue_id, platform, test_id, start_time, git_commit_hash FROM clean WHERE rn = 1"""

PLATFORM_PASS_STATUS_SQL = _CLEAN_PASS_SQL + """
SELECT a.issue_id, a.platform, a.platform_count, a.oldest_timestamp, c.start_time AS last_pass,
       c.git_commit_hash AS last_pass_commit, c.test_id AS last_pass_id
FROM affected a LEFT JOIN (SELECT * FROM clean WHERE rn = 1) c ON c.issue_id = a.issue_id AND c.platform = a.platform"""

ISSUE_SPREAD_SQL = "WITH " + LINEAGE_CTE_SQL + """
SELECT issue_id, count(DISTINCT incident_id) AS incidents, count(DISTINCT tree_name) AS trees,
       count(DISTINCT git_commit_hash) AS commits,
       count(DISTINCT CASE WHEN kind = 'test' THEN platform END) AS platforms,
       count(DISTINCT CASE WHEN kind = 'build' THEN config_name END) AS variants
FROM lineage GROUP BY issue_id"""

FIRST_BAD_COMMIT_PER_TREE_SQL = "WITH " + LINEAGE_CTE_SQL + """
SELECT f.issue_id, f.tree_name, f.checkout_id, f.checkout_timestamp, f.git_commit_hash, c.incidents FROM (
  SELECT *, row_number() OVER (PARTITION BY issue_id, tree_name ORDER BY checkout_timestamp, checkout_id) AS rn
  FROM lineage WHERE tree_name IS NOT NULL) f
JOIN (SELECT issue_id, tree_name, count(DISTINCT incident_id) AS incidents FROM lineage
      WHERE tree_name IS NOT NULL GROUP BY ALL) c ON c.issue_id = f.issue_id AND c.tree_name = f.tree_name
WHERE f.rn = 1"""

ISSUE_DAILY_ACTIVITY_SQL = """
SELECT issue_id, CAST(_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS incidents,
       count(*) FILTER (WHERE coalesce(build_id, '') <> '') AS builds,
       count(*) FILTER (WHERE coalesce(test_id, '') <> '') AS tests
FROM (SELECT DISTINCT * FROM incidents) GROUP BY ALL"""

ISSUE_LIFETIME_SQL = """
SELECT issue_id, min(_timestamp) AS first_incident, max(_timestamp) AS last_incident, count(*) AS incidents,
       count(DISTINCT CAST(_timestamp AT TIME ZONE 'UTC' AS DATE)) AS active_days,
       max(_timestamp) >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 1 DAY AS still_firing
FROM (SELECT DISTINCT * FROM incidents) GROUP BY issue_id"""

PLATFORM_HEALTH_SQL = """
WITH boot AS (
  SELECT DISTINCT id, status, CAST(start_time AT TIME ZONE 'UTC' AS DATE) AS day,
         """ + PLATFORM_SQL.format(c="environment_misc") + """ AS platform
  FROM tests WHERE path IN ('boot', 'boot.nfs') AND start_time IS NOT NULL
),
b AS (SELECT * FROM boot WHERE platform IS NOT NULL)
SELECT r.platform, r.day, r.boot_runs, r.boot_passes, r.boot_fails, r.boot_passes / r.boot_runs AS pass_rate,
       coalesce(h.issues, 0) AS issues
FROM (SELECT platform, day, count(*) AS boot_runs, count(*) FILTER (WHERE status = 'PASS') AS boot_passes,
             count(*) FILTER (WHERE status = 'FAIL') AS boot_fails FROM b GROUP BY ALL) r
LEFT JOIN (SELECT b.platform, b.day, count(DISTINCT n.issue_id) AS issues
           FROM incidents n JOIN b ON b.id = n.test_id GROUP BY ALL) h
  ON h.platform = r.platform AND h.day = r.day"""

CONFIG_FAILURE_MATRIX_SQL = """
WITH hits AS (SELECT DISTINCT build_id, issue_id FROM incidents WHERE coalesce(build_id, '') <> ''),
per_build AS (SELECT b.id, b.config_name, b.architecture, b.id IN (SELECT build_id FROM hits) AS hit FROM builds b)
SELECT p.config_name, p.architecture, count(*) AS builds, count(*) FILTER (WHERE hit) AS failing_builds,
       coalesce(max(i.issues), 0) AS issues, count(*) FILTER (WHERE hit) / count(*) AS failure_rate
FROM per_build p
LEFT JOIN (SELECT b.config_name, b.architecture, count(DISTINCT h.issue_id) AS issues
           FROM hits h JOIN builds b ON b.id = h.build_id GROUP BY ALL) i
  ON i.config_name IS NOT DISTINCT FROM p.config_name AND i.architecture IS NOT DISTINCT FROM p.architecture
GROUP BY p.config_name, p.architecture"""

TREE_WEEKLY_ISSUES_SQL = "WITH " + LINEAGE_CTE_SQL + """,
lw AS (SELECT *, CAST(date_trunc('week', incident_timestamp AT TIME ZONE 'UTC') AS DATE) AS week FROM lineage),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY issue_id
                                                       ORDER BY incident_timestamp, incident_id, kind) AS rn FROM lw)
           WHERE rn = 1 AND tree_name IS NOT NULL),
new AS (SELECT tree_name, week, count(*) AS new_issues FROM firsts GROUP BY ALL),
act AS (SELECT tree_name, week, count(DISTINCT incident_id) AS incidents, count(DISTINCT git_commit_hash) AS commits
        FROM lw WHERE tree_name IS NOT NULL GROUP BY ALL)
SELECT a.tree_name, a.week, coalesce(n.new_issues, 0) AS new_issues, a.incidents, a.commits
FROM act a LEFT JOIN new n ON n.tree_name = a.tree_name AND n.week = a.week"""
