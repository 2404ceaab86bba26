"""Branch status: settled anchors, recent history and the series classifier.

For every watched branch at once: pick the settled anchor checkout, gather the
runs before it, keep the newest runs per test path and classify each
(platform, configuration, path) series as regression, fixed, unstable or steady.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ciwatch.functions.json import platform_of
from ciwatch.functions.status import FIXED, REGRESSION, STEADY, UNSTABLE, timeline_symbol
from ciwatch.functions.text import form_encode
from ciwatch.operators.filters import hardware_filter, like_pattern, settle_filter, time_cutoff
from ciwatch.operators.lineage import PLATFORM_SQL, RUNS_CTE_SQL, runs_on_branches, test_runs
from ciwatch.operators.ranking import (
    first_per_key, global_position, materialize, newest_first_key, top_n_per_key,
)
from ciwatch.options import RunOptions
from ciwatch.sources.config import watchlist_entries
from ciwatch.sources.results import ResultTables

SERIES = ["name", "platform", "config_name", "path"]


def settled_checkouts(watchlist: DataFrame, checkouts: DataFrame, opts: RunOptions) -> DataFrame:
    """Per watched branch, its newest checkout of our origin aged 5 to 29 hours.

    The age window stands in for an end-of-testing signal. Two entries watching
    one branch each get the row.
    """
    entries = watchlist_entries(watchlist)
    recent = settle_filter(checkouts.filter(F.col("origin") == opts.origin), "_timestamp", opts.as_of,
                           opts.settle_min_age, opts.settle_max_age)
    j = recent.join(entries, (recent["git_repository_url"] == entries["giturl"])
                    & (recent["git_repository_branch"] == entries["branch"]))
    newest = first_per_key(j, ["name"], [F.desc("_timestamp"), F.asc("id")])
    return materialize(newest.select(
        "name", "path_pattern", F.col("id").alias("checkout_id"),
        F.col("_timestamp").alias("checkout_timestamp"), "tree_name", "git_repository_url",
        "git_repository_branch", "git_commit_hash", "git_commit_name", "origin",
    ))


SETTLED_COLUMNS = [
    "name", "path_pattern", "checkout_id", "checkout_timestamp", "tree_name", "git_repository_url",
    "git_repository_branch", "git_commit_hash", "git_commit_name",
]


def anchor_copies(settled: DataFrame, checkouts: DataFrame, opts: RunOptions) -> DataFrame:
    """Every checkout (any tree or origin) of each anchor's commit; none for a NULL hash."""
    copies = settled.select("name", "path_pattern", F.col("git_commit_hash").alias("anchor_hash"),
                            F.col("git_repository_url").alias("anchor_url"),
                            F.col("git_repository_branch").alias("anchor_branch")).join(
        checkouts.select(F.col("id").alias("copy_id"), F.col("_timestamp").alias("copy_timestamp"),
                         F.col("git_commit_hash").alias("anchor_hash")),
        "anchor_hash")
    if opts.dedupe_anchor:
        copies = first_per_key(copies, ["name"], [F.desc("copy_timestamp"), F.asc("copy_id")])
    return materialize(copies)


def _anchor_branches(settled: DataFrame) -> DataFrame:
    return settled.select("git_repository_url", "git_repository_branch").distinct()


def history_pairs(tables: ResultTables, settled: DataFrame, opts: RunOptions,
                  runs: DataFrame | None = None) -> DataFrame:
    """(run, anchor copy) pairs: our-origin runs on the anchor's branch, older than the copy.

    The comparison is strict, so the anchor's own runs are left out unless a later
    copy of the same commit exists (or ``include_anchor`` is set).
    """
    copies = anchor_copies(settled, tables.checkouts, opts)
    if runs is None:
        runs = runs_on_branches(tables.tests.filter(F.col("origin") == opts.origin), tables.builds,
                                tables.checkouts, _anchor_branches(settled))
    older = (runs["checkout_timestamp"] <= copies["copy_timestamp"]) if opts.include_anchor else (
        runs["checkout_timestamp"] < copies["copy_timestamp"])
    return runs.join(copies, (runs["git_repository_url"] == copies["anchor_url"])
                     & (runs["git_repository_branch"] == copies["anchor_branch"]) & older)


def history_before_anchor(tables: ResultTables, settled: DataFrame, opts: RunOptions) -> DataFrame:
    return history_pairs(tables, settled, opts).select(
        "name", "copy_id", "test_id", "path", "status", "start_time")


HISTORY_COLUMNS = [
    "name", "path", "rn", "test_id", "status", "start_time", "platform", "architecture", "compiler",
    "config_name", "git_commit_hash",
]


def recent_test_history(tables: ResultTables, settled: DataFrame, opts: RunOptions) -> DataFrame:
    """The newest runs per watched branch and test path before the anchor.

    Runs must match the entry's path pattern, run on real hardware and have
    checkout, build and test all within the history window. By default the depth
    cap is per path, shared by every platform and configuration of that path;
    ``history_cap_keys`` can make it per series instead.
    """
    cutoff = time_cutoff(opts.as_of, opts.history_window)
    runs = runs_on_branches(
        tables.tests.filter((F.col("origin") == opts.origin) & (F.col("_timestamp") >= cutoff)),
        tables.builds.filter(F.col("_timestamp") >= cutoff),
        tables.checkouts.filter(F.col("_timestamp") >= cutoff), _anchor_branches(settled))
    runs = hardware_filter(runs, "platform", opts.excluded_platforms)
    pairs = history_pairs(tables, settled, opts, runs).filter(
        like_pattern(F.col("path"), F.col("path_pattern")))
    return top_n_per_key(pairs, ["name", *opts.history_cap_keys], [
        F.desc_nulls_last("start_time"), F.asc("test_id"), F.asc("copy_id")], opts.history_depth)


def classifier_aggregates(order_key: Column, status_col: str = "status", id_col: str = "test_id") -> list[Column]:
    """Aggregates a series verdict needs; combine with other aggregates of the same grouping."""
    st = F.col(status_col)
    return [
        F.count(F.lit(1)).cast("int").alias("runs"),
        F.count_if(st.isNull()).alias("_nulls"),
        F.min(st).alias("_smin"), F.max(st).alias("_smax"),
        F.count_if(st.isNull() | ~st.isin("PASS", "FAIL")).alias("_other"),
        F.min(F.when(st == "FAIL", order_key)).alias("_f0"),
        F.max(F.when(st == "FAIL", order_key)).alias("_f1"),
        F.min(F.when(st == "PASS", order_key)).alias("_p0"),
        F.max(F.when(st == "PASS", order_key)).alias("_p1"),
        F.min_by(F.col(id_col), order_key).alias("last_test_id"),
    ]


def with_verdict(agg: DataFrame) -> DataFrame:
    """Turn the classifier aggregates into a ``verdict`` column and drop the helpers."""
    steady = (F.col("_nulls") == F.col("runs")) | (
        (F.col("_nulls") == 0) & (F.col("_smin") == F.col("_smax")))
    both = (F.col("_other") == 0) & F.col("_f0").isNotNull() & F.col("_p0").isNotNull()
    verdict = (F.when(steady, STEADY)
               .when(both & (F.col("_f1") < F.col("_p0")), REGRESSION)
               .when(both & (F.col("_p1") < F.col("_f0")), FIXED)
               .otherwise(UNSTABLE))
    return agg.withColumn("verdict", verdict).drop("_nulls", "_smin", "_smax", "_other", "_f0", "_f1",
                                                   "_p0", "_p1")


def classify(runs: DataFrame, keys: list[str], order_key: Column, status_col: str = "status",
             id_col: str = "test_id") -> DataFrame:
    """Verdict of every series, from one aggregate per series.

    ``order_key`` sorts a series newest first. A series with one distinct raw
    status (NULL counting as a value) is ``steady``; otherwise it is a
    ``regression`` when its newest runs are all FAIL and every older run PASS,
    ``fixed`` for the reverse, and ``unstable`` for anything else. The test is
    done with conditional minima and maxima of the order key, so no series is
    ever collected: partial aggregation keeps long series cheap.
    """
    return with_verdict(runs.groupBy(*keys).agg(*classifier_aggregates(order_key, status_col, id_col)))


def status_series_detail(history: DataFrame) -> DataFrame:
    """Series of each branch's recent history with verdict and its runs, newest first.

    A series holds at most ``history_depth`` runs per path, so its runs are
    collected as an ordered array in the same aggregation that classifies it.
    """
    runs = F.sort_array(F.collect_list(F.struct("rn", "test_id", "status", "start_time", "git_commit_hash")))
    return with_verdict(history.groupBy(*SERIES).agg(*classifier_aggregates(F.col("rn")), runs.alias("series")))


def status_series(history: DataFrame) -> DataFrame:
    detail = status_series_detail(history)
    return detail.select(*SERIES, "verdict", "runs", "last_test_id",
                         F.transform("series", lambda x: x["status"]).alias("statuses"))


def status_changes(series: DataFrame, settled: DataFrame) -> DataFrame:
    """Changed series of each branch (steady ones hidden), with the anchor commit."""
    anchors = settled.select("name", "tree_name", "git_commit_hash")
    return series.filter(F.col("verdict") != STEADY).join(anchors, "name").select(
        "name", "tree_name", "git_commit_hash", *SERIES[1:], "verdict", "runs", "last_test_id")


def verdict_counts(series: DataFrame, keys: list[str]) -> DataFrame:
    return series.groupBy(*keys).agg(
        F.count_if(F.col("verdict") == REGRESSION).alias("regressions"),
        F.count_if(F.col("verdict") == FIXED).alias("fixed"),
        F.count_if(F.col("verdict") == UNSTABLE).alias("unstable"),
        F.count_if(F.col("verdict") == STEADY).alias("steady"),
    )


def verdict_presence(series: DataFrame, settled: DataFrame) -> DataFrame:
    """Per anchored branch, series counts by verdict and whether anything changed."""
    counts = verdict_counts(series, ["name"])
    out = settled.select("name").join(counts, "name", "left")
    for c in ("regressions", "fixed", "unstable", "steady"):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("long"))
    return out.withColumn("has_changes", (F.col("regressions") + F.col("fixed") + F.col("unstable")) > 0)


def status_timeline(series: DataFrame, with_verdict: bool = False) -> DataFrame:
    """Oldest-to-newest symbol timeline and the newest run id of each changed series."""
    changed = series.filter(F.col("verdict") != STEADY)
    return changed.select(
        *SERIES, *(["verdict"] if with_verdict else []),
        F.array_join(F.transform(F.reverse("statuses"), timeline_symbol), " ").alias("timeline"),
        F.col("last_test_id").alias("latest_test_id"),
    )


def regression_window(detail: DataFrame) -> DataFrame:
    """Last passing and first failing run of each regressed series."""
    reg = detail.filter(F.col("verdict") == REGRESSION).withColumn(
        "_nf", F.size(F.filter("series", lambda x: x["status"] == "FAIL")))
    first_fail = F.element_at("series", F.col("_nf"))
    last_pass = F.element_at("series", F.col("_nf") + 1)
    return reg.select(
        *SERIES,
        last_pass["test_id"].alias("last_pass_id"), last_pass["git_commit_hash"].alias("last_pass_commit"),
        last_pass["start_time"].alias("last_pass_time"),
        first_fail["test_id"].alias("first_fail_id"), first_fail["git_commit_hash"].alias("first_fail_commit"),
        first_fail["start_time"].alias("first_fail_time"),
    )


SEQUENCE_KEYS = ["git_repository_url", "git_repository_branch", "platform", "config_name", "path"]


def classify_status_sequences(tables: ResultTables) -> DataFrame:
    """Verdict of every whole-month series: all runs, no cap, anchor, origin or time filter."""
    runs = test_runs(tables.tests, tables.builds, tables.checkouts).filter(F.col("platform").isNotNull())
    return classify(runs, SEQUENCE_KEYS, newest_first_key(F.col("start_time"), F.col("test_id"))).select(
        *SEQUENCE_KEYS, "verdict", "runs")


def flaky_paths(sequences: DataFrame) -> DataFrame:
    """Test paths ranked by how many of their series are unstable."""
    per_path = sequences.groupBy("path").agg(
        F.count(F.lit(1)).alias("series"), F.count_if(F.col("verdict") == UNSTABLE).alias("unstable"))
    per_path = per_path.withColumn("unstable_share", F.col("unstable") / F.col("series"))
    return global_position(per_path, [F.desc("unstable"), F.asc("path")], "rank")


def watch_path_match(watchlist: DataFrame, tests: DataFrame) -> DataFrame:
    """Test paths each watch entry selects by its LIKE pattern, with their run counts."""
    paths = (tests.select("path", "id").dropDuplicates(["path", "id"])
             .groupBy("path").agg(F.count(F.lit(1)).alias("runs")))
    entries = watchlist_entries(watchlist)
    return paths.join(entries, like_pattern(paths["path"], entries["path_pattern"])).select(
        "name", "path", "runs")


def _part(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def checkout_links(settled: DataFrame, opts: RunOptions) -> DataFrame:
    """Dashboard link of each settled checkout, with the repository url form-encoded."""
    enc = form_encode(F.col("git_repository_url"))
    link = F.concat(
        F.lit(opts.tree_link_base), _part("git_commit_hash"), F.lit("?tree="), _part("tree_name"),
        F.lit("&branch="), _part("git_repository_branch"), F.lit("&repository="), enc,
        F.lit("&version="), _part("git_commit_name"))
    return settled.select("name", enc.alias("encoded_url"), link.alias("link"))


def platform_daily_failures(tests: DataFrame) -> DataFrame:
    """Runs, passes, fails and other outcomes per platform and UTC day of test start."""
    runs = (tests.select("id", "start_time", "status", platform_of(F.col("environment_misc")).alias("platform"))
            .filter(F.col("start_time").isNotNull() & F.col("platform").isNotNull())
            .dropDuplicates(["id"]))
    st = F.col("status")
    return (runs.groupBy("platform", F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(st == "PASS").alias("passes"),
        F.count_if(st == "FAIL").alias("fails"))
        .withColumn("other", F.col("runs") - F.col("passes") - F.col("fails"))
        .withColumn("fail_rate", F.col("fails") / F.col("runs"))
        .select("platform", "day", "runs", "passes", "fails", "other", "fail_rate"))


# Independent DuckDB SQL over the raw tables, stating what each job returns.
SETTLED_CTE_SQL = """
settled AS (
  SELECT * FROM (
    SELECT w.name, coalesce(w.path, '%') AS path_pattern, c.id AS checkout_id, c._timestamp AS checkout_timestamp,
           c.tree_name, c.git_repository_url, c.git_repository_branch, c.git_commit_hash, c.git_commit_name,
           row_number() OVER (PARTITION BY w.name ORDER BY c._timestamp DESC, c.id) AS rn
    FROM watchlist w JOIN checkouts c ON c.git_repository_url = w.giturl AND c.git_repository_branch = w.branch
    WHERE c.origin = 'ci'
      AND c._timestamp BETWEEN TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 29 HOUR
                           AND TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 5 HOUR)
  WHERE rn = 1
)"""

SETTLED_CHECKOUTS_SQL = "WITH " + SETTLED_CTE_SQL + """
SELECT name, path_pattern, checkout_id, checkout_timestamp, tree_name, git_repository_url, git_repository_branch,
       git_commit_hash, git_commit_name FROM settled"""

_PAIRS_CTE_SQL = SETTLED_CTE_SQL + "," + RUNS_CTE_SQL + """,
pairs AS (
  SELECT s.name, s.path_pattern, k.id AS copy_id, r.*
  FROM settled s JOIN checkouts k ON k.git_commit_hash = s.git_commit_hash
  JOIN runs r ON r.git_repository_url = s.git_repository_url AND r.git_repository_branch = s.git_repository_branch
             AND r.checkout_timestamp < k._timestamp
  WHERE r.origin = 'ci'
)"""

HISTORY_BEFORE_ANCHOR_SQL = "WITH " + _PAIRS_CTE_SQL + """
SELECT name, copy_id, test_id, path, status, start_time FROM pairs"""

_HISTORY_CTE_SQL = _PAIRS_CTE_SQL + """,
history AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY name, path ORDER BY start_time DESC NULLS LAST, test_id, copy_id) AS rn
    FROM pairs
    WHERE path LIKE path_pattern AND platform IS NOT NULL AND platform <> 'kubernetes'
      AND checkout_timestamp >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 25 DAY
      AND build_timestamp >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 25 DAY
      AND test_timestamp >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 25 DAY)
  WHERE rn <= 9
),
series AS (
  SELECT name, platform, config_name, path, CAST(count(*) AS INTEGER) AS runs,
         arg_min(test_id, rn) AS last_test_id, list(status ORDER BY rn) AS statuses,
         string_agg(CASE WHEN status = 'PASS' THEN 'P' WHEN status = 'FAIL' THEN 'F' ELSE 'O' END, '' ORDER BY rn)
           AS code,
         count(DISTINCT status) + CAST(bool_or(status IS NULL) AS INTEGER) AS n_status
  FROM history GROUP BY name, platform, config_name, path
),
verdicts AS (
  SELECT *, CASE WHEN n_status = 1 THEN 'steady' WHEN regexp_matches(code, '^F+P+$') THEN 'regression'
                 WHEN regexp_matches(code, '^P+F+$') THEN 'fixed' ELSE 'unstable' END AS verdict
  FROM series
)"""

RECENT_TEST_HISTORY_SQL = "WITH " + _HISTORY_CTE_SQL + """
SELECT name, path, CAST(rn AS INTEGER) AS rn, test_id, status, start_time, platform, architecture, compiler,
       config_name, git_commit_hash FROM history"""

STATUS_SERIES_SQL = "WITH " + _HISTORY_CTE_SQL + """
SELECT name, platform, config_name, path, verdict, runs, last_test_id, statuses FROM verdicts"""

STATUS_CHANGES_SQL = "WITH " + _HISTORY_CTE_SQL + """
SELECT v.name, s.tree_name, s.git_commit_hash, v.platform, v.config_name, v.path, v.verdict, v.runs, v.last_test_id
FROM verdicts v JOIN settled s ON s.name = v.name WHERE v.verdict <> 'steady'"""

VERDICT_PRESENCE_SQL = "WITH " + _HISTORY_CTE_SQL + """
SELECT s.name,
       count(*) FILTER (WHERE v.verdict = 'regression') AS regressions,
       count(*) FILTER (WHERE v.verdict = 'fixed') AS fixed,
       count(*) FILTER (WHERE v.verdict = 'unstable') AS unstable,
       count(*) FILTER (WHERE v.verdict = 'steady') AS steady,
       count(*) FILTER (WHERE v.verdict IN ('regression', 'fixed', 'unstable')) > 0 AS has_changes
FROM settled s LEFT JOIN verdicts v ON v.name = s.name GROUP BY s.name"""

STATUS_TIMELINE_SQL = "WITH " + _HISTORY_CTE_SQL + """
SELECT name, platform, config_name, path,
       array_to_string(list_transform(list_reverse(statuses),
                       lambda x: CASE WHEN x = 'PASS' THEN 'P' WHEN x = 'FAIL' THEN 'F' ELSE '?' END), ' ')
         AS timeline,
       last_test_id AS latest_test_id
FROM verdicts WHERE verdict <> 'steady'"""

REGRESSION_WINDOW_SQL = "WITH " + _HISTORY_CTE_SQL + """,
reg AS (SELECT name, platform, config_name, path, length(code) - length(ltrim(code, 'F')) AS nf
        FROM verdicts WHERE verdict = 'regression')
SELECT g.name, g.platform, g.config_name, g.path,
       p.test_id AS last_pass_id, p.git_commit_hash AS last_pass_commit, p.start_time AS last_pass_time,
       f.test_id AS first_fail_id, f.git_commit_hash AS first_fail_commit, f.start_time AS first_fail_time
FROM reg g
JOIN (SELECT *, row_number() OVER (PARTITION BY name, platform, config_name, path ORDER BY rn) AS k FROM history) f
  ON f.name = g.name AND f.platform IS NOT DISTINCT FROM g.platform
 AND f.config_name IS NOT DISTINCT FROM g.config_name AND f.path = g.path AND f.k = g.nf
JOIN (SELECT *, row_number() OVER (PARTITION BY name, platform, config_name, path ORDER BY rn) AS k FROM history) p
  ON p.name = g.name AND p.platform IS NOT DISTINCT FROM g.platform
 AND p.config_name IS NOT DISTINCT FROM g.config_name AND p.path = g.path AND p.k = g.nf + 1"""

_SEQUENCES_CTE_SQL = RUNS_CTE_SQL + """,
seq AS (
  SELECT git_repository_url, git_repository_branch, platform, config_name, path, CAST(count(*) AS INTEGER) AS runs,
         string_agg(CASE WHEN status = 'PASS' THEN 'P' WHEN status = 'FAIL' THEN 'F' ELSE 'O' END, ''
                    ORDER BY start_time DESC NULLS LAST, test_id) AS code,
         count(DISTINCT status) + CAST(bool_or(status IS NULL) AS INTEGER) AS n_status
  FROM runs WHERE platform IS NOT NULL GROUP BY ALL
),
classified AS (
  SELECT *, CASE WHEN n_status = 1 THEN 'steady' WHEN regexp_matches(code, '^F+P+$') THEN 'regression'
                 WHEN regexp_matches(code, '^P+F+$') THEN 'fixed' ELSE 'unstable' END AS verdict
  FROM seq
)"""

CLASSIFY_STATUS_SEQUENCES_SQL = "WITH " + _SEQUENCES_CTE_SQL + """
SELECT git_repository_url, git_repository_branch, platform, config_name, path, verdict, runs FROM classified"""

FLAKY_PATHS_SQL = "WITH " + _SEQUENCES_CTE_SQL + """
SELECT path, series, unstable, unstable / series AS unstable_share,
       CAST(row_number() OVER (ORDER BY unstable DESC, path) AS INTEGER) AS rank
FROM (SELECT path, count(*) AS series, count(*) FILTER (WHERE verdict = 'unstable') AS unstable
      FROM classified GROUP BY path)"""

WATCH_PATH_MATCH_SQL = """
SELECT w.name, p.path, p.runs
FROM watchlist w JOIN (SELECT path, count(DISTINCT id) AS runs FROM tests GROUP BY path) p
  ON p.path LIKE coalesce(w.path, '%')"""

PLATFORM_DAILY_FAILURES_SQL = """
SELECT platform, CAST(start_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS runs,
       count(*) FILTER (WHERE status = 'PASS') AS passes, count(*) FILTER (WHERE status = 'FAIL') AS fails,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('PASS', 'FAIL')) AS other,
       count(*) FILTER (WHERE status = 'FAIL') / count(*) AS fail_rate
FROM (SELECT DISTINCT id, start_time, status, """ + PLATFORM_SQL.format(c="environment_misc") + """ AS platform
      FROM tests)
WHERE start_time IS NOT NULL AND platform IS NOT NULL GROUP BY ALL"""
