"""Daily branch status: reports for every watched branch, and replays of past days."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ciwatch.functions.status import STEADY
from ciwatch.operators.filters import hardware_filter, like_pattern
from ciwatch.operators.lineage import BRANCH_KEYS, RUNS_CTE_SQL, runs_on_branches
from ciwatch.operators.ranking import first_per_key, materialize, newest_first_key, top_n_per_key
from ciwatch.operators.reports import branch_summary_body, branch_summary_subject, status_sections
from ciwatch.operators.status import (
    SERIES, checkout_links, classifier_aggregates, classify, recent_test_history, settled_checkouts,
    status_series_detail, status_timeline, verdict_counts, verdict_presence, with_verdict,
)
from ciwatch.options import RunOptions
from ciwatch.plans.issue_reports import subscriber_text
from ciwatch.sources.config import watchlist_entries
from ciwatch.sources.results import ResultTables

BRANCH_REPORT_COLUMNS = [
    "name", "checkout_id", "tree_name", "git_commit_hash", "regressions", "fixed", "unstable",
    "has_changes", "recipients", "subject", "body",
]


def branch_status_parts(tables: ResultTables, watchlist: DataFrame, opts: RunOptions) -> dict[str, DataFrame]:
    """Anchors, history, series and their text for every watched branch."""
    settled = settled_checkouts(watchlist, tables.checkouts, opts)
    history = recent_test_history(tables, settled, opts)
    detail = status_series_detail(history)
    series = detail.withColumn("statuses", F.transform("series", lambda x: x["status"]))
    return {"settled": settled, "history": history, "detail": detail, "series": series,
            "timelines": _timelines(series)}


def _timelines(series: DataFrame) -> DataFrame:
    return status_timeline(series, with_verdict=True)


def render_status_sections(tables: ResultTables, watchlist: DataFrame, opts: RunOptions) -> DataFrame:
    parts = branch_status_parts(tables, watchlist, opts)
    return status_sections(parts["timelines"], parts["settled"], opts)


def branch_status_reports(tables: ResultTables, watchlist: DataFrame, recipients: DataFrame,
                          opts: RunOptions) -> DataFrame:
    """One status report per watched branch with a settled checkout, changes or not.

    Subscribers come from the checkout's tree, not from the watch entry's name.
    """
    parts = branch_status_parts(tables, watchlist, opts)
    settled = parts["settled"]
    presence = verdict_presence(parts["series"], settled)
    sections = status_sections(parts["timelines"], settled, opts)
    links = checkout_links(settled, opts).select("name", "link")
    rows = (settled.join(presence, "name").join(sections, "name").join(links, "name")
            .join(subscriber_text(recipients), "tree_name", "left"))
    return rows.select(
        "name", "checkout_id", "tree_name", "git_commit_hash", "regressions", "fixed", "unstable",
        "has_changes", "recipients", branch_summary_subject().alias("subject"),
        branch_summary_body(opts).alias("body"))


def render_branch_summary(tables: ResultTables, watchlist: DataFrame, recipients: DataFrame,
                          opts: RunOptions) -> DataFrame:
    return branch_status_reports(tables, watchlist, recipients, opts).select("name", "body")


DAY = timedelta(days=1)


def replay_days(spark: SparkSession, first_day: datetime, last_day: datetime) -> DataFrame:
    """Every midnight from ``first_day`` to ``last_day`` as ``as_of``, marked for broadcast: one row a day."""
    days = spark.range(int((last_day - first_day) / DAY) + 1)
    return F.broadcast(days.select((F.lit(first_day) + F.make_dt_interval(F.col("id"))).alias("as_of")))


def _daily_runs(spark: SparkSession, tables: ResultTables, watchlist: DataFrame, opts: RunOptions, first_day: datetime,
                last_day: datetime, late: bool = False) -> tuple[DataFrame, DataFrame]:
    """Anchors and the newest runs per path of the daily summary at every midnight, in one plan.

    The runs are numbered from 1 in ``rn``, up to ``history_depth`` for each path and day. With ``late``
    they come in two views: ``reported`` has what had arrived by that day, ``corrected`` also the runs
    that had started but whose test or build arrived only afterwards.

    Runs that count on exactly the same days compete only with one another for those places, so
    each such group keeps its newest ones before runs meet days. What is left of a path then depends
    on the length of the period, not on how often the path ran, and fits in one row.

    A run has a place for each copy of the anchor's commit that it is older than. All places go to the
    newest run once it has ``history_depth`` such copies, so an anchor needs no more than its newest ones.
    """
    days = replay_days(spark, first_day, last_day)
    entries = watchlist_entries(watchlist)

    # Settled anchors: as_of - max_age <= ts <= as_of - min_age, and ts < as_of.
    co = tables.checkouts.filter(F.col("origin") == opts.origin)
    cand = co.join(days, (F.col("_timestamp") >= F.col("as_of") - F.lit(opts.settle_max_age))
                   & (F.col("_timestamp") <= F.col("as_of") - F.lit(opts.settle_min_age))
                   & (F.col("_timestamp") < F.col("as_of")))
    cand = cand.join(entries, (cand["git_repository_url"] == entries["giturl"])
                     & (cand["git_repository_branch"] == entries["branch"]))
    settled = first_per_key(cand, ["as_of", "name"], [F.desc("_timestamp"), F.asc("id")]).select(
        "as_of", "name", "path_pattern", F.col("id").alias("checkout_id"),
        F.col("git_commit_hash").alias("anchor_hash"), F.col("git_repository_url").alias("anchor_url"),
        F.col("git_repository_branch").alias("anchor_branch"))

    copies = settled.join(
        tables.checkouts.select(F.col("id").alias("copy_id"), F.col("_timestamp").alias("copy_timestamp"),
                                F.col("git_commit_hash").alias("anchor_hash")), "anchor_hash"
    ).filter(F.col("copy_timestamp") < F.col("as_of"))
    copies = top_n_per_key(copies, ["as_of", "name"], [F.desc("copy_timestamp"), F.asc("copy_id")],
                           1 if opts.dedupe_anchor else opts.history_depth)
    branch = [F.col("anchor_url").alias("git_repository_url"), F.col("anchor_branch").alias("git_repository_branch")]
    copied = copies.groupBy(*branch, "as_of", "name", "path_pattern").agg(
        F.collect_list("copy_timestamp").alias("copies"), F.max("copy_timestamp").alias("newest_copy"))
    view = ["view"] if late else []
    if late:
        copied = copied.withColumn("view", F.explode(F.array(F.lit("reported"), F.lit("corrected"))))
    # One row per watched branch.
    anchors = materialize(copied.groupBy(*BRANCH_KEYS).agg(
        F.collect_list(F.struct("as_of", "name", "path_pattern", "copies", "newest_copy", *view)).alias("anchors"),
        F.array_distinct(F.flatten(F.collect_set("copies"))).alias("times")))

    recent = F.col("_timestamp") >= F.lit(first_day - opts.history_window)
    arrived = F.col("_timestamp") < F.lit(last_day)
    test_known = arrived | (F.col("start_time") < F.lit(last_day)) if late else arrived
    older = (lambda checkout, copy: checkout <= copy) if opts.include_anchor else (lambda checkout, copy: checkout < copy)
    checkouts = tables.checkouts.filter(recent & arrived).join(F.broadcast(anchors.select(*BRANCH_KEYS, "times")), BRANCH_KEYS).withColumn(
        "older_than", F.size(F.filter("times", lambda t: older(F.col("_timestamp"), t))))
    runs = hardware_filter(runs_on_branches(
        tables.tests.filter((F.col("origin") == opts.origin) & recent & test_known),
        tables.builds.filter(recent if late else recent & arrived), checkouts, anchors, "older_than"), "platform", opts.excluded_platforms)
    arrivals = ["test_timestamp", "build_timestamp", "checkout_timestamp"]
    started = F.greatest(F.least("test_timestamp", "start_time"), "checkout_timestamp")
    runs = runs.withColumns({"known": F.greatest(*arrivals), "seen": started if late else F.greatest(*arrivals),
                             "until": F.least(*arrivals) + F.lit(opts.history_window)})
    day = lambda c: F.floor((F.unix_micros(c) - F.unix_micros(F.lit(first_day))) / F.lit(DAY // timedelta(microseconds=1)))
    same_days = runs.withColumns({f"{c}_day": day(F.col(c)) for c in ("known", "seen", "until")})
    newest = top_n_per_key(same_days, [*BRANCH_KEYS, "path", "older_than", "known_day", "seen_day", "until_day"],
                           [F.desc_nulls_last("start_time"), F.asc("test_id")], opts.history_depth)

    run = F.struct(newest_first_key(F.col("start_time"), F.col("test_id")).alias("order"), "test_id", "start_time", "status", "platform",
                   "config_name", "checkout_timestamp", "known", "seen", "until")
    paths = newest.groupBy(*BRANCH_KEYS, "path").agg(F.sort_array(F.collect_list(run)).alias("runs"))

    def counts(r: Column, a: Column) -> Column:
        in_time = (r["seen"] < a["as_of"]) & (r["until"] >= a["as_of"]) & older(r["checkout_timestamp"], a["newest_copy"])
        return in_time & ((a["view"] == "corrected") | (r["known"] < a["as_of"])) if late else in_time

    def newest_of(a: Column) -> Column:
        found = F.slice(F.filter("runs", lambda r: counts(r, a)), 1, opts.history_depth)
        places = F.flatten(F.transform(found, lambda r: F.array_repeat(
            r, F.size(F.filter(a["copies"], lambda t: older(r["checkout_timestamp"], t))))))
        day = F.struct(*[a[c].alias(c) for c in ("as_of", "name", *view)])
        return F.transform(F.slice(places, 1, opts.history_depth), lambda r, i: F.struct(day.alias("a"), r.alias("r"), (i + 1).alias("rn")))

    watching = F.filter("anchors", lambda a: like_pattern(F.col("path"), a["path_pattern"]))
    history = paths.join(F.broadcast(anchors.drop("times")), BRANCH_KEYS).select("path", F.explode(F.flatten(F.transform(watching, newest_of))).alias("place"))
    return settled, history.select("path", "place.a.*", "place.r.*", "place.rn")


def daily_series(spark: SparkSession, tables: ResultTables, watchlist: DataFrame, opts: RunOptions,
                 first_day: datetime, last_day: datetime) -> DataFrame:
    """Each series' verdict and ``last_status`` on every midnight of a period, as known by then."""
    _, history = _daily_runs(spark, tables, watchlist, opts, first_day, last_day)
    return with_verdict(history.groupBy("as_of", *SERIES).agg(
        *classifier_aggregates(F.col("rn")), F.min_by("status", "rn").alias("last_status")))


def status_backfill(spark: SparkSession, tables: ResultTables, watchlist: DataFrame, opts: RunOptions,
                    first_day: datetime, last_day: datetime) -> DataFrame:
    """Verdict counts per watched branch as the daily summary would have given them, for every midnight."""
    settled, history = _daily_runs(spark, tables, watchlist, opts, first_day, last_day)
    counts = verdict_counts(classify(history, ["as_of", *SERIES], F.col("rn")), ["as_of", "name"])
    out = settled.select("as_of", "name", "checkout_id").join(counts, ["as_of", "name"], "left")
    for c in ("regressions", "fixed", "unstable", "steady"):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("long"))
    return out


def summary_corrections(spark: SparkSession, tables: ResultTables, watchlist: DataFrame, opts: RunOptions,
                        first_day: datetime, last_day: datetime) -> DataFrame:
    """Verdicts of past daily summaries that results arriving later have changed.

    Each day is seen twice: as it was reported, from what had arrived by then, and corrected,
    with the tests that had already started and the builds that were still missing. A run that
    was on time takes part in both views. Only series whose listed verdict differs are returned;
    a verdict is null where the series was steady or absent, as summaries don't list it.
    """
    _, history = _daily_runs(spark, tables, watchlist, opts, first_day, last_day, late=True)
    series = classify(history, ["view", "as_of", *SERIES], F.col("rn")).filter(F.col("verdict") != STEADY)
    verdict = lambda view: F.max(F.when(F.col("view") == view, F.col("verdict"))).alias(f"{view}_verdict")
    both = series.groupBy("as_of", *SERIES).agg(verdict("reported"), verdict("corrected"))
    return both.filter(~F.col("reported_verdict").eqNullSafe(F.col("corrected_verdict")))


# Independent DuckDB SQL over the raw tables, stating what the daily replay returns.
STATUS_BACKFILL_SQL = """
WITH days AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-11-02 00:00:00+00', TIMESTAMPTZ '2026-12-01 00:00:00+00',
                                INTERVAL 1 DAY)) AS as_of
),
settled AS (
  SELECT * FROM (
    SELECT d.as_of, w.name, coalesce(w.path, '%') AS path_pattern, c.id AS checkout_id, c.git_commit_hash,
           c.git_repository_url, c.git_repository_branch,
           row_number() OVER (PARTITION BY d.as_of, w.name ORDER BY c._timestamp DESC, c.id) AS rn
    FROM days d
    JOIN checkouts c ON c._timestamp < d.as_of
                    AND c._timestamp BETWEEN d.as_of - INTERVAL 29 HOUR AND d.as_of - INTERVAL 5 HOUR
    JOIN watchlist w ON c.git_repository_url = w.giturl AND c.git_repository_branch = w.branch
    WHERE c.origin = 'ci')
  WHERE rn = 1
),
""" + RUNS_CTE_SQL + """,
pairs AS (
  SELECT s.as_of, s.name, s.path_pattern, k.id AS copy_id, r.*
  FROM settled s
  JOIN checkouts k ON k.git_commit_hash = s.git_commit_hash AND k._timestamp < s.as_of
  JOIN runs r ON r.git_repository_url = s.git_repository_url AND r.git_repository_branch = s.git_repository_branch
             AND r.checkout_timestamp < k._timestamp
  WHERE r.origin = 'ci' AND r.test_timestamp < s.as_of AND r.build_timestamp < s.as_of
    AND r.checkout_timestamp < s.as_of
),
history AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY as_of, name, path
                                 ORDER BY start_time DESC NULLS LAST, test_id, copy_id) AS rn
    FROM pairs
    WHERE path LIKE path_pattern AND platform IS NOT NULL AND platform <> 'kubernetes'
      AND checkout_timestamp >= as_of - INTERVAL 25 DAY AND build_timestamp >= as_of - INTERVAL 25 DAY
      AND test_timestamp >= as_of - INTERVAL 25 DAY)
  WHERE rn <= 9
),
series AS (
  SELECT as_of, name, platform, config_name, path,
         string_agg(CASE WHEN status = 'PASS' THEN 'P' WHEN status = 'FAIL' THEN 'F' ELSE 'O' END, '' ORDER BY rn)
           AS code,
         count(DISTINCT status) + CAST(bool_or(status IS NULL) AS INTEGER) AS n_status
  FROM history GROUP BY ALL
),
verdicts AS (
  SELECT *, CASE WHEN n_status = 1 THEN 'steady' WHEN regexp_matches(code, '^F+P+$') THEN 'regression'
                 WHEN regexp_matches(code, '^P+F+$') THEN 'fixed' ELSE 'unstable' END AS verdict
  FROM series
)
SELECT s.as_of, s.name, s.checkout_id,
       count(*) FILTER (WHERE v.verdict = 'regression') AS regressions,
       count(*) FILTER (WHERE v.verdict = 'fixed') AS fixed,
       count(*) FILTER (WHERE v.verdict = 'unstable') AS unstable,
       count(*) FILTER (WHERE v.verdict = 'steady') AS steady
FROM settled s LEFT JOIN verdicts v ON v.as_of = s.as_of AND v.name = s.name
GROUP BY s.as_of, s.name, s.checkout_id"""


SUMMARY_CORRECTIONS_SQL = """
WITH days AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-11-02 00:00:00+00', TIMESTAMPTZ '2026-12-01 00:00:00+00',
                                INTERVAL 1 DAY)) AS as_of
),
anchors AS (
  SELECT * FROM (
    SELECT d.as_of, w.name, coalesce(w.path, '%') AS path_pattern, c.git_commit_hash, c.git_repository_url,
           c.git_repository_branch,
           row_number() OVER (PARTITION BY d.as_of, w.name ORDER BY c._timestamp DESC, c.id) AS rn
    FROM days d JOIN checkouts c ON c._timestamp BETWEEN d.as_of - INTERVAL 29 HOUR AND d.as_of - INTERVAL 5 HOUR
    JOIN watchlist w ON c.git_repository_url = w.giturl AND c.git_repository_branch = w.branch
    WHERE c.origin = 'ci')
  WHERE rn = 1
),
""" + RUNS_CTE_SQL + """,
seen AS (
  SELECT a.as_of, a.name, k.id AS copy_id, r.*, r.test_timestamp < a.as_of AND r.build_timestamp < a.as_of AS on_time
  FROM anchors a
  JOIN checkouts k ON k.git_commit_hash = a.git_commit_hash AND k._timestamp < a.as_of
  JOIN runs r ON r.git_repository_url = a.git_repository_url AND r.git_repository_branch = a.git_repository_branch
             AND r.checkout_timestamp < k._timestamp AND r.path LIKE a.path_pattern
  WHERE r.origin = 'ci' AND r.platform <> 'kubernetes' AND r.checkout_timestamp < a.as_of
    AND (r.test_timestamp < a.as_of OR r.start_time < a.as_of)
    AND r.checkout_timestamp >= a.as_of - INTERVAL 25 DAY AND r.build_timestamp >= a.as_of - INTERVAL 25 DAY
    AND r.test_timestamp >= a.as_of - INTERVAL 25 DAY
),
views AS (SELECT 'corrected' AS view, * FROM seen UNION ALL SELECT 'reported', * FROM seen WHERE on_time),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY view, as_of, name, path
                               ORDER BY start_time DESC NULLS LAST, test_id, copy_id) AS rn FROM views
),
coded AS (
  SELECT view, as_of, name, platform, config_name, path,
         string_agg(CASE WHEN status = 'PASS' THEN 'P' WHEN status = 'FAIL' THEN 'F' ELSE 'O' END, '' ORDER BY rn) AS code,
         count(DISTINCT status) + CAST(bool_or(status IS NULL) AS INTEGER) AS n_status
  FROM ranked WHERE rn <= 9 GROUP BY ALL
),
listed AS (
  SELECT *, CASE WHEN regexp_matches(code, '^F+P+$') THEN 'regression' WHEN regexp_matches(code, '^P+F+$') THEN 'fixed'
                 ELSE 'unstable' END AS verdict
  FROM coded WHERE n_status > 1
)
SELECT as_of, name, platform, config_name, path, max(verdict) FILTER (WHERE view = 'reported') AS reported_verdict,
       max(verdict) FILTER (WHERE view = 'corrected') AS corrected_verdict
FROM listed GROUP BY as_of, name, platform, config_name, path
HAVING max(verdict) FILTER (WHERE view = 'reported') IS DISTINCT FROM max(verdict) FILTER (WHERE view = 'corrected')"""
