"""Streams over several arriving files and a restart end in the batch answer."""

import os
from collections import Counter
from datetime import timedelta

from pyspark.sql import Window, functions as F

from ciwatch import jobs
from ciwatch.operators import lineage
from ciwatch.operators.ranking import top_n_per_key
from ciwatch.options import RunOptions
from ciwatch.sources.config import WATCHLIST_SCHEMA
from ciwatch.sources.ledger_store import NotificationStore
from ciwatch.sources.results import RESULT_SCHEMAS, ResultTables
from ciwatch.streaming import jobs as stream_jobs
from tests.tables import AS_OF, tables

OPTS = RunOptions(as_of=AS_OF)


def _split(spark, df, target, parts, order):
    """Write ``df`` as ``parts`` files in ``target``, in ``order``, one folder per part."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    for p in range(1, parts + 1):
        ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{target}/in/part{p:02d}")


def _stage(spark, src, staged, part):
    spark.read.parquet(f"{src}/in/part{part:02d}").coalesce(1).write.mode("append").parquet(staged)


def test_incident_counts_survive_restart(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    t = ResultTables.read(spark, folder)
    _split(spark, t.incidents, scratch, 3, "_timestamp")
    staged, ckpt, out = f"{scratch}/staged", f"{scratch}/ckpt", f"{scratch}/out"
    for part in (1, 2):
        _stage(spark, scratch, staged, part)
    stream_jobs.incident_counts_stream(spark, staged, out, ckpt, max_files_per_trigger=1)
    _stage(spark, scratch, staged, 3)
    # A repeated delivery of rows already read.
    _stage(spark, scratch, staged, 2)
    got = stream_jobs.incident_counts_stream(spark, staged, out, ckpt, max_files_per_trigger=1)
    want = t.incidents.dropDuplicates(["id"]).groupBy("issue_id").agg(
        F.count(F.lit(1)).alias("incident_count"), F.max("_timestamp").alias("last_incident"))
    assert Counter(got.collect()) == Counter(want.collect())


def test_load_tests_keeps_each_test_once(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    t = ResultTables.read(spark, folder)
    _split(spark, t.tests, scratch, 3, "id")
    staged = f"{scratch}/staged"
    args = (f"{scratch}/results", f"{scratch}/quarantine", f"{scratch}/ckpt")
    _stage(spark, scratch, staged, 1)
    stream_jobs.load_tests_stream(spark, staged, *args, max_files_per_trigger=1)
    for part in (2, 3, 1):
        _stage(spark, scratch, staged, part)
    got = stream_jobs.load_tests_stream(spark, staged, *args, max_files_per_trigger=1)
    assert got.count() == got.select("id").distinct().count() == t.tests.select("id").distinct().count()


def test_status_stream_equals_batch(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.01")
    t = ResultTables.read(spark, folder)
    _split(spark, t.tests, scratch, 3, "_timestamp")
    staged = f"{scratch}/staged"
    paths = (f"{scratch}/history", f"{scratch}/updates", f"{scratch}/ckpt")
    _stage(spark, scratch, staged, 1)
    stream_jobs.status_changes_stream(spark, staged, t.builds, t.checkouts, *paths, OPTS, max_files_per_trigger=1)
    for part in (2, 3):
        _stage(spark, scratch, staged, part)
    got = stream_jobs.status_changes_stream(spark, staged, t.builds, t.checkouts, *paths, OPTS, max_files_per_trigger=1)
    runs = lineage.test_runs(t.tests.filter(F.col("origin") == "ci"), t.builds, t.checkouts).filter(
        F.col("platform").isNotNull() & (F.col("platform") != "kubernetes")).select(
        *stream_jobs.HISTORY.fieldNames())
    kept = top_n_per_key(runs, stream_jobs.PATH_KEY, [F.desc_nulls_last("start_time"), F.asc("test_id")], 9, "_rn")
    want = stream_jobs.series_verdicts(kept.drop("_rn"))
    assert Counter(got.collect()) == Counter(want.collect())


def test_new_issues_announced_once(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    t = ResultTables.read(spark, folder)
    ledger = spark.read.parquet(f"{folder}/ledger.parquet")
    _split(spark, t.issues, scratch, 3, "_timestamp")
    staged = f"{scratch}/staged"
    store = NotificationStore(spark, f"{scratch}/store")
    paths = (f"{scratch}/announced", store, f"{scratch}/ckpt")
    late = t.incidents.filter(F.col("_timestamp") >= F.lit(AS_OF))
    early = t.incidents.join(late, "issue_id", "left_anti")
    for part in (1, 2):
        _stage(spark, scratch, staged, part)
    stream_jobs.new_issues_stream(spark, staged, ledger, early, *paths, OPTS, max_files_per_trigger=1)
    _stage(spark, scratch, staged, 3)
    # Versions polled again after a restart.
    _stage(spark, scratch, staged, 1)
    got = stream_jobs.new_issues_stream(spark, staged, ledger, t.incidents, *paths, OPTS, max_files_per_trigger=1)
    want = (t.issues.filter(F.col("origin") == "ci").join(ledger.select(F.col("issue_id").alias("id")), "id",
                                                           "left_anti").select("id").distinct())
    assert got.count() == got.select("id").distinct().count()
    assert {r["id"] for r in got.collect()} == {r["id"] for r in want.collect()}
    # Each announced issue is registered once, as soon as an incident tells its type.
    events = {r.issue_id: r.type for r in store.events().collect()}
    named = t.incidents.filter("build_id != '' OR test_id != ''").join(got.select(F.col("id").alias("issue_id")), "issue_id")
    builds = {r.issue_id for r in named.filter("build_id != ''").collect()}
    assert events == {r.issue_id: "build" if r.issue_id in builds else "boot" for r in named.collect()}
    assert 0 < len(events) <= got.count() and set(events.values()) == {"build", "boot"}


def test_load_tests_without_a_clean_row(spark, scratch):
    """The only test is made up and has no id."""
    row = (None, "b", AS_OF, AS_OF, "ci", "boot", "PASS", None, None)
    spark.createDataFrame([row], RESULT_SCHEMAS["tests"]).write.parquet(f"{scratch}/in")
    for _ in range(2):
        got = stream_jobs.load_tests_stream(spark, f"{scratch}/in", f"{scratch}/results", f"{scratch}/bad", f"{scratch}/ckpt")
        assert got.count() == 0 and "valid_platform" in got.columns
    assert spark.read.parquet(f"{scratch}/bad").count() == 1


def test_settled_checkouts_stream_matches_batch(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.01")
    t = ResultTables.read(spark, folder)
    watch = spark.read.parquet(f"{folder}/watchlist.parquet")
    _split(spark, t.checkouts, scratch, 3, "_timestamp")
    staged = f"{scratch}/staged"
    for part in (1, 2, 3):
        _stage(spark, scratch, staged, part)
        got = stream_jobs.settled_checkouts_stream(spark, staged, watch, f"{scratch}/out", f"{scratch}/ckpt", OPTS,
                                                   max_files_per_trigger=1)
    latest = t.checkouts.agg(F.max("_timestamp")).first()[0]
    day = F.date_trunc("day", "_timestamp")
    co = t.checkouts.filter(F.col("origin") == "ci")
    joined = co.join(watch, (co["git_repository_url"] == watch["giturl"]) & (co["git_repository_branch"] == watch["branch"]))
    ranked = top_n_per_key(joined.withColumn("window_start", day), ["name", "window_start"],
                           [F.desc("_timestamp"), F.asc("id")], 1, "_rn")
    bound = F.lit(latest) - F.expr("INTERVAL 5 HOURS") - F.expr("INTERVAL 1 DAY")
    want = ranked.filter(F.col("window_start") <= bound).select(
        "name", "window_start", F.col("id").alias("checkout_id"), F.col("_timestamp").alias("checkout_timestamp"),
        "git_commit_hash")
    assert Counter(got.select(*want.columns).collect()) == Counter(want.collect())


def test_verdict_changes_lists_only_changed_series(spark):
    ddl = ("git_repository_url string, git_repository_branch string, platform string, config_name string, "
           "path string, verdict string, runs int, last_test_id string")
    before = spark.createDataFrame([("u", "b", "p", None, "a", "steady", 2, "t1"), ("u", "b", "p", "c", "x", "fixed", 3, "t2"),
                                    ("u", "b", "q", "c", "y", "steady", 1, "t3")], ddl)
    after = spark.createDataFrame([("u", "b", "p", None, "a", "regression", 3, "t4"), ("u", "b", "p", "c", "x", "fixed", 4, "t5"),
                                   ("u", "b", "r", "c", "z", "steady", 1, "t6")], ddl)
    got = {(r["platform"], r["path"]): (r["previous_verdict"], r["verdict"])
           for r in stream_jobs.verdict_changes(before, after).collect()}
    assert got == {("p", "a"): ("steady", "regression"), ("q", "y"): ("steady", None), ("r", "z"): (None, "steady")}


def test_status_stream_counts_tests_that_arrive_before_their_build(spark, scratch):
    """Results made up for the test."""
    ts = AS_OF - timedelta(days=2)
    table = lambda name, **row: spark.createDataFrame([tuple(row.get(f) for f in RESULT_SCHEMAS[name].fieldNames())], RESULT_SCHEMAS[name])
    table("tests", id="t", build_id="b", _timestamp=ts, start_time=ts, origin="ci", path="boot", status="PASS",
          environment_misc='{"platform": "p"}').write.parquet(f"{scratch}/in")
    builds = table("builds", id="b", checkout_id="c", _timestamp=ts, config_name="cfg")
    checkouts = table("checkouts", id="c", _timestamp=ts, origin="ci", git_repository_url="u", git_repository_branch="main")
    run = lambda known: stream_jobs.status_changes_stream(
        spark, f"{scratch}/in", known, checkouts, f"{scratch}/history", f"{scratch}/updates", f"{scratch}/ckpt", OPTS)
    assert run(builds.filter("false")).count() == 0
    assert [r["last_test_id"] for r in run(builds).collect()] == ["t"]


def test_status_stream_joins_each_run_once(spark, scratch, monkeypatch):
    """Results made up for the test."""
    ts = AS_OF - timedelta(days=2)
    table = lambda name, *rows: spark.createDataFrame([tuple(r.get(f) for f in RESULT_SCHEMAS[name].fieldNames()) for r in rows], RESULT_SCHEMAS[name])
    table("tests", *[dict(id=f"t{n:02}", build_id="b", _timestamp=ts, start_time=ts, origin="ci", path="boot", status="PASS",
                          environment_misc='{"platform": "p"}') for n in range(12)]).repartition(2).write.parquet(f"{scratch}/in")
    builds = table("builds", dict(id="b", checkout_id="c", _timestamp=ts, config_name="cfg"))
    checkouts = table("checkouts", dict(id="c", _timestamp=ts, origin="ci", git_repository_url="u", git_repository_branch="main"))
    joined, runs = spark.sparkContext.accumulator(0), stream_jobs.test_runs
    counted = F.udf(lambda path: joined.add(1) or path)
    monkeypatch.setattr(stream_jobs, "test_runs", lambda *tables: runs(*tables).withColumn("path", counted("path")))
    got = stream_jobs.status_changes_stream(
        spark, f"{scratch}/in", builds, checkouts, f"{scratch}/history", f"{scratch}/updates", f"{scratch}/ckpt", OPTS,
        max_files_per_trigger=1)
    assert [(r["runs"], r["last_test_id"]) for r in got.collect()] == [(9, "t00")]
    assert joined.value == 12


def test_checkouts_of_other_origins_settle_a_day(spark, scratch):
    """Checkouts made up for the test."""
    schema = RESULT_SCHEMAS["checkouts"]
    rows = [dict(id="c", origin="ci", _timestamp=AS_OF), dict(id="d", origin="other", _timestamp=AS_OF + timedelta(days=3))]
    spark.createDataFrame([tuple({"git_repository_url": "u", "git_repository_branch": "main", **r}.get(f) for f in schema.fieldNames())
                           for r in rows], schema).write.parquet(f"{scratch}/in")
    watch = spark.createDataFrame([("w", "u", "main", None)], "name string, giturl string, branch string, path string")
    got = stream_jobs.settled_checkouts_stream(spark, f"{scratch}/in", watch, f"{scratch}/out", f"{scratch}/ckpt", OPTS)
    assert [r["checkout_id"] for r in got.collect()] == ["c"]


def test_streams_read_relations_of_several_files(spark, data_dir, scratch):
    """A relation may be one file or a folder of files; both give the same rows."""
    folder = os.path.join(data_dir, "sf0.001")
    for name in [*RESULT_SCHEMAS, "ledger", "watchlist"]:
        spark.read.parquet(f"{folder}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for stream in (jobs.stream_settled_checkouts, jobs.stream_load_tests, jobs.stream_incident_counts, jobs.stream_new_issues,
                   jobs.stream_status_changes):
        got = Counter(map(str, stream(spark, scratch).collect()))
        assert got and got == Counter(map(str, stream(spark, folder).collect())), stream.__name__


def test_no_checkout_settles_no_day(spark, scratch):
    t = tables(spark, checkouts=[])
    t.checkouts.write.parquet(f"{scratch}/in")
    watched = spark.createDataFrame([("a", "https://git.example.org/a.git", "main", None)], WATCHLIST_SCHEMA)
    got = stream_jobs.settled_checkouts_stream(spark, f"{scratch}/in", watched, f"{scratch}/out", f"{scratch}/ckpt", OPTS)
    assert got.count() == 0 and "checkout_id" in got.columns
