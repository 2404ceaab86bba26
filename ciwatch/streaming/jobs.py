"""Streaming jobs: ingest tests, announce new issues, settle checkouts, track status."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ciwatch.functions.json import has_string_platform
from ciwatch.operators.filters import hardware_filter, non_empty
from ciwatch.operators.ledger import found_events, new_ledger_entries
from ciwatch.operators.lineage import RUNS_CTE_SQL, test_runs
from ciwatch.operators.ranking import materialize, newest_first_key, top_n_per_key
from ciwatch.operators.status import classify
from ciwatch.options import RunOptions
from ciwatch.sources.config import watchlist_entries
from ciwatch.sources.ledger_store import NotificationStore, path_exists
from ciwatch.sources.results import RESULT_SCHEMAS
from ciwatch.streaming.common import (
    file_stream, latest_snapshot, read_batches, run_to_end, write_batch_partition,
)

TEST_KEY_COLUMNS = ("id", "build_id", "_timestamp", "path")


def load_tests_stream(spark: SparkSession, source_dir: str, results_path: str, quarantine_path: str,
                      checkpoint: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest arriving test results: validate, drop repeats, append clean rows.

    Clean rows go to ``results_path`` partitioned by arrival date. Copies of a
    test share its arrival date, so a batch only checks the stored partitions of
    its own dates for ids already written. Rows missing a key column go to
    ``quarantine_path`` with a reason, in a partition per batch.
    """
    schema = RESULT_SCHEMAS["tests"]
    stored_schema = T.StructType([*schema.fields, T.StructField("valid_platform", T.BooleanType()), T.StructField("arrival_date", T.DateType())])
    stream = file_stream(spark, source_dir, schema, glob, max_files_per_trigger)

    def store(batch: DataFrame, batch_id: int) -> None:
        valid = F.lit(True)
        reason = F.lit(None).cast("string")
        for c in reversed(TEST_KEY_COLUMNS):
            valid = valid & F.col(c).isNotNull()
            reason = F.when(F.col(c).isNull(), F.lit(f"missing_{c}")).otherwise(reason)
        good = (batch.filter(valid).dropDuplicates(["id"])
                .withColumn("valid_platform", has_string_platform(F.col("environment_misc")))
                .withColumn("arrival_date", F.to_date("_timestamp")))
        if path_exists(spark, results_path):
            dates = [r["arrival_date"] for r in good.select("arrival_date").distinct().collect()]
            stored = spark.read.schema(stored_schema).parquet(results_path).filter(F.col("arrival_date").isin(dates)).select("arrival_date", "id")
            good = good.join(stored, ["arrival_date", "id"], "left_anti")
        good.write.mode("append").partitionBy("arrival_date").parquet(results_path)
        write_batch_partition(batch.filter(~valid).withColumn("reason", reason), quarantine_path, batch_id)

    run_to_end(stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start())
    if not path_exists(spark, results_path):
        return spark.createDataFrame([], stored_schema).drop("arrival_date")
    return spark.read.schema(stored_schema).parquet(results_path).drop("arrival_date")


def incident_counts_stream(spark: SparkSession, source_dir: str, output_path: str, checkpoint: str,
                           glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Running distinct-incident count and latest incident time per issue.

    Seen incident ids and the running totals live in the stream's checkpointed
    state; each batch's updated totals are merged into a per-batch snapshot of
    the output table.
    """
    schema = RESULT_SCHEMAS["incidents"]
    out_schema = T.StructType([T.StructField("issue_id", T.StringType()),
                               T.StructField("incident_count", T.LongType()),
                               T.StructField("last_incident", T.TimestampType())])
    totals = (file_stream(spark, source_dir, schema, glob, max_files_per_trigger)
              .dropDuplicates(["id"]).groupBy("issue_id")
              .agg(F.count(F.lit(1)).alias("incident_count"), F.max("_timestamp").alias("last_incident")))

    def merge(updated: DataFrame, batch_id: int) -> None:
        prev = latest_snapshot(spark, output_path, out_schema, before=batch_id)
        snap = prev.join(updated.select("issue_id"), "issue_id", "left_anti").unionByName(updated)
        write_batch_partition(snap, output_path, batch_id)

    run_to_end(totals.writeStream.outputMode("update").foreachBatch(merge)
               .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return latest_snapshot(spark, output_path, out_schema)


ANNOUNCED = T.StructType([T.StructField("id", T.StringType()), T.StructField("version", T.IntegerType()),
                          T.StructField("_timestamp", T.TimestampType()), T.StructField("comment", T.StringType())])


def new_issues_stream(spark: SparkSession, source_dir: str, ledger: DataFrame, incidents: DataFrame, announced_path: str,
                      store: NotificationStore, checkpoint: str, opts: RunOptions, glob: str = "*.parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Announce each issue of our origin once, however often its versions arrive.

    The stream's state keeps, per issue id, its earliest version seen; each
    batch announces ids not announced before nor already in the ledger. A replayed batch
    ignores its own earlier attempt and rewrites the same partitions.

    An announced issue joins the ledger once an incident tells its type: ``build`` when one
    names a build, else ``boot``. Those without an incident wait for a later batch or call.
    """
    first = (file_stream(spark, source_dir, RESULT_SCHEMAS["issues"], glob, max_files_per_trigger)
             .filter(F.col("origin") == opts.origin)
             .groupBy("id").agg(F.min_by(F.struct("version", "_timestamp", "comment"),
                                         F.struct("_timestamp", "version")).alias("f"))
             .select("id", "f.version", "f._timestamp", "f.comment"))
    known = ledger.select(F.col("issue_id").alias("id"))

    def announce(batch: DataFrame, batch_id: int) -> None:
        earlier = read_batches(spark, announced_path, ANNOUNCED, before=batch_id).select("id")
        fresh = batch.join(known, "id", "left_anti").join(earlier, "id", "left_anti")
        write_batch_partition(fresh, announced_path, batch_id)

    run_to_end(first.writeStream.outputMode("update").foreachBatch(announce)
               .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    announced = read_batches(spark, announced_path, ANNOUNCED).select("id", "version", "_timestamp", "comment")
    named = incidents.select("issue_id", non_empty(F.col("build_id")).alias("build"), non_empty(F.col("test_id")).alias("test"))
    types = named.filter("build OR test").groupBy(F.col("issue_id").alias("id")).agg(
        F.when(F.max("build"), "build").otherwise("boot").alias("type"))
    registered = store.events().filter(F.col("action") == "found").select(F.col("issue_id").alias("id"))
    typed = materialize(announced.join(types, "id").join(registered, "id", "left_anti").withColumnRenamed("_timestamp", "first_seen"))
    if not typed.isEmpty():
        events = found_events(new_ledger_entries(typed, opts), "", opts.as_of)
        store.save(f"stream {uuid.uuid4().hex}", "new_issues_stream", events)
    return announced


def settled_checkouts_stream(spark: SparkSession, source_dir: str, watchlist: DataFrame, output_path: str,
                             checkpoint: str, opts: RunOptions, glob: str = "*.parquet",
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Each watched branch's newest checkout per UTC day, once the day is settled.

    A day window closes when event time has passed its end by the settle delay
    (the watermark); its newest checkout is then appended exactly once. Checkouts of
    every origin move event time on, so our origin is picked inside the aggregate: Spark
    would move a filter below the watermark.
    """
    entries = watchlist_entries(watchlist)
    delay = f"{int(opts.settle_min_age.total_seconds())} seconds"
    co = (file_stream(spark, source_dir, RESULT_SCHEMAS["checkouts"], glob, max_files_per_trigger)
          .withWatermark("_timestamp", delay))
    joined = co.join(entries, (co["git_repository_url"] == entries["giturl"])
                     & (co["git_repository_branch"] == entries["branch"]))
    best = (joined
            .groupBy(F.window("_timestamp", "1 day"), "name")
            .agg(F.min_by(F.struct("id", "_timestamp", "git_commit_hash"),
                          F.when(F.col("origin") == opts.origin, newest_first_key(F.col("_timestamp"), F.col("id")))).alias("b"))
            .filter(F.col("b").isNotNull())
            .select("name", F.col("window.start").alias("window_start"), F.col("b.id").alias("checkout_id"),
                    F.col("b._timestamp").alias("checkout_timestamp"), F.col("b.git_commit_hash").alias("git_commit_hash")))
    run_to_end(best.writeStream.outputMode("append").format("parquet").option("path", output_path)
               .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return spark.read.schema(best.schema).parquet(output_path)


HISTORY = T.StructType([
    T.StructField("git_repository_url", T.StringType()), T.StructField("git_repository_branch", T.StringType()),
    T.StructField("path", T.StringType()), T.StructField("platform", T.StringType()),
    T.StructField("config_name", T.StringType()), T.StructField("test_id", T.StringType()),
    T.StructField("start_time", T.TimestampType()), T.StructField("status", T.StringType()),
])
PATH_KEY = ["git_repository_url", "git_repository_branch", "path"]
SERIES_KEY = ["git_repository_url", "git_repository_branch", "platform", "config_name", "path"]


def series_verdicts(history: DataFrame) -> DataFrame:
    return classify(history, SERIES_KEY, newest_first_key(F.col("start_time"), F.col("test_id"))).select(
        *SERIES_KEY, "verdict", "runs", "last_test_id")


def verdict_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Series whose verdict is new or differs from before; a series that left the history gets NULL."""
    b = before.select(*[F.col(k).alias(f"_b_{k}") for k in SERIES_KEY], F.col("verdict").alias("_b_verdict"))
    cond = [after[k].eqNullSafe(b[f"_b_{k}"]) for k in SERIES_KEY]
    joined = after.join(b, cond, "full_outer")
    return joined.filter(~F.col("verdict").eqNullSafe(F.col("_b_verdict"))).select(
        *[F.coalesce(F.col(k), F.col(f"_b_{k}")).alias(k) for k in SERIES_KEY],
        F.col("_b_verdict").alias("previous_verdict"), "verdict", "runs", "last_test_id")


def status_changes_stream(spark: SparkSession, source_dir: str, builds: DataFrame, checkouts: DataFrame,
                          history_path: str, updates_path: str, checkpoint: str, opts: RunOptions,
                          glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the newest runs per branch and path, and reclassify series as runs arrive.

    Each batch merges its runs into the stored history of the paths it touches,
    keeps the newest ``history_depth`` per path, writes a new history snapshot
    and appends the touched series' verdicts as updates. The stored history is
    bounded by paths times depth, whatever the data volume. The updates table
    holds, per batch, only the series whose verdict changed. Tests whose build or checkout
    has not arrived wait in a table beside the history (``<history_path>-waiting``) and are
    tried again with every batch and in the result.
    """
    schema, waiting_path = RESULT_SCHEMAS["tests"], f"{history_path.rstrip('/')}-waiting"
    stream = file_stream(spark, source_dir, schema, glob, max_files_per_trigger)

    def newest(runs: DataFrame) -> DataFrame:
        return top_n_per_key(runs.dropDuplicates([*PATH_KEY, "test_id"]), PATH_KEY,
                             [F.desc_nulls_last("start_time"), F.asc("test_id")], opts.history_depth, "_rn").drop("_rn")

    def hardware_runs(found: DataFrame) -> DataFrame:
        return hardware_filter(found, "platform", opts.excluded_platforms).select(*HISTORY.fieldNames())

    def merge(batch: DataFrame, batch_id: int) -> None:
        tests = (latest_snapshot(spark, waiting_path, schema, before=batch_id)
                 .unionByName(batch.filter(F.col("origin") == opts.origin)))
        known = builds.join(checkouts.select(F.col("id").alias("checkout_id")), "checkout_id", "left_semi")
        waiting = tests.join(known.select(F.col("id").alias("build_id")), "build_id", "left_anti").select(*schema.fieldNames())
        write_batch_partition(waiting, waiting_path, batch_id)
        # Written once: only each path's newest runs can enter its history, whatever the size of the batch.
        runs = materialize(newest(hardware_runs(test_runs(tests, builds, checkouts))))
        prev = latest_snapshot(spark, history_path, HISTORY, before=batch_id)
        touched = runs.select(*PATH_KEY).distinct()
        kept = newest(prev.join(touched, PATH_KEY, "left_semi").unionByName(runs)).cache()
        before = series_verdicts(prev.join(touched, PATH_KEY, "left_semi"))
        write_batch_partition(prev.join(touched, PATH_KEY, "left_anti").unionByName(kept), history_path, batch_id)
        write_batch_partition(verdict_changes(before, series_verdicts(kept)), updates_path, batch_id)
        kept.unpersist()

    run_to_end(stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start())
    arrived = hardware_runs(test_runs(latest_snapshot(spark, waiting_path, schema), builds, checkouts))
    return series_verdicts(newest(latest_snapshot(spark, history_path, HISTORY).unionByName(arrived)))


# Independent DuckDB SQL for the final state of each stream over a whole table.
LOAD_TESTS_SQL = """
SELECT DISTINCT *, coalesce(CASE WHEN json_valid(environment_misc)
                                 THEN json_type(environment_misc, '$.platform') = 'VARCHAR' END, false) AS valid_platform
FROM tests WHERE id IS NOT NULL AND build_id IS NOT NULL AND _timestamp IS NOT NULL AND path IS NOT NULL"""

INCIDENT_COUNTS_SQL = """
SELECT issue_id, count(DISTINCT id) AS incident_count, max(_timestamp) AS last_incident FROM incidents GROUP BY issue_id"""

NEW_ISSUES_SQL = """
SELECT id, version, _timestamp, comment FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY _timestamp, version) AS rn
  FROM issues WHERE origin = 'ci' AND id NOT IN (SELECT issue_id FROM ledger))
WHERE rn = 1"""

SETTLED_CHECKOUTS_SQL = """
WITH mx AS (SELECT max(_timestamp) AS m FROM checkouts),
j AS (SELECT w.name, c.id, c._timestamp, c.git_commit_hash,
             date_trunc('day', c._timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start
      FROM checkouts c JOIN watchlist w ON c.git_repository_url = w.giturl AND c.git_repository_branch = w.branch
      WHERE c.origin = 'ci')
SELECT name, window_start, id AS checkout_id, _timestamp AS checkout_timestamp, git_commit_hash FROM (
  SELECT j.*, row_number() OVER (PARTITION BY name, window_start ORDER BY _timestamp DESC, id) AS rn
  FROM j, mx WHERE window_start + INTERVAL 1 DAY <= mx.m - INTERVAL 5 HOUR)
WHERE rn = 1"""

STATUS_CHANGES_SQL = "WITH " + RUNS_CTE_SQL + """,
h AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY git_repository_url, git_repository_branch, path
                                     ORDER BY start_time DESC NULLS LAST, test_id) AS rn
        FROM runs WHERE origin = 'ci' AND platform IS NOT NULL AND platform <> 'kubernetes') WHERE rn <= 9),
s AS (SELECT git_repository_url, git_repository_branch, platform, config_name, path,
             CAST(count(*) AS INTEGER) AS runs, arg_min(test_id, rn) AS last_test_id,
             string_agg(CASE WHEN status = 'PASS' THEN 'P' WHEN status = 'FAIL' THEN 'F' ELSE 'O' END, '' ORDER BY rn)
               AS code,
             count(DISTINCT status) + CAST(bool_or(status IS NULL) AS INTEGER) AS n_status
      FROM h GROUP BY ALL)
SELECT git_repository_url, git_repository_branch, platform, config_name, path,
       CASE WHEN n_status = 1 THEN 'steady' WHEN regexp_matches(code, '^F+P+$') THEN 'regression'
            WHEN regexp_matches(code, '^P+F+$') THEN 'fixed' ELSE 'unstable' END AS verdict, runs, last_test_id
FROM s"""
