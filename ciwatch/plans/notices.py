"""Regression notices: each regression of a watched branch is told once, and once more when the test passes again.

A series has at most one open notice. The first daily summary that calls it a regression opens the
notice, and the first later one whose newest run passed closes it. What happened is
stored per day, so that the next day's run knows what is open.
"""

from __future__ import annotations

import time
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from ciwatch.functions.status import REGRESSION
from ciwatch.functions.text import or_unknown
from ciwatch.operators.ranking import materialize
from ciwatch.operators.reports import FOOTER
from ciwatch.operators.status import SERIES, settled_checkouts
from ciwatch.options import RunOptions
from ciwatch.plans.branch_reports import daily_series
from ciwatch.plans.outbox import publish_reports
from ciwatch.sources.ledger_store import NotificationStore, path_exists
from ciwatch.sources.results import ResultTables

NOTICE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in SERIES]
    + [T.StructField("opened_at", T.TimestampType()), T.StructField("opened_test_id", T.StringType()), T.StructField("summaries", T.LongType()),
       T.StructField("closed_at", T.TimestampType()), T.StructField("closed_test_id", T.StringType())])
NOTICE = NOTICE_SCHEMA.fieldNames()
STORED_SCHEMA = T.StructType(NOTICE_SCHEMA.fields + [T.StructField("day", T.StringType()), T.StructField("attempt", T.StringType())])


def notices_of_days(spark: SparkSession, tables: ResultTables, watchlist: DataFrame, opts: RunOptions,
                    first_day: datetime, last_day: datetime) -> DataFrame:
    """All notices of a period in one plan, the same as daily runs from its first day would give.

    A day on which a series' newest run passed ends whatever is open, so such days cut the series into
    stretches, and a stretch has a notice if any of its days shows a regression.
    """
    days = daily_series(spark, tables, watchlist, opts, first_day, last_day)
    by_day, passes = Window.partitionBy(*SERIES).orderBy("as_of"), F.coalesce(F.col("last_status") == "PASS", F.lit(False))
    day = F.struct("as_of", "last_test_id")
    regressed = F.when(F.col("verdict") == REGRESSION, day)
    stretches = days.withColumn("stretch", F.sum(passes.cast("int")).over(by_day)).groupBy(*SERIES, "stretch").agg(
        F.min(day).alias("start"), F.min(regressed).alias("opened"), F.count(regressed).alias("summaries"))
    closed = F.lead("start").over(Window.partitionBy(*SERIES).orderBy("stretch"))
    return stretches.withColumn("closed", closed).filter("opened IS NOT NULL").select(
        *SERIES, F.col("opened.as_of").alias("opened_at"), F.col("opened.last_test_id").alias("opened_test_id"), "summaries",
        F.col("closed.as_of").alias("closed_at"), F.col("closed.last_test_id").alias("closed_test_id"))


def catch_up(spark: SparkSession, tables: ResultTables, watchlist: DataFrame, recipients: DataFrame, opts: RunOptions,
             first_day: datetime, path: str, run_id: str, store: NotificationStore) -> DataFrame:
    """Find all notices from ``first_day`` up to ``as_of`` at once and store them, so that daily runs can go on from there.

    Only what opened or closed on the last day is reported; older news would come late.
    """
    found = materialize(notices_of_days(spark, tables, watchlist, opts, first_day, opts.as_of))
    _store_day(found, tables, watchlist, recipients, opts, path, run_id, store)
    return found


def _store_day(changed: DataFrame, tables: ResultTables, watchlist: DataFrame, recipients: DataFrame, opts: RunOptions, path: str,
               run_id: str, store: NotificationStore) -> None:
    """Report the day's news, then store its notices as the day's newest attempt."""
    settled = settled_checkouts(watchlist, tables.checkouts.filter(F.col("_timestamp") < F.lit(opts.as_of)), opts)
    publish_reports(_day_reports(changed, settled, opts), "regression_notices", "summary", "report_key", recipients, opts, run_id, store)
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    rows = changed.withColumns({"day": F.lit(opts.as_of.isoformat()), "attempt": F.lit(attempt)})
    rows.write.mode("append").partitionBy("day", "attempt").parquet(path)


def _stored(spark: SparkSession, path: str, before: datetime) -> DataFrame:
    """What the last attempt of each day before ``before`` stored."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], STORED_SCHEMA)
    rows = spark.read.schema(STORED_SCHEMA).parquet(path).filter(F.col("day") < before.isoformat())
    return rows.join(rows.groupBy("day").agg(F.max("attempt").alias("attempt")), ["day", "attempt"], "left_semi").select(*STORED_SCHEMA.names)


def notify_day(spark: SparkSession, tables: ResultTables, watchlist: DataFrame, recipients: DataFrame, opts: RunOptions, path: str,
               run_id: str, store: NotificationStore) -> DataFrame:
    """Bring the notices stored below ``path`` up to ``as_of`` and report what opened or closed, one report per watched branch.

    A day stores the notices open after it and those that it closed. It starts from the days before, never from
    an earlier attempt of its own, so a retry stores and reports the same again in place of that attempt.
    Returns all notices up to this day.
    """
    earlier = _stored(spark, path, opts.as_of)
    latest = earlier.agg(F.max("day")).first()[0]
    still_open = earlier.filter((F.col("day") == F.lit(latest)) & F.col("closed_at").isNull())
    today = daily_series(spark, tables, watchlist, opts, opts.as_of, opts.as_of)
    # Grouping both by series also matches series without a configuration.
    notice, seen = F.struct("opened_at", "opened_test_id", "summaries"), F.struct("verdict", "last_status", "last_test_id")
    both = (still_open.select(*SERIES, notice.alias("notice")).unionByName(today.select(*SERIES, seen.alias("seen")), allowMissingColumns=True)
            .groupBy(*SERIES).agg(F.max("notice").alias("notice"), F.max("seen").alias("seen")))
    regressed = F.coalesce(F.col("seen.verdict") == REGRESSION, F.lit(False))
    closes = F.col("notice").isNotNull() & (F.col("seen.last_status") == "PASS")
    now, test = F.lit(opts.as_of), F.col("seen.last_test_id")
    changed = materialize(both.filter(F.col("notice").isNotNull() | regressed).select(
        *SERIES, F.coalesce("notice.opened_at", now).alias("opened_at"),
        F.when(F.col("notice").isNull(), test).otherwise(F.col("notice.opened_test_id")).alias("opened_test_id"),
        (F.coalesce("notice.summaries", F.lit(0)) + regressed.cast("long")).alias("summaries"),
        F.when(closes, now).alias("closed_at"), F.when(closes, test).alias("closed_test_id")))
    _store_day(changed, tables, watchlist, recipients, opts, path, run_id, store)
    return earlier.filter("closed_at IS NOT NULL").select(*NOTICE).unionByName(changed).dropDuplicates([*SERIES, "opened_at"])


def _day_reports(changed: DataFrame, settled: DataFrame, opts: RunOptions) -> DataFrame:
    """One message per watched branch on which a notice opened or closed this day."""
    opened, closed = F.col("opened_at") == F.lit(opts.as_of), F.col("closed_at") == F.lit(opts.as_of)
    line = F.concat(F.lit("- "), F.col("path"), F.lit(" on "), F.col("platform"), F.lit(" ["), or_unknown(F.col("config_name")), F.lit("]: "),
                    F.lit(opts.test_link_base), F.when(closed, F.col("closed_test_id")).otherwise(F.col("opened_test_id")))
    lines = lambda which: F.array_join(F.sort_array(F.collect_list(F.when(which, line))), "\n")
    told = changed.filter(opened | closed).groupBy("name").agg(
        F.count_if(opened).cast("string").alias("n_opened"), F.count_if(closed).cast("string").alias("n_closed"),
        lines(opened).alias("opened"), lines(closed).alias("closed"))
    section = lambda title, name: F.when(F.col(name) != "", F.concat(F.lit(f"## {title}\n"), F.col(name), F.lit("\n")))
    return told.join(settled.select("name", "tree_name"), "name", "left").select(
        F.concat("name", F.lit("/regressions")).alias("report_key"), "tree_name",
        F.concat(F.lit("[CI] "), F.col("name"), F.lit(": "), F.col("n_opened"), F.lit(" new regressions, "), F.col("n_closed"),
                 F.lit(" tests pass again")).alias("subject"),
        F.concat_ws("\n", section("New regressions", "opened"), section("Passing again", "closed"), F.lit(FOOTER)).alias("body"))
