"""Run statistics per tree and day, kept up to date as results arrive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ciwatch.operators.lineage import RUNS_CTE_SQL, test_runs
from ciwatch.operators.ranking import materialize
from ciwatch.options import RunOptions
from ciwatch.sources.ledger_store import path_exists
from ciwatch.sources.results import ResultTables

STATISTICS_SCHEMA = T.StructType([
    T.StructField("tree_name", T.StringType()), T.StructField("runs", T.LongType()), T.StructField("passes", T.LongType()),
    T.StructField("fails", T.LongType()), T.StructField("other", T.LongType()), T.StructField("day", T.DateType()),
    T.StructField("tree", T.StringType()),
])


def refresh_daily_rollup(tables: ResultTables, statistics: str, opts: RunOptions, arrivals: timedelta = timedelta(days=1)) -> DataFrame:
    """Recount the tree-days that got results within ``arrivals`` before ``as_of``, and store them.

    Late results change older days, so the tree-days are found from what arrived, and each is
    counted anew over all its runs. ``statistics`` has one folder per day and tree; only folders of
    counted tree-days are replaced, so repeating a refresh changes nothing, and refreshing
    day by day from the start gives the same as one count of everything.

    Returns the counted tree-days, with ``arrived``, the number of their new runs.
    """
    known = tables.tests.filter(F.col("start_time").isNotNull() & (F.col("_timestamp") < F.lit(opts.as_of)))
    day = F.to_date("start_time")
    new = F.lit(opts.as_of - arrivals)
    fresh = test_runs(known.filter(F.col("_timestamp") >= new), tables.builds, tables.checkouts)
    touched = materialize(fresh.select("tree_name", day.alias("day")).distinct())
    # The oldest touched day limits the scan; the days then narrow tests before they meet builds.
    oldest = touched.agg(F.min("day")).first()[0]
    on_days = known.filter(day >= F.lit(oldest)).withColumn("day", day).join(touched.select("day").distinct(), "day", "left_semi")
    runs = test_runs(on_days, tables.builds, tables.checkouts).withColumn("day", day)
    match = runs["tree_name"].eqNullSafe(touched["tree_name"]) & (runs["day"] == touched["day"])
    count = lambda status: F.count_if(F.col("status") == status)
    counted = (runs.join(touched, match, "left_semi").groupBy("tree_name", "day").agg(
        F.count(F.lit(1)).alias("runs"), count("PASS").alias("passes"), count("FAIL").alias("fails"),
        F.count_if(F.col("test_timestamp") >= new).alias("arrived"))
        .withColumn("other", F.col("runs") - F.col("passes") - F.col("fails")))
    counted = materialize(counted.select("tree_name", "day", "runs", "passes", "fails", "other", "arrived"))
    # A folder name can't tell a null tree from an empty name, so the folders carry a mark.
    rows = counted.drop("arrived").withColumn("tree", F.coalesce(F.concat(F.lit("="), "tree_name"), F.lit("none")))
    rows.repartition("day", "tree").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "tree").parquet(statistics)
    return counted


def read_daily_rollup(spark: SparkSession, statistics: str) -> DataFrame:
    """The stored statistics of all tree-days; none before the first refresh."""
    if not path_exists(spark, statistics):
        return spark.createDataFrame([], STATISTICS_SCHEMA).drop("tree")
    return spark.read.schema(STATISTICS_SCHEMA).parquet(statistics).drop("tree")


# Independent DuckDB SQL over the raw tables, stating what the refresh returns.
REFRESH_DAILY_ROLLUP_SQL = "WITH " + RUNS_CTE_SQL + """
SELECT tree_name, CAST(start_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS runs,
       count(*) FILTER (WHERE status = 'PASS') AS passes, count(*) FILTER (WHERE status = 'FAIL') AS fails,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('PASS', 'FAIL')) AS other,
       count(*) FILTER (WHERE test_timestamp >= TIMESTAMPTZ '2026-11-30 00:00:00+00') AS arrived
FROM runs WHERE start_time IS NOT NULL AND test_timestamp < TIMESTAMPTZ '2026-12-01 00:00:00+00'
GROUP BY ALL HAVING count(*) FILTER (WHERE test_timestamp >= TIMESTAMPTZ '2026-11-30 00:00:00+00') > 0"""
