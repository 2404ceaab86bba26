"""Validated load of raw results into clean tables, with bad rows quarantined."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ciwatch.operators.filters import non_empty
from ciwatch.sources.results import REQUIRED_COLUMNS, RESULT_SCHEMAS, ResultTables


def _reasons(df: DataFrame, name: str, extra: list[tuple[Column, str]]) -> Column:
    checks = [(F.col(c).isNull(), f"missing_{c}") for c in REQUIRED_COLUMNS[name]] + extra
    reason = F.lit(None).cast("string")
    for cond, label in reversed(checks):
        reason = F.when(cond, F.lit(label)).otherwise(reason)
    return reason


def classify_rows(tables: ResultTables) -> dict[str, DataFrame]:
    """Distinct rows of each relation with a ``reason`` column, NULL for clean rows.

    A row is bad when a required column is empty or, for builds and tests, the
    row it points to is absent from the input; incidents must name a build or a
    test. Dangling incident targets stay clean: incidents count on their own.
    """
    checkout_ids = tables.checkouts.select(F.col("id").alias("_ref")).distinct().withColumn("_known", F.lit(True))
    build_ids = tables.builds.select(F.col("id").alias("_ref")).distinct().withColumn("_known", F.lit(True))
    out = {}
    for name in ("checkouts", "builds", "tests", "incidents", "issues"):
        df = getattr(tables, name).dropDuplicates()
        extra: list[tuple[Column, str]] = []
        if name == "builds":
            df = df.join(checkout_ids, df["checkout_id"] == checkout_ids["_ref"], "left").drop("_ref")
            extra = [(F.col("_known").isNull(), "dangling_checkout")]
        elif name == "tests":
            df = df.join(build_ids, df["build_id"] == build_ids["_ref"], "left").drop("_ref")
            extra = [(F.col("_known").isNull(), "dangling_build")]
        elif name == "incidents":
            extra = [(~non_empty(F.col("build_id")) & ~non_empty(F.col("test_id")), "no_target")]
        reason = _reasons(df, name, extra)
        out[name] = df.withColumn("reason", reason).drop("_known")
    return out


def load_results(spark: SparkSession, tables: ResultTables, target: str, load_id: str = "load") -> DataFrame:
    """Write clean and quarantined tables below ``target`` and return their row counts.

    Every table is partitioned by ``load_id`` (clean tests also by arrival date)
    and written with partition overwrite: a rerun of the same load replaces its
    own partition instead of adding to it, and other loads stay untouched.
    """
    target = target.rstrip("/")
    counts = []
    for name, rows in classify_rows(tables).items():
        rows = rows.withColumn("load_id", F.lit(load_id))
        clean = rows.filter(F.col("reason").isNull()).drop("reason")
        bad = rows.filter(F.col("reason").isNotNull())
        parts = ["load_id"]
        if name == "tests":
            clean = clean.withColumn("arrival_date", F.to_date("_timestamp"))
            parts.append("arrival_date")
        for outcome, df, sub, keys in (("clean", clean, "clean", parts), ("quarantined", bad, "quarantine", ["load_id"])):
            (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(*keys).parquet(f"{target}/{sub}/{name}"))
            written = (spark.read.schema(df.schema).parquet(f"{target}/{sub}/{name}")
                       .filter(F.col("load_id") == load_id))
            counts.append(written.agg(F.count(F.lit(1)).alias("row_count"))
                          .select(F.lit(name).alias("relation"), F.lit(outcome).alias("outcome"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


def read_clean_tables(spark: SparkSession, target: str) -> ResultTables:
    """The clean tables of all loads below ``target``; a row that several loads hold counts once."""
    read = lambda name: spark.read.schema(RESULT_SCHEMAS[name]).parquet(f"{target.rstrip('/')}/clean/{name}")
    return ResultTables(**{name: read(name) if name == "tests" else read(name).dropDuplicates() for name in RESULT_SCHEMAS})
