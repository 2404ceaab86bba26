"""Ranking helpers: first row per key, top-n per key, global positions.

``row_number`` with a rank filter directly above it lets Spark insert a
partial group limit before the shuffle, so a hot key sends at most ``n`` rows
per map task. Every ordering ends with a unique column, so ties are decided
the same way on every run.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from ciwatch.session import ensure_checkpoint_dir


def rank_within(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column],
                rank_col: str = "rn") -> DataFrame:
    """Number rows from 1 within each key, in ``order``."""
    return df.withColumn(rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))


def first_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """The first row of each key in ``order`` (SQL's ``DISTINCT ON``)."""
    return rank_within(df, keys, order, "_first_rn").filter(F.col("_first_rn") == 1).drop("_first_rn")


def top_n_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column], n: int,
                  rank_col: str = "rn") -> DataFrame:
    """Up to ``n`` rows per key, numbered from 1 in ``order``."""
    return rank_within(df, keys, order, rank_col).filter(F.col(rank_col) <= n)


def newest_first_key(ts: Column, tie: Column) -> Column:
    """A sortable struct putting the latest ``ts`` first, NULL times last, then ``tie`` ascending.

    Use with ``min_by``/``min`` in an aggregate: partial aggregation then keeps one
    row per key on each map task, which a window cannot do for a hot key.
    """
    return F.struct(ts.isNull().alias("n"), (-F.unix_micros(ts)).alias("t"), tie.alias("i"))


def oldest_first_key(ts: Column, tie: Column) -> Column:
    """A sortable struct putting the earliest ``ts`` first, NULL times last, then ``tie``."""
    return F.struct(ts.isNull().alias("n"), F.unix_micros(ts).alias("t"), tie.alias("i"))


def global_position(df: DataFrame, order: Sequence[Column], col: str = "position") -> DataFrame:
    """Number all rows 1..n in ``order`` without gathering them in one task.

    The rows are range-partitioned and sorted by Spark; each row's position is the
    number of rows in earlier partitions plus its place in its own partition.
    Only one count per partition travels to a single task. The sorted rows are written
    once, as a second sort could split them differently.
    """
    ordered = materialize(df.orderBy(*order)
                          .withColumn("_pid", F.spark_partition_id())
                          .withColumn("_mid", F.monotonically_increasing_id()))
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    offsets = sizes.withColumn(
        "_off",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)),
    )
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn(col, (F.col("_off") + F.col("_mid") - F.col("_m0") + 1).cast("int"))
            .drop("_pid", "_mid", "_m0", "_n", "_off"))


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small intermediate once and reuse it, as a written table.

    Used for tables with a handful of rows per issue or per watch entry that
    feed several joins and size checks of one job. The rows are written as
    Parquet below the session's checkpoint folder (shared storage, so a lost
    executor loses nothing) and read back, which cuts the lineage; adaptive
    execution sizes the written partitions.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/ciwatch-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
