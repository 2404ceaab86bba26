"""Shared pieces of the streaming jobs: file sources, batch-partition tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from ciwatch.sources.ledger_store import path_exists


def arriving(folder: str, name: str) -> str:
    """Where a relation's files arrive: one file or a folder of them.

    The braces make it a pattern, as Spark streams a plain path only when it is a folder.
    """
    return f"{folder.rstrip('/')}/{{{name}}}.parquet"


def file_stream(spark: SparkSession, source_dir: str, schema: T.StructType, glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``source_dir`` whose names match ``glob``, as a stream."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as partition ``batch_id`` of ``path``, replacing a replayed attempt."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def read_batches(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Rows of a batch-partitioned table, optionally only of batches before ``before``."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).parquet(path)
    return df if before is None else df.filter(F.col("batch_id") < before)


def latest_snapshot(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The newest complete snapshot in a table holding one snapshot per batch."""
    rows = read_batches(spark, path, schema, before)
    last = rows.agg(F.max("batch_id").alias("b")).collect()[0]["b"]
    if last is None:
        return spark.createDataFrame([], schema)
    return rows.filter(F.col("batch_id") == last).drop("batch_id")
