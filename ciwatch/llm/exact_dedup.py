"""Exact duplicates: texts that are identical once runs of white space count as one space.

Copies are combined in three steps, so that a text with millions of copies never
meets in one task: within each map task, then per digest and salt, then over the
salts. Every step groups by the digest *and* the whole text, so a digest shared by
two different texts never merges them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ciwatch.operators.ranking import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def exact_duplicates(docs: DataFrame, salts: int = 32,
                     digest: Callable[[Column], Column] = lambda text: F.sha2(text, 256)) -> DataFrame:
    """Which document of each group of equal texts stays.

    Reads ``doc_id`` and ``text``; returns one row per input row with ``doc_id``,
    ``keep_id`` (smallest doc_id of the group), ``group_size``, ``kept`` and
    ``text_digest``. Null texts equal empty ones. Rows that repeat a doc_id with the
    same text count towards the size and share one decision; rows without a doc_id
    are kept only when no equal text has one. An empty table gives an empty result.
    """
    texts = docs.select("doc_id", normalised(F.col("text")).alias("content")).select(
        "doc_id", "content", digest(F.col("content")).alias("text_digest"))
    salted = (texts.withColumn("salt", F.spark_partition_id() % salts)
              .groupBy("text_digest", "content", "salt")
              .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    groups = (salted.groupBy("text_digest", "content")
              .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    groups = materialize(groups.select("text_digest", "keep_id", "group_size"))
    clashing = groups.groupBy("text_digest").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("text_digest")
    out = ["doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_digest"]
    if clashing.isEmpty():
        return texts.select("doc_id", "text_digest").join(groups, "text_digest").select(*out)
    # Different texts share a digest: tell their groups apart by the kept document's text.
    contents = texts.join(clashing, "text_digest", "left_semi")
    firsts = contents.groupBy("text_digest", "content").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    apart = contents.join(firsts, ["text_digest", "content"]).select(*out)
    alone = (texts.select("doc_id", "text_digest").join(clashing, "text_digest", "left_anti")
             .join(groups, "text_digest").select(*out))
    return alone.unionByName(apart)


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates of the folder's ``documents``, dropped ones included."""
    found = exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.withColumnRenamed("text_digest", "text_sha256")
