"""From raw documents to training windows: the corpus operators in sequence.

``run(spark, folder)`` applies every stage to the folder's ``documents``. Each stage's result
is written below the session's checkpoint folder and read again by the next one, so a
lost executor costs one stage at most. Stages take the session, the documents and the
folder; all but the last return documents with their columns unchanged.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ciwatch.llm.exact_dedup import exact_duplicates
from ciwatch.llm.language import UNKNOWN, learn_languages
from ciwatch.llm.near_dedup import near_duplicates
from ciwatch.llm.packing import pack_documents
from ciwatch.llm.suffix_dedup import repeated_passages
from ciwatch.llm.words import text_chunks
from ciwatch.operators.ranking import materialize


# Bytes from which a passage that an earlier document has too is cut: fifty words of prose have
# more, a sentence that two documents happen to share has fewer.
PASSAGE_BYTES = 200


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a ``_row`` that no other row has, in the order of doc_id; rows without one come last.

    This is doc_id itself where every row has its own. Otherwise the rows are sorted and
    numbered, so that rows that share a doc_id, or have none, are told apart.
    """
    ids = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
    if ids.filter("n > 1 or doc_id is null").isEmpty():
        return docs.withColumn("_row", F.col("doc_id").cast("long"))
    # The place in the input breaks ties, which spreads a doc_id with very many rows over the tasks.
    placed = docs.withColumn("_place", F.monotonically_increasing_id()).orderBy(F.asc_nulls_last("doc_id"), "_place")
    return materialize(placed.drop("_place").withColumn("_row", F.monotonically_increasing_id()))


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in some language: those whose text is null or has no letter go.

    Prototypes come from the documents' own ``lang``; without any, no document can be judged and all stay.
    """
    model = learn_languages(docs)
    if model is None:
        return docs

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            names, _ = model.predict(chunk.column("text"))
            yield chunk.filter(pa.array([name != UNKNOWN for name in names], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of equal texts, the one with the smallest doc_id, also if that doc_id came several times."""
    rows = numbered(docs)
    first = exact_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).filter("kept")
    return rows.join(first.select(F.col("doc_id").alias("_row")), "_row", "left_semi").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group that shares most of its word shingles, the one with the smallest doc_id."""
    rows = numbered(docs)
    first = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).filter("doc_id = component_id")
    return rows.join(first.select(F.col("doc_id").alias("_row")), "_row", "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the long passages of earlier ones; a document with nothing left goes.

    Characters that a cut splits go as well, and ``n_chars`` follows the text.
    """
    rows = numbered(docs)
    found = repeated_passages(rows.select(F.col("_row").alias("doc_id"), "text"), PASSAGE_BYTES).filter("n_removed > 0")
    left = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    found = found.select(F.col("doc_id").alias("_row"), left.alias("_left"))
    docs_left = rows.join(found, "_row", "left").filter("_left is null or trim(_left) != ''")
    changed = {"text": F.coalesce("_left", "text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("_left").isNull(), F.col("n_chars")).otherwise(F.length("_left")).cast(docs.schema["n_chars"].dataType)
    return docs_left.withColumns(changed).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training windows of at most 4096 tokens, with their token ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), lower_case=True)


STAGES = [
    ("language", keep_identified),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Every stage in turn over the folder's ``documents``; returns the packed windows."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
