"""Language identification with hyperdimensional profiles.

Each letter has a fixed random vector of +1 and -1. A three-letter sequence is bound
from its letters' vectors, rotated by their place, and a text is the bundle (sum) of
its sequences. A language's prototype bundles its example texts, and a document gets
the language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ciwatch.llm.words import text_chunks

UNKNOWN = "und"
SYMBOLS, DIMENSIONS = 64, 2048


@cache
def _symbols() -> np.ndarray:
    """Symbol of each code point: 0 for what is no letter, 1-26 for a-z, the rest for other letters."""
    table = np.zeros(0x110000, np.int32)
    letters = np.array([i for i in range(0x110000) if chr(i).isalpha()])
    table[letters] = 27 + letters * 7 % (SYMBOLS - 27)
    table[97:123] = range(1, 27)
    return table


@cache
def _bound() -> tuple[np.ndarray, np.ndarray]:
    """Vectors of all two-letter beginnings, and of all last letters."""
    letters = np.random.default_rng(11).choice(np.array([-1, 1], np.float32), (SYMBOLS, DIMENSIONS))
    pairs = np.roll(letters, 2, 1)[:, None] * np.roll(letters, 1, 1)[None]
    return pairs.reshape(SYMBOLS * SYMBOLS, DIMENSIONS), letters


def sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the texts' three-letter sequences, and the text that each belongs to.

    Whatever is no letter counts as one word boundary; null texts have no sequence.
    """
    texts = pc.utf8_lower(pc.fill_null(texts, ""))
    lengths = pc.utf8_length(texts).to_numpy(zero_copy_only=False) + 1
    codes = np.frombuffer("\n".join([*texts.to_pylist(), ""]).encode("utf-32-le", "replace"), np.uint32)
    symbols, owners = _symbols()[codes], np.repeat(np.arange(len(lengths)), lengths)
    used = (symbols > 0) | (np.concatenate([[1], symbols[:-1]]) > 0)
    used[np.cumsum(lengths) - 1] = True
    symbols, owners = symbols[used], owners[used]
    before = np.concatenate([[0], symbols[:-1]])
    after = np.concatenate([symbols[1:], [0]])
    inner = symbols > 0
    return ((before * SYMBOLS + symbols) * SYMBOLS + after)[inner], owners[inner]


def bundle(found: np.ndarray) -> np.ndarray:
    """Sum of the sequences' vectors."""
    pairs, letters = _bound()
    counts = np.bincount(found, minlength=SYMBOLS ** 3).reshape(SYMBOLS * SYMBOLS, SYMBOLS).astype(np.float32)
    rows = counts.any(1)
    return ((counts[rows] @ letters) * pairs[rows]).sum(0, dtype=np.float64)


@dataclass
class LanguageModel:
    """Languages, and the product of each sequence's vector with each unit prototype."""

    languages: list[str]
    products: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and cosine of each text; sequence vectors are nearly orthogonal, which gives a text's length."""
        found, owners = sequences(texts)
        n = len(texts)
        cosines = np.stack([np.bincount(owners, self.products[:, k][found], n) for k in range(len(self.languages))], 1)
        keys = np.sort(owners * SYMBOLS ** 3 + found)
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
        uses = np.diff(np.append(first, len(keys))).astype(float)
        length = np.sqrt(np.bincount(keys[first] // SYMBOLS ** 3, uses ** 2, n) * DIMENSIONS)
        cosines = cosines / np.maximum(length, 1)[:, None]
        best = cosines.argmax(1)
        names = [self.languages[k] if size else UNKNOWN for k, size in zip(best, length)]
        return names, np.where(length > 0, np.clip(cosines.max(1), 0, 1), 0.0)


def learn_languages(examples: DataFrame, per_language: int = 400) -> LanguageModel | None:
    """Prototypes from ``text`` and ``lang`` of at most ``per_language`` examples each, chosen by hash of ``doc_id``.

    Rows without text or lang are left out; without examples there is no model.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (examples.filter("lang is not null and text is not null and doc_id is not null").select("doc_id", "lang")
              .withColumn("n", F.row_number().over(order)).filter(F.col("n") <= per_language).select("doc_id").distinct())

    def bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for chunk in text_chunks(batches):
            found, owners = sequences(chunk.column("text"))
            langs = np.array(chunk.column("lang").to_pylist(), object)
            for lang in set(langs):
                sums[lang] = sums.get(lang, 0) + bundle(found[langs[owners] == lang])
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
                                         ["lang", "vector"])

    texts = examples.filter("lang is not null and text is not null").select("doc_id", "lang", "text")
    prototypes: dict[str, np.ndarray] = {}
    for row in texts.join(chosen, "doc_id", "left_semi").mapInArrow(bundles, "lang string, vector array<double>").toLocalIterator():
        prototypes[row.lang] = prototypes.get(row.lang, 0) + np.array(row.vector)
    prototypes = {lang: v / np.linalg.norm(v) for lang, v in sorted(prototypes.items()) if v.any()}
    if not prototypes:
        return None
    pairs, letters = _bound()
    products = np.stack([((pairs * v.astype(np.float32)) @ letters.T).ravel() for v in prototypes.values()], 1)
    return LanguageModel(list(prototypes), products)


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (cosine, 0 to 1) of each document's whole text.

    Texts that are null or have no letter get ``und`` and 0, as does every text without a model.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            names, scores = model.predict(chunk.column("text")) if model else ([UNKNOWN] * len(chunk), np.zeros(len(chunk)))
            yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each of the folder's ``documents``, learned from three quarters of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn_languages(docs.filter(~is_held_out(F.col("doc_id"))))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
