"""Packing tokenised documents into training windows of several context sizes.

Each task packs the documents it reads, so nothing is shuffled. A document's length
routes it to a tier, the smallest window that holds it. Long tiers are packed first;
a gap in a window takes the longest waiting piece that fits, from shorter tiers too,
and the last few tokens are cut from the head of the next piece. Windows are
therefore full; only the last one of a task can be padded.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from ciwatch.llm.words import RaggedCache, ragged, split_words, text_chunks

TIERS = (256, 512, 1024, 2048, 4096)
SCHEMA = ("doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long, "
          "window_tokens int, step_group long")


class _Packer:
    """Waiting pieces by length, and the windows made of them."""

    def __init__(self, tiers: tuple[int, ...], step_tokens: int, first_id: int):
        self.tiers, self.step_tokens, self.next_id = tiers, step_tokens, first_id
        self.first_id, self.made = first_id, dict.fromkeys(tiers, 0)
        self.waiting: list[tuple[int, int]] = []  # (length, number of the piece)
        self.pieces: dict[int, tuple] = {}
        self.count = self.tokens = 0
        self.rows: list[tuple] = []

    def add(self, doc_id, start: int, ids: np.ndarray, doc_tokens: int) -> None:
        self.count += 1
        self.pieces[self.count] = (doc_id, start, ids, doc_tokens)
        insort(self.waiting, (len(ids), self.count))
        self.tokens += len(ids)

    def take(self, room: int) -> tuple | None:
        """The longest waiting piece of at most ``room`` tokens."""
        k = bisect_right(self.waiting, (room, self.count)) - 1
        if k < 0:
            return None
        length, number = self.waiting.pop(k)
        self.tokens -= length
        return self.pieces.pop(number)

    def window(self, size: int) -> None:
        """Fill one window of ``size`` tokens, or with all that waits."""
        offset, group = 0, self.first_id + (self.tiers.index(size) << 28) + self.made[size] * size // self.step_tokens
        while offset < size and self.waiting:
            piece = self.take(size - offset)
            if piece is None:  # every piece is longer than the gap
                doc_id, start, ids, total = self.take(self.waiting[0][0])
                cut = size - offset
                self.add(doc_id, start + cut, ids[cut:], total)
                piece = (doc_id, start, ids[:cut], total)
            doc_id, start, ids, total = piece
            self.rows.append((doc_id, start, len(ids), ids.tobytes(), total, self.next_id, offset, size, group))
            offset += len(ids)
        self.next_id += 1
        self.made[size] += 1

    def pack(self, finish: bool = False) -> Iterator[pa.RecordBatch]:
        longest = self.tiers[-1]
        for tier, shorter in zip(self.tiers[::-1], (*self.tiers[-2::-1], 0)):
            while self.waiting and self.waiting[-1][0] > shorter and self.tokens >= tier:
                self.window(tier)
        while finish and self.waiting:
            self.window(next((t for t in self.tiers[::-1] if t <= self.tokens), longest))
        if self.rows:
            names = [part.split()[0] for part in SCHEMA.split(", ")]
            types = {"binary": pa.binary(), "int": pa.int32(), "long": pa.int64()}
            kinds = [types[part.split()[1]] for part in SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*self.rows), kinds)], names)
            self.rows = []


def _spread(texts: pa.Array) -> pa.Array:
    """ASCII letters in lower case, with a space between a letter and a mark that follows it.

    Texts with ``<|`` stay as they are, as a control token is told by its case.
    """
    spread = pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-z])([.,!$*%&#])", r"\1 \2")
    return pc.if_else(pc.match_substring(texts, "<|"), texts, spread)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 2, tiers: tuple[int, ...] = TIERS,
                   step_tokens: int = 1 << 17, lower_case: bool = False) -> DataFrame:
    """Training windows over all documents, one row per piece of a document.

    Reads ``doc_id`` and ``text``. A document is its text's token ids followed by ``end_id``; a
    null or empty text is that id alone. Returns ``doc_id``, ``start`` (ids of the
    document before the piece), ``length``, ``token_ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id``, ``offset`` in that window, ``window_tokens`` (its size) and
    ``step_group``: windows of one size whose tokens add up to ``step_tokens``, so every
    optimiser step sees as many; a task's last group of each size may be short. Repeated rows and null ids are packed like others.

    ``tokenizer_file`` is a ``tokenizers`` file, readable on every machine, whose tokens
    don't span ASCII white space: each distinct word is encoded once. ``lower_case`` says that it
    ignores case and parts words from the marks after them, which leaves fewer to encode.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        words = RaggedCache(lambda new: [e.ids for e in tokenizer.encode_batch_fast(new, add_special_tokens=False)])
        packer = _Packer(tiers, step_tokens, TaskContext.get().partitionId() << 32)
        for chunk in text_chunks(batches, 8 << 20):
            distinct, codes, offsets = split_words(_spread(chunk.column("text")) if lower_case else chunk.column("text"))
            rows = words(distinct)[codes]
            lengths = words.lengths[rows]
            ids = words.flat[ragged(words.starts[rows], lengths)]
            ends = np.concatenate([[0], np.cumsum(lengths)])[offsets]
            for k, doc_id in enumerate(chunk.column("doc_id").to_pylist()):
                doc = np.append(ids[ends[k]:ends[k + 1]], np.uint32(end_id)).astype("<u4")
                for start in range(0, len(doc), tiers[-1]):
                    packer.add(doc_id, start, doc[start:start + tiers[-1]], len(doc))
            yield from packer.pack()
        yield from packer.pack(finish=True)

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Windows of at most 4096 tokens over the folder's ``documents``, with a checksum per piece."""
    packed = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), lower_case=True)
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "window_tokens", "step_group")
