"""SentencePiece encoding and decoding: the likeliest split of a text into vocabulary pieces.

Pieces lie in a double-array trie. Viterbi finds the split with the highest sum of log
scores, for all distinct words of a batch at once. Characters without a piece become
UTF-8 byte pieces, and ``▁`` marks a space, so every text can be decoded again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ciwatch.llm.words import RaggedCache, ragged, text_chunks

SPACE = "▁"
UNKNOWN_PENALTY = 10.0  # an unknown character scores this much below the rarest piece


@dataclass
class Trie:
    """Double array: the child of state ``s`` for symbol ``c`` is ``base[s] + c`` if ``check`` there is ``s``."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray
    symbols: dict[str, int]

    @classmethod
    def build(cls, pieces: dict[str, int]) -> Trie:
        symbols = {c: k + 1 for k, c in enumerate(sorted({c for p in pieces for c in p}))}
        tree: dict = {}
        for text, number in pieces.items():
            node = tree
            for c in text:
                node = node.setdefault(symbols[c], {})
            node[0] = number
        size = 4 * len(symbols) + 4 * sum(map(len, pieces))
        base, check, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        used = bytearray(size)
        used[0] = 1
        free, queue = 1, [(0, tree)]
        for state, node in queue:  # grows while it is read
            piece[state] = node.pop(0, -1)
            if not node:
                continue
            children = sorted(node)
            while used[free]:
                free += 1
            at = max(free - children[0], 0)
            while any(used[at + c] for c in children):
                at += 1
            base[state] = at
            for c in children:
                used[at + c], check[at + c] = 1, state
                queue.append((at + c, node[c]))
        return cls(base, check, piece, symbols)


class Vocabulary:
    """Pieces and log scores of a SentencePiece model file.

    A file of the merging kind stores ranks instead of log scores; by Zipf's law the log
    probability of rank r is about -log(r + 2.7) less a constant, which is used then.
    """

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = np.zeros(len(ids), np.float32)
        scores[plain] = [model.get_score(i) for i in plain]
        if scores[plain].min() < -1000:  # ranks
            ranks = 2.7 - scores[plain]
            scores[plain] = -np.log(ranks) - np.log((1 / ranks).sum())
        self.texts = [b""] * len(ids)
        for i in plain:
            self.texts[i] = model.id_to_piece(i).replace(SPACE, " ").encode()
        for i in filter(model.is_byte, ids):
            self.texts[i] = bytes([int(model.id_to_piece(i)[1:-1], 16)])
        self.bytes = {self.texts[i][0]: i for i in ids if model.is_byte(i)}
        self.scores, self.unknown = scores, float(scores[plain].min()) - UNKNOWN_PENALTY
        self.trie = Trie.build({model.id_to_piece(i): i for i in plain})

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Piece ids of each word; a word's spaces are plain spaces."""
        out: list[list[int]] = [[]] * len(words)
        order = np.argsort([len(w) for w in words], kind="stable")
        start = 0
        while start < len(order):  # words of like length together, about 1 MB of symbols at once
            stop = min(len(order), start + 8192)
            while stop > start + 1 and len(words[order[stop - 1]]) * (stop - start) > 1 << 18:
                stop = start + (stop - start) // 2
            for k, ids in zip(order[start:stop], self._viterbi([words[k] for k in order[start:stop]])):
                out[k] = ids
            start = stop
        return out

    def _viterbi(self, words: list[str]) -> Iterator[list[int]]:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        width, trie = int(lengths.max(initial=0)), self.trie
        known = trie.symbols
        flat = np.fromiter((known.get(SPACE if c == " " else "" if c == SPACE else c, 0) for w in words for c in w),
                           np.int32, int(lengths.sum()))
        table = np.zeros((len(words), width), np.int32)
        table[np.repeat(np.arange(len(words)), lengths), ragged(np.zeros(len(words), np.int64), lengths)] = flat
        best = np.full((len(words), width + 1), -np.inf, np.float32)
        best[:, 0] = 0
        came, by = np.zeros((len(words), width + 1), np.int32), np.full((len(words), width + 1), -1, np.int32)
        for i in range(width):
            rows = np.flatnonzero(lengths > i)
            alone, state = np.zeros(len(words), bool), np.zeros(len(rows), np.int32)
            inside = rows
            for j in range(i, width):
                symbol = table[inside, j]
                child = trie.base[state] + symbol
                found = (symbol > 0) & (trie.check[child] == state)
                inside, state = inside[found], child[found]
                if not len(inside):
                    break
                piece = trie.piece[state]
                ends = piece >= 0
                at, piece = inside[ends], piece[ends]
                score = best[at, i] + self.scores[piece]
                better = score > best[at, j + 1]
                at = at[better]
                best[at, j + 1], came[at, j + 1], by[at, j + 1] = score[better], i, piece[better]
                if j == i:
                    alone[inside[ends]] = True
            rows = rows[~alone[rows]]
            score = best[rows, i] + np.float32(self.unknown)
            better = score > best[rows, i + 1]
            rows = rows[better]
            best[rows, i + 1], came[rows, i + 1], by[rows, i + 1] = score[better], i, -1
        for word, at, back, piece in zip(words, lengths.tolist(), came, by):
            ids: list[int] = []
            while at:
                before = int(back[at])
                if piece[at] >= 0:
                    ids.append(int(piece[at]))
                else:
                    ids.extend(self.bytes[b] for b in reversed(word[before:at].encode("utf-8", "replace")))
                at = before
            yield ids[::-1]


class Decoder:
    """Joins the bytes of many pieces at once."""

    def __init__(self, vocabulary: Vocabulary):
        self.sizes = np.fromiter(map(len, vocabulary.texts), np.int64, len(vocabulary.texts))
        self.starts, self.flat = np.cumsum(self.sizes) - self.sizes, np.frombuffer(b"".join(vocabulary.texts), np.uint8)

    def __call__(self, ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """The text of each stretch of ids between neighbouring ``ends``, in UTF-8, without the space put before it."""
        decoded = self.flat[ragged(self.starts[ids], self.sizes[ids])].tobytes()
        places = np.concatenate([[0], np.cumsum(self.sizes[ids])])[ends].tolist()
        return [decoded[a + decoded.startswith(b" ", a, b):b] for a, b in zip(places, places[1:])]


def decode_texts(tokens: DataFrame, model_file: str) -> DataFrame:
    """The text of each row's piece ids: the way back from ``encode_texts``.

    Reads ``doc_id`` and ``token_ids``; returns ``doc_id`` and ``text``, one row per input row. Whitespace
    markers become spaces and byte pieces their characters; bytes that form no character become
    U+FFFD. Null and empty lists give an empty text. An id that the vocabulary lacks is an error.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(Vocabulary(model_file))
        for batch in batches:
            lists = batch.column("token_ids")
            ids = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            if len(ids) and not 0 <= ids.min() <= ids.max() < len(decoder.sizes):
                raise ValueError("token ids outside the vocabulary")
            ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))])
            texts = [text.decode("utf-8", "replace") for text in decoder(ids, ends.astype(np.int64))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return tokens.selectExpr("cast(doc_id as long) doc_id", "cast(token_ids as array<int>) token_ids").mapInArrow(decode, "doc_id long, text string")


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """Piece ids of each whole text, and whether they decode to the same text.

    Reads ``doc_id`` and ``text``; returns ``doc_id``, ``token_ids``, ``n_tokens``, ``n_byte_tokens`` and
    ``decodes``. A space is put before each text, as the model expects, and taken off again
    by decoding. Null and empty texts have no tokens. Repeated rows are encoded each.

    No piece goes on after a space within it, so a text is cut before each run of spaces and
    every distinct part is encoded once. ``model_file`` must be readable on every machine.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(model_file)
        if any(" " in t.decode("utf-8", "replace").lstrip(" ") for t in vocabulary.texts):
            raise ValueError("the vocabulary has pieces that span words")
        cached = RaggedCache(vocabulary.encode_words, np.int32)
        parts = re.compile(r"\n| *[^ \n]+| +") if "\n" not in vocabulary.trie.symbols else re.compile(r" *[^ ]+| +")
        decoder = Decoder(vocabulary)
        is_byte = np.zeros(len(vocabulary.texts), np.int64)
        is_byte[list(vocabulary.bytes.values())] = 1
        for chunk in text_chunks(batches, 2 << 20):
            texts = chunk.column("text").to_pylist()
            found = [parts.findall(" " + t) if t else [] for t in texts]
            encoded = pa.array([p for one in found for p in one], pa.string()).dictionary_encode()
            rows = cached(encoded.dictionary.to_pylist())[encoded.indices.to_numpy()]
            lengths = cached.lengths[rows]
            ids = cached.flat[ragged(cached.starts[rows], lengths)]
            ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum([len(f) for f in found])])]
            same = [back == (text or "").encode() for text, back in zip(texts, decoder(ids, ends))]
            n_bytes = np.diff(np.concatenate([[0], np.cumsum(is_byte[ids])])[ends])
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32())),
                 pa.array(np.diff(ends)), pa.array(n_bytes), pa.array(same)],
                ["doc_id", "token_ids", "n_tokens", "n_byte_tokens", "decodes"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        encode, "doc_id long, token_ids array<int>, n_tokens long, n_byte_tokens long, decodes boolean")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of each of the folder's ``documents``."""
    return encode_texts(spark.read.parquet(f"{folder}/documents.parquet"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
