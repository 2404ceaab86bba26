"""Toxicity scores from a subsequence string kernel and a support vector machine.

Two words are alike when they share letter triples in the same order, close together;
gaps cost a factor per letter, so ``idiot`` and ``idxiiot`` stay alike. Marks inside a word don't
count, and letters that stand alone are read together, so ``i-d-i.o_t`` and ``i d i o t`` are the word too.

A sentence's features are the highest kernel values of its words with a few landmark words
(the Nyström map), and a linear support vector machine on them gives it a margin. A document's
score rests on its two highest sentence margins. No weight is negative, so more insults never
lower a score.

Labels cover documents, not sentences. So a toxic document stands for its worst sentence, which is
chosen anew after each fit of the machine, and a clean document for all of its sentences.
Landmarks come from words that only toxic documents hold, in too many places for chance; copies
of a document count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from ciwatch.llm.language import is_held_out
from ciwatch.llm.words import WordCache, split_words, text_chunks
from ciwatch.operators.ranking import materialize

GAP = 0.6
# Letters, frame included, up to which listing a word's letter triples is quicker than the recursion.
SHORT = 18
# Kernel values below this, of 1 for equal words, count as none.
ALIKE = 0.4
# Text that is split into words at a time.
CHUNK_BYTES = 16 << 20
# Longer words are read in overlapping pieces of this many letters.
PIECE = 32


def _codes(words: list[str]) -> np.ndarray:
    """Code points of the words, one row each, filled up with -1."""
    width = max(map(len, words), default=0)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    table = np.full((width, len(words)), -1, np.int32)
    flat = np.frombuffer("".join(words).encode("utf-32-le", "replace"), np.int32)
    row = np.repeat(np.arange(len(words)), lengths)
    table[np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths), row] = flat
    return table


def _own_kernel(words: np.ndarray) -> np.ndarray:
    """Gap-weighted count of the letter triples that each column of codes shares with itself."""
    height, n = words.shape
    total = np.zeros(n, np.float32)
    one, two = np.zeros((2, height + 1, n), np.float32)
    for x in words:
        run_one, run_two = np.zeros((2, n), np.float32)
        new_one, new_two = one * GAP, two * GAP
        for j in range(height):
            same = ((x == words[j]) & (x >= 0)).astype(np.float32)
            total += same * (GAP * GAP) * two[j]
            run_two = GAP * (run_two + same * GAP * one[j])
            run_one = GAP * (run_one + same * GAP)
            new_one[j + 1] += run_one
            new_two[j + 1] += run_two
        one, two = new_one, new_two
    return total


def _triples(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All places i < j < k in a word of this length, and what the letters there weigh."""
    i, j, k = np.array(list(combinations(range(length), 3)), int).reshape(-1, 3).T
    return i, j, k, (GAP ** (k - i + 1.0)).astype(np.float32)


class Landmarks:
    """Words that others are compared with, all at once."""

    def __init__(self, words: list[str]):
        self.words = words
        framed = [f"\x02{w}\x03" for w in _plain(words).to_pylist()]  # signs for a word's start and end
        self.letters = _codes(framed)[:, :, None]
        self.letters[self.letters < 0] = -2
        self.sizes = np.sqrt([float(_own_kernel(_codes([w]))[0]) for w in framed]).astype(np.float32)
        self.alphabet = np.unique(self.letters[self.letters >= 0])
        self.short = SHORT if len(self.letters) <= SHORT and len(self.alphabet) < 128 else 0
        if self.short:
            i, j, k, weight = _triples(len(self.letters))
            keys = self._keys(self.letters[:, :, 0], i, j, k)
            found, rows = np.unique(keys, return_inverse=True)
            self.shares = np.zeros((len(found) + 1, len(words)), np.float32)
            np.add.at(self.shares, (rows.reshape(keys.shape) + 1, np.arange(len(words))), weight[:, None])
            self.rows = np.zeros((len(self.alphabet) + 1) ** 3, np.int32)
            self.rows[found] = np.arange(1, len(found) + 1)
            self.rows[self._unknown(np.arange(len(self.rows)))] = 0
            self.most = (self.shares / self.sizes).max(axis=1)[self.rows]
            self.least_size = np.array([np.sqrt((_triples(n)[3] ** 2).sum()) for n in range(SHORT + 1)], np.float32)

    def _keys(self, codes: np.ndarray, i: np.ndarray, j: np.ndarray, k: np.ndarray) -> np.ndarray:
        """One number per letter triple; letters that no landmark has count as one and the same."""
        side = len(self.alphabet) + 1
        letter = np.searchsorted(self.alphabet, codes).clip(max=side - 2)
        letter = np.where(self.alphabet[letter] == codes, letter, side - 1)
        return (letter[i] * side + letter[j]) * side + letter[k]

    def _unknown(self, keys: np.ndarray) -> np.ndarray:
        """Whether a triple has a letter that no landmark has."""
        last = len(self.alphabet)
        return (keys % (last + 1) == last) | (keys // (last + 1) % (last + 1) == last) | (keys // (last + 1) ** 2 == last)

    def kernel_of_short(self, codes: np.ndarray) -> np.ndarray:
        """The same as ``kernel``, summed over the letter triples that a word and a landmark share."""
        i, j, k, weight = _triples(len(codes))
        rows = self.rows[self._keys(codes, i, j, k).T]
        word, triple = np.nonzero(rows)
        out = np.zeros((codes.shape[1], len(self.words)), np.float32)
        if len(word):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            out[word[starts]] = np.add.reduceat(self.shares[rows[word, triple]] * weight[triple][:, None], starts)
        return out.T

    def kernel(self, codes: np.ndarray) -> np.ndarray:
        """Gap-weighted count of common letter triples of each column of codes with each landmark.

        The sums follow the usual recursion over the prefixes of both words (Lodhi and
        others, 2002): ``one`` and ``two`` hold the common single letters and pairs.
        """
        gap, size = np.float32(GAP), (len(self.words), codes.shape[1])
        total, same, part = np.zeros((3, *size), np.float32)
        one, two = np.zeros((2, len(self.letters) + 1, *size), np.float32)
        for x in codes:
            run_one, run_two = np.zeros((2, *size), np.float32)
            old_one, old_two = one[0].copy(), two[0].copy()
            for j, letters in enumerate(self.letters):
                np.multiply(letters == x, gap, out=same)
                np.multiply(same, old_two, out=part)
                total += part
                np.multiply(same, old_one, out=part)
                run_two += part
                run_two *= gap
                run_one += same
                run_one *= gap
                old_one[:], old_two[:] = one[j + 1], two[j + 1]
                one[j + 1] *= gap
                one[j + 1] += run_one
                two[j + 1] *= gap
                two[j + 1] += run_two
        return total * gap

    def _may_be_alike(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Whether a short word can reach ``ALIKE`` with any landmark, from single sums.

        Each of its triples counts as much as in the landmark that gives it the most, and the word's
        own size is at least that of its triples one by one. So no word is left out that could.
        """
        i, j, k, weight = _triples(len(codes))
        reach = weight @ self.most[self._keys(codes, i, j, k)]
        return reach >= ALIKE * self.least_size[lengths]

    def similarities(self, words: list[str], step: int = 2048) -> np.ndarray:
        """Features of each word: how far its normalised kernel values are above ``ALIKE``, squared so that close words stand out."""
        words = [f"\x02{w}\x03" for w in _plain(words).to_pylist()]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        out = np.zeros((len(words), len(self.words)), np.float32)
        order = np.argsort(lengths, kind="stable")
        for rows in (order[k:k + step] for k in range(0, len(order), step)):
            codes = _codes([words[i] for i in rows])
            short = len(codes) <= self.short
            if short:
                alike = self._may_be_alike(codes, lengths[rows])
                rows, codes = rows[alike], codes[:, alike]
            if len(rows):
                size = np.sqrt(np.maximum(_own_kernel(codes), 1e-9))
                kernel = self.kernel_of_short if short else self.kernel
                value = (kernel(codes) / (size * self.sizes[:, None])).T ** 2
                out[rows] = np.maximum(value - ALIKE ** 2, 0) / (1 - ALIKE ** 2)
        return out


def _plain(words: list[str]) -> pa.Array:
    """The words in lower case, without marks."""
    return pc.replace_substring_regex(pc.utf8_lower(pa.array(words, pa.string())), r"[^\p{L}\p{N}]+", "")


class WordFeatures:
    """Features of words, kept for those that are like a landmark; all others share the row of zeros."""

    def __init__(self, landmarks: Landmarks):
        self.landmarks = landmarks
        self.rows = np.zeros((1, len(landmarks.words)), np.float32)
        self.places = WordCache(self._rows_of, dtype=np.int64)

    def _rows_of(self, words: list[str]) -> np.ndarray:
        pieces = [[w] if len(w) <= PIECE else [w[i:i + PIECE] for i in range(0, len(w) - PIECE // 2, PIECE // 2)] for w in words]
        starts = np.cumsum([0, *map(len, pieces[:-1])])
        found = np.maximum.reduceat(self.landmarks.similarities([piece for part in pieces for piece in part]), starts)
        alike = found.any(axis=1)
        self.rows = np.concatenate([self.rows, found[alike]])
        return np.where(alike, len(self.rows) - alike.sum() + np.cumsum(alike) - 1, 0)

    def sentences(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Sentences with a word like a landmark: the text each is in, and its features."""
        words, codes, offsets = split_words(pc.utf8_lower(texts))
        plain = _plain(words)
        rows = self.places(plain.to_pylist())[:, 0][codes] if words else np.empty(0, np.int64)
        at = np.flatnonzero(rows)
        rows = rows[at]
        joined, places = self._spelled_out(plain, codes, offsets)
        if joined:
            more = self.places(joined)[:, 0]
            at, rows = np.concatenate([at, places[more > 0]]), np.concatenate([rows, more[more > 0]])
            order = np.argsort(at, kind="stable")
            at, rows = at[order], rows[order]
        if not len(at):
            return np.empty(0, np.int64), self.rows[:0]
        last = pc.match_substring_regex(pa.array(words, pa.string()), "[.!?\u3002]$").to_numpy(zero_copy_only=False)[codes]
        sentence = (np.cumsum(last, dtype=np.int64) - last)[at]
        text = np.searchsorted(offsets, at, "right") - 1
        starts = np.flatnonzero((np.diff(sentence, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
        return text[starts], np.maximum.reduceat(self.rows[rows], starts)

    @staticmethod
    def _spelled_out(plain: pa.Array, codes: np.ndarray, offsets: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Three and more single letters in a row, read as one word each, and where they begin."""
        at = np.flatnonzero((pc.utf8_length(plain).to_numpy() == 1)[codes])
        text = np.searchsorted(offsets, at, "right") - 1
        starts = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(text, prepend=-1) != 0))
        lengths = np.diff(starts, append=len(at))
        runs = [(at[k], n) for k, n in zip(starts, lengths) if n >= 3]
        return ["".join(plain.take(pa.array(codes[k:k + n])).to_pylist()) for k, n in runs], np.array([k for k, _ in runs], np.int64)


@dataclass
class ToxicityModel:
    """Landmarks, the machine's weights on sentence features, and the curve from margins to scores."""

    landmarks: Landmarks
    weights: np.ndarray
    bias: float
    curve: np.ndarray


def _newton(x: np.ndarray, y: np.ndarray, hinge: bool, penalty: float) -> np.ndarray:
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)) if hinge else np.full(len(y), 1 / len(y))
    w = np.zeros(x.shape[1])
    for _ in range(60):
        m = y * (x @ w)
        if hinge:
            slope, bend = -2 * np.maximum(0, 1 - m), 2.0 * (m < 1)
        else:
            p = 1 / (1 + np.exp(np.clip(m, -30, 30)))
            slope, bend = -p, p * (1 - p)
        gradient = x.T @ (share * slope * y) + penalty * w
        step = np.linalg.solve((x * (share * bend)[:, None]).T @ x + (penalty + 1e-9) * np.eye(len(w)), gradient)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


def _fit(x: np.ndarray, y: np.ndarray, hinge: bool, penalty: float = 1e-4) -> np.ndarray:
    """Weights and bias of a linear machine with squared hinge loss, or of a logistic curve.

    For the machine both classes weigh the same. No weight is negative: features that would get
    such a weight are left out, and the others are fitted again.
    """
    x = np.column_stack([x, np.ones(len(x))]).astype(float)
    used = np.ones(x.shape[1], bool)
    while True:
        w = np.zeros(x.shape[1])
        w[used] = _newton(x[:, used], y, hinge, penalty)
        if not (w[:-1] < 0).any():
            return w
        used[:-1] &= w[:-1] > 0


def _highest(text: np.ndarray, margins: np.ndarray, n: int, bias: float) -> np.ndarray:
    """The highest and the second highest sentence margin of each of ``n`` texts; ``bias`` is that of a plain sentence."""
    order = np.lexsort((-margins, text))
    text, margins = text[order], margins[order]
    place = np.arange(len(text)) - np.searchsorted(text, text)
    out = np.full((n, 2), bias)
    for k in (0, 1):
        out[text[place == k], k] = np.maximum(margins[place == k], bias)
    return out


def _labelled_sentences(examples: DataFrame, landmarks: Landmarks, per_document: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Labels of the example documents, and of their sentences with suspicious words the document and features."""
    def sentences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = WordFeatures(landmarks)
        for chunk in text_chunks(batches, CHUNK_BYTES):
            text, found = features.sentences(chunk.column("text"))
            order = np.lexsort((-found.sum(axis=1), text))
            order = order[np.arange(len(text)) - np.searchsorted(text[order], text[order]) < per_document]
            parts = [[] for _ in range(chunk.num_rows)]
            for k in order:
                parts[text[k]] += found[k].tolist()
            yield pa.RecordBatch.from_arrays([chunk.column("toxic"), pa.array(parts, pa.list_(pa.float32()))], ["toxic", "features"])

    rows = examples.select("text", F.col("toxic").cast("int")).mapInArrow(sentences, "toxic int, features array<float>").toArrow()
    features = rows.column("features").combine_chunks()
    counts = pc.list_value_length(features).to_numpy() // len(landmarks.words)
    found = features.flatten().to_numpy().reshape(-1, len(landmarks.words))
    return rows.column("toxic").to_numpy(), np.repeat(np.arange(len(counts)), counts), found


def _fit_sentences(toxic: np.ndarray, text: np.ndarray, features: np.ndarray, rounds: int = 10) -> np.ndarray:
    """The machine, from each toxic document's worst sentence and all sentences of clean ones."""
    clean = np.concatenate([features[toxic[text] == 0], np.zeros((1 + (toxic == 0).sum(), features.shape[1]), np.float32)])
    bad = np.flatnonzero(toxic[text] == 1)
    margins, chosen = features.sum(axis=1), None
    for _ in range(rounds):
        order = bad[np.lexsort((-margins[bad], text[bad]))]
        worst = order[np.diff(text[order], prepend=-1) != 0]
        if chosen is not None and np.array_equal(worst, chosen):
            break
        chosen = worst
        w = _fit(np.concatenate([features[worst], clean]), np.r_[np.ones(len(worst)), -np.ones(len(clean))], hinge=True)
        margins = features @ w[:-1]
    return w


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, n_landmarks: int = 48,
                   max_marked: int = 2000, per_document: int = 8) -> ToxicityModel | None:
    """A model from ``doc_id`` and ``text`` of ``docs`` and ``doc_id`` and ``toxic`` (0 or 1) of ``labels``.

    None when no word marks toxic documents, as without labels of both kinds. These bounds hold for
    learning alone; scores read everything:

    - ``max_labelled``: labelled documents that take part, chosen by hash of doc_id.
    - ``max_marked``: words of toxic documents that landmarks are picked from, the most frequent first.
    - ``n_landmarks``: landmarks; they are picked so that they differ most.
    - ``per_document``: sentences a document is learned from, the most suspicious first.
    """
    chosen = (labels.filter("toxic is not null and doc_id is not null").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_labelled))
    examples = materialize(docs.select("doc_id", "text").join(chosen, "doc_id").filter("text is not null"))
    words = F.split(F.lower("text"), r"[^\p{L}\p{N}]+")
    pairs = examples.select("toxic", words.alias("words")).select("toxic", F.explode(F.arrays_zip(
        F.col("words").alias("word"), F.slice("words", 2, 2**31 - 1).alias("next"))).alias("pair")).select("toxic", "pair.*")
    counts = pairs.groupBy("word", "next").agg(F.min("toxic").alias("toxic")).groupBy("word").agg(
        F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean"))
    sizes = {r.toxic: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    if not sizes.get(0) or not sizes.get(1):
        return None
    base = sizes[1] / (sizes[0] + sizes[1])
    enough = max(3, int(np.ceil(np.log(1e-5) / np.log(base))))
    marked = counts.filter((F.length("word") >= 3) & (F.length("word") <= PIECE) & (F.col("toxic") >= enough)
                           & (F.col("clean") <= 0.02 * F.col("toxic")))
    marked = [r.word for r in marked.orderBy(F.desc("toxic"), "word").limit(max_marked).collect()]
    if not marked:
        return None
    taken, nearest = [marked[0]], Landmarks(marked[:1]).similarities(marked)[:, 0]
    while len(taken) < n_landmarks and nearest.min() < 0.7:  # next, the word least like those taken
        taken.append(marked[int(nearest.argmin())])
        nearest = np.maximum(nearest, Landmarks(taken[-1:]).similarities(marked)[:, 0])
    landmarks = Landmarks(taken)
    toxic, text, features = _labelled_sentences(examples, landmarks, per_document)
    w = _fit_sentences(toxic, text, features)
    highest = _highest(text, features @ w[:-1] + w[-1], len(toxic), w[-1])
    curve = _fit(highest, np.where(toxic == 1, 1, -1), hinge=False)
    return ToxicityModel(landmarks, w[:-1].astype(np.float32), float(w[-1]), curve)


def toxicity_scores(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of each document's whole text, one row per input row.

    Null and empty texts get the score of a text without any suspicious word; without a
    model every score is 0. An empty table gives an empty result.
    """
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = WordFeatures(model.landmarks)
        for chunk in text_chunks(batches, CHUNK_BYTES):
            text, found = features.sentences(chunk.column("text"))
            highest = _highest(text, found @ model.weights + model.bias, chunk.num_rows, model.bias)
            scores = 1 / (1 + np.exp(-np.clip(highest @ model.curve[:-1] + model.curve[-1], -30, 30)))
            yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each of the folder's ``documents``, learned from ``labels`` of three quarters of them."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    model = learn_toxicity(docs, labels.filter(~is_held_out(F.col("doc_id"))))
    return toxicity_scores(docs, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
