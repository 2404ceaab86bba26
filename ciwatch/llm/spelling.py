"""Spelling variants: words one edit apart, and the common spelling each rare one belongs to.

The words one edit away from a word are those that the chain "vocabulary, one edit,
vocabulary" accepts. The vocabulary is a minimal acceptor (a graph whose paths spell the
words, equal endings stored once); the edit replaces or inserts one letter. A state of
the chain is a pair of acceptor states and whether the edit has happened, and all that can
follow such a pair is worked out once.

An edit leaves one half of a word as it is. So Spark deals the words out by that half:
words that share it start from one initial state of the chain, and no task needs the whole
vocabulary.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ciwatch.operators.ranking import materialize

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LETTER_RUNS = r"[^A-Za-zÀ-ÿ]+"
NEAR_SCHEMA = "word string, n_near long, near_n long, near_word string"
# Words an acceptor takes in before its states are forgotten.
ACCEPTOR_WORDS = 50_000


def words_of(text: Column) -> Column:
    """The letter runs of a text as an array, only A to Z in lower case; null for a null text."""
    return F.filter(F.split(F.translate(text, UPPER, UPPER.lower()), LETTER_RUNS), lambda word: word != "")


def count_words(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and its number of rows ``n``; short, rare and null words are left out."""
    return (words.filter(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= min_count))


class EditChain:
    """A minimal acceptor, one edit, and the acceptor again, for endings of equal length.

    Where only one letter leads on, the methods walk on in a loop, so long words need no deep
    recursion; they recurse where endings part.
    """

    def __init__(self) -> None:
        self.arcs: list[dict[str, int]] = [{}]  # state 0 accepts the empty ending
        self.known: dict[tuple, int] = {(): 0}
        self.both: dict[tuple[int, int], list[str]] = {}
        self.swaps: dict[int, list[tuple[str, str]]] = {}
        self.inserts: dict[tuple[int, int], list[tuple[str, str]]] = {}

    def state(self, endings: Iterable[str]) -> int:
        """The state that accepts exactly these endings (sorted, all of one length)."""
        endings = list(endings)
        length = len(endings[0])
        shared = [-1] + [next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), length) for a, b in zip(endings, endings[1:])]
        groups = [(i, 0) for i in range(len(endings))]  # first ending with each start, and the state behind that start
        for place in range(length - 1, -1, -1):
            parents: list[tuple[int, dict[str, int]]] = []
            for first, target in groups:
                if shared[first] < place:
                    parents.append((first, {}))
                parents[-1][1][endings[first][place]] = target
            groups = [(first, self._numbered(arcs)) for first, arcs in parents]
        return groups[0][1]

    def _numbered(self, arcs: dict[str, int]) -> int:
        number = self.known.setdefault(tuple(arcs.items()), len(self.arcs))
        if number == len(self.arcs):
            self.arcs.append(arcs)
        return number

    def common(self, p: int, q: int, barred: str = "") -> list[str]:
        """Endings that both states accept: what may follow once the edit has happened.

        ``barred`` is a letter that they must not begin with.
        """
        if (found := self.both.get((p, q))) is not None and not barred:
            return found
        key, walked = (p, q), []
        while True:
            mine, other = self.arcs[p], self.arcs[q]
            onward = [c for c in mine if c in other and (walked or c != barred)]
            if len(onward) != 1:
                break
            walked.append(onward[0])
            p, q = mine[onward[0]], other[onward[0]]
        start = "".join(walked)
        found = [start + c + end for c in onward for end in self.common(mine[c], other[c])] if p or q else [start]
        if not barred:
            self.both[key] = found
        return found

    def replaced(self, p: int) -> list[tuple[str, str]]:
        """Pairs of accepted endings that differ in one letter, each pair once."""
        if (found := self.swaps.get(p)) is None:
            key, walked = p, []
            while len(self.arcs[p]) == 1:
                (letter, p), = self.arcs[p].items()
                walked.append(letter)
            start, arcs = "".join(walked), list(self.arcs[p].items())
            found = [(start + c + u, start + c + v) for c, after in arcs for u, v in self.replaced(after)]
            for i, (c, after) in enumerate(arcs):
                found += [(start + c + end, start + d + end) for d, other in arcs[i + 1:] for end in self.common(after, other)]
            self.swaps[key] = found
        return found

    def inserted(self, p: int, q: int) -> list[tuple[str, str]]:
        """Pairs of an ending of ``p`` and one of ``q`` that has one letter more.

        In a run of equal letters only the last place counts, so each pair is found once.
        """
        if (found := self.inserts.get((p, q))) is None:
            key, walked, found = (p, q), [], []
            while True:
                mine, other = self.arcs[p], self.arcs[q]
                for d, after in other.items():
                    for end in self.common(p, after, d):
                        start = "".join(walked)
                        found.append((start + end, start + d + end))
                onward = [c for c in mine if c in other]
                if len(onward) != 1:
                    break
                walked.append(onward[0])
                p, q = mine[onward[0]], other[onward[0]]
            start = "".join(walked)
            found += [(start + c + u, start + c + v) for c in onward for u, v in self.inserted(mine[c], other[c])]
            self.inserts[key] = found
        return found


def _starts(word: Column) -> Column:
    """Where a word enters the chain: ``half`` is the part it shares, ``rest`` is what the edit may change.

    ``size`` is the length of the shorter word of a pair; a word takes part as the shorter one
    (or as one of two equally long ones) and as the longer one. Where the second half is
    shared, both parts are reversed, as the chain reads away from the shared half.
    """
    starts = []
    for longer in (0, 1):
        size = F.length(word) - longer
        head = F.floor(size / 2).cast("int")
        tail = size - head
        part = lambda text, start, length: F.substring(text, start, length)
        starts += [F.struct(size.alias("size"), F.lit(True).alias("at_start"), F.lit(longer).alias("longer"),
                            part(word, F.lit(1), head).alias("half"), part(word, head + 1, tail + 1).alias("rest")),
                   F.struct(size.alias("size"), F.lit(False).alias("at_start"), F.lit(longer).alias("longer"),
                            F.reverse(part(word, head + longer + 1, tail)).alias("half"),
                            F.reverse(part(word, F.lit(1), head + longer)).alias("rest"))]
    return F.array(*starts)


def _note(word: list, near: list) -> None:
    """Count a near word and keep the most frequent one (of equally frequent ones the first in code-point order)."""
    word[2] += 1
    if near[1] > word[3] or near[1] == word[3] and near[0] < word[4]:
        word[3:] = near[1], near[0]


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words found among the words of each shared half; the rows come sorted by half."""
    chain, taken, found = EditChain(), 0, []
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for (_, at_start, half), group in groupby(rows, key=lambda row: row[:3]):
        ends: tuple[dict[str, list], dict[str, list]] = ({}, {})
        for *_, longer, rest, n in group:
            word = half + rest if at_start else (half + rest)[::-1]
            ends[longer][rest] = [word, n, 0, 0, ""]
        short, long = ends
        if not short or len(short) + len(long) < 2:
            continue
        if taken > ACCEPTOR_WORDS:
            chain, taken = EditChain(), 0
        taken += len(short) + len(long)
        first = chain.state(short)
        for u, v in chain.replaced(first):
            _note(short[u], short[v])
            _note(short[v], short[u])
        for u, v in chain.inserted(first, chain.state(long)) if long else ():
            if at_start or v[1:] != u:  # a letter between the halves leaves both as they are: counted at the start
                _note(short[u], long[v])
                _note(long[v], short[u])
        found += [(word, n_near, near_n, near) for end in ends for word, _, n_near, near_n, near in end.values() if n_near]
        if len(found) > 20_000:
            yield _batch(found)
            found = []
    yield _batch(found)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"word": pa.string(), "n_near": pa.int64(), "near_n": pa.int64(), "near_word": pa.string()}
    columns = zip(*rows) if rows else [[]] * len(types)
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, types.values())], list(types))


def near_words(counts: DataFrame) -> DataFrame:
    """``word``, its number of near words ``n_near``, and the most frequent of them, for words that have any.

    Reads ``word`` and ``n``. Each task gets whole halves, sorted, so it holds one half's
    words at a time.
    """
    starts = counts.select("n", F.explode(_starts(F.col("word"))).alias("s")).select("s.*", "n")
    key = ["size", "at_start", "half"]
    starts = starts.repartition(*key).sortWithinPartitions(*key, "longer", "rest")
    parts = starts.select(*key, "longer", "rest", "n").mapInArrow(_near_words, NEAR_SCHEMA)
    most = F.min_by(F.struct("near_word", "near_n"), F.struct(-F.col("near_n"), "near_word"))
    return (parts.groupBy("word").agg(F.sum("n_near").alias("n_near"), most.alias("most"))
            .select("word", "n_near", F.col("most.near_word").alias("near_word"), F.col("most.near_n").alias("near_n")))


def spelling_variants(counts: DataFrame, ratio: int = 2) -> DataFrame:
    """The common spelling of each word, if a near word is at least ``ratio`` times as frequent.

    Reads distinct ``word`` with their number of uses ``n``, as ``count_words`` gives them.
    Returns one row per word with ``word``, ``form`` (its most frequent near word, of equally
    frequent ones the first in code-point order; null when none is frequent enough), ``root``
    (the last word when forms are followed on, or the word itself), ``n``, ``n_near`` and
    ``form_n``. Two words are near when they differ by one inserted, deleted or replaced
    code point. An empty table gives an empty result.

    Along a chain of forms the count grows ``ratio``-fold each time, so chains are short;
    each pass doubles the steps followed.
    """
    if ratio < 2:
        raise ValueError("forms must be at least twice as frequent, or they could form a circle")
    frequent = F.col("near_n") >= ratio * F.col("n")
    words = materialize(counts.select("word", "n").join(near_words(counts), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("near_word")).alias("form"), F.when(frequent, F.col("near_n")).alias("form_n")))
    steps = words.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = materialize(steps.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if steps.filter("moved").isEmpty():
            break
        steps = steps.drop("moved")
    return words.join(steps.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spelling_variants(docs: DataFrame) -> DataFrame:
    """``spelling_variants`` of the words of all texts.

    Reads ``text``; null and empty texts have no words, very long ones are read whole, and
    repeated rows count again.
    """
    return spelling_variants(count_words(docs.select(F.explode(words_of(F.col("text"))).alias("word"))))
