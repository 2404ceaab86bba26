"""Arrow batches of texts as words: each distinct word is handled once, its uses are numbers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_CACHED = 400_000


def text_chunks(batches: Iterator[pa.RecordBatch], max_bytes: int = 4 << 20,
                column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of the batches in slices of about ``max_bytes`` of text, one row at least."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words, the word number at each place, and where each text's words begin (and end).

    Words are separated by ASCII white space; a null text has none.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    lists = pa.concat_arrays([lists]) if lists.offset else lists
    encoded = lists.flatten().dictionary_encode()
    codes, offsets = encoded.indices.to_numpy(zero_copy_only=False), lists.offsets.to_numpy().astype(np.int64)
    offsets = offsets - offsets[0]
    words = encoded.dictionary.to_pylist()
    if "" in words:  # white space at an end of a text
        used = codes != words.index("")
        codes, offsets = codes[used], np.concatenate([[0], np.cumsum(used)])[offsets]
    return words, codes, offsets


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of each run, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class WordCache:
    """Results per word, computed once for many batches; it starts anew when it grows too large."""

    def __init__(self, compute: Callable[[list[str]], np.ndarray], width: int = 1, dtype=np.float32):
        self.compute, self.width, self.dtype = compute, width, dtype
        self.places: dict[str, int] = {}
        self.values = np.empty((0, width), dtype)

    def __call__(self, words: list[str]) -> np.ndarray:
        if len(self.places) > MAX_CACHED:
            self.places, self.values = {}, np.empty((0, self.width), self.dtype)
        places = self.places
        if new := list(dict.fromkeys(w for w in words if w not in places)):
            places.update(zip(new, range(len(places), len(places) + len(new))))
            self.values = np.concatenate([self.values, np.asarray(self.compute(new), self.dtype).reshape(len(new), self.width)])
        return self.values[np.fromiter((places[w] for w in words), np.int64, len(words))]


class RaggedCache:
    """Like ``WordCache`` for results that are lists of numbers of any length."""

    def __init__(self, compute: Callable[[list[str]], list], dtype=np.uint32):
        self.compute, self.dtype = compute, dtype
        self.clear()

    def clear(self) -> None:
        self.places: dict[str, int] = {}
        self.flat, self.starts, self.lengths = np.empty(0, self.dtype), np.empty(0, np.int64), np.empty(0, np.int64)

    def __call__(self, words: list[str]) -> np.ndarray:
        """Row numbers of the words in ``starts`` and ``lengths``, which point into ``flat``."""
        if len(self.places) > MAX_CACHED:
            self.clear()
        places = self.places
        if new := [w for w in words if w not in places]:
            places.update(zip(new, range(len(places), len(places) + len(new))))
            found = self.compute(new)
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            more = np.fromiter(chain.from_iterable(found), self.dtype, int(lengths.sum()))
            self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.flat = np.concatenate([self.flat, more])
        return np.fromiter((places[w] for w in words), np.int64, len(words))
