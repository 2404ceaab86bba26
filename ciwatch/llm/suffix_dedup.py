"""Repeated passages: bytes that a document shares with an earlier one are cut out.

Every window of ``length`` bytes is tied to one of its shorter strings, the one with the
smallest hash, so equal windows of any two documents name the same string. Spark first
finds the strings that several documents name. Where the text around such a string has the
same prefix hashes in several documents, neighbouring places are joined to long parts, and a
part's bytes are compared with the first document's. Where the text around it differs, suffixes
are sorted by a mergesort that compares two of them through prefix polynomial hashes and a
binary search for their common extension, and equal windows end up side by side. Their bytes
are compared as well, so nothing is removed on hashes alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from ciwatch.llm.words import ragged, text_chunks

FACTOR, OTHER_FACTOR = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
# A part of a document that another one seems to have too: where it starts there (``at`` in ``first``).
SAME = np.dtype([("start", "<u4"), ("size", "<u4"), ("first", "<i8"), ("at", "<u4")])
BLOCK = 4096  # bytes of the first document that are compared at a time


class PrefixHashes:
    """Polynomial hashes of all prefixes of a text, which give the hash of any part of it."""

    def __init__(self, text: np.ndarray, factor: int = FACTOR):
        powers = np.full(len(text) + 1, factor, np.uint64)
        inverses = np.full(len(text) + 1, pow(factor, -1, 2**64), np.uint64)
        powers[0] = inverses[0] = 1
        self.inverses = np.multiply.accumulate(inverses)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((text.astype(np.uint64) + np.uint64(1)) * np.multiply.accumulate(powers)[:-1])])

    def of(self, starts: np.ndarray, lengths) -> np.ndarray:
        return (self.sums[starts + lengths] - self.sums[starts]) * self.inverses[starts]

    def all(self, length: int) -> np.ndarray:
        """Hashes of all parts of one length."""
        return (self.sums[length:] - self.sums[:-length]) * self.inverses[:len(self.sums) - length]


def _anchors(text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that name the same string: first and last window, hash of the string, document.

    ``ends`` has each document's end in the text, which starts with 0.
    """
    part = length // 2 + 1
    span = length - part + 1
    if len(text) < length:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64), np.empty(0, np.int64))
    hashes = PrefixHashes(text).all(part)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes = hashes ^ (hashes >> np.uint64(32))
    least = hashes & ~np.uint64(255)  # the low bits hold the distance to the smallest one
    reach = 1
    while reach < span:
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:] + np.uint64(step))
        reach += step
    owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[:len(least)]
    windows = np.flatnonzero(np.arange(len(least)) + length <= ends[owner])
    named = windows + (least[windows] & np.uint64(255)).astype(np.int64)
    opens = np.flatnonzero(np.concatenate([[True], (named[1:] != named[:-1]) | (owner[windows[1:]] != owner[windows[:-1]])])) if len(windows) else windows
    last = np.append(opens[1:], len(windows)) - 1 if len(windows) else opens
    return windows[opens], windows[last], hashes[named[opens]], owner[windows[opens]]


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in a row, and each text's end."""
    texts = pc.fill_null(texts, "").cast(pa.binary())
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    return np.frombuffer(b"".join(texts.to_pylist()), np.uint8), np.cumsum(sizes)


def common_extension(hashes: PrefixHashes, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
    """How many bytes the suffixes at ``left`` and ``right`` have in common, up to ``length``: binary search on hashes."""
    low, high = np.zeros(len(left), np.int64), np.full(len(left), length)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = hashes.of(left, middle) == hashes.of(right, middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def sort_suffixes(text: np.ndarray, hashes: PrefixHashes, starts: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """Order of the suffixes by group and their first ``length`` bytes: a mergesort over all groups at once.

    Runs double in each pass. A suffix's place in the merged run is its place in its own run
    plus the number of smaller suffixes in the other one, found by binary search.
    """
    order = np.argsort(groups, kind="stable")
    first = np.flatnonzero(np.concatenate([[True], groups[order][1:] != groups[order][:-1]]))
    sizes = np.diff(np.append(first, len(order)))
    begin, size = np.repeat(first, sizes), np.repeat(sizes, sizes)
    place, width = np.arange(len(order)) - begin, 1
    while width < sizes.max():
        run = place // width
        other = (run ^ 1) * width
        active = np.flatnonzero(other < size)  # where there is a second run
        low = other[active] + begin[active]
        base, high = low.copy(), np.minimum(low + width, begin[active] + size[active])
        mine, after = starts[order[active]], (run[active] & 1).astype(bool)  # equal suffixes of the first run come first
        open_ = np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_]) // 2
            a, b = starts[order[middle]], mine[open_]
            common = common_extension(hashes, a, b, length)
            at = np.minimum(common, length - 1)
            smaller = np.where(common == length, after[open_], text[a + at] < text[b + at])
            low[open_] = np.where(smaller, middle + 1, low[open_])
            high[open_] = np.where(smaller, high[open_], middle)
            open_ = open_[low[open_] < high[open_]]
        target = np.arange(len(order))
        target[active] = begin[active] + np.minimum(run[active], run[active] ^ 1) * width + place[active] % width + low - base
        merged = np.empty_like(order)
        merged[target] = order
        order, width = merged, 2 * width
    return order


def first_owners(segments: list[bytes], groups: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """For each window of each segment in turn, the smallest owner of an equal window in the same group."""
    text = np.frombuffer(b"".join(segments), np.uint8)
    sizes = np.fromiter(map(len, segments), np.int64, len(segments))
    counts = sizes - length + 1
    starts = ragged(np.cumsum(sizes) - sizes, counts)
    least, groups = np.repeat(owners, counts), np.repeat(groups, counts)
    head = np.zeros(len(starts), np.uint64)
    for k in range(min(8, length)):
        head = head << np.uint64(8) | text[starts + k]
    order = np.lexsort((head, groups))  # only suffixes with the same first bytes are left to compare
    runs = _starts_of_runs(groups[order], head[order])
    alike = np.cumsum(runs) - 1
    several = np.bincount(alike)[alike] > 1
    at, alike = order[several], alike[several]
    if not len(at):
        return least
    near, own = starts[at], least[at]
    order = sort_suffixes(text, PrefixHashes(text), near, alike, length)
    a, b = near[order[:-1]], near[order[1:]]
    equal = alike[order[:-1]] == alike[order[1:]]
    for k in range(length):  # the bytes themselves, whatever the hashes say
        equal &= text[a + k] == text[b + k]
    runs = np.flatnonzero(np.concatenate([[True], ~equal]))
    least[at[order]] = np.repeat(np.minimum.reduceat(own[order], runs), np.diff(np.append(runs, len(order))))
    return least


def _by_bucket(bucket: np.ndarray, buckets: int, owner: np.ndarray, ids: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One row per bucket with all its entries: their documents, how many each has, and the columns' values."""
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    rows = []
    for k in np.flatnonzero(np.diff(cuts)):
        part = order[cuts[k]:cuts[k + 1]]
        who, uses = np.unique(owner[part], return_counts=True)
        rows.append((int(k), ids[who].tobytes(), uses.astype("<u4").tobytes(), *(c[part].tobytes() for c in columns)))
    names = ["bucket", "ids", "uses", *(f"c{k}" for k in range(len(columns)))]
    values = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(v, pa.binary() if k else pa.int32()) for k, v in enumerate(values)], names)


def _entries(group: pa.Table, *kinds: str) -> list[np.ndarray]:
    """The entries of a bucket: each one's doc_id, then the columns' values."""
    read = lambda column, kind: np.frombuffer(b"".join(group[column].to_pylist()), kind)
    return [np.repeat(read("ids", np.int64), read("uses", "<u4"))] + [read(f"c{k}", kind) for k, kind in enumerate(kinds)]


def _per_document(ids: np.ndarray, values: np.ndarray, who: np.ndarray) -> pa.Array:
    """The values of each document of ``who``, as bytes; ``ids`` says whose they are."""
    order = np.argsort(ids, kind="stable")
    cuts = np.searchsorted(ids[order], who), np.searchsorted(ids[order], who, "right")
    values = values[order]
    return pa.array([values[a:b].tobytes() for a, b in zip(*cuts)], pa.binary())


def _cut_out(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The parts of a text that start at ``starts``, as bytes."""
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(text[ragged(starts, sizes)])])


def _starts_of_runs(*columns: np.ndarray) -> np.ndarray:
    """Where any of the sorted columns changes, as a mask."""
    return np.concatenate([np.ones(min(1, len(columns[0])), bool), np.any([c[1:] != c[:-1] for c in columns], axis=0)])


def repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Each document's bytes without those that an earlier document also has.

    Reads ``doc_id`` and ``text``. A byte goes when a string of ``length`` bytes that covers it
    also starts in a document with a smaller doc_id. Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs of removed bytes) and ``kept`` (the remaining UTF-8 bytes; a cut may split
    a character). A whole copy of an earlier text is settled by its digest and not compared
    again. Null texts are empty, texts shorter than ``length`` stay whole, rows that
    repeat a doc_id never remove each other and are cut at the same places, and rows without a
    doc_id are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    firsts_of_text = docs.groupBy(digest.alias("digest")).agg(F.min("doc_id").alias("doc_id")).select("doc_id").hint("merge")
    originals = docs.join(firsts_of_text, "doc_id", "left_semi")
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    high = lambda hashes: (hashes >> np.uint64(32)).astype("<u4")
    bucket_of = lambda hashes: ((hashes & np.uint64(2**32 - 1)) % np.uint64(buckets)).astype(np.int64)

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            _, _, hashes, owner = _anchors(*_bytes_of(chunk.column("text")), length)
            yield _by_bucket(bucket_of(hashes), buckets, owner, chunk.column("doc_id").to_numpy(), high(hashes))

    def shared(group: pa.Table) -> pa.Table:
        ids, found = _entries(group, "<u4")
        order = np.argsort(found, kind="stable")
        runs = np.flatnonzero(_starts_of_runs(found[order]))
        several = np.minimum.reduceat(ids[order], runs) != np.maximum.reduceat(ids[order], runs)
        used = order[np.repeat(several, np.diff(np.append(runs, len(order))))]
        found = (found[used].astype(np.uint64) << np.uint64(32)) | np.uint64(group["bucket"][0].as_py())
        who = np.unique(ids[used])
        return pa.table({"doc_id": who, "names": _per_document(ids[used], found, who)})

    packed = "bucket int, ids binary, uses binary, c0 binary"
    hits = originals.mapInArrow(names, packed).groupBy("bucket").applyInArrow(shared, "doc_id long, names binary")
    hits = hits.groupBy("doc_id").agg(F.collect_list("names").alias("names"))

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            text, ends = _bytes_of(chunk.column("text"))
            start, last, hashes, owner = _anchors(text, ends, length)
            found = (high(hashes).astype(np.uint64) << np.uint64(32)) | bucket_of(hashes).astype(np.uint64)
            cuts, used = np.searchsorted(owner, np.arange(len(ends) + 1)), np.zeros(len(found), bool)
            for k, wanted in enumerate(chunk.column("names").to_pylist()):
                part = slice(cuts[k], cuts[k + 1])
                used[part] = np.isin(found[part], np.frombuffer(b"".join(wanted), np.uint64))
            start, sizes, owner, hashes = start[used], (last - start)[used] + length, owner[used], hashes[used]
            yield _by_bucket(bucket_of(hashes), buckets, owner, chunk.column("doc_id").to_numpy(), high(hashes),
                             *(PrefixHashes(text, f).of(start, sizes) for f in (FACTOR, OTHER_FACTOR)),
                             (start - (ends - np.diff(ends, prepend=0))[owner]).astype("<u4"), sizes.astype("<u4"))

    def settle(group: pa.Table) -> pa.Table:
        """Surroundings that an earlier document seems to have too, and those to sort as their string has several."""
        columns = _entries(group, "<u4", np.uint64, np.uint64, "<u4", "<u4")
        order = np.lexsort((columns[0], columns[3], columns[2], columns[1]))
        ids, found, one, two, start, size = (c[order] for c in columns)
        by_name, alike = _starts_of_runs(found), _starts_of_runs(found, one, two)
        first = np.flatnonzero(alike)[np.cumsum(alike) - 1]
        later = ids > ids[first]
        same = later.copy()
        same[first[later]] = True  # the first document brings the bytes to compare with
        several = (np.add.reduceat(alike.astype(np.int64), np.flatnonzero(by_name)) > 1)[np.cumsum(by_name) - 1]
        asked = several & ~later
        name = found.astype(np.int64) << 32 | group["bucket"][0].as_py()
        spans = np.stack([start, start + size], 1).astype(np.int64)
        places = np.empty(len(ids), SAME)
        places["start"], places["size"], places["first"], places["at"] = start, size, ids[first], start[first]
        who = np.unique(ids[same | asked])
        return pa.table({"doc_id": who, "same": _per_document(ids[same], places[same], who),
                         "asked": _per_document(ids[asked], np.column_stack([name, spans])[asked], who)})

    settled = (originals.join(hits, "doc_id")
               .mapInArrow(surroundings, packed + ", c1 binary, c2 binary, c3 binary, c4 binary")
               .groupBy("bucket").applyInArrow(settle, "doc_id long, same binary, asked binary")
               .groupBy("doc_id").agg(F.collect_list("same").alias("same"), F.collect_list("asked").alias("asked")))

    def parts(of_first: bool):
        """Long parts made of overlapping surroundings: the first document's own, or those of later ones."""
        def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in text_chunks(batches):
                text, ends = _bytes_of(chunk.column("text"))
                begins, ids = ends - np.diff(ends, prepend=0), chunk.column("doc_id").to_numpy()
                places = [np.frombuffer(b"".join(p), SAME) for p in chunk.column("same").to_pylist()]
                owner = np.repeat(np.arange(len(places)), [len(p) for p in places])
                start, size, first, at = (np.concatenate(places)[name].astype(np.int64) for name in SAME.names)
                stop = start + size
                wanted = ((first == ids[owner]) == of_first) & (stop <= (ends - begins)[owner])
                order = np.flatnonzero(wanted)
                order = order[np.lexsort([c[order] for c in (start, at - start, at // BLOCK, first, owner)])]
                start, stop, first, at, owner = (c[order] for c in (start, stop, first, at, owner))
                opens = _starts_of_runs(owner, first, at // BLOCK, at - start)
                opens[1:] |= start[1:] > stop[:-1]
                opens = np.flatnonzero(opens)
                start, stop, first, at, owner = start[opens], stop[np.append(opens, len(stop))[1:] - 1], first[opens], at[opens], owner[opens]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (first, at // BLOCK, at, ids[owner], start, stop)] + [_cut_out(text, begins[owner] + start, stop - start)],
                    ["first", "block", "at", "doc_id", "start", "stop", "part"])
        return join_up

    with_places = originals.join(settled.select("doc_id", "same"), "doc_id")
    schema = "first long, block long, at long, doc_id long, start long, stop long, part binary"
    theirs = with_places.mapInArrow(parts(True), schema).select("first", "block", F.col("at").alias("from"), F.col("part").alias("whole"))
    offset = F.col("at") - F.col("from")
    equal = F.substring("whole", (offset + 1).cast("int"), F.length("part")) == F.col("part")
    gone = (with_places.mapInArrow(parts(False), schema).join(theirs, ["first", "block"]).filter((offset >= 0) & equal)
            .groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops")))

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            text, ends = _bytes_of(chunk.column("text"))
            asked = [np.frombuffer(b"".join(a), np.int64).reshape(-1, 3) for a in chunk.column("asked").to_pylist()]
            owner = np.repeat(np.arange(len(asked)), [len(a) for a in asked])
            name, start, stop = np.concatenate(asked).T
            begin = (ends - np.diff(ends, prepend=0))[owner]
            fits = stop <= ends[owner] - begin
            name, start, stop, owner, begin = (c[fits] for c in (name, start, stop, owner, begin))
            data = _cut_out(text, start + begin, stop - start)
            yield pa.RecordBatch.from_arrays([pa.array(name), pa.array(chunk.column("doc_id").to_numpy()[owner]), pa.array(start), data],
                                             ["name", "doc_id", "start", "segment"])

    def resolve(group: pa.Table) -> pa.Table:
        """Runs of windows that an earlier document has too."""
        group = group.combine_chunks()
        _, names = np.unique(group["name"].to_numpy(), return_inverse=True)
        ids, segments = group["doc_id"].to_numpy(), group["segment"].to_pylist()
        counts = np.fromiter(map(len, segments), np.int64, len(segments)) - length + 1
        row = np.repeat(np.arange(len(counts)), counts)
        at = np.flatnonzero(first_owners(segments, names, ids, length) < ids[row])
        breaks = _starts_of_runs(at - np.arange(len(at)), row[at])
        opens, closes = at[breaks], at[np.append(breaks[1:], True)] if len(at) else at
        owner = row[opens]
        offset = (group["start"].to_numpy() - (np.cumsum(counts) - counts))[owner]
        spans, who = np.stack([opens + offset, closes + offset + length], 1), np.unique(ids[owner])
        return pa.table({"doc_id": who, "found": _per_document(ids[owner], spans, who)})

    found = (originals.join(settled, "doc_id").mapInArrow(around, "name long, doc_id long, start long, segment binary")
             .groupBy(F.pmod(F.xxhash64("name"), F.lit(4 * buckets)).alias("bucket"))
             .applyInArrow(resolve, "doc_id long, found binary")
             .groupBy("doc_id").agg(F.collect_list("found").alias("found")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            rows = []
            columns = (chunk.column(c).to_pylist() for c in ("doc_id", "text", "original", "starts", "stops", "found"))
            for doc_id, text, original, starts, stops, found in zip(*columns):
                data = np.frombuffer((text or "").encode(), np.uint8)
                spans = np.frombuffer(b"".join(found or []), np.int64).reshape(-1, 2)
                spans = np.concatenate([spans, np.array([starts or [], stops or []], np.int64).T])
                if not original and len(data) >= length:
                    spans = np.array([[0, len(data)]])
                starts, stops = np.minimum(spans, len(data)).T
                depth = np.bincount(starts, minlength=len(data) + 1) - np.bincount(stops, minlength=len(data) + 1)
                gone = np.cumsum(depth)[:-1] > 0
                n_spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
                rows.append((doc_id, len(data), int(gone.sum()), n_spans, data[~gone].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (*[pa.int64()] * 4, pa.binary()))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    marked = docs.join(firsts_of_text.withColumn("original", F.lit(True)), "doc_id", "left")
    return (marked.join(gone, "doc_id", "left").join(found, "doc_id", "left")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each of the folder's ``documents`` without passages of earlier ones."""
    found = repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
