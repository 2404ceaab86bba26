"""Near-duplicate documents by SetSketch registers.

A document is the set of its word shingles. Its sketch has registers that each hold the
exponent of an exponentially spaced, truncated minimum over the set (Ertl, 2021).
Sketches merge by maximum, and two registers are equal about as often as the sets
overlap. Documents that agree in all registers of a band are candidates; the likelihood
of all registers and the set sizes gives a joint estimate, and what may reach the
threshold is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from ciwatch.llm.components import components
from ciwatch.llm.words import split_words, text_chunks
from ciwatch.operators.ranking import materialize

BANDS, ROWS = 24, 4
BASE, RATE = 1.001, 20.0
MARGIN = 0.18  # five standard deviations of the joint estimate


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct shingles of ``words`` words, A-Z in lower case.

    A text with fewer words is one shingle; without words its set is empty.
    """
    import xxhash

    distinct, codes, offsets = split_words(pc.ascii_lower(texts))
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in distinct), np.uint64, len(distinct))[codes]
    combined = hashes[: max(0, len(hashes) - words + 1)].copy()
    for k in range(1, words):
        combined = _mix(combined) + hashes[k:len(hashes) - words + 1 + k]
    out = []
    for start, stop in zip(offsets[:-1], offsets[1:]):
        if stop - start >= words:
            out.append(np.unique(combined[start:stop - words + 1]))
        elif stop > start:
            out.append(np.array([reduce(lambda a, b: int(_mix(np.array([a], np.uint64))[0]) + int(b) & 2**64 - 1,
                                        hashes[start:stop].tolist(), int(stop - start))], np.uint64))
        else:
            out.append(np.empty(0, np.uint64))
    return out


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """Sketch of each set, which must not be empty: one row of 16-bit registers."""
    hashes = _mix(np.concatenate(sets))
    starts = np.cumsum([0, *map(len, sets[:-1])])
    factors = np.random.default_rng(5).integers(1, 2**63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.empty((len(sets), BANDS * ROWS), "<u2")
    for k, factor in enumerate(factors):
        least = (np.minimum.reduceat(hashes * factor, starts).astype(float) + 0.5) / 2.0**64
        spaced = -np.log1p(-np.minimum(least, 1 - 1e-12)) / RATE
        out[:, k] = np.clip(np.floor(1 - np.log(spaced) / np.log(BASE)), 0, 65535)
    return out


def joint_estimate(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """Likeliest overlap (intersection by union) of the sketched pairs, given the set sizes."""
    more, less = (left > right).sum(1)[:, None], (left < right).sum(1)[:, None]
    u = (n_left / (n_left + n_right))[:, None]
    v = 1 - u
    overlap = np.linspace(0, 1, 101)[None] * np.minimum(u / v, v / u)
    chance = lambda x: -np.log1p(-np.clip(x, 1e-12, 1) * (BASE - 1) / BASE) / np.log(BASE)
    p, q = chance(u - v * overlap), chance(v - u * overlap)
    likelihood = more * np.log(p) + less * np.log(q) + (left.shape[1] - more - less) * np.log(np.clip(1 - p - q, 1e-12, 1))
    return overlap[np.arange(len(left)), likelihood.argmax(1)]


def _profiles(docs: DataFrame, words: int) -> DataFrame:
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for chunk in text_chunks(batches, 2 << 20):
            sets = shingle_sets(chunk.column("text"), words)
            full = [k for k, s in enumerate(sets) if len(s)]
            sketches: list[bytes | None] = [None] * len(sets)
            for k, row in zip(full, registers([sets[k] for k in full]) if full else []):
                sketches[k] = row.tobytes()
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id"), pa.array(map(len, sets), pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()), pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "same_set", "sketch"])

    return docs.mapInArrow(profile, "doc_id long, n_shingles long, same_set binary, sketch binary")


def _shingled(docs: DataFrame, words: int) -> DataFrame:
    """The full shingle sets of documents, as bytes of 64-bit numbers."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, 2 << 20):
            found = [s.tobytes() for s in shingle_sets(chunk.column("text"), words)]
            yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), pa.array(found, pa.binary())], ["doc_id", "shingles"])

    return docs.mapInArrow(sets, "doc_id long, shingles binary")


def _common(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    values, uses = np.unique(np.concatenate(sets), return_counts=True)
    values = values[uses > 1]
    owners = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    places = np.searchsorted(values, flat := np.concatenate(sets))
    shared = places < len(values)
    shared[shared] = values[places[shared]] == flat[shared]
    owners, places = owners[shared], places[shared]
    order = np.argsort(places, kind="stable")
    owners, places = owners[order], places[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, len(values), columns):
        part = slice(*np.searchsorted(places, [start, start + columns]))
        held = np.zeros((len(sets), columns), np.float32)
        held[owners[part], places[part] - start] = 1
        out += held @ held.T
    return out


def linked_in_group(sketches: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each document of a group the first one that it is linked with, directly or through others.

    The joint estimate leaves out documents that are near no other one; the full sets
    decide on the rest.
    """
    near = np.zeros(len(sizes), bool)
    for k in range(len(sizes) - 1):
        rest = slice(k + 1, None)
        fits = 100 * np.minimum(sizes[k], sizes[rest]) >= percent * np.maximum(sizes[k], sizes[rest])
        others = np.flatnonzero(fits & ~(near[k] & near[rest])) + k + 1
        if len(others):
            found = joint_estimate(np.broadcast_to(sketches[k], (len(others), sketches.shape[1])), sketches[others],
                                   np.full(len(others), sizes[k]), sizes[others]) >= percent / 100 - MARGIN
            near[others[found]] = True
            near[k] |= found.any()
    labels, close = np.arange(len(sizes)), np.flatnonzero(near)
    if len(close):
        common = _common([sets[k] for k in close])
        n = sizes[close]
        linked = 100 * common >= percent * (n[:, None] + n - common)
        np.fill_diagonal(linked, True)
        own, before = np.arange(len(close)), None
        while before is None or (own != before).any():
            before = own
            own = np.where(linked, own, len(own)).min(1)
            own = own[own]
        labels[close] = close[own]
    return labels


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, block_docs: int = 1000,
                    block_shingles: int = 2_000_000) -> DataFrame:
    """Groups of documents whose shingle sets overlap by ``percent`` of their union, directly or through others.

    Reads ``doc_id`` and ``text``; returns ``doc_id``, ``n_shingles`` (size of the set of shingles of
    ``words`` words) and ``component_id``, the smallest doc_id of the group. Texts without
    words are linked with nothing, equal sets always with each other, repeated doc_ids
    count as one document each time, and rows without a doc_id are left out.

    Equal sets are represented by one document. Documents that share a band's registers
    are tied to the first of them, never to each other, which gives clumps that hold all
    candidates. A clump is compared within one group, or, when it is large, as pairs
    of blocks of bounded size in separate tasks, so no candidate is left out.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null")
    profiles = materialize(_profiles(docs, words))
    first = F.min_by(F.struct("doc_id", "n_shingles", "sketch"), "doc_id")
    firsts = materialize(profiles.filter("n_shingles > 0").groupBy("same_set").agg(first.alias("x")).select("same_set", "x.*"))
    band = lambda k: F.xxhash64(F.substring("sketch", 2 * ROWS * k + 1, 2 * ROWS), F.lit(k))
    bands = firsts.select("doc_id", F.explode(F.array(*map(band, range(BANDS)))).alias("band"))
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("a"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    ties = bands.join(shared, "band").select("a", F.col("doc_id").alias("b")).filter("a < b")
    clumps = components(ties).withColumnsRenamed({"node": "doc_id", "component": "clump"})

    members = materialize(firsts.select("doc_id", "n_shingles", "sketch").join(clumps, "doc_id"))
    blocks = members.groupBy("clump").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / block_docs, F.sum("n_shingles") / block_shingles)).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    partner = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = (members.join(blocks, "clump").withColumn("block", block).withColumn("partner", partner)
              .withColumn("low", F.least("block", "partner")).withColumn("high", F.greatest("block", "partner")))
    full = materialize(_shingled(docs.join(members.select("doc_id").hint("merge"), "doc_id", "left_semi"), words))
    rows = placed.select("clump", "low", "high", "doc_id", "n_shingles", "sketch").join(full, "doc_id")

    def link(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in group["shingles"]]
        sketches = np.frombuffer(b"".join(group["sketch"].to_pylist()), "<u2").reshape(len(sets), -1)
        ids = group["doc_id"].to_numpy()
        labels = linked_in_group(sketches, group["n_shingles"].to_numpy().astype(float), sets, percent)
        used = labels != np.arange(len(ids))
        return pa.table({"a": ids[labels[used]], "b": ids[used]})

    links = rows.groupBy("clump", "low", "high").applyInArrow(link, "a long, b long")
    found = components(links).withColumnsRenamed({"node": "first_id", "component": "component_id"})
    firsts = firsts.select("same_set", F.col("doc_id").alias("first_id")).join(found, "first_id", "left")
    own = F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "first_id")).otherwise(F.col("doc_id"))
    return profiles.select("doc_id", "n_shingles", "same_set").join(firsts, "same_set", "left").select(
        "doc_id", "n_shingles", own.alias("component_id"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the folder's ``documents``: 85 percent of all 3-word shingles in common."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), words=3, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
