"""Fingerprints against a plain computation of the same definition, on texts made up for the test."""

import random
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from ciwatch.llm.fingerprints import document_fingerprints, fingerprint_text, likeness, with_fingerprint

WORDS = ["amber", "basin", "cedar", "delta", "ember", "fjord", "grove", "haven", "inlet", "jetty", "knoll", "ledge"]


def mixed(*values):
    seed = 42
    for value in values:
        raw = value if isinstance(value, bytes) else value[0].to_bytes(value[1], "little", signed=True)
        seed = xxhash.xxh64_intdigest(raw, seed)
    return seed


def expected(text, k=5, chosen=2):
    words = (text or "").split() or [""]
    seen, slots = Counter(), defaultdict(list)
    for place in range(len(words)):
        kmer = mixed(*(w.encode() for w in words[place:place + k])) % 2**34
        kmer -= 2**34 * (kmer >= 2**33)  # a signed number of 34 bits
        number = seen[kmer]
        seen[kmer] += 1
        rank = (kmer if number == 0 else mixed((kmer, 8), (number, 4))) % 2**34
        slots[rank >> 28].append((rank, place))
    entries = []
    for slot, kmers in slots.items():
        in_order = sorted(sorted(kmers)[:chosen], key=lambda x: x[1])
        entries.append((slot - 32) << 26 | mixed(*((rank % 2**28, 8) for rank, _ in in_order)) % 2**26)
    return sorted(entries)


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    some = lambda n: " ".join(pick.choices(WORDS, k=n))
    long = some(900)
    return [None, "", " \n", "one", "one two", long, long.replace(" ", "\n\t", 40), long + " end", "amber " * 700, some(30) + " " + "x y z " * 300,
            some(60_000), "é" * 50_000, long, "漢字 " * 9]


def test_fingerprints_equal_the_definition(spark, texts):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    got = {r.doc_id: sorted(r.p) for r in with_fingerprint(df, "text", "p").select("doc_id", "p").collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}
    text = {r.doc_id: r.fingerprint for r in document_fingerprints(df).collect()}
    assert text[0] == text[1] == text[2] and text[5] == text[6] == text[12] != text[7]
    assert document_fingerprints(df.limit(0)).count() == 0


def test_likeness_follows_order_and_edits(spark):
    pick = random.Random(9)
    words = [f"{pick.choice(WORDS)}{pick.randrange(500)}" for _ in range(2000)]
    edits = {"same": words, "one": words[:1000] + ["new"] + words[1001:], "tenth": words[:1800] + [w + "s" for w in words[1800:]],
             "half": words[:1000] + [w + "s" for w in words[1000:]], "swapped": words[1000:] + words[:1000], "other": [w + "s" for w in words]}
    df = spark.createDataFrame([(name, " ".join(words), " ".join(w)) for name, w in edits.items()], "name string, a string, b string")
    df = with_fingerprint(with_fingerprint(df, "a", "pa"), "b", "pb")
    like = {r.name: r.like for r in df.select("name", likeness(F.col("pa"), F.col("pb")).alias("like")).collect()}
    assert like["same"] == 1 and like["other"] < 0.05
    assert like["same"] > like["one"] > like["tenth"] > like["half"] > like["other"]
    assert like["swapped"] < 0.8 < like["one"]  # the same k-mers, but half of the pairs changed order
