"""Document fingerprints that follow the order of a text (Order MinHash).

Equal texts have equal fingerprints, and the more of a text an edit leaves in place and in
order, the more of the fingerprint stays the same. Plain MinHash compares sets, so a text
whose paragraphs changed places looks unchanged to it; here it doesn't.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# A k-mer in a text is one number, so that arrays of them sort fast: hash, then place. Slots are told
# by the hash's highest bits. A text of 2 GB, the most a row can hold, has fewer than 2^30 words.
PLACE_BITS, SLOT_BITS = 30, 6
ID_BITS = 64 - PLACE_BITS - SLOT_BITS
# An entry of a fingerprint holds its slot and the hash of what the slot kept.
ENTRY_BITS = 32 - SLOT_BITS
SMALLEST = 2**31  # entries are signed numbers of 32 bits


def _low(value: Column, bits: int) -> Column:
    return value.bitwiseAND(F.lit(2**bits - 1))


def _slot(kmer: Column) -> Column:
    return F.shiftrightunsigned(kmer, 64 - SLOT_BITS)


def with_fingerprint(docs: DataFrame, text: str, name: str, k: int = 5, chosen: int = 2) -> DataFrame:
    """The rows with the fingerprint of column ``text`` added as ``name``, an array of up to 64 numbers.

    1. Every word starts a k-mer of ``k`` words (fewer at the end of the text). Equal k-mers are
       numbered by occurrence, so repeated passages count as often as they occur.
    2. A hash of k-mer and occurrence deals them into 64 slots, and each slot keeps its
       ``chosen`` smallest ones.
    3. What a slot kept is put back into text order and hashed as a whole.

    Only words count, separated by ASCII white space. Texts without words, null and empty ones
    included, share one fingerprint. Each text is read whole within its row; nothing is shuffled.
    Columns that begin with ``_fingerprint_`` are replaced.
    """
    words, placed, starts, ranked, kept = (f"_fingerprint_{step}" for step in ("words", "placed", "starts", "ranked", "kept"))
    trimmed = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(" \t\n\u000b\f\r"))
    docs = docs.withColumn(words, F.split(trimmed, WHITE_SPACE))

    kmer = lambda _, i: F.shiftleft(F.xxhash64(F.slice(words, i + 1, k)), PLACE_BITS).bitwiseOR(i.cast("long"))
    docs = docs.withColumn(placed, F.sort_array(F.transform(words, kmer)))

    # Equal k-mers are now neighbours in text order. First occurrences keep their hash, further ones get their own.
    same = lambda a, b: F.shiftright(a, PLACE_BITS) == F.shiftright(b, PLACE_BITS)
    first = lambda i: (i == 0) | ~same(F.get(placed, i), F.get(placed, i - 1))
    docs = docs.withColumn(starts, F.filter(F.sequence(F.lit(0), F.size(placed) - 1), first))
    numbered = lambda x, n: F.when(n == 0, x).otherwise(F.shiftleft(
        F.xxhash64(F.shiftright(x, PLACE_BITS), n), PLACE_BITS).bitwiseOR(_low(x, PLACE_BITS)))
    run = lambda start, j: F.slice(placed, start + 1, F.coalesce(F.get(starts, j + 1), F.size(placed)) - start)
    repeats = F.flatten(F.transform(starts, lambda start, j: F.transform(run(start, j), numbered)))
    docs = docs.withColumn(ranked, F.when(F.size(starts) == F.size(placed), F.col(placed)).otherwise(F.sort_array(repeats)))

    # The sorted numbers rise through the negative slots to the positive ones; each slot is one stretch.
    smallest = lambda x, i: (i < chosen) | (_slot(F.get(ranked, i - chosen)) != _slot(x))
    in_order = lambda x: F.shiftleft(_slot(x), 64 - SLOT_BITS).bitwiseOR(F.shiftleft(_low(x, PLACE_BITS), ID_BITS)).bitwiseOR(
        _low(F.shiftright(x, PLACE_BITS), ID_BITS))
    docs = docs.withColumn(kept, F.sort_array(F.transform(F.filter(ranked, smallest), in_order)))

    together = lambda x, i: F.transform(F.filter(F.slice(kept, i + 1, chosen), lambda y: _slot(y) == _slot(x)), lambda y: _low(y, ID_BITS))
    entry = lambda x, i: F.when((i == 0) | (_slot(F.get(kept, i - 1)) != _slot(x)), (F.shiftleft(_slot(x), ENTRY_BITS).bitwiseOR(
        _low(F.xxhash64(together(x, i)), ENTRY_BITS)) - SMALLEST).cast("int"))
    return docs.withColumn(name, F.array_compact(F.transform(kept, entry))).drop(words, placed, starts, ranked, kept)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal entries among the slots that either fingerprint uses, from 0 to 1.

    It falls faster than the share of text left as it was: where half of a long text was
    replaced, about a tenth of the entries stay.
    """
    slots = F.array_distinct(F.transform(F.concat(a, b), lambda entry: F.shiftright(entry, ENTRY_BITS)))
    return F.size(F.array_intersect(a, b)) / F.size(slots)


def fingerprint_text(fingerprint: Column) -> Column:
    """A fingerprint as text, eight hexadecimal digits an entry."""
    return F.array_join(F.transform(fingerprint, lambda entry: F.lpad(F.hex(entry.cast("long") + SMALLEST), 8, "0")), "")


def document_fingerprints(docs: DataFrame, k: int = 5, chosen: int = 2) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as text) of every row; see ``with_fingerprint``.

    Repeated rows and rows without a ``doc_id`` get one as well; an empty table gives an empty result.
    """
    found = with_fingerprint(docs.select("doc_id", "text"), "text", "fingerprint", k, chosen)
    return found.select("doc_id", fingerprint_text(F.col("fingerprint")).alias("fingerprint"))


def folder_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the folder's ``documents``."""
    return document_fingerprints(spark.read.parquet(f"{folder}/documents.parquet"))
