"""Spelling variants against a comparison of all pairs of words, on words made up for the test."""

import random
from collections import Counter

import pytest

from ciwatch.llm import spelling


def near(a, b):
    """One code point replaced, inserted or deleted, by trying every place."""
    short, long = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:i] + long[i + 1:] == short for i in range(len(long))) and len(long) == len(short) + 1


def expected(counts):
    beside = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {}
    for w, others in beside.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(beside[w]), counts.get(form[w])))
    return rows


@pytest.mark.parametrize("letters", ["ab", "abcdeé"])
def test_forms_equal_a_comparison_of_all_pairs(spark, letters, monkeypatch):
    monkeypatch.setattr(spelling, "ACCEPTOR_WORDS", 20)
    pick = random.Random(len(letters))
    counts = Counter({"".join(pick.choices(letters, k=pick.choice([5, 5, 6, 6, 7, 8, 12]))): pick.choice([3, 4, 6, 8, 20, 100]) for _ in range(250)})
    counts["a" * 3000], counts["a" * 3001] = 3, 6
    rows = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {tuple(r) for r in rows.select("word", "form", "root", "n", "n_near", "form_n").collect()} == expected(counts)


def test_words_of_whole_texts_are_counted(spark):
    long = "Étage, " * 30_000 + "harbour! " * 2
    texts = [(long, "x"), ("Harbour\tHARBOUR harbor-harbor harbor ab ab ab", "x"), ("rarely", "x"), ("harbour harbour", "x"), ("harbour harbour", "x"), (None, "x"), ("", "x")]
    rows = spelling.document_spelling_variants(spark.createDataFrame(texts, "text string, word string")).collect()
    assert {(r.word, r.form, r.n) for r in rows} == {("Étage", None, 30_000), ("harbour", None, 8), ("harbor", "harbour", 3)}


def test_no_words_give_no_variants(spark):
    assert spelling.document_spelling_variants(spark.createDataFrame([(None,)], "text string")).count() == 0
