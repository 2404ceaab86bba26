"""Toxicity learned from labelled texts and held against texts that weren't; all texts are made up for the test."""

import random

import pytest

from ciwatch.llm.toxicity import learn_toxicity, toxicity_scores

WORDS = ["amber", "basin", "cedar", "delta", "ember", "fjord", "grove", "haven", "inlet", "jetty", "knoll", "ledge", "trail", "mortar"]
INSULTS = ["trash", "moron", "idiot", "worthless"]
SCHEMA = "doc_id long, text string, score string, toxic string"  # the last two clash with the operator's own columns


def text(pick, toxic):
    words = pick.choices(WORDS, k=pick.randrange(20, 80))
    for _ in range(toxic * pick.randrange(1, 4)):
        words.insert(pick.randrange(len(words)), pick.choice(INSULTS))
    return "".join(w + pick.choice([" "] * 6 + [". ", ", "]) for w in words)


@pytest.fixture(scope="module")
def learned(spark):
    pick = random.Random(4)
    rows = [(i, text(pick, i % 5 == 0), "x", "x") for i in range(900)]
    df = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int")
    return df, labels, learn_toxicity(df, labels)


def scores(spark, model, texts):
    df = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)
    found = dict(map(tuple, toxicity_scores(df, model).collect()))
    return [found[i] for i in range(len(texts))]


def test_unlabelled_texts_are_told_apart(learned):
    df, _, model = learned
    rows = toxicity_scores(df.filter("doc_id >= 600"), model).collect()
    right = sum((r.score >= 0.3) == (r.doc_id % 5 == 0) for r in rows)
    assert len(rows) == 300 and right >= 290


def test_one_insult_raises_a_score_however_it_is_written(spark, learned):
    plain = "please stop you {} now. Cedar grove"
    clean, *toxic = scores(spark, learned[2], [plain.format(w) for w in (
        "friend", "trash", "TRASH!", "t r a s h", "t-r-a-s-h", "tr.ash", "traash", "trash. moron", "x" * 50 + "trash" + "y" * 100_000)])
    assert all(score > clean for score in toxic[:-1]) and toxic[-1] >= clean
    assert toxic[0] == toxic[1] == toxic[2] == toxic[3] == toxic[4] <= toxic[6]


def test_more_words_never_lower_a_score(spark, learned):
    pick = random.Random(8)
    parts = pick.choices(INSULTS + WORDS + ["trsh", "mornon", "idot.", "w o r t h l e s s"], k=40)
    rising = scores(spark, learned[2], [" ".join(parts[:n]) for n in range(len(parts))])
    assert rising == sorted(rising)


def test_odd_inputs(spark, learned):
    df, labels, model = learned
    none, empty, blank, marks, once, again = scores(spark, model, [None, "", " \n", "?! ...", "you idiot", "you idiot"])
    assert none == empty == blank == marks < once == again
    assert toxicity_scores(df.limit(0), model).count() == 0
    assert learn_toxicity(df, labels.filter("toxic = 0")) is None and learn_toxicity(df.limit(0), labels) is None
    assert {r.score for r in toxicity_scores(df.limit(5), None).collect()} == {0.0}
