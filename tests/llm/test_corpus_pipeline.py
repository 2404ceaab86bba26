"""The corpus stages on texts made up for the tests."""

import random

import corpus_pipeline as pipeline


def words(seed, n):
    return " ".join(f"w{random.Random(seed * 1000 + k).randrange(10**6)}" for k in range(n))


def cleaned(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for stage in (pipeline.drop_exact_duplicates, pipeline.drop_near_duplicates, pipeline.cut_repeated_passages):
        docs = stage(spark, docs, "")
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_rows_that_share_a_doc_id_are_told_apart(spark):
    """Rows that came several times stay once; another text under the same doc_id stays too."""
    shared, own = words(1, 80), [words(k, 100) for k in range(2, 6)]
    rows = [(1, own[0] + " " + shared)] * 3 + [(2, own[1] + " " + shared)] * 3 + [(2, own[2]), (5, own[0] + " " + shared), (5, own[3])]
    assert cleaned(spark, rows) == sorted([(1, own[0] + " " + shared), (2, own[1]), (2, own[2]), (5, own[3])], key=str)


def test_rows_without_a_doc_id_stay_once(spark):
    """They go only when an equal text has a doc_id or came before."""
    a, b, c = (words(k, 100) for k in range(10, 13))
    assert cleaned(spark, [(None, a), (None, a), (None, b), (7, c), (None, c)]) == sorted([(7, c), (None, a), (None, b)], key=str)


def test_only_long_passages_are_cut(spark):
    """A sentence that two documents share stays, sixty words in common go."""
    sentence, passage, own = words(20, 12), words(21, 60), [words(k, 100) for k in range(22, 26)]
    rows = [(1, f"{own[0]} {sentence}"), (2, f"{own[1]} {sentence}"), (3, f"{own[2]} here {passage}"), (4, f"{own[3]} last {passage}")]
    assert cleaned(spark, rows) == rows[:3] + [(4, f"{own[3]} last")]
