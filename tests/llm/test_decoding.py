"""Piece ids back to text, for texts made up for the test."""

import os

import pytest

from ciwatch.llm.sentencepiece import decode_texts, encode_texts


def test_texts_come_back_whole(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["Harbour lights.", "  two  spaces ", " ", "\n\ttabs\n\n", "\u6f22\u5b57 \U0001f600", "\u2581 marker", "", None, "x" * 5000, "long text " * 20_000, "Harbour lights."]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    tokens = encode_texts(df, path)
    back = {r.doc_id: r.text for r in decode_texts(tokens, path).collect()}
    decodes = {r.doc_id: r.decodes for r in tokens.collect()}
    assert len(back) == len(texts) and sum(decodes.values()) >= len(texts) - 1
    assert {i: back[i] == (t or "") for i, t in enumerate(texts)} == decodes
    assert decode_texts(tokens.limit(0), path).count() == 0


def test_odd_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    df = lambda *ids: spark.createDataFrame(list(enumerate(ids)), "doc_id long, token_ids array<int>")
    assert [r.text for r in decode_texts(df(None, []), path).collect()] == ["", ""]
    with pytest.raises(Exception, match="outside the vocabulary"):
        decode_texts(df([10_000_000]), path).collect()
