"""Packed ids against the tokenizer itself, on texts made up for the test that hold control strings."""

import os

from ciwatch.llm.packing import pack_documents


def test_ids_are_the_tokenizers(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["<|EndOfText|> Now", "<|endoftext|>", "a<|ENDOFTEXT|>b Word. Next!", "Plain Text, with marks!", "< |EndOfText|>", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pack_documents(df, path, lower_case=True).collect()
    tokenizer = Tokenizer.from_file(path)
    got = {i: b"".join(bytes(r.token_ids) for r in sorted(rows, key=lambda r: r.start) if r.doc_id == i) for i in range(len(texts))}
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert got[i] == b"".join(n.to_bytes(4, "little") for n in ids), text
    groups = {}
    for r in rows:
        groups.setdefault(r.step_group, set()).add(r.window_tokens)
    assert all(len(sizes) == 1 for sizes in groups.values())
