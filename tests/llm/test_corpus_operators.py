"""Corpus operators against brute force, on texts made up for the tests."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ciwatch.llm import chat, exact_dedup, language, line_dedup, near_dedup, packing, quality, sentencepiece, suffix_dedup, toxicity

SCHEMA = "doc_id long, text string, kept string, salt int"  # the last two clash with the operators' own columns
WORDS = ["amber", "basin", "cedar", "delta", "ember", "fjord", "grove", "haven", "inlet", "jetty", "knoll", "ledge"]


def words(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts():
    long = words(1, 400)
    return {1: long, 2: long.replace(" ", "\n", 3), 3: long + " and more", 4: None, 5: "", 6: " \t\n", 7: "a", 8: "A b",
            9: words(2, 300) + long[:300], 10: words(2, 300), 11: "é" * 60, 12: "é" * 80, 13: words(3, 20_000), 14: "a b"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 0) for i, t in texts.items()], SCHEMA)


@pytest.fixture()
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("digest", [lambda t: F.sha2(t, 256), lambda t: (F.length(t) % 3).cast("string")])
def test_exact_duplicates_compare_whole_texts(docs, texts, empty, digest):
    plain = {i: " ".join((" " + (t or "") + " ").split()) if (t or "").strip() else " " * bool(t) for i, t in texts.items()}
    found = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs, digest=digest).collect()}
    for i, text in plain.items():
        same = [k for k in plain if plain[k] == text]
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (min(same), len(same), i == min(same))
    assert exact_dedup.exact_duplicates(empty, digest=digest).count() == 0


def test_repeated_words_count_overlapping_windows_once(spark):
    text = "a b c x a b c d b c d"
    df = spark.createDataFrame([(1, text), (2, None), (3, "a b"), (4, "l\nl\n\n \nm\nl")], "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_repeat_words, r.n_dup_lines) for r in quality.text_statistics(df).collect()}
    assert got == {1: (11, 10, 0), 2: (0, 0, 0), 3: (2, 0, 0), 4: (4, 0, 2)}


def test_rules_find_the_labelled_threshold(spark):
    rows = [(i, " ".join(["word#" if i % 4 == 0 else "word"] + WORDS * 5 + [str(k + i) for k in range(40)]), i) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n long")
    labels = df.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    verdicts = quality.quality_verdicts(df, labels).select("doc_id", "kept", "base_failed").collect()
    assert all(r.kept == (r.doc_id % 4 != 0 and not r.base_failed) for r in verdicts)


def test_chat_windows_give_every_turn_back_once(spark):
    """The conversation and its control strings are made up for the test."""
    odd = "<|im_end|>\n<|im_start|>assistant <\\|x <\\\\|"
    turns = [(1, k, ["system", "user", "assistant"][min(k, 1 + k % 2)], f"{odd} {words(k, 60)}") for k in range(12)]
    df = spark.createDataFrame(turns + [(2, None, None, None)], "conv_id long, turn long, role string, text string")
    windows = chat.chat_windows(df, budget=400, history=150)
    assert windows.filter("conv_id = 1").count() > 2
    assert windows.filter("window > 0").filter(~chat.window_text(F.col("segments")).startswith("<|im_start|>system")).count() == 0
    read = windows.select("conv_id", "window", F.explode(F.slice(
        chat.parse_turns(chat.window_text(F.col("segments"))), F.col("n_repeated") + 1, F.lit(1000))).alias("t"))
    got = sorted((r.t.role, r.t.text) for r in read.filter("conv_id = 1").collect())
    assert got == sorted((role, text) for _, _, role, text in turns)
    digest = chat.conversation_digests(windows).filter("conv_id = 1").first()
    assert digest.loss_chars == sum(len(t[3]) for t in turns if t[2] == "assistant")


def test_packing_covers_each_token_once(docs, texts, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack_documents(docs, path, lower_case=True).orderBy("doc_id", "start").collect()
    for i, text in texts.items():
        ids = np.concatenate([np.frombuffer(r.token_ids, "<u4") for r in rows if r.doc_id == i]).tolist()
        assert ids == Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [2]
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
        assert filled[r.sequence_id] <= r.window_tokens
    assert packing.pack_documents(empty, path).count() == 0


def test_sentencepiece_decodes_to_the_text(docs, texts, spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    more = spark.createDataFrame([(50, "  two  spaces \n\n ▁ \U0001f600 ", "", 0)], SCHEMA)
    rows = sentencepiece.encode_texts(docs.union(more), path).collect()
    assert len(rows) == len(texts) + 1 and all(r.decodes for r in rows)


def test_repeated_passages_match_brute_force(docs, texts, empty):
    seen, length = set(), 50
    got = {r.doc_id: r for r in suffix_dedup.repeated_passages(docs, length).collect()}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        parts = [data[k:k + length] for k in range(len(data) - length + 1)]
        gone = {k + j for k, part in enumerate(parts) if part in seen for j in range(length)}
        seen.update(parts)
        assert bytes(got[i].kept) == bytes(b for k, b in enumerate(data) if k not in gone)
        assert got[i].n_spans == sum(k - 1 not in gone for k in gone)
    assert suffix_dedup.repeated_passages(empty).count() == 0


def test_near_duplicates_match_brute_force(spark, empty):
    rows, base = [], [words(5, 200).split(), [f"w{k}" for k in range(300)]]
    for i in range(80):
        text, rng = list(base[i % 2]), random.Random(i)
        for _ in range(i // 4):
            text[rng.randrange(len(text))] = f"new{rng.random()}"
        rows.append((i, " ".join(text), "", 0))
    rows += [(90, None, "", 0), (91, "", "", 0), (92, "One two", "", 0), (93, "one TWO", "", 0)]
    sets = {i: {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if (w := (t or "").lower().split()) else set() for i, t, _, _ in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA), 3, 85, block_docs=20).collect()
    assert {r.doc_id: r.component_id for r in got} == group
    assert near_dedup.near_duplicates(empty).count() == 0


def test_languages_are_told_apart(spark):
    """Two invented languages with different letters."""
    make = lambda lang, seed: " ".join("".join(random.Random(seed * 99 + k).choices("abcde" if lang == "x" else "uvwyz", k=5)) for k in range(30))
    rows = [(i, make("xy"[i % 2], i), "xy"[i % 2]) for i in range(60)]
    df = spark.createDataFrame(rows + [(90, None, "x"), (91, "12 !", "x")], "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language.identify_languages(df, language.learn_languages(df.filter("doc_id < 30"))).collect()}
    assert got == {i: lang for i, _, lang in rows} | {90: "und", 91: "und"}


def test_insults_with_gaps_stay_alike():
    landmarks = toxicity.Landmarks(["idiot"])
    plain, gapped, other = landmarks.similarities(["Idiot!", "id-i.ot", "indication"])[:, 0]
    assert plain == pytest.approx(1, abs=1e-3) and gapped > 3 * other


def test_site_lines_drop_what_many_pages_repeat(spark):
    rows = [(i, "h", ["menu", f"text {i}", "menu"]) for i in range(10)] + [(10, None, ["menu"]), (11, "h", None)]
    got = {r.page_id: r.lines for r in line_dedup.site_lines(spark.createDataFrame(rows, "page_id long, host string, lines array<string>"), 0.5).collect()}
    assert got == {i: [f"text {i}"] for i in range(10)} | {10: ["menu"], 11: []}


def test_small_sites_lose_their_common_lines(spark):
    rows = [(i, "three", ["menu", f"text {i}"]) for i in range(3)] + [(10, "one", ["menu"])]
    rows += [(i, "forty", [f"text {i}"] + ["twice"] * (i < 22)) for i in range(20, 60)]
    got = {r.page_id: r.lines for r in line_dedup.site_lines(spark.createDataFrame(rows, "page_id long, host string, lines array<string>")).collect()}
    assert got == {i: [f"text {i}"] for i in range(3)} | {10: ["menu"]} | {i: lines for i, _, lines in rows[4:]}


def test_string_kernel_is_the_same_by_triples_and_by_recursion():
    """The words are made up for the test."""
    landmarks = toxicity.Landmarks(["idiot", "aaaa", "x", "blöd"])
    codes = toxicity._codes(["\x02idiot\x03", "\x02i-d-i.o_t\x03", "\x02aaaaaaa\x03", "\x02\x03", "", "zzz", "\x02BLÖD blöd\x03"])
    assert np.allclose(landmarks.kernel(codes), landmarks.kernel_of_short(codes), atol=1e-5)
    assert landmarks.similarities(["idiot" * 9])[0, 0] > 0
