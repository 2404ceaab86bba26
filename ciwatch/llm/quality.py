"""Quality rules: text statistics, and an ordered list of learned threshold rules over them.

The rules are learned by sequential covering. One rule is a conjunction of
thresholds that selects low-quality documents; it grows condition by condition on
two thirds of the labelled rows, loses the conditions that don't help on the last
third, and its rows leave the table before the next rule grows. Spark counts the
labels per feature and threshold; only those counts reach the program that picks
the next condition. The result is one conditional expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ciwatch.operators.ranking import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
FEATURES = ["n_words", "mean_word_chars", "symbol_share", "exclaim_share", "upper_share", "repeat_share",
            "dup_line_share"]


@dataclass(frozen=True)
class Condition:
    """``feature <= threshold`` or ``feature > threshold``."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold


def _with(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Words that lie in a 3-word window found at least twice in the array.

    Windows are compared by a 64-bit hash, sorted so that equal ones are neighbours.
    """
    def count(words: Column) -> Column:
        last = F.size(words) - 3
        hashed = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(
            F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
        return F.when(last < 0, F.lit(0)).otherwise(_with(hashed, covered))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(_with(placed, union))

    def union(placed: Column) -> Column:
        same = lambda one, j: one["h"] == F.get(placed, j)["h"]
        starts = F.filter(placed, lambda one, j: F.coalesce(same(one, j - 1), F.lit(False))
                          | F.coalesce(same(one, j + 1), F.lit(False)))
        return F.size(F.array_distinct(F.flatten(F.transform(
            starts, lambda one: F.array(one["i"], one["i"] + 1, one["i"] + 2)))))

    return _with(words, count)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts over each whole text, with ``doc_id``; null texts count as empty.

    ``n_words`` and ``word_chars`` (white-space separated words and their code
    points), ``n_symbols``, ``n_dup_lines`` (lines with a word that repeat an earlier
    line), ``n_repeat_words``, ``n_exclaims``, ``n_upper`` and ``n_lines``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    without = lambda chars: F.length(text) - F.length(F.translate(text, chars, ""))
    words = F.filter(F.split(text, WHITE_SPACE), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = docs.select(
        "doc_id",
        _with(words, lambda w: F.struct(F.size(w).alias("n_words"), repeated_words(w).alias("n_repeat_words"))).alias("w"),
        _with(lines, lambda a: F.struct(F.size(a).alias("n_lines"),
                                        (F.size(a) - F.size(F.array_distinct(a))).alias("n_dup_lines"))).alias("l"),
        F.length(F.regexp_replace(text, WHITE_SPACE, "")).alias("word_chars"), without(SYMBOLS).alias("n_symbols"),
        without("!").alias("n_exclaims"), without("ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_upper"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_exclaims", "n_upper", "n_lines"]
    return counts.select("doc_id", "w.*", "l.*", "word_chars", "n_symbols", "n_exclaims", "n_upper").select(
        "doc_id", *[F.col(name).cast("long") for name in names])


def features(stats: DataFrame) -> DataFrame:
    """Adds the shares that the rules compare with thresholds; shares of nothing are 0."""
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return stats.withColumns({
        "mean_word_chars": share("word_chars", "n_words"), "symbol_share": share("n_symbols", "word_chars"),
        "exclaim_share": share("n_exclaims", "word_chars"), "upper_share": share("n_upper", "word_chars"),
        "repeat_share": share("n_repeat_words", "n_words"), "dup_line_share": share("n_dup_lines", "n_lines")})


def _gain(p: float, n: float, all_p: float, all_n: float) -> float:
    """Positives kept times the rise in the information that a covered row is positive."""
    return p * (math.log2(p / (p + n)) - math.log2(all_p / (all_p + all_n))) if p else 0.0


def learn_rules(labelled: DataFrame, max_rules: int = 8, max_conditions: int = 3, bins: int = 40,
                min_precision: float = 0.95, min_covered: int = 10) -> list[list[Condition]]:
    """Ordered rules that select rows whose ``quality`` is 0.

    ``labelled`` holds ``doc_id``, ``quality`` and the features. A rule is accepted when at
    least ``min_precision`` of the rows it selects on the pruning third are of low
    quality. Without low- or high-quality rows there are no rules.
    """
    bad, to_prune = F.col("quality") == 0, F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    steps = [i / bins for i in range(1, bins)]
    cuts = labelled.agg(*[F.percentile_approx(F.col(f).cast("double"), steps, 10_000).alias(f) for f in FEATURES]).first()
    cuts = {f: sorted(set(cuts[f] or [])) for f in FEATURES}
    bin_of = lambda f: sum([(F.col(f) > c).cast("int") for c in cuts[f]], F.lit(0))
    table = materialize(labelled.filter(F.col("quality").isNotNull()).select(
        bad.alias("bad"), to_prune.alias("to_prune"), *FEATURES, *[bin_of(f).alias(f"bin_{f}") for f in FEATURES]))
    rules: list[list[Condition]] = []
    left = table
    while len(rules) < max_rules:
        rule: list[Condition] = []
        covered = left.filter(~F.col("to_prune"))
        while len(rule) < max_conditions:
            pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("f"), F.col(f"bin_{f}").alias("b")) for f in FEATURES]))
            counts = {(r.f, r.b): (r.p, r.n) for r in covered.select("bad", pairs.alias("x")).groupBy("x.f", "x.b").agg(
                F.count_if("bad").alias("p"), F.count_if(~F.col("bad")).alias("n")).collect()}
            total = [sum(c[i] for (f, _), c in counts.items() if f == FEATURES[0]) for i in (0, 1)]
            if not total[0] or not total[1]:
                break
            best = (0.0, None)
            for f in FEATURES:
                p = n = 0
                for b, cut in enumerate(cuts[f]):
                    more = counts.get((f, b), (0, 0))
                    p, n = p + more[0], n + more[1]
                    best = max(best, (_gain(p, n, *total), Condition(f, False, cut)),
                               (_gain(total[0] - p, total[1] - n, *total), Condition(f, True, cut)), key=lambda x: x[0])
            if best[1] is None:
                break
            rule.append(best[1])
            covered = covered.filter(best[1].column())
        if not rule:
            break
        heads = [rule[: k + 1] for k in range(len(rule))]
        held = left.filter("to_prune").agg(*[
            F.struct(F.count_if(_all(head) & F.col("bad")), F.count_if(_all(head) & ~F.col("bad"))).alias(str(k))
            for k, head in enumerate(heads)]).first()
        worth = [(p - n) / (p + n) if p + n else -1.0 for p, n in held]
        k = worth.index(max(worth))
        p, n = held[k]
        if p + n < min_covered or p < min_precision * (p + n):
            break
        rules.append(heads[k])
        left = left.filter(~_all(heads[k]))
    return rules


def _all(rule: list[Condition]) -> Column:
    column = rule[0].column()
    for condition in rule[1:]:
        column = column & condition.column()
    return column


def decision_list(rules: list[list[Condition]]) -> Column:
    """True for rows to keep: the first rule that holds drops a row, else it stays."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(_all(rule), F.lit(False)).otherwise(verdict)
    return verdict


def quality_verdicts(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> DataFrame:
    """Statistics of every document and whether it is good enough to keep.

    Reads ``doc_id`` and ``text`` of ``docs``, and ``doc_id`` and ``quality`` (0 low, 1 good) of
    ``labels``. ``base_failed``: under 50 words, or more than half of them in repeated
    3-word windows. ``kept``: not ``base_failed`` and no learned rule drops it. The rules
    are learned from at most ``max_labelled`` labelled documents, chosen by hash; with
    no usable labels only the base check decides. One row per input row.
    """
    stats = text_statistics(docs)
    chosen = (labels.filter("quality is not null and doc_id is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_labelled))
    examples = text_statistics(docs.join(chosen.select("doc_id").distinct(), "doc_id", "left_semi"))
    rules = learn_rules(materialize(features(examples.join(chosen, "doc_id"))))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (features(stats).withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & decision_list(rules)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics and verdict of each of the folder's ``documents``."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    return quality_verdicts(docs, labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
