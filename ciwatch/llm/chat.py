"""Chat formatting: conversations as token-budgeted training windows with a loss mask.

A window is an array of segments ``(text, loss)``; the concatenated texts are what a
model reads, and ``loss`` marks what it learns to say. Each turn reads
``<|im_start|>role``, a line break, the text and ``<|im_end|>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Text that can't be read as a control string: ``<|`` gets a backslash in between.

    Texts that already hold ``<``, backslashes and ``|`` get one backslash more, so
    ``unescape`` restores every text.
    """
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def token_estimate(text: Column) -> Column:
    """Words and single marks, with long words counted once per six characters."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]{1,6}|[^\s\p{L}\p{N}]"))


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """Training windows of each conversation.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``. Returns ``conv_id``, ``window`` (from 0),
    ``n_repeated`` (leading turns that an earlier window also holds) and ``segments``.

    Running sums of the turns' tokens place each turn: ``budget`` less the history and
    the system turn is cut into equal slots, a window holds the new turns within one
    slot, and a turn that crosses into the next slot gets a window of its own. So new
    text stays within the budget unless one turn alone exceeds it; turns are never
    cut. A window starts with the conversation's first system turn and with as many
    turns of the preceding window as fit ``history`` tokens. Repeated turns carry no
    loss, so each assistant text is learned once.

    Turns are ordered by ``turn`` (null first), then role and text. Null texts and roles are
    empty, repeated rows are turns of their own, line breaks in a role become spaces.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    here = Window.partitionBy("conv_id")
    turns = turns.select("conv_id", "turn", F.translate(F.coalesce("role", F.lit("")), "\n", " ").alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.withColumn("tokens", (token_estimate(F.col("text")) + 4).cast("long"))
    turns = (turns.withColumn("place", F.row_number().over(order))
             .withColumn("end", F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("start", F.col("end") - F.col("tokens")))
    system = F.first(F.when(F.col("role") == "system", F.col("place")), ignorenulls=True)
    turns = turns.withColumn("is_system", F.coalesce(F.col("place") == system.over(order.rowsBetween(
        Window.unboundedPreceding, 0)), F.lit(False)))
    room = F.greatest(F.lit(1), budget - history - F.coalesce(F.max(F.when(F.col("is_system"), F.col("tokens"))).over(here), F.lit(0)))
    turns = turns.withColumn("room", room)
    slot = lambda at: F.floor(at / F.col("room"))
    turns = turns.withColumn("key", F.struct(slot(F.col("start")), slot(F.col("end") - 1)))
    opens = F.coalesce((F.col("key") != F.lag("key").over(order)).cast("int"), F.lit(0))
    turns = turns.withColumn("opens", opens).withColumn(
        "window", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    turns = (turns.withColumn("last", F.max("window").over(here))
             .withColumn("window_end", F.max("end").over(Window.partitionBy("conv_id", "window"))))
    follows = (F.col("window") < F.col("last")) & (F.col("window_end") - F.col("start") <= history)
    held = (F.when(F.col("is_system"), F.sequence("window", "last"))
            .when(follows, F.array(F.col("window"), F.col("window") + 1)).otherwise(F.array("window")))
    copies = turns.withColumn("into", F.explode(held))
    piece = F.struct("place", (F.col("into") > F.col("window")).alias("repeated"), "role", "text")
    windows = copies.groupBy("conv_id", F.col("into").alias("window")).agg(F.sort_array(F.collect_list(piece)).alias("turns"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = lambda t: F.array(
        segment(F.concat(F.lit(START), escape(t["role"]), F.lit("\n")), F.lit(False)),
        segment(escape(t["text"]), (t["role"] == "assistant") & ~t["repeated"]),
        segment(F.lit(END + "\n"), F.lit(False)))
    return windows.select("conv_id", "window", F.size(F.filter("turns", lambda t: t["repeated"])).alias("n_repeated"),
                          F.flatten(F.transform("turns", segments)).alias("segments"))


def window_text(segments: Column) -> Column:
    """The formatted text of a window."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def parse_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of ``(role, text)``, unescaped."""
    parts = F.filter(F.split(text, r"<\|im_start\|>"), lambda part: part != "")
    body = lambda part: F.substring_index(part, END, 1)
    return F.transform(parts, lambda part: F.struct(
        unescape(F.substring_index(body(part), "\n", 1)).alias("role"),
        unescape(F.regexp_replace(body(part), r"\A[^\n]*\n", "")).alias("text")))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Each conversation read back from its windows: turns, loss text and formatted size.

    A digest needs the whole conversation in one row, so this suits conversations of
    ordinary length; training itself reads the windows.
    """
    text = window_text(F.col("segments"))
    fresh = F.slice(parse_turns(F.col("text")), F.col("n_repeated") + 1, F.lit(2**31 - 1))
    said = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    read = windows.withColumn("text", text).select(
        "conv_id", "window", F.length("text").cast("long").alias("chars"), said.alias("said"), fresh.alias("turns"))
    whole = read.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("window", "said", "turns"))).alias("w"),
                                        F.sum("chars").alias("formatted_chars"))
    turns = F.flatten(F.transform("w", lambda w: w["turns"]))
    spoken = F.array_join(F.transform("w", lambda w: w["said"]), "")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (whole.select("conv_id", "formatted_chars", turns.alias("turns"), spoken.alias("said"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                    F.length("said").cast("long").alias("loss_chars"), F.sha2("said", 256).alias("loss_sha256"),
                    "formatted_chars"))
