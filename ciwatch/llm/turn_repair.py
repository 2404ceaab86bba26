"""Repair of conversations whose turns are lost, empty, repeated or under the wrong role.

A conversation should read as an optional system turn, then user and assistant in turn. Each
turn is kept (free), given another role (3), or deleted (4), and empty turns are inserted (3)
where one is missing; keeping a text that breaks off costs 3 more. The cheapest repair is a
shortest path: the state says which role came last, and each kind of turn is a table of costs
from state to state (a min-plus matrix). Equal neighbouring turns form a run, and a run's
table comes from cached powers of two of its turn's table.

Tables of neighbouring runs multiply into one. So Spark cuts conversations into blocks of
turns, works on the blocks apart, and only one small row per block meets the others of its
conversation. The choices are then unrolled block by block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ciwatch.operators.ranking import materialize

SPACE = " \t\n\u000b\f\r"
DELETE, INSERT, REROLE, BROKEN_OFF = 4, 3, 3, 3
# States: nothing yet, after the system turn, after a user's, after an assistant's.
STATES = range(4)
NEXT = [(2, "u"), (2, "u"), (3, "a"), (2, "u")]
KEPT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
NEVER = 1 << 60
Table = tuple[tuple[int, ...], ...]
INSERTS: Table = ((0, NEVER, 3, 6), (NEVER, 0, 3, 6), (NEVER, NEVER, 0, 3), (NEVER, NEVER, 3, 0))
# What is missing at the end: a user's turn needs an answer, a system turn both.
ENDINGS = ["", "IuIa", "Ia", ""]
TO_END = [INSERT * text.count("I") for text in ENDINGS]


def times(a: Table, b: Table) -> Table:
    """First ``a``, then ``b``: the least cost from each state to each state."""
    return tuple(tuple(min(min(row[k] + b[k][t] for k in STATES), NEVER) for t in STATES) for row in a)


def ahead(table: Table, costs: list[int]) -> list[int]:
    """Cost to the end from each state before the table's turns, given those after them."""
    return [min(row[t] + costs[t] for t in STATES) for row in table]


def choices(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """What can become of a turn: step, cost and next state, in the order of the steps' letters."""
    found = [("D", DELETE, state)]
    if symbol != "x":
        extra = BROKEN_OFF if symbol.isupper() else 0
        if (kept := KEPT.get(symbol.lower(), {}).get(state)) is not None:
            found.append(("K", extra, kept))
        found.append(("R" + NEXT[state][1], REROLE + extra, NEXT[state][0]))
    return found


@lru_cache(maxsize=None)
def power(symbol: str, exponent: int) -> Table:
    """The table of ``2 ** exponent`` equal turns, inserted turns before each included."""
    if exponent:
        half = power(symbol, exponent - 1)
        return times(half, half)
    turn = [[NEVER] * len(STATES) for _ in STATES]
    for state in STATES:
        for _, cost, after in choices(symbol, state):
            turn[state][after] = min(turn[state][after], cost)
    return times(INSERTS, tuple(map(tuple, turn)))


@lru_cache(maxsize=4096)
def run_table(symbol: str, length: int) -> Table:
    """The table of a run of equal turns."""
    return reduce(times, (power(symbol, bit) for bit in range(length.bit_length()) if length >> bit & 1))


def runs(turns: list[tuple[str, int]]) -> Iterator[tuple[str, int]]:
    """Runs of equal symbols; a turn that came in several copies goes on with deleted ones."""
    symbols = ((s, n) for symbol, copies in turns for s, n in ((symbol, 1), ("x", copies - 1)) if n)
    for symbol, equal in groupby(symbols, key=lambda part: part[0]):
        yield symbol, sum(n for _, n in equal)


def unroll(turns: list[tuple[str, int]], after: list[int]) -> tuple[list[list[str]], list[int]]:
    """Cheapest steps of each turn, and the last state, for every state the block may start in.

    ``after`` is the cost to the end behind the block. Among equally cheap repairs the one
    whose letters come first in ASCII order is taken, which is found step by step from the start.
    """
    costs = [after]
    for symbol, copies in reversed(turns):
        behind = costs[-1] if copies == 1 else ahead(run_table("x", copies - 1), costs[-1])
        costs.append(ahead(power(symbol, 0), behind))
    steps: list[list[str]] = []
    now = list(STATES)
    for i, (symbol, copies) in enumerate(turns):
        here, behind = costs[len(turns) - i], costs[len(turns) - i - 1]
        behind = behind if copies == 1 else ahead(run_table("x", copies - 1), behind)
        made = [_cheapest(symbol, state, here, behind) for state in STATES]
        steps.append([made[state][0] for state in now])
        now = [made[state][1] for state in now]
    return steps, now


def _cheapest(symbol: str, state: int, here: list[int], behind: list[int]) -> tuple[str, int]:
    steps = ""
    while True:
        options = choices(symbol, state)
        options.insert(1, ("I" + NEXT[state][1], INSERT, None))
        for step, cost, after in options:
            if here[state] == cost + (here[NEXT[state][0]] if after is None else behind[after]):
                break
        steps += step
        if after is not None:
            return steps, after
        state = NEXT[state][0]


def _per_group(rows: DataFrame, keys: list[str], order: list, compute: Callable, schema: str) -> DataFrame:
    """Rows that ``compute(key, rows)`` gives for each group, one group in memory at a time."""
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taken = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found: list[tuple] = []
        batch = lambda: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), arrow)], schema=arrow)
        for key, group in groupby(taken, key=lambda row: row[:len(keys)]):
            found += compute(key, [row[len(keys):] for row in group])
            if len(found) > 10_000:
                yield batch()
                found = []
        if found:
            yield batch()

    return rows.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(task, schema)


def _block_table(key: tuple, turns: list[tuple]) -> Iterator[tuple]:
    """The cost table of a block, its illegal neighbours, and its first and last role."""
    *_, roles, symbols, copies = zip(*turns)
    table = reduce(times, (run_table(symbol, length) for symbol, length in runs(list(zip(symbols, copies)))))
    illegal = sum(n - 1 for n in copies) + sum(map(_illegal, roles, roles[1:]))
    yield *key, [cost for row in table for cost in row], illegal, roles[0], roles[-1]


def _illegal(before: str, after: str) -> bool:
    return before + after not in ("su", "ua", "au")


def _costs_after(key: tuple, blocks: list[tuple]) -> Iterator[tuple]:
    """From a conversation's last block to its first: the cost to the end behind each block."""
    costs, behind = TO_END, None
    for i, (block, table, illegal, first, last) in enumerate(blocks):
        before = ahead(tuple(tuple(table[k:k + 4]) for k in range(0, 16, 4)), costs)
        illegal += behind is not None and _illegal(last, behind)
        yield *key, block, costs, illegal, before[0] if i == len(blocks) - 1 else 0
        costs, behind = before, first


def _block_steps(key: tuple, turns: list[tuple]) -> Iterator[tuple]:
    """Steps of each turn for each state the block may start in; the last turn carries the states it ends in."""
    steps, ends = unroll([(symbol, copies) for *_, symbol, copies, _ in turns], turns[0][-1])
    for i, ((at, role, digest, *_), made) in enumerate(zip(turns, steps)):
        yield *key, at, role, digest, made, ends if i == len(turns) - 1 else None


def _block_starts(key: tuple, blocks: list[tuple]) -> Iterator[tuple]:
    """The state each block starts in, and the turns to add behind a conversation's last block."""
    state = 0
    for i, (block, ends) in enumerate(blocks):
        start, state = state, ends[state]
        yield *key, block, start, ENDINGS[state] if i == len(blocks) - 1 else ""


def _join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on keys that may be null; a null equals a null."""
    right = right.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    same = reduce(Column.__and__, (F.col(key).eqNullSafe(F.col(f"_right_{key}")) for key in keys))
    return left.join(right, same, how).drop(*(f"_right_{key}" for key in keys))


TURN = ["conv_id", "at", "role", "digest"]


def _turns(turns: DataFrame) -> DataFrame:
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select("conv_id", "turn", F.coalesce(F.col("turn").cast("long"), F.lit(-2**63)).alias("at"),
                        role.alias("role"), text.alias("text"), F.sha2(text, 256).alias("digest"))


def turn_faults(turns: DataFrame, block_turns: int = 1024) -> DataFrame:
    """Each distinct turn with its fault: ``blank``, ``duplicate``, ``truncated`` or none (null).

    Reads ``conv_id``, ``turn``, ``role`` and ``text``. Rows that are equal in all of them are one turn
    with ``copies``; the further copies are duplicates too. A duplicate has the role and text
    of an earlier turn. A truncated text doesn't end in ``.``, ``!`` or ``?``.
    """
    visible = F.rtrim("text", F.lit(SPACE))
    fault = F.when(visible == "", "blank").when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), "truncated")
    rows = (_turns(turns).select("conv_id", "turn", "at", "role", "digest", fault.alias("fault"))
            .groupBy("conv_id", "turn", "at", "role", "digest", "fault").agg(F.count(F.lit(1)).alias("copies")))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("at")) > 1
    fault = F.when((F.col("fault") == "blank").eqNullSafe(True), "blank").when(again, "duplicate").otherwise(F.col("fault"))
    return rows.select("conv_id", F.floor(F.col("at") / block_turns).alias("block"), "turn", "at", "role", "digest", "copies", fault.alias("fault"))


def conversation_repairs(turns: DataFrame, block_turns: int = 1024) -> tuple[DataFrame, DataFrame]:
    """The cheapest repair of every conversation, as steps and as totals.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; null roles and texts are empty, a null turn comes
    first, and rows of one turn are ordered by role and text digest. An empty table gives
    empty results, and rows without a ``conv_id`` form one conversation.

    The first result has one row per distinct turn: ``conv_id``, ``at`` (its place), ``role``, ``text``,
    ``copies``, ``steps`` and ``ending``. Steps are ``K`` (keep), ``R`` (other role), ``D`` (delete, as all
    further copies are) and before them ``I`` (insert), each new role marked ``u`` or ``a``; ``ending`` holds
    the steps behind the conversation's last turn. The second has one row per conversation with ``gaps``
    in its turn numbers, the number of turns of each fault, ``illegal`` neighbours and the ``cost``.

    No task holds more than ``block_turns`` turn numbers of a conversation, or one small row
    per block of it.
    """
    faults = materialize(turn_faults(turns, block_turns))
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    kinds = faults.select("conv_id", "block", "at", "role", "digest", initial.alias("initial"), symbol.alias("symbol"), "copies")
    conv = f"conv_id {kinds.schema['conv_id'].dataType.simpleString()}, block long"

    order = ["at", "role", "digest"]
    tables = _per_group(kinds, ["conv_id", "block"], order, _block_table,
                        f"{conv}, costs array<long>, illegal long, first string, last string")
    after = materialize(_per_group(tables, ["conv_id"], [F.desc("block")], _costs_after,
                                   f"{conv}, after array<long>, illegal long, cost long"))
    reached = _join(kinds.drop("initial"), after.select("conv_id", "block", "after"), ["conv_id", "block"])
    steps = materialize(_per_group(reached.select("conv_id", "block", *order, "symbol", "copies", "after"), ["conv_id", "block"],
                                   order, _block_steps, f"{conv}, at long, role string, digest string, steps array<string>, ends array<int>"))
    starts = _per_group(steps.filter("ends IS NOT NULL").select("conv_id", "block", "ends"), ["conv_id"], ["block"],
                        _block_starts, f"{conv}, start int, ending string")
    ending = F.when(F.col("ends").isNotNull(), F.col("ending")).otherwise("")
    steps = _join(steps, starts, ["conv_id", "block"]).select(*TURN, F.get("steps", F.col("start")).alias("steps"), ending.alias("ending"))
    texts = _turns(turns).groupBy(*TURN).agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))

    steps = _join(texts, steps, TURN)

    fault, copies = F.coalesce("fault", F.lit("")), F.col("copies")
    totals = faults.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn")).alias("gaps"),
        F.sum(F.when(fault == "blank", copies).otherwise(0)).alias("blank"),
        F.sum(F.when(fault == "duplicate", copies).when(fault == "blank", 0).otherwise(copies - 1)).alias("duplicate"),
        F.count_if(fault == "truncated").alias("truncated"))
    paths = after.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"))
    return steps, _join(totals.withColumn("gaps", F.coalesce("gaps", F.lit(0)).cast("long")), paths, ["conv_id"])


ROLES = {"u": "user", "a": "assistant"}


def repaired_turns(steps: Column, role: Column, text: Column) -> Column:
    """The turns that the steps of one turn make, as an array of ``(role, text)``."""
    named = lambda step: F.when(F.right(step, F.lit(1)) == "u", ROLES["u"]).otherwise(ROLES["a"])
    turn = lambda step: F.struct(F.when(step == "K", role).otherwise(named(step)).alias("role"),
                                 F.when(step.startswith("I"), "").otherwise(text).alias("text"))
    return F.transform(F.regexp_extract_all(steps, F.lit("([IKR][ua]?)")), turn)


def repair_digests(steps: DataFrame) -> DataFrame:
    """Each conversation's steps as letters, ``audit``, and the digest of its repaired turns.

    A digest needs the whole conversation in one row, so this suits conversations of ordinary
    length; to go on with the turns themselves, use ``repaired_turns`` on each row.
    """
    letters = lambda text: F.regexp_replace(text, "[ua]", "")
    whole = steps.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("at", "role", "digest", "text", "copies", "steps", "ending"))).alias("t"))
    audit = F.array_join(F.transform("t", lambda t: F.concat(
        letters(t["steps"]), F.repeat(F.lit("D"), (t["copies"] - 1).cast("int")), letters(t["ending"]))), "")
    turns = F.flatten(F.transform("t", lambda t: F.concat(
        repaired_turns(t["steps"], t["role"], t["text"]), repaired_turns(t["ending"], t["role"], t["text"]))))
    lines = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return whole.select("conv_id", audit.alias("audit"), F.sha2(lines, 256).alias("repaired_sha256"))
