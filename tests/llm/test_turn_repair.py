"""Conversation repair against a search over all edits; the conversations are made up for the test."""

import hashlib
import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from ciwatch.llm.turn_repair import conversation_repairs, repair_digests, run_table

SCHEMA = "conv_id long, turn long, role string, text string, cost string"  # the last clashes with a column of the result
SPACE = " \t\n\v\f\r"


def expected(rows):
    """The same facts by plain loops, with the cheapest edits found by trying all of them in order of cost and letters."""
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    rows = sorted(((t is not None, t or 0, r or "", digest(x or ""), x or "") for t, r, x in rows))
    turns = [t for known, t, *_ in rows if known]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    faults, seen = [], set()
    for *_, role, _, text in rows:
        end = text.rstrip(SPACE)
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else "")
        seen.add((role, text))
    initials = [role[:1] for *_, role, _, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, roles, made = heapq.heappop(queue)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            text = "\n".join(f"{r}:{t}" for r, t in made)
            return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, digest(text))
        state = (i, roles[-1:])
        if state in done or not re.fullmatch("(s?(ua)*u?)?", roles):
            continue
        done.add(state)
        for name in ("user", "assistant"):
            heapq.heappush(queue, (cost + 3, audit + "I", i, roles + name[0], made + ((name, ""),)))
        if i < len(rows):
            *_, role, _, text = rows[i]
            heapq.heappush(queue, (cost + 4, audit + "D", i + 1, roles, made))
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 * (faults[i] == "truncated")
                heapq.heappush(queue, (cost + extra, audit + "K", i + 1, roles + (role[:1] or "-"), made + ((role, text),)))
                for name in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 3 + extra, audit + "R", i + 1, roles + name[0], made + ((name, text),)))


@pytest.mark.parametrize("block_turns", [3, 1024])
def test_repairs_are_the_cheapest(spark, block_turns):
    pick = random.Random(5)
    talks = {}
    for conv in range(150):
        rows = []
        for turn in range(pick.randrange(1, 14)):
            role = pick.choice(["user", "assistant", "user", "assistant", "system", None, "tool"])
            row = (pick.choice([turn, turn, turn, turn + 20, None]), role, pick.choice(["Yes.", "No!", "so", "", None, " \n", f"Well {turn}?", f"{turn}. "]))
            rows += [row] * pick.choice([1, 1, 1, 1, 2, 5])
        talks[conv] = rows
    talks[None] = [(0, "user", "Hi.")]
    talks[500] = [(k, ["user", "assistant"][k % 2], f"{k}. " + "long " * 20_000 * (k == 4) + "!") for k in range(40)]
    df = spark.createDataFrame([(c, *row, "x") for c, rows in talks.items() for row in rows], SCHEMA)
    steps, totals = conversation_repairs(df, block_turns)
    digests = {r.conv_id: (r.audit, r.repaired_sha256) for r in repair_digests(steps).collect()}
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, *digests[r.conv_id]) for r in totals.collect()}
    assert got == {conv: expected(rows) for conv, rows in talks.items()}


def test_no_turns_give_no_repairs(spark):
    steps, totals = conversation_repairs(spark.createDataFrame([], SCHEMA))
    assert steps.count() == totals.count() == repair_digests(steps).count() == 0


def test_a_run_costs_what_its_turns_cost_one_by_one():
    from ciwatch.llm.turn_repair import power, times

    for symbol in "suaoSUAOx":
        table = power(symbol, 0)
        for length in range(2, 20):
            table = times(table, power(symbol, 0))
            assert table == run_table(symbol, length)
