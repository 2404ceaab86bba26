"""The series classifier against an independent definition, on every short sequence."""

import itertools
import random

from pyspark.sql import functions as F

from ciwatch.operators.ranking import newest_first_key
from ciwatch.operators.status import classify

SYMBOL = {"P": "PASS", "F": "FAIL", "O": "SKIP"}


def expected(statuses):
    """Verdict by counting status changes, newest first."""
    if len(set(statuses)) == 1:
        return "steady"
    codes = ["P" if s == "PASS" else "F" if s == "FAIL" else "O" for s in statuses]
    if "O" in codes:
        return "unstable"
    changes = sum(1 for a, b in zip(codes, codes[1:]) if a != b)
    if changes == 1:
        return "regression" if codes[0] == "F" else "fixed"
    return "unstable"


def test_every_sequence_up_to_seven_runs(spark):
    rows, want = [], {}
    sid = 0
    for n in range(1, 8):
        for combo in itertools.product("PFO", repeat=n):
            statuses = [SYMBOL[c] for c in combo]
            want[sid] = expected(statuses)
            rows.extend((sid, rn + 1, f"t{sid}-{rn}", s) for rn, s in enumerate(statuses))
            sid += 1
    df = spark.createDataFrame(rows, "sid long, rn int, test_id string, status string")
    got = {r["sid"]: r["verdict"] for r in classify(df, ["sid"], F.col("rn")).collect()}
    assert got == want


def test_raw_statuses_decide_steadiness(spark):
    cases = {
        1: (["FAIL", "PASS"], "regression"), 2: (["FAIL", "FAIL", "PASS", "PASS"], "regression"),
        3: (["PASS", "FAIL"], "fixed"), 4: (["PASS", "PASS", "FAIL", "FAIL"], "fixed"),
        5: (["FAIL", "PASS", "FAIL"], "unstable"), 6: (["PASS", "FAIL", "PASS"], "unstable"),
        7: (["FAIL", "SKIP", "PASS"], "unstable"), 8: (["FAIL", "PASS", "SKIP"], "unstable"),
        9: (["SKIP", "ERROR"], "unstable"), 10: (["PASS", None], "unstable"), 11: (["FAIL"], "steady"),
        12: (["FAIL", "FAIL"], "steady"), 13: (["SKIP", "SKIP"], "steady"), 14: ([None, None], "steady"),
        15: (["pass", "PASS"], "unstable"),
    }
    rows = [(sid, rn + 1, f"t{sid}-{rn}", s) for sid, (sts, _) in cases.items() for rn, s in enumerate(sts)]
    df = spark.createDataFrame(rows, "sid long, rn int, test_id string, status string")
    got = {r["sid"]: (r["verdict"], r["last_test_id"], r["runs"])
           for r in classify(df, ["sid"], F.col("rn")).collect()}
    assert got == {sid: (v, f"t{sid}-0", len(sts)) for sid, (sts, v) in cases.items()}


def expected_raw(statuses):
    """Verdict from raw statuses: steadiness on raw values, then changes among PASS/FAIL."""
    if len(set(statuses)) == 1:
        return "steady"
    if any(s not in ("PASS", "FAIL") for s in statuses):
        return "unstable"
    changes = sum(1 for a, b in zip(statuses, statuses[1:]) if a != b)
    if changes == 1:
        return "regression" if statuses[0] == "FAIL" else "fixed"
    return "unstable"


def test_random_long_sequences_with_odd_statuses(spark):
    rng = random.Random(20261201)
    vocabulary = ["PASS", "FAIL", "PASS", "FAIL", "SKIP", "ERROR", None, "pass", "PASS "]
    rows, want = [], {}
    for sid in range(3000):
        n = rng.randint(1, 40)
        if rng.random() < 0.5:
            # Two blocks of one status each, the shape a regression or fix takes.
            a, b = rng.sample(["PASS", "FAIL"], 2)
            k = rng.randint(1, n)
            statuses = [a] * k + [b] * (n - k)
        else:
            statuses = [rng.choice(vocabulary) for _ in range(n)]
        want[sid] = expected_raw(statuses)
        # Start times decrease with position; ties are broken by test id.
        rows.extend((sid, 1_000_000 - rn // 2, f"t{sid}-{rn:03d}", s) for rn, s in enumerate(statuses))
    df = spark.createDataFrame(rows, "sid long, t long, test_id string, status string").withColumn(
        "start_time", F.timestamp_seconds("t"))
    got = {r["sid"]: r["verdict"]
           for r in classify(df, ["sid"], newest_first_key(F.col("start_time"), F.col("test_id"))).collect()}
    assert got == want
