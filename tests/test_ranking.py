"""Ranking helpers: distributed global positions and first rows per key."""

import random

import pytest
from pyspark.sql import functions as F

from ciwatch.operators.ranking import global_position, top_n_per_key


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_global_position_numbers_rows_in_order(spark, parts):
    rng = random.Random(parts)
    rows = [(rng.choice([None, 1, 2, 3]), f"id{i:04d}") for i in range(500)]
    df = spark.createDataFrame(rows, "k int, id string").repartition(parts)
    got = global_position(df, [F.desc_nulls_first("k"), F.asc("id")]).collect()
    ordered = sorted(rows, key=lambda r: (r[0] is not None, -(r[0] or 0), r[1]))
    assert sorted((r["position"], r["k"], r["id"]) for r in got) == [
        (i + 1, k, i_d) for i, (k, i_d) in enumerate(ordered)]


def test_top_n_keeps_ties_deterministic(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 1, "w"), ("a", 0, "z"), ("b", 5, "y")],
                               "g string, v int, id string")
    got = top_n_per_key(df, ["g"], [F.desc("v"), F.asc("id")], 2).collect()
    assert sorted((r["g"], r["rn"], r["id"]) for r in got) == [("a", 1, "w"), ("a", 2, "x"), ("b", 1, "y")]


def test_global_position_has_no_gaps_on_many_rows(spark):
    df = spark.range(1_500_000, numPartitions=24).select(F.pmod(F.xxhash64("id"), F.lit(50)).alias("k"), "id", F.lit("x").alias("more"))
    got = global_position(df, [F.desc("k"), F.asc("id")])
    assert got.select(F.min("position"), F.max("position"), F.count_distinct("position")).first()[:] == (1, 1_500_000, 1_500_000)
