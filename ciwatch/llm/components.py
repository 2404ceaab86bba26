"""Connected components of a graph of links, found by Spark in a logarithmic number of passes."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ciwatch.operators.ranking import materialize


def _to_smallest(links: DataFrame) -> DataFrame:
    """Links of each node's greater neighbours to its smallest one (or to itself), and the other way round."""
    both = links.union(links.select("b", "a")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return (both.join(least, "node").filter(F.col("other") > F.col("node"))
            .select(F.col("other").alias("a"), F.col("least").alias("b")))


def _among_smaller(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours, linked to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    least = down.groupBy("node").agg(F.min("other").alias("least"))
    rest = down.join(least, "node").filter(F.col("other") != F.col("least")).select(F.col("other").alias("a"), F.col("least").alias("b"))
    return rest.union(least.select("node", "least"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) for every node of the links ``(a, b)``.

    Two kinds of steps alternate (Kiveris and others, 2014): both keep what is connected,
    and after a few rounds every node is linked to the smallest node alone. Links of a
    node to itself or with a null end are left out.
    """
    links = materialize(links.select("a", "b").filter("a != b").distinct())
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        links = materialize(_among_smaller(_to_smallest(links)).filter("a != b").distinct())
    pairs = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    return pairs.union(pairs.select("component", "component").distinct())
