"""Issues that are probably the same failure: similar sets of tests and platforms.

An exact set-similarity search. The (path, platform) pairs are numbered from the rarest to
the most common, so a footprint is a sorted array of numbers that begins with its most telling
pairs. Two steps keep common pairs, which most issues share, from bringing all issues together:

- Issues with one and the same footprint are compared once, as one *shape*.
- A first round over rare pairs gives every shape a similarity that its best match reaches at
  least. A match that good shares so many pairs that one of them is among the shape's rarest,
  so the second round looks up only those. No match is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ciwatch.operators.filters import non_empty
from ciwatch.operators.lineage import PLATFORM_SQL, tests_view
from ciwatch.operators.ranking import global_position, materialize


def footprints(incidents: DataFrame, tests: DataFrame) -> DataFrame:
    """``issue_id`` and the numbers of the (path, platform) pairs it hit, rarest first."""
    named = incidents.filter(non_empty(F.col("test_id"))).select("issue_id", "test_id").distinct()
    runs = tests_view(tests).select("test_id", "path", "platform").filter(F.col("platform").isNotNull())
    hits = materialize(named.join(runs, "test_id").select("issue_id", "path", "platform").distinct())
    pairs = hits.groupBy("path", "platform").agg(F.count(F.lit(1)).alias("issues"))
    numbers = global_position(pairs, [F.asc("issues"), F.asc("path"), F.asc("platform")], "pair")
    return (hits.join(numbers.select("path", "platform", "pair"), ["path", "platform"])
            .groupBy("issue_id").agg(F.sort_array(F.collect_list("pair")).alias("footprint")))


def _best_matches(shapes: DataFrame, probes: DataFrame) -> DataFrame:
    """Each probing shape's most similar shapes that began earlier; equally similar ones all stay.

    ``probes`` holds ``shape`` and the ``pair`` to look up.
    """
    held = shapes.select(F.col("shape").alias("other"), F.explode("footprint").alias("pair"))
    met = probes.join(held, "pair").filter("shape != other").select("shape", "other").distinct()
    other = shapes.select(F.col("shape").alias("other"), F.col("footprint").alias("_theirs"), F.col("began").alias("_earlier"))
    both = met.join(shapes, "shape").join(other, "other").filter(F.col("_earlier") < F.col("began"))
    shared = F.size(F.array_intersect("footprint", "_theirs")).cast("long")
    both = both.select("shape", "other", "began", shared.alias("shared"),
                       similarity(shared, F.size("footprint"), F.size("_theirs")).alias("similarity"))
    best = F.max("similarity").over(Window.partitionBy("shape"))
    return both.withColumn("best", best).filter("similarity = best").drop("best")


def similarity(shared: Column, a: Column, b: Column) -> Column:
    """Pairs in both footprints divided by the pairs in either."""
    return shared / (a + b - shared)


def likely_duplicates(incidents: DataFrame, tests: DataFrame, first_pairs: int = 2) -> DataFrame:
    """For every issue with a footprint, the earlier issue with the most similar one.

    ``pairs`` is the size of the issue's footprint, ``shared`` what it has in common with
    ``earlier_issue_id`` and ``similarity`` their Jaccard similarity; among equally similar earlier
    issues the smallest id is taken. An issue is earlier when its first incident is, ties by id.
    ``first_pairs`` is the number of rare pairs the first round looks up; it changes the work,
    not the result.
    """
    began = incidents.groupBy("issue_id").agg(F.min("_timestamp").alias("at"))
    issues = materialize(footprints(incidents, tests).join(began, "issue_id").select(
        "issue_id", "footprint", F.struct("at", "issue_id").alias("began")))

    # Issues of one shape, in time: the smallest id before each one is the answer where there is any.
    shapes = materialize(issues.groupBy("footprint").agg(F.min("began").alias("began")).withColumn("shape", F.col("began.issue_id")))
    in_time = Window.partitionBy("shape").orderBy("began")
    earlier = F.min("issue_id").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    members = materialize(issues.join(shapes.select("footprint", "shape"), "footprint").select(
        "issue_id", "shape", "began", F.size("footprint").cast("long").alias("pairs"), earlier.alias("same")))

    # Pairs that one shape alone has lead nowhere, so the first round takes the rarest of the others.
    common = shapes.select(F.explode("footprint").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    rarest = F.row_number().over(Window.partitionBy("shape").orderBy("pair")) <= first_pairs
    probes = (shapes.select("shape", F.explode("footprint").alias("pair")).join(common, "pair")
              .withColumn("rarest", rarest).filter("rarest").select("shape", "pair"))
    reached = _best_matches(shapes, probes).groupBy("shape").agg(F.max("similarity").alias("reached"))
    # Sets that are at least this similar share a pair among this many of the rarest. The margin covers rounding.
    size = F.size("footprint")
    deep = size - F.ceil(F.coalesce("reached", F.lit(0.0)) * size - 1e-6) + 1
    prefix = F.slice("footprint", F.lit(1), F.least(deep, size).cast("int"))
    found = _best_matches(shapes, shapes.join(reached, "shape", "left").select("shape", F.explode(prefix).alias("pair")))

    # Of a matching shape, the smallest id before this issue: only members that set a new smallest id can be it.
    lows = members.filter("same IS NULL OR issue_id < same").select(F.col("shape").alias("other"), "issue_id", F.col("began").alias("_low"))
    matches = found.join(lows, "other").filter(F.col("_low") < F.col("began")).groupBy("shape").agg(
        F.min("issue_id").alias("match"), F.min_by("shared", "issue_id").alias("in_both"), F.first("similarity").alias("likeness"))
    first = F.when(F.col("same").isNull(), F.col("shape")).alias("first_of")
    rows = members.select("*", first).join(matches.withColumnRenamed("shape", "first_of"), "first_of", "left")
    same = F.col("same").isNotNull()
    return rows.select(
        "issue_id", "pairs", F.coalesce("same", "match").alias("earlier_issue_id"),
        F.when(same, F.col("pairs")).otherwise(F.coalesce("in_both", F.lit(0))).alias("shared"),
        F.when(same, 1.0).otherwise(F.coalesce("likeness", F.lit(0.0))).alias("similarity"))


# Independent DuckDB SQL over the raw tables: every issue against every other one.
LIKELY_DUPLICATES_SQL = """
WITH hits AS (
  SELECT DISTINCT i.issue_id, t.path, """ + PLATFORM_SQL.format(c="t.environment_misc") + """ AS platform
  FROM incidents i JOIN tests t ON t.id = i.test_id
),
foot AS (SELECT * FROM hits WHERE platform IS NOT NULL),
issue AS (
  SELECT f.issue_id, f.pairs, n.began
  FROM (SELECT issue_id, count(*) AS pairs FROM foot GROUP BY issue_id) f
  JOIN (SELECT issue_id, min(_timestamp) AS began FROM incidents GROUP BY issue_id) n ON n.issue_id = f.issue_id
),
both_hit AS (
  SELECT a.issue_id, b.issue_id AS other, count(*) AS shared
  FROM foot a JOIN foot b ON a.path = b.path AND a.platform = b.platform AND a.issue_id <> b.issue_id
  GROUP BY a.issue_id, b.issue_id
),
ranked AS (
  SELECT s.issue_id, s.other, s.shared, s.shared / (a.pairs + b.pairs - s.shared) AS similarity,
         row_number() OVER (PARTITION BY s.issue_id
                            ORDER BY s.shared / (a.pairs + b.pairs - s.shared) DESC, s.other) AS rn
  FROM both_hit s JOIN issue a ON a.issue_id = s.issue_id JOIN issue b ON b.issue_id = s.other
  WHERE b.began < a.began OR (b.began = a.began AND b.issue_id < a.issue_id)
)
SELECT i.issue_id, i.pairs, r.other AS earlier_issue_id, coalesce(r.shared, 0) AS shared,
       coalesce(r.similarity, 0) AS similarity
FROM issue i LEFT JOIN ranked r ON r.issue_id = i.issue_id AND r.rn = 1"""
