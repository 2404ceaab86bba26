"""Checks on the raw results: repeats, dangling references, late and malformed rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from ciwatch.functions.json import platform_of
from ciwatch.operators.filters import non_empty
from ciwatch.sources.results import COPY_KEYS, ResultTables

LATE_AFTER_SECONDS = 12 * 3600


def _distinct(tables: ResultTables, name: str) -> DataFrame:
    return getattr(tables, name).dropDuplicates(list(COPY_KEYS[name]))


def _deduplicated(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One row per key (copies are identical) with ``_copies``, the number of repeats."""
    others = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies"),
                                 *[F.first(c).alias(c) for c in others])


def _known(ids: DataFrame, flag: str) -> DataFrame:
    return ids.distinct().withColumn(flag, F.lit(True))


def _problems(stats: DataFrame, relation: str) -> DataFrame:
    cols = [c for c in stats.columns]
    return stats.unpivot([], cols, "problem", "rows").select(
        F.lit(relation).alias("relation"), "problem", F.col("rows").cast("long").alias("rows"))


def data_quality_report(tables: ResultTables) -> DataFrame:
    """One row per relation and problem found, with the number of affected rows.

    Counts are over distinct rows, except ``repeated`` (rows minus distinct rows).
    Each relation is scanned once: copies are folded by key and every check
    of that relation is one conditional count of a single aggregate.
    """
    repeats = F.sum(F.col("_copies") - 1).alias("repeated")
    checkout_ids = _known(tables.checkouts.select(F.col("id").alias("checkout_id")), "_co")
    build_ids = _known(tables.builds.select(F.col("id").alias("build_id")), "_bu")
    test_ids = _known(tables.tests.select(F.col("id").alias("test_id")), "_te")
    issue_ids = _known(tables.issues.select(F.col("id").alias("issue_id")), "_is")
    versions = _known(tables.issues.select(F.col("id").alias("issue_id"), F.col("version").alias("issue_version")),
                      "_ve")

    checkouts = _deduplicated(tables.checkouts, COPY_KEYS["checkouts"]).agg(repeats)
    issues = _deduplicated(tables.issues, COPY_KEYS["issues"]).agg(repeats)
    builds = (_deduplicated(tables.builds, COPY_KEYS["builds"]).join(checkout_ids, "checkout_id", "left")
              .agg(repeats, F.count_if(F.col("_co").isNull()).alias("dangling_checkout")))
    late = (F.unix_micros("_timestamp") - F.unix_micros("start_time")) > LATE_AFTER_SECONDS * 1_000_000
    tests = (_deduplicated(tables.tests, COPY_KEYS["tests"]).join(build_ids, "build_id", "left")
             .agg(repeats, F.count_if(F.col("_bu").isNull()).alias("dangling_build"),
                  F.count_if(platform_of(F.col("environment_misc")).isNull()).alias("bad_platform"),
                  F.count_if(late).alias("late")))
    has_test, has_build = non_empty(F.col("test_id")), non_empty(F.col("build_id"))
    incidents = (_deduplicated(tables.incidents, COPY_KEYS["incidents"])
                 .join(test_ids, "test_id", "left").join(build_ids, "build_id", "left")
                 .join(issue_ids, "issue_id", "left").join(versions, ["issue_id", "issue_version"], "left")
                 .agg(repeats,
                      F.count_if((has_test & F.col("_te").isNull()) | (has_build & F.col("_bu").isNull()))
                      .alias("dangling_target"),
                      F.count_if(~has_test & ~has_build).alias("no_target"),
                      F.count_if(F.col("_is").isNull()).alias("unknown_issue"),
                      F.count_if(F.col("_is").isNotNull() & F.col("_ve").isNull()).alias("unknown_version")))
    parts = [_problems(checkouts, "checkouts"), _problems(builds, "builds"), _problems(tests, "tests"),
             _problems(incidents, "incidents"), _problems(issues, "issues")]
    return reduce(DataFrame.unionByName, parts).filter(F.col("rows") > 0)


def origin_scope_counts(tables: ResultTables) -> DataFrame:
    """Distinct rows per relation and submitting origin; NULL origin is its own row."""
    parts = [
        _distinct(tables, name).groupBy("origin").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("relation"), "origin", "rows")
        for name in ("checkouts", "tests", "incidents", "issues")
    ]
    return reduce(DataFrame.unionByName, parts)


# Independent DuckDB SQL over the raw tables, stating what each job returns.
ORIGIN_SCOPE_COUNTS_SQL = """
SELECT 'checkouts' AS relation, origin, count(*) AS rows FROM (SELECT DISTINCT * FROM checkouts) GROUP BY origin
UNION ALL SELECT 'tests', origin, count(*) FROM (SELECT DISTINCT * FROM tests) GROUP BY origin
UNION ALL SELECT 'incidents', origin, count(*) FROM (SELECT DISTINCT * FROM incidents) GROUP BY origin
UNION ALL SELECT 'issues', origin, count(*) FROM (SELECT DISTINCT * FROM issues) GROUP BY origin"""

DATA_QUALITY_REPORT_SQL = """
WITH t AS (SELECT DISTINCT * FROM tests), n AS (SELECT DISTINCT * FROM incidents), b AS (SELECT DISTINCT * FROM builds),
counts AS (
  SELECT 'checkouts' AS relation, 'repeated' AS problem, (SELECT count(*) FROM checkouts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM checkouts)) AS rows
  UNION ALL SELECT 'builds', 'repeated', (SELECT count(*) FROM builds) - (SELECT count(*) FROM b)
  UNION ALL SELECT 'tests', 'repeated', (SELECT count(*) FROM tests) - (SELECT count(*) FROM t)
  UNION ALL SELECT 'incidents', 'repeated', (SELECT count(*) FROM incidents) - (SELECT count(*) FROM n)
  UNION ALL SELECT 'issues', 'repeated', (SELECT count(*) FROM issues) - (SELECT count(*) FROM (SELECT DISTINCT * FROM issues))
  UNION ALL SELECT 'builds', 'dangling_checkout', (SELECT count(*) FROM b WHERE checkout_id NOT IN (SELECT id FROM checkouts))
  UNION ALL SELECT 'tests', 'dangling_build', (SELECT count(*) FROM t WHERE build_id NOT IN (SELECT id FROM builds))
  UNION ALL SELECT 'incidents', 'dangling_target', (SELECT count(*) FROM n
      WHERE (coalesce(test_id, '') <> '' AND test_id NOT IN (SELECT id FROM tests))
         OR (coalesce(build_id, '') <> '' AND build_id NOT IN (SELECT id FROM builds)))
  UNION ALL SELECT 'incidents', 'no_target', (SELECT count(*) FROM n WHERE coalesce(test_id, '') = '' AND coalesce(build_id, '') = '')
  UNION ALL SELECT 'incidents', 'unknown_issue', (SELECT count(*) FROM n WHERE issue_id NOT IN (SELECT id FROM issues))
  UNION ALL SELECT 'incidents', 'unknown_version', (SELECT count(*) FROM n WHERE issue_id IN (SELECT id FROM issues)
      AND (issue_id, issue_version) NOT IN (SELECT (id, version) FROM issues))
  UNION ALL SELECT 'tests', 'bad_platform', (SELECT count(*) FROM t WHERE NOT coalesce(json_valid(environment_misc), false)
      OR json_extract_string(environment_misc, '$.platform') IS NULL)
  UNION ALL SELECT 'tests', 'late', (SELECT count(*) FROM t WHERE _timestamp > start_time + INTERVAL 12 HOUR)
)
SELECT * FROM counts WHERE rows > 0"""
