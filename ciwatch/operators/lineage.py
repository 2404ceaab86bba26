"""Joins from a test or an incident back to its build and checkout.

Tests and incidents may arrive more than once as exact copies. Copies share
their join key, so removing them right after the join that shuffles on that key
(``build_id`` for tests, ``test_id``/``build_id`` for incidents) needs no extra
exchange: the partitioning already groups every copy together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ciwatch.functions.json import platform_of


def tests_view(tests: DataFrame) -> DataFrame:
    """Test columns under run names, with the platform extracted once."""
    return tests.select(
        F.col("id").alias("test_id"), F.col("_timestamp").alias("test_timestamp"),
        "start_time", "origin", "path", "status",
        platform_of(F.col("environment_misc")).alias("platform"),
        "environment_compatible", "build_id",
    )


def builds_view(builds: DataFrame) -> DataFrame:
    return builds.select(
        F.col("id").alias("build_id"), "checkout_id",
        F.col("_timestamp").alias("build_timestamp"), F.col("start_time").alias("build_start_time"),
        "config_name", "architecture", "compiler",
    )


def checkouts_view(checkouts: DataFrame, *extra: str) -> DataFrame:
    return checkouts.select(
        F.col("id").alias("checkout_id"), F.col("_timestamp").alias("checkout_timestamp"),
        F.col("origin").alias("checkout_origin"), "tree_name", "git_repository_url",
        "git_repository_branch", "git_commit_hash", "git_commit_name", *extra,
    )


TEST_RUN_COLUMNS = [
    "test_id", "test_timestamp", "start_time", "origin", "path", "status", "platform",
    "build_id", "build_timestamp", "build_start_time", "config_name", "architecture", "compiler",
    "checkout_id", "checkout_timestamp", "checkout_origin", "tree_name", "git_repository_url",
    "git_repository_branch", "git_commit_hash",
]


def test_runs(tests: DataFrame, builds: DataFrame, checkouts: DataFrame, *extra: str) -> DataFrame:
    """Every distinct test with its build and checkout; tests without both are absent.

    ``extra`` names further columns to take over from ``checkouts``.

    Filter ``tests`` before calling: predicates then reach the Parquet scan and
    the joins see only the runs a job needs.
    """
    runs = (tests_view(tests).join(builds_view(builds), "build_id")
            .dropDuplicates(["build_id", "test_id"]))
    return runs.join(checkouts_view(checkouts, *extra), "checkout_id")


def test_runs_table(tests: DataFrame, builds: DataFrame, checkouts: DataFrame) -> DataFrame:
    """The flat run view with its published columns."""
    return test_runs(tests, builds, checkouts).select(*TEST_RUN_COLUMNS)


LINEAGE_COLUMNS = [
    "incident_id", "kind", "issue_id", "issue_version", "incident_timestamp", "origin",
    "build_id", "test_id", "test_path", "checkout_id", "tree_name", "git_repository_url",
    "git_repository_branch", "git_commit_hash",
]


def incident_lineage(incidents: DataFrame, tests: DataFrame, builds: DataFrame,
                     checkouts: DataFrame) -> DataFrame:
    """Incidents joined to their build or test and checkout, one row per incident and kind.

    Kind ``build``: the incident's build and its checkout exist. Kind ``test``: the
    incident's test, that test's build and its checkout exist; ``build_id`` stays
    the incident's own. Besides the published columns the rows carry
    ``git_commit_name``, ``checkout_timestamp``, ``checkout_origin``, the test's
    ``platform`` and timestamp and, for build rows, the build's ``config_name``.
    """
    inc = incidents.select(
        F.col("id").alias("incident_id"), "issue_id", "issue_version",
        F.col("_timestamp").alias("incident_timestamp"), "origin", "build_id", "test_id",
    )
    co = checkouts_view(checkouts)
    bv = builds_view(builds)

    build_rows = (
        inc.filter(F.col("build_id") != "")
        .join(bv.select("build_id", "checkout_id", "config_name"), "build_id")
        .dropDuplicates(["build_id", "incident_id"])
        .join(co, "checkout_id")
        .select(
            "incident_id", F.lit("build").alias("kind"), "issue_id", "issue_version",
            "incident_timestamp", "origin", "build_id", "test_id",
            F.lit(None).cast("string").alias("test_path"), "checkout_id", "tree_name",
            "git_repository_url", "git_repository_branch", "git_commit_hash", "git_commit_name",
            "checkout_timestamp", "checkout_origin", F.lit(None).cast("string").alias("platform"),
            F.lit(None).cast("timestamp").alias("test_timestamp"), "config_name",
        )
    )
    tv = tests_view(tests).select(
        "test_id", F.col("path").alias("test_path"), "platform", "test_timestamp",
        F.col("build_id").alias("run_build_id"),
    )
    test_rows = (
        inc.filter(F.col("test_id") != "")
        .join(tv, "test_id")
        .dropDuplicates(["test_id", "incident_id"])
        .join(bv.select(F.col("build_id").alias("run_build_id"), "checkout_id"), "run_build_id")
        .join(co, "checkout_id")
        .select(
            "incident_id", F.lit("test").alias("kind"), "issue_id", "issue_version",
            "incident_timestamp", "origin", "build_id", "test_id", "test_path", "checkout_id",
            "tree_name", "git_repository_url", "git_repository_branch", "git_commit_hash",
            "git_commit_name", "checkout_timestamp", "checkout_origin", "platform",
            "test_timestamp", F.lit(None).cast("string").alias("config_name"),
        )
    )
    return build_rows.unionByName(test_rows)


def incident_lineage_table(incidents: DataFrame, tests: DataFrame, builds: DataFrame,
                           checkouts: DataFrame) -> DataFrame:
    return incident_lineage(incidents, tests, builds, checkouts).select(*LINEAGE_COLUMNS)


# Independent DuckDB SQL over the raw tables, stating what each job returns.
PLATFORM_SQL = ("CASE WHEN json_valid({c}) THEN json_extract_string({c}, '$.platform') END")

RUNS_CTE_SQL = """
runs AS (
  SELECT t.id AS test_id, t._timestamp AS test_timestamp, t.start_time, t.origin, t.path, t.status,
         """ + PLATFORM_SQL.format(c="t.environment_misc") + """ AS platform, t.environment_compatible,
         b.id AS build_id, b._timestamp AS build_timestamp, b.start_time AS build_start_time,
         b.config_name, b.architecture, b.compiler,
         c.id AS checkout_id, c._timestamp AS checkout_timestamp, c.origin AS checkout_origin, c.tree_name,
         c.git_repository_url, c.git_repository_branch, c.git_commit_hash, c.git_commit_name
  FROM (SELECT DISTINCT * FROM tests) t
  JOIN builds b ON b.id = t.build_id
  JOIN checkouts c ON c.id = b.checkout_id
)"""

LINEAGE_CTE_SQL = """
inc AS (SELECT DISTINCT * FROM incidents),
lineage AS (
  SELECT i.id AS incident_id, 'build' AS kind, i.issue_id, i.issue_version, i._timestamp AS incident_timestamp,
         i.origin, i.build_id, i.test_id, NULL::VARCHAR AS test_path, c.id AS checkout_id, c.tree_name,
         c.git_repository_url, c.git_repository_branch, c.git_commit_hash, c.git_commit_name,
         c._timestamp AS checkout_timestamp, NULL::VARCHAR AS platform, b.config_name
  FROM inc i JOIN builds b ON b.id = i.build_id JOIN checkouts c ON c.id = b.checkout_id
  UNION ALL
  SELECT i.id, 'test', i.issue_id, i.issue_version, i._timestamp, i.origin, i.build_id, i.test_id, t.path,
         c.id, c.tree_name, c.git_repository_url, c.git_repository_branch, c.git_commit_hash,
         c.git_commit_name, c._timestamp, """ + PLATFORM_SQL.format(c="t.environment_misc") + """, NULL::VARCHAR
  FROM inc i
  JOIN (SELECT DISTINCT id, build_id, path, environment_misc FROM tests) t ON t.id = i.test_id
  JOIN builds b ON b.id = t.build_id JOIN checkouts c ON c.id = b.checkout_id
)"""

TEST_RUNS_SQL = "WITH " + RUNS_CTE_SQL + """
SELECT test_id, test_timestamp, start_time, origin, path, status, platform, build_id, build_timestamp,
       build_start_time, config_name, architecture, compiler, checkout_id, checkout_timestamp,
       checkout_origin, tree_name, git_repository_url, git_repository_branch, git_commit_hash
FROM runs"""

INCIDENT_LINEAGE_SQL = "WITH " + LINEAGE_CTE_SQL + """
SELECT incident_id, kind, issue_id, issue_version, incident_timestamp, origin, build_id, test_id, test_path,
       checkout_id, tree_name, git_repository_url, git_repository_branch, git_commit_hash
FROM lineage"""

BRANCH_KEYS = ["git_repository_url", "git_repository_branch"]


def runs_on_branches(tests: DataFrame, builds: DataFrame, checkouts: DataFrame, branches: DataFrame, *extra: str) -> DataFrame:
    """``test_runs`` restricted to checkouts of the given (url, branch) pairs.

    The restriction is applied to checkouts first and carried to builds by a
    semi join, so the tests table meets only the builds of those branches;
    when that build set is small the join streams tests past a broadcast table
    instead of shuffling them.
    """
    keys = branches.select(*BRANCH_KEYS).distinct()
    co = checkouts.join(keys, BRANCH_KEYS, "left_semi")
    bu = builds.join(co.select(F.col("id").alias("checkout_id")), "checkout_id", "left_semi")
    return test_runs(tests, bu, co, *extra)
