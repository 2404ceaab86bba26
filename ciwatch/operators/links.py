"""Links to the pages of issues, builds and tests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from ciwatch.options import RunOptions
from ciwatch.sources.results import ResultTables


def metrics_link(issue_id: Column, opts: RunOptions) -> Column:
    """The page with an issue's metrics."""
    return F.concat(F.lit(opts.metrics_link_base), issue_id)


def entity_links(tables: ResultTables, opts: RunOptions) -> DataFrame:
    """One row per kind and distinct id: its dashboard page and, for issues, its metrics page. Ids go in unchanged."""
    kinds = [("issue", tables.issues, opts.issue_link_base), ("build", tables.builds, opts.build_link_base), ("test", tables.tests, opts.test_link_base)]
    rows = []
    for kind, df, base in kinds:
        metrics = metrics_link(F.col("id"), opts) if kind == "issue" else F.lit(None).cast("string")
        rows.append(df.select("id").distinct().select(
            F.lit(kind).alias("kind"), "id", F.concat(F.lit(base), "id").alias("dashboard"), metrics.alias("metrics")))
    return reduce(DataFrame.unionByName, rows)


# Independent DuckDB SQL over the raw tables, stating what the job returns.
ENTITY_LINKS_SQL = """
SELECT DISTINCT 'issue' AS kind, id, 'https://dash.example.org/issue/' || id AS dashboard,
       'https://metrics.example.org/d/issue/issue?var-id=' || id AS metrics FROM issues
UNION ALL SELECT DISTINCT 'build', id, 'https://dash.example.org/build/' || id, NULL FROM builds
UNION ALL SELECT DISTINCT 'test', id, 'https://dash.example.org/test/' || id, NULL FROM tests"""
