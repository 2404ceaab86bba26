"""What each checkout broke and repaired, compared with the earlier checkouts of its branch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ciwatch.functions.text import format_instant, or_unknown
from ciwatch.operators.filters import hardware_filter
from ciwatch.operators.lineage import RUNS_CTE_SQL, test_runs
from ciwatch.operators.ranking import newest_first_key
from ciwatch.operators.reports import FOOTER
from ciwatch.options import RunOptions
from ciwatch.plans.issue_reports import subscriber_text
from ciwatch.sources.results import ResultTables

PLACE = ["platform", "config_name", "path"]
CHECKOUT = ["checkout_id", "checkout_timestamp", "tree_name", "git_repository_url", "git_repository_branch", "git_commit_hash"]
# A place's earlier and present result, and the count that it belongs to.
CHANGES = {"broken": ("PASS", "FAIL"), "still_failing": ("FAIL", "FAIL"), "first_seen": (None, "FAIL"), "repaired": ("FAIL", "PASS")}


def checkout_reports(tables: ResultTables, recipients: DataFrame, opts: RunOptions) -> DataFrame:
    """One report per checkout with results: its passes and fails, and how they differ from before.

    A place is a test on a platform and configuration. A checkout's result there is its newest run; the earlier
    result comes from the branch's newest earlier checkout that ran there, however long ago. The text
    names every place that the checkout broke or repaired.
    """
    runs = test_runs(tables.tests.filter((F.col("origin") == opts.origin) & F.col("status").isin("PASS", "FAIL")), tables.builds,
                     tables.checkouts.filter(F.col("origin") == opts.origin))
    runs = hardware_filter(runs, "platform", opts.excluded_platforms)
    results = runs.groupBy(*CHECKOUT, *PLACE).agg(
        F.min_by("status", newest_first_key(F.col("start_time"), F.col("test_id"))).alias("status"))
    history = Window.partitionBy("git_repository_url", "git_repository_branch", *PLACE).orderBy("checkout_timestamp", "checkout_id")
    results = results.withColumn("earlier", F.lag("status").over(history))

    is_change = lambda name: F.col("earlier").eqNullSafe(F.lit(CHANGES[name][0])) & (F.col("status") == CHANGES[name][1])
    place = F.concat(F.lit("- "), F.col("path"), F.lit(" on "), F.col("platform"), F.lit(" ["), or_unknown(F.col("config_name")), F.lit("]"))
    listed = lambda name: F.array_join(F.sort_array(F.collect_list(F.when(is_change(name), place))), "\n").alias(f"{name}_places")
    counted = results.groupBy(*CHECKOUT).agg(
        F.count_if(F.col("status") == "PASS").alias("passes"), F.count_if(F.col("status") == "FAIL").alias("fails"),
        *[F.count_if(is_change(name)).alias(name) for name in CHANGES], listed("broken"), listed("repaired"))

    section = lambda title, name: F.concat(F.lit(f"## {title}\n"), F.when(F.col(name) > 0, F.col(f"{name}_places")).otherwise("None."))
    branch = F.concat(or_unknown(F.col("tree_name")), F.lit("/"), F.col("git_repository_branch"))
    number = lambda name: F.col(name).cast("string")
    body = F.concat_ws(
        "\n", F.concat(F.lit("Revision "), or_unknown(F.col("git_commit_hash")), F.lit(" of "), F.col("git_repository_url"),
                       F.lit(", checked out at "), format_instant(F.col("checkout_timestamp")), F.lit(".")),
        F.concat(number("passes"), F.lit(" tests passed and "), number("fails"), F.lit(" failed; of these, "), number("still_failing"),
                 F.lit(" failed before and "), number("first_seen"), F.lit(" had not run before.")),
        F.lit(""), section("Broken", "broken"), F.lit(""), section("Repaired", "repaired"), F.lit(""), F.lit(FOOTER))
    subject = F.concat(F.lit("[CI] "), branch, F.lit(": "), number("broken"), F.lit(" broken, "), number("repaired"),
                       F.lit(" repaired at "), or_unknown(F.col("git_commit_hash")))
    return counted.join(subscriber_text(recipients), "tree_name", "left").select(
        *CHECKOUT, "passes", "fails", *CHANGES, "recipients", subject.alias("subject"), body.alias("body"))


# Independent DuckDB SQL over the raw tables, stating the reports' figures (their text is left out).
CHECKOUT_CHANGES_SQL = "WITH " + RUNS_CTE_SQL + """,
results AS (
  SELECT * FROM runs
  WHERE origin = 'ci' AND checkout_origin = 'ci' AND status IN ('PASS', 'FAIL') AND platform <> 'kubernetes'
  QUALIFY row_number() OVER (PARTITION BY checkout_id, platform, config_name, path ORDER BY start_time DESC NULLS LAST, test_id) = 1
),
paired AS (
  SELECT r.*, (SELECT arg_max(e.status, (e.checkout_timestamp, e.checkout_id)) FROM results e
               WHERE e.git_repository_url = r.git_repository_url AND e.git_repository_branch = r.git_repository_branch
                 AND e.platform = r.platform AND e.path = r.path AND e.config_name IS NOT DISTINCT FROM r.config_name
                 AND (e.checkout_timestamp, e.checkout_id) < (r.checkout_timestamp, r.checkout_id)) AS earlier
  FROM results r
)
SELECT p.checkout_id, p.checkout_timestamp, p.tree_name, p.git_repository_url, p.git_repository_branch, p.git_commit_hash,
       count(*) FILTER (WHERE status = 'PASS') AS passes, count(*) FILTER (WHERE status = 'FAIL') AS fails,
       count(*) FILTER (WHERE status = 'FAIL' AND earlier = 'PASS') AS broken,
       count(*) FILTER (WHERE status = 'FAIL' AND earlier = 'FAIL') AS still_failing,
       count(*) FILTER (WHERE status = 'FAIL' AND earlier IS NULL) AS first_seen,
       count(*) FILTER (WHERE status = 'PASS' AND earlier = 'FAIL') AS repaired,
       CASE WHEN len(any_value(a.addresses)) > 0 THEN array_to_string(any_value(a.addresses), ', ') END AS recipients
FROM paired p LEFT JOIN recipients a ON a.tree_name = p.tree_name
GROUP BY p.checkout_id, p.checkout_timestamp, p.tree_name, p.git_repository_url, p.git_repository_branch, p.git_commit_hash"""
