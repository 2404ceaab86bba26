"""Reports of a run, addressed and put into the outbox."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from ciwatch.operators.ranking import materialize
from ciwatch.operators.reports import render_digest
from ciwatch.operators.routing import route_reports
from ciwatch.options import RunOptions
from ciwatch.plans.branch_reports import branch_status_reports
from ciwatch.plans.issue_reports import new_issue_digest, pending_issue_reports
from ciwatch.sources.ledger_store import OUTBOX_COLUMNS, NotificationStore
from ciwatch.sources.results import ResultTables


def digest_report(message: DataFrame) -> DataFrame:
    """The digest message, if there is one, as a report of its run."""
    return message.select(F.lit("digest").alias("kind"), F.lit("digest").alias("report_key"),
                          F.lit(None).cast("string").alias("tree_name"), "subject", "body")


def addressed(reports: DataFrame, recipients: DataFrame, opts: RunOptions, run_id: str) -> DataFrame:
    """Reports (``kind``, ``report_key``, ``tree_name``, ``subject``, ``body``) as outbox rows of the run."""
    return route_reports(reports, recipients, opts).withColumn("run_id", F.lit(run_id)).select(*OUTBOX_COLUMNS)


def outbox_rows(tables: ResultTables, watchlist: DataFrame, recipients: DataFrame, ledger: DataFrame,
                opts: RunOptions, run_id: str) -> DataFrame:
    """All reports of one run: the digest (if any), pending issue reports, branch summaries."""
    digest = digest_report(render_digest(new_issue_digest(tables, ledger, opts), opts))
    issues = pending_issue_reports(tables, ledger, recipients, opts).select(
        F.lit("issue").alias("kind"), F.col("issue_id").alias("report_key"), "tree_name", "subject", "body")
    summaries = branch_status_reports(tables, watchlist, recipients, opts).select(
        F.lit("summary").alias("kind"), F.col("name").alias("report_key"), "tree_name", "subject", "body")
    return addressed(reduce(DataFrame.unionByName, [digest, issues, summaries]), recipients, opts, run_id)


def run_outbox(tables: ResultTables, watchlist: DataFrame, recipients: DataFrame, ledger: DataFrame, opts: RunOptions,
               run_id: str, store: NotificationStore, preview: bool = False) -> DataFrame:
    """Store every report of the run and return them; a preview stores nothing."""
    rows = outbox_rows(tables, watchlist, recipients, ledger, opts, run_id)
    if preview:
        return rows
    rows = materialize(rows)
    store.save(run_id, "write_outbox", reports=rows)
    return rows


def publish_reports(reports: DataFrame, job: str, kind: str, key_col: str, recipients: DataFrame, opts: RunOptions,
                    run_id: str, store: NotificationStore) -> None:
    """Address one kind of report (rows with ``tree_name``, ``subject``, ``body``) and store one outbox row for each."""
    rows = reports.select(F.lit(kind).alias("kind"), F.col(key_col).alias("report_key"), "tree_name", "subject", "body")
    store.save(run_id, job, reports=addressed(rows, recipients, opts, run_id))
