"""Runs that change notification state: digests, receipts, and the complete scheduled run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from ciwatch.operators.issues import kinded_new_issues, new_issues
from ciwatch.operators.ledger import (
    LEDGER_COLUMNS, action_events, fold_ledger, found_events, ledger_events, new_ledger_entries, pending_issues, receipts,
    register_new_issues,
)
from ciwatch.operators.ranking import materialize
from ciwatch.operators.reports import render_digest
from ciwatch.options import RunOptions
from ciwatch.plans.branch_reports import branch_status_reports
from ciwatch.plans.issue_reports import (
    DIGEST_COLUMNS, boot_issue_reports, build_issue_reports, new_issue_digest,
)
from ciwatch.plans.outbox import addressed, digest_report
from ciwatch.sources.ledger_store import NotificationStore
from ciwatch.sources.results import ResultTables

# Up to this many chosen issues are named in the filter itself, which reaches the scan.
NAMED_ISSUES = 1000


def run_new_issue_digest(tables: ResultTables, recipients: DataFrame, opts: RunOptions, run_id: str, store: NotificationStore,
                         base_ledger: DataFrame | None = None, preview: bool = False) -> DataFrame:
    """Announce unseen new issues once: one digest in the outbox, found events in the ledger.

    The ledger is read without this run's own events, so a retry computes the same digest and
    replaces what the first attempt stored. The digest is written down before anything is
    stored, since storing changes its input.
    """
    digest = new_issue_digest(tables, store.ledger(base_ledger, exclude_run=run_id), opts)
    if preview:
        return digest.select(*DIGEST_COLUMNS)
    digest = materialize(digest)
    entries = new_ledger_entries(digest.withColumnRenamed("issue_id", "id"), opts)
    store.save(run_id, "new_issue_digest", found_events(entries, run_id, opts.as_of),
               addressed(digest_report(render_digest(digest, opts)), recipients, opts, run_id))
    return digest.select(*DIGEST_COLUMNS)


def run_apply_ledger_actions(ledger: DataFrame, actions: DataFrame, run_id: str, store: NotificationStore) -> DataFrame:
    """Store the actions on known issues as events and return the ledger with all stored actions applied.

    The ledger given is the one that counts: rows changed or removed there since an earlier run are
    changed or gone here too.
    """
    events = action_events(actions).join(ledger.select("issue_id"), "issue_id", "left_semi")
    store.save(run_id, "apply_ledger_actions", events)
    return fold_ledger(ledger_events(ledger).unionByName(store.events().filter(F.col("action") != "found")))


def run_register_new_issues(tables: ResultTables, ledger: DataFrame, opts: RunOptions, run_id: str,
                            store: NotificationStore, preview: bool = False) -> DataFrame:
    """The ledger with unseen new issues added, after storing a ``found`` event for each added one.

    Issues that other runs registered are in the ledger already.
    """
    stored = store.events(exclude_run=run_id).filter(F.col("action") == "found").join(ledger, "issue_id", "left_anti")
    known = materialize(ledger.select(*LEDGER_COLUMNS).unionByName(stored.select(*LEDGER_COLUMNS)))
    kinded = kinded_new_issues(new_issues(tables, opts))
    if preview:
        return register_new_issues(known, kinded, opts)
    registered = register_new_issues(known, materialize(kinded), opts)
    store.save(run_id, "register_new_issues", found_events(registered.filter("added"), run_id, opts.as_of))
    return registered


def store_receipts(ledger: DataFrame, actions: DataFrame, run_id: str, store: NotificationStore) -> None:
    """Add the delivery receipts of known issues to the ledger's events."""
    store.save(run_id, "mark_sent", receipts(action_events(actions)).join(ledger, "issue_id", "left_semi"))


def store_ignores(ledger: DataFrame, actions: DataFrame, run_id: str, store: NotificationStore) -> None:
    """Add the ignore requests for known issues to the ledger's events."""
    ignores = action_events(actions.filter(F.col("action") == "ignored"))
    store.save(run_id, "mark_ignored", ignores.join(ledger, "issue_id", "left_semi"))


def notification_run(tables: ResultTables, watchlist: DataFrame, recipients: DataFrame, ledger: DataFrame, actions: DataFrame,
                     opts: RunOptions, run_id: str, store: NotificationStore, preview: bool = False) -> DataFrame:
    """One complete scheduled run; returns the ledger as it stands afterwards.

    1. Delivery receipts and ignore requests are applied to the ledger.
    2. New issues it lacks are announced in one digest and registered.
    3. Every build issue still waiting gets a report, the ones just registered included.
    4. Every watched branch with a settled checkout gets a summary.

    All events and reports become valid together, so a run that fails halfway leaves nothing behind
    and a retry stores nothing twice. A report alone doesn't mark an issue as sent; only a
    receipt with a message id does, in a later run.
    """
    stored = store.ledger(ledger, exclude_run=run_id)
    taken = action_events(actions).join(stored.select("issue_id"), "issue_id", "left_semi")
    current = materialize(fold_ledger(ledger_events(stored).unionByName(taken)))
    digest = materialize(new_issue_digest(tables, current, opts))
    entries = new_ledger_entries(digest.withColumnRenamed("issue_id", "id"), opts)
    after = (current.select(*LEDGER_COLUMNS).withColumn("announced", F.lit(False))
             .unionByName(entries.select(*LEDGER_COLUMNS).withColumn("announced", F.lit(True))))

    waiting = pending_issues(after).filter(F.col("type") == "build").select("issue_id")
    reports = materialize(build_issue_reports(chosen_issues(tables, waiting), recipients, opts))
    result = materialize(after.join(reports.select("issue_id", F.lit(True).alias("reported")), "issue_id", "left")
                         .withColumn("reported", F.coalesce("reported", F.lit(False))))
    if preview:
        return result
    summaries = branch_status_reports(tables, watchlist, recipients, opts)
    rows = [digest_report(render_digest(digest, opts)),
            reports.select(F.lit("issue").alias("kind"), F.col("issue_id").alias("report_key"), "tree_name", "subject", "body"),
            summaries.select(F.lit("summary").alias("kind"), F.col("name").alias("report_key"), "tree_name", "subject", "body")]
    store.save(run_id, "notification_run", taken.unionByName(found_events(entries, run_id, opts.as_of)),
               addressed(reduce(DataFrame.unionByName, rows), recipients, opts, run_id))
    return result


def chosen_issues(tables: ResultTables, chosen: DataFrame) -> ResultTables:
    """The tables with only the chosen issues and their incidents.

    A few ids are put into the filter as values, so files without them aren't read; the number
    collected is bounded. More ids are joined.
    """
    ids = [row[0] for row in chosen.select("issue_id").distinct().limit(NAMED_ISSUES + 1).collect()]
    if len(ids) <= NAMED_ISSUES:
        only = lambda df, column: df.filter(F.col(column).isin(ids))
    else:
        only = lambda df, column: df.join(chosen.select(F.col("issue_id").alias(column)).distinct(), column, "left_semi")
    return ResultTables(checkouts=tables.checkouts, builds=tables.builds, tests=tables.tests,
                        incidents=only(tables.incidents, "issue_id"), issues=only(tables.issues, "id"))


def failed_deliveries(ledger: DataFrame, actions: DataFrame) -> DataFrame:
    """Issues whose report went out but left no message id, with the number of delivery attempts."""
    attempts = (actions.filter(F.col("action") == "sent").select("issue_id", "action_id").distinct()
                .groupBy("issue_id").agg(F.count(F.lit(1)).alias("attempts")))
    current = fold_ledger(ledger_events(ledger).unionByName(action_events(actions))).join(attempts, "issue_id", "left")
    tried = F.col("sent") | F.col("attempts").isNotNull()
    return current.filter(~F.col("ignore") & F.col("message_id").isNull() & tried).select(
        "issue_id", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"))


def resend_failed_reports(tables: ResultTables, ledger: DataFrame, actions: DataFrame, recipients: DataFrame, opts: RunOptions,
                          run_id: str, store: NotificationStore, preview: bool = False) -> DataFrame:
    """Reports again for just the issues whose delivery failed; the ledger stays as it is until a receipt comes."""
    failed = materialize(failed_deliveries(ledger, actions))
    chosen = chosen_issues(tables, failed)
    columns = ["issue_id", "version", "tree_name", "git_repository_branch", "item_count", "recipients", "subject", "body"]
    kind = lambda reports, name, items: reports.withColumnRenamed(items, "item_count").select(F.lit(name).alias("kind"), *columns)
    reports = kind(build_issue_reports(chosen, recipients, opts), "build", "variant_count").unionByName(
        kind(boot_issue_reports(chosen, recipients, opts), "boot", "platform_count"))
    reports = materialize(reports.join(failed, "issue_id").select(
        "issue_id", "kind", "version", "tree_name", "git_repository_branch", F.col("item_count").cast("long").alias("item_count"), "attempts",
        "recipients", "subject", "body"))
    if not preview:
        rows = reports.select(F.lit("issue").alias("kind"), F.col("issue_id").alias("report_key"), "tree_name", "subject", "body")
        store.save(run_id, "resend_failed_reports", reports=addressed(rows, recipients, opts, run_id))
    return reports
