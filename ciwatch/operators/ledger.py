"""Notification state as an append-only event table and its folded current view.

Plain Parquet has no in-place update, so every change to the ledger is an
event row: ``found`` (an issue was registered, carrying its stored flags),
``sent`` (a delivery receipt) or ``ignored``. The current ledger is a fold of
the events that gives the same rows whatever their order or repetition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

from ciwatch.operators.ranking import first_per_key
from ciwatch.options import RunOptions

EVENT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("event_id", T.StringType()),
    T.StructField("issue_id", T.StringType()), T.StructField("action", T.StringType()),
    T.StructField("event_time", T.TimestampType()), T.StructField("comment", T.StringType()),
    T.StructField("type", T.StringType()), T.StructField("first_seen", T.TimestampType()),
    T.StructField("dashboard", T.StringType()), T.StructField("sent", T.BooleanType()),
    T.StructField("ignore", T.BooleanType()), T.StructField("message_id", T.StringType()),
])
EVENT_COLUMNS = EVENT_SCHEMA.fieldNames()

LEDGER_COLUMNS = ["issue_id", "comment", "type", "first_seen", "dashboard", "sent", "ignore", "message_id"]


def _null(name: str, dtype: str = "string"):
    return F.lit(None).cast(dtype).alias(name)


def pending_issues(ledger: DataFrame) -> DataFrame:
    """Entries neither sent nor ignored; a missing flag counts as false."""
    return ledger.filter(~F.coalesce("sent", F.lit(False)) & ~F.coalesce("ignore", F.lit(False)))


def ledger_events(ledger: DataFrame, run_id: str = "import") -> DataFrame:
    """Stored ledger rows as ``found`` events carrying their flags and message id."""
    return ledger.select(
        F.lit(run_id).alias("run_id"), F.concat(F.lit("found:"), "issue_id").alias("event_id"),
        "issue_id", F.lit("found").alias("action"), F.col("first_seen").alias("event_time"),
        "comment", "type", "first_seen", "dashboard",
        F.coalesce("sent", F.lit(False)).alias("sent"), F.coalesce("ignore", F.lit(False)).alias("ignore"),
        "message_id",
    )


def action_events(actions: DataFrame) -> DataFrame:
    """Delivery receipts and ignore requests as events; repeated rows act once."""
    return actions.dropDuplicates(["action_id"]).select(
        "run_id", F.col("action_id").alias("event_id"), "issue_id", "action",
        F.col("action_time").alias("event_time"), _null("comment"), _null("type"),
        _null("first_seen", "timestamp"), _null("dashboard"),
        (F.col("action") == "sent").alias("sent"), (F.col("action") == "ignored").alias("ignore"),
        "message_id",
    )


def receipts(events: DataFrame) -> DataFrame:
    """Sent events that carry a message id; a receipt without one changes nothing."""
    return events.filter((F.col("action") == "sent") & F.col("message_id").isNotNull())


def fold_ledger(events: DataFrame) -> DataFrame:
    """The current ledger: one row per registered issue.

    ``sent`` and ``ignore`` are never NULL; ``message_id`` is the latest receipt's
    (by time, ties to the larger event id), else the registered one. Events for
    ids that were never registered add nothing.
    """
    found = first_per_key(events.filter(F.col("action") == "found"), ["issue_id"],
                          [F.asc("event_time"), F.asc("event_id")])
    rec = receipts(events)
    latest = first_per_key(rec, ["issue_id"], [F.desc("event_time"), F.desc("event_id")]).select(
        "issue_id", F.col("message_id").alias("_receipt_msg"), F.lit(True).alias("_received"))
    ignored = (events.filter(F.col("action") == "ignored").select("issue_id").distinct()
               .withColumn("_ignored", F.lit(True)))
    return (found.join(latest, "issue_id", "left").join(ignored, "issue_id", "left")
            .select("issue_id", "comment", "type", "first_seen", "dashboard",
                    (F.coalesce("sent", F.lit(False)) | F.coalesce("_received", F.lit(False))).alias("sent"),
                    (F.coalesce("ignore", F.lit(False)) | F.coalesce("_ignored", F.lit(False))).alias("ignore"),
                    F.coalesce("_receipt_msg", "message_id").alias("message_id")))


def apply_ledger_actions(ledger: DataFrame, actions: DataFrame) -> DataFrame:
    """The ledger after applying receipts and ignore requests."""
    return fold_ledger(ledger_events(ledger).unionByName(action_events(actions)))


def mark_sent(ledger: DataFrame, actions: DataFrame) -> DataFrame:
    """Receipts per known issue: the latest message id and the number of receipts."""
    rec = receipts(action_events(actions)).join(ledger.select("issue_id"), "issue_id", "left_semi")
    latest = first_per_key(rec, ["issue_id"], [F.desc("event_time"), F.desc("event_id")]).select(
        "issue_id", "message_id")
    counts = rec.groupBy("issue_id").agg(F.count(F.lit(1)).alias("receipts"))
    return latest.join(counts, "issue_id")


def mark_ignored(ledger: DataFrame, actions: DataFrame) -> DataFrame:
    """Ignore requests per known issue, with the first request time."""
    return (actions.filter(F.col("action") == "ignored").join(ledger.select("issue_id"), "issue_id", "left_semi")
            .groupBy("issue_id").agg(F.min("action_time").alias("first_ignored")))


def new_ledger_entries(kinded: DataFrame, opts: RunOptions) -> DataFrame:
    """Ledger rows for newly found issues: unsent, not ignored, no message id."""
    return kinded.select(
        F.col("id").alias("issue_id"), "comment", "type", "first_seen",
        F.concat(F.lit(opts.issue_link_base), "id").alias("dashboard"),
        F.lit(False).alias("sent"), F.lit(False).alias("ignore"), _null("message_id"),
    )


def register_new_issues(ledger: DataFrame, kinded: DataFrame, opts: RunOptions) -> DataFrame:
    """The ledger with every unseen new issue added; ``added`` marks the new rows.

    Existing rows stay exactly as stored. Registering the same input again adds
    nothing, since the added ids are then in the ledger.
    """
    fresh = new_ledger_entries(kinded, opts).join(ledger.select("issue_id"), "issue_id", "left_anti")
    return (ledger.select(*LEDGER_COLUMNS).withColumn("added", F.lit(False))
            .unionByName(fresh.withColumn("added", F.lit(True))))


def found_events(entries: DataFrame, run_id: str, event_time) -> DataFrame:
    """``found`` events for newly registered ledger entries."""
    return entries.select(
        F.lit(run_id).alias("run_id"), F.concat(F.lit("found:"), "issue_id").alias("event_id"),
        "issue_id", F.lit("found").alias("action"), F.lit(event_time).cast("timestamp").alias("event_time"),
        "comment", "type", "first_seen", "dashboard", "sent", "ignore", "message_id",
    )


# Independent DuckDB SQL over the raw tables, stating what each job returns.
PENDING_ISSUES_SQL = """
SELECT * FROM ledger WHERE NOT coalesce(sent, false) AND NOT coalesce("ignore", false)"""

MARK_SENT_SQL = """
WITH r AS (SELECT DISTINCT a.* FROM ledger_actions a JOIN ledger l ON l.issue_id = a.issue_id
           WHERE a.action = 'sent' AND a.message_id IS NOT NULL)
SELECT issue_id, arg_max(message_id, (action_time, action_id)) AS message_id, count(DISTINCT action_id) AS receipts
FROM r GROUP BY issue_id"""

MARK_IGNORED_SQL = """
SELECT a.issue_id, min(a.action_time) AS first_ignored
FROM ledger_actions a JOIN ledger l ON l.issue_id = a.issue_id WHERE a.action = 'ignored' GROUP BY a.issue_id"""

LEDGER_CURRENT_VIEW_SQL = """
WITH r AS (SELECT issue_id, arg_max(message_id, (action_time, action_id)) AS msg FROM ledger_actions
           WHERE action = 'sent' AND message_id IS NOT NULL GROUP BY issue_id),
     i AS (SELECT DISTINCT issue_id FROM ledger_actions WHERE action = 'ignored')
SELECT l.issue_id, l.comment, l.type, l.first_seen, l.dashboard,
       coalesce(l.sent, false) OR r.issue_id IS NOT NULL AS sent,
       coalesce(l."ignore", false) OR i.issue_id IS NOT NULL AS "ignore",
       coalesce(r.msg, l.message_id) AS message_id
FROM ledger l LEFT JOIN r ON r.issue_id = l.issue_id LEFT JOIN i ON i.issue_id = l.issue_id"""
