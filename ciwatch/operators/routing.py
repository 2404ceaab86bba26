"""Addressing of reports: to, cc and reply-to from kind, tree and run options."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ciwatch.functions.text import join_list
from ciwatch.options import RunOptions


def route_reports(reports: DataFrame, recipients: DataFrame, opts: RunOptions) -> DataFrame:
    """Add ``to``, ``cc`` and ``reply_to`` to rows of (report_key, kind, tree_name).

    In list mode the list replaces ``to`` and receives replies. ``cc`` lists, in
    order, the regression list (list mode, for issue reports or regression
    trees), the caller's cc and the subscribers of the report's tree. Nothing is
    deduplicated; an empty cc is NULL. A digest has no tree, hence no subscribers.
    """
    subs = recipients.select("tree_name", F.col("addresses").alias("_subs"))
    j = reports.join(subs, "tree_name", "left")
    empty = F.array().cast("array<string>")
    regression = F.lit(opts.list_mode) & (
        (F.col("kind") == "issue") | F.coalesce(F.col("tree_name").isin(list(opts.regression_trees)), F.lit(False)))
    reg_part = F.when(regression, F.array(F.lit(opts.regression_list))).otherwise(empty)
    caller = F.array(*[F.lit(a) for a in opts.caller_cc]) if opts.caller_cc else empty
    subs_part = F.coalesce(F.col("_subs"), empty) if opts.notify_subscribers else empty
    cc = F.concat(reg_part, caller, subs_part)
    return j.select(
        *[c for c in reports.columns],
        F.lit(opts.list_address if opts.list_mode else opts.to_address).alias("to"),
        join_list(cc, ", ").alias("cc"),
        (F.lit(opts.list_address) if opts.list_mode else F.lit(None).cast("string")).alias("reply_to"),
    )
