"""Report text as grouped aggregations: one row per report with subject and body.

Each report is assembled from per-row text blocks built with column
expressions; blocks are collected per report (variants of one issue, platforms
of one issue, changed series of one branch) and joined in a fixed order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ciwatch.functions.json import log_excerpt
from ciwatch.functions.status import FIXED, REGRESSION, UNSTABLE
from ciwatch.functions.text import comment_snippet, format_instant, format_minute, join_list, or_unknown
from ciwatch.operators.links import metrics_link
from ciwatch.operators.ranking import newest_first_key
from ciwatch.options import RunOptions

FOOTER = "Made by ciwatch from stored test results. A value that the results lack reads 'unknown'."
LEGEND = "A history runs from the oldest result to the newest: P passed, F failed, ? ended in another way."


def _lines(*parts: Column) -> Column:
    return F.concat_ws("\n", *parts)


def _ordered_text(blocks: Column, sep: str = "\n") -> Column:
    """Join the ``text`` field of a sorted array of structs."""
    return F.array_join(F.transform(F.sort_array(blocks), lambda b: b["text"]), sep)


def _fact(label: str, *value: Column) -> Column:
    """One labelled line of a report."""
    return F.concat(F.lit(f"{label}: "), *value)


def _place() -> Column:
    return F.concat(or_unknown(F.col("tree_name")), F.lit(", branch "), or_unknown(F.col("git_repository_branch")))


def issue_header(kind_text: str, opts: RunOptions) -> Column:
    """What is known about the issue itself: id and kind, comment, first occurrence, link and log excerpt."""
    excerpt = log_excerpt(F.col("misc"))
    return _lines(
        F.concat(F.col("id"), F.lit(f" is a {kind_text}.")),
        _fact("Comment", or_unknown(F.col("comment"))), _fact("First hit", _place()),
        _fact("Revision", or_unknown(F.col("git_commit_hash")), F.lit(" of "), or_unknown(F.col("git_repository_url"))),
        _fact("All occurrences", F.lit(opts.issue_link_base), F.col("id")),
        F.when(excerpt.isNotNull(), F.concat(F.lit("\nFrom the log:\n"), excerpt)))


def issue_trailer(opts: RunOptions) -> Column:
    return _lines(F.lit(""), F.concat(F.lit("Quote "), F.col("id"), F.lit(f" when you write to {opts.sender} about it.")),
                  F.lit(FOOTER))


def variant_blocks(variants: DataFrame, opts: RunOptions) -> DataFrame:
    """Per issue: the number of affected build variants and their text blocks, in order."""
    text = F.concat(or_unknown(F.col("architecture")), F.lit(", "), or_unknown(F.col("compiler")), F.lit(", "),
                    or_unknown(F.col("config_name")), F.lit(f"\n  {opts.build_link_base}"), F.col("build_id"))
    return variants.groupBy("issue_id").agg(
        F.count(F.lit(1)).alias("variant_count"),
        _ordered_text(F.collect_list(F.struct("config_name", "architecture", "compiler",
                                              "build_id", text.alias("text")))).alias("variant_text"))


def build_issue_body(opts: RunOptions) -> Column:
    return _lines(issue_header("build issue", opts), F.lit(""),
                  F.concat(F.lit("Builds hit, the newest of each kind ("), F.col("variant_count").cast("string"), F.lit(")")), F.col("variant_text"),
                  issue_trailer(opts))


def issue_subject(kind_text: str) -> Column:
    return F.concat(F.lit("[CI] "), or_unknown(F.col("tree_name")), F.lit("/"),
                    or_unknown(F.col("git_repository_branch")), F.lit(f": new {kind_text}: "),
                    F.coalesce(comment_snippet(F.col("comment")), F.lit("unknown")))


def platform_blocks(platforms: DataFrame, opts: RunOptions) -> DataFrame:
    """Per issue: platform count, incident total, platforms never passed, text blocks."""
    compat = join_list(F.col("environment_compatible"), " | ")
    last_pass = F.when(
        F.col("last_pass_id").isNotNull(),
        F.concat(F.lit("  Passed last at "), F.coalesce(format_minute(F.col("last_pass")), F.lit("unknown")),
                 F.lit(" with revision "), or_unknown(F.col("last_pass_commit")), F.lit(f", {opts.test_link_base}"),
                 F.col("last_pass_id"))
    ).otherwise(F.lit("  Earlier pass: none found"))
    text = _lines(
        F.concat(F.col("platform"), F.lit(" failed "), F.col("platform_count").cast("string"), F.lit(" times from "),
                 format_minute(F.col("oldest_timestamp")), F.lit(" in "), or_unknown(F.col("path"))),
        F.concat(F.lit(f"  Newest failure {opts.test_link_base}"), F.col("test_id")),
        F.when(compat.isNotNull(), F.concat(F.lit("  Hardware "), compat)),
        last_pass,
    )
    return platforms.groupBy("issue_id").agg(
        F.count(F.lit(1)).alias("platform_count"),
        F.sum("platform_count").alias("incident_total"),
        F.count_if(F.col("last_pass_id").isNull()).alias("never_passed"),
        _ordered_text(F.collect_list(F.struct("platform", text.alias("text"))), "\n\n").alias("platform_text"))


def boot_issue_body(opts: RunOptions) -> Column:
    return _lines(issue_header("boot issue", opts), F.lit(""), F.lit("By platform"),
                  F.coalesce(F.col("platform_text"), F.lit("No affected boot platform was found.")),
                  issue_trailer(opts))


def series_line(opts: RunOptions) -> Column:
    return F.concat(F.lit("- "), F.col("path"), F.lit(" ["), or_unknown(F.col("config_name")),
                    F.lit("]: "), F.col("timeline"), F.lit(" (latest: "), F.lit(opts.test_link_base),
                    F.col("latest_test_id"), F.lit(")"))


SECTION_TITLES = {REGRESSION: "Regressions", FIXED: "Fixed", UNSTABLE: "Unstable"}


def status_sections(timelines: DataFrame, settled: DataFrame, opts: RunOptions) -> DataFrame:
    """Per anchored branch, the text of its regression, fixed and unstable sections.

    Series are listed under their platform; a section with no series says so.
    """
    per_platform = timelines.groupBy("name", "verdict", "platform").agg(
        _ordered_text(F.collect_list(F.struct("path", "config_name", series_line(opts).alias("text"))))
        .alias("_lines"))
    per_verdict = per_platform.groupBy("name").pivot("verdict", list(SECTION_TITLES)).agg(
        _ordered_text(F.collect_list(F.struct(
            "platform", F.concat(F.lit("### "), F.col("platform"), F.lit("\n"), F.col("_lines")).alias("text"))),
            "\n"))
    out = settled.select("name").join(per_verdict, "name", "left")
    cols = []
    for verdict, title in SECTION_TITLES.items():
        text = F.col(verdict) if verdict in per_verdict.columns else F.lit(None).cast("string")
        text = F.when(text != "", text)
        cols.append(F.concat(F.lit(f"## {title}\n"), F.coalesce(text, F.lit(f"No {title.lower()} found.")))
                    .alias(f"{verdict}_section"))
    return out.select("name", *cols)


def branch_summary_body(opts: RunOptions) -> Column:
    return _lines(
        F.concat(_place(), F.lit(" was last checked out at "),
                 F.coalesce(format_instant(F.col("checkout_timestamp")), F.lit("unknown")), F.lit(" by "),
                 or_unknown(F.col("origin")), F.lit(".")),
        _fact("Revision", or_unknown(F.col("git_commit_hash")), F.lit(" of "), or_unknown(F.col("git_repository_url"))),
        _fact("Results", F.col("link")),
        F.lit(""), F.col(f"{REGRESSION}_section"), F.lit(""), F.col(f"{UNSTABLE}_section"), F.lit(""),
        F.col(f"{FIXED}_section"), F.lit(""), F.lit(LEGEND), F.lit(FOOTER),
    )


def branch_summary_subject() -> Column:
    return F.concat(F.lit("[CI] "), or_unknown(F.col("tree_name")), F.lit("/"),
                    or_unknown(F.col("git_repository_branch")), F.lit(": test status at "),
                    or_unknown(F.col("git_commit_hash")))


def digest_entry(opts: RunOptions) -> Column:
    return _lines(
        F.concat(F.col("issue_id"), F.lit(", "), F.col("incident_count").cast("string"), F.lit(" incidents since "),
                 F.coalesce(format_minute(F.col("first_seen")), F.lit("unknown"))),
        F.concat(F.lit("  "), or_unknown(F.col("comment"))),
        F.concat(F.lit("  first in "), or_unknown(F.col("tree_name")), F.lit(" at "), or_unknown(F.col("git_commit_hash"))),
        F.concat(F.lit("  "), F.col("dashboard")),
        F.concat(F.lit("  metrics: "), metrics_link(F.col("issue_id"), opts)))


def render_digest(digest: DataFrame, opts: RunOptions) -> DataFrame:
    """The new-issue digest: build issues, then boot issues, newest first; none if empty.

    The digest is one message, so its entries meet in one row; their number is
    bounded by the issues first seen within the new-issue window.
    """
    entry = F.struct(newest_first_key(F.col("first_seen"), F.col("issue_id")).alias("k"),
                     digest_entry(opts).alias("text"))
    agg = digest.agg(
        F.count_if(F.col("type") == "build").alias("build_count"),
        F.count_if(F.col("type") == "boot").alias("boot_count"),
        F.collect_list(F.when(F.col("type") == "build", entry)).alias("_b"),
        F.collect_list(F.when(F.col("type") == "boot", entry)).alias("_o"),
    )
    section = lambda title, entries: F.when(
        F.size(entries) > 0, F.concat(F.lit(f"{title} ("), F.size(entries).cast("string"), F.lit(")\n"),
                                      _ordered_text(F.col(entries)), F.lit("\n")))
    body = _lines(F.lit(f"Failures first seen in the days before {format_as_of(opts)}\n"),
                  section("While building", "_b"), section("While booting", "_o"), F.lit(FOOTER))
    return agg.filter((F.col("build_count") + F.col("boot_count")) > 0).select(
        "build_count", "boot_count",
        F.lit(f"[CI] New issues found as of {format_as_of(opts)}").alias("subject"), body.alias("body"))


def format_as_of(opts: RunOptions) -> str:
    return opts.as_of.strftime("%Y-%m-%d %H:%M UTC")
