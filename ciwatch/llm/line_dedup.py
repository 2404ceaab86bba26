"""Boilerplate lines of a site: lines that a large share of its pages repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ciwatch.operators.ranking import materialize

# Elements that start a new line when a page is rendered.
BLOCKS = "address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|head|header|hr|html|body|li|main|nav|ol|option|p|pre|section|table|td|th|title|tr|ul"
ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&nbsp;": " ", "&amp;": "&"}


def host_of(url: Column) -> Column:
    """Host of a url in lower case, without user or port; null when it has none."""
    host = F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


def html_lines(html: Column) -> Column:
    """Visible text lines of a page, trimmed, empty ones left out; null for a null page."""
    text = F.regexp_replace(html, r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>", "")
    text = F.regexp_replace(text, rf"(?i)</?(?:{BLOCKS})\b[^>]*>", "\n")
    text = F.regexp_replace(text, r"<[/!?A-Za-z][^>]*>", "")
    for name, char in ENTITIES.items():
        text = F.replace(text, F.lit(name), F.lit(char))
    return F.filter(F.split(F.regexp_replace(text, r"[ \t\r\f]*\n\s*", "\n"), "\n"), lambda line: F.trim(line) != "")


def site_lines(pages: DataFrame, max_share: float = 0.02, min_pages: int = 5, small_share: float = 0.1,
               salts: int = 64) -> DataFrame:
    """Each page's lines without its site's boilerplate.

    Reads ``page_id``, ``host`` and ``lines`` (array of text). A line goes when more
    than ``max_share`` of the host's pages hold it, at least ``min_pages`` of them. On
    small hosts that number would be most of the pages or more than there are, so a line
    on two pages or more also goes when they are over ``small_share`` of the host's.
    Returns ``page_id``, ``host``, ``n_lines``, ``n_removed`` and the remaining ``lines``
    in order, one row per input row. Pages without a host form no site and
    keep every line, null lines count as none, and a line repeated within a page
    counts once for the page.

    Lines are counted per host and text with map-side combining, so a host with a
    third of all pages is spread over the tasks. At most (mean lines per page /
    ``max_share``) lines of a host can exceed the share, which bounds its list. The lists are
    written first and then meet the pages of a host in ``salts`` parts, or all pages where
    Spark finds them small enough to broadcast.
    """
    lines = F.coalesce(F.col("lines"), F.array().cast("array<string>"))
    pages = pages.select("page_id", "host", lines.alias("lines"))
    held = (pages.filter(F.col("host").isNotNull())
            .select("host", F.explode(F.array_distinct("lines")).alias("line"))
            .groupBy("host", "line").agg(F.count(F.lit(1)).alias("n_holding")).filter("n_holding >= 2"))
    totals = pages.groupBy("host").agg(F.count(F.lit(1)).alias("n_pages"))
    share = F.col("n_holding") / F.col("n_pages")
    common = (share > small_share) | (share > max_share) & (F.col("n_holding") >= min_pages)
    boilerplate = materialize(held.join(totals, "host").filter(common)
                              .groupBy("host").agg(F.collect_list("line").alias("repeated")))
    boilerplate = boilerplate.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    repeated = F.coalesce("repeated", F.array().cast("array<string>"))
    kept = F.filter("lines", lambda line: ~F.array_contains(repeated, line))
    salted = pages.withColumn("salt", F.pmod(F.xxhash64("page_id", F.size("lines")), F.lit(salts)).cast("int"))
    return (salted.join(boilerplate, ["host", "salt"], "left").withColumn("kept", kept)
            .select("page_id", "host", F.size("lines").alias("n_lines"),
                    (F.size("lines") - F.size("kept")).alias("n_removed"), F.col("kept").alias("lines")))


def page_text_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Text of every page in the folder's ``pages`` without the lines its host repeats."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    pages = pages.select("page_id", host_of(F.col("url")).alias("host"), html_lines(F.col("html")).alias("lines"))
    return site_lines(pages).withColumn("text", F.array_join("lines", "\n")).drop("lines")
