"""Text expressions for report fields: snippets, times, links and lists."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

SNIPPET_LIMIT = 70


def comment_snippet(comment: Column, limit: int = SNIPPET_LIMIT) -> Column:
    """The comment when it fits in ``limit`` characters, else its head and ``...``.

    Lengths are in Unicode code points, white space included; NULL stays NULL.
    """
    return (
        F.when(comment.isNull(), F.lit(None).cast("string"))
        .when(F.length(comment) <= limit, comment)
        .otherwise(F.concat(F.substring(comment, 1, limit - 3), F.lit("...")))
    )


def format_minute(ts: Column) -> Column:
    """A UTC instant to the minute, with its zone: ``2026-11-30 17:05 UTC``."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd HH:mm"), F.lit(" UTC"))


def format_instant(ts: Column) -> Column:
    """The full UTC instant; microseconds only when not zero, then ``+00:00``."""
    micros = F.unix_micros(ts) % F.lit(1_000_000)
    return F.when(ts.isNotNull(), F.concat(
        F.date_format(ts, "yyyy-MM-dd HH:mm:ss"),
        F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
        .otherwise(F.lit("")),
        F.lit("+00:00"),
    ))


def form_encode(text: Column) -> Column:
    """``application/x-www-form-urlencoded`` form of a text, UTF-8.

    Letters, digits and ``_ . - ~`` are kept, a space becomes ``+`` and every other
    byte ``%XX`` in upper case. Spark's ``url_encode`` differs only on ``~``
    (which it escapes) and ``*`` (which it keeps).
    """
    encoded = F.url_encode(text)
    return F.replace(F.replace(encoded, F.lit("%7E"), F.lit("~")), F.lit("*"), F.lit("%2A"))


def join_list(values: Column, sep: str) -> Column:
    """Elements joined in order by ``sep``; NULL for a NULL or empty array."""
    return F.when(F.size(values) > 0, F.array_join(values, sep))


def or_unknown(value: Column) -> Column:
    """Report text of a possibly missing value."""
    return F.coalesce(value.cast("string"), F.lit("unknown"))


def text_lines(*lines: Column) -> Column:
    """Lines joined with newlines; a NULL line is left out."""
    return F.concat_ws("\n", *lines)
