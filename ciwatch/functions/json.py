"""Fields read from the JSON text columns ``environment_misc`` and ``misc``.

JSON stays text in the tables (it takes part in grouping and set operations);
the few fields the jobs need are extracted once, as typed columns.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def valid_json(text: Column) -> Column:
    """The text when it is valid JSON, else NULL.

    Spark's readers of JSON fields also take single quotes and text behind the document. Here
    the text has to be a valid element of an array and a valid value of an object: what could
    follow the document in one of them is wrong in the other.
    """
    parsed = lambda before, after: F.try_parse_json(F.concat(F.lit(before), text, F.lit(after))).isNotNull()
    return F.when(parsed("[", "]") & parsed('{"v":', "}"), text)


def platform_of(environment_misc: Column) -> Column:
    """Text of the top-level ``platform`` field.

    NULL when the column is NULL, the key is missing, its value is JSON null or
    the text is not valid JSON (a truncated document yields nothing).
    """
    return F.get_json_object(valid_json(environment_misc), "$.platform")


def has_string_platform(environment_misc: Column) -> Column:
    """True when the JSON is valid and ``platform`` holds a non-null string."""
    value = F.try_variant_get(F.try_parse_json(valid_json(environment_misc)), "$.platform", "variant")
    return F.coalesce(F.schema_of_variant(value) == "STRING", F.lit(False))


def has_top_level_key(doc: Column, key: str) -> Column:
    """True when ``doc`` is a valid JSON object whose top level has ``key``."""
    return F.coalesce(F.array_contains(F.json_object_keys(valid_json(doc)), key), F.lit(False))


def log_excerpt(misc: Column) -> Column:
    """The error log excerpt of an issue, JSON escapes decoded; NULL if absent."""
    return F.get_json_object(valid_json(misc), "$.logspec.error.log_excerpt")


def line_count(text: Column) -> Column:
    """Number of newline-separated lines; NULL for NULL text."""
    return F.when(text.isNotNull(), F.size(F.split(text, "\n", -1))).cast("int")
