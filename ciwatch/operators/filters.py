"""Row filters shared by the jobs: scope, lookback, settle window, paths, platforms."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, functions as F

# LIKE matching without an escape character: this control character never
# appears in paths or patterns, so every backslash is an ordinary character.
NO_ESCAPE = "\u0001"


def scope_filter(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly."""
    return df.filter(F.col(column) == F.lit(value))


def time_cutoff(as_of: datetime, window: timedelta) -> Column:
    """``as_of`` minus ``window`` as a timestamp literal."""
    return F.lit(as_of - window)


def lookback_filter(df: DataFrame, ts_col: str, as_of: datetime, window: timedelta) -> DataFrame:
    """Rows at or after ``as_of - window``; no upper bound."""
    return df.filter(F.col(ts_col) >= time_cutoff(as_of, window))


def settle_filter(df: DataFrame, ts_col: str, as_of: datetime, min_age: timedelta,
                  max_age: timedelta) -> DataFrame:
    """Rows aged between ``min_age`` and ``max_age`` at ``as_of``, both ends included."""
    return df.filter(F.col(ts_col).between(F.lit(as_of - max_age), F.lit(as_of - min_age)))


def boot_filter(df: DataFrame, path_col: str, boot_paths: Sequence[str]) -> DataFrame:
    """Exactly the boot paths; ``boot.other`` or ``Boot`` do not qualify."""
    return df.filter(F.col(path_col).isin(list(boot_paths)))


def like_pattern(value: Column, pattern: Column) -> Column:
    """SQL LIKE on the whole string, case-sensitive, with no escape character."""
    return F.like(value, pattern, F.lit(NO_ESCAPE))


def hardware_filter(df: DataFrame, platform_col: str, excluded: Sequence[str]) -> DataFrame:
    """Runs on real hardware: a known platform that is not excluded."""
    return df.filter(F.col(platform_col).isNotNull() & ~F.col(platform_col).isin(list(excluded)))


def passing_filter(df: DataFrame, status_col: str = "status") -> DataFrame:
    """Runs whose status is exactly ``PASS``."""
    return df.filter(F.col(status_col) == "PASS")


def non_empty(c: Column) -> Column:
    """True for a non-null, non-empty text."""
    return F.coalesce(c != "", F.lit(False))


def report_kind(build_id: Column, test_id: Column) -> Column:
    """``build`` when the row names a build, else ``boot`` when it names a test."""
    return F.when(non_empty(build_id), "build").when(non_empty(test_id), "boot")
