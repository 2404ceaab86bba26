"""Status codes of test runs and the series classifier's vocabulary."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

PASS = "PASS"
FAIL = "FAIL"
REGRESSION = "regression"
FIXED = "fixed"
UNSTABLE = "unstable"
STEADY = "steady"


def status_code(status: Column) -> Column:
    """``P`` for PASS, ``F`` for FAIL, ``O`` for anything else, NULL included.

    Matching is exact and case-sensitive: ``pass`` is ``O``.
    """
    return F.when(status == PASS, "P").when(status == FAIL, "F").otherwise("O")


def timeline_symbol(status: Column) -> Column:
    """Report symbol of a run: ``P``, ``F`` or ``?`` for anything else."""
    return F.when(status == PASS, "P").when(status == FAIL, "F").otherwise("?")
