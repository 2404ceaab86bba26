"""Replays and refreshes against running the daily job itself, day after day."""

import os
from dataclasses import fields
from datetime import timedelta

from pyspark.sql import functions as F

from ciwatch import jobs
from ciwatch.plans import rollup
from ciwatch.sources.results import ResultTables
from tests.tables import AS_OF, build, checkout, run_row, tables


def known_at(t, as_of):
    return ResultTables(**{f.name: getattr(t, f.name).filter(F.col("_timestamp") < F.lit(as_of)) for f in fields(ResultTables)})


def test_daily_refreshes_equal_one_count(spark, scratch):
    """The results are made up for the test: three trees, one without a name and one with an empty one."""
    noon = AS_OF - timedelta(days=6, hours=12)
    results = tables(
        spark, checkouts=[checkout("c1", noon, tree="t=1/x"), checkout("c2", noon, tree=None), checkout("c3", noon, tree="")],
        builds=[build(f"b{k}", f"c{k}", noon) for k in (1, 2, 3)],
        tests=[run_row(f"t{n}", f"b{1 + n % 3}", noon + timedelta(days=n % 5, hours=n % 7), status=["PASS", "FAIL", None, "SKIP"][n % 4],
                       start=noon + timedelta(days=n % 5 - n % 2)) for n in range(60)] * 2)
    whole = rollup.refresh_daily_rollup(results, f"{scratch}/whole", jobs.options(), arrivals=timedelta(days=30))
    for day in range(7, -1, -1):
        opts = jobs.options().at(AS_OF - timedelta(days=day))
        for _ in range(2):  # a retry changes nothing
            rollup.refresh_daily_rollup(results, f"{scratch}/daily", opts)
    stored = [sorted(map(str, rollup.read_daily_rollup(spark, f"{scratch}/{name}").collect())) for name in ("whole", "daily")]
    assert stored[0] == stored[1] and len(stored[0]) == whole.count() > 10
    assert whole.agg(F.sum("runs")).first()[0] == 60
    before = rollup.read_daily_rollup(spark, f"{scratch}/none")
    assert before.count() == 0 and before.columns == rollup.read_daily_rollup(spark, f"{scratch}/whole").columns
