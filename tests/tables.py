"""Small result tables built inside tests; every id, url and name in them is made up for the tests."""

from datetime import datetime, timedelta, timezone

from ciwatch.sources.results import RESULT_SCHEMAS, ResultTables

AS_OF = datetime(2026, 12, 1, tzinfo=timezone.utc)


def ago(**kw) -> datetime:
    return AS_OF - timedelta(**kw)


def tables(spark, **rows) -> ResultTables:
    return ResultTables(**{
        name: spark.createDataFrame(rows.get(name, []), RESULT_SCHEMAS[name]) for name in RESULT_SCHEMAS
    })


def checkout(cid, ts, url="https://git.example.org/a.git", branch="main", hash_="h1", tree="t1", origin="ci"):
    return (cid, ts, origin, tree, url, branch, hash_, "v1")


def build(bid, cid, ts, start=None, config="defconfig", arch="arm64", compiler="gcc"):
    return (bid, cid, ts, start, config, arch, compiler)


def run_row(tid, bid, ts, path="boot", status="PASS", platform="board-a", origin="ci", start=None):
    misc = None if platform is None else f'{{"platform":"{platform}"}}'
    return (tid, bid, ts, start or ts, origin, path, status, misc, ["vendor,board", "soc"])


def incident(nid, issue, ts, build_id=None, test_id=None, origin="ci", version=1):
    return (nid, ts, origin, issue, version, build_id, test_id)


def issue(iid, version, ts, comment="broken", misc="{}", origin="ci"):
    return (iid, version, ts, origin, comment, misc)
