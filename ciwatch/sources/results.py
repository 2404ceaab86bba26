"""Declared schemas of the CI result relations and their readers.

Results arrive as Parquet extracts (one folder or file per relation) or over
JDBC. Each relation is read with its declared column types; columns beyond the
declared ones pass through untouched. Rows are never filtered by origin at load:
each job applies its own scope.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

_S = T.StringType()
_TS = T.TimestampType()

RESULT_SCHEMAS: dict[str, T.StructType] = {
    "checkouts": T.StructType([
        T.StructField("id", _S), T.StructField("_timestamp", _TS), T.StructField("origin", _S),
        T.StructField("tree_name", _S), T.StructField("git_repository_url", _S),
        T.StructField("git_repository_branch", _S), T.StructField("git_commit_hash", _S),
        T.StructField("git_commit_name", _S),
    ]),
    "builds": T.StructType([
        T.StructField("id", _S), T.StructField("checkout_id", _S), T.StructField("_timestamp", _TS),
        T.StructField("start_time", _TS), T.StructField("config_name", _S),
        T.StructField("architecture", _S), T.StructField("compiler", _S),
    ]),
    "tests": T.StructType([
        T.StructField("id", _S), T.StructField("build_id", _S), T.StructField("_timestamp", _TS),
        T.StructField("start_time", _TS), T.StructField("origin", _S), T.StructField("path", _S),
        T.StructField("status", _S), T.StructField("environment_misc", _S),
        T.StructField("environment_compatible", T.ArrayType(_S)),
    ]),
    "incidents": T.StructType([
        T.StructField("id", _S), T.StructField("_timestamp", _TS), T.StructField("origin", _S),
        T.StructField("issue_id", _S), T.StructField("issue_version", T.IntegerType()),
        T.StructField("build_id", _S), T.StructField("test_id", _S),
    ]),
    "issues": T.StructType([
        T.StructField("id", _S), T.StructField("version", T.IntegerType()),
        T.StructField("_timestamp", _TS), T.StructField("origin", _S),
        T.StructField("comment", _S), T.StructField("misc", _S),
    ]),
}

# Columns that must be filled for a row to be usable, per relation.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "checkouts": ("id", "_timestamp", "origin", "git_repository_url", "git_repository_branch"),
    "builds": ("id", "checkout_id", "_timestamp"),
    "tests": ("id", "build_id", "_timestamp", "path"),
    "incidents": ("id", "_timestamp", "origin", "issue_id", "issue_version"),
    "issues": ("id", "version", "_timestamp", "origin"),
}

# Key whose rows are exact copies of one another when they repeat.
COPY_KEYS: dict[str, tuple[str, ...]] = {
    "checkouts": ("id",),
    "builds": ("id",),
    "tests": ("id",),
    "incidents": ("id",),
    "issues": ("id", "version"),
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast declared columns to their declared types, keep extra columns as they are."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing declared columns: {missing}")
    declared = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields]
    extras = [c for c in df.columns if c not in schema.fieldNames()]
    return df.select(*declared, *extras)


def relation_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_relation(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one relation from ``folder/name.parquet`` with its declared schema."""
    return conform(spark.read.parquet(relation_path(folder, name)), RESULT_SCHEMAS[name])


def read_jdbc_relation(spark: SparkSession, url: str, name: str, properties: dict,
                       lower: str, upper: str, partitions: int) -> DataFrame:
    """Read one relation from a results database, split on arrival time.

    The range ``[lower, upper)`` on ``_timestamp`` is cut into ``partitions``
    parallel reads, so no single task pulls the whole relation.
    """
    df = spark.read.jdbc(url=url, table=name, column="_timestamp", lowerBound=lower,
                         upperBound=upper, numPartitions=partitions, properties=properties)
    return conform(df, RESULT_SCHEMAS[name])


@dataclass(frozen=True)
class ResultTables:
    """The five CI result relations of one source."""

    checkouts: DataFrame
    builds: DataFrame
    tests: DataFrame
    incidents: DataFrame
    issues: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "ResultTables":
        return cls(**{name: read_relation(spark, folder, name) for name in RESULT_SCHEMAS})

    def cut(self, before_col: str = "_timestamp", before=None) -> "ResultTables":
        """Only rows that had arrived strictly before ``before``, per relation."""
        lit = F.lit(before)
        return ResultTables(**{
            name: getattr(self, name).filter(F.col(before_col) < lit) for name in RESULT_SCHEMAS
        })
