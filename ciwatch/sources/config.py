"""Small configuration tables: watched branches and report subscribers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ciwatch.functions.text import join_list

WATCHLIST_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("giturl", T.StringType()),
    T.StructField("branch", T.StringType()), T.StructField("path", T.StringType()),
])
RECIPIENTS_SCHEMA = T.StructType([
    T.StructField("tree_name", T.StringType()),
    T.StructField("addresses", T.ArrayType(T.StringType())),
])


def read_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/watchlist.parquet").select(
        *[F.col(f.name).cast(f.dataType) for f in WATCHLIST_SCHEMA.fields])


def read_recipients(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/recipients.parquet").select(
        *[F.col(f.name).cast(f.dataType) for f in RECIPIENTS_SCHEMA.fields])


def watchlist_entries(watchlist: DataFrame) -> DataFrame:
    """Watched branches with their path pattern; no pattern means every path."""
    return watchlist.select(
        "name", "giturl", "branch",
        F.coalesce(F.col("path"), F.lit("%")).alias("path_pattern"),
    )


def recipient_lists(recipients: DataFrame) -> DataFrame:
    """Subscribers per tree as one address text, in subscription order.

    Addresses are kept exactly as configured: no trimming, case folding or
    deduplication. A null or empty list has no addresses.
    """
    return recipients.select(
        "tree_name",
        F.coalesce(F.when(F.col("addresses").isNotNull(), F.size("addresses")), F.lit(0))
        .cast("int").alias("address_count"),
        join_list(F.col("addresses"), ", ").alias("joined"),
    )


# Independent DuckDB SQL over the raw tables, stating what each job returns.
WATCHLIST_ENTRIES_SQL = "SELECT name, giturl, branch, coalesce(path, '%') AS path_pattern FROM watchlist"

RECIPIENT_LISTS_SQL = """
SELECT tree_name, CAST(coalesce(len(addresses), 0) AS INTEGER) AS address_count,
       CASE WHEN len(addresses) > 0 THEN array_to_string(addresses, ', ') END AS joined
FROM recipients"""
