"""Durable notification state: one ledger and one outbox that all jobs share.

A run's job hands over everything it wants to store at once: ledger events and addressed
reports. They are written under a fresh attempt number, and one last row makes the attempt
valid. Readers see the newest valid attempt of each run and job, so a job that dies halfway
leaves nothing visible, and a retry replaces what the first attempt stored. Runs never touch
each other's rows, so past reports stay.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ciwatch.operators.ledger import EVENT_COLUMNS, EVENT_SCHEMA, fold_ledger, ledger_events

LEDGER_SCHEMA = T.StructType([
    T.StructField("issue_id", T.StringType()), T.StructField("comment", T.StringType()),
    T.StructField("type", T.StringType()), T.StructField("first_seen", T.TimestampType()),
    T.StructField("dashboard", T.StringType()), T.StructField("sent", T.BooleanType()),
    T.StructField("ignore", T.BooleanType()), T.StructField("message_id", T.StringType()),
])

OUTBOX_COLUMNS = ["run_id", "kind", "report_key", "tree_name", "to", "cc", "reply_to", "subject", "body"]
OUTBOX_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in OUTBOX_COLUMNS])


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


ATTEMPT = ["run_id", "job", "attempt"]
VALID_SCHEMA = "run_id string, job string, attempt string, number long"


@dataclass(frozen=True)
class NotificationStore:
    """The ledger events and reports stored below ``path``. A missing store is empty, an unreadable one an error."""

    spark: SparkSession
    path: str

    def _valid_attempts(self) -> DataFrame:
        path = f"{self.path}/valid"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], VALID_SCHEMA)
        return self.spark.read.schema(VALID_SCHEMA).parquet(path)

    def _read(self, table: str, schema: T.StructType) -> DataFrame:
        path = f"{self.path}/{table}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        fields = [f for f in schema.fields if f.name != "run_id"] + [T.StructField(c, T.StringType()) for c in ATTEMPT]
        last = self._valid_attempts().groupBy("run_id", "job").agg(F.max_by("attempt", "number").alias("attempt"))
        rows = self.spark.read.schema(T.StructType(fields)).parquet(path).join(last, ATTEMPT, "left_semi")
        return rows.select(*schema.fieldNames())

    def save(self, run_id: str, job: str, events: DataFrame | None = None, reports: DataFrame | None = None) -> None:
        """Store what one job of a run announces, in place of what its earlier attempts stored."""
        attempt = uuid.uuid4().hex
        for table, rows, columns in (("events", events, EVENT_COLUMNS), ("outbox", reports, OUTBOX_COLUMNS)):
            if rows is not None:
                rows = rows.select(*[c for c in columns if c != "run_id"])
                for name, value in zip(ATTEMPT, (run_id, job, attempt)):
                    rows = rows.withColumn(name, F.lit(value))
                rows.write.mode("append").partitionBy(*ATTEMPT).parquet(f"{self.path}/{table}")
        number = self._valid_attempts().filter((F.col("run_id") == run_id) & (F.col("job") == job)).count()
        valid = self.spark.createDataFrame([(run_id, job, attempt, number)], VALID_SCHEMA)
        valid.coalesce(1).write.mode("append").parquet(f"{self.path}/valid")

    def events(self, exclude_run: str | None = None) -> DataFrame:
        """Ledger events, each id once. ``exclude_run`` leaves out one run, so that its retry sees the ledger as it found it."""
        events = self._read("events", EVENT_SCHEMA)
        if exclude_run is not None:
            events = events.filter(F.col("run_id") != exclude_run)
        return events.dropDuplicates(["event_id"])

    def ledger(self, base: DataFrame | None = None, exclude_run: str | None = None) -> DataFrame:
        """The current ledger: the rows of ``base`` as they stand now, issues registered since, and all receipts and ignore requests."""
        events = self.events(exclude_run)
        if base is not None:
            known = base.select("issue_id", F.lit("found").alias("action")).distinct()
            events = ledger_events(base).unionByName(events.join(known, ["issue_id", "action"], "left_anti"))
        return fold_ledger(events)

    def reports(self, run_id: str | None = None) -> DataFrame:
        """Reports of one run or of all; one that several jobs of a run made is there once."""
        rows = self._read("outbox", OUTBOX_SCHEMA)
        rows = rows if run_id is None else rows.filter(F.col("run_id") == run_id)
        return rows.dropDuplicates(["run_id", "kind", "report_key"])
