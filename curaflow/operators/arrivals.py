"""Storage notifications: which ones start a report run, and how they match the files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curaflow.functions.paths import folder_date

BRONZE_PREFIX = "bronze/batch/"


def accepted(event_name: Column, object_key: Column) -> Column:
    """A created object whose key is a ``.jsonl`` file under the bronze batch prefix."""
    return (event_name.startswith("ObjectCreated") & object_key.startswith(BRONZE_PREFIX)
            & object_key.endswith(".jsonl"))


def accept_arrivals(arrivals: DataFrame) -> DataFrame:
    """One row per accepted event id; re-deliveries of an id are counted, not repeated.

    Rows with the same event id are copies, so any of them gives the values.
    """
    ok = arrivals.where(accepted(F.col("event_name"), F.col("object_key")))
    out = ok.groupBy("event_id").agg(
        F.min("event_time").alias("event_time"), F.min("object_key").alias("object_key"),
        F.count("*").alias("deliveries"))
    return out.select("event_id", "event_time", "object_key",
                      F.regexp_extract("object_key", "^" + BRONZE_PREFIX + "([^/]*)", 1)
                      .alias("folder"),
                      F.col("deliveries").cast("bigint"))


def arrival_file_reconciliation(arrivals: DataFrame, bronze: DataFrame) -> DataFrame:
    """Paths that only the notifications or only the bronze table know about."""
    notified = accept_arrivals(arrivals).groupBy(F.col("object_key").alias("path")).agg(
        F.min("event_time").alias("first_arrival"))
    files = bronze.groupBy(F.col("source_file").alias("path")).agg(F.count("*").alias("rows"))
    both = files.join(notified, "path", "full")
    return both.where(F.col("rows").isNull() | F.col("first_arrival").isNull()).select(
        "path",
        F.col("rows").isNotNull().alias("in_bronze"),
        F.col("first_arrival").isNotNull().alias("notified"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        "first_arrival",
    )


def arrival_lag_report(arrivals: DataFrame) -> DataFrame:
    """Per bronze date folder: files, notices, first and last arrival, files that came late."""
    acc = accept_arrivals(arrivals).select(
        "event_id", "event_time", "object_key", folder_date(F.col("object_key"), BRONZE_PREFIX).alias("folder_date"))
    dated = acc.where(F.col("folder_date").isNotNull())
    per_file = dated.groupBy("folder_date", "object_key").agg(F.min("event_time").alias("first_seen"))
    late = per_file.groupBy("folder_date").agg(
        F.sum((F.to_date("first_seen") > F.col("folder_date")).cast("int")).alias("late_files"))
    out = dated.groupBy("folder_date").agg(
        F.count_distinct("object_key").alias("files"), F.count_distinct("event_id").alias("arrivals"),
        F.min("event_time").alias("first_arrival"), F.max("event_time").alias("last_arrival"))
    return out.join(late, "folder_date").select(
        "folder_date", F.col("files").cast("bigint"), F.col("arrivals").cast("bigint"),
        "first_arrival", "last_arrival", F.col("late_files").cast("bigint"))

