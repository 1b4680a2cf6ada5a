"""The curated load straight from raw files: only the snapshot folders of a date range are read."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curaflow.functions.paths import folder_date
from curaflow.operators import curated as C
from curaflow.operators.rules import JSON_DECODE_ERROR
from curaflow.session import scratch_path
from curaflow.sinks.fs import join_path
from curaflow.sinks.tables import write_partitioned_parquet
from curaflow.sources.landing import parse_judged_records, snapshot_folders
from curaflow.sources.ndjson import read_ndjson_lines
from curaflow.sources.schemas import CURATED_METRICS
from curaflow.sources.tables import read_parquet_table


def read_folder_records(spark: SparkSession, root: str, batch: str, start: str | _dt.date, end: str | _dt.date) -> DataFrame:
    """Records of the files in the date folders of ``root/batch`` from ``start`` to ``end``, both included.

    The folder's date is the snapshot, whatever a record says, so a late record belongs to the
    day it arrived.  ``malformed`` marks the lines that are no record.
    """
    folders = snapshot_folders(spark, join_path(root, batch), start, end)
    day = folder_date(F.col("source_file"), batch.strip("/").rsplit("/", 1)[-1] + "/")
    return parse_judged_records(read_ndjson_lines(spark, root, folders)).withColumn("snapshot_date", day)


def load_raw_folders(spark: SparkSession, root: str, batch: str, start: str | _dt.date, end: str | _dt.date,
                     metrics_path: str, rejects_path: str) -> DataFrame:
    """Write the curated table and its rejects, malformed lines included; return the curated rows."""
    parsed = read_folder_records(spark, root, batch, start, end)
    staged = scratch_path(spark, "raw-records")
    parsed.write.parquet(staged)  # both outputs need the records, and parsing is most of the work
    records = spark.read.schema(parsed.schema).parquet(staged)
    write_partitioned_parquet(C.facility_metrics(records), metrics_path)
    malformed = C.facility_rejects(records.where("malformed"), strict=True).withColumn("reject_reason", F.lit(JSON_DECODE_ERROR))
    write_partitioned_parquet(C.facility_rejects(records.where("not malformed"), strict=True).unionByName(malformed), rejects_path)
    return read_parquet_table(spark, metrics_path, CURATED_METRICS)
