"""Curated-load jobs: initial load, daily increments, refresh and backfill.

Tables are Snappy Parquet partitioned by ``snapshot_date``.  Increments are
first-write-wins: a date that the target already holds is never reloaded.
The set of dates a job touches is one row per day, so it is brought to the
driver (bounded by the number of days) to pin each write to fixed dates,
which also keeps a write from re-reading the table it appends to.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curaflow.operators import curated as C
from curaflow.sinks.fs import path_exists
from curaflow.sinks.tables import append_rows, overwrite_partitions
from curaflow.sources.schemas import CURATED_LOADS, CURATED_METRICS, METRIC_REJECTS
from curaflow.sources.tables import read_parquet_table


def _dates_of(df: DataFrame) -> list[_dt.date]:
    return sorted(r["snapshot_date"] for r in df.select("snapshot_date").distinct().collect())


def _only_dates(df: DataFrame, dates: list) -> DataFrame:
    return df.where(F.col("snapshot_date").isin(dates)) if dates else df.limit(0)


def append_new_snapshots(spark: SparkSession, bronze: DataFrame, metrics_path: str) -> DataFrame:
    """Append curated rows for the snapshot dates the table lacks; return them."""
    current = read_parquet_table(spark, metrics_path, CURATED_METRICS)
    dates = _dates_of(C.new_snapshot_dates(bronze, current))
    rows = C.facility_metrics(_only_dates(bronze, dates))
    if dates:
        append_rows(rows, metrics_path)
    return _only_dates(read_parquet_table(spark, metrics_path, CURATED_METRICS), dates)


def append_new_rejects(spark: SparkSession, bronze: DataFrame, rejects_path: str) -> DataFrame:
    """Append strict rejects for non-NULL dates the rejects table lacks; return them."""
    current = read_parquet_table(spark, rejects_path, METRIC_REJECTS)
    dates = _dates_of(C.new_snapshot_dates(bronze, current))
    rows = C.facility_rejects(_only_dates(bronze, dates), strict=True)
    if dates:
        append_rows(rows, rejects_path)
    return _only_dates(read_parquet_table(spark, rejects_path, METRIC_REJECTS), dates)


def run_curated_load(spark: SparkSession, bronze: DataFrame, metrics_path: str, rejects_path: str,
                     log_path: str) -> DataFrame:
    """Load the missing dates into both tables, log them, and count per date what was appended.

    Each table is judged on its own. A date that is new to a table but gives it no rows
    counts 0, is not logged, and is tried again by the next run.
    """
    run_id, started = uuid.uuid4().hex, _dt.datetime.now(_dt.timezone.utc)
    new, loaded = [], []
    for target, path, schema, load in (("metrics", metrics_path, CURATED_METRICS, append_new_snapshots),
                                       ("rejects", rejects_path, METRIC_REJECTS, append_new_rejects)):
        new += _dates_of(C.new_snapshot_dates(bronze, read_parquet_table(spark, path, schema)))
        counts = load(spark, bronze, path).groupBy("snapshot_date").count().collect()
        loaded += [(run_id, started, target, r["snapshot_date"], r["count"]) for r in counts]
    rows = spark.createDataFrame(loaded, T.StructType(CURATED_LOADS.fields + [T.StructField("rows", T.LongType())]))
    if loaded:
        append_rows(rows.drop("rows"), log_path, partition_by=None)

    def appended(target: str):
        return F.coalesce(F.sum(F.when(F.col("target") == target, F.col("rows"))), F.lit(0))

    dates = spark.createDataFrame([(d,) for d in sorted(set(new))], "snapshot_date date")
    return (dates.join(rows, "snapshot_date", "left").groupBy("snapshot_date")
            .agg(appended("metrics").alias("rows_appended"), appended("rejects").alias("rejects_appended"))
            .select(F.lit(run_id).alias("run_id"), "snapshot_date", "rows_appended", "rejects_appended"))


def _sql_literal(value, dtype: T.DataType) -> str:
    if isinstance(dtype, T.DateType):
        return f"DATE'{value.isoformat()}'"
    return "'" + str(value).replace("'", "\\'") + "'"


def clear_partitions(spark: SparkSession, path: str, schema: T.StructType, column: str, values: list) -> None:
    """Empty the given partitions of a Parquet table.

    A dynamic overwrite only replaces partitions that receive rows, so a
    partition whose new content is empty is cleared with a static-partition
    ``INSERT OVERWRITE`` of no rows through a temporary external table.
    """
    if not values or not path_exists(spark, path):
        return
    name = f"curaflow_clear_{uuid.uuid4().hex[:10]}"
    data_cols = [f for f in schema.fields if f.name != column]
    part = schema[column]
    cols_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {name} ({cols_ddl}) USING parquet PARTITIONED BY (`{column}`) LOCATION '{path}'")
    try:
        nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols)
        for v in values:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{column}` = {_sql_literal(v, part.dataType)}) "
                      f"SELECT {nulls} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def replace_dates(spark: SparkSession, rows: DataFrame, path: str, schema: T.StructType, dates: list) -> None:
    """Replace the ``dates`` of a table partitioned by ``snapshot_date`` with ``rows``; a date without rows ends empty."""
    staged = rows.where(F.col("snapshot_date").isin(dates)).checkpoint()  # pins the new rows before their target changes
    filled = set(_dates_of(staged))
    if filled:
        overwrite_partitions(staged, path)
    clear_partitions(spark, path, schema, "snapshot_date", [d for d in dates if d not in filled])


def refresh_snapshots(spark: SparkSession, bronze: DataFrame, metrics_path: str, rejects_path: str,
                      dates: list[_dt.date]) -> DataFrame:
    """Rebuild the chosen dates of the curated and rejects tables from bronze.

    Other dates are never touched; a chosen date with no new rows ends empty.
    Returns the curated table after the refresh.
    """
    chosen = _only_dates(bronze, dates)
    for path, schema, rows in (
        (metrics_path, CURATED_METRICS, C.facility_metrics(chosen)),
        (rejects_path, METRIC_REJECTS, C.facility_rejects(chosen)),
    ):
        replace_dates(spark, rows, path, schema, dates)
    return read_parquet_table(spark, metrics_path, CURATED_METRICS)


def backfill_daily_loads(spark: SparkSession, bronze: DataFrame, metrics_path: str) -> DataFrame:
    """Load every unloaded date one day at a time, oldest first.

    A date counts as loaded once the table has a row for it. A stopped run resumes
    at the first date not yet loaded, and a second run adds nothing.
    """
    current = read_parquet_table(spark, metrics_path, CURATED_METRICS)
    for day in _dates_of(C.new_snapshot_dates(bronze, current)):
        rows = C.facility_metrics(bronze.where(F.col("snapshot_date") == F.lit(day)))
        append_rows(rows, metrics_path)
    return read_parquet_table(spark, metrics_path, CURATED_METRICS)
