"""The state report run: append unseen counts and rejects under one run id, export them.

The counts table is partitioned by ``snapshot_date``, so that a repair can replace the days it
mends; it is small, and each of its files holds one run.  The rejects table is partitioned by
``run_ts``, so reading a run back is a partition-pruned scan.  The
new rows are computed against the stored rows as they were when the run
started (the anti join's file listing is fixed when the write is planned),
and counted by reading the run's partition back after the write.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curaflow.operators import reports as RP
from curaflow.operators import state_report as SR
from curaflow.sinks.fs import child_folders, join_path, path_exists, publish_folder
from curaflow.sinks.tables import append_rows, export_if_new
from curaflow.sources.schemas import STATE_COUNTS, STATE_REJECTS
from curaflow.sources.tables import read_parquet_table

RUN_SUMMARY = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("run_ts", T.StringType()),
    T.StructField("inserted_processed", T.LongType()),
    T.StructField("inserted_rejects", T.LongType()),
    T.StructField("csv_processed_prefix", T.StringType()),
    T.StructField("csv_rejected_prefix", T.StringType()),
])

PROMOTION = T.StructType([
    T.StructField("target", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("published", T.BooleanType()),
])


def read_run(spark: SparkSession, path: str, schema: T.StructType, run_ts: str) -> DataFrame:
    return read_parquet_table(spark, path, schema).where(F.col("run_ts") == F.lit(run_ts))


def export_prefix(export_root: str, kind: str, run_ts: str) -> str:
    return join_path(export_root, kind, f"run_ts={run_ts}") + "/"


def run_state_report(spark: SparkSession, bronze: DataFrame, states: DataFrame, counts_path: str,
                     rejects_path: str, export_root: str, as_of: str | _dt.date, strict: bool = False,
                     run_ts: str | None = None) -> DataFrame:
    """Append this run's unseen counts and rejects, count them, export them."""
    run_ts = run_ts or SR.make_run_id()
    counts = SR.accredited_per_state(bronze, states, as_of, run_ts=run_ts)
    rejects = SR.state_rule_rejects(bronze, states, strict=strict, run_ts=run_ts)
    stored_counts = read_parquet_table(spark, counts_path, STATE_COUNTS)
    stored_rejects = read_parquet_table(spark, rejects_path, STATE_REJECTS)
    append_rows(SR.unseen_state_counts(counts, stored_counts, strict), counts_path)
    append_rows(SR.unseen_state_rejects(rejects, stored_rejects, strict), rejects_path, partition_by="run_ts")

    new_counts = read_run(spark, counts_path, STATE_COUNTS, run_ts)
    new_rejects = read_run(spark, rejects_path, STATE_REJECTS, run_ts)
    n_counts, n_rejects = new_counts.count(), new_rejects.count()
    processed_prefix = export_prefix(export_root, "processed", run_ts)
    rejected_prefix = export_prefix(export_root, "rejected", run_ts)
    if n_counts:
        export_if_new(spark, RP.state_counts_export_rows(new_counts, run_ts), processed_prefix)
    if n_rejects:
        export_if_new(spark, RP.state_rejects_export_rows(new_rejects, run_ts), rejected_prefix)
    return spark.createDataFrame(
        [("ok", run_ts, n_counts, n_rejects, processed_prefix, rejected_prefix)], RUN_SUMMARY)


def stage_runs(runs: DataFrame, folder: str) -> None:
    """Write the rows of one or more runs (columns ``run_ts`` and ``target`` and those of either table)."""
    (runs.hint("rebalance", "run_ts", "target").write.mode("errorifexists").option("compression", "snappy")
     .partitionBy("run_ts", "target").parquet(folder))


def run_rows(counts: DataFrame, rejects: DataFrame) -> DataFrame:
    """Counts and rejects in one frame; ``target`` tells them apart."""
    return counts.withColumn("target", F.lit("counts")).unionByName(
        rejects.withColumn("target", F.lit("rejects")), allowMissingColumns=True)


def read_published(spark: SparkSession, prod_root: str, target: str, schema: T.StructType) -> DataFrame:
    """The ``counts`` or ``rejects`` of all published runs."""
    if not any(name.startswith("run_ts=") for name in child_folders(spark, prod_root)):
        return spark.createDataFrame([], schema)
    layout = T.StructType([*schema.fields, T.StructField("target", T.StringType())])
    return spark.read.schema(layout).parquet(prod_root).where(F.col("target") == target).select(*schema.names)


def promote_run(spark: SparkSession, counts: DataFrame, rejects: DataFrame, prod_root: str,
                run_ts: str) -> DataFrame:
    """Copy one run's counts and rejects to production unless it stored nothing.

    Both are written to a staging folder, which then takes its place ``run_ts=<id>`` in one
    move: readers see all of a run or nothing, and a promotion that stopped halfway is done anew by
    the next one.  An existing production run is never overwritten, so a second promotion
    publishes nothing new.
    """
    run_counts = counts.where(F.col("run_ts") == F.lit(run_ts))
    run_rejects = rejects.where(F.col("run_ts") == F.lit(run_ts))
    n_counts, n_rejects = run_counts.count(), run_rejects.count()
    folder = f"run_ts={run_ts}"
    publish = (n_counts > 0 or n_rejects > 0) and not path_exists(spark, join_path(prod_root, folder))
    if publish:
        staging = join_path(prod_root, f"_staging-{uuid.uuid4().hex}")
        stage_runs(run_rows(run_counts, run_rejects), staging)
        publish = publish_folder(spark, join_path(staging, folder), join_path(prod_root, folder))
    return spark.createDataFrame(
        [("counts", n_counts, publish), ("rejects", n_rejects, publish)], PROMOTION)


def export_run(spark: SparkSession, rows: DataFrame, export_root: str, kind: str, run_ts: str) -> DataFrame:
    """Write one run's text rows as headerless CSV under ``<kind>/run_ts=<id>/``; return them."""
    export_if_new(spark, rows, export_prefix(export_root, kind, run_ts))
    return rows
