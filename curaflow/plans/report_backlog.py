"""Work off a backlog of storage notifications as if each had started its own report run.

Run after run, each accepted notification adds the files landed so far and stores the counts and
rejects that no earlier run has stored. A state and date is therefore stored by the run whose
file first has a valid row for it, and counts the facilities of that file. A reject is stored by the run whose
file first has it. Both follow from the order of the runs, so all runs are computed together
in one pass over the bronze table, instead of one pass per notification.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curaflow.operators import state_report as SR
from curaflow.operators.arrivals import accepted
from curaflow.plans.state_report_run import run_rows, stage_runs
from curaflow.session import scratch_path
from curaflow.sinks.fs import child_folders, join_path, publish_folder
from curaflow.sinks.tables import append_rows

ALERTS = T.StructType([T.StructField(name, T.StringType()) for name in ("object_key", "error", "run_ts")])


def _runs(arrivals: DataFrame) -> DataFrame:
    """One row per notification, with whether it is accepted and the id of its run."""
    # Rows with the same event id are copies, so any of them gives the values.
    events = arrivals.groupBy("event_id").agg(*[F.min(c).alias(c) for c in ("event_time", "event_name", "object_key")])
    stamp = F.date_format("event_time", "yyyy-MM-dd-HH-mm-ss")
    return events.select("event_id", "event_time", "object_key",
                         F.coalesce(accepted(F.col("event_name"), F.col("object_key")), F.lit(False)).alias("accepted"),
                         F.concat(stamp, F.lit("-"), F.substring(F.sha2("event_id", 256), 1, 6)).alias("run_ts"))


def backlog_rows(runs: DataFrame, bronze: DataFrame, states: DataFrame, as_of: str | _dt.date) -> DataFrame:
    """The counts and rejects that each run stores, with its ``turn`` (time and event id)."""
    turns = runs.where("accepted").groupBy(F.col("object_key").alias("source_file")).agg(
        F.min(F.struct("event_time", "event_id")).alias("turn"))
    landed = bronze.join(turns, "source_file")
    counts = (SR.facility_flags(landed, states, as_of, by=["turn"]).groupBy("state_name", "state", "snapshot", "turn")
              .agg(F.sum("has_current").alias("facilities"))
              .groupBy("state_name", F.col("state").alias("state_code"), F.col("snapshot").alias("snapshot_date"))
              .agg(F.min(F.struct("turn", "facilities")).alias("first"))
              .select("state_name", "state_code", F.col("first.facilities").alias("facilities_currently_accredited"), "snapshot_date",
                      "first.turn"))
    rejects = (SR.state_rule_rejects(landed, states, strict=True, by=["turn"]).drop("run_ts")
               .groupBy("state_name", *SR.REJECT_KEYS).agg(F.min("turn").alias("turn")))
    return run_rows(counts, rejects)


def run_report_backlog(spark: SparkSession, arrivals: DataFrame, bronze: DataFrame, states: DataFrame, prod_root: str,
                       alerts_path: str, as_of: str | _dt.date) -> DataFrame:
    """Publish every run that stored anything; return one row per notification with what its run stored.

    A run's counts and rejects appear under ``run_ts=<id>`` in one move, and a published run is never
    replaced, so the same backlog can be worked off again. A run that can't be published
    is written to ``alerts_path`` and has the outcome ``failed``; the others go on.
    """
    runs = _runs(arrivals)
    found = (backlog_rows(runs, bronze, states, as_of).withColumn("event_id", F.col("turn.event_id")).drop("turn")
             .join(runs.select("event_id", "run_ts"), "event_id"))
    kept = scratch_path(spark, "report-rows")
    found.write.parquet(kept)
    rows = spark.read.schema(found.schema).parquet(kept)
    staging = scratch_path(spark, "report-runs")
    stage_runs(rows.drop("event_id"), staging)
    failed = []
    for folder in child_folders(spark, staging):
        try:
            publish_folder(spark, join_path(staging, folder), join_path(prod_root, folder))
        except Exception as error:  # whatever the file system raises belongs in the alert
            failed.append((folder.removeprefix("run_ts="), str(error)))
    errors = spark.createDataFrame(failed, "run_ts string, error string")
    if failed:
        append_rows(runs.join(errors, "run_ts").select(*ALERTS.names), alerts_path, partition_by=None)

    stored = rows.groupBy("event_id").agg(F.count_if(F.col("target") == "counts").alias("processed"),
                                          F.count_if(F.col("target") == "rejects").alias("rejects"))
    done = runs.join(stored, "event_id", "left").join(errors, "run_ts", "left")
    outcome = (F.when(~F.col("accepted"), "ignored").when(F.col("error").isNotNull(), "failed")
               .when(F.col("processed").isNotNull(), "published").otherwise("empty"))
    zero = F.lit(0).cast("long")
    return done.select("event_id", "event_time", "object_key", outcome.alias("outcome"),
                       F.coalesce("processed", zero).alias("processed"), F.coalesce("rejects", zero).alias("rejects"))
