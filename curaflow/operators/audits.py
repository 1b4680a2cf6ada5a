"""Audits of past runs: what each load brought, which counts stood, and how late files were."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curaflow.functions.dates import DASHED
from curaflow.functions.paths import is_line_file
from curaflow.operators import expiry as X

RUN_STAMP = r"^\d{4}-\d{2}-\d{2}-\d{2}-\d{2}-\d{2}\z"


def state_count_history(stored_counts: DataFrame, stored_rejects: DataFrame) -> DataFrame:
    """Each stored count with its run's time and how many later runs left it standing."""
    ids = stored_counts.select("run_ts").union(stored_rejects.select("run_ts")).distinct()
    # The runs are few: one task numbers them.
    runs = ids.select("run_ts", F.row_number().over(Window.orderBy("run_ts")).alias("run_no"))
    n_runs = runs.count()
    history = Window.partitionBy("state_code", "snapshot_date").orderBy("run_ts")
    stamp = F.substring("run_ts", 1, 19)
    following = F.coalesce(F.lead("run_no").over(history), F.lit(n_runs + 1))
    return stored_counts.join(runs, "run_ts").select(
        *stored_counts.columns,
        F.when(stamp.rlike(RUN_STAMP), F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd-HH-mm-ss"))).alias("run_time"),
        F.row_number().over(history).cast("bigint").alias("write_no"),
        (following - F.col("run_no") - 1).cast("bigint").alias("runs_unchanged"))


def curated_load_summary(loads: DataFrame, metrics: DataFrame, rejects: DataFrame) -> DataFrame:
    """Per load run: the dates it loaded, and the curated rows and rejects it appended.

    A date that several runs list belongs to the earliest, so no stored row counts twice.
    """
    runs = loads.groupBy("run_id").agg(F.min("started_at").alias("run_time"))
    owned = (loads.where("target is not null").join(runs, "run_id").groupBy("target", "snapshot_date")
             .agg(F.min(F.struct("run_time", "run_id")).alias("first")).select("target", "snapshot_date", "first.run_id"))
    stored = (metrics.groupBy("snapshot_date").agg(F.count("*").alias("n")).withColumn("target", F.lit("metrics"))
              .unionByName(rejects.groupBy("snapshot_date").agg(F.count("*").alias("n")).withColumn("target", F.lit("rejects"))))
    o, s = owned.alias("o"), stored.alias("s")
    counted = o.join(s, (F.col("o.target") == F.col("s.target"))
                     & F.col("o.snapshot_date").eqNullSafe(F.col("s.snapshot_date")), "left")
    is_metrics, dated = F.col("o.target") == "metrics", F.col("o.snapshot_date").isNotNull()
    per_run = counted.groupBy("o.run_id").agg(
        F.array_sort(F.collect_set(F.when(is_metrics, F.col("o.snapshot_date")))).alias("dates"),
        F.sum(F.when(is_metrics & dated, F.col("s.n"))).alias("metrics"),
        F.sum(F.when(F.col("o.target") == "rejects", F.col("s.n"))).alias("rejects"))
    return runs.join(per_run, "run_id", "left").select(
        "run_id", "run_time", F.coalesce("dates", F.array().cast("array<date>")).alias("dates_loaded"),
        F.coalesce("metrics", F.lit(0)).cast("bigint").alias("rows_appended"),
        F.coalesce("rejects", F.lit(0)).cast("bigint").alias("rejects_appended"))


def landing_file_timeliness(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per line file: its size and lines, and how many days after its folder's date it landed."""
    counts = lines.where(is_line_file(F.col("source_file"))).groupBy("source_file").agg(F.count("*").alias("n"))
    folder = F.regexp_extract("source_file", "/batch/([^/]*)/", 1)
    out = files.where(is_line_file(F.col("source_file"))).join(counts, "source_file", "full")
    return out.withColumn("folder_date", F.when(folder.rlike(DASHED), F.try_to_date(folder, "yyyy-MM-dd"))).select(
        "source_file", "folder_date", "landed_at",
        F.date_diff(F.to_date("landed_at"), "folder_date").cast("bigint").alias("days_late"),
        F.col("size_bytes").cast("bigint"), F.coalesce("n", F.lit(0)).cast("bigint").alias("lines"))


def quarantine_trend(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Quarantine rows per reason for a sweep at the end of every day on which files landed.

    Every sweep reads all files landed so far. A file is parsed once, and its rejects count
    for each sweep from its landing day on.
    """
    landed = files.where(is_line_file(F.col("source_file"))).select(
        F.col("source_file").alias("source_key"), F.to_date("landed_at").alias("landed"))
    days = sorted(r[0] for r in landed.select("landed").distinct().collect())
    found = X.quarantine(lines, days[-1] if days else "1970-01-01").groupBy("source_key", "reject_reason").agg(
        F.count("*").alias("n"))
    sweeps = F.filter(F.array(*map(F.lit, days)).cast("array<date>"), lambda day: day >= F.col("landed"))
    return (found.join(landed, "source_key").groupBy("landed", "reject_reason").agg(F.sum("n").alias("n"))
            .select("landed", "reject_reason", "n", F.explode(sweeps).alias("run_date"))
            .groupBy("run_date", "reject_reason").agg(
                F.sum("n").cast("bigint").alias("rejected"),
                F.sum(F.when(F.col("landed") == F.col("run_date"), F.col("n")).otherwise(0)).cast("bigint").alias("new_rejected")))
