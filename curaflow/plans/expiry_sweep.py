"""The expiry sweep job: landed lines in, expiring report and quarantine out, summary back.

Layout under ``out_root``:

* ``expiring_csv/run_date=<d>/``      the expiring rows as one UTF-8 CSV with a header
* ``expiring_parquet/run_date=<d>/``  the same rows as Snappy Parquet
* ``quarantine/snapshot_date=<s>/source_key=<file>/``  NDJSON rejects per file

A rerun replaces that day's report and the quarantine of every file it read, also
where nothing is left to report.  A first run writes nothing for an empty result.
The parse is shared by all outputs: the sweep events are staged once.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curaflow.operators import expiry as X
from curaflow.operators.state_report import parse_day
from curaflow.session import scratch_path
from curaflow.sinks.fs import join_path, path_exists
from curaflow.sources.landing import list_input_files
from curaflow.sources.schemas import QUARANTINE

SUMMARY = T.StructType([
    T.StructField("processed_files", T.LongType()),
    T.StructField("expiring", T.LongType()),
    T.StructField("rejected", T.LongType()),
    T.StructField("snapshots", T.ArrayType(T.StringType())),
    T.StructField("csv_key", T.StringType()),
    T.StructField("parquet_path", T.StringType()),
])


def write_expiring(expiring: DataFrame, out_root: str, as_of: _dt.date, single_file: bool = True):
    """CSV and Parquet copies of the expiring rows under ``run_date=<as_of>/``.

    The report is one CSV file, so one task writes it; the rows are chosen in parallel before that.
    Without ``single_file`` every task writes its own part.
    """
    run = f"run_date={as_of.isoformat()}"
    csv_path = join_path(out_root, "expiring_csv", run)
    pq_path = join_path(out_root, "expiring_parquet", run)
    csv_df = expiring.repartition(1) if single_file else expiring
    (csv_df.write.mode("overwrite").option("header", "true").option("encoding", "UTF-8")
     .option("quote", '"').option("escape", '"').option("emptyValue", "").option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("lineSep", "\r\n").csv(csv_path))
    expiring.write.mode("overwrite").option("compression", "snappy").parquet(pq_path)
    return csv_path, pq_path


def write_quarantine(quarantined: DataFrame, out_root: str) -> str:
    """NDJSON rejects per snapshot and source file; nulls and non-ASCII text kept."""
    path = join_path(out_root, "quarantine")
    (quarantined.hint("rebalance", "snapshot_date", "source_key")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("ignoreNullFields", "false")
     .partitionBy("snapshot_date", "source_key").json(path))
    return path


def run_quarantine(spark: SparkSession, lines: DataFrame, out_root: str, as_of: str | _dt.date) -> DataFrame:
    """Write the quarantine of the given lines, and return what was written."""
    path = write_quarantine(X.quarantine(lines, as_of), out_root)
    return spark.read.schema(QUARANTINE).json(path).select(*QUARANTINE.names)


def clear_corrected_files(spark: SparkSession, out_root: str, read: DataFrame, quarantined: DataFrame) -> None:
    """Empty the quarantine of files that were read again and have no rejects any more."""
    path = join_path(out_root, "quarantine")
    keys = ["snapshot_date", "source_key"]
    if not path_exists(spark, path):
        return
    old = spark.read.schema("reason string, snapshot_date string, source_key string").json(path).select(keys).distinct()
    stale = old.join(read.select(keys), keys, "left_semi").join(quarantined.select(keys), keys, "left_anti").collect()
    if not stale:
        return
    name = f"curaflow_clear_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE TABLE {name} (reason STRING, snapshot_date STRING, source_key STRING) USING json "
              f"PARTITIONED BY (snapshot_date, source_key) LOCATION '{path}'")
    try:
        for row in stale:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (snapshot_date = :day, source_key = :file) "
                      "SELECT CAST(NULL AS STRING) WHERE false", {"day": row.snapshot_date, "file": row.source_key})
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def run_expiry_sweep(spark: SparkSession, lines: DataFrame, out_root: str, as_of: str | _dt.date,
                     window_days: int = 180, single_csv: bool = True) -> DataFrame:
    """Run the whole sweep and return its one-row summary."""
    day = parse_day(as_of)
    files = list_input_files(lines, day)
    file_stats = files.agg(F.count("*").alias("n"),
                           F.array_sort(F.collect_set("snapshot_date")).alias("snaps")).first()
    n_files = int(file_stats["n"])
    if n_files == 0:
        return spark.createDataFrame([(0, 0, 0, [], None, None)], SUMMARY)

    staged = scratch_path(spark, "sweep-events")
    parsed, seen = X.sweep_events(lines, day), Observation()
    # Counted while the events are written, so that nothing is read again for it.
    parsed.observe(seen, F.count_if(X.is_expiring(day, window_days)).alias("expiring"),
                   F.count_if(X.is_quarantined()).alias("rejected")).write.parquet(staged)
    n_expiring, n_rejected = seen.get["expiring"], seen.get["rejected"]
    events = spark.read.schema(parsed.schema).parquet(staged)
    expiring = X.expiring_from_events(events, day, window_days)
    quarantined = X.quarantine_from_events(events)
    csv_key = pq_path = None
    if n_expiring or path_exists(spark, join_path(out_root, "expiring_parquet", f"run_date={day.isoformat()}")):
        csv_key, pq_path = write_expiring(expiring, out_root, day, single_file=single_csv)
    read = files.select("snapshot_date", F.col("source_file").alias("source_key"))
    clear_corrected_files(spark, out_root, read, quarantined)
    if n_rejected:
        write_quarantine(quarantined, out_root)
    return spark.createDataFrame(
        [(n_files, n_expiring, n_rejected, list(file_stats["snaps"]),
          csv_key if n_expiring else None, pq_path if n_expiring else None)], SUMMARY)
