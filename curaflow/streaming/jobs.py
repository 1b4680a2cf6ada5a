"""Streaming drivers: the batch jobs run per micro-batch of newly arrived files.

Every driver reads a file source with a declared schema, processes each
micro-batch in ``foreachBatch`` and keeps its progress in a checkpoint
folder, so a restart resumes after the last committed batch.  Each batch's
effect is idempotent, so a batch replayed after a failure changes nothing:

* curated upsert: per-key ``min`` of the preference order is idempotent
* first write: a date already in the target is skipped
* live state counts: merging facilities is idempotent, and counts are replaced
* expiry stream: each batch writes its own ``batch_id=<n>`` folder, overwritten on replay
* arrival trigger: the run id is derived from the batch, and a run already stored is skipped
"""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curaflow.operators import curated as C
from curaflow.operators import expiry as X
from curaflow.operators import state_report as SR
from curaflow.operators.arrivals import accepted
from curaflow.operators.state_report import parse_day
from curaflow.plans.state_report_run import run_state_report
from curaflow.sinks.fs import join_path, path_exists
from curaflow.sinks.tables import append_rows, overwrite_partitions
from curaflow.sources.landing import parse_bronze_records
from curaflow.sources.ndjson import stream_ndjson_lines
from curaflow.sources.schemas import (CURATED_METRICS, EXPIRING, FACILITY_RECORDS, FILE_ARRIVALS,
                                      STATE_COUNTS)
from curaflow.sources.tables import read_parquet_table


def _file_stream(spark: SparkSession, source_dir: str, schema, max_files: int, fmt: str = "parquet") -> DataFrame:
    return (spark.readStream.format(fmt).schema(schema).option("maxFilesPerTrigger", max_files)
            .load(source_dir))


def _run(query_writer, checkpoint: str):
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def merge_curated_batch(spark: SparkSession, batch: DataFrame, target_path: str) -> None:
    """Merge one batch of bronze rows into the curated table.

    The batch's best row per (snapshot_date, id) is combined with the stored
    rows of the same snapshot dates, the preferred row per key is kept, and
    only those date partitions are rewritten.
    """
    new = C.facility_metrics(batch).checkpoint()
    dates = [r["snapshot_date"] for r in new.select("snapshot_date").distinct().collect()]
    if not dates:
        return
    stored = read_parquet_table(spark, target_path, CURATED_METRICS).where(F.col("snapshot_date").isin(dates))
    as_valid = stored.select(
        F.col("facility_id").alias("c_id"), F.col("facility_name").alias("c_name"),
        F.col("employee_count").alias("c_count"), F.col("number_of_offered_services").alias("c_services"),
        F.col("expiry_date_of_first_accreditation").alias("c_expiry"), "snapshot_date")
    incoming = new.select(
        F.col("facility_id").alias("c_id"), F.col("facility_name").alias("c_name"),
        F.col("employee_count").alias("c_count"), F.col("number_of_offered_services").alias("c_services"),
        F.col("expiry_date_of_first_accreditation").alias("c_expiry"), "snapshot_date")
    merged = C.dedup_metrics(as_valid.unionByName(incoming)).checkpoint()
    overwrite_partitions(merged, target_path)


def stream_curated_upsert(spark: SparkSession, source_dir: str, target_path: str, checkpoint: str,
                          max_files: int = 1) -> DataFrame:
    """Keep the curated table current as bronze files arrive; returns the final table."""
    stream = _file_stream(spark, source_dir, FACILITY_RECORDS, max_files)
    writer = stream.writeStream.foreachBatch(lambda df, _: merge_curated_batch(spark, df, target_path))
    _run(writer, checkpoint)
    return read_parquet_table(spark, target_path, CURATED_METRICS)


def first_write_batch(spark: SparkSession, batch: DataFrame, target_path: str) -> None:
    """Append curated rows of the batch's dates that the target does not hold yet."""
    current = read_parquet_table(spark, target_path, CURATED_METRICS)
    dates = [r["snapshot_date"] for r in C.new_snapshot_dates(batch, current).collect()]
    if dates:
        append_rows(C.facility_metrics(batch.where(F.col("snapshot_date").isin(dates))), target_path)


def stream_curated_first_write(spark: SparkSession, source_dir: str, target_path: str, checkpoint: str,
                               max_files: int = 1) -> DataFrame:
    """The daily curated load on every arriving bronze file; the first load of a date wins."""
    stream = _file_stream(spark, source_dir, FACILITY_RECORDS, max_files)
    writer = stream.writeStream.foreachBatch(lambda df, _: first_write_batch(spark, df, target_path))
    _run(writer, checkpoint)
    return read_parquet_table(spark, target_path, CURATED_METRICS)


def expiry_batch(batch: DataFrame, batch_id: int, out_root: str, as_of: _dt.date, window_days: int) -> None:
    events = X.sweep_events(batch, as_of).checkpoint()
    tag = f"batch_id={batch_id}"
    X.expiring_from_events(events, as_of, window_days).write.mode("overwrite").parquet(
        join_path(out_root, "expiring", tag))
    (X.quarantine_from_events(events).write.mode("overwrite").option("ignoreNullFields", "false")
     .json(join_path(out_root, "quarantine", tag)))


def stream_expiry_sweep(spark: SparkSession, root: str, out_root: str, checkpoint: str,
                        as_of: str | _dt.date, window_days: int = 180, max_files: int = 1000) -> DataFrame:
    """Expiring rows and quarantine per batch of raw files that land below ``root``; returns all expiring rows."""
    day = parse_day(as_of)
    writer = stream_ndjson_lines(spark, root, max_files).writeStream.foreachBatch(
        lambda df, bid: expiry_batch(df, bid, out_root, day, window_days))
    _run(writer, checkpoint)
    path = join_path(out_root, "expiring")
    if not path_exists(spark, path):
        return spark.createDataFrame([], EXPIRING)
    return spark.read.schema(EXPIRING).parquet(path).select(*[f.name for f in EXPIRING.fields])


def live_counts_batch(spark: SparkSession, lines: DataFrame, states: DataFrame, flags_path: str, counts_path: str,
                      as_of: _dt.date) -> None:
    """Correct the stored counts of the snapshots that a batch of landed lines has facilities for.

    ``flags_path`` remembers each counted facility and whether it is accredited, so a facility that
    several files name counts once.  Merging is idempotent, and the counts follow from the
    merged facilities, so a batch can be replayed after a stop at any point.
    """
    new = SR.facility_flags(parse_bronze_records(lines), states, as_of).checkpoint()
    days = [r["snapshot"] for r in new.select("snapshot").distinct().collect()]
    if not days:
        return
    touched = F.col("snapshot").isin([d for d in days if d]) | (F.col("snapshot").isNull() & F.lit(None in days))
    known = read_parquet_table(spark, flags_path, new.schema).where(touched)
    merged = (known.unionByName(new).groupBy("state_name", "state", "snapshot", "uid")
              .agg(F.max("has_current").alias("has_current")).checkpoint())
    overwrite_partitions(merged, flags_path, partition_by="snapshot")
    overwrite_partitions(SR.count_accredited(merged, SR.make_run_id()), counts_path)


def live_state_counts(spark: SparkSession, root: str, states: DataFrame, flags_path: str, counts_path: str, checkpoint: str,
                      as_of: str | _dt.date, max_files: int = 1000) -> DataFrame:
    """Keep the accredited facilities per state current while raw files land; returns the final table."""
    day = parse_day(as_of)
    writer = stream_ndjson_lines(spark, root, max_files).writeStream.foreachBatch(
        lambda df, _: live_counts_batch(spark, df, states, flags_path, counts_path, day))
    _run(writer, checkpoint)
    return read_parquet_table(spark, counts_path, STATE_COUNTS)


def batch_run_id(batch: DataFrame, checkpoint: str, batch_id: int) -> str | None:
    """A repeatable run id for a batch: its latest accepted event time and a hash of the batch."""
    row = batch.where(accepted(F.col("event_name"), F.col("object_key"))).agg(
        F.max("event_time").alias("t")).first()
    if row is None or row["t"] is None:
        return None
    stamp = row["t"].strftime("%Y-%m-%d-%H-%M-%S")
    suffix = hashlib.sha256(f"{checkpoint}#{batch_id}".encode()).hexdigest()[:6]
    return f"{stamp}-{suffix}"


def arrival_batch(spark: SparkSession, batch: DataFrame, batch_id: int, checkpoint: str, bronze: DataFrame,
                  states: DataFrame, counts_path: str, rejects_path: str, export_root: str,
                  as_of: _dt.date) -> None:
    run_ts = batch_run_id(batch, checkpoint, batch_id)
    if run_ts is None:
        return
    # A replay of a half-finished run appends only what is not stored yet.
    run_state_report(spark, bronze, states, counts_path, rejects_path, export_root, as_of,
                     strict=True, run_ts=run_ts)


def on_file_arrival(spark: SparkSession, arrivals_dir: str, bronze: DataFrame, states: DataFrame,
                    counts_path: str, rejects_path: str, export_root: str, checkpoint: str,
                    as_of: str | _dt.date, max_files: int = 1) -> DataFrame:
    """Each batch with an accepted arrival runs the state report over the whole bronze table."""
    day = as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(as_of)
    stream = _file_stream(spark, arrivals_dir, FILE_ARRIVALS, max_files)
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: arrival_batch(spark, df, bid, checkpoint, bronze, states, counts_path,
                                      rejects_path, export_root, day))
    _run(writer, checkpoint)
    return read_parquet_table(spark, counts_path, STATE_COUNTS)
