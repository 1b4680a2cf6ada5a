"""Laws the load, report and streaming jobs must keep, on the smallest tables."""

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from curaflow.operators import curated as C
from curaflow.operators import state_report as SR
from curaflow.plans import curated_load as CL
from curaflow.plans import state_report_run as RR
from curaflow.session import configure
from curaflow.sinks.tables import write_partitioned_parquet
from curaflow.sources.schemas import CURATED_METRICS, STATE_COUNTS
from curaflow.sources.tables import read_parquet_table, read_table
from curaflow.streaming import jobs as S
from tests.conftest import tables

SMALL = "sf0.001"
AS_OF = "2025-08-13"


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def small(spark, name):
    configure(spark)
    return read_table(spark, tables(SMALL), name)


def test_incremental_twice_appends_nothing(spark, tmp_out):
    bronze = small(spark, "facility_records")
    target = os.path.join(tmp_out, "curated")
    write_partitioned_parquet(small(spark, "curated_metrics"), target)
    first = CL.append_new_snapshots(spark, bronze, target)
    assert first.count() > 0
    assert CL.append_new_snapshots(spark, bronze, target).count() == 0


def test_backfill_equals_one_increment(spark, tmp_out):
    bronze = small(spark, "facility_records")
    curated = small(spark, "curated_metrics")
    a, b = os.path.join(tmp_out, "a"), os.path.join(tmp_out, "b")
    write_partitioned_parquet(curated, a)
    write_partitioned_parquet(curated, b)
    CL.append_new_snapshots(spark, bronze, a)
    once = rows(read_parquet_table(spark, a, CURATED_METRICS))
    assert rows(CL.backfill_daily_loads(spark, bronze, b)) == once
    assert rows(CL.backfill_daily_loads(spark, bronze, b)) == once


def test_refresh_touches_only_chosen_dates_and_clears_empty(spark, tmp_out):
    bronze = small(spark, "facility_records")
    curated = small(spark, "curated_metrics")
    metrics, rejects = os.path.join(tmp_out, "m"), os.path.join(tmp_out, "r")
    write_partitioned_parquet(curated, metrics)
    write_partitioned_parquet(small(spark, "metric_rejects"), rejects)
    chosen = [dt.date(2025, 7, 20), dt.date(2030, 1, 1)]
    # A stored row for a date the bronze table has no rows for; it must be cleared.
    ghost = spark.createDataFrame([("FAC99999", "Ghost", 1, 0, None, dt.date(2030, 1, 1))], CURATED_METRICS)
    ghost.write.mode("append").partitionBy("snapshot_date").parquet(metrics)
    after = CL.refresh_snapshots(spark, bronze, metrics, rejects, chosen)
    others = curated.where(~F.col("snapshot_date").isin(chosen))
    fresh = C.facility_metrics(bronze.where(F.col("snapshot_date").isin(chosen)))
    assert rows(after) == rows(others) + rows(fresh)
    assert after.where(F.col("snapshot_date") == dt.date(2030, 1, 1)).count() == 0


def test_strict_rejects_law(spark):
    bronze = small(spark, "facility_records")
    default = C.facility_rejects(bronze)
    strict = C.facility_rejects(bronze, strict=True)
    assert rows(strict.where(F.col("facility_id").isNotNull())) == rows(default.where(F.col("facility_id").isNotNull()))
    null_ids = strict.where(F.col("facility_id").isNull())
    assert null_ids.where(F.col("reject_reason") != "facility_id_does_not_start_with_FAC").count() == 0
    assert null_ids.count() == bronze.where(F.btrim("facility_id").isNull() | (F.col("facility_id").isNull())).count()


def test_state_report_rerun_strict_adds_nothing(spark, tmp_out):
    bronze, states = small(spark, "facility_records"), small(spark, "us_states")
    counts, rejects = os.path.join(tmp_out, "c"), os.path.join(tmp_out, "r")
    write_partitioned_parquet(small(spark, "state_counts"), counts)
    write_partitioned_parquet(small(spark, "state_rejects"), rejects, partition_by="run_ts")
    first = RR.run_state_report(spark, bronze, states, counts, rejects, os.path.join(tmp_out, "x"), AS_OF,
                                strict=True, run_ts="2025-08-13-00-00-00-aaaaaa").first()
    assert first["inserted_processed"] > 0
    second = RR.run_state_report(spark, bronze, states, counts, rejects, os.path.join(tmp_out, "x"), AS_OF,
                                 strict=True, run_ts="2025-08-13-00-00-01-bbbbbb").first()
    assert second["inserted_processed"] == 0 and second["inserted_rejects"] == 0
    assert os.path.isdir(os.path.join(tmp_out, "x", "processed", "run_ts=2025-08-13-00-00-00-aaaaaa"))


def test_state_counts_never_overwritten(spark):
    bronze, states = small(spark, "facility_records"), small(spark, "us_states")
    counts = SR.accredited_per_state(bronze, states, AS_OF, run_ts="r")
    stored = small(spark, "state_counts")
    unseen = SR.unseen_state_counts(counts, stored, strict=True)
    keys = stored.select("snapshot_date", "state_code").distinct()
    assert unseen.join(keys, unseen["snapshot_date"].eqNullSafe(keys["snapshot_date"])
                       & (unseen["state_code"] == keys["state_code"])).count() == 0


def test_stream_upsert_restart_and_replay(spark, tmp_out):
    bronze = small(spark, "facility_records")
    source = os.path.join(tmp_out, "src")
    bronze.repartition(6, "source_file").write.parquet(source)
    target, ckpt = os.path.join(tmp_out, "curated"), os.path.join(tmp_out, "ckpt")
    S.stream_curated_upsert(spark, source, target, ckpt, max_files=2)
    want = rows(C.facility_metrics(bronze))
    assert rows(read_parquet_table(spark, target, CURATED_METRICS)) == want
    # A restart from the checkpoint finds nothing new and changes nothing.
    S.stream_curated_upsert(spark, source, target, ckpt, max_files=2)
    assert rows(read_parquet_table(spark, target, CURATED_METRICS)) == want
    # Replaying one batch's rows leaves the table unchanged.
    S.merge_curated_batch(spark, spark.read.parquet(source), target)
    assert rows(read_parquet_table(spark, target, CURATED_METRICS)) == want


def test_arrival_stream_replay_appends_nothing(spark, tmp_out):
    bronze, states = small(spark, "facility_records"), small(spark, "us_states")
    counts, rejects = os.path.join(tmp_out, "c"), os.path.join(tmp_out, "r")
    write_partitioned_parquet(small(spark, "state_counts"), counts)
    write_partitioned_parquet(small(spark, "state_rejects"), rejects, partition_by="run_ts")
    arrivals = os.path.join(tmp_out, "arrivals")
    small(spark, "file_arrivals").repartition(4).write.parquet(arrivals)
    ckpt = os.path.join(tmp_out, "ckpt")
    S.on_file_arrival(spark, arrivals, bronze, states, counts, rejects, os.path.join(tmp_out, "x"), ckpt, AS_OF)
    after = rows(read_parquet_table(spark, counts, STATE_COUNTS))
    S.on_file_arrival(spark, arrivals, bronze, states, counts, rejects, os.path.join(tmp_out, "x"), ckpt, AS_OF)
    assert rows(read_parquet_table(spark, counts, STATE_COUNTS)) == after
    expected = SR.unseen_state_counts(SR.accredited_per_state(bronze, states, AS_OF, run_ts="r"),
                                      small(spark, "state_counts"), strict=True)
    stored_keys = read_parquet_table(spark, counts, STATE_COUNTS).join(
        small(spark, "state_counts").select("run_ts").distinct(), "run_ts", "left_anti")
    assert stored_keys.count() == expected.count()
