"""Repairs, runs and raw folders on small tables made up for the tests."""

import datetime as dt
import gzip
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from curaflow.operators import curated as C
from curaflow.operators import state_report as SR
from curaflow.plans import state_report_run as RR
from curaflow.plans.landing import refresh_state_counts
from curaflow.plans.raw_load import load_raw_folders
from curaflow.plans.repair import repair_stale_dates
from curaflow.plans.report_backlog import run_report_backlog
from curaflow.sinks.tables import write_partitioned_parquet
from curaflow.sources.schemas import (CURATED_METRICS, FACILITY_RECORDS, FILE_ARRIVALS, METRIC_REJECTS, STATE_COUNTS, STATE_REJECTS,
                                      US_STATES)
from curaflow.sources.tables import read_parquet_table
from curaflow.streaming import jobs as S
from tests.test_robust_jobs import line, record

AS_OF = "2025-08-13"
DAYS = [dt.date(2025, 8, 1), dt.date(2025, 8, 2), None]


def rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def states(spark):
    return spark.createDataFrame([("TX", "Texas"), ("UT", "Utah")], US_STATES)


def bronze_rows(spark, files=4, per_file=12):
    """Facilities that recur over files and days, some with a bad count, an unknown state or an old accreditation."""
    found = []
    for n in range(files * per_file):
        place = {"address": None, "city": "Elm", "state": ["TX", "UT", "zz", None][n % 7 % 4], "zip": None}
        found.append(record(n % 9, ["2025-09-01", "2024-01-01"][n % 2], location=place, employee_count=str(n % 5 - 1),
                            snapshot_date=DAYS[n % 3], source_file=f"bronze/batch/2025-08-01/f{n // per_file}.jsonl"))
    return spark.createDataFrame([tuple(r[name] for name in FACILITY_RECORDS.names) for r in found], FACILITY_RECORDS)


def test_backlog_equals_one_run_after_another(spark, states, tmp_out):
    bronze = bronze_rows(spark)
    keys = [f"bronze/batch/2025-08-01/f{n}.jsonl" for n in (2, 0, 2, 3)] + ["bronze/batch/2025-08-01/_SUCCESS", "bronze/batch/x/none.jsonl"]
    # Two events at the same time, a later event for a known file, and a delivery that comes twice.
    events = [(f"e{9 - k}", dt.datetime(2025, 8, 1, 10 + k // 2), "ObjectCreated:Put", key, 5) for k, key in enumerate(keys)]
    arrivals = spark.createDataFrame([*events, events[0]], FILE_ARRIVALS)
    production, alerts = os.path.join(tmp_out, "production"), os.path.join(tmp_out, "alerts")
    found = {r.event_id: r for r in run_report_backlog(spark, arrivals, bronze, states, production, alerts, AS_OF).collect()}

    counts, rejects, landed = os.path.join(tmp_out, "c"), os.path.join(tmp_out, "r"), []
    for event_id, _, _, key, _ in sorted(events, key=lambda e: (e[1], e[0])):
        if not key.endswith(".jsonl"):
            assert found[event_id].outcome == "ignored"
            continue
        landed.append(key)
        run = RR.run_state_report(spark, bronze.where(F.col("source_file").isin(landed)), states, counts, rejects,
                                  os.path.join(tmp_out, "x"), AS_OF, strict=True, run_ts=event_id).first()
        stored = (run.inserted_processed, run.inserted_rejects)
        assert (found[event_id].processed, found[event_id].rejects) == stored
        assert found[event_id].outcome == ("published" if any(stored) else "empty")
    assert len(found) == len(events) and {"published", "empty"} <= {r.outcome for r in found.values()}
    for target, schema, path in (("counts", STATE_COUNTS, counts), ("rejects", STATE_REJECTS, rejects)):
        published = RR.read_published(spark, production, target, schema)
        assert rows(published.drop("run_ts")) == rows(read_parquet_table(spark, path, schema).drop("run_ts"))
    before = rows(RR.read_published(spark, production, "counts", STATE_COUNTS))
    run_report_backlog(spark, arrivals, bronze, states, production, alerts, AS_OF)
    assert rows(RR.read_published(spark, production, "counts", STATE_COUNTS)) == before


def test_repair_mends_all_tables_once(spark, states, tmp_out):
    bronze = bronze_rows(spark)
    paths = [os.path.join(tmp_out, name) for name in ("metrics", "rejects", "counts")]
    for path, table in zip(paths, (C.facility_metrics(bronze), C.facility_rejects(bronze, strict=True),
                                   SR.accredited_per_state(bronze, states, AS_OF, run_ts="first"))):
        write_partitioned_parquet(table, path)
    assert repair_stale_dates(spark, bronze, states, *paths, AS_OF).isEmpty()

    # A late row for one day and one for a day that was never loaded; another day lost its rows.
    late = [record(77, snapshot_date=day, source_file="late.jsonl") for day in (DAYS[0], dt.date(2025, 8, 9))]
    grown = bronze.where(~F.col("snapshot_date").eqNullSafe(F.lit(DAYS[1]))).unionByName(
        spark.createDataFrame([tuple(r[name] for name in FACILITY_RECORDS.names) for r in late], FACILITY_RECORDS))
    old = [read_parquet_table(spark, p, s) for p, s in zip(paths, (CURATED_METRICS, METRIC_REJECTS, STATE_COUNTS))]
    lost = [t.where(F.col("snapshot_date").cast("string") == DAYS[1].isoformat()).count() for t in old]
    found = {(r.target, r.snapshot_date): (r.removed, r.added) for r in repair_stale_dates(spark, grown, states, *paths, AS_OF).collect()}
    assert found == {("metrics", DAYS[0]): (0, 1), ("state_counts", DAYS[0]): (1, 1), ("metrics", DAYS[1]): (lost[0], 0),
                     ("rejects", DAYS[1]): (lost[1], 0), ("state_counts", DAYS[1]): (lost[2], 0)}
    assert repair_stale_dates(spark, grown, states, *paths, AS_OF).isEmpty()
    stored = read_parquet_table(spark, paths[0], CURATED_METRICS)
    assert rows(stored) == rows(C.facility_metrics(grown).where(F.col("snapshot_date") == DAYS[0]))


def test_runs_and_refreshes_share_one_table(spark, states, tmp_out):
    bronze, counts = bronze_rows(spark), os.path.join(tmp_out, "counts")
    RR.run_state_report(spark, bronze, states, counts, os.path.join(tmp_out, "r"), os.path.join(tmp_out, "x"), AS_OF, run_ts="run")
    before = read_parquet_table(spark, counts, STATE_COUNTS).collect()
    after = refresh_state_counts(spark, counts, bronze, states, [DAYS[0]], AS_OF, run_ts="repair").collect()
    day = DAYS[0].isoformat()
    assert Counter(r for r in after if r.snapshot_date != day) == Counter(r for r in before if r.snapshot_date != day)
    mended = [r for r in after if r.snapshot_date == day]
    assert {r.run_ts for r in mended} == {"repair"} and len(mended) == sum(r.snapshot_date == day for r in before) > 0


def test_a_stopped_promotion_is_done_by_the_next(spark, tmp_out, monkeypatch):
    counts = spark.createDataFrame([("Texas", "TX", 3, "2025-08-01", "a"), ("Utah", "UT", 1, None, "b")], STATE_COUNTS)
    rejects = spark.createDataFrame([("Texas", "TX", "x1", "state_invalid", None, "a")], STATE_REJECTS)

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(RR, "publish_folder", stop)
        with pytest.raises(OSError):
            RR.promote_run(spark, counts, rejects, tmp_out, "a")
    assert RR.read_published(spark, tmp_out, "counts", STATE_COUNTS).isEmpty()
    results = [[tuple(r) for r in RR.promote_run(spark, counts, rejects, tmp_out, run).collect()] for run in ("a", "a", "none")]
    assert results == [[("counts", 1, True), ("rejects", 1, True)], [("counts", 1, False), ("rejects", 1, False)],
                       [("counts", 0, False), ("rejects", 0, False)]]
    assert rows(RR.read_published(spark, tmp_out, "rejects", STATE_REJECTS)) == rows(rejects)


def test_raw_folders_outside_the_range_are_never_opened(spark, tmp_out):
    def land(name, data):
        path = os.path.join(tmp_out, "raw", "landing", "batch", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as file:
            file.write(gzip.compress(data) if name.endswith(".gz") and b"{" in data else data)

    text = "\n".join([line(1, "2025-09-01"), "{broken", "", json.dumps({"facility_id": "x"}), line(1, "2026-09-01")]).encode()
    land("2025-08-01/a.jsonl", text)
    land("2025-08-02/b.jsonl.gz", text)
    # No gzip data: opening these would fail.
    for folder in ("2025-08-03", "manual upload", "2025-02-30"):
        land(f"{folder}/c.jsonl.gz", b"not compressed")
    out = [os.path.join(tmp_out, name) for name in ("m", "r")]
    found = load_raw_folders(spark, os.path.join(tmp_out, "raw"), "landing/batch", "2025-07-01", "2025-08-02", *out).collect()
    assert sorted((r.facility_id, r.snapshot_date, r.expiry_date_of_first_accreditation) for r in found) == [
        ("FAC00001", day, dt.date(2025, 9, 1)) for day in (DAYS[0], DAYS[1])]
    reasons = Counter((r.reject_reason, r.snapshot_date) for r in read_parquet_table(spark, out[1], METRIC_REJECTS).collect())
    assert reasons == {(reason, day): 1 for day in DAYS[:2] for reason in ("json_decode_error", "facility_id_does_not_start_with_FAC")}
    empty = load_raw_folders(spark, os.path.join(tmp_out, "raw"), "landing/batch", "2020-01-01", "2020-01-02", out[0] + "2", out[1] + "2")
    assert empty.isEmpty()


def test_live_counts_follow_the_files(spark, states, tmp_out):
    root, flags, counts, checkpoint = (os.path.join(tmp_out, name) for name in ("raw", "facilities", "counts", "checkpoint"))
    os.makedirs(root)

    def land(name, *found):
        text = "".join(json.dumps(r | {"snapshot_date": str(r["snapshot_date"])}) + "\n" for r in found)
        with open(os.path.join(root, name), "wb") as file:
            file.write(gzip.compress(text.encode()) if name.endswith(".gz") else text.encode())

    def live():
        found = S.live_state_counts(spark, root, states, flags, counts, checkpoint, AS_OF, max_files=1)
        return {(r.state_code, r.snapshot_date): r.facilities_currently_accredited for r in found.collect()}

    land("a.jsonl", record(1), record(2, "2024-01-01"), record(3, snapshot_date="none"))
    land("b.jsonl.gz", record(1), record(4))
    land("skipped.txt", record(9))
    assert live() == {("TX", "2025-08-10"): 2, ("TX", None): 1}
    # A later file corrects a stored count; a restart without new files changes nothing.
    land("c.jsonl", record(2), {"snapshot_date": "2025-08-10"})
    assert live() == {("TX", "2025-08-10"): 3, ("TX", None): 1}
    assert live() == {("TX", "2025-08-10"): 3, ("TX", None): 1}
