"""Jobs on small hand-made input: odd lines, corrected files, reruns and replays."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from curaflow.functions.dates import iso_prefix_date, strict_iso_date
from curaflow.operators.history import expiring_trend
from curaflow.operators.state_report import facility_flags
from curaflow.plans.expiry_sweep import run_expiry_sweep
from curaflow.plans.landing import land_ndjson_chunks
from curaflow.sources.landing import parse_bronze_records
from curaflow.sources.schemas import BRONZE_RECORD, FACILITY_RECORDS, LANDING_LINES

DAY = dt.date(2025, 8, 10)


def record(n: int, until: str | None = "2025-09-01", **changes) -> dict:
    """A made-up facility record."""
    row = {"facility_id": f"FAC{n:05d}", "facility_name": f"Clinic {n}, \"North\" ü",
           "location": {"address": "1 Oak St", "city": "Elm", "state": "TX", "zip": "75001"},
           "employee_count": "12", "services": ["Lab"], "labs": [],
           "accreditations": [{"accreditation_body": "NCQA", "accreditation_id": "NCQA001", "valid_until": until}],
           "snapshot_date": DAY}
    return row | changes


def line(n: int, until: str) -> str:
    return json.dumps(record(n, until, snapshot_date=DAY.isoformat()))


def test_dates_end_where_the_text_ends(spark):
    # Made up: dates with a line feed after them, which are no dates.
    rows = spark.createDataFrame([("2025-W40\n",), ("20250901\n",), ("2025-09-01",), ("2025-W40",)], "t string")
    found = [r[0] for r in rows.select(iso_prefix_date(F.col("t"))).collect()]
    assert found == [None, None, dt.date(2025, 9, 1), dt.date(2025, 9, 29)]
    assert rows.select(strict_iso_date(F.col("t")).alias("d")).where("d is not null").count() == 1


def test_filters_on_a_record_do_not_parse_its_line_again(spark, capsys):
    records = parse_bronze_records(spark.createDataFrame([("a.jsonl", 1, line(1, "2025-09-01"))], LANDING_LINES))
    states = spark.createDataFrame([("TX", "Texas")], "state_code string, state_name string")
    flags = facility_flags(records, states, "2025-08-13")
    assert [(r.uid, r.has_current) for r in flags.collect()] == [("FAC00001", 1)]
    flags.explain(True)
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert plan.count("parseJson") == 1


def test_landed_files_hold_every_record(spark, tmp_out):
    names = [f.name for f in FACILITY_RECORDS.fields]
    rows = [record(n, source_file="made-up.jsonl") for n in range(730)]
    rows += [record(n, source_file="made-up.jsonl", snapshot_date=dt.date(2025, 8, 11), services=None) for n in range(40)]
    bronze = spark.createDataFrame([tuple(r[n] for n in names) for r in rows], FACILITY_RECORDS).repartition(5)
    summary = {r.snapshot_date: (r.records, r.files) for r in land_ndjson_chunks(spark, bronze, tmp_out).collect()}
    assert {day: n for day, (n, _) in summary.items()} == {DAY: 730, dt.date(2025, 8, 11): 40}
    back = spark.read.schema(BRONZE_RECORD).json(os.path.join(tmp_out, "batch", "*", "*.jsonl"))
    fields = [f.name for f in BRONZE_RECORD.fields if f.name in names]
    assert back.select(fields).exceptAll(bronze.select(fields)).isEmpty() and back.count() == len(rows)
    files = [os.path.join(d, f) for d, _, found in os.walk(os.path.join(tmp_out, "batch")) for f in found if f.endswith(".jsonl")]
    assert max(sum(1 for _ in open(f, encoding="utf-8")) for f in files) <= 100


def test_sweep_replaces_a_corrected_file(spark, tmp_out):
    path = "landing/batch/2025-08-10/upload_p000_0000.jsonl"
    other = "landing/batch/2025-08-10/upload_p000_0001.jsonl"

    def sweep(*texts):
        rows = [{"source_file": f, "line_no": k + 1, "line": t} for k, (f, t) in enumerate(texts)]
        lines = spark.createDataFrame([tuple(r[f.name] for f in LANDING_LINES.fields) for r in rows], LANDING_LINES)
        run_expiry_sweep(spark, lines, tmp_out, "2025-08-13")
        kept = spark.read.schema("reason string, source_key string").json(os.path.join(tmp_out, "quarantine"))
        return (spark.read.parquet(os.path.join(tmp_out, "expiring_parquet")).count(),
                sorted(r.source_key for r in kept.select("source_key").distinct().collect()))

    assert sweep((path, "{broken"), (path, line(1, "2025-09-01")), (other, "{broken")) == (1, [path, other])
    # The first file comes again, corrected and with nothing that expires soon.
    assert sweep((path, line(1, "2031-09-01"))) == (0, [other])


def test_trend_counts_facilities_without_accreditations(spark):
    names = [f.name for f in FACILITY_RECORDS.fields]
    rows = [record(1), record(2, accreditations=None), record(3, "not-a-date")]
    bronze = spark.createDataFrame([tuple((r | {"source_file": "made-up"})[n] for n in names) for r in rows], FACILITY_RECORDS)
    assert [tuple(r) for r in expiring_trend(bronze).collect()] == [(DAY, 3, 1, 2)]
