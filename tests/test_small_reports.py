"""Reports on a few rows made up for the tests, with the rows they should give."""

import datetime as dt
import json
import os

import pytest

from curaflow import jobs
from curaflow.plans.expiry_sweep import run_expiry_sweep
from curaflow.sources.schemas import FACILITY_RECORDS, LANDING_LINES, US_STATES
from tests.test_robust_jobs import record

ONE, TWO, THREE, LAST = (dt.date(2025, 8, d) for d in (10, 11, 12, 13))
FILE = "landing/batch/2025-08-10/a.jsonl"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A tables folder with facilities that change, pause and differ in letter case, and a few landed lines."""
    path = str(tmp_path_factory.mktemp("tables"))
    lab = {"lab_name": "North", "certifications": ["CAP", None, "CAP"]}
    found = [record(1, snapshot_date=ONE), record(1, snapshot_date=TWO, employee_count="13"), record(1, snapshot_date=LAST),
             record(2, snapshot_date=ONE), record(2, snapshot_date=LAST, services=["Lab", " Lab ", None, "X"], labs=[lab]),
             record(2, "2025-01-01", snapshot_date=LAST, facility_id="fac00002", facility_name="Other"),
             record(3, "2025-01-01", snapshot_date=LAST, facility_id=" FAC00003 "),
             record(4, snapshot_date=THREE, employee_count="-1"), record(4, snapshot_date=THREE, facility_id=None), record(5, snapshot_date=THREE)]
    rows = [tuple((r | {"source_file": "bronze/batch/x/f.jsonl"})[name] for name in FACILITY_RECORDS.names) for r in found]
    lines = ['{"facility_id": 412.50, "employee_count": 12.0}', "{broken", " ",
             '{"facility_id":"FAC1","snapshot_date":"2025-08-10","employee_count":1e3,"services":["a",5.0,null,{}],"location":"x","labs":null}']
    for name, data, schema in (("facility_records", rows, FACILITY_RECORDS), ("us_states", [("TX", "Texas")], US_STATES),
                               ("landing_lines", [(FILE, k + 1, line) for k, line in enumerate(lines)], LANDING_LINES)):
        spark.createDataFrame(data, schema).write.parquet(os.path.join(path, f"{name}.parquet"))
    return path


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=str)


def test_history_has_a_row_for_each_unchanged_period(spark, folder):
    found = rows(jobs.facility_history_scd(spark, folder).where("facility_id = 'FAC00001'"),
                 "valid_from", "valid_to", "next_from", "snapshots", "employee_count")
    assert found == [(ONE, ONE, TWO, 1, 12), (TWO, TWO, LAST, 1, 13), (LAST, LAST, None, 1, 12)]


def test_gaps_count_the_snapshots_between(spark, folder):
    found = rows(jobs.facility_presence_gaps(spark, folder).where("facility_id like 'FAC%'"))
    assert found == [("FAC00001", ONE, LAST, 3, 1), ("FAC00002", ONE, LAST, 2, 2), ("FAC00003", LAST, LAST, 1, 0), ("FAC00005", THREE, THREE, 1, 0)]


def test_ids_that_differ_in_case(spark, folder):
    assert rows(jobs.id_case_collisions(spark, folder)) == [(LAST, "FAC00002", 2, ["FAC00002", "fac00002"])]


def test_services_labs_and_missing_accreditations(spark, folder):
    assert rows(jobs.services_per_state(spark, folder)) == [("TX", "Lab", 3), ("TX", "X", 1)]
    assert rows(jobs.lab_certifications(spark, folder)) == [(LAST, "North", "CAP", 1)]
    assert rows(jobs.unaccredited_facilities(spark, folder)) == [("FAC00003", "TX", dt.date(2025, 1, 1), 1)]


def test_reject_shares(spark, folder):
    assert rows(jobs.reject_reason_summary(spark, folder)) == [
        (THREE, "employee_count_negative_or_null", 1, 1, 1 / 3), (THREE, "facility_id_does_not_start_with_FAC", 1, 0, 1 / 3)]


def test_landed_records_keep_what_was_written(spark, folder):
    found = {r.line_no: r for r in jobs.parse_bronze_records(spark, folder).collect()}
    assert sorted(found) == [1, 2, 4]
    assert (found[1].facility_id, found[1].employee_count) == ("412.50", "12.0")
    assert all(found[2][name] is None for name in FACILITY_RECORDS.names if name != "source_file")
    assert (found[4].employee_count, found[4].services, found[4].location, found[4].snapshot_date) == ("1e3", ["a", "5.0", None, None], None, ONE)


def test_drift_names_the_field_and_the_issue(spark, folder):
    found = {(r.field, r.issue): r.lines for r in jobs.schema_drift_report(spark, folder).collect()}
    assert found == {("facility_id", "wrong_type"): 1, ("employee_count", "wrong_type"): 2, ("location", "wrong_type"): 1,
                     ("location", "missing"): 1, ("labs", "null"): 1, ("labs", "missing"): 1, ("services", "missing"): 1,
                     ("accreditations", "missing"): 2, ("facility_name", "missing"): 2, ("snapshot_date", "missing"): 1}


def test_the_sweep_writes_one_report_file(spark, folder):
    lines = spark.createDataFrame([(FILE, k, json.dumps(record(k) | {"snapshot_date": "2025-08-10"})) for k in range(40)], LANDING_LINES)
    out = os.path.join(folder, "sweep")
    summary = run_expiry_sweep(spark, lines.repartition(8), out, LAST).first()
    assert (summary.processed_files, summary.expiring, summary.rejected) == (1, 40, 0)
    files = [f for f in os.listdir(os.path.join(out, "expiring_csv", "run_date=2025-08-13")) if f.endswith(".csv")]
    assert len(files) == 1
