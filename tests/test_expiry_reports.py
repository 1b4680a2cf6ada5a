"""Reports on expiring accreditations, quarantined lines and stored counts, on a few made-up rows."""

import datetime as dt
import json

from curaflow.operators import history, reports
from curaflow.sources.schemas import FACILITY_RECORDS, LANDING_LINES
from tests.test_robust_jobs import line, record

AS_OF = "2025-08-13"
FOLDER = "landing/batch/2025-08-10"


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=str)


def landed(spark):
    """Two files: expiries 0, 30, 31 and 91 days ahead, a past one, and four kinds of faulty lines."""
    bad = [json.dumps(json.loads(line(8, "2025-09-01")) | {"employee_count": -0.5e1}), "{broken", line(9, "soon")]
    one = [line(1, "2025-08-13"), line(1, "2025-09-12"), line(2, "2025-09-13"), *bad]
    two = [line(3, "2025-11-12"), line(4, "2025-08-12"), line(5, "2025-09-01").replace("FAC", "LAB"), "", "[1]"]
    found = [(f"{FOLDER}/{name}.jsonl", k + 1, text) for name, lines in (("a", one), ("b", two)) for k, text in enumerate(lines)]
    return spark.createDataFrame(found, LANDING_LINES)


def test_a_renewal_needs_two_expiry_dates(spark):
    later = dt.date(2025, 8, 12)
    found = [record(1, "2025-09-01"), record(1, "2026-09-01", snapshot_date=later), record(2), record(2, snapshot_date=later),
             record(3, "soon"), record(3, "2026-01-01", snapshot_date=later)]
    bronze = spark.createDataFrame([tuple((r | {"source_file": "f"})[name] for name in FACILITY_RECORDS.names) for r in found],
                                   FACILITY_RECORDS)
    assert rows(history.accreditation_renewals(bronze), "facility_id", "earliest_expiry", "latest_expiry") == \
        [("FAC00001", dt.date(2025, 9, 1), dt.date(2026, 9, 1))]


def test_drift_compares_the_latest_stored_count(spark):
    day = dt.date(2025, 8, 10)
    columns = "state_name string, state_code string, facilities_currently_accredited bigint, snapshot_date date, run_ts string"
    stored = spark.createDataFrame([("Texas", "TX", 5, day, "1"), ("Texas", "TX", 7, day, "2"), ("Ohio", "OH", 1, day, "1")], columns)
    recount = spark.createDataFrame([("Texas", "TX", 9, day, "3"), ("Utah", "UT", 2, day, "3")], columns)
    assert rows(reports.state_count_drift(stored, recount)) == \
        [("OH", day, 1, None, None), ("TX", day, 7, 9, 2), ("UT", day, None, 2, None)]
