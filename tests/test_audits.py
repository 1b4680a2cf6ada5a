"""Audit reports on small hand-made tables."""

import datetime as dt

from curaflow.operators import audits
from curaflow.operators.history import facility_snapshot_diff
from curaflow.sources.schemas import CURATED_LOADS, CURATED_METRICS, LANDING_FILES, LANDING_LINES, STATE_COUNTS


def test_count_history(spark):
    runs = [f"2025-07-{d}-10-00-00-abcdef" for d in (15, 16, 17, 18)]
    counts = spark.createDataFrame([("Texas", "TX", 3, None, runs[0]), ("Texas", "TX", 3, None, runs[2]),
                                    ("Texas", "TX", 5, "2025-07-15", runs[1])], STATE_COUNTS)
    rejects = spark.createDataFrame([(runs[3],), (runs[3],)], "run_ts string")
    found = audits.state_count_history(counts, rejects).orderBy("snapshot_date", "run_ts")
    assert [(r.run_time.day, r.write_no, r.runs_unchanged) for r in found.collect()] == [(15, 1, 1), (17, 2, 1), (16, 1, 2)]


def test_load_summary_counts_a_date_once(spark):
    day, later = dt.date(2025, 7, 15), dt.date(2025, 7, 16)
    at = dt.datetime(2025, 7, 17, 9)
    loads = spark.createDataFrame([("a", at, "metrics", day), ("a", at, "metrics", day), ("a", at, "rejects", None),
                                   ("b", at + dt.timedelta(hours=1), "metrics", day),
                                   ("b", at + dt.timedelta(hours=1), "metrics", later), ("c", at, None, None)], CURATED_LOADS)
    metrics = spark.createDataFrame([(day,), (day,), (later,)], "snapshot_date date")
    rejects = spark.createDataFrame([(None,), (None,), (day,)], "snapshot_date date")
    found = audits.curated_load_summary(loads, metrics, rejects).drop("run_time").orderBy("run_id").collect()
    assert [tuple(r) for r in found] == [("a", [day], 2, 2), ("b", [later], 1, 0), ("c", [], 0, 0)]


def test_landing_reports(spark):
    one, two = "landing/batch/2025-07-15/a.jsonl", "landing/batch/manual upload/b.jsonl"
    files = spark.createDataFrame([(one, 9, dt.datetime(2025, 7, 17, 1)), (two, 0, dt.datetime(2025, 7, 18, 1)),
                                   ("landing/c.txt", 5, dt.datetime(2025, 7, 18, 1))], LANDING_FILES)
    # Made-up broken lines.
    rows = [{"source_file": f, "line_no": n, "line": "{broken"} for f, n in ((one, 1), (one, 2), (two, 1))]
    lines = spark.createDataFrame([tuple(r[f.name] for f in LANDING_LINES.fields) for r in rows], LANDING_LINES)
    late = audits.landing_file_timeliness(files, lines).orderBy("source_file").collect()
    assert [(r.source_file, r.days_late, r.lines) for r in late] == [(one, 2, 2), (two, None, 1)]
    trend = audits.quarantine_trend(files, lines).orderBy("run_date").collect()
    assert [tuple(r) for r in trend] == [(dt.date(2025, 7, 17), "json_decode_error", 2, 2),
                                         (dt.date(2025, 7, 18), "json_decode_error", 3, 1)]


def test_snapshot_diff(spark):
    days = [dt.date(2025, 7, d) for d in (15, 17, 18)]
    rows = [("a", 1, days[0]), ("a", 1, days[1]), ("a", 2, days[2]), ("b", 1, days[0]), ("b", 1, days[2]), ("c", 1, days[1])]
    metrics = spark.createDataFrame([(i, "Clinic", n, 1, None, d) for i, n, d in rows], CURATED_METRICS)
    found = facility_snapshot_diff(metrics).orderBy("snapshot_date").collect()
    # Facilities, added, removed, changed.
    assert [tuple(r) for r in found] == [(days[0], 2, 2, 0, 0), (days[1], 2, 1, 1, 0), (days[2], 2, 1, 1, 1)]
