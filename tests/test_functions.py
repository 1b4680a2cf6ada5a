"""Edge cases of the column functions, checked against plain Python definitions."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curaflow.functions.dates import iso_prefix_date, strict_iso_date
from curaflow.functions.numbers import whole_number
from curaflow.functions.paths import batch_segment, folder_date, snapshot_from_path, source_stem
from curaflow.functions.text import WHITESPACE, trim_ws


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def py_fromiso(raw):
    try:
        return dt.datetime.fromisoformat(raw[:10]).date()
    except (ValueError, TypeError):
        return None


def test_trim_removes_every_python_whitespace(spark):
    values = ["\t a 　", " b ", " \x1cc\x85", "d"]
    assert one_col(spark, values, trim_ws) == [v.strip() for v in values]
    assert len(WHITESPACE) == 29


def test_whole_number_bounds(spark):
    values = ["12", " 12 ", "+7", "-1", "12.5", "n/a", "", None, "3000000000", "99999999999999999999"]
    assert one_col(spark, values, lambda c: whole_number(c, 64)) == \
        [12, 12, 7, -1, None, None, None, None, 3000000000, None]
    assert one_col(spark, values, lambda c: whole_number(c, 32)) == \
        [12, 12, 7, -1, None, None, None, None, None, None]


def test_strict_date(spark):
    values = ["2025-08-13", " 2025-08-13 ", "2025-02-30", "20250813", "2025-08-13T10:00:00Z", "2025-8-1", None]
    assert one_col(spark, values, strict_iso_date) == \
        [dt.date(2025, 8, 13), dt.date(2025, 8, 13), None, None, None, None, None]


def test_prefix_date_known_forms(spark):
    values = ["2025-08-10junk", "20250901", "2025-W33-1", "2025W331", "2025-W33", "2020-W53-7",
              "2025-W53-1", " 2025-09-01", "2025-09-01T10:00:00Z", "not-a-date", "2025-02-30", "",
              "2025W33T10", "2025W33123", "2025W33 24", "2025W331T1", "2025W33T", "20250813T", "2025-W33T1"]
    assert one_col(spark, values, iso_prefix_date) == [py_fromiso(v) for v in values]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="0123456789-WT :", min_size=6, max_size=11), min_size=1, max_size=30))
def test_prefix_date_matches_python(spark, values):
    assert one_col(spark, values, iso_prefix_date) == [py_fromiso(v) for v in values]


def test_paths(spark):
    paths = ["landing/batch/2025-07-15/upload_p000_0001.jsonl.gz", "landing/x.jsonl",
             "landing/batch/manual upload/a.jsonl", "bronze/batch/2025-08-10/f.jsonl", "a/batch//b.jsonl"]
    assert one_col(spark, paths, batch_segment) == ["2025-07-15", None, "manual upload", "2025-08-10", None]
    assert one_col(spark, paths, lambda c: snapshot_from_path(c, "2025-08-13")) == \
        ["2025-07-15", "2025-08-13", "manual upload", "2025-08-10", "2025-08-13"]
    assert one_col(spark, paths, source_stem) == ["upload_p000_0001", "x", "a", "f", "b"]
    assert one_col(spark, paths, folder_date) == [None, None, None, dt.date(2025, 8, 10), None]
