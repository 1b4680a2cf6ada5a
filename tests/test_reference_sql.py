"""Each query with a reference SQL file returns the same multiset of rows as DuckDB."""

import os
from collections import Counter

import duckdb
import pytest

from curaflow import jobs
from curaflow.operators.reference_sql import load_reference_sql
from curaflow.session import configure
from tests.conftest import tables

TABLES = ["facility_records", "landing_lines", "file_arrivals", "us_states", "curated_metrics",
          "metric_rejects", "state_counts", "state_rejects"]
REFERENCE = load_reference_sql()


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    return cols, cur.fetchall()


def normalize(value):
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(value)
    return value


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_query_matches_reference_sql(spark, name, folder):
    configure(spark)
    path = tables(folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    cols, expected = duckdb_rows(path, REFERENCE[name])
    df = getattr(jobs, name)(spark, path).select(*cols)
    got = [tuple(normalize(v) for v in r) for r in df.collect()]
    want = [tuple(normalize(v) for v in r) for r in expected]
    assert Counter(got) == Counter(want)
