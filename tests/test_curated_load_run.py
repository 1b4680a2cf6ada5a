"""The whole daily load on made-up rows: what it appends, what it logs, and a second run."""

import datetime as dt

from curaflow.plans.curated_load import run_curated_load
from curaflow.sources.schemas import FACILITY_RECORDS


def test_load_run_appends_once(spark, tmp_out):
    good, bad = dt.date(2025, 7, 1), dt.date(2025, 7, 2)
    rows = [("FAC1", "Clinic", None, "5", None, None, None, day, "f") for day in (good, good)]
    rows += [("X", "Clinic", None, "5", None, None, None, bad, "f"), ("X", "Clinic", None, "5", None, None, None, None, "f")]
    bronze = spark.createDataFrame(rows, FACILITY_RECORDS)
    paths = [f"{tmp_out}/{name}" for name in ("metrics", "rejects", "loads")]

    def run():
        return sorted(tuple(r)[1:] for r in run_curated_load(spark, bronze, *paths).collect())

    assert run() == [(good, 1, 0), (bad, 0, 1)]
    assert run() == [(good, 0, 0), (bad, 0, 0)]
    log = spark.read.parquet(paths[2]).select("target", "snapshot_date").collect()
    assert sorted(map(tuple, log)) == [("metrics", good), ("rejects", bad)]
