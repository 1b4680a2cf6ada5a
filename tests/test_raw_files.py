"""Raw NDJSON files: line numbers of plain, gzip and split files, and tolerant records."""

import gzip
import io
import json

from curaflow.sources.ndjson import read_bronze_json, read_ndjson_lines


def test_lines_are_exact_however_files_are_read(spark, tmp_path):
    # Made-up lines: empty, blank and repeated ones, byte-order marks, and every kind of line end.
    mark = chr(0xFEFF)
    texts = {"batch/2025-08-10/a.jsonl": "".join(f'{{"n": {n}, "t": "ü"}}\n' for n in range(900)) + "\n  \n  \n",
             "batch/manual upload/b c+d%20.jsonl": mark + "first\n" + mark + "second", "batch/d.jsonl.gz": "x\ry\r\n\nz\n",
             "marked.jsonl.gz": mark + "{}\n", "ends.jsonl": "a\r\nb\rc\n\r\n", "empty.jsonl": "", "skipped.txt": "no\n"}
    for name, text in texts.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress(text.encode()) if name.endswith(".gz") else text.encode())
    expected = sorted((name, k + 1, line) for name, text in texts.items() if name != "skipped.txt"
                      for k, line in enumerate(io.StringIO(text, newline=None).read().split("\n")[:None if text[-1:] == "d" else -1]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size, whole in ((before, 1 << 20), ("3000", 0), ("3000", 100)):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            assert sorted(map(tuple, read_ndjson_lines(spark, str(tmp_path), whole_bytes=whole).collect())) == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_file_is_cut_into_lines_once(spark, tmp_path):
    (tmp_path / "x.jsonl").write_text("{}\n{}")
    plan = read_ndjson_lines(spark, str(tmp_path))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1


def test_records_survive_malformed_lines(spark, tmp_path):
    lines = [json.dumps({"facility_id": "FAC00001", "services": ["Lab"], "location": {"state": "TX"}}), "{broken"]
    (tmp_path / "x.jsonl").write_text("\n".join(lines))
    found = read_bronze_json(spark, str(tmp_path)).select("facility_id", "services", "location.state").collect()
    assert sorted(map(tuple, found), key=str) == [("FAC00001", ["Lab"], "TX"), (None, None, None)]
