"""Landed NDJSON lines: the files a sweep reads, and parsing into the bronze schema."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curaflow.functions import jsonline as J
from curaflow.functions.paths import (folder_date, is_line_file, snapshot_from_path,
                                      source_stem)
from curaflow.functions.text import trim_ws
from curaflow.sinks.fs import child_folders, join_path
from curaflow.sources.schemas import FACILITY_RECORDS

_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
BRONZE_BATCH_PREFIX = "bronze/batch/"


def list_input_files(lines: DataFrame, as_of: str | _dt.date) -> DataFrame:
    """One row per ``.jsonl`` / ``.jsonl.gz`` file with its stem, compression and snapshot."""
    day = as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(as_of)
    path = F.col("source_file")
    files = lines.where(is_line_file(path)).groupBy("source_file").agg(F.count("*").alias("lines"))
    return files.select(
        "source_file",
        source_stem(path).alias("source_stem"),
        path.endswith(".jsonl.gz").alias("compressed"),
        snapshot_from_path(path, day.isoformat()).alias("snapshot_date"),
        F.col("lines").cast("bigint"),
    )


def _text_field(v: Column) -> Column:
    """Declared string field: a string as is, another scalar as its JSON text."""
    return J.scalar_text(v)


def _struct_of(v: Column, schema) -> Column:
    fields = [_text_field(J.field(v, f.name)).alias(f.name) for f in schema.fields]
    return F.when(J.is_object(v), F.struct(*fields))


def parse_bronze_records(lines: DataFrame) -> DataFrame:
    """Landed lines as rows of the declared bronze schema, with file and line.

    Empty and whitespace-only lines give no row; a line that is not exactly
    one JSON object gives a row whose data columns are all NULL.
    """
    return parse_judged_records(lines).drop("malformed")


def parse_judged_records(lines: DataFrame) -> DataFrame:
    """The rows of ``parse_bronze_records``, with ``malformed`` true for lines that are no record."""
    path = F.col("source_file")
    kept = lines.where(is_line_file(path) & (trim_ws(F.col("line")) != ""))
    parsed = J.parse_lines(kept, "line", "v")
    v = F.col("v")
    fields = parsed.select(
        "source_file", "line_no", v.isNull().alias("malformed"),
        *[J.field(v, n).alias(f"f_{n}") for n in
          ("facility_id", "facility_name", "location", "employee_count", "services", "labs",
           "accreditations", "snapshot_date")],
    )
    loc_schema = FACILITY_RECORDS["location"].dataType
    acc_schema = FACILITY_RECORDS["accreditations"].dataType.elementType
    snap_text = J.as_string(F.col("f_snapshot_date"))

    def lab(e: Column) -> Column:
        certs = F.transform(J.elements(J.field(e, "certifications")), _text_field)
        return F.when(J.is_object(e), F.struct(
            _text_field(J.field(e, "lab_name")).alias("lab_name"), certs.alias("certifications")))

    out = fields.select(
        _text_field(F.col("f_facility_id")).alias("facility_id"),
        _text_field(F.col("f_facility_name")).alias("facility_name"),
        _struct_of(F.col("f_location"), loc_schema).alias("location"),
        _text_field(F.col("f_employee_count")).alias("employee_count"),
        F.transform(J.elements(F.col("f_services")), _text_field).alias("services"),
        F.transform(J.elements(F.col("f_labs")), lab).cast(FACILITY_RECORDS["labs"].dataType).alias("labs"),
        F.transform(J.elements(F.col("f_accreditations")), lambda e: _struct_of(e, acc_schema))
        .cast(FACILITY_RECORDS["accreditations"].dataType).alias("accreditations"),
        F.when(snap_text.rlike(_DATE_TEXT), F.try_to_date(snap_text, "yyyy-MM-dd")).alias("snapshot_date"),
        "source_file",
        F.col("line_no").cast("bigint").alias("line_no"),
        "malformed",
    )
    return out


def scan_snapshot_range(bronze: DataFrame, start: str | _dt.date, end: str | _dt.date) -> DataFrame:
    """Bronze rows whose snapshot folder (not record date) lies in ``[start, end]``."""
    s = start if isinstance(start, _dt.date) else _dt.date.fromisoformat(start)
    e = end if isinstance(end, _dt.date) else _dt.date.fromisoformat(end)
    path = F.col("source_file")
    # A plain string range on the path can be checked against Parquet column
    # statistics, so row groups of other days are skipped before decoding;
    # the exact folder-date test below decides.
    prefix = BRONZE_BATCH_PREFIX
    lexical = (path >= F.lit(prefix + s.isoformat())) & (path < F.lit(prefix + (e + _dt.timedelta(days=1)).isoformat()))
    coarse = lexical | ~path.startswith(prefix)
    fd = folder_date(path)
    return bronze.where(coarse).select("*", fd.alias("folder_date")).where(
        F.col("folder_date").between(F.lit(s), F.lit(e)))


def snapshot_folders(spark: SparkSession, batch: str, start: str | _dt.date, end: str | _dt.date) -> list[str]:
    """The folders right below ``batch`` that are named after a real day in ``[start, end]``.

    Passing only these folders to a reader is what keeps a date-range scan
    from listing or reading any other day.
    """
    def day(name: str) -> str:
        try:
            return name if _dt.date.fromisoformat(name).isoformat() == name else ""
        except ValueError:
            return ""

    return [join_path(batch, name) for name in child_folders(spark, batch) if str(start) <= day(name) <= str(end)]
