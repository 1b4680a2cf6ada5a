"""Declared schemas. Every read passes one; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

LOCATION = T.StructType([
    T.StructField("address", S),
    T.StructField("city", S),
    T.StructField("state", S),
    T.StructField("zip", S),
])

LAB = T.StructType([
    T.StructField("lab_name", S),
    T.StructField("certifications", T.ArrayType(S)),
])

ACCREDITATION = T.StructType([
    T.StructField("accreditation_body", S),
    T.StructField("accreditation_id", S),
    T.StructField("valid_until", S),
])

# One raw facility record.  employee_count stays text so that "12", " 12 "
# and "n/a" survive the read and are judged by the rules, not by the reader.
BRONZE_RECORD = T.StructType([
    T.StructField("facility_id", S),
    T.StructField("facility_name", S),
    T.StructField("location", LOCATION),
    T.StructField("employee_count", S),
    T.StructField("services", T.ArrayType(S)),
    T.StructField("labs", T.ArrayType(LAB)),
    T.StructField("accreditations", T.ArrayType(ACCREDITATION)),
    T.StructField("snapshot_date", T.DateType()),
])

RECORD_FIELDS = [f.name for f in BRONZE_RECORD.fields]

FACILITY_RECORDS = T.StructType(BRONZE_RECORD.fields + [T.StructField("source_file", S)])

LANDING_LINES = T.StructType([
    T.StructField("source_file", S),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", S),
])

FILE_ARRIVALS = T.StructType([
    T.StructField("event_id", S),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("event_name", S),
    T.StructField("object_key", S),
    T.StructField("size_bytes", T.LongType()),
])

US_STATES = T.StructType([
    T.StructField("state_code", S),
    T.StructField("state_name", S),
])

CURATED_METRICS = T.StructType([
    T.StructField("facility_id", S),
    T.StructField("facility_name", S),
    T.StructField("employee_count", T.LongType()),
    T.StructField("number_of_offered_services", T.LongType()),
    T.StructField("expiry_date_of_first_accreditation", T.DateType()),
    T.StructField("snapshot_date", T.DateType()),
])

METRIC_REJECTS = T.StructType(CURATED_METRICS.fields[:-1] + [
    T.StructField("reject_reason", S),
    T.StructField("snapshot_date", T.DateType()),
])

STATE_COUNTS = T.StructType([
    T.StructField("state_name", S),
    T.StructField("state_code", S),
    T.StructField("facilities_currently_accredited", T.LongType()),
    T.StructField("snapshot_date", S),
    T.StructField("run_ts", S),
])

STATE_REJECTS = T.StructType([
    T.StructField("state_name", S),
    T.StructField("state_code", S),
    T.StructField("facility_id", S),
    T.StructField("reject_reason", S),
    T.StructField("snapshot_date", S),
    T.StructField("run_ts", S),
])

EXPIRING = T.StructType([
    T.StructField("facility_id", S),
    T.StructField("facility_name", S),
    T.StructField("address", S),
    T.StructField("city", S),
    T.StructField("state", S),
    T.StructField("zip", S),
    T.StructField("employee_count", T.LongType()),
    T.StructField("accreditation_body", S),
    T.StructField("accreditation_id", S),
    T.StructField("valid_until", S),
    T.StructField("days_until_expiry", T.LongType()),
    T.StructField("run_date", S),
    T.StructField("snapshot_date", S),
])

QUARANTINE = T.StructType([
    T.StructField("reject_reason", S),
    T.StructField("line_no", T.LongType()),
    T.StructField("facility_id", S),
    T.StructField("accreditation_id", S),
    T.StructField("accreditation_body", S),
    T.StructField("raw_valid_until", S),
    T.StructField("source_key", S),
    T.StructField("snapshot_date", S),
])

LANDING_FILES = T.StructType([
    T.StructField("source_file", S),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
])

CURATED_LOADS = T.StructType([
    T.StructField("run_id", S),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("target", S),
    T.StructField("snapshot_date", T.DateType()),
])

TABLES = {
    "landing_files": LANDING_FILES,
    "curated_loads": CURATED_LOADS,
    "facility_records": FACILITY_RECORDS,
    "landing_lines": LANDING_LINES,
    "file_arrivals": FILE_ARRIVALS,
    "us_states": US_STATES,
    "curated_metrics": CURATED_METRICS,
    "metric_rejects": METRIC_REJECTS,
    "state_counts": STATE_COUNTS,
    "state_rejects": STATE_REJECTS,
}
