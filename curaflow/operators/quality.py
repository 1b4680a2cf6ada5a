"""Feed-quality audits: fault profiles, reconciliations and rule-set comparisons."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curaflow.functions import jsonline as J
from curaflow.functions.numbers import whole_number
from curaflow.functions.paths import folder_date, is_gzip, is_line_file
from curaflow.functions.text import trim_ws
from curaflow.operators import curated as C
from curaflow.operators import expiry as X
from curaflow.operators import rules as R
from curaflow.operators import state_report as SR
from curaflow.sources.schemas import RECORD_FIELDS


def _count_if(cond) -> F.Column:
    return F.sum(F.coalesce(cond, F.lit(False)).cast("int")).cast("bigint")


def data_quality_profile(bronze: DataFrame, states: DataFrame) -> DataFrame:
    """Per snapshot (NULL included): rows with each kind of data-quality fault."""
    df = SR.with_state_columns(bronze, states)
    fid = F.col("rid")
    name = trim_ws(F.col("facility_name"))
    count = whole_number(F.col("employee_count"), 64)
    all_null = F.lit(True)
    for f in RECORD_FIELDS:
        all_null = all_null & F.col(f).isNull()
    out = df.groupBy("snapshot_date").agg(
        F.count("*").cast("bigint").alias("rows"),
        _count_if(all_null).alias("malformed"),
        _count_if(fid.isNull()).alias("null_id"),
        _count_if(fid.isNotNull() & ~F.upper(fid).startswith("FAC")).alias("bad_id"),
        _count_if(name.isNull() | (name == "")).alias("blank_name"),
        _count_if(count.isNull() | (count < 0)).alias("bad_count"),
        _count_if(F.col("state_name").isNull()).alias("bad_state"),
        _count_if(F.col("accreditations").isNull() | (F.size("accreditations") == 0)).alias("no_accreditations"),
        F.count_distinct("uid").cast("bigint").alias("facilities"),
    )
    return out


def load_reconciliation(bronze: DataFrame) -> DataFrame:
    """Per snapshot: rows, valid, curated, removed duplicates, rejected and unaccounted rows."""
    df = C.with_curated_columns(bronze).where(F.col("snapshot_date").isNotNull())
    cols = {k: F.col("c_" + k) for k in ("id", "name", "count", "services")}
    rejected = R.any_true(R.curated_rules(cols, strict=False))
    per_row = df.select("snapshot_date", "c_id", C.curated_valid().alias("ok"), rejected.alias("rej"))
    per_key = per_row.groupBy("snapshot_date", "c_id").agg(
        F.count("*").alias("rows"),
        _count_if(F.col("ok")).alias("valid"),
        _count_if(F.col("rej")).alias("rejected"),
    )
    out = per_key.groupBy("snapshot_date").agg(
        F.sum("rows").alias("rows"), F.sum("valid").alias("valid"),
        F.sum((F.col("valid") > 0).cast("int")).alias("curated"),
        F.sum("rejected").alias("rejected"))
    return out.select(
        "snapshot_date", *[F.col(c).cast("bigint") for c in ("rows", "valid", "curated")],
        (F.col("valid") - F.col("curated")).cast("bigint").alias("duplicates"),
        F.col("rejected").cast("bigint"),
        (F.col("rows") - F.col("valid") - F.col("rejected")).cast("bigint").alias("unaccounted"),
    )


def late_rows_report(bronze: DataFrame) -> DataFrame:
    """Rows whose record date differs from their snapshot folder, per (folder, record) date."""
    df = bronze.select(folder_date(F.col("source_file")).alias("folder_date"), "snapshot_date",
                       F.upper(trim_ws(F.col("facility_id"))).alias("fid"))
    late = df.where(F.col("folder_date").isNotNull() & F.col("snapshot_date").isNotNull()
                    & (F.col("folder_date") != F.col("snapshot_date")))
    out = late.groupBy("folder_date", "snapshot_date").agg(
        F.count("*").alias("rows"), F.count_distinct("fid").alias("facilities"))
    return out.select("folder_date", "snapshot_date",
                      F.datediff("folder_date", "snapshot_date").cast("bigint").alias("lag_days"),
                      F.col("rows").cast("bigint"), F.col("facilities").cast("bigint"))


def reject_reason_summary(bronze: DataFrame) -> DataFrame:
    """Strict curated rejects per snapshot and reason, with their share of the snapshot's rows."""
    rejects = C.facility_rejects(bronze, strict=True)
    per_reason = rejects.groupBy("snapshot_date", "reject_reason").agg(
        F.count("*").alias("rows"), F.count_distinct(F.upper("facility_id")).alias("facilities"))
    totals = bronze.groupBy("snapshot_date").agg(F.count("*").alias("total"))
    joined = per_reason.join(totals, per_reason["snapshot_date"].eqNullSafe(totals["snapshot_date"]))
    return joined.select(
        per_reason["snapshot_date"], "reject_reason", F.col("rows").cast("bigint"),
        F.col("facilities").cast("bigint"), (F.col("rows") / F.col("total")).cast("double").alias("share"))


def rule_set_disagreements(bronze: DataFrame, states: DataFrame) -> DataFrame:
    """Facilities one rule set accepts and the other rejects or drops, per snapshot."""
    df = C.with_curated_columns(SR.with_state_columns(bronze, states))
    rows = df.where(F.col("snapshot_date").isNotNull() & F.col("c_id").isNotNull()).select(
        "snapshot_date", F.upper("c_id").alias("facility_id"),
        C.curated_valid().alias("c_ok"), F.coalesce(SR.state_valid(), F.lit(False)).alias("s_ok"))
    out = rows.groupBy("snapshot_date", "facility_id").agg(
        F.max("c_ok").alias("curated_valid"), F.max("s_ok").alias("state_valid"), F.count("*").alias("rows"))
    return out.where(F.col("curated_valid") != F.col("state_valid")).withColumn(
        "rows", F.col("rows").cast("bigint"))


# Declared JSON types of the record fields.
DECLARED_KINDS = {
    "facility_id": "STRING",
    "facility_name": "STRING",
    "snapshot_date": "STRING",
    "location": "OBJECT",
    "employee_count": "INTEGER",
    "services": "ARRAY",
    "labs": "ARRAY",
    "accreditations": "ARRAY",
}


def _declared_kind(value: F.Column, declared: str) -> F.Column:
    """The JSON type of a value, found the short way where it is the declared one."""
    fits = {"OBJECT": J.is_object(value), "ARRAY": J.elements(value).isNotNull()}.get(declared, F.lit(False))
    return F.when(fits, F.lit(declared)).otherwise(J.kind(value))


def schema_drift_report(lines: DataFrame) -> DataFrame:
    """Per file, field and issue: lines whose value is missing, null or mistyped.

    An absent key comes back from the variant as SQL NULL, a JSON ``null`` as
    a variant of type VOID, so both are told apart without listing keys.
    """
    kept = lines.where(is_line_file(F.col("source_file")))
    parsed = J.parse_lines(kept.select("source_file", "line"), "line", "v").where(F.col("v").isNotNull())
    # Values, then their kinds, then the issues, so that each is worked out once.
    values = parsed.select("source_file", *[J.field(F.col("v"), name).alias(name) for name in DECLARED_KINDS])
    kinds = values.select("source_file", J.scalar_text(F.col("employee_count")).alias("count_text"),
                          *[_declared_kind(F.col(name), declared).alias(name) for name, declared in DECLARED_KINDS.items()])
    checks = []
    for name, declared in DECLARED_KINDS.items():
        found = F.col(name)
        ok = found == declared if declared != "INTEGER" else (found == "NUMBER") & F.col("count_text").rlike("^-?[0-9]+$")
        issue = (F.when(found.isNull(), F.lit("missing"))
                 .when(found == "VOID", F.lit("null")).when(~ok, F.lit("wrong_type")))
        checks.append(F.struct(F.lit(name).alias("field"), issue.alias("issue")))
    issues = kinds.select("source_file", F.inline(F.array(*checks)))
    return issues.where(F.col("issue").isNotNull()).groupBy("source_file", "field", "issue").agg(
        F.count("*").cast("bigint").alias("lines"))


def file_quality_summary(lines: DataFrame, as_of: str | _dt.date, window_days: int = 180) -> DataFrame:
    """Per landed line file: lines skipped, malformed, rejected, expiring and quarantined."""
    day = SR.parse_day(as_of)
    kept = lines.where(is_line_file(F.col("source_file")))
    per_file_lines = kept.groupBy("source_file").agg(
        F.count("*").alias("lines"),
        _count_if((F.col("line") == "") & ~is_gzip(F.col("source_file"))).alias("skipped"))
    events = X.sweep_events(kept, day)
    start, end = F.lit(day), F.lit(day + _dt.timedelta(days=window_days))
    reason, d = F.col("reason"), F.col("valid_date")
    record_reasons = [R.BAD_ID_PREFIX, R.NAME_BLANK, R.COUNT_INVALID, R.ACCREDITATIONS_MISSING]
    per_file = events.groupBy("source_file").agg(
        _count_if(reason == R.JSON_DECODE_ERROR).alias("malformed"),
        _count_if(reason.isin(*record_reasons)).alias("record_rejects"),
        _count_if(reason.isNull() & d.isNull()).alias("accreditation_rejects"),
        _count_if(reason.isNull() & d.between(start, end)).alias("expiring"),
    )
    out = per_file_lines.join(per_file, "source_file", "left")
    return out.select(
        "source_file", F.col("lines").cast("bigint"), F.col("skipped").cast("bigint"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("malformed", "record_rejects", "accreditation_rejects", "expiring")])


def shared_id_anomalies(bronze: DataFrame, min_names: int = 3) -> DataFrame:
    """Ids that one snapshot uses for at least ``min_names`` different facility names."""
    rows = bronze.where(F.col("snapshot_date").isNotNull() & F.col("facility_id").isNotNull()).select(
        "snapshot_date",
        F.upper(trim_ws(F.col("facility_id"))).alias("facility_key"),
        F.nullif(trim_ws(F.col("facility_name")), F.lit("")).alias("name"),
        F.upper(trim_ws(F.col("location.state"))).alias("state"),
    )
    out = rows.groupBy("snapshot_date", "facility_key").agg(
        F.count_distinct("name").alias("names"), F.count_distinct("state").alias("states"),
        F.count("*").alias("rows"))
    return out.where(F.col("names") >= min_names).select(
        "snapshot_date", "facility_key", *[F.col(c).cast("bigint") for c in ("names", "states", "rows")])


def placeholder_id_matches(bronze: DataFrame, placeholder: str = "FAC00000") -> DataFrame:
    """Sites sent with the placeholder id, and the real id where the feed has exactly one for the site.

    A site is a name, address and city, compared without case and surrounding white space;
    rows that lack one of them are left out. A site's distinct ids are counted after a
    partial aggregation, so repeated rows of a large site are not moved.
    """
    parts = {"facility_name": "facility_name", "address": "location.address", "city": "location.city"}
    rows = bronze.select(*[F.nullif(F.upper(trim_ws(F.col(c))), F.lit("")).alias(name) for name, c in parts.items()],
                         F.upper(trim_ws(F.col("facility_id"))).alias("id")).dropna(subset=list(parts))
    ids = rows.groupBy(*parts, "id").agg(F.count("*").alias("rows"))
    real = F.col("id").startswith("FAC") & (F.col("id") != placeholder)
    sites = ids.groupBy(*parts).agg(
        F.sum(F.when(F.col("id") == placeholder, F.col("rows"))).alias("placeholder_rows"),
        _count_if(real).cast("bigint").alias("candidates"), F.max(F.when(real, F.col("id"))).alias("one"))
    return sites.where("placeholder_rows > 0").select(
        *parts, "placeholder_rows", "candidates", F.when(F.col("candidates") == 1, F.col("one")).alias("matched_id"))
