"""Reports over the curated facility table: duplicates, history, snapshot changes.

Inputs are curated rows (``facility_metrics`` output) unless stated.  After
the curated deduplication a facility has at most one row per snapshot, so a
window partitioned by facility holds at most one row per snapshot date;
windows over the ordered list of dates run on that small distinct list only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curaflow.operators import curated as C

ATTRIBUTES = ["facility_name", "employee_count", "number_of_offered_services", "expiry_date_of_first_accreditation"]


def _same_attributes(prefix_a: str, prefix_b: str) -> Column:
    out = F.lit(True)
    for a in ATTRIBUTES:
        out = out & F.col(f"{prefix_a}{a}").eqNullSafe(F.col(f"{prefix_b}{a}"))
    return out


def duplicate_keys_report(bronze: DataFrame) -> DataFrame:
    """Curated keys that had more than one valid row, with variants and files."""
    valid = C.valid_curated_rows(bronze)
    variant = F.struct("c_name", "c_count", "c_services", "c_expiry")
    out = valid.groupBy("snapshot_date", "c_id").agg(
        F.count("*").alias("rows"),
        F.count_distinct(variant).alias("variants"),
        F.count_distinct("source_file").alias("files"),
    )
    return out.where(F.col("rows") > 1).select(
        "snapshot_date", F.col("c_id").alias("facility_id"),
        F.col("rows").cast("bigint"), F.col("variants").cast("bigint"), F.col("files").cast("bigint"),
    )


def dated_index(metrics: DataFrame) -> DataFrame:
    """The distinct snapshot dates with their position and the previous date."""
    dates = metrics.select("snapshot_date").distinct()
    w = Window.orderBy("snapshot_date")
    return dates.select(
        "snapshot_date",
        F.row_number().over(w).alias("date_idx"),
        F.lag("snapshot_date").over(w).alias("prev_date"),
    )


def facility_history_scd(metrics: DataFrame) -> DataFrame:
    """One row per period in which a facility's curated attributes stayed the same."""
    w = Window.partitionBy("facility_id").orderBy("snapshot_date")
    prev = [F.lag(a).over(w).alias(f"p_{a}") for a in ATTRIBUTES]
    flagged = metrics.select("*", F.lag("snapshot_date").over(w).alias("p_date"), *prev)
    changed = F.col("p_date").isNull() | ~_same_attributes("", "p_")
    versions = flagged.select(
        "facility_id", "snapshot_date", *ATTRIBUTES,
        F.sum(changed.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("version"),
    )
    periods = versions.groupBy("facility_id", "version", *ATTRIBUTES).agg(
        F.min("snapshot_date").alias("valid_from"),
        F.max("snapshot_date").alias("valid_to"),
        F.count("*").alias("snapshots"),
    )
    wf = Window.partitionBy("facility_id").orderBy("valid_from")
    return periods.select(
        "facility_id", "valid_from", "valid_to",
        F.lead("valid_from").over(wf).alias("next_from"),
        F.col("snapshots").cast("bigint"),
        *ATTRIBUTES,
    )


def facility_snapshot_diff(metrics: DataFrame) -> DataFrame:
    """Per snapshot: curated facilities added, removed and changed since the previous one."""
    idx = dated_index(metrics).select("snapshot_date", "date_idx")
    seen = Window.partitionBy("facility_id").orderBy("date_idx")
    rows = metrics.join(idx, "snapshot_date").select(
        "date_idx",
        F.coalesce(F.lag("date_idx").over(seen) == F.col("date_idx") - 1, F.lit(False)).alias("stayed"),
        F.coalesce(F.lead("date_idx").over(seen) == F.col("date_idx") + 1, F.lit(False)).alias("stays"),
        F.struct(*ATTRIBUTES).eqNullSafe(F.lag(F.struct(*ATTRIBUTES)).over(seen)).alias("same"))
    per_date = rows.groupBy("date_idx").agg(
        F.count("*").alias("facilities"),
        F.count_if(~F.col("stayed")).alias("added"),
        F.count_if(F.col("stayed") & ~F.col("same")).alias("changed"),
        F.count_if(~F.col("stays")).alias("leaving"))
    # One row per snapshot date from here on.
    removed = F.coalesce(F.lag("leaving").over(Window.orderBy("date_idx")), F.lit(0))
    return per_date.withColumn("removed", removed).join(idx, "date_idx").select(
        "snapshot_date", *[F.col(c).cast("bigint") for c in ("facilities", "added", "removed", "changed")])


def facility_presence_gaps(metrics: DataFrame) -> DataFrame:
    """Per facility: first and last snapshot, rows present and dates missed in between."""
    idx = dated_index(metrics).select("snapshot_date", "date_idx")
    out = metrics.join(idx, "snapshot_date").groupBy("facility_id").agg(
        F.min("snapshot_date").alias("first_snapshot"),
        F.max("snapshot_date").alias("last_snapshot"),
        F.count("*").alias("present"),
        F.min("date_idx").alias("i0"),
        F.max("date_idx").alias("i1"),
    )
    return out.select(
        "facility_id", "first_snapshot", "last_snapshot",
        F.col("present").cast("bigint"),
        (F.col("i1") - F.col("i0") + 1 - F.col("present")).cast("bigint").alias("missing"),
    )


def facility_latest_profile(metrics: DataFrame) -> DataFrame:
    """Attributes from each facility's latest snapshot, first snapshot and row count."""
    latest = F.max(F.struct("snapshot_date", *ATTRIBUTES)).alias("latest")
    out = metrics.groupBy("facility_id").agg(
        latest, F.min("snapshot_date").alias("first_snapshot"), F.count("*").alias("snapshots"))
    return out.select(
        "facility_id",
        F.col("latest.snapshot_date").alias("latest_snapshot"),
        "first_snapshot",
        F.col("snapshots").cast("bigint"),
        *[F.col(f"latest.{a}").alias(a) for a in ATTRIBUTES],
    )


def id_case_collisions(metrics: DataFrame) -> DataFrame:
    """Curated keys of one snapshot that differ only in letter case.

    A group holds the case variants of one id in one snapshot, so collecting
    its distinct ids is bounded by the number of such variants.
    """
    out = metrics.groupBy("snapshot_date", F.upper("facility_id").alias("facility_key")).agg(
        F.count("*").alias("variants"),
        F.array_sort(F.collect_set("facility_id")).alias("ids"),
    )
    return out.where(F.col("variants") > 1).select(
        "snapshot_date", "facility_key", F.col("variants").cast("bigint"), "ids")


def expiring_trend(bronze: DataFrame, window_days: int = 180) -> DataFrame:
    """Per snapshot: curated keys with an expiry in the next window, and with none current."""
    from curaflow.operators.state_report import readable_dates

    valid = C.valid_curated_rows(bronze).select("snapshot_date", "c_id", readable_dates().alias("dates"))
    snap = F.col("snapshot_date")
    # A missing list or an unreadable date says nothing, which counts as no.
    soon = F.coalesce(F.exists("dates", lambda d: (d >= snap) & (d <= F.date_add(snap, window_days))), F.lit(False))
    current = F.coalesce(F.exists("dates", lambda d: d >= snap), F.lit(False))
    keys = valid.groupBy("snapshot_date", "c_id").agg(
        F.max(soon.cast("int")).alias("soon"), F.max(current.cast("int")).alias("cur"))
    out = keys.groupBy("snapshot_date").agg(
        F.count("*").alias("facilities"),
        F.sum("soon").alias("expiring"),
        F.sum(1 - F.col("cur")).alias("not_current"),
    )
    return out.select("snapshot_date", *[F.col(c).cast("bigint") for c in ("facilities", "expiring", "not_current")])


def accreditation_renewals(bronze: DataFrame) -> DataFrame:
    """Accreditations whose readable expiry changed across snapshots."""
    from curaflow.functions.dates import strict_iso_date

    valid = C.valid_curated_rows(bronze).select(
        F.upper("c_id").alias("facility_id"), "snapshot_date", F.explode("accreditations").alias("a"))
    dated = valid.select(
        "facility_id", F.col("a.accreditation_id").alias("accreditation_id"), "snapshot_date",
        strict_iso_date(F.col("a.valid_until")).alias("d"),
    ).where(F.col("accreditation_id").isNotNull() & F.col("d").isNotNull())
    out = dated.groupBy("facility_id", "accreditation_id").agg(
        F.min("snapshot_date").alias("first_snapshot"),
        F.max("snapshot_date").alias("last_snapshot"),
        F.min("d").alias("earliest_expiry"),
        F.max("d").alias("latest_expiry"),
        F.count_distinct("d").alias("expiry_values"),
    )
    return out.where(F.col("expiry_values") >= 2).withColumn(
        "expiry_values", F.col("expiry_values").cast("bigint"))


def lab_certifications(bronze: DataFrame) -> DataFrame:
    """Per snapshot, lab and certification: distinct valid facilities running such a lab."""
    valid = C.valid_curated_rows(bronze).select(
        "snapshot_date", F.upper("c_id").alias("fid"), F.explode("labs").alias("lab"))
    certs = valid.where(F.col("lab.lab_name").isNotNull()).select(
        "snapshot_date", "fid", F.col("lab.lab_name").alias("lab_name"),
        F.explode("lab.certifications").alias("certification"),
    ).where(F.col("certification").isNotNull())
    out = certs.groupBy("snapshot_date", "lab_name", "certification").agg(
        F.count_distinct("fid").alias("facilities"))
    return out.withColumn("facilities", F.col("facilities").cast("bigint"))


def accreditation_roster(bronze: DataFrame) -> DataFrame:
    """One row per accreditation element (NULL elements included) with its position and date."""
    from curaflow.functions.dates import strict_iso_date
    from curaflow.functions.text import trim_ws

    rows = bronze.select(
        trim_ws(F.col("facility_id")).alias("facility_id"), "snapshot_date", "source_file",
        F.posexplode("accreditations").alias("pos", "a"))
    return rows.select(
        "facility_id", "snapshot_date", "source_file",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("a.accreditation_body").alias("accreditation_body"),
        F.col("a.accreditation_id").alias("accreditation_id"),
        F.col("a.valid_until").alias("valid_until"),
        strict_iso_date(F.col("a.valid_until")).alias("expiry_date"),
    )
