"""Dashboards built on the state-report rules, the expiry sweep and the stored tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curaflow.functions.text import trim_ws
from curaflow.operators import state_report as SR


def _latest_valid(bronze: DataFrame, states: DataFrame, as_of: str | _dt.date) -> DataFrame:
    day = SR.parse_day(as_of)
    return SR.valid_state_rows(bronze.where(F.col("snapshot_date") == F.lit(day)), states)


def unaccredited_facilities(bronze: DataFrame, states: DataFrame, as_of: str | _dt.date) -> DataFrame:
    """Valid facilities of the as-of snapshot with no accreditation current on that day."""
    day = F.lit(SR.parse_day(as_of))
    rows = _latest_valid(bronze, states, as_of).select(
        "uid", "state", SR.current_flag(as_of).cast("int").alias("cur"),
        F.array_max(F.filter(SR.readable_dates(), lambda d: d < day)).alias("last"),
    )
    out = rows.groupBy("uid", "state").agg(
        F.max("cur").alias("cur"), F.max("last").alias("last_expiry"), F.count("*").alias("rows"))
    return out.where(F.col("cur") == 0).select(
        F.col("uid").alias("facility_id"), F.col("state").alias("state_code"),
        "last_expiry", F.col("rows").cast("bigint"))


def services_per_state(bronze: DataFrame, states: DataFrame, as_of: str | _dt.date) -> DataFrame:
    """Per state: distinct valid facilities of the as-of snapshot offering each service."""
    rows = _latest_valid(bronze, states, as_of).select("uid", "state", F.explode("services").alias("s"))
    offered = rows.where(F.col("s").isNotNull()).select("uid", "state", trim_ws(F.col("s")).alias("service"))
    out = offered.groupBy("state", "service").agg(F.count_distinct("uid").alias("facilities"))
    return out.select(F.col("state").alias("state_code"), "service", F.col("facilities").cast("bigint"))


def employee_stats_per_state(bronze: DataFrame, states: DataFrame) -> DataFrame:
    """Per state and snapshot: count, total, mean, least and greatest facility headcount."""
    per_facility = SR.valid_state_rows(bronze, states).groupBy("uid", "state", "snapshot").agg(
        F.max("count").cast("bigint").alias("n"))
    out = per_facility.groupBy("state", "snapshot").agg(
        F.count("*").alias("facilities"), F.sum("n").alias("total"),
        F.min("n").alias("lo"), F.max("n").alias("hi"))
    return out.select(
        F.col("state").alias("state_code"), F.col("snapshot").alias("snapshot_date"),
        F.col("facilities").cast("bigint"), F.col("total").cast("bigint").alias("total_employees"),
        (F.col("total") / F.col("facilities")).cast("double").alias("avg_employees"),
        F.col("lo").cast("bigint").alias("min_employees"), F.col("hi").cast("bigint").alias("max_employees"),
    )


def approx_employee_quantiles(bronze: DataFrame, states: DataFrame, as_of: str | _dt.date,
                              accuracy: int = 100_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile headcount per state (as-of snapshot).

    ``percentile_approx`` keeps a bounded quantile summary per state, merged
    across partitions; its rank error is at most ``facilities / accuracy``.
    """
    per_facility = _latest_valid(bronze, states, as_of).groupBy("uid", "state").agg(
        F.max("count").cast("bigint").alias("n"))
    out = per_facility.groupBy("state").agg(
        F.count("*").alias("facilities"),
        F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return out.select(
        F.col("state").alias("state_code"), F.col("facilities").cast("bigint"),
        F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def soonest_expiring_per_state(bronze: DataFrame, states: DataFrame, as_of: str | _dt.date,
                               k: int = 5) -> DataFrame:
    """Top ``k`` facilities per state whose next current expiry comes soonest.

    The rank filter lets Spark keep only ``k`` rows per state on each side of
    the shuffle, so a large state never sorts all its facilities in one task.
    """
    day = F.lit(SR.parse_day(as_of))
    rows = _latest_valid(bronze, states, as_of).select(
        "uid", "state", F.array_min(F.filter(SR.readable_dates(), lambda d: d >= day)).alias("nxt"))
    per_facility = rows.groupBy("state", "uid").agg(F.min("nxt").alias("next_expiry")).where(
        F.col("next_expiry").isNotNull())
    w = Window.partitionBy("state").orderBy("next_expiry", "uid")
    ranked = per_facility.select("*", F.row_number().over(w).alias("rank")).where(F.col("rank") <= k)
    return ranked.select(
        F.col("state").alias("state_code"), F.col("rank").cast("int"),
        F.col("uid").alias("facility_id"), "next_expiry")


def approx_distinct_facilities_per_snapshot(bronze: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact rows and an HLL estimate of distinct normalized ids per snapshot."""
    uid = F.upper(trim_ws(F.col("facility_id")))
    out = bronze.where(F.col("snapshot_date").isNotNull()).groupBy("snapshot_date").agg(
        F.count("*").alias("rows"), F.hll_sketch_agg(uid, lg_config_k).alias("sketch"))
    return out.select(
        "snapshot_date", F.col("rows").cast("bigint"),
        F.hll_sketch_estimate("sketch").cast("bigint").alias("approx_facilities"))


# ----------------------------------------------------------- expiry dashboards

def expiring_by_state(expiring: DataFrame) -> DataFrame:
    """Upcoming expiries per state in 0-30, 31-90 and 91-180 day bands."""
    days = F.col("days_until_expiry")
    band = F.when(days <= 30, F.lit("0-30")).when(days <= 90, F.lit("31-90")).otherwise(F.lit("91-180"))
    rows = expiring.select(
        F.upper(trim_ws(F.col("state"))).alias("state_code"), band.alias("band"),
        F.upper("facility_id").alias("fid"))
    out = rows.groupBy("state_code", "band").agg(
        F.count("*").alias("accreditations"), F.count_distinct("fid").alias("facilities"))
    return out.select("state_code", "band", F.col("accreditations").cast("bigint"),
                      F.col("facilities").cast("bigint"))


def expiring_by_body_month(expiring: DataFrame) -> DataFrame:
    """Upcoming expiries per accrediting body and calendar month."""
    rows = expiring.select(
        trim_ws(F.col("accreditation_body")).alias("body"),
        F.substring("valid_until", 1, 7).alias("month"),
        F.upper("facility_id").alias("fid"), "days_until_expiry")
    out = rows.groupBy("body", "month").agg(
        F.count("*").alias("accreditations"), F.count_distinct("fid").alias("facilities"),
        F.min("days_until_expiry").alias("min_days"), F.max("days_until_expiry").alias("max_days"))
    return out.select("body", "month", *[F.col(c).cast("bigint") for c in
                                         ("accreditations", "facilities", "min_days", "max_days")])


def quarantine_by_reason(quarantined: DataFrame) -> DataFrame:
    """Quarantine rows, files and facilities per snapshot folder and reason."""
    fid = F.upper(trim_ws(F.col("facility_id")))
    out = quarantined.groupBy("snapshot_date", "reject_reason").agg(
        F.count("*").alias("rows"), F.count_distinct("source_key").alias("files"),
        F.count_distinct(fid).alias("facilities"))
    return out.select("snapshot_date", "reject_reason",
                      *[F.col(c).cast("bigint") for c in ("rows", "files", "facilities")])


# ----------------------------------------------------------- stored tables

def state_counts_latest(stored: DataFrame) -> DataFrame:
    """The latest stored count per (state, snapshot), with how many rows were stored."""
    latest = F.max(F.struct("run_ts", "state_name", "facilities_currently_accredited")).alias("l")
    out = stored.groupBy("state_code", "snapshot_date").agg(latest, F.count("*").alias("runs"))
    return out.select(
        F.col("l.state_name").alias("state_name"), "state_code",
        F.col("l.facilities_currently_accredited").alias("facilities_currently_accredited"),
        "snapshot_date", F.col("l.run_ts").alias("run_ts"), F.col("runs").cast("bigint"))


def state_count_drift(stored: DataFrame, recount: DataFrame) -> DataFrame:
    """Stored (latest) versus recounted state counts per (state, snapshot)."""
    s = state_counts_latest(stored).where(F.col("snapshot_date").isNotNull()).select(
        "state_code", "snapshot_date", F.col("facilities_currently_accredited").alias("stored"))
    r = recount.where(F.col("snapshot_date").isNotNull()).select(
        "state_code", "snapshot_date", F.col("facilities_currently_accredited").alias("recount"))
    out = s.join(r, ["state_code", "snapshot_date"], "full")
    return out.select("state_code", "snapshot_date", F.col("stored").cast("bigint"),
                      F.col("recount").cast("bigint"),
                      (F.col("recount") - F.col("stored")).cast("bigint").alias("difference"))


def reject_recurrence(stored_rejects: DataFrame) -> DataFrame:
    """Facilities rejected on at least two snapshots, with their distinct reasons.

    The reasons of one facility come from the fixed set of reason codes, so
    collecting them per facility is bounded.
    """
    rows = stored_rejects.where(F.col("facility_id").isNotNull() & F.col("snapshot_date").isNotNull())
    out = rows.groupBy("facility_id").agg(
        F.count_distinct("snapshot_date").alias("snapshots"), F.count_distinct("run_ts").alias("runs"),
        F.min("snapshot_date").alias("first_snapshot"), F.max("snapshot_date").alias("last_snapshot"),
        F.array_sort(F.collect_set("reject_reason")).alias("reasons"))
    return out.where(F.col("snapshots") >= 2).select(
        "facility_id", F.col("snapshots").cast("bigint"), F.col("runs").cast("bigint"),
        "first_snapshot", "last_snapshot", "reasons")


def run_row_counts(stored_counts: DataFrame, stored_rejects: DataFrame) -> DataFrame:
    """Rows each report run stored in the counts and rejects tables (0 where none)."""
    c = stored_counts.groupBy("run_ts").agg(F.count("*").alias("processed"))
    r = stored_rejects.groupBy("run_ts").agg(F.count("*").alias("rejects"))
    out = c.join(r, c["run_ts"].eqNullSafe(r["run_ts"]), "full").select(
        F.coalesce(c["run_ts"], r["run_ts"]).alias("run_ts"),
        F.coalesce(c["processed"], F.lit(0)).cast("bigint").alias("processed"),
        F.coalesce(r["rejects"], F.lit(0)).cast("bigint").alias("rejects"))
    return out


def latest_run_ts(stored: DataFrame) -> str | None:
    """The greatest run id of a stored table (text order is time order)."""
    row = stored.agg(F.max("run_ts").alias("m")).first()
    return row["m"] if row else None


def state_counts_export_rows(stored_counts: DataFrame, run_ts: str) -> DataFrame:
    """One run's stored counts, every column as text."""
    return stored_counts.where(F.col("run_ts") == F.lit(run_ts)).select(
        "state_name", "state_code",
        F.col("facilities_currently_accredited").cast("string").alias("facilities_currently_accredited"),
        "snapshot_date", "run_ts")


def state_rejects_export_rows(stored_rejects: DataFrame, run_ts: str) -> DataFrame:
    """One run's stored rejects as text: id first and without the state name."""
    return stored_rejects.where(F.col("run_ts") == F.lit(run_ts)).select(
        "facility_id", "state_code", "reject_reason", "snapshot_date", "run_ts")
