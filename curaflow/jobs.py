"""One function per named query, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the stored tables as ``<name>.parquet``
(see ``curaflow.sources.tables``).  Each function reads what it needs, runs
the library's transforms with the documented default parameters and returns
a DataFrame.  Jobs that write (loads, exports, sweeps) work on copies of the
stored tables in a fresh folder under the session's checkpoint root, so the
given tables are never modified, and return what they wrote or a summary.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from curaflow.operators import arrivals as A
from curaflow.operators import audits
from curaflow.operators import curated as C
from curaflow.operators import expiry as X
from curaflow.operators import history as H
from curaflow.operators import quality as Q
from curaflow.operators import reports as RP
from curaflow.operators import state_report as SR
from curaflow.plans import curated_load as CL
from curaflow.plans import expiry_sweep as ES
from curaflow.plans import landing as LP
from curaflow.plans import repair, report_backlog
from curaflow.plans import state_report_run as RR
from curaflow.session import scratch_path
from curaflow.sinks.fs import join_path
from curaflow.sinks.tables import write_partitioned_parquet
from curaflow.sources import landing as L
from curaflow.sources.generator import generate_facilities as _generate
from curaflow.sources.schemas import CURATED_METRICS, METRIC_REJECTS
from curaflow.sources.tables import read_parquet_table, read_table

AS_OF = "2025-08-13"
WINDOW_DAYS = 180
REFRESH_DATES = [_dt.date(2025, 7, 20) + _dt.timedelta(days=i) for i in range(6)]
RANGE_START, RANGE_END = "2025-08-01", "2025-08-07"


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _bronze(spark, d):
    return _t(spark, d, "facility_records")


def _states(spark, d):
    return _t(spark, d, "us_states")


def _lines(spark, d):
    return _t(spark, d, "landing_lines")


def _metrics(spark, d):
    return C.facility_metrics(_bronze(spark, d))


def _expiring(spark, d):
    return X.expiring_accreditations(_lines(spark, d), AS_OF, WINDOW_DAYS)


def _copy_table(spark: SparkSession, df: DataFrame, name: str, partition_by: str) -> str:
    """A writable copy of a stored table in a fresh scratch folder."""
    path = join_path(scratch_path(spark, name), name)
    write_partitioned_parquet(df, path, partition_by=partition_by)
    return path


# ---------------------------------------------------------------- curated load

def facility_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = join_path(scratch_path(spark, "facility_metrics"), "facility_metrics")
    write_partitioned_parquet(_metrics(spark, tables_dir), path)
    return read_parquet_table(spark, path, CURATED_METRICS)


def facility_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = join_path(scratch_path(spark, "facility_rejects"), "facility_rejects")
    write_partitioned_parquet(C.facility_rejects(_bronze(spark, tables_dir)), path)
    return read_parquet_table(spark, path, METRIC_REJECTS)


def facility_rejects_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.facility_rejects(_bronze(spark, tables_dir), strict=True)


def facility_metrics_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = _copy_table(spark, _t(spark, tables_dir, "curated_metrics"), "curated_metrics", "snapshot_date")
    return CL.append_new_snapshots(spark, _bronze(spark, tables_dir), target)


def facility_rejects_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = _copy_table(spark, _t(spark, tables_dir, "metric_rejects"), "metric_rejects", "snapshot_date")
    return CL.append_new_rejects(spark, _bronze(spark, tables_dir), target)


def new_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.new_snapshots(_bronze(spark, tables_dir), _t(spark, tables_dir, "curated_metrics"))


def refresh_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    metrics = _copy_table(spark, _t(spark, tables_dir, "curated_metrics"), "curated_metrics", "snapshot_date")
    rejects = _copy_table(spark, _t(spark, tables_dir, "metric_rejects"), "metric_rejects", "snapshot_date")
    return CL.refresh_snapshots(spark, _bronze(spark, tables_dir), metrics, rejects, REFRESH_DATES)


def backfill_daily_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    metrics = _copy_table(spark, _t(spark, tables_dir, "curated_metrics"), "curated_metrics", "snapshot_date")
    return CL.backfill_daily_loads(spark, _bronze(spark, tables_dir), metrics)


def curated_load_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    metrics, rejects = (_copy_table(spark, _t(spark, tables_dir, name), name, "snapshot_date")
                        for name in ("curated_metrics", "metric_rejects"))
    log = join_path(scratch_path(spark, "curated_loads"), "curated_loads")
    return CL.run_curated_load(spark, _bronze(spark, tables_dir), metrics, rejects, log)


def duplicate_keys_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.duplicate_keys_report(_bronze(spark, tables_dir))


# ---------------------------------------------------------------- curated history

def facility_history_scd(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.facility_history_scd(_metrics(spark, tables_dir))


def facility_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.facility_snapshot_diff(_metrics(spark, tables_dir))


def facility_presence_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.facility_presence_gaps(_metrics(spark, tables_dir))


def facility_latest_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.facility_latest_profile(_metrics(spark, tables_dir))


def id_case_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.id_case_collisions(_metrics(spark, tables_dir))


def expiring_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.expiring_trend(_bronze(spark, tables_dir), WINDOW_DAYS)


def accreditation_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.accreditation_roster(_bronze(spark, tables_dir))


def accreditation_renewals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.accreditation_renewals(_bronze(spark, tables_dir))


def lab_certifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.lab_certifications(_bronze(spark, tables_dir))


# ---------------------------------------------------------------- state report

def accredited_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SR.accredited_per_state(_bronze(spark, tables_dir), _states(spark, tables_dir), AS_OF)


def state_rule_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SR.state_rule_rejects(_bronze(spark, tables_dir), _states(spark, tables_dir))


def state_rule_rejects_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SR.state_rule_rejects(_bronze(spark, tables_dir), _states(spark, tables_dir), strict=True)


def current_accreditation_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SR.current_accreditation_flags(_bronze(spark, tables_dir), _states(spark, tables_dir), AS_OF)


def accredited_share_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SR.accredited_share_per_state(_bronze(spark, tables_dir), _states(spark, tables_dir), AS_OF)


def approx_accredited_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SR.approx_accredited_per_state(_bronze(spark, tables_dir), _states(spark, tables_dir), AS_OF)


def unseen_state_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = SR.accredited_per_state(_bronze(spark, tables_dir), _states(spark, tables_dir), AS_OF)
    return SR.unseen_state_counts(counts, _t(spark, tables_dir, "state_counts"), strict=False)


def unseen_state_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    rejects = SR.state_rule_rejects(_bronze(spark, tables_dir), _states(spark, tables_dir))
    return SR.unseen_state_rejects(rejects, _t(spark, tables_dir, "state_rejects"), strict=False)


def state_report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "state_report_run")
    counts = join_path(root, "state_counts")
    rejects = join_path(root, "state_rejects")
    write_partitioned_parquet(_t(spark, tables_dir, "state_counts"), counts)
    write_partitioned_parquet(_t(spark, tables_dir, "state_rejects"), rejects, partition_by="run_ts")
    return RR.run_state_report(spark, _bronze(spark, tables_dir), _states(spark, tables_dir), counts, rejects,
                               join_path(root, "exports"), AS_OF, strict=False)


def unaccredited_facilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.unaccredited_facilities(_bronze(spark, tables_dir), _states(spark, tables_dir), AS_OF)


def services_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.services_per_state(_bronze(spark, tables_dir), _states(spark, tables_dir), AS_OF)


def employee_stats_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.employee_stats_per_state(_bronze(spark, tables_dir), _states(spark, tables_dir))


def approx_employee_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.approx_employee_quantiles(_bronze(spark, tables_dir), _states(spark, tables_dir), AS_OF)


def soonest_expiring_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.soonest_expiring_per_state(_bronze(spark, tables_dir), _states(spark, tables_dir), AS_OF)


def approx_distinct_facilities_per_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.approx_distinct_facilities_per_snapshot(_bronze(spark, tables_dir))


# ---------------------------------------------------------------- stored report tables

def state_counts_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.state_counts_latest(_t(spark, tables_dir, "state_counts"))


def state_count_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    recount = SR.accredited_per_state(_bronze(spark, tables_dir), _states(spark, tables_dir), AS_OF)
    return RP.state_count_drift(_t(spark, tables_dir, "state_counts"), recount)


def reject_recurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.reject_recurrence(_t(spark, tables_dir, "state_rejects"))


def run_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.run_row_counts(_t(spark, tables_dir, "state_counts"), _t(spark, tables_dir, "state_rejects"))


def export_state_counts_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = _t(spark, tables_dir, "state_counts")
    run_ts = RP.latest_run_ts(stored)
    rows = RP.state_counts_export_rows(stored, run_ts)
    return RR.export_run(spark, rows, join_path(scratch_path(spark, "exports"), "exports"), "processed", run_ts)


def export_state_rejects_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = _t(spark, tables_dir, "state_rejects")
    run_ts = RP.latest_run_ts(stored)
    rows = RP.state_rejects_export_rows(stored, run_ts)
    return RR.export_run(spark, rows, join_path(scratch_path(spark, "exports"), "exports"), "rejected", run_ts)


def promote_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = _t(spark, tables_dir, "state_counts")
    return RR.promote_run(spark, counts, _t(spark, tables_dir, "state_rejects"),
                          join_path(scratch_path(spark, "production"), "production"), RP.latest_run_ts(counts))


def refresh_state_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = _copy_table(spark, _t(spark, tables_dir, "state_counts"), "state_counts", "snapshot_date")
    return LP.refresh_state_counts(spark, path, _bronze(spark, tables_dir), _states(spark, tables_dir),
                                   REFRESH_DATES, AS_OF)


def repair_stale_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = [_copy_table(spark, _t(spark, tables_dir, name), name, "snapshot_date")
             for name in ("curated_metrics", "metric_rejects", "state_counts")]
    return repair.repair_stale_dates(spark, _bronze(spark, tables_dir), _states(spark, tables_dir), *paths, AS_OF)


def report_workflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "report_workflow")
    return report_backlog.run_report_backlog(
        spark, _t(spark, tables_dir, "file_arrivals"), _bronze(spark, tables_dir), _states(spark, tables_dir),
        join_path(root, "production"), join_path(root, "alerts"), AS_OF)


# ---------------------------------------------------------------- expiry sweep

def expiring_accreditations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _expiring(spark, tables_dir)


def quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ES.run_quarantine(spark, _lines(spark, tables_dir), scratch_path(spark, "quarantine"), AS_OF)


def expiry_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "expiry_sweep")
    return ES.run_expiry_sweep(spark, _lines(spark, tables_dir), out, AS_OF, WINDOW_DAYS)


def expiring_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.expiring_by_state(_expiring(spark, tables_dir))


def expiring_by_body_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.expiring_by_body_month(_expiring(spark, tables_dir))


def quarantine_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.quarantine_by_reason(X.quarantine(_lines(spark, tables_dir), AS_OF))


def file_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.file_quality_summary(_lines(spark, tables_dir), AS_OF, WINDOW_DAYS)


def list_input_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.list_input_files(_lines(spark, tables_dir), AS_OF)


def parse_bronze_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.parse_bronze_records(_lines(spark, tables_dir))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.schema_drift_report(_lines(spark, tables_dir))


# ---------------------------------------------------------------- bronze audits and sources

def scan_snapshot_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.scan_snapshot_range(_bronze(spark, tables_dir), RANGE_START, RANGE_END)


def late_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.late_rows_report(_bronze(spark, tables_dir))


def data_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.data_quality_profile(_bronze(spark, tables_dir), _states(spark, tables_dir))


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.load_reconciliation(_bronze(spark, tables_dir))


def reject_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.reject_reason_summary(_bronze(spark, tables_dir))


def rule_set_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.rule_set_disagreements(_bronze(spark, tables_dir), _states(spark, tables_dir))


def shared_id_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.shared_id_anomalies(_bronze(spark, tables_dir))


def placeholder_id_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.placeholder_id_matches(_bronze(spark, tables_dir))


def land_ndjson_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = join_path(scratch_path(spark, "landing"), "landing")
    return LP.land_ndjson_chunks(spark, _bronze(spark, tables_dir), root, chunk=100)


def generate_facilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _generate(spark, _states(spark, tables_dir), n=100_000, snapshot=AS_OF, seed=42, start_index=1)


# ---------------------------------------------------------------- notifications

def accept_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.accept_arrivals(_t(spark, tables_dir, "file_arrivals"))


def arrival_file_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.arrival_file_reconciliation(_t(spark, tables_dir, "file_arrivals"), _bronze(spark, tables_dir))


def arrival_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.arrival_lag_report(_t(spark, tables_dir, "file_arrivals"))


# ---------------------------------------------------------------- audits

def state_count_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.state_count_history(_t(spark, tables_dir, "state_counts"), _t(spark, tables_dir, "state_rejects"))


def curated_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.curated_load_summary(*(_t(spark, tables_dir, n) for n in ("curated_loads", "curated_metrics", "metric_rejects")))


def landing_file_timeliness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.landing_file_timeliness(_t(spark, tables_dir, "landing_files"), _lines(spark, tables_dir))


def quarantine_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.quarantine_trend(_t(spark, tables_dir, "landing_files"), _lines(spark, tables_dir))
