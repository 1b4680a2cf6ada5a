"""The curated load: one valid facility per snapshot and trimmed id, and its rejects.

Derived columns (per bronze row):

* ``id``: ``facility_id`` with surrounding whitespace removed, case kept
* ``name``: ``facility_name`` trimmed the same way
* ``count``: trimmed ``employee_count`` as a signed whole number fitting 64 bits
* ``services``: number of ``services`` elements, 0 when the list is NULL
* ``expiry``: ``valid_until`` of the first accreditation (by position) when it
  is exactly a real ``YYYY-MM-DD`` date

A row is valid when the id starts with FAC in any case, the name is not
empty, the count is at least 0 and the snapshot date is present.  Among valid
rows with the same (snapshot_date, id) the survivor is the first by name,
count, services and expiry, ascending with NULLs last, so the result does
not depend on input order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curaflow.functions.dates import strict_iso_date
from curaflow.functions.numbers import whole_number
from curaflow.functions.text import trim_ws
from curaflow.operators import rules as R

METRIC_COLUMNS = [
    "facility_id",
    "facility_name",
    "employee_count",
    "number_of_offered_services",
    "expiry_date_of_first_accreditation",
    "snapshot_date",
]
REJECT_COLUMNS = METRIC_COLUMNS[:-1] + ["reject_reason", "snapshot_date"]


def derived_columns() -> dict[str, Column]:
    services = F.col("services")
    return {
        "c_id": trim_ws(F.col("facility_id")),
        "c_name": trim_ws(F.col("facility_name")),
        "c_count": whole_number(F.col("employee_count"), 64),
        "c_services": F.when(services.isNull(), F.lit(0)).otherwise(F.size(services)).cast("bigint"),
        "c_expiry": strict_iso_date(F.try_element_at(F.col("accreditations"), F.lit(1))["valid_until"]),
    }


def with_curated_columns(bronze: DataFrame) -> DataFrame:
    """Bronze rows with ``c_id, c_name, c_count, c_services, c_expiry`` added."""
    cols = derived_columns()
    return bronze.select("*", *[c.alias(n) for n, c in cols.items()])


def curated_valid(df: DataFrame | None = None) -> Column:
    """Validity of a row that carries the derived curated columns."""
    fid, name, count = F.col("c_id"), F.col("c_name"), F.col("c_count")
    return (
        fid.isNotNull()
        & F.upper(fid).startswith("FAC")
        & name.isNotNull()
        & (name != "")
        & count.isNotNull()
        & (count >= 0)
        & (F.col("c_services") >= 0)
        & F.col("snapshot_date").isNotNull()
    )


def valid_curated_rows(bronze: DataFrame) -> DataFrame:
    """Valid bronze rows with the derived curated columns."""
    return with_curated_columns(bronze).filter(curated_valid())


def preference_key() -> Column:
    """Sort key of the survivor rule: name, count, services, expiry, NULLs last."""
    return F.struct(
        F.col("c_name").isNull().alias("n0"), F.col("c_name").alias("n1"),
        F.col("c_count").isNull().alias("c0"), F.col("c_count").alias("c1"),
        F.col("c_services").isNull().alias("s0"), F.col("c_services").alias("s1"),
        F.col("c_expiry").isNull().alias("e0"), F.col("c_expiry").alias("e1"),
    )


def dedup_metrics(valid: DataFrame) -> DataFrame:
    """One row per (snapshot_date, c_id): the preferred one.

    Written as a grouped ``min`` over the preference key instead of a
    ``row_number`` window: the aggregate is computed partially before the
    shuffle, so a key that holds a large share of all rows (a placeholder id)
    is collapsed map-side rather than sorted in one task.
    """
    best = valid.groupBy("snapshot_date", "c_id").agg(F.min(preference_key()).alias("k"))
    return best.select(
        F.col("c_id").alias("facility_id"),
        F.col("k.n1").alias("facility_name"),
        F.col("k.c1").alias("employee_count"),
        F.col("k.s1").alias("number_of_offered_services"),
        F.col("k.e1").alias("expiry_date_of_first_accreditation"),
        F.col("snapshot_date"),
    )


def facility_metrics(bronze: DataFrame) -> DataFrame:
    """Curated facility table over all bronze rows."""
    return dedup_metrics(valid_curated_rows(bronze))


def facility_rejects(bronze: DataFrame, strict: bool = False) -> DataFrame:
    """Bronze rows that fail a curated-load rule, with the first failing reason.

    Not deduplicated; rows with a NULL snapshot date are kept.  By default a
    row whose only fault is a NULL id is in neither output; ``strict`` rejects
    it for its id.
    """
    df = with_curated_columns(bronze)
    cols = {k: F.col("c_" + k) for k in ("id", "name", "count", "services")}
    rule_set = R.curated_rules(cols, strict=strict)
    return (
        df.filter(R.any_true(rule_set))
        .select(
            F.col("c_id").alias("facility_id"),
            F.col("c_name").alias("facility_name"),
            F.col("c_count").alias("employee_count"),
            F.col("c_services").alias("number_of_offered_services"),
            F.col("c_expiry").alias("expiry_date_of_first_accreditation"),
            R.first_reason(rule_set).alias("reject_reason"),
            F.col("snapshot_date"),
        )
    )


def new_snapshot_dates(bronze: DataFrame, loaded: DataFrame) -> DataFrame:
    """Non-NULL snapshot dates of ``bronze`` that ``loaded`` does not hold yet."""
    have = loaded.select("snapshot_date").where(F.col("snapshot_date").isNotNull()).distinct()
    return (
        bronze.select("snapshot_date").where(F.col("snapshot_date").isNotNull()).distinct()
        .join(have, "snapshot_date", "left_anti")
    )


def restrict_to_dates(bronze: DataFrame, dates: DataFrame) -> DataFrame:
    """Bronze rows of the given snapshot dates (semi join against a small date list)."""
    return bronze.join(dates.select("snapshot_date"), "snapshot_date", "left_semi")


def facility_metrics_incremental(bronze: DataFrame, curated: DataFrame) -> DataFrame:
    """Curated rows for the snapshot dates the curated table does not hold yet."""
    return facility_metrics(restrict_to_dates(bronze, new_snapshot_dates(bronze, curated)))


def facility_rejects_incremental(bronze: DataFrame, rejects: DataFrame) -> DataFrame:
    """Strict rejects for the non-NULL snapshot dates the rejects table lacks."""
    return facility_rejects(restrict_to_dates(bronze, new_snapshot_dates(bronze, rejects)), strict=True)


def new_snapshots(bronze: DataFrame, curated: DataFrame) -> DataFrame:
    """Unloaded snapshot dates with their bronze row and file counts."""
    stats = bronze.where(F.col("snapshot_date").isNotNull()).groupBy("snapshot_date").agg(
        F.count("*").cast("bigint").alias("rows"),
        F.count_distinct("source_file").cast("bigint").alias("files"),
    )
    have = curated.select("snapshot_date").where(F.col("snapshot_date").isNotNull()).distinct()
    return stats.join(have, "snapshot_date", "left_anti")
