"""The state report: accredited facilities per state and snapshot, and its rejects.

Derived columns (per bronze row):

* ``uid``: ``facility_id`` trimmed and upper-cased (the counting key, so that
  ``fac1`` and ``FAC1`` are one facility); ``rid``: trimmed, case kept (rejects)
* ``name``: trimmed ``facility_name``, empty as NULL
* ``count``: trimmed ``employee_count`` as a whole number fitting 32 bits
* ``state``: ``location.state`` trimmed and upper-cased
* ``snapshot``: ISO text of ``snapshot_date``
* ``current``: some accreditation has a ``valid_until`` that is exactly a real
  ``YYYY-MM-DD`` date on or after the run date

The state dimension is small (one row per code) and is broadcast after a size
check; every aggregate is computed partially before its shuffle.
"""

from __future__ import annotations

import datetime as _dt
import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curaflow.functions.dates import iso_text, strict_iso_date
from curaflow.functions.numbers import whole_number
from curaflow.functions.text import blank_to_null, trim_ws
from curaflow.operators import rules as R
from curaflow.operators.joins import anti_join

COUNT_COLUMNS = ["state_name", "state_code", "facilities_currently_accredited", "snapshot_date", "run_ts"]
REJECT_COLUMNS = ["state_name", "state_code", "facility_id", "reject_reason", "snapshot_date", "run_ts"]
COUNT_KEYS = ["snapshot_date", "state_code"]
REJECT_KEYS = ["snapshot_date", "state_code", "facility_id", "reject_reason"]



def make_run_id(now: _dt.datetime | None = None, suffix: str | None = None) -> str:
    """Run id: UTC time to the second, a dash and six lower-case hex digits."""
    now = now or _dt.datetime.now(_dt.timezone.utc)
    return now.strftime("%Y-%m-%d-%H-%M-%S") + "-" + (suffix or secrets.token_hex(3))


def parse_day(as_of: str | _dt.date) -> _dt.date:
    return as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(as_of)


def current_flag(as_of: str | _dt.date) -> Column:
    """Some accreditation element is valid on or after ``as_of`` (never NULL)."""
    day = F.lit(parse_day(as_of))
    return F.coalesce(
        F.exists(F.col("accreditations"), lambda a: strict_iso_date(a["valid_until"]) >= day),
        F.lit(False),
    )


def readable_dates() -> Column:
    """Array of the accreditation dates that are exactly real ``YYYY-MM-DD`` dates."""
    dates = F.transform(F.col("accreditations"), lambda a: strict_iso_date(a["valid_until"]))
    return F.filter(dates, lambda d: d.isNotNull())


def with_state_columns(bronze: DataFrame, states: DataFrame) -> DataFrame:
    """Bronze rows with the state-report derived columns and the state name.

    ``state_name`` is NULL when the state is not a known code.
    """
    df = bronze.select(
        "*",
        F.upper(trim_ws(F.col("facility_id"))).alias("uid"),
        trim_ws(F.col("facility_id")).alias("rid"),
        blank_to_null(trim_ws(F.col("facility_name"))).alias("name"),
        whole_number(F.col("employee_count"), 32).alias("count"),
        F.upper(trim_ws(F.col("location.state"))).alias("state"),
        iso_text(F.col("snapshot_date")).alias("snapshot"),
    )
    dim = states.select(F.col("state_code").alias("__code"), F.col("state_name").alias("__name"))
    return (
        df.join(dim, df["state"] == dim["__code"], "left")
        .drop("__code")
        .withColumnRenamed("__name", "state_name")
    )


def state_valid() -> Column:
    """Validity under the state-report rules (the row is counted)."""
    return (
        F.col("uid").startswith("FAC")
        & F.col("name").isNotNull()
        & F.col("count").isNotNull()
        & (F.col("count") >= 0)
        & F.col("state_name").isNotNull()
    )


def valid_state_rows(bronze: DataFrame, states: DataFrame) -> DataFrame:
    return with_state_columns(bronze, states).filter(state_valid())


def facility_flags(bronze: DataFrame, states: DataFrame, as_of: str | _dt.date, by: Sequence[str] = ()) -> DataFrame:
    """One row per valid (state, snapshot, facility) with ``has_current`` 1 or 0, also ``by`` further columns."""
    valid = valid_state_rows(bronze, states)
    return valid.groupBy("state_name", "state", "snapshot", "uid", *by).agg(
        F.max(current_flag(as_of).cast("int")).alias("has_current")
    )


def accredited_per_state(bronze: DataFrame, states: DataFrame, as_of: str | _dt.date,
                         run_ts: str | None = None) -> DataFrame:
    """Distinct valid facilities with a current accreditation per state and snapshot.

    Groups with no accredited facility are kept with a count of 0; a NULL
    snapshot forms its own group.  Two aggregation steps, each partial before
    its shuffle: facilities per group, then their sum.
    """
    return count_accredited(facility_flags(bronze, states, as_of), run_ts or make_run_id())


def count_accredited(per_facility: DataFrame, run_ts: str) -> DataFrame:
    """The accredited facilities per state and snapshot, from one row per facility."""
    counts = per_facility.groupBy("state_name", "state", "snapshot").agg(
        F.sum("has_current").cast("bigint").alias("facilities_currently_accredited")
    )
    return counts.select(
        "state_name",
        F.col("state").alias("state_code"),
        "facilities_currently_accredited",
        F.col("snapshot").alias("snapshot_date"),
        F.lit(run_ts).alias("run_ts"),
    )


def state_rule_rejects(bronze: DataFrame, states: DataFrame, strict: bool = False,
                       run_ts: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Distinct (id, state, snapshot, first failing reason) of rows failing the rules, also ``by`` further columns."""
    df = with_state_columns(bronze, states)
    cols = {"id": F.col("rid"), "name": F.col("name"), "count": F.col("count"), "state": F.col("state")}
    rule_set = R.state_rules(cols, F.col("state_name").isNotNull(), strict=strict)
    rejected = df.filter(R.any_true(rule_set)).select(
        "state_name",
        F.col("state").alias("state_code"),
        F.col("rid").alias("facility_id"),
        R.first_reason(rule_set).alias("reject_reason"),
        F.col("snapshot").alias("snapshot_date"), *by,
    )
    # state_name depends only on state_code, so it can ride along in the distinct.
    return rejected.distinct().withColumn("run_ts", F.lit(run_ts or make_run_id()))


def current_accreditation_flags(bronze: DataFrame, states: DataFrame, as_of: str | _dt.date) -> DataFrame:
    """Per valid (facility, state, snapshot): any current accreditation, distinct readable dates."""
    valid = valid_state_rows(bronze, states).select(
        "uid", "state", "snapshot", current_flag(as_of).cast("int").alias("cur"),
        F.explode_outer(readable_dates()).alias("d"),
    )
    per_date = valid.groupBy("uid", "state", "snapshot", "d").agg(F.max("cur").alias("cur"))
    out = per_date.groupBy("uid", "state", "snapshot").agg(
        F.max("cur").alias("has_current"), F.count("d").alias("accreditations")
    )
    return out.select(
        F.col("uid").alias("facility_id"),
        F.col("state").alias("state_code"),
        F.col("snapshot").alias("snapshot_date"),
        F.col("has_current").cast("int").alias("has_current"),
        F.col("accreditations").cast("bigint").alias("accreditations"),
    )


def accredited_share_per_state(bronze: DataFrame, states: DataFrame, as_of: str | _dt.date) -> DataFrame:
    """Per state and snapshot: valid facilities, accredited ones and their share."""
    per_facility = facility_flags(bronze, states, as_of)
    out = per_facility.groupBy("state", "snapshot").agg(
        F.count("*").alias("facilities"), F.sum("has_current").cast("bigint").alias("accredited")
    )
    return out.select(
        F.col("state").alias("state_code"),
        F.col("snapshot").alias("snapshot_date"),
        F.col("facilities").cast("bigint").alias("facilities"),
        "accredited",
        (F.col("accredited") / F.col("facilities")).cast("double").alias("share"),
    )


def approx_accredited_per_state(bronze: DataFrame, states: DataFrame, as_of: str | _dt.date,
                                lg_config_k: int = 14) -> DataFrame:
    """Approximate accredited counts per state and snapshot (HLL sketches).

    Each group is reduced map-side into a fixed-size sketch, so the shuffle
    carries O(groups) data however many facilities there are, instead of one
    row per distinct facility.  The sketch keeps an exact coupon list for
    small groups, so small counts come out exact; with ``lg_config_k`` 14 the
    relative standard error of large counts is about 0.8%.  A group with no
    accredited facility has an empty sketch and reports 0.
    """
    valid = valid_state_rows(bronze, states)
    cur = current_flag(as_of)
    out = valid.groupBy("state_name", "state", "snapshot").agg(
        F.hll_sketch_agg(F.when(cur, F.col("uid")), lg_config_k).alias("sketch")
    )
    return out.select(
        "state_name",
        F.col("state").alias("state_code"),
        F.col("snapshot").alias("snapshot_date"),
        F.hll_sketch_estimate("sketch").cast("bigint").alias("approx_accredited"),
    )


def unseen_state_counts(counts: DataFrame, stored: DataFrame, strict: bool = False) -> DataFrame:
    """Counts whose (snapshot_date, state_code) is not stored yet; first write wins."""
    return anti_join(counts, stored, COUNT_KEYS, null_safe=strict)


def unseen_state_rejects(rejects: DataFrame, stored: DataFrame, strict: bool = False) -> DataFrame:
    """Rejects not stored yet, matched on all four reject keys."""
    return anti_join(rejects, stored, REJECT_KEYS, null_safe=strict)
