"""Validation rule sets and first-failure reasons.

A rule set is an ordered list of ``(reason, flag)`` pairs.  A flag is a
boolean column that may be NULL ("unknown"); a row is rejected when any flag
is true, and its reason is the first true flag, as in a searched ``CASE``.
A NULL flag is skipped, which is how the default rule sets let some rows
escape both the curated and the rejected outputs.

Three rule sets exist because the curated load, the expiry sweep and the
state report each validate a little differently; the derived columns they
read are produced in ``curaflow.operators.curated``,
``curaflow.operators.state_report`` and ``curaflow.operators.expiry``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = tuple[str, Column]

# Reason codes, as they appear in the stored reject tables.
ID_NOT_FAC = "facility_id_does_not_start_with_FAC"
NAME_BLANK = "facility_name_blank_after_trim"
COUNT_BAD = "employee_count_negative_or_null"
SERVICES_NEGATIVE = "number_of_offered_services_negative"
STATE_INVALID = "state_invalid"

# Reason codes of the expiry sweep's quarantine.
JSON_DECODE_ERROR = "json_decode_error"
BAD_ID_PREFIX = "bad_facility_id_prefix"
COUNT_INVALID = "employee_count_negative_or_invalid"
ACCREDITATIONS_MISSING = "accreditations_missing_or_empty"
VALID_UNTIL_INVALID = "invalid_or_missing_valid_until"


def any_true(rules: Sequence[Rule]) -> Column:
    """True when at least one flag is true (NULL flags count as false)."""
    out = F.lit(False)
    for _, flag in rules:
        out = out | F.coalesce(flag, F.lit(False))
    return out


def first_reason(rules: Sequence[Rule]) -> Column:
    """The reason of the first true flag; NULL when none is true."""
    expr = None
    for reason, flag in rules:
        expr = F.when(flag, F.lit(reason)) if expr is None else expr.when(flag, F.lit(reason))
    return expr


def curated_rules(df_cols: dict[str, Column], strict: bool = False) -> list[Rule]:
    """Curated-load rules over the derived ``id``, ``name``, ``count`` and ``services``.

    By default a NULL id makes the id flag unknown, so such a row is neither
    curated nor rejected; ``strict`` rejects it for its id.
    """
    fid, name, count = df_cols["id"], df_cols["name"], df_cols["count"]
    id_flag = ~F.upper(fid).startswith("FAC")
    if strict:
        id_flag = fid.isNull() | id_flag
    return [
        (ID_NOT_FAC, id_flag),
        (NAME_BLANK, name.isNull() | (name == "")),
        (COUNT_BAD, count.isNull() | (count < 0)),
        (SERVICES_NEGATIVE, df_cols["services"] < 0),
    ]


def state_rules(df_cols: dict[str, Column], valid_state: Column, strict: bool = False) -> list[Rule]:
    """State-report rules over the derived ``id``, ``name``, ``count``, ``state``.

    ``valid_state`` is true when the state is one of the known codes and
    false otherwise; by default a NULL state leaves the state flag unknown,
    so an otherwise valid row with no state is neither counted nor rejected.
    """
    fid, name, count, state = df_cols["id"], df_cols["name"], df_cols["count"], df_cols["state"]
    state_flag = F.when(state.isNotNull(), ~valid_state)
    if strict:
        state_flag = F.when(state.isNull(), F.lit(True)).otherwise(~valid_state)
    return [
        (ID_NOT_FAC, fid.isNull() | ~F.upper(fid).startswith("FAC")),
        (NAME_BLANK, name.isNull() | (name == "")),
        (COUNT_BAD, count.isNull() | (count < 0)),
        (STATE_INVALID, state_flag),
    ]
