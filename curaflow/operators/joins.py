"""NULL-aware anti joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool) -> DataFrame:
    """Rows of ``left`` with no ``right`` row equal on ``keys``.

    With ``null_safe`` false, equality is SQL ``=``: a left row with a NULL key
    never finds a match and is always kept.  With ``null_safe`` true NULL
    equals NULL.
    """
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"]) if null_safe else (left[k] == r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left_anti")
