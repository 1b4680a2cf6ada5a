"""Strict whole-number parsing of text counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curaflow.functions.text import trim_ws

WHOLE_NUMBER = r"^[+-]?[0-9]+$"


def whole_number(c: Column, bits: int = 64) -> Column:
    """Trimmed text read as a signed whole number that fits ``bits`` bits.

    Anything else (decimals, words, empty text, overflow) is NULL.
    """
    target = {64: "bigint", 32: "int"}[bits]
    t = trim_ws(c)
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast(target))
