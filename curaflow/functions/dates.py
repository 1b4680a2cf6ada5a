"""Date parsing with the two strictness levels the feed needs.

``strict_iso_date`` is the curated and state-report reading: the value, with
surrounding whitespace removed, must be exactly ``YYYY-MM-DD`` and name a real
day.  Spark's own cast is looser (it takes ``2025``, ``2025-08`` and
timestamps), so it is never used bare.

``iso_prefix_date`` is the expiry-sweep reading: the first ten characters in
one of the ISO 8601 date forms ``YYYY-MM-DD``, ``YYYYMMDD`` or a week date
(``YYYY-Www-D``, ``YYYY-Www``, ``YYYYWwwD``, ``YYYYWww``).  It therefore
accepts ``2025-08-10junk`` and ``2025-08-10T10:00:00Z`` but not
`` 2025-08-10`` (leading space) or ``2025-8-1``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curaflow.functions.text import trim_ws

# \z is the very end; $ would also match before a final line feed.
DASHED = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
COMPACT = r"^[0-9]{8}\z"
# The ten characters have room for an hour after YYYYWww and one character between them.
WEEK = r"(?s)^[0-9]{4}(?:-W[0-9]{2}(?:-[0-9])?|W[0-9]{2}(?:[0-9]?|.(?:[01][0-9]|2[0-3])))\z"


def strict_iso_date(c: Column) -> Column:
    """Exactly a real ``YYYY-MM-DD`` date after trimming whitespace, else NULL."""
    t = trim_ws(c)
    return F.when(t.rlike(DASHED), F.try_to_date(t, "yyyy-MM-dd"))


def _week_date(p: Column) -> Column:
    """ISO week date (already matched by ``WEEK``) as a calendar date, else NULL."""
    dated = F.when(p.rlike(r"(?s)^.{4}W.{5}"), p.substr(1, 7)).otherwise(p)
    q = F.regexp_replace(dated, "-", "")  # YYYYWww or YYYYWwwD
    year = q.substr(1, 4).try_cast("int")
    week = q.substr(6, 2).try_cast("int")
    day = F.when(F.length(q) == 8, q.substr(8, 1).try_cast("int")).otherwise(F.lit(1))
    safe_year = F.greatest(year, F.lit(1))
    jan4 = F.make_date(safe_year, F.lit(1), F.lit(4))
    # A year has a week 53 exactly when Dec 28 (always in the last week) is in week 53.
    weeks_in_year = F.weekofyear(F.make_date(safe_year, F.lit(12), F.lit(28)))
    ok = (year >= 1) & (week >= 1) & (week <= weeks_in_year) & (day >= 1) & (day <= 7)
    monday_week1 = F.date_sub(jan4, F.weekday(jan4))
    return F.when(ok, F.date_add(monday_week1, (week - 1) * 7 + (day - 1)))


def iso_prefix_date(c: Column) -> Column:
    """The first ten characters read as an ISO 8601 calendar or week date, else NULL."""
    p = F.substring(c, 1, 10)
    compact_as_dashed = F.concat_ws("-", p.substr(1, 4), p.substr(5, 2), p.substr(7, 2))
    return (
        F.when(p.rlike(DASHED), F.try_to_date(p, "yyyy-MM-dd"))
        .when(p.rlike(COMPACT), F.try_to_date(compact_as_dashed, "yyyy-MM-dd"))
        .when(p.rlike(WEEK), _week_date(p))
    )


def iso_text(c: Column) -> Column:
    """ISO ``YYYY-MM-DD`` text of a date column."""
    return F.date_format(c, "yyyy-MM-dd")
