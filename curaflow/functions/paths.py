"""Expressions over object keys and file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curaflow.functions.dates import strict_iso_date

LINE_FILE_SUFFIXES = (".jsonl", ".jsonl.gz")


def is_line_file(path: Column) -> Column:
    """True for ``.jsonl`` and ``.jsonl.gz`` files (case-sensitive)."""
    return path.endswith(".jsonl") | path.endswith(".jsonl.gz")


def is_gzip(path: Column) -> Column:
    return path.endswith(".gz")


def batch_segment(path: Column) -> Column:
    """Text between the first ``/batch/`` and the next slash; NULL if absent or empty."""
    return F.nullif(F.regexp_extract(path, r"/batch/([^/]*)", 1), F.lit(""))


def snapshot_from_path(path: Column, as_of_iso: str) -> Column:
    """The snapshot a landed file's path names, falling back to the run date."""
    return F.coalesce(batch_segment(path), F.lit(as_of_iso))


def folder_date(path: Column, root: str = "bronze/batch/") -> Column:
    """The date folder after ``root`` when it is exactly a real ``YYYY-MM-DD`` date."""
    segment = F.regexp_extract(path, "(?:^|/)" + _regex_quote(root) + r"([^/]*)/", 1)
    return F.when(segment.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), strict_iso_date(segment))


def source_stem(path: Column) -> Column:
    """File name after the last slash without its ``.jsonl`` / ``.jsonl.gz`` ending."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.regexp_replace(name, r"\.jsonl(\.gz)?$", "")


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in text)
