"""Reference SQL for some reports, kept beside the operators as ``sql/<name>.sql``.

Each file states in plain SQL (DuckDB dialect, tables as views under their
own names, the run date 2025-08-13) what the Spark operator of the same name
returns, so that the two can be compared on small tables.
"""

from __future__ import annotations

from importlib import resources


def load_reference_sql() -> dict[str, str]:
    """``{name: sql}`` for every ``sql/*.sql`` file of this package."""
    folder = resources.files("curaflow.operators").joinpath("sql")
    out = {}
    for entry in folder.iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
