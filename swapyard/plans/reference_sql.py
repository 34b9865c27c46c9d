"""Reference SQL: what each read job returns, stated independently in plain SQL.

The statements in ``sql/`` run in DuckDB over the tables registered as views under their
own names. They use correlated subqueries, window functions and EXISTS where the jobs use
equi-joins, semi-joins and the partitioned ranking, so a match checks the rewrite. Ties in
creation time are broken by id descending, as in the jobs.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent / "sql"


def names() -> list[str]:
    """Jobs that have a reference statement."""
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def statement(name: str) -> str:
    """The reference statement for job ``name``."""
    return (_DIR / f"{name}.sql").read_text()
