"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``sql/<job>.sql`` file computes the job's result over the tables
registered as views under their own names (``insert_log``, ``delete_log``,
``target_log``, ``probes``, ...).  The test suite runs both and compares.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The SQL stating what job ``name`` returns."""
    return (SQL_DIR / f"{name}.sql").read_text()


def all_reference_sql() -> dict:
    """Every job's SQL, by job name."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
