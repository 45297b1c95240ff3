"""DuckDB statements that state what some queries return, straight from the
capture tables (registered as views under their table names). The tests
compare each query with its statement."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
