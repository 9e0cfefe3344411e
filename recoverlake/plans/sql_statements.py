"""Plain-SQL statements of what the queries compute, for cross-checking.

Each ``<name>.sql`` file in ``sql/`` holds the final part of one query; the
shared ``silver_tables.sql`` states the silver cleansing rules as common
table expressions over the six raw tables (registered as views under their
own names). The statements are written for DuckDB.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PREFIX_FILE = "silver_tables.sql"


def available() -> list[str]:
    """Names of the queries that have a SQL statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.name != PREFIX_FILE)


def with_silver(body: str) -> str:
    """A statement body preceded by the shared silver CTEs. The body is a
    final ``SELECT`` or starts with ``, name AS (...)`` to add CTEs."""
    prefix = (SQL_DIR / PREFIX_FILE).read_text().strip()
    return f"WITH {prefix}\n{body.strip()}"


def statement(name: str) -> str:
    """The complete statement for ``name``: shared silver CTEs plus its body."""
    return with_silver((SQL_DIR / f"{name}.sql").read_text())
