"""DuckDB reference SQL stating what report queries return.

Each ``sql/<query>.sql`` computes the same result as the query of that name
over the same tables (registered as views under their table names), written
independently of the Spark plan.  The test-suite compares the two.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
