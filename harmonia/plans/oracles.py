"""Reference SQL of the queries whose result plain SQL can state.

Each file in ``sql/`` is named after the query it checks and runs on DuckDB
(or any engine with the same dialect) over views named like the catalogue
tables. The tests compare every such query with the Spark job of the same
name.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
