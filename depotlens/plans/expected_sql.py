"""Independent DuckDB statements of what some reports return.

Each ``sql/<report>.sql`` file states one report's result over views named
after the source extracts.  The tests compare each report with its
statement; the reports themselves run on Spark.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
