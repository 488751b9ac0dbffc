"""DuckDB statements of what the jobs return with their default parameters.

Each ``sql/<job>.sql`` file reads the tables as views named after them. The
statements are an independent, single-machine formulation used to check the
Spark jobs on small tables; they are not used by the jobs themselves.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    """Jobs that have a DuckDB statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def statement(name: str) -> str:
    """The DuckDB statement of one job."""
    return (SQL_DIR / f"{name}.sql").read_text()
