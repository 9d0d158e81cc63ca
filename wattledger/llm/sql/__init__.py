"""DuckDB reference implementations of the corpus queries, where expressible in SQL. Tests compare the results."""

from __future__ import annotations

from pathlib import Path


def load_sql(name: str) -> str:
    return (Path(__file__).parent / f"{name}.sql").read_text(encoding="utf-8")
