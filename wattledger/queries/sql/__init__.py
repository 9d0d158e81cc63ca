"""Reference implementations of the queries in DuckDB SQL, over the same input tables.

The SQL favors clarity, using explicit monthly rows and joins without the optimizations in the Spark code.
The tests compare the results of both. Each file declares its dependencies in ``-- uses:`` lines.
"""

from __future__ import annotations

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether the named query has reference SQL. Approximate queries and ML models have none."""
    return name in _SQL_FILES


def get_sql(name: str) -> str:
    """Return the complete SQL for the named query."""
    return prepend_ctes(f"SELECT * FROM {name}", name)


def prepend_ctes(select_sql: str, *names: str) -> str:
    """Prepend the named statements and their dependencies to ``select_sql`` as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(name: str) -> None:
        if name in ctes:
            return
        sql = _SQL_FILES[name].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                    add_cte(dependency.strip())
        ctes[name] = f"{name} AS (\n{sql})"

    for name in names:
        add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\n{select_sql}"
