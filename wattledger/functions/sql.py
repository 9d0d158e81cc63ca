"""Helpers for building SQL expressions and applying them to DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Scalar = str | int | float | None


def literal(value: Scalar) -> str:
    """Format a Python value as a SQL literal. Floats get a ``D`` suffix because a bare ``0.5`` parses as a decimal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    return f"{value!r}D" if isinstance(value, float) else str(value)


def quote_identifier(name: str) -> str:
    """Quote a column, view or folder name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def array_literal(values: Iterable[Scalar]) -> str:
    """Build an array literal."""
    return f"array({', '.join(map(literal, values))})"


def named_struct(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to expressions."""
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
    )


def is_in(value: str, choices: Iterable[Scalar]) -> str:
    """Build an ``IN`` predicate that tests ``value`` against the literal ``choices``."""
    return f"({value} IN ({', '.join(map(literal, choices))}))"


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with ``OR``."""
    return "(" + " OR ".join(f"({condition})" for condition in conditions) + ")"


def case_when(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a ``CASE`` expression from ``(condition, result)`` pairs, evaluated in order."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def let(body: str, /, **bindings: str) -> str:
    """Bind named expressions for use in ``body``. Each is evaluated once and may reference earlier bindings."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def running_total(amount: str, partition_by: Sequence[str], order_by: str) -> str:
    """Return the cumulative sum of ``amount`` within each window partition, including the current row."""
    return f"sum({amount}) OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"


def forward_fill(value: str, partition_by: Sequence[str], order_by: str) -> str:
    """Return the last non-null ``value`` at or before the current row within each window partition."""
    return f"last({value}, true) OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"


def with_columns(df: DataFrame, /, **exprs: str) -> DataFrame:
    """Add or replace the named columns."""
    return df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def aggregate_by(df: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates."""
    return df.groupBy(*keys).agg(
        *[F.expr(f"{expr} AS {name}") for name, expr in aggregates.items()]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    dfs = list(dfs)
    if len(dfs) < 2:
        return dfs[0]
    # Each union re-analyzes its child plans, so a balanced tree is cheaper to plan than a long chain.
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))
