"""Look up built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wattledger.queries import (
    facts,
    forecast,
    history,
    lcoe,
    learning,
    quality,
    silver,
    staging,
    streams,
    warehouse,
    workbooks,
)

_QUERY_MODULES = (
    workbooks,
    staging,
    silver,
    facts,
    lcoe,
    warehouse,
    forecast,
    quality,
    history,
    streams,
    learning,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name and in pipeline order."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
