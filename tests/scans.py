"""Helpers for listing a table's data files and collecting query scan metrics."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

from pyspark.sql import DataFrame

from wattledger.sources.warehouse import Table


def list_data_files(table: Table) -> list[Path]:
    """Return the Parquet files in the table's current version."""
    return [
        file
        for part in table.version().parts
        for file in Path(table.loads_folder, part).rglob("*.parquet")
    ]


def collect_scan_metrics(df: DataFrame) -> Counter:
    """Execute a query and return the number of Parquet ``files`` and ``rows`` scanned after data skipping."""
    df.collect()
    totals = Counter()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name = node.nodeName()
        if name.startswith("Scan parquet"):
            metrics = node.metrics()
            totals.update(
                files=metrics.apply("numFiles").value(),
                rows=metrics.apply("numOutputRows").value(),
            )
        elif name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        stack.extend(
            node.children().apply(index) for index in range(node.children().size())
        )
    return totals
