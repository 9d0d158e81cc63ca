"""Partitioning and join helpers that mitigate skew when one project or model run dominates the data."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattledger.functions.sql import with_columns, is_in, aggregate_by
from wattledger.technologies import PLANT_KEYS

NUM_SALT_BUCKETS = 1024
# Sorting or hashing this many cells takes about 100 MB.
CELLS_PER_TASK = 500_000


def get_task_count(df: DataFrame) -> int:
    """Return the task count for an expensive stage: the configured shuffle partitions, but at least one per core."""
    spark = df.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0),
        spark.sparkContext.defaultParallelism,
    )


def estimate_tasks_for_cells(cells: DataFrame) -> int:
    """Estimate the tasks needed to fit a stored table of cells in memory. The row count comes from Parquet footers."""
    return math.ceil(cells.count() / CELLS_PER_TASK)


def repartition_by_key(df: DataFrame, key: str, min_tasks: int = 1) -> DataFrame:
    """Repartition by ``key`` across all cores, or ``min_tasks`` if greater, before an explode or other expensive step.

    The partition count is explicit because adaptive query execution sizes partitions by bytes and cannot
    anticipate each row expanding into hundreds of months.
    """
    return df.repartition(max(get_task_count(df), min_tasks), key)


def repartition_by_plant(cells: DataFrame) -> DataFrame:
    """Repartition by plant, sized by cell count, before collecting each plant's distinct cells.

    Spark sorts a task's entire input to collect it, and one input split of a raw table can hold many millions of
    cells. Runs that exceed ``CELLS_PER_TASK`` because of repeated loads are deduplicated first.
    """
    run_sizes = aggregate_by(cells, ["run_id"], cells="count(*)")
    oversized_runs_expr = (
        f"collect_list(run_id) FILTER (WHERE cells > {CELLS_PER_TASK})"
    )
    total_cells, oversized_run_ids = run_sizes.selectExpr(
        "nvl(sum(cells), 0)", oversized_runs_expr
    ).first()
    if oversized_run_ids:
        is_oversized = is_in("run_id", oversized_run_ids)
        cells = (
            cells.filter(is_oversized)
            .distinct()
            .unionByName(cells.filter(f"{is_oversized} IS NOT TRUE"))
        )
    num_partitions = max(
        math.ceil(total_cells / CELLS_PER_TASK),
        cells.sparkSession.sparkContext.defaultParallelism,
    )
    return cells.repartition(num_partitions, *PLANT_KEYS)


def deduplicate_and_repartition(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate rows and partition by ``keys`` in one shuffle, where ``distinct`` and ``repartition`` need two.

    Duplicates are dropped map-side, so retried loads do not inflate the shuffle.
    Each key's distinct rows are collected into one array, so ``keys`` must identify part of a single sheet.
    """
    value_columns = ", ".join(name for name in rows.columns if name not in keys)
    grouped = aggregate_by(
        rows, keys, gathered=f"sort_array(collect_set(struct({value_columns})))"
    )
    return grouped.selectExpr(*keys, "inline(gathered)")


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform a salted inner or left join, where ``skewed_df`` may have hot keys and ``lookup_df`` has few rows per key.

    Each key's rows are hashed on ``salt_by`` into up to ``NUM_SALT_BUCKETS`` buckets, and its ``lookup_df`` rows are
    replicated for each bucket. Only non-empty buckets are used, which limits replication for keys with few rows.
    """
    salted = with_columns(
        skewed_df, salt=f"pmod(xxhash64({salt_by}), {NUM_SALT_BUCKETS})"
    )
    replicated = salted.select(*keys, "salt").distinct().join(lookup_df, list(keys))
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")
