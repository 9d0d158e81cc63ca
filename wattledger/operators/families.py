"""Cluster runs connected by single-row edits into families, to distinguish sensitivity sweeps from real re-plans."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattledger.functions.sql import any_of, with_columns, aggregate_by, union_all
from wattledger.operators.components import connected_components
from wattledger.operators.partitioning import deduplicate_and_repartition, salted_join
from wattledger.sources.scratch import ScratchFolder

# Contents are compared using two independent 64-bit hashes, so the collision risk is negligible even for billions of runs.
_SIGNATURE_COLUMNS = ("high", "low")
_CONTENT_KEYS = [*_SIGNATURE_COLUMNS, "project_id"]


def find_scenario_families(raw_inputs: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Return each run's family id (the smallest run id in the family) and family size.

    Two runs of a project are linked if their inputs differ in at most one sheet row, and a family is a connected
    component of those links. Runs are never compared pairwise. A run's signature is the XOR of its row hashes, so
    each leave-one-out signature takes a single XOR, and linked runs share a join key. Each run only gets an edge
    to the smallest run id with that key, which gives the same connectivity as linking all pairs.
    """
    row_hashes = scratch.keep(_compute_row_hashes(raw_inputs))
    runs = aggregate_by(
        row_hashes,
        ["run_id", "project_id"],
        **{col: f"bit_xor(row_{col})" for col in _SIGNATURE_COLUMNS},
    )
    edges = _build_edges(row_hashes, runs).hint("rebalance", "group")
    members = connected_components(edges, scratch).selectExpr(
        "child AS run_id", "parent AS family_id"
    )

    member_counts = aggregate_by(members, ["family_id"], relatives="count(*)")
    runs_with_family = with_columns(
        runs.join(members, "run_id", "left"), family_id="nvl(family_id, run_id)"
    )
    runs_with_counts = salted_join(
        runs_with_family, member_counts, ["family_id"], salt_by="run_id", how="left"
    )
    return runs_with_counts.selectExpr(
        "run_id", "project_id", "family_id", "nvl(relatives, 0) + 1 AS family_size"
    )


def _compute_row_hashes(raw_inputs: DataFrame) -> DataFrame:
    """Return the hash of each sheet row per run, plus the run's signature excluding that row as ``high`` and ``low``."""
    keys = ["project_id", "run_id", "source_row"]
    hash_exprs = [
        f"xxhash64('{col}', source_row, technology, input_name, value_raw) AS {col}"
        for col in _SIGNATURE_COLUMNS
    ]
    cell_hashes = deduplicate_and_repartition(
        raw_inputs.selectExpr(*keys, *hash_exprs), ["project_id", "run_id"]
    )
    row_hashes = aggregate_by(
        cell_hashes,
        keys,
        **{f"row_{col}": f"bit_xor({col})" for col in _SIGNATURE_COLUMNS},
    )
    run_window = "OVER (PARTITION BY project_id, run_id)"
    return with_columns(
        row_hashes,
        **{
            col: f"bit_xor(row_{col}) {run_window} ^ row_{col}"
            for col in _SIGNATURE_COLUMNS
        },
    )


def _build_edges(row_hashes: DataFrame, runs: DataFrame) -> DataFrame:
    """Build edges between runs that have equal signatures or differ in only one row."""
    leave_one_out_keys = [*_CONTENT_KEYS, "source_row"]
    row_differs = any_of(
        f"min(row_{col}) <> max(row_{col})" for col in _SIGNATURE_COLUMNS
    )
    leave_one_out_groups = aggregate_by(
        row_hashes, leave_one_out_keys, other="min(run_id)", edited=row_differs
    )
    signature_groups = aggregate_by(
        runs, _CONTENT_KEYS, other="min(run_id)", copies="count(*)"
    )
    identical = salted_join(
        runs, signature_groups.filter("copies > 1"), _CONTENT_KEYS, salt_by="run_id"
    )
    one_row_edited = salted_join(
        row_hashes,
        leave_one_out_groups.filter("edited"),
        leave_one_out_keys,
        salt_by="run_id",
    )
    one_row_added = leave_one_out_groups.withColumnRenamed("other", "run_id").join(
        signature_groups, _CONTENT_KEYS
    )
    return union_all(
        pairs.filter("run_id <> other").selectExpr(
            "project_id AS group",
            "greatest(run_id, other) AS child",
            "least(run_id, other) AS parent",
        )
        for pairs in (identical, one_row_edited, one_row_added)
    )
