"""Comparisons across a project's runs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattledger.functions.sql import with_columns, case_when, is_in, aggregate_by
from wattledger.operators.partitioning import (
    salted_join,
    repartition_by_key,
    estimate_tasks_for_cells,
)
from wattledger.operators.runs import (
    align_with_previous_run,
    get_distinct_runs,
    get_latest_runs,
    link_consecutive_runs,
)
from wattledger.operators.workbook.lineage import content_fields, compute_content_hashes
from wattledger.sources.schemas import SCHEMAS
from wattledger.sources.scratch import ScratchFolder
from wattledger.technologies import PLANT_KEYS

_SCENARIOS = {
    "budget": "budget_lcoe",
    "current_forecast": "current_lcoe",
    "proposed_forecast": "proposed_lcoe",
}
_COSTS = ("capex", "opex", "itc", "dep_shield")


def get_latest_scenario_runs(raw_inputs: DataFrame) -> DataFrame:
    """Return the latest budget, current and proposed run for each project."""
    scenario_inputs = raw_inputs.filter(is_in("run_type", _SCENARIOS))
    return get_latest_runs(
        get_distinct_runs(scenario_inputs, "project_id", "run_type", "pushed_at"),
        ["project_id", "run_type"],
    )


def build_scenario_scorecard(
    lcoe_results: DataFrame, scenario_runs: DataFrame
) -> DataFrame:
    """Pivot LCOE by scenario for each project and technology, using the runs from ``get_latest_scenario_runs``."""
    pivot_columns = {
        name: f"max(IF(run_type = '{run_type}', lcoe_usd_per_unit, NULL))"
        for run_type, name in _SCENARIOS.items()
    }
    return with_columns(
        aggregate_by(
            lcoe_results.join(scenario_runs, "run_id"),
            ["project_id", "technology"],
            **pivot_columns,
        ),
        current_to_budget="try_divide(current_lcoe, budget_lcoe)",
        proposed_to_current="try_divide(proposed_lcoe, current_lcoe)",
    )


def compute_lcoe_changes(
    lcoe_results: DataFrame, run_links: DataFrame, threshold_usd: float = 500
) -> DataFrame:
    """Compare each LCOE with the project's previous run and report the total with the largest material change."""
    comparison = aggregate_by(
        align_with_previous_run(lcoe_results, run_links),
        [*PLANT_KEYS, "project_id", "previous_run_id"],
        in_run="bool_or(NOT is_previous)",
        in_previous_run="bool_or(is_previous)",
        lcoe="max(IF(is_previous, NULL, lcoe_usd_per_unit))",
        previous_lcoe="max(IF(is_previous, lcoe_usd_per_unit, NULL))",
        **{
            cost: f"abs(sum(IF(is_previous, -1, 1) * total_{cost}_usd))"
            for cost in _COSTS
        },
    )
    max_change = f"greatest({', '.join(_COSTS)})"
    main_driver = case_when(
        [
            ("NOT in_previous_run", "NULL"),
            (f"{max_change} < {threshold_usd}", "'none'"),
            *[(f"{cost} = {max_change}", f"'{cost}'") for cost in _COSTS],
        ]
    )
    return comparison.filter("in_run").selectExpr(
        *PLANT_KEYS,
        "project_id",
        "previous_run_id",
        "lcoe",
        "previous_lcoe",
        "try_divide(lcoe, previous_lcoe) AS lcoe_ratio",
        f"{main_driver} AS main_driver",
    )


def input_changes(raw_inputs: DataFrame) -> DataFrame:
    """Return the input cells whose label or value differs from the project's previous run.

    Each plant's cells are collected into one sorted array. Nearly all cells are equal at the same index in both
    runs, so they are filtered out before the explode and only the rest are matched by source row. Cells are shuffled
    twice, by their own run and then by the run they are compared in, across enough partitions to sort in memory.
    """
    num_partitions = estimate_tasks_for_cells(raw_inputs)
    partitioned_inputs = repartition_by_key(raw_inputs, "run_id", num_partitions)
    cell_arrays = aggregate_by(
        partitioned_inputs,
        PLANT_KEYS,
        cells="sort_array(collect_set(struct(source_row, input_name, value_raw)))",
    )
    keys = [*PLANT_KEYS, "project_id", "previous_run_id"]
    aligned_arrays = repartition_by_key(
        align_with_previous_run(cell_arrays, link_consecutive_runs(raw_inputs)),
        "run_id",
        2 * num_partitions,
    )
    window = "OVER (PARTITION BY run_id, technology ORDER BY is_previous)"
    paired_arrays = with_columns(
        aligned_arrays, opposite=f"nvl(lag(cells) {window}, lead(cells) {window})"
    )
    unmatched_expr = (
        "filter(cells, (cell, position) -> NOT cell <=> get(opposite, position))"
    )
    cell_pairs = aggregate_by(
        paired_arrays.selectExpr(*keys, "is_previous", f"inline({unmatched_expr})"),
        [*keys, "source_row"],
        later="max(IF(is_previous, NULL, struct(input_name, value_raw)))",
        earlier="max(IF(is_previous, struct(input_name, value_raw), NULL))",
    )
    change_type = case_when(
        [("earlier IS NULL", "'added'"), ("later IS NULL", "'removed'")],
        otherwise="'changed'",
    )
    return cell_pairs.filter("NOT later <=> earlier").selectExpr(
        *PLANT_KEYS,
        "source_row",
        "project_id",
        "previous_run_id",
        f"{change_type} AS change",
        "later.input_name",
        "earlier.input_name AS previous_input_name",
        "later.value_raw",
        "earlier.value_raw AS previous_value_raw",
    )


def snapshot_fingerprints(raw_inputs: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Compute each run's content hash and find the project's earliest run with the same hash."""
    fields = content_fields(SCHEMAS["raw_inputs"])
    hashes = scratch.keep(
        compute_content_hashes(
            raw_inputs.drop("source_tab"), ["pushed_at", "run_id", "project_id"], fields
        )
    )
    join_keys = ["project_id", "content_hash"]
    first_runs = aggregate_by(
        hashes,
        join_keys,
        first_run_id="min(struct(pushed_at, run_id)).run_id",
        runs="count(*)",
    )
    return salted_join(
        hashes, first_runs.filter("runs > 1"), join_keys, salt_by="run_id", how="left"
    ).selectExpr(
        "run_id",
        "content_hash",
        "record_count",
        "nvl(first_run_id, run_id) AS same_as_run_id",
    )


def compute_input_benchmarks(raw_inputs: DataFrame) -> DataFrame:
    """Compute the range and percentiles of each numeric input across non-test runs, to benchmark new workbooks.

    The percentiles are approximate: each is an observed value with a rank error of at most 0.1% of the count.
    """
    keys = ["technology", "section", "input_name"]
    numeric_inputs = raw_inputs.filter(
        "value_num IS NOT NULL AND NOT is_kill AND run_type <> 'test'"
    )
    stats = aggregate_by(
        numeric_inputs.select("run_id", "source_row", *keys, "value_num").distinct(),
        keys,
        value_count="count(*)",
        min_value="min(value_num)",
        max_value="max(value_num)",
        ranks="approx_percentile(value_num, array(0.1D, 0.5D, 0.9D), 1000)",
    )
    return with_columns(stats, p10="ranks[0]", p50="ranks[1]", p90="ranks[2]").drop(
        "ranks"
    )
