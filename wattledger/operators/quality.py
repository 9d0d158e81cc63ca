"""Data quality checks that report incomplete loads and reconciliation mismatches without rejecting any data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wattledger.functions.numbers import round_to_cents, round_half_up
from wattledger.functions.sql import (
    array_literal,
    with_columns,
    is_in,
    literal,
    aggregate_by,
    union_all,
)
from wattledger.functions.text import parse_strict_number, trim_to_null
from wattledger.operators import capex
from wattledger.operators.partitioning import salted_join
from wattledger.operators.runs import get_distinct_runs, get_earliest_runs
from wattledger.sources.schemas import SCHEMAS
from wattledger.technologies import FACILITY, PLANT_KEYS

MODEL_TABLES = ("raw_inputs", "raw_capex", "raw_opex", "raw_lcoe_calcs")

# Keys that identify a record within its run and sheet row. The annual results can have two columns for the same
# year, so those records are keyed by a hash of all their values.
_CALC_VALUES = [
    name for name in SCHEMAS["raw_lcoe_calcs"] if name not in ("run_id", "source_row")
]
_RECORD_KEY_EXPRS = {
    "raw_inputs": "xxhash64(technology)",
    "raw_capex": "0L",
    "raw_opex": "0L",
    "raw_lcoe_calcs": f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in _CALC_VALUES)})",
}

# Maps each metric on the workbook's annual sheet to the equivalent expression over the annual cost statement.
_ANNUAL_METRICS = {
    "Capex": "capex_usd",
    "Opex": "opex_usd + fuel_usd",
    "Opex_ex_Fuel": "opex_usd",
    "Fuel_Opex": "fuel_usd",
    "Credit_Monetization": "0 - itc_usd",
    "Depreciation": "0 - dep_shield_usd",
    "Generation": "generation_mwh",
}


def count_rows_per_run(
    tables: Mapping[str, DataFrame],
    runs: DataFrame,
    columns: Sequence[str] = (),
    **count_exprs: str,
) -> DataFrame:
    """Return ``row_count`` per run and table, including zeros, plus any extra ``count_exprs`` over ``columns``."""
    count_exprs = {"row_count": "count(*)", **count_exprs}
    rows = union_all(
        table.selectExpr("run_id", f"{literal(name)} AS table_name", *columns)
        for name, table in tables.items()
    )
    expected = runs.selectExpr("*", f"explode({array_literal(tables)}) AS table_name")
    counts = expected.join(
        aggregate_by(rows, ["run_id", "table_name"], **count_exprs),
        ["run_id", "table_name"],
        "left",
    )
    return with_columns(counts, **{name: f"nvl({name}, 0)" for name in count_exprs})


def profile_ingestion(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Count distinct records per run: inputs by section, capex and opex by row type, annual results by technology."""
    class_columns = {
        "raw_inputs": "section",
        "raw_capex": "row_type",
        "raw_opex": "row_type",
        "raw_lcoe_calcs": "technology",
    }
    record_key_exprs = {**_RECORD_KEY_EXPRS, "raw_inputs": "0L"}
    keys = ["run_id", "table_name", "class_name"]
    rows = union_all(
        raw[name].selectExpr(
            "run_id",
            f"'{name}' AS table_name",
            f"{class_columns[name]} AS class_name",
            "source_row",
            f"{record_key_exprs[name]} AS record",
            "is_kill" if name == "raw_inputs" else "false AS is_kill",
        )
        for name in MODEL_TABLES
    )
    deduplicated = aggregate_by(
        rows, [*keys, "source_row", "record"], is_kill="bool_or(is_kill)"
    )
    return aggregate_by(
        deduplicated, keys, record_count="count(*)", killed_count="count_if(is_kill)"
    )


def run_completeness(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Report each run's distinct row count per raw table, its duplicate count, and whether it can be costed.

    Rows with a conflicting project id still count toward their run. The run is assigned its most frequent project id,
    counting duplicates, with ties resolved to the smallest id.
    """
    rows = union_all(
        raw[name].selectExpr(
            "run_id",
            "project_id",
            f"{index} AS tab",
            "source_row",
            f"{_RECORD_KEY_EXPRS[name]} AS record",
        )
        for index, name in enumerate(MODEL_TABLES)
    )
    count_columns = ("inputs_rows", "capex_rows", "opex_rows", "calcs_rows")
    project_counts = aggregate_by(
        aggregate_by(rows, rows.columns, copies="count(*)"),
        ["run_id", "project_id"],
        votes="sum(copies)",
        repeated_rows="sum(copies - 1)",
        **{
            name: f"count_if(tab = {index})" for index, name in enumerate(count_columns)
        },
    )
    sum_exprs = {name: f"sum({name})" for name in (*count_columns, "repeated_rows")}
    runs = aggregate_by(
        project_counts,
        ["run_id"],
        project_id="min(struct(-votes, project_id)).project_id",
        **sum_exprs,
    )
    return with_columns(
        runs, is_complete="inputs_rows > 0 AND capex_rows > 0 AND opex_rows > 0"
    )


def reconcile_capex_totals(raw_capex: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Reconcile the sum of monthly capex (used for LCOE) with the sheet total (used for the tax basis)."""
    sheet_totals = aggregate_by(
        raw_capex.filter("technology IS NOT NULL"),
        PLANT_KEYS,
        sheet_total_usd=f"max(IF(row_type = 'total', {parse_strict_number('total_usd')}, NULL))",
    )
    monthly_totals = aggregate_by(
        capex.monthly_spend(raw_capex),
        PLANT_KEYS,
        monthly_total_usd=round_to_cents("sum(monthly_capex_usd)"),
        first_month="min(calendar_month_end)",
        last_month="max(calendar_month_end)",
    )
    joined = with_columns(
        sheet_totals.join(monthly_totals, PLANT_KEYS, "left"),
        monthly_total_usd="nvl(monthly_total_usd, 0)",
    )
    is_match = f"abs(monthly_total_usd - sheet_total_usd) <= {literal(tolerance)} * abs(sheet_total_usd)"
    status = f"CASE WHEN sheet_total_usd IS NULL THEN 'no_total' WHEN {is_match} THEN 'match' ELSE 'mismatch' END"
    return with_columns(joined, status=status)


def compute_workbook_lcoe_drift(
    raw_lcoe_calcs: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Compare each workbook's reported LCOE values with the baseline from its project's first run."""
    reported = aggregate_by(raw_lcoe_calcs, PLANT_KEYS, workbook_lcoe="max(lcoe_value)")
    runs = get_distinct_runs(raw_lcoe_calcs, "project_id", "pushed_at")
    # A run reports one value per technology, so its values fit in a small map.
    lcoe_maps = aggregate_by(
        reported,
        ["run_id"],
        known="map_from_entries(collect_list(struct(technology, workbook_lcoe)))",
    )
    first_runs = get_earliest_runs(runs).join(lcoe_maps, "run_id")
    baselines = first_runs.selectExpr(
        "project_id", "run_id AS baseline_run_id", "known"
    )
    with_baseline = salted_join(runs, baselines, ["project_id"], salt_by="run_id")
    comparison = with_columns(
        reported.join(with_baseline, "run_id"), expected_lcoe="known[technology]"
    )
    return comparison.selectExpr(
        *PLANT_KEYS,
        "baseline_run_id",
        "workbook_lcoe",
        "expected_lcoe",
        f"abs(workbook_lcoe - expected_lcoe) < {literal(tolerance)} AS is_match",
    )


def lcoe_match_expr(tolerance: float) -> str:
    """Return a SQL predicate testing that ``computed_lcoe`` and ``workbook_lcoe`` differ by less than ``tolerance``."""
    return f"({round_half_up('abs(computed_lcoe - workbook_lcoe)', 6)} < {literal(tolerance)})"


def reconcile_lcoe(
    results: DataFrame, raw_lcoe_calcs: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Reconcile computed LCOE with the workbook's reported value, for plants that have either."""
    computed = results.selectExpr(*PLANT_KEYS, "lcoe_usd_per_unit AS computed_lcoe")
    reported = aggregate_by(raw_lcoe_calcs, PLANT_KEYS, workbook_lcoe="max(lcoe_value)")
    return with_columns(
        computed.join(reported, PLANT_KEYS, "full"),
        lcoe_ratio="try_divide(computed_lcoe, workbook_lcoe)",
        status=f"CASE {lcoe_match_expr(tolerance)} WHEN true THEN 'match' WHEN false THEN 'mismatch' ELSE 'unknown' END",
    )


def reconcile_annual_results(
    statement: DataFrame, raw_lcoe_calcs: DataFrame, rel_tolerance: float = 0.01
) -> DataFrame:
    """Reconcile each annual series in the workbook with the annual cost statement.

    A series covers the years present in either source, and facility values are summed across technologies. A year
    matches if the difference is at most 0.5 plus ``rel_tolerance`` times the absolute workbook value. Missing values
    are treated as 0.
    """
    series_keys = [*PLANT_KEYS, "metric"]
    keys = [*series_keys, "calendar_year"]
    metric_rows = with_columns(
        raw_lcoe_calcs.filter(is_in("metric", _ANNUAL_METRICS)), calendar_year="year"
    )
    reported = aggregate_by(
        metric_rows, keys, workbook_value="max(annual_value)", is_stated="true"
    )

    with_facility = with_columns(
        statement, owner=f"explode(array(technology, {literal(FACILITY)}))"
    )
    stack_args = ", ".join(
        f"{literal(metric)}, {expr}" for metric, expr in _ANNUAL_METRICS.items()
    )
    computed = with_facility.selectExpr(
        "run_id",
        "owner AS technology",
        "calendar_year",
        f"stack({len(_ANNUAL_METRICS)}, {stack_args}) AS (metric, amount)",
    )
    annual_values = aggregate_by(
        reported.unionByName(computed, allowMissingColumns=True).repartition(
            *series_keys
        ),
        keys,
        workbook_value="max(workbook_value)",
        computed_value="sum(amount)",
        is_stated="any(is_stated)",
    )
    reported_series = with_columns(
        annual_values,
        is_stated=f"any(is_stated) OVER (PARTITION BY {', '.join(series_keys)})",
    ).filter("is_stated")
    abs_diff = "abs(nvl(workbook_value, 0) - nvl(computed_value, 0))"
    return with_columns(
        reported_series,
        is_match=f"{abs_diff} <= 0.5D + {literal(rel_tolerance)} * abs(nvl(workbook_value, 0))",
    ).drop("is_stated")


def summarize_calendars(
    runs: DataFrame, years: DataFrame, months: DataFrame
) -> DataFrame:
    """Summarize the length, bounds and source dates of each run's annual and monthly calendars."""
    year_summary = aggregate_by(
        years,
        ["run_id"],
        total_years="count(*)",
        first_year="min(calendar_year)",
        last_year="max(calendar_year)",
        driven_by_start="min(built_from_start_date)",
        driven_by_end="max(built_from_end_date)",
    )
    month_summary = aggregate_by(
        months,
        ["run_id"],
        total_months="count(*)",
        first_month="min(calendar_month_end)",
        last_month="max(calendar_month_end)",
    )
    return (
        runs.join(year_summary, "run_id", "left")
        .join(month_summary, "run_id", "left")
        .selectExpr(
            "run_id",
            "nvl(total_years, 0) AS total_years",
            "first_year",
            "last_year",
            "nvl(total_months, 0) AS total_months",
            "first_month",
            "last_month",
            "driven_by_start",
            "driven_by_end",
        )
    )


def compute_year_coverage(
    years: DataFrame, raw_lcoe_calcs: DataFrame, num_years: int = 10
) -> DataFrame:
    """Count the workbook's annual result rows in each of the first ``num_years`` years of a run's calendar."""
    counts = aggregate_by(
        with_columns(raw_lcoe_calcs, calendar_year="year"),
        ["run_id", "calendar_year"],
        found="count(*)",
    )
    coverage = years.filter(f"year_seq <= {num_years}").join(
        counts, ["run_id", "calendar_year"], "left"
    )
    return coverage.selectExpr(
        "run_id", "calendar_year", "year_seq", "nvl(found, 0) AS lcoe_rows"
    )


def sign_off_coverage(sign_offs: DataFrame) -> DataFrame:
    """Count approved and unanswered inputs by workbook, section group and department."""
    counts = aggregate_by(
        with_columns(sign_offs, answer=f"lower({trim_to_null('sign_off')})"),
        ["workbook_id", "section_group", "department"],
        input_count="count(*)",
        signed_count="count_if(answer = 'yes')",
        unanswered_count="count_if(answer IS NULL)",
    )
    return with_columns(counts, signed_share="signed_count / input_count")
