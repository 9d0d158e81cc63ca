"""Warehouse health checks, computed in a single pass over all tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from wattledger.functions.sql import (
    any_of,
    with_columns,
    case_when,
    literal,
    aggregate_by,
    union_all,
)
from wattledger.operators.method import STANDARD, Method
from wattledger.operators.quality import MODEL_TABLES
from wattledger.plans.concurrency import run_concurrently
from wattledger.plans.model import AUDIT_TABLE, CALENDAR_TABLES, audited_layers
from wattledger.sources.tables import has_table, read_table

HEALTHY = "HEALTHY"
UNHEALTHY = "NEEDS ATTENTION"

ROW_COUNT = "row count"
EXISTS = "exists"
NULL_RUN_ID = "null run_id"
RUN_PRESENT = "run_id present"

_REQUIRED_RAW_TABLES = (*MODEL_TABLES, "macrs_schedule")

# These tabs are pushed on demand, so their tables must exist but may be empty.
_OPTIONAL_RAW_TABLES = ("raw_pro_forma", "raw_sign_off")

# SQL expressions for each check's observed value (from the table's row counts) and pass condition.
_OBSERVED_EXPRS = {
    ROW_COUNT: "IF(is_present, nvl(all_rows, 0), NULL)",
    NULL_RUN_ID: "IF(has_run_ids, nvl(rows_without_run, 0), NULL)",
    RUN_PRESENT: "IF(has_run_ids, nvl(rows_of_run, 0), NULL)",
}
_PASS_CONDITIONS = {
    ROW_COUNT: "observed > 0",
    EXISTS: "is_present",
    NULL_RUN_ID: "observed = 0",
    RUN_PRESENT: "observed > 0",
}


def check_health(
    spark: SparkSession,
    warehouse_location: str,
    run: str | None = None,
    raw_location: str | None = None,
    method: Method = STANDARD,
) -> DataFrame:
    """Run the health checks and return one row per table and check, with overall pass/fail counts and ``status``.

    Required tables must be non-empty, and staging tables must have no null run ids. If ``run`` (an id or label) is
    given, every fact table must contain rows for it. A missing table or ``run_id`` column fails only the checks that
    depend on it. Raw tables are read from ``raw_location``, which defaults to the warehouse location.
    """
    layers = audited_layers(method)
    output_tables = [
        *(name for layer in layers.values() for name in layer),
        AUDIT_TABLE,
        *CALENDAR_TABLES,
    ]
    tables_by_check = {
        ROW_COUNT: [*output_tables, *_REQUIRED_RAW_TABLES],
        EXISTS: _OPTIONAL_RAW_TABLES,
        NULL_RUN_ID: layers["stg"],
        RUN_PRESENT: () if run is None else layers["fct"],
    }

    def read_if_exists(name: str) -> DataFrame | None:
        location = (
            warehouse_location
            if name in output_tables
            else raw_location or warehouse_location
        )
        return (
            read_table(spark, location, name)
            if has_table(spark, location, name)
            else None
        )

    read_results = run_concurrently(
        spark, [*tables_by_check[ROW_COUNT], *tables_by_check[EXISTS]], read_if_exists
    )
    tables = {name: df for name, df in read_results.items() if df is not None}
    counts_df = _count_rows(spark, tables, tables_by_check, run)
    return _evaluate_checks(
        _build_checks_df(spark, tables, tables_by_check).join(
            counts_df, "table_name", "left"
        )
    )


def _build_checks_df(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    tables_by_check: Mapping[str, Collection[str]],
) -> DataFrame:
    rows_sql = ", ".join(
        f"({literal(name)}, {literal(check)}, {name in tables}, {name in tables and 'run_id' in tables[name].columns})"
        for check, table_names in tables_by_check.items()
        for name in table_names
    )
    return spark.sql(
        f"SELECT * FROM VALUES {rows_sql} AS checks(table_name, check_name, is_present, has_run_ids)"
    )


def _count_rows(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    tables_by_check: Mapping[str, Collection[str]],
    run: str | None,
) -> DataFrame:
    """Compute row counts for all tables in a single job, reading only the columns that the checks require."""
    flag_dfs = [
        spark.sql(
            "SELECT '' AS table_name, false AS without_run, false AS of_run WHERE false"
        )
    ]
    for name, df in tables.items():
        null_run_expr = run_match_expr = "false"
        if "run_id" in df.columns and name in tables_by_check[NULL_RUN_ID]:
            null_run_expr = "run_id IS NULL"
        if "run_id" in df.columns and name in tables_by_check[RUN_PRESENT]:
            run_match_expr = any_of(
                f"{key} = {literal(run)}"
                for key in ("run_id", "run_label")
                if key in df.columns
            )
        flag_dfs.append(
            df.selectExpr(
                f"{literal(name)} AS table_name",
                f"{null_run_expr} AS without_run",
                f"{run_match_expr} AS of_run",
            )
        )
    return aggregate_by(
        union_all(flag_dfs),
        ["table_name"],
        all_rows="count(*)",
        rows_without_run="count_if(without_run)",
        rows_of_run="count_if(of_run)",
    )


def _evaluate_checks(checks_df: DataFrame) -> DataFrame:
    """Evaluate each check and add the overall status. There are only about 70 checks, regardless of table size."""
    results_df = with_columns(
        with_columns(checks_df, observed=_case_by_check_name(_OBSERVED_EXPRS)),
        passed=f"nvl({_case_by_check_name(_PASS_CONDITIONS)}, false)",
    )
    summary_df = results_df.selectExpr(
        "collect_list(struct(table_name, check_name, observed, passed)) AS checks",
        "count_if(passed) AS passed_checks",
        "count_if(NOT passed) AS failed_checks",
    )
    status_expr = (
        f"IF(failed_checks = 0, {literal(HEALTHY)}, {literal(UNHEALTHY)}) AS status"
    )
    return summary_df.selectExpr(
        "inline(checks)", "passed_checks", "failed_checks", status_expr
    )


def _case_by_check_name(exprs_by_check: Mapping[str, str]) -> str:
    return case_when(
        (f"check_name = {literal(check)}", expr)
        for check, expr in exprs_by_check.items()
    )
