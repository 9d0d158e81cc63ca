"""Data quality and reconciliation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators import (
    attribution,
    calendars,
    faults,
    lcoe,
    quality,
    runs,
    valuation,
)
from wattledger.operators.portfolio import Portfolio
from wattledger.sources.tables import InputTables, read_table


def last_push(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user, timestamp and label of the latest push for each project and raw table."""
    return runs.get_latest_pushes(
        {name: read_table(spark, data_dir, name) for name in quality.MODEL_TABLES}
    )


def ingest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data ingested in each push by section, row type or technology."""
    return quality.profile_ingestion(InputTables(spark, data_dir))


def check_run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run for missing raw tables and duplicate loads."""
    return quality.run_completeness(InputTables(spark, data_dir))


def check_run_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's input errors that the model silently accepts, such as missing dates and misparsed numbers."""
    return faults.find_input_faults(Portfolio.load(spark, data_dir))


def check_capex_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the sum of monthly capex with the sheet's total."""
    return quality.reconcile_capex_totals(read_table(spark, data_dir, "raw_capex"))


def check_workbook_lcoe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each workbook's reported LCOE values with those of its project's first run."""
    return quality.compute_workbook_lcoe_drift(
        read_table(spark, data_dir, "raw_lcoe_calcs")
    )


def reconcile_lcoe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile computed LCOE with the value reported in the workbook."""
    portfolio = Portfolio.load(spark, data_dir)
    return quality.reconcile_lcoe(
        lcoe.facility_lcoe(portfolio), portfolio.raw["raw_lcoe_calcs"]
    )


def explain_lcoe_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the difference between computed and workbook LCOE to each cost component and the denominator."""
    portfolio = Portfolio.load(spark, data_dir)
    return attribution.explain_lcoe_gap(
        lcoe.facility_lcoe(portfolio), portfolio.raw["raw_lcoe_calcs"]
    )


def reconcile_annual_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the workbook's annual results with the computed values, by metric and year."""
    portfolio = Portfolio.load(spark, data_dir)
    cost_statement = valuation.annual_cost_statement(
        valuation.build_cash_flows(portfolio)
    )
    return quality.reconcile_annual_results(
        cost_statement, portfolio.raw["raw_lcoe_calcs"]
    )


def check_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the row counts, bounds and source dates of each run's year and month dimensions."""
    portfolio = Portfolio.load(spark, data_dir)
    return quality.summarize_calendars(
        portfolio.runs(), calendars.dim_year(portfolio), calendars.dim_month(portfolio)
    )


def check_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the workbook's annual results cover the first ten years of each run's calendar."""
    portfolio = Portfolio.load(spark, data_dir)
    return quality.compute_year_coverage(
        calendars.dim_year(portfolio), portfolio.raw["raw_lcoe_calcs"]
    )
