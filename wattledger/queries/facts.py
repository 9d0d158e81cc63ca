"""Queries for each run's calendar dimensions and monthly fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators import capex, facts
from wattledger.operators.method import FROM_RATES, OpexSource
from wattledger.operators.portfolio import Portfolio
from wattledger.plans.model import CALENDAR_TABLES, replace_tables
from wattledger.sources.tables import read_table
from wattledger.sources.warehouse import Warehouse


def dim_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the year dimension for each run."""
    return _materialize_calendar(spark, data_dir, "dim_year")


def dim_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the month dimension (month-end dates) for each run."""
    return _materialize_calendar(spark, data_dir, "dim_month")


def timeline_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each technology's monthly timeline with development, construction and operation flags."""
    return facts.timeline_monthly(Portfolio.load(spark, data_dir))


def generation_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly generation with compounding annual degradation."""
    return facts.generation_monthly(Portfolio.load(spark, data_dir))


def capex_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the capex tab row to use for each cost component."""
    return capex.select_component_lines(read_table(spark, data_dir, "raw_capex"))


def capex_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly capex per technology, counting each component once."""
    return facts.capex_monthly(Portfolio.load(spark, data_dir))


def tax_credit_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net investment tax credit, recognized in the month of substantial completion."""
    return facts.tax_credit_monthly(Portfolio.load(spark, data_dir))


def production_credit_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly production tax credit for technologies configured to claim it."""
    return facts.production_credit_monthly(Portfolio.load(spark, data_dir))


def depreciation_macrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly depreciation tax shield using the MACRS schedule."""
    return facts.depreciation_monthly(Portfolio.load(spark, data_dir))


def depreciation_straight_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly straight-line depreciation tax shield on a capex-only basis."""
    return facts.depreciation_monthly(Portfolio.load(spark, data_dir), FROM_RATES).drop(
        "macrs_class"
    )


def revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue offset for LCOE: a flagged placeholder of zero, as no price curves are available."""
    return facts.revenue_monthly(Portfolio.load(spark, data_dir))


def opex_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nine monthly opex components and their total, mostly allocated from the workbook's lifetime totals."""
    return facts.opex_monthly(Portfolio.load(spark, data_dir))


def opex_monthly_from_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven monthly opex components and their total from input rates."""
    return facts.opex_monthly(Portfolio.load(spark, data_dir), FROM_RATES).drop(
        "operating_year_num"
    )


def opex_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each expense item's cost per operating month from its unit, dates and escalation."""
    return facts.opex_line_items(Portfolio.load(spark, data_dir))


def opex_line_items_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expense items for the rate-based method: only those with a start date, including gas O&M."""
    return facts.opex_line_items(Portfolio.load(spark, data_dir), OpexSource.RATES)


def opex_site_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly lease, insurance and abated property tax from input rates."""
    cost_columns = [
        "land_lease_monthly_usd",
        "insurance_monthly_usd",
        "property_tax_monthly_usd",
    ]
    return facts.opex_components(
        Portfolio.load(spark, data_dir), OpexSource.RATES, cost_columns
    )


def opex_fuel_buildup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly gas fuel cost from generation, heat rate, price and transport reservations."""
    fuel_costs = facts.opex_components(
        Portfolio.load(spark, data_dir), OpexSource.RATES, ["gas_fuel_monthly_usd"]
    )
    return fuel_costs.filter("technology = 'Gas'")


def opex_lc_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly cost of letters of credit outstanding at each month end."""
    return facts.opex_components(
        Portfolio.load(spark, data_dir), OpexSource.RATES, ["lcs_monthly_usd"]
    )


def _materialize_calendar(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return replace_tables(
        Portfolio.load(spark, data_dir),
        Warehouse.fresh(spark),
        {name: CALENDAR_TABLES[name]},
    )[name]
