"""Queries that return workbook inputs as typed staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators import inputs, staging
from wattledger.operators.portfolio import Portfolio
from wattledger.technologies import PLANT_KEYS


def stg_model_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's discount rate and model switches."""
    return staging.model_controls(Portfolio.load(spark, data_dir))


def stg_project_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return milestone dates and useful life per run and technology, with the run's project, type and push time."""
    portfolio = Portfolio.load(
        spark, data_dir, lineage=("project_id", "run_type", "pushed_at")
    )
    milestones = staging.scoped_inputs(portfolio, (inputs.TIMELINE,))
    return milestones.selectExpr(
        *PLANT_KEYS, *portfolio.lineage, *inputs.TIMELINE.fields
    )


def stg_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return capacity, output and degradation per run and technology."""
    return staging.scoped_inputs(
        Portfolio.load(spark, data_dir), (inputs.CAPACITY, inputs.DEGRADATION)
    )


def stg_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each calendar month's share of a generating plant's annual output."""
    return staging.listed_inputs(Portfolio.load(spark, data_dir), inputs.SEASONALITY)


def stg_tax_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tax credit, tax rate and depreciation inputs per run and technology."""
    return staging.scoped_inputs(
        Portfolio.load(spark, data_dir), (inputs.TAX_ATTRIBUTES,)
    )


def stg_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return financing fees and contingency per run and technology."""
    return staging.scoped_inputs(
        Portfolio.load(spark, data_dir), (inputs.FINANCING_FEES, inputs.CONTINGENCY)
    )


def stg_capex_unit_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost components in dollars per watt, along with the total from the capex tab."""
    return staging.capex_unit_cost(Portfolio.load(spark, data_dir))


def stg_site_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lease, insurance, property tax, franchise tax and sleeve fee inputs per run and technology."""
    return staging.scoped_inputs(Portfolio.load(spark, data_dir), staging.SITE_RATES)


def stg_other_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per expense item, assembled from its block of sheet rows."""
    return staging.listed_inputs(Portfolio.load(spark, data_dir), inputs.OTHER_EXPENSES)


def stg_gas_opex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fuel price, heat rate and gas transport inputs per run."""
    return staging.gas_opex(Portfolio.load(spark, data_dir))


def stg_dtc_opex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per expense item for the electrical load (DTC)."""
    return staging.dtc_opex(Portfolio.load(spark, data_dir))


def stg_operating_lcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per letter-of-credit slot, including unused slots."""
    return staging.listed_inputs(Portfolio.load(spark, data_dir), inputs.OPERATING_LCS)


def stg_opex_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the opex tab's lifetime totals per run and technology."""
    return staging.scoped_inputs(Portfolio.load(spark, data_dir), inputs.OPEX_TAB_PARTS)
