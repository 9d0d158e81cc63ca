"""Queries for the silver layer's calculation-ready inputs. The stored tables also keep the source staging columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators import silver
from wattledger.operators.portfolio import Portfolio
from wattledger.technologies import PLANT_KEYS

_TAX_BASIS_COLUMNS = (*PLANT_KEYS, *silver.TAX_BASIS_COLUMNS, "effective_tax_rate")


def project_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dates, capacity, fees and degradation per run and technology."""
    return silver.project_inputs(Portfolio.load(spark, data_dir)).selectExpr(
        *PLANT_KEYS,
        "discount_rate",
        "dev_start_date",
        "construction_start_date",
        "substantial_completion_date",
        "end_of_useful_life_date",
        "useful_life_years",
        "tech_switch",
        "installed_capacity_mw",
        "y1_generation_mwh",
        "cumulative_degradation_at_ul",
        "underwriting_fee_usd",
        "transfer_transaction_cost_usd",
        "capex_contingency_usd",
        "construction_duration_months",
        "operation_duration_months",
        "sc_year",
        "ntp_year",
        "annual_degradation_rate",
    )


def capex_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unit cost components with their technology's total capex, contingency and implied cost per watt."""
    return silver.capex_components(Portfolio.load(spark, data_dir)).drop(
        "capex_contingency_date"
    )


def opex_all_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual lease and property tax, fuel price and load-specific rates per run and technology."""
    rates = silver.opex_all_rates(Portfolio.load(spark, data_dir))
    return rates.selectExpr(
        *PLANT_KEYS,
        *silver.LEASE_AMOUNTS,
        *silver.PROPERTY_TAX_AMOUNTS,
        "opex_contingency_pct",
        *silver.FUEL_RATES,
        *silver.LOAD_RATES,
    )


def generation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seasonal generation profile with previews of years 1, 10 and 20."""
    profile = silver.generation_profile(Portfolio.load(spark, data_dir))
    return profile.drop(
        "installed_capacity_mw", "cumulative_degradation_at_ul", "useful_life_years"
    )


def tax_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the investment tax credit and depreciable bases from capex plus financing fees."""
    return silver.tax_basis(Portfolio.load(spark, data_dir)).selectExpr(
        *_TAX_BASIS_COLUMNS
    )


def tax_basis_capex_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the investment tax credit and depreciable bases, excluding financing fees."""
    return silver.tax_basis(
        Portfolio.load(spark, data_dir), include_fees=False
    ).selectExpr(*_TAX_BASIS_COLUMNS)


def operating_lcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active letters of credit with their duration, annual cost and offset from substantial completion."""
    return silver.operating_lcs(Portfolio.load(spark, data_dir)).drop(
        "escalation", "substantial_completion_date"
    )
