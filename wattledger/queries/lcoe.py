"""Queries for the levelized cost of energy (LCOE) and derived financial metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators import lcoe, valuation
from wattledger.operators.method import FROM_RATES, STANDARD, Method
from wattledger.operators.portfolio import FACT_LINEAGE, Portfolio
from wattledger.plans.model import append_fact
from wattledger.sources.warehouse import Warehouse


def lifetime_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each technology's monthly facts into lifetime totals, reporting fuel separately."""
    return lcoe.compute_lifetime_totals(Portfolio.load(spark, data_dir))


def lcoe_component(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Materialize the lifetime cost per unit of energy or capacity for each run and technology."""
    return _materialize_result(spark, data_dir, "lcoe_component", method)


def lcoe_facility(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Materialize each run's main result: LCOE per technology and the facility's cost per MWh consumed."""
    return _materialize_result(spark, data_dir, "lcoe_facility", method)


def lcoe_from_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``lcoe_facility`` with rate-based opex, straight-line depreciation and load capacity as the denominator."""
    return lcoe_facility(spark, data_dir, FROM_RATES)


def annual_cost_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an annual cost statement per run and technology, including cumulative net cost."""
    return valuation.annual_cost_statement(
        valuation.build_cash_flows(Portfolio.load(spark, data_dir))
    )


def discounted_lcoe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute present-value LCOE per technology using each run's discount rate."""
    return valuation.compute_discounted_lcoe(
        valuation.build_cash_flows(Portfolio.load(spark, data_dir))
    )


def implied_return(
    spark: SparkSession, data_dir: str, price_usd_per_mwh: float = 60.0
) -> DataFrame:
    """Compute the internal rate of return (IRR) of each solar and wind plant at a flat power price."""
    return valuation.compute_irr(
        valuation.build_cash_flows(Portfolio.load(spark, data_dir)), price_usd_per_mwh
    )


def lcoe_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sensitivity of each technology's LCOE to a 10% change in capex, opex or output."""
    return valuation.compute_lcoe_sensitivity(
        lcoe.component_lcoe(Portfolio.load(spark, data_dir))
    )


def _materialize_result(
    spark: SparkSession, data_dir: str, name: str, method: Method
) -> DataFrame:
    result = append_fact(
        Portfolio.load(spark, data_dir), Warehouse.fresh(spark), name, method
    )
    return result.drop(*FACT_LINEAGE, "created_at")
