"""Queries for spend forecasts and for reforecasts, which rerun the cost model on forecast spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators import forecast, reforecast
from wattledger.operators.portfolio import Portfolio
from wattledger.plans.forecast import LONG_TABLE, append_long_table, append_roll_up
from wattledger.plans.reforecast import refresh_reforecast_tables
from wattledger.sources.scratch import ScratchFolder
from wattledger.sources.tables import InputTables, read_table
from wattledger.sources.warehouse import Warehouse


def forecast_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the forecast in long format, with one row per budget line and month that has spend."""
    warehouse = Warehouse.fresh(spark)
    append_long_table(read_table(spark, data_dir, "raw_forecast"), warehouse)
    return warehouse.read(LONG_TABLE)


def forecast_by_cost_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize forecast spend by full account code, technology and month."""
    return _materialize_rollup(spark, data_dir, "forecast_by_cost_code")


def forecast_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by payment bucket, technology and month, and register the ``forecast_by_bucket`` temp view."""
    spend_by_bucket = forecast.by_bucket(_read_forecast_spend(spark, data_dir))
    spend_by_bucket.createOrReplaceTempView("forecast_by_bucket")
    return spend_by_bucket


def forecast_by_milestone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize forecast spend by payment milestone, technology and month."""
    return _materialize_rollup(spark, data_dir, "forecast_by_milestone")


def forecast_capex_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize forecast spend by cost model input category."""
    return _materialize_rollup(spark, data_dir, "forecast_capex_inputs")


def forecast_cost_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify forecast spend per account code as capex, opex or ambiguous."""
    return forecast.classify_costs(_read_forecast_spend(spark, data_dir))


def forecast_to_capex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each forecast's capex lines to the schema of the monthly capex table."""
    return forecast.as_capex_fact(_read_forecast_spend(spark, data_dir))


def forecast_to_om(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast's monthly operations and maintenance spend."""
    return forecast.as_om_fact(_read_forecast_spend(spark, data_dir))


def forecast_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute changes in cost and finish date between consecutive forecasts of a project."""
    return forecast.compute_forecast_drift(read_table(spark, data_dir, "raw_forecast"))


def portfolio_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the portfolio's quarterly cash requirement from each project's latest forecast."""
    return forecast.portfolio_liquidity(read_table(spark, data_dir, "raw_forecast"))


def vendor_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of vendors and projects with forecast spend, by category and year."""
    return forecast.estimate_vendor_counts(_read_forecast_spend(spark, data_dir))


def reforecast_capex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each forecast's monthly capex by category, paired with its project's current model run."""
    return _materialize_reforecast(spark, data_dir, "reforecast_capex")


def reforecast_opex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the paired model run's lifetime opex per technology for each forecast."""
    return _materialize_reforecast(spark, data_dir, "reforecast_opex")


def reforecast_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the paired model run's monthly generation for each forecast."""
    return _materialize_reforecast(spark, data_dir, "reforecast_generation")


def reforecast_tax_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the tax credit and depreciable bases computed from forecast capex."""
    return _materialize_reforecast(spark, data_dir, "reforecast_tax_basis")


def reforecast_depreciation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the annual depreciation tax shield computed from the forecast tax basis."""
    return _materialize_reforecast(spark, data_dir, "reforecast_depreciation")


def reforecast_lcoe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize all six reforecast tables and compare the LCOE from each forecast's capex with the model LCOE."""
    warehouse = Warehouse.fresh(spark)
    refresh_reforecast_tables(spark, data_dir, warehouse.location)
    return warehouse.read("reforecast_lcoe")


def forecast_vs_model_capex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each forecast's monthly and cumulative spend with its model run's capex."""
    raw = InputTables(spark, data_dir)
    capex = ScratchFolder(spark).keep(
        reforecast.paired_capex(raw["raw_forecast"], raw["raw_inputs"])
    )
    return reforecast.compare_spend_curves(
        capex, Portfolio(raw, only=reforecast.get_paired_model_runs(capex))
    )


def _read_forecast_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.unpivot_forecast(read_table(spark, data_dir, "raw_forecast"))


def _materialize_rollup(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    warehouse = Warehouse.fresh(spark)
    append_roll_up(read_table(spark, data_dir, "raw_forecast"), warehouse, name)
    return warehouse.read(name)


def _materialize_reforecast(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    warehouse = Warehouse.fresh(spark)
    refresh_reforecast_tables(spark, data_dir, warehouse.location, [name])
    return warehouse.read(name)
