"""Incremental refresh of the reforecast tables. Each table appends only its missing forecasts, in one atomic write."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators import lcoe, reforecast
from wattledger.operators.portfolio import Portfolio
from wattledger.plans.concurrency import run_concurrently
from wattledger.sources.scratch import ScratchFolder
from wattledger.sources.tables import InputTables
from wattledger.sources.warehouse import Warehouse

CAPEX = "reforecast_capex"
TAX_BASIS = "reforecast_tax_basis"
DEPRECIATION = "reforecast_depreciation"
LCOE = "reforecast_lcoe"

# Tables derived directly from the paired capex and the model runs.
_MODEL_DERIVED_TABLES = {
    "reforecast_opex": reforecast.carried_opex,
    "reforecast_generation": reforecast.carried_generation,
    TAX_BASIS: reforecast.tax_basis,
}

TABLES = (CAPEX, *_MODEL_DERIVED_TABLES, DEPRECIATION, LCOE)

_TABLE_DEPENDENCIES = {DEPRECIATION: (TAX_BASIS,), LCOE: (TAX_BASIS, DEPRECIATION)}
_FORECAST_RUN_KEY = "forecast_run_id"


def refresh_reforecast_tables(
    spark: SparkSession,
    raw_location: str,
    output_location: str,
    tables: Collection[str] = TABLES,
) -> None:
    """Append new forecasts to ``tables`` and their upstream dependencies. The model's tables are never modified.

    The capex table is written first and pins each forecast to a model run. The other tables reuse the stored
    pairings, so they stay consistent even if a newer model run arrives between attempts. Only new forecasts are
    unpivoted, and costs are computed only for their model runs.
    """
    if unknown_tables := set(tables) - set(TABLES):
        raise ValueError(f"not reforecast tables: {sorted(unknown_tables)}")
    targets = {
        table for name in tables for table in (name, *_TABLE_DEPENDENCIES.get(name, ()))
    } - {CAPEX}
    raw = InputTables(spark, raw_location)
    warehouse = Warehouse(spark, output_location)
    build_paired_capex = partial(reforecast.paired_capex, raw_inputs=raw["raw_inputs"])
    warehouse.table(CAPEX).append_new(
        raw["raw_forecast"], build_paired_capex, stored_as=_FORECAST_RUN_KEY
    )
    forecast_ids = warehouse.read(CAPEX).select(_FORECAST_RUN_KEY)

    with ScratchFolder(spark) as scratch:
        pending = run_concurrently(
            spark,
            targets,
            lambda name: warehouse.table(name).pending(forecast_ids, scratch),
        )
        stale_tables = {
            name for name, runs in pending.items() if runs is None or runs.count
        }

        def read_pending(target: str, source: str) -> DataFrame:
            return (
                warehouse.read(source)
                if pending[target] is None
                else pending[target].keep(warehouse.read(source))
            )

        def run_model_for(name: str) -> DataFrame | None:
            capex = read_pending(name, CAPEX)
            portfolio = Portfolio(raw, only=reforecast.get_paired_model_runs(capex))
            if name == LCOE:
                return scratch.keep(lcoe.facility_lcoe(portfolio))
            warehouse.table(name).append_any(
                _MODEL_DERIVED_TABLES[name](capex, portfolio)
            )
            return None

        model_lcoe = run_concurrently(
            spark, stale_tables & {LCOE, *_MODEL_DERIVED_TABLES}, run_model_for
        ).get(LCOE)
        if DEPRECIATION in stale_tables:
            tax_shields = reforecast.depreciation(
                read_pending(DEPRECIATION, TAX_BASIS), raw["macrs_schedule"]
            )
            warehouse.table(DEPRECIATION).append_any(tax_shields)
        if LCOE in stale_tables:
            capex, tax_basis, tax_shields = (
                read_pending(LCOE, source)
                for source in (CAPEX, TAX_BASIS, DEPRECIATION)
            )
            warehouse.table(LCOE).append_any(
                reforecast.compute_forecast_lcoe(
                    capex, tax_basis, tax_shields, model_lcoe
                )
            )
