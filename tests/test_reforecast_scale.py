"""Forecast and model data is not broadcast, regardless of Spark's size estimates."""

from __future__ import annotations

import re
from datetime import date

import pytest

from tests.tables import (
    make_forecast_line,
    lineage,
    small_facility,
    write_runs,
    write_table,
)
from wattledger import Portfolio
from wattledger.operators import reforecast
from wattledger.sources.scratch import ScratchFolder


@pytest.fixture(scope="module")
def portfolio(spark, tmp_path_factory) -> Portfolio:
    raw_dir = tmp_path_factory.mktemp("raw")
    write_table(
        raw_dir,
        "raw_forecast",
        [make_forecast_line(lineage("plan"), 1, "11.10", {date(2024, 4, 30): 100.0})],
    )
    return Portfolio.load(spark, write_runs(raw_dir, [small_facility("model")]))


@pytest.fixture(scope="module")
def paired(portfolio):
    return reforecast.paired_capex(
        portfolio.raw["raw_forecast"], portfolio.raw["raw_inputs"]
    )


@pytest.fixture(scope="module")
def capex(spark, paired):
    return ScratchFolder(spark).keep(paired)


def get_join_strategies(join_key: str, df) -> set[str]:
    """Return the physical strategies of the inner joins whose only key is ``join_key``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return set(
        re.findall(rf"(\w+Join) \[{join_key}#\d+\], \[{join_key}#\d+\], Inner", plan)
    )


def test_forecast_months_are_not_broadcast(paired):
    assert get_join_strategies("run_id", paired) == {"SortMergeJoin"}


def test_model_months_are_not_broadcast(capex, portfolio):
    assert get_join_strategies(
        "lcoe_run_id", reforecast.compare_spend_curves(capex, portfolio)
    ) == {"SortMergeJoin"}


def test_operating_costs_are_not_broadcast(capex, portfolio):
    assert get_join_strategies(
        "lcoe_run_id", reforecast.carried_opex(capex, portfolio)
    ) == {"SortMergeJoin"}


def test_tax_terms_are_not_broadcast(capex, portfolio):
    assert get_join_strategies(
        "lcoe_run_id", reforecast.tax_basis(capex, portfolio)
    ) == {"SortMergeJoin"}


def test_depreciated_plants_are_not_broadcast(capex, portfolio):
    depreciation_df = reforecast.depreciation(
        reforecast.tax_basis(capex, portfolio), portfolio.raw["macrs_schedule"]
    )
    assert get_join_strategies("lcoe_run_id", depreciation_df) == {"SortMergeJoin"}


def get_broadcast_join_keys(df) -> set[str]:
    """Return the plan's broadcast join keys, excluding ``Selection`` filters, which check the size of their keys."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    joins = re.findall(
        r"BroadcastHashJoin \[(.*?)\], \[.*?\], (?:Inner|LeftOuter)", plan
    )
    return {name for keys in joins for name in re.findall(r"(\w+)#", keys)}


def test_pairing_does_not_broadcast_forecasts_or_model_runs(paired):
    assert get_broadcast_join_keys(paired) == set()


def test_depreciation_does_not_broadcast_forecast_list(capex, portfolio):
    depreciation_df = reforecast.depreciation(
        reforecast.tax_basis(capex, portfolio), portfolio.raw["macrs_schedule"]
    )
    assert get_broadcast_join_keys(depreciation_df) & {"lcoe_run_id", "year_num"} == {
        "year_num"
    }


def test_plant_opex_totals_are_not_broadcast(capex, portfolio):
    assert get_broadcast_join_keys(reforecast.carried_opex(capex, portfolio)) == set()


def test_forecast_capex_totals_are_not_broadcast(capex, portfolio):
    assert get_broadcast_join_keys(reforecast.tax_basis(capex, portfolio)) == set()
