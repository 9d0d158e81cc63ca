"""Staging layer: convert workbook inputs into typed tables, one per subject area."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from wattledger.functions.sql import any_of, aggregate_by
from wattledger.operators import inputs
from wattledger.operators.parts import Blocks, Listing, Scope
from wattledger.operators.portfolio import Portfolio
from wattledger.technologies import PLANT_KEYS, TECHNOLOGIES


def _value_for_technology(technology: str, column: str) -> str:
    return f"max(IF(technology = '{technology}', {column}, NULL))"


# Run-level settings, expressed as aggregates over the run's plants.
CONTROLS = {
    "discount_rate": "max(discount_rate)",
    **{
        f"{name.lower()}_tech_switch": _value_for_technology(name, "on_switch")
        for name in TECHNOLOGIES
    },
    **{
        f"{name.lower()}_itc_ptc_switch": _value_for_technology(name, "itc_ptc_switch")
        for name in TECHNOLOGIES
        if name != "DTC"
    },
    "gas_bonus_dep_switch": _value_for_technology("Gas", "bonus_switch"),
}

SITE_RATES = (
    inputs.LAND_LEASE,
    inputs.INSURANCE,
    inputs.PROPERTY_TAX,
    inputs.FRANCHISE_TAX,
    inputs.OPEX_RATES,
)


def field_names(*scopes: Scope) -> list[str]:
    """Return the names of the columns populated by the given scopes."""
    return [name for scope in scopes for name in scope.fields]


def scoped_inputs(portfolio: Portfolio, scopes: tuple[Scope, ...]) -> DataFrame:
    """Select the scopes' fields for each plant that has a row in at least one scope."""
    plants = portfolio.plants(*scopes).filter(any_of(scope.flag for scope in scopes))
    return portfolio.result(plants, *PLANT_KEYS, *field_names(*scopes))


def listed_inputs(portfolio: Portfolio, part: Listing | Blocks) -> DataFrame:
    """Explode ``part`` into one row per listing entry or line item."""
    return portfolio.result(portfolio.plants(part), *PLANT_KEYS, f"inline({part.name})")


def model_controls(portfolio: Portfolio) -> DataFrame:
    """Return the discount rate and model switches for each run."""
    plants = portfolio.plants(inputs.ANY_INPUT, inputs.DISCOUNT_RATE, inputs.SWITCHES)
    return portfolio.result(
        aggregate_by(plants, ["run_id", *portfolio.lineage], **CONTROLS),
        "run_id",
        *CONTROLS,
    )


def capex_unit_cost(portfolio: Portfolio) -> DataFrame:
    """Return each cost component in dollars per watt, with the plant's total from the capex tab."""
    plants = portfolio.plants(inputs.UNIT_COSTS, inputs.CAPEX_TOTAL)
    return portfolio.result(
        plants, *PLANT_KEYS, f"inline({inputs.UNIT_COSTS.name})", "total_capex_usd"
    )


def gas_opex(portfolio: Portfolio) -> DataFrame:
    """Return the fuel price, heat rate and pipeline terms for each run."""
    return scoped_inputs(portfolio, (inputs.GAS_OPEX,)).drop("technology")


def dtc_opex(portfolio: Portfolio) -> DataFrame:
    """Return the DTC load's expense line items for each run."""
    return listed_inputs(portfolio, inputs.DTC_OPEX).drop("technology")


def _make_scoped_builder(*scopes: Scope) -> Callable[[Portfolio], DataFrame]:
    return partial(scoped_inputs, scopes=scopes)


TABLES: dict[str, Callable[[Portfolio], DataFrame]] = {
    "stg_model_controls": model_controls,
    "stg_project_timeline": _make_scoped_builder(inputs.TIMELINE),
    "stg_project_capacity": _make_scoped_builder(inputs.CAPACITY),
    "stg_generation_seasonality": partial(listed_inputs, part=inputs.SEASONALITY),
    "stg_degradation": _make_scoped_builder(inputs.DEGRADATION),
    "stg_tax_attributes": _make_scoped_builder(inputs.TAX_ATTRIBUTES),
    "stg_financing_fees": _make_scoped_builder(inputs.FINANCING_FEES),
    "stg_contingency": _make_scoped_builder(inputs.CONTINGENCY),
    "stg_capex_unit_cost": capex_unit_cost,
    "stg_opex_rates": _make_scoped_builder(
        inputs.LAND_LEASE, inputs.FRANCHISE_TAX, inputs.OPEX_RATES
    ),
    "stg_land_lease": _make_scoped_builder(inputs.LAND_LEASE),
    "stg_insurance": _make_scoped_builder(inputs.INSURANCE),
    "stg_property_tax": _make_scoped_builder(inputs.PROPERTY_TAX),
    "stg_franchise_tax": _make_scoped_builder(inputs.FRANCHISE_TAX),
    "stg_operating_lcs": partial(listed_inputs, part=inputs.OPERATING_LCS),
    "stg_other_expenses": partial(listed_inputs, part=inputs.OTHER_EXPENSES),
    "stg_gas_opex": gas_opex,
    "stg_dtc_opex": dtc_opex,
    "stg_om_schedules": _make_scoped_builder(inputs.OM_SCHEDULES),
    "stg_opex_lifetime_totals": _make_scoped_builder(inputs.OPEX_LIFETIME_TOTALS),
}
