"""Silver layer: enrich staged inputs with derived columns for the monthly fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattledger.functions.months import calendar_months_between
from wattledger.functions.numbers import round_to_cents, round_half_up
from wattledger.functions.sql import with_columns
from wattledger.operators import inputs
from wattledger.operators.portfolio import Portfolio
from wattledger.operators.staging import CONTROLS, SITE_RATES, field_names
from wattledger.technologies import PLANT_KEYS

DEGRADATION_RATE = "IF(useful_life_years > 0, nvl(try_divide(cumulative_degradation_at_ul, useful_life_years), 0), 0)"

# A plant without unit costs has not been costed, so its capacity and total capex are treated as null.
COSTED_CAPACITY_MW = "IF(has_unit_costs, installed_capacity_mw, NULL)"
COSTED_CAPEX_USD = "IF(has_unit_costs, total_capex_usd, NULL)"

TAX_TERMS = (inputs.TAX_ATTRIBUTES, inputs.FINANCING_FEES)
TAX_BASIS_PARTS = (*TAX_TERMS, inputs.ANY_UNIT_COST, inputs.CAPEX_TOTAL)
TAX_BASIS_COLUMNS = (
    "itc_basis_usd",
    "gross_itc_usd",
    "net_itc_usd",
    "depreciable_basis_usd",
    "five_yr_macrs_basis_usd",
    "twenty_yr_macrs_basis_usd",
)


def _dtc_expense_expr(expense_name: str, field: str) -> str:
    values = f"transform(dtc_opex, item -> IF(item.expense_name = '{expense_name}', item.{field}, NULL))"
    return f"IF(has_opex_rates, array_max({values}), NULL)"


LEASE_AMOUNTS = {
    "land_lease_yr1_total": round_to_cents("dollar_per_acre * total_acres")
}

PROPERTY_TAX_AMOUNTS = {
    "property_tax_full_annual": round_to_cents(
        "project_basis_at_sc_usd * total_millage_rate"
    ),
    "property_tax_abatement_annual": round_to_cents(
        "project_basis_at_sc_usd * millage_rate_abatement"
    ),
}

_FUEL_PRICE = round_half_up(
    "nvl(generic_fuel_price_per_mmbtu, 0) + nvl(fuel_adder, 0) + nvl(fuel_price_adder, 0)",
    4,
)
FUEL_RATES = {
    "gas_effective_fuel_price_per_mmbtu": f"IF(technology = 'Gas' AND has_opex_rates, {_FUEL_PRICE}, NULL)"
}

LOAD_RATES = {
    "dtc_hv_maintenance_yr1": _dtc_expense_expr("HV Maintenance", "yr1_rate"),
    "dtc_hv_maintenance_escalation": _dtc_expense_expr(
        "HV Maintenance", "annual_escalation"
    ),
    "dtc_insurance_yr1": _dtc_expense_expr("Insurance", "yr1_rate"),
    "dtc_insurance_escalation": _dtc_expense_expr("Insurance", "annual_escalation"),
}


def with_tax_basis(
    plants: DataFrame, include_fees: bool = True, capex: str = COSTED_CAPEX_USD
) -> DataFrame:
    """Add ``TAX_BASIS_COLUMNS``: the investment tax credit (ITC) on ``capex`` and the depreciable basis.

    Claiming the credit reduces the depreciable basis by half the credit rate. A transferred credit is sold at
    its transfer price. Every amount is computed from unrounded values.
    """
    fees = (
        " + nvl(underwriting_fee_usd, 0) + nvl(transfer_transaction_cost_usd, 0)"
        if include_fees
        else ""
    )
    gross_itc = "cost_basis * nvl(itc_eligibility_pct, 0) * nvl(itc_rate, 0)"
    depreciable_basis = "cost_basis * (1 - nvl(itc_rate, 0) * 0.5D)"
    unrounded = with_columns(
        with_columns(plants, cost_basis=f"nvl({capex}, 0){fees}"),
        itc_basis_usd="cost_basis",
        gross_itc_usd=gross_itc,
        net_itc_usd=f"{gross_itc} * IF(itc_ptc_transferred = 1, nvl(itc_ptc_transfer_price, 1), 1)",
        depreciable_basis_usd=depreciable_basis,
        five_yr_macrs_basis_usd=f"{depreciable_basis} * nvl(five_yr_macrs_basis, 0)",
        twenty_yr_macrs_basis_usd=f"{depreciable_basis} * nvl(twenty_yr_macrs_basis, 0)",
    )
    return with_columns(
        unrounded, **{name: round_to_cents(name) for name in TAX_BASIS_COLUMNS}
    )


def project_inputs(portfolio: Portfolio) -> DataFrame:
    """Return dates, capacity, degradation, fees and run-level controls for each plant with a timeline section."""
    scopes = (
        inputs.TIMELINE,
        inputs.CAPACITY,
        inputs.DEGRADATION,
        inputs.FINANCING_FEES,
        inputs.CONTINGENCY,
    )
    derived = {
        **{
            name: f"{agg_expr} OVER (PARTITION BY run_id)"
            for name, agg_expr in CONTROLS.items()
        },
        "construction_duration_months": calendar_months_between(
            "construction_start_date", "substantial_completion_date"
        ),
        "operation_duration_months": calendar_months_between(
            "substantial_completion_date", "end_of_useful_life_date"
        ),
        "sc_year": "bigint(year(substantial_completion_date))",
        "ntp_year": "bigint(year(construction_start_date))",
        "annual_degradation_rate": DEGRADATION_RATE,
    }
    plants = with_columns(
        portfolio.plants(*scopes, inputs.DISCOUNT_RATE, inputs.SWITCHES), **derived
    )
    return portfolio.result(
        plants.filter(inputs.TIMELINE.flag),
        *PLANT_KEYS,
        *field_names(*scopes),
        *derived,
    )


def capex_components(portfolio: Portfolio) -> DataFrame:
    """Return unit cost components with each plant's total capex, contingency and implied cost per watt."""
    cost_per_watt = round_half_up(
        "try_divide(total_capex_usd, installed_capacity_mw * 1000000)", 4
    )
    return portfolio.result(
        portfolio.plants(
            inputs.UNIT_COSTS, inputs.CAPEX_TOTAL, inputs.CAPACITY, inputs.CONTINGENCY
        ),
        *PLANT_KEYS,
        f"inline({inputs.UNIT_COSTS.name})",
        "total_capex_usd",
        "capex_contingency_usd",
        "capex_contingency_date",
        "installed_capacity_mw",
        f"IF(installed_capacity_mw > 0, {cost_per_watt}, NULL) AS total_implied_dollar_per_w",
        "nvl(total_capex_usd, 0) + nvl(capex_contingency_usd, 0) AS total_capex_with_contingency_usd",
    )


def opex_all_rates(portfolio: Portfolio) -> DataFrame:
    """Return site, fuel and load rates and the derived annual amounts for each plant with an opex section."""
    derived = {**LEASE_AMOUNTS, **PROPERTY_TAX_AMOUNTS, **FUEL_RATES, **LOAD_RATES}
    plants = portfolio.plants(
        *SITE_RATES, inputs.CONTINGENCY, inputs.GAS_OPEX, inputs.DTC_OPEX.filled()
    )
    plants = with_columns(plants.filter(inputs.OPEX_RATES.flag), **derived)
    return portfolio.result(
        plants,
        *PLANT_KEYS,
        *field_names(*SITE_RATES, inputs.GAS_OPEX),
        "opex_contingency_pct",
        *derived,
    )


def generation_profile(portfolio: Portfolio) -> DataFrame:
    """Return generation by calendar month, projected for years 1, 10 and 20 with linear degradation.

    This is only a sanity check on the inputs. The generation fact table, which feeds LCOE, is constant within
    each year and uses compound degradation.
    """
    plants = portfolio.plants(
        inputs.SEASONALITY, inputs.CAPACITY, inputs.DEGRADATION, inputs.TIMELINE
    )
    plant_months = plants.selectExpr(
        "*", f"inline({inputs.SEASONALITY.name})", f"{DEGRADATION_RATE} AS decay"
    )
    generation_exprs = [
        round_to_cents(
            f"y1_generation_mwh * seasonality_factor * greatest(0, 1 - decay * {year - 1})"
        )
        + f" AS gen_yr{year}_mwh"
        for year in (1, 10, 20)
    ]
    return portfolio.result(
        plant_months,
        *PLANT_KEYS,
        "source_row",
        *inputs.SEASONALITY.columns,
        "y1_generation_mwh",
        "installed_capacity_mw",
        "cumulative_degradation_at_ul",
        "useful_life_years",
        f"{round_half_up('decay', 8)} AS annual_degradation_rate",
        *generation_exprs,
    )


def tax_basis(portfolio: Portfolio, include_fees: bool = True) -> DataFrame:
    """Return the investment tax credit and depreciable bases for each plant with tax attributes."""
    plants = portfolio.plants(*TAX_BASIS_PARTS).filter(inputs.TAX_ATTRIBUTES.flag)
    return portfolio.result(
        with_tax_basis(plants, include_fees),
        *PLANT_KEYS,
        *TAX_BASIS_COLUMNS,
        *field_names(*TAX_TERMS),
        f"{COSTED_CAPEX_USD} AS total_capex_usd",
    )


def operating_lcs(portfolio: Portfolio) -> DataFrame:
    """Return letters of credit with a positive amount, adding duration, annual cost and offset from completion."""
    part = inputs.OPERATING_LCS.filled()
    letters_of_credit = portfolio.plants(part, inputs.TIMELINE).selectExpr(
        "*", f"inline({part.name})"
    )
    return portfolio.result(
        letters_of_credit.filter("lc_amount_usd > 0"),
        *PLANT_KEYS,
        "line_item_num",
        *part.header,
        *part.fields,
        "substantial_completion_date",
        f"{calendar_months_between('start_period', 'end_period')} + 1 AS lc_duration_months",
        f"IF(lc_rate > 0, {round_to_cents('lc_amount_usd * lc_rate')}, lc_amount_usd) AS annual_lc_cost_usd",
        f"{calendar_months_between('substantial_completion_date', 'start_period')} AS months_after_sc_start",
    )
