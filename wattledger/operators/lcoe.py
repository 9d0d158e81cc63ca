"""Levelized cost of energy (LCOE): lifetime net cost divided by lifetime energy or capacity, without discounting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattledger.functions.numbers import round_to_cents, round_half_up
from wattledger.functions.sql import (
    with_columns,
    is_in,
    literal,
    named_struct,
    aggregate_by,
)
from wattledger.operators import inputs, opex, silver, tax
from wattledger.operators.method import STANDARD, FacilityUnit, Method
from wattledger.operators.portfolio import Portfolio
from wattledger.operators.timeline import schedule_plants
from wattledger.technologies import FACILITY, PLANT_KEYS, ENERGY_PRICED_TECHNOLOGIES

IS_PRICED_BY_ENERGY = is_in("technology", ENERGY_PRICED_TECHNOLOGIES)

LCOE_COLUMNS = (
    "lcoe_usd_per_unit",
    "lcoe_denominator_unit",
    "lcoe_numerator_usd",
    "lcoe_denominator",
)
TOTAL_COLUMNS = (
    "total_capex_usd",
    "total_opex_usd",
    "total_itc_usd",
    "total_dep_shield_usd",
    "total_revenue_usd",
)

NET_COST = "total_capex_usd + total_opex_usd - total_itc_usd - total_dep_shield_usd - total_revenue_usd"


def unit_cost(numerator: str, denominator: str) -> str:
    """Return a SQL expression for unit cost, rounded to four decimals. Null if the denominator is zero or null."""
    return round_half_up(f"try_divide({numerator}, {denominator})", 4)


def build_costed_spans(portfolio: Portfolio, method: Method) -> DataFrame:
    """Build operating spans with generation, opex, depreciation and the plant's ``credit_usd``.

    The result is partitioned by run, so aggregating per plant does not require a shuffle.
    """
    parts = (
        *opex.parts_of(opex.COMPONENTS[method.opex]),
        *silver.TAX_BASIS_PARTS,
        inputs.DISCOUNT_RATE,
    )
    plants = schedule_plants(
        portfolio.plants(*parts), run_discount_rate="max(discount_rate)"
    )
    plants = with_columns(
        silver.with_tax_basis(plants, method.include_fees),
        credit_usd=tax.CLAIMED_CREDIT,
    )
    return tax.with_depreciation(
        opex.opex_spans(plants, method.opex), portfolio.raw, method.depreciation
    )


def compute_lifetime_totals(
    portfolio: Portfolio, method: Method = STANDARD
) -> DataFrame:
    """Compute lifetime totals of the monthly facts for every plant with a timeline.

    Fuel is excluded from ``total_opex_usd``: gas plants are priced by capacity, and only the facility is charged fuel.
    """
    capex = aggregate_by(
        portfolio.capex_spend(), PLANT_KEYS, capex="sum(monthly_capex_usd)"
    )
    operating_totals = aggregate_by(
        build_costed_spans(portfolio, method),
        [*PLANT_KEYS, *portfolio.lineage],
        opex="nvl(sum((total_opex_monthly_usd - gas_fuel_monthly_usd) * months), 0)",
        fuel="nvl(sum(gas_fuel_monthly_usd * months), 0)",
        credit="abs(max(credit_usd))",
        total_dep_shield_usd=tax.lifetime_shield(method.depreciation),
        lifetime_generation_mwh="nvl(sum(monthly_generation_mwh * months), 0)",
        operating_months="nvl(sum(months), 0)",
        installed_capacity_mw=f"max({silver.COSTED_CAPACITY_MW})",
        useful_life_years="max(useful_life_years)",
    )
    # The summed amounts are already rounded to cents, so rounding again only removes floating-point error.
    return portfolio.result(
        operating_totals.join(capex, PLANT_KEYS, "left"),
        *PLANT_KEYS,
        f"{round_to_cents('nvl(capex, 0)')} AS total_capex_usd",
        f"{round_to_cents('opex')} AS total_opex_usd",
        f"{round_to_cents('fuel')} AS total_fuel_usd",
        "credit AS total_itc_usd",
        "total_dep_shield_usd",
        "0D AS total_revenue_usd",
        "lifetime_generation_mwh",
        "operating_months",
        "installed_capacity_mw",
        "useful_life_years",
    )


def component_lcoe(portfolio: Portfolio, method: Method = STANDARD) -> DataFrame:
    """Compute each technology's cost per MWh generated (solar, wind) or per kW-month of capacity (all others)."""
    return portfolio.result(
        _compute_plant_lcoe(portfolio, method),
        *PLANT_KEYS,
        *LCOE_COLUMNS,
        *TOTAL_COLUMNS,
        "lifetime_generation_mwh",
    )


def facility_lcoe(portfolio: Portfolio, method: Method = STANDARD) -> DataFrame:
    """Return the per-technology LCOE rows plus one ``Facility`` row per run that sums their costs and fuel.

    The facility's cost is divided by the load's consumption or capacity, depending on ``method.facility_unit``. On a
    capacity basis, runs without a load have no facility row, and the extra ``lcoe_by_consumption`` column holds the
    consumption-based LCOE.
    """
    consumption = portfolio.summary_of("raw_lcoe_calcs", load_consumption)
    run_totals = _aggregate_run_totals(
        _compute_plant_lcoe(portfolio, method), portfolio.lineage
    ).join(consumption, "run_id", "left")
    is_facility = f"technology = {literal(FACILITY)}"

    if method.facility_unit == FacilityUnit.CONSUMPTION:
        consumption_expr = (
            f"nvl(consumption_mwh, {literal(float(method.default_consumption_mwh))})"
        )
        return portfolio.result(
            _with_facility_row(run_totals, consumption_expr, "MWh"),
            *PLANT_KEYS,
            *LCOE_COLUMNS,
            *TOTAL_COLUMNS,
        )

    lcoe_results = _with_facility_row(run_totals, "load_kw_months", "kW-mo").filter(
        f"has_load OR NOT {is_facility}"
    )
    consumption_lcoe = unit_cost(
        "lcoe_numerator_usd", "nvl(consumption_mwh, load_kw_months)"
    )
    consumption_lcoe_column = (
        f"IF({is_facility}, {consumption_lcoe}, NULL) AS lcoe_by_consumption"
    )
    return portfolio.result(
        lcoe_results,
        *PLANT_KEYS,
        *LCOE_COLUMNS,
        *TOTAL_COLUMNS,
        consumption_lcoe_column,
    )


def load_consumption(raw_lcoe_calcs: DataFrame) -> DataFrame:
    """Return the load's lifetime ``consumption_mwh`` as reported in each run's workbook."""
    reported_consumption = raw_lcoe_calcs.filter(
        f"technology = {literal(FACILITY)} AND metric = 'DTC_Consumption'"
    )
    return aggregate_by(
        reported_consumption, ["run_id"], consumption_mwh="max(lifetime_total)"
    )


def _compute_plant_lcoe(portfolio: Portfolio, method: Method) -> DataFrame:
    fallback_months = (
        "nullif(operating_months, 0)" if method.count_months_without_life else "NULL"
    )
    kw_months = (
        f"installed_capacity_mw * 1000 * nvl(useful_life_years * 12, {fallback_months})"
    )
    totals = with_columns(
        portfolio.shared(
            ("lifetime_totals", method),
            lambda: compute_lifetime_totals(portfolio, method),
        ),
        net_cost=NET_COST,
        units=f"IF({IS_PRICED_BY_ENERGY}, lifetime_generation_mwh, {kw_months})",
    )
    return with_columns(
        totals,
        lcoe_usd_per_unit=unit_cost("net_cost", "units"),
        lcoe_denominator_unit=f"IF({IS_PRICED_BY_ENERGY}, 'MWh', 'kW-mo')",
        lcoe_numerator_usd=round_to_cents("net_cost"),
        lcoe_denominator=round_half_up("units", 2),
        total_dep_shield_usd=round_to_cents("total_dep_shield_usd"),
        lifetime_generation_mwh=round_half_up("lifetime_generation_mwh", 2),
    )


def _aggregate_run_totals(
    plant_lcoe: DataFrame, lineage_columns: Sequence[str]
) -> DataFrame:
    """Aggregate to one row per run, with its totals (including fuel) in the ``sums`` struct.

    The input rows, at most one per technology in a run, are collected into ``components`` to avoid recomputing them.
    """
    sum_exprs = {
        name: f"sum({name})" for name in ("lcoe_numerator_usd", *TOTAL_COLUMNS)
    }
    for name in ("lcoe_numerator_usd", "total_opex_usd"):
        sum_exprs[name] += " + sum(total_fuel_usd)"
    return aggregate_by(
        plant_lcoe,
        ["run_id", *lineage_columns],
        components=f"collect_list(struct(technology, {', '.join([*LCOE_COLUMNS, *TOTAL_COLUMNS])}))",
        sums=named_struct(
            {name: round_to_cents(expr) for name, expr in sum_exprs.items()}
        ),
        has_load="bool_or(technology = 'DTC')",
        load_kw_months="max(IF(technology = 'DTC', lcoe_denominator, NULL))",
    )


def _with_facility_row(run_totals: DataFrame, denominator: str, unit: str) -> DataFrame:
    facility_fields = {
        "technology": literal(FACILITY),
        "lcoe_usd_per_unit": unit_cost("sums.lcoe_numerator_usd", denominator),
        "lcoe_denominator_unit": literal(unit),
        "lcoe_numerator_usd": "sums.lcoe_numerator_usd",
        "lcoe_denominator": round_half_up(denominator, 2),
        **{name: f"sums.{name}" for name in TOTAL_COLUMNS},
    }
    return run_totals.selectExpr(
        "*", f"inline(array_append(components, {named_struct(facility_fields)}))"
    )
