"""Financial views of the cost model: annual statements, present values, sensitivities and returns."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattledger.functions.months import month_index
from wattledger.functions.numbers import annuity_factor
from wattledger.functions.sql import (
    array_literal,
    with_columns,
    let,
    literal,
    named_struct,
    aggregate_by,
)
from wattledger.operators import lcoe, silver
from wattledger.operators.method import STANDARD, Method
from wattledger.operators.partitioning import repartition_by_key
from wattledger.operators.portfolio import Portfolio
from wattledger.technologies import PLANT_KEYS

_AMOUNT_COLUMNS = (
    "capex_usd",
    "opex_usd",
    "fuel_usd",
    "itc_usd",
    "dep_shield_usd",
    "generation_mwh",
)

# The IRR search covers 0 to 100% per year. This many bisection iterations keep the error below 4e-10.
_DECAY_AT_100_PCT = math.log(2) / 12
_BISECTION_ITERATIONS = 32


def _net_cost_expr(prefix: str = "") -> str:
    return f"({prefix}capex_usd + {prefix}opex_usd - {prefix}itc_usd - {prefix}dep_shield_usd)"


def _cash_flow_struct(start_month: str, num_months: str, **amounts: str) -> str:
    amount_fields = {
        name: f"nvl({amounts.get(name, '0D')}, 0)"
        for name in (*_AMOUNT_COLUMNS, "operating")
    }
    return named_struct({"month": start_month, "months": num_months, **amount_fields})


def build_cash_flows(portfolio: Portfolio, method: Method = STANDARD) -> DataFrame:
    """Return one row per plant with a timeline, collecting all of its monthly facts into the ``flows`` array.

    A flow starts at the index ``month`` and lasts ``months``, with constant monthly amounts. There is one per
    operating span, one per month of capex spend, one for the tax credit, and a zero-valued one covering the whole
    timeline. The array size is therefore bounded by the plant's timeline and is typically about 60 entries.
    """
    capex_flow = _cash_flow_struct(
        month_index("calendar_month_end"), "1L", capex_usd="monthly_capex_usd"
    )
    operating_flow = _cash_flow_struct(
        "month",
        "months",
        opex_usd="total_opex_monthly_usd - gas_fuel_monthly_usd",
        fuel_usd="gas_fuel_monthly_usd",
        dep_shield_usd="depreciation_tax_shield_monthly_usd",
        generation_mwh="monthly_generation_mwh",
        operating="1D",
    )
    capex = aggregate_by(
        portfolio.capex_spend(),
        PLANT_KEYS,
        spend=f"sort_array(collect_list({capex_flow}))",
    )
    plants = aggregate_by(
        lcoe.build_costed_spans(portfolio, method),
        [
            *PLANT_KEYS,
            "first_month",
            "last_month",
            "completion_month",
            "run_start_month",
        ],
        operation=f"collect_list(IF(month IS NULL, NULL, {operating_flow}))",
        credit_usd="max(credit_usd)",
        capacity_mw=f"max({silver.COSTED_CAPACITY_MW})",
        run_discount_rate="max(run_discount_rate)",
    ).join(capex, PLANT_KEYS, "left")
    timeline_flow = _cash_flow_struct("first_month", "last_month - first_month + 1")
    itc_flow = _cash_flow_struct(
        "IF(credit_usd = 0, first_month, completion_month)", "1L", itc_usd="credit_usd"
    )
    flows = f"concat(array({timeline_flow}, {itc_flow}), nvl(spend, array()), operation) AS flows"
    return plants.selectExpr(
        *PLANT_KEYS, "run_start_month", "run_discount_rate", "capacity_mw", flows
    )


def annual_cost_statement(cash_flows: DataFrame) -> DataFrame:
    """Aggregate costs and generation by calendar year, with cumulative net cost. Fuel is reported separately.

    ``cash_flows`` is the output of ``build_cash_flows``. Annual totals are computed within each plant's row,
    which avoids grouping or sorting across plants.
    """
    flow_years = "transform(flows, flow -> sequence(flow.month DIV 12, (flow.month + flow.months - 1) DIV 12))"
    flows_in_year = "filter(flows, flow -> flow.month < 12 * year + 12 AND flow.month + flow.months > 12 * year)"
    overlap_months = "(least(flow.month + flow.months, 12 * year + 12) - greatest(flow.month, 12 * year))"
    initial_totals = named_struct(dict.fromkeys(_AMOUNT_COLUMNS, "0D"))
    updated_totals = named_struct(
        {
            name: f"total.{name} + flow.{name} * {overlap_months}"
            for name in _AMOUNT_COLUMNS
        }
    )
    statement_fields = {
        "calendar_year": "years[at]",
        **{name: f"total.{name}" for name in _AMOUNT_COLUMNS},
        "cumulative_net_cost_usd": "aggregate(slice(net_costs, 1, at + 1), 0D, (so_far, cost) -> so_far + cost)",
    }
    statement = let(
        f"transform(totals, (total, at) -> {named_struct(statement_fields)})",
        years=f"sort_array(array_distinct(flatten(array_compact({flow_years}))))",
        totals=f"transform(years, year -> aggregate({flows_in_year}, {initial_totals}, (total, flow) -> {updated_totals}))",
        net_costs=f"transform(totals, total -> {_net_cost_expr('total.')})",
    )
    return cash_flows.selectExpr(*PLANT_KEYS, f"inline({statement})")


def compute_discounted_lcoe(cash_flows: DataFrame) -> DataFrame:
    """Compute LCOE with costs and output both discounted to the run's first month at the run's discount rate.

    ``cash_flows`` is the output of ``build_cash_flows``.
    """
    with_rate = with_columns(
        cash_flows, discount_rate="IF(run_discount_rate > -1, run_discount_rate, 0)"
    )
    flows = with_rate.selectExpr(
        *PLANT_KEYS, "discount_rate", "run_start_month", "capacity_mw", "inline(flows)"
    )
    kw_months = "max(capacity_mw) * 1000 * sum(operating * weight)"
    present_values = aggregate_by(
        with_columns(
            flows,
            weight=annuity_factor("discount_rate", "month - run_start_month", "months"),
        ),
        PLANT_KEYS,
        discount_rate="max(discount_rate)",
        pv_cost_usd=f"sum({_net_cost_expr()} * weight)",
        pv_denominator=f"IF({lcoe.IS_PRICED_BY_ENERGY}, sum(generation_mwh * weight), {kw_months})",
    )
    return with_columns(
        present_values, discounted_lcoe="try_divide(pv_cost_usd, pv_denominator)"
    )


def compute_irr(cash_flows: DataFrame, price_usd_per_mwh: float) -> DataFrame:
    """Compute the annual internal rate of return (IRR) of each solar and wind plant at a flat power price.

    ``cash_flows`` is the output of ``build_cash_flows``. The IRR is found by bisection for plants whose net present
    value (NPV) is positive at a 0% discount rate and negative at 100%. Other plants get a null IRR.
    """
    net_cash_flow = f"{literal(float(price_usd_per_mwh))} * flow.generation_mwh - {_net_cost_expr('flow.')}"
    payment = named_struct(
        {
            "delay": "double(flow.month - run_start_month)",
            "months": "double(flow.months)",
            "cash": net_cash_flow,
        }
    )
    with_payments = with_columns(
        repartition_by_key(cash_flows.filter(lcoe.IS_PRICED_BY_ENERGY), "run_id"),
        payments=f"transform(flows, flow -> {payment})",
    )

    def sum_payments_expr(amount: str) -> str:
        return f"aggregate(payments, 0D, (total, payment) -> total + {amount})"

    def scaled_npv_expr(rate: str) -> str:
        """Return SQL for the NPV at a positive, continuously compounded monthly ``rate``, up to a positive factor."""
        return sum_payments_expr(
            f"payment.cash * exp(-{rate} * payment.delay) * -expm1(-{rate} * payment.months)"
        )

    step_sizes = array_literal(
        _DECAY_AT_100_PCT / 2**iteration
        for iteration in range(1, _BISECTION_ITERATIONS + 1)
    )
    root = f"aggregate({step_sizes}, 0D, (low, step) -> IF({scaled_npv_expr('(low + step)')} > 0, low + step, low))"
    is_bracketed = f"{sum_payments_expr('payment.cash * payment.months')} > 0 AND {scaled_npv_expr(literal(_DECAY_AT_100_PCT))} < 0"
    flagged = with_columns(with_payments, is_solved=is_bracketed)
    return flagged.selectExpr(
        *PLANT_KEYS, "is_solved", f"IF(is_solved, expm1(12 * {root}), NULL) AS irr"
    )


def compute_lcoe_sensitivity(
    components: DataFrame, changes_pct: Sequence[int] = (-10, 10)
) -> DataFrame:
    """Compute each component's LCOE under percentage shocks to capex, opex or output. Tax benefits scale with capex."""
    drivers = ("capex", "opex", "output")
    shocks = ", ".join(
        f"struct('{name}' AS driver, {pct} AS change_pct)"
        for name in drivers
        for pct in changes_pct
    )
    capex_factor, opex_factor, output_factor = (
        f"IF(driver = '{name}', 1 + change_pct / 100, 1)" for name in drivers
    )
    net_capex = "(total_capex_usd - total_itc_usd - total_dep_shield_usd)"
    net_cost = f"{net_capex} * {capex_factor} + total_opex_usd * {opex_factor} - total_revenue_usd"
    scenarios = components.filter("lcoe_usd_per_unit IS NOT NULL").selectExpr(
        "*", f"inline(array({shocks}))"
    )
    return scenarios.selectExpr(
        *PLANT_KEYS,
        "driver",
        "change_pct",
        "lcoe_usd_per_unit AS base_lcoe",
        f"try_divide({net_cost}, lcoe_denominator * {output_factor}) AS shocked_lcoe",
    )
