"""Attribute the difference between computed and workbook LCOE to the underlying totals.

LCOE is a sum of costs divided by a quantity. Starting from the workbook's figures, each cost is replaced with its computed
value, and the denominator is replaced last. The effects are independent of cost order and sum to the total difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattledger.functions.numbers import round_half_up
from wattledger.functions.sql import with_columns, is_in, literal, aggregate_by
from wattledger.operators.quality import lcoe_match_expr
from wattledger.technologies import PLANT_KEYS

# Each cost's signed contribution to LCOE, and its metric names in the workbook's yearly sheet. Gas excludes fuel.
_COSTS = {
    "capex": ("total_capex_usd", ["Capex"]),
    "opex": ("total_opex_usd", ["Opex", "Opex_ex_Fuel"]),
    "credit": ("0 - total_itc_usd", ["Credit_Monetization"]),
    "depreciation": ("0 - total_dep_shield_usd", ["Depreciation"]),
}
_TERMS = {
    **_COSTS,
    "denominator": ("lcoe_denominator", ["Generation", "Capacity", "DTC_Consumption"]),
}
CAUSES = (*_TERMS, "unexplained")


def explain_lcoe_gap(
    results: DataFrame, raw_lcoe_calcs: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Decompose the ``gap`` (computed LCOE minus workbook LCOE) into an effect for each of the ``CAUSES``.

    Returns one row per technology and facility present in both tables. ``unexplained_effect`` is rounding error, unless
    the workbook's LCOE is inconsistent with its own lifetime totals, e.g. because a formula was overwritten. When the
    two figures differ by ``tolerance`` or more, ``main_cause`` names the largest effect, with ties going to the first.

    A cost missing from the workbook defaults to 0, and if it has several values the maximum is used. The effects are
    null if either denominator is null or zero.
    """
    total_exprs = {
        f"stated_{name}": f"max(lifetime_total) FILTER (WHERE {is_in('metric', metrics)})"
        for name, (_, metrics) in _TERMS.items()
    }
    workbook_totals = aggregate_by(
        raw_lcoe_calcs, PLANT_KEYS, workbook_lcoe="max(lcoe_value)", **total_exprs
    )
    computed = [f"{amount} AS {name}" for name, (amount, _) in _TERMS.items()]
    joined = results.selectExpr(
        *PLANT_KEYS, "lcoe_usd_per_unit AS computed_lcoe", *computed
    ).join(workbook_totals, PLANT_KEYS)

    deltas = {
        name: f"({name} - nvl(stated_{name}, 0)) / stated_denominator"
        for name in _COSTS
    }
    deltas["denominator"] = (
        f"({' + '.join(_COSTS)}) * (1 / denominator - 1 / stated_denominator)"
    )
    has_denominators = "denominator <> 0 AND stated_denominator <> 0"
    effects = {
        f"{name}_effect": f"IF({has_denominators}, {delta}, NULL)"
        for name, delta in deltas.items()
    }
    breakdown = with_columns(joined, gap="computed_lcoe - workbook_lcoe", **effects)
    breakdown = with_columns(
        breakdown, unexplained_effect=" - ".join(["gap", *effects])
    )

    cause_structs = ", ".join(
        f"struct({round_half_up(f'abs({name}_effect)', 6)} AS size, {-index} AS precedence, {literal(name)} AS cause)"
        for index, name in enumerate(CAUSES)
    )
    has_cause = f"NOT {lcoe_match_expr(tolerance)} AND unexplained_effect IS NOT NULL"
    return breakdown.selectExpr(
        *PLANT_KEYS,
        "computed_lcoe",
        "workbook_lcoe",
        "gap",
        *[f"{name}_effect" for name in CAUSES],
        f"IF({has_cause}, greatest({cause_structs}).cause, NULL) AS main_cause",
    )
