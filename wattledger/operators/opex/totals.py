"""Operating costs from the lifetime totals on the workbook's opex tab, spread evenly over the operating months."""

from __future__ import annotations

from dataclasses import replace

from wattledger.functions.numbers import round_to_cents
from wattledger.operators import inputs
from wattledger.operators.opex import items
from wattledger.operators.opex.component import Component


def spread_evenly(lifetime_usd: str, only_for: str | None = None) -> Component:
    """Allocate a lifetime amount evenly across operating months. ``only_for`` restricts it to one technology."""
    amount = (
        lifetime_usd
        if only_for is None
        else f"IF(technology = '{only_for}', {lifetime_usd}, 0)"
    )
    return Component(
        round_to_cents(f"try_divide(nvl({amount}, 0), total_operating_months)"),
        inputs.OPEX_TAB_PARTS,
    )


def operations_and_maintenance() -> Component:
    """Build the O&M component from the lifetime total, or from fixed plus variable O&M for gas plants."""
    gas_total = (
        "nvl(gas_fixed_om_lifetime_usd, 0) + nvl(gas_variable_om_lifetime_usd, 0)"
    )
    return spread_evenly(f"IF(technology = 'Gas', {gas_total}, total_om_lifetime_usd)")


def other_expenses() -> Component:
    """Build the other expenses component from the lifetime total if positive, falling back to the line items."""
    total = spread_evenly("other_exp_lifetime_usd")
    itemized = items.items_not_in_totals()
    amount = f"IF(other_exp_lifetime_usd > 0, {total.amount}, {itemized.amount})"
    return replace(itemized, amount=amount, parts=(*itemized.parts, *total.parts))
