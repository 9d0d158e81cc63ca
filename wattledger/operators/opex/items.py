"""The workbook's free-form expense items, each with its own unit, dates and escalation.

In the SQL expressions, ``terms`` is an item as entered in the workbook and ``item`` is its derived pricing struct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattledger.functions.months import month_index
from wattledger.functions.numbers import round_to_cents
from wattledger.functions.sql import with_columns, named_struct
from wattledger.operators import generation, inputs, silver
from wattledger.operators.opex.component import Component, sum_rounded_amounts
from wattledger.operators.timeline import explode_span_months, build_operating_spans

# Rate units supported by the workbook template.
UNITS = ("$/Yr", "$/Month", "$/MWh", "$/kW-mo", "$")

_IS_CHARGED = "item.opens <= month AND month <= item.last_charge"

# Prices escalate from operating year 1, regardless of the item's start date.
_CHARGE = """
    item.rate * IF(item.is_per_mwh, nvl(monthly_generation_mwh, 0), 1)
    * pow(item.growth, operating_year_num - 1) / item.months_per_charge
"""


def items_not_in_totals() -> Component:
    """Return the component for items outside the lifetime totals, which already cover gas O&M and unnamed items."""
    return _sum_of_items(
        "NOT (technology = 'Gas' AND terms.expense_name IN ('Fixed O&M', 'Variable O&M'))"
    )


def items_with_start_date() -> Component:
    """Return the component for all items with a start date, as used by the rate-based method."""
    return _sum_of_items("terms.start_date IS NOT NULL")


def price_items_by_month(plants: DataFrame, component: Component) -> DataFrame:
    """Return one row per item and operating month in which it is active, with its ``terms`` and ``amount_usd``."""
    plants_with_items = with_columns(plants, **component.per_plant)
    exploded_items = plants_with_items.selectExpr(
        "*", "inline_outer(arrays_zip(item_terms, items)) AS (terms, item)"
    )
    active_items = with_columns(
        exploded_items.filter("item IS NOT NULL"),
        first_month="greatest(first_month, item.opens)",
        last_month="least(last_month, item.closes)",
    ).filter("first_month <= last_month")
    spans = generation.with_generation(
        build_operating_spans(active_items, ["array(item.last_charge + 1)"])
    )
    return explode_span_months(
        with_columns(
            spans, amount_usd=f"IF({_IS_CHARGED}, {round_to_cents(_CHARGE)}, 0)"
        )
    )


def _sum_of_items(predicate: str) -> Component:
    """Build a component that sums the items with a unit, a positive rate and ``terms`` matching ``predicate``."""
    filtered_terms = f"filter(other_expenses, terms -> terms.unit IS NOT NULL AND terms.yr1_rate > 0 AND {predicate})"
    return Component(
        amount=sum_rounded_amounts(
            f"transform(filter(items, item -> {_IS_CHARGED}), item -> {_CHARGE})"
        ),
        parts=(inputs.OTHER_EXPENSES.filled(), inputs.ANY_UNIT_COST),
        per_plant={
            "item_terms": filtered_terms,
            "items": f"transform({filtered_terms}, terms -> {_pricing_terms_expr()})",
        },
        changes=["items.opens", "transform(items, item -> item.last_charge + 1)"],
    )


def _pricing_terms_expr() -> str:
    """Return a struct expression that converts an item's unit and dates into numeric pricing terms.

    It is evaluated once per plant, so pricing a span needs only arithmetic. A ``$`` unit is a one-time charge in
    the item's start month. Unknown units get a rate of zero.
    """
    start_month = month_index("terms.start_date")
    end_month = f"nvl({month_index('terms.end_date')}, last_month)"
    rate = f"""
        CASE
            WHEN terms.unit IN ('$/Yr', '$/Month', '$/MWh') THEN terms.yr1_rate
            WHEN terms.unit = '$/kW-mo' THEN terms.yr1_rate * nvl({silver.COSTED_CAPACITY_MW}, 0) * 1000
            WHEN terms.unit = '$' AND terms.start_date IS NOT NULL THEN terms.yr1_rate
            ELSE 0
        END
    """
    return named_struct(
        {
            "rate": rate,
            "is_per_mwh": "terms.unit = '$/MWh'",
            "growth": "IF(terms.unit = '$', 1, 1 + nvl(terms.annual_escalation, 0))",
            "months_per_charge": "IF(terms.unit = '$/Yr', 12D, 1D)",
            "opens": f"nvl({start_month}, first_month)",
            "closes": end_month,
            "last_charge": f"IF(terms.unit = '$', least({start_month}, {end_month}), {end_month})",
        }
    )
