"""Monthly fact tables with one row per plant and month end."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattledger.functions.months import month_index
from wattledger.functions.numbers import round_to_cents
from wattledger.functions.sql import with_columns, literal
from wattledger.operators import generation, inputs, opex, silver, tax
from wattledger.operators.method import STANDARD, Method, OpexSource
from wattledger.operators.parts import Part
from wattledger.operators.portfolio import Portfolio
from wattledger.operators.timeline import (
    OPERATING_YEAR,
    explode_timeline_months,
    explode_span_months,
    build_operating_spans,
    schedule_plants,
)
from wattledger.technologies import PLANT_KEYS

PLANT_MONTH = (*PLANT_KEYS, "calendar_month_end")

NO_REVENUE_REASON = "No market prices are loaded, so revenue is counted as zero."

# The production credit runs for ten years unless the workbook specifies an end date.
PRODUCTION_CREDIT_MONTHS = 120


def timeline_monthly(portfolio: Portfolio) -> DataFrame:
    """Return each month's phase and its position within the phase. A flag that depends on a missing date is false."""
    months = with_columns(
        explode_timeline_months(_get_scheduled_plants(portfolio, inputs.TIMELINE)),
        is_development="nvl(month < construction_month, false)",
        is_construction="nvl(month >= construction_month AND month < completion_month, false)",
        is_operation="nvl(month >= completion_month, false)",
    )
    return portfolio.result(
        months,
        *PLANT_MONTH,
        "month - run_start_month + 1 AS month_seq",
        "is_development",
        "is_construction",
        "is_operation",
        "IF(is_construction, month - construction_month + 1, NULL) AS construction_month_num",
        "IF(is_operation, month - completion_month + 1, NULL) AS operating_month_num",
        f"IF(is_operation, {OPERATING_YEAR}, NULL) AS operating_year_num",
        "total_operating_months",
    )


def generating_months(plants: DataFrame) -> DataFrame:
    """Expand the scheduled generating plants to one row per operating month, with their energy output."""
    return explode_span_months(
        generation.with_generation(
            build_operating_spans(plants.filter(generation.GENERATES))
        )
    )


def generation_monthly(portfolio: Portfolio) -> DataFrame:
    """Return the energy output of solar, wind and gas plants in each operating month."""
    return portfolio.result(
        generating_months(_get_scheduled_plants(portfolio, *generation.PARTS)),
        *PLANT_MONTH,
        "operating_year_num",
        "operating_month_num",
        "degradation_factor",
        "monthly_generation_mwh",
    )


def capex_monthly(portfolio: Portfolio) -> DataFrame:
    """Return monthly capital spend, omitting months without spend."""
    spend = portfolio.stamp(portfolio.capex_spend())
    return portfolio.result(spend, *PLANT_MONTH, "monthly_capex_usd", "component_count")


def opex_monthly(portfolio: Portfolio, method: Method = STANDARD) -> DataFrame:
    """Return all operating cost components and their total in each operating month."""
    components = opex.COMPONENTS[method.opex]
    plants = _get_scheduled_plants(portfolio, *opex.parts_of(components))
    return portfolio.result(
        explode_span_months(opex.opex_spans(plants, method.opex)),
        *PLANT_MONTH,
        "operating_year_num",
        *components,
        "total_opex_monthly_usd",
        "has_missing_om_inputs",
    )


def opex_components(
    portfolio: Portfolio, source: OpexSource, names: Sequence[str]
) -> DataFrame:
    """Return the named component columns of ``opex_monthly``, reading only the inputs that they need."""
    components = {name: opex.COMPONENTS[source][name] for name in names}
    plants = _get_scheduled_plants(portfolio, *opex.parts_of(components))
    return portfolio.result(
        explode_span_months(opex.priced_spans(plants, components)), *PLANT_MONTH, *names
    )


def opex_line_items(
    portfolio: Portfolio, source: OpexSource = OpexSource.LIFETIME_TOTALS
) -> DataFrame:
    """Break down other expenses into one row per line item and operating month in which it is active."""
    items = (
        opex.items.items_with_start_date()
        if source == OpexSource.RATES
        else opex.items.items_not_in_totals()
    )
    return portfolio.result(
        opex.items.price_items_by_month(
            _get_scheduled_plants(portfolio, *generation.PARTS, *items.parts), items
        ),
        *PLANT_KEYS,
        "terms.line_item_num",
        "terms.expense_name",
        "terms.expense_type",
        "calendar_month_end",
        "terms.unit",
        "amount_usd",
    )


def tax_credit_monthly(portfolio: Portfolio, method: Method = STANDARD) -> DataFrame:
    """Return the net investment tax credit as a negative cost in the month of completion, and 0 in all other months."""
    plants = with_columns(
        _get_plants_with_tax_basis(portfolio, method), credit=tax.CLAIMED_CREDIT
    )
    return portfolio.result(
        explode_timeline_months(plants),
        *PLANT_MONTH,
        "IF(month = completion_month, 0 - credit, 0) AS itc_benefit_usd",
    )


def depreciation_monthly(portfolio: Portfolio, method: Method = STANDARD) -> DataFrame:
    """Return the depreciation tax shield in each operating month, which is 0 once the basis is fully depreciated."""
    spans = tax.with_depreciation(
        build_operating_spans(_get_plants_with_tax_basis(portfolio, method)),
        portfolio.raw,
        method.depreciation,
    )
    return portfolio.result(
        explode_span_months(with_columns(spans, macrs_class=tax.MACRS_CLASS)),
        *PLANT_MONTH,
        "macrs_year_num",
        "macrs_class",
        "depreciation_tax_shield_monthly_usd",
    )


def revenue_monthly(portfolio: Portfolio) -> DataFrame:
    """Return zero revenue in each operating month, flagged as a placeholder because the workbook has no price curves."""
    return portfolio.result(
        explode_span_months(
            build_operating_spans(_get_scheduled_plants(portfolio, inputs.TIMELINE))
        ),
        *PLANT_MONTH,
        "operating_year_num",
        "0D AS revenue_usd",
        "true AS is_placeholder",
        f"{literal(NO_REVENUE_REASON)} AS placeholder_reason",
    )


def production_credit_monthly(portfolio: Portfolio) -> DataFrame:
    """Return the monthly production tax credit of generating plants that elect it over the investment credit.

    The rate is the base rate, indexed by CPI since the index year, falling back to the flat rate per MWh. It is
    earned on the eligible share of output, through the month of the credit's end date. A transferred credit is
    sold at its transfer price. Like the investment credit, the benefit is a negative cost. A plant with a missing
    rate or output gets zeros and is flagged. LCOE does not use this table; it shows the value of the election.
    """
    plants = _get_scheduled_plants(
        portfolio, *generation.PARTS, inputs.SWITCHES, inputs.TAX_ATTRIBUTES
    )
    last_credit_month = f"nvl({month_index('ptc_end_date')}, completion_month + {PRODUCTION_CREDIT_MONTHS - 1})"
    ptc_plants = with_columns(
        plants.filter("itc_ptc_switch = 1"),
        last_month=f"least(last_month, {last_credit_month})",
    )

    indexed_rate = "ptc_base_rate * pow(1 + nvl(ptc_cpi, 0), nvl(year(calendar_month_end) - ptc_index_year, 0))"
    months = with_columns(
        generating_months(ptc_plants.filter("first_month <= last_month")),
        rate=f"nvl({indexed_rate}, ptc_per_mwh)",
    )
    gross_credits = with_columns(
        months, gross="monthly_generation_mwh * nvl(ptc_eligibility, 1) * rate"
    )
    transfer_price = "IF(itc_ptc_transferred = 1, coalesce(ptc_transfer_price, itc_ptc_transfer_price, 1), 1)"
    return portfolio.result(
        gross_credits,
        *PLANT_MONTH,
        "operating_year_num",
        "monthly_generation_mwh",
        "rate AS ptc_rate_usd_per_mwh",
        f"{round_to_cents('nvl(gross, 0)')} AS gross_ptc_usd",
        f"{round_to_cents(f'-nvl(gross, 0) * {transfer_price}')} AS ptc_benefit_usd",
        "gross IS NULL AS has_missing_inputs",
    )


def _get_scheduled_plants(portfolio: Portfolio, *parts: Part) -> DataFrame:
    return schedule_plants(portfolio.plants(*parts), portfolio.deal)


def _get_plants_with_tax_basis(portfolio: Portfolio, method: Method) -> DataFrame:
    plants = _get_scheduled_plants(portfolio, inputs.TIMELINE, *silver.TAX_BASIS_PARTS)
    return silver.with_tax_basis(plants, method.include_fees)
