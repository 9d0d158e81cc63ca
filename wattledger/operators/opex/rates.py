"""Operating costs calculated from the rates on the workbook's inputs tab."""

from __future__ import annotations

from wattledger.functions.months import last_whole_month, month_end, month_index
from wattledger.functions.numbers import (
    round_to_cents,
    escalation_factor,
    round_half_up,
)
from wattledger.functions.sql import named_struct
from wattledger.operators import inputs, silver
from wattledger.operators.opex.component import (
    Component,
    escalated_monthly_amount,
    sum_rounded_amounts,
)

_LOAD_PARTS = (inputs.OPEX_RATES, inputs.DTC_OPEX.filled())


def lease_by_acreage() -> Component:
    """Build the rent component for plants with a positive price per acre and acreage, ignoring the lease toggle."""
    rent = escalated_monthly_amount(
        "dollar_per_acre * total_acres", "land_lease_escalator"
    )
    return Component(
        f"IF(dollar_per_acre > 0 AND total_acres > 0, {rent}, 0)",
        parts=(inputs.LAND_LEASE,),
    )


def scheduled_lease() -> Component:
    """Build the rent component for solar, wind and battery plants whose lease toggle is scheduled or null."""
    rent = escalated_monthly_amount("land_lease_yr1_total", "land_lease_escalator")
    return Component(
        f"IF(technology NOT IN ('Gas', 'DTC') AND nvl(land_lease_toggle, 1) = 1, {rent}, 0)",
        parts=(inputs.LAND_LEASE,),
        per_plant=silver.LEASE_AMOUNTS,
    )


def insurance() -> Component:
    """Build the insurance component from the escalated annual premium. The DTC load uses its own expense item."""
    premium = "IF(technology = 'DTC', dtc_insurance_yr1, annual_premium_usd)"
    escalation_rate = "IF(technology = 'DTC', dtc_insurance_escalation, premium_rate)"
    return Component(
        escalated_monthly_amount(premium, escalation_rate),
        (inputs.INSURANCE, *_LOAD_PARTS),
        silver.LOAD_RATES,
    )


def hv_maintenance() -> Component:
    """Build the maintenance component for the DTC load's high-voltage connection."""
    amount = escalated_monthly_amount(
        "dtc_hv_maintenance_yr1", "dtc_hv_maintenance_escalation"
    )
    return Component(amount, _LOAD_PARTS, silver.LOAD_RATES)


def property_tax() -> Component:
    """Build the property tax component.

    During the calendar years of the abatement, two fixed payments are deducted, which can make the amount negative.
    """
    start_year = round_half_up("abatement_start_year", 0)
    tenor_years = round_half_up("abatement_tenor_years", 0)
    annual_tax = """
        IF(
            month >= abated_from AND month < abated_until,
            property_tax_full_annual - nvl(annual_abatement_payment_usd, 0) - nvl(annual_ag_value_lost_usd, 0),
            property_tax_full_annual
        )
    """
    abatement_bounds = {
        "abated_from": f"12 * {start_year}",
        "abated_until": f"12 * ({start_year} + {tenor_years})",
    }
    return Component(
        round_to_cents(f"nvl({annual_tax}, 0) / 12"),
        parts=(inputs.PROPERTY_TAX,),
        per_plant={**silver.PROPERTY_TAX_AMOUNTS, **abatement_bounds},
        changes=["try_cast(array(abated_from, abated_until) AS array<bigint>)"],
    )


def fuel() -> Component:
    """Build the fuel component: gas consumption plus capacity reservations on the trunk and lateral pipelines.

    The cost is 0 if any price, rate or volume is missing. The heat rate is entered in BTU per kWh.
    Reservations are billed daily, so each month needs its own span.
    """
    consumption_cost = f"""
        nvl(monthly_generation_mwh, 0) * (mmbtu_per_mwh / 1000) * gas_effective_fuel_price_per_mmbtu
        * {escalation_factor("fuel_price_escalation")}
    """
    days_in_month = f"day({month_end('month')})"
    trunk_cost, lateral_cost = (
        f"{line}_ft_volume_mmbtu_day * {line}_reservation_rate * {days_in_month} * {escalation_factor(f'{line}_escalator')}"
        for line in ("trunk", "lateral")
    )
    return Component(
        round_to_cents(f"nvl({consumption_cost} + {trunk_cost} + {lateral_cost}, 0)"),
        parts=(inputs.GAS_OPEX, inputs.OPEX_RATES),
        per_plant=silver.FUEL_RATES,
        changes=["IF(technology = 'Gas', sequence(first_month, last_month), NULL)"],
    )


def letters_of_credit() -> Component:
    """Build the letter of credit component: 1/12 of the escalated annual amount of each letter open at month end.

    A letter with a missing start or end date is never considered open.
    """
    letter_struct = named_struct(
        {
            "yearly_usd": "terms.lc_amount_usd",
            "escalation": "terms.escalation",
            "opens": month_index("terms.start_period"),
            "closes": last_whole_month("terms.end_period"),
        }
    )
    open_letters = (
        "filter(letters, letter -> letter.opens <= month AND month <= letter.closes)"
    )
    return Component(
        sum_rounded_amounts(
            f"transform({open_letters}, letter -> letter.yearly_usd / 12 * {escalation_factor('letter.escalation')})"
        ),
        parts=(inputs.OPERATING_LCS.filled(),),
        per_plant={
            "letters": f"transform(filter(operating_lcs, terms -> terms.lc_amount_usd > 0), terms -> {letter_struct})"
        },
        changes=["letters.opens", "transform(letters, letter -> letter.closes + 1)"],
    )
