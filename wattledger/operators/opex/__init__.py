"""Monthly operating costs: the components of each opex source and their total."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from wattledger.functions.numbers import round_to_cents
from wattledger.functions.sql import with_columns
from wattledger.operators.method import OpexSource
from wattledger.operators.opex import items, rates, totals
from wattledger.operators.opex.component import Component, parts_of, priced_spans

__all__ = [
    "COMPONENTS",
    "Component",
    "items",
    "opex_spans",
    "parts_of",
    "priced_spans",
    "rates",
    "totals",
]

COMPONENTS: Mapping[OpexSource, Mapping[str, Component]] = {
    OpexSource.LIFETIME_TOTALS: {
        "om_monthly_usd": totals.operations_and_maintenance(),
        "land_lease_monthly_usd": rates.lease_by_acreage(),
        "insurance_monthly_usd": totals.spread_evenly("insurance_lifetime_usd"),
        "property_tax_monthly_usd": totals.spread_evenly("property_tax_lifetime_usd"),
        "other_expenses_monthly_usd": totals.other_expenses(),
        "gas_fuel_monthly_usd": totals.spread_evenly(
            "gas_fuel_lifetime_usd", only_for="Gas"
        ),
        "dtc_hv_monthly_usd": rates.hv_maintenance(),
        "wake_losses_monthly_usd": totals.spread_evenly(
            "wake_losses_lifetime_usd", only_for="Wind"
        ),
        "lcs_monthly_usd": totals.spread_evenly("operating_lcs_lifetime_usd"),
    },
    OpexSource.RATES: {
        "land_lease_monthly_usd": rates.scheduled_lease(),
        "insurance_monthly_usd": rates.insurance(),
        "property_tax_monthly_usd": rates.property_tax(),
        "other_expenses_monthly_usd": items.items_with_start_date(),
        "gas_fuel_monthly_usd": rates.fuel(),
        "dtc_hv_monthly_usd": rates.hv_maintenance(),
        "lcs_monthly_usd": rates.letters_of_credit(),
    },
}

# Batteries (BESS) and the load (DTC) always incur operating costs, so zeros here indicate missing inputs.
_OPEX_APPEARS_MISSING = {
    OpexSource.LIFETIME_TOTALS: "om_monthly_usd = 0",
    OpexSource.RATES: "land_lease_monthly_usd = 0 AND insurance_monthly_usd = 0",
}


def opex_spans(plants: DataFrame, source: OpexSource) -> DataFrame:
    """Build ``priced_spans`` for all components of ``source``, adding their total and a flag for missing inputs."""
    return with_columns(
        priced_spans(plants, COMPONENTS[source]),
        total_opex_monthly_usd=round_to_cents(" + ".join(COMPONENTS[source])),
        has_missing_om_inputs=f"technology IN ('BESS', 'DTC') AND {_OPEX_APPEARS_MISSING[source]}",
    )
