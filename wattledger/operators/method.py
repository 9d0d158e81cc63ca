"""Accounting options for the levelized cost calculation."""

from __future__ import annotations

from dataclasses import dataclass
from enum import StrEnum


class OpexSource(StrEnum):
    """Source of monthly opex: the workbook's lifetime totals spread over the operating months, or input rates."""

    LIFETIME_TOTALS = "lifetime_totals"
    RATES = "rates"


class Depreciation(StrEnum):
    """Depreciation method: the accelerated schedule in ``macrs_schedule``, or straight-line over 5 or 20 years."""

    MACRS = "macrs"
    STRAIGHT_LINE = "straight_line"


class FacilityUnit(StrEnum):
    """Denominator of the facility LCOE: the load's energy consumption, or its capacity over its lifetime."""

    CONSUMPTION = "consumption"
    CAPACITY = "capacity"


@dataclass(frozen=True)
class Method:
    """Cost calculation settings. The options can be combined freely.

    Attributes:
        include_fees: Whether underwriting and transfer fees are part of the tax basis.
        count_months_without_life: Whether to fall back to the number of operating months when a plant's useful
            life is missing. Otherwise its cost per kW-month is null.
        default_consumption_mwh: The load's lifetime consumption for runs whose workbook does not specify one.
    """

    opex: OpexSource = OpexSource.LIFETIME_TOTALS
    depreciation: Depreciation = Depreciation.MACRS
    facility_unit: FacilityUnit = FacilityUnit.CONSUMPTION
    include_fees: bool = True
    count_months_without_life: bool = True
    default_consumption_mwh: float = 175_200_000.0


# Based on the workbook's own totals, so use this method for reconciliation.
STANDARD = Method()

# Does not depend on the opex tab, so it also works before that tab is populated.
FROM_RATES = Method(
    opex=OpexSource.RATES,
    depreciation=Depreciation.STRAIGHT_LINE,
    facility_unit=FacilityUnit.CAPACITY,
    include_fees=False,
    count_months_without_life=False,
)
