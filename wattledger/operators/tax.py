"""Lifetime tax benefits of a plant: the investment tax credit (ITC) and the depreciation tax shield."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.numbers import round_half_up
from wattledger.functions.sql import with_columns, is_in
from wattledger.operators.method import Depreciation
from wattledger.technologies import TAX_CREDIT_TECHNOLOGIES, FIVE_YEAR_PROPERTY

# US federal corporate tax rate, used when a plant does not specify one.
DEFAULT_TAX_RATE = 0.21

_FIVE_YEAR = is_in("technology", FIVE_YEAR_PROPERTY)
CLASS_BASIS = f"IF({_FIVE_YEAR}, five_yr_macrs_basis_usd, twenty_yr_macrs_basis_usd)"
TAX_RATE = f"nvl(effective_tax_rate, {DEFAULT_TAX_RATE}D)"

MACRS_CLASS = f"IF({_FIVE_YEAR}, '5-yr', '20-yr')"
RECOVERY_YEARS = f"IF({_FIVE_YEAR}, 5, 20)"

# Annual depreciation tax shield. Requires the plant's tax basis joined to that year's MACRS schedule row.
YEARLY_SHIELD = (
    f"{CLASS_BASIS} * nvl(IF({_FIVE_YEAR}, five_yr_pct, twenty_yr_pct), 0) * {TAX_RATE}"
)

# ITC claimed by a scheduled plant, recognized in its completion month.
CLAIMED_CREDIT = (
    f"IF({is_in('technology', TAX_CREDIT_TECHNOLOGIES)} AND completion_month >= first_month AND completion_month <= last_month,"
    " net_itc_usd, 0)"
)


def lifetime_shield(depreciation: Depreciation) -> str:
    """Return an expression that aggregates a plant's spans into its lifetime tax shield.

    The result is rounded to remove floating-point error. The total often falls exactly on a half cent, where
    that error would otherwise determine the rounding direction.
    """
    if depreciation == Depreciation.STRAIGHT_LINE:
        recovery_filter = "FILTER (WHERE macrs_year_num IS NOT NULL)"
        return round_half_up(
            f"nvl(max(depreciation_tax_shield_monthly_usd) {recovery_filter} * sum(months) {recovery_filter}, 0)",
            6,
        )
    return round_half_up("nvl(sum(depreciation_tax_shield_monthly_usd * months), 0)", 4)


def with_depreciation(
    spans: DataFrame, raw_tables: Mapping[str, DataFrame], depreciation: Depreciation
) -> DataFrame:
    """Add ``depreciation_tax_shield_monthly_usd`` and ``macrs_year_num`` to spans that have tax basis columns."""
    if depreciation == Depreciation.STRAIGHT_LINE:
        in_recovery_period = f"operating_year_num <= {RECOVERY_YEARS}"
        monthly_shield = f"{CLASS_BASIS} * {TAX_RATE} / (12 * {RECOVERY_YEARS})"
        return with_columns(
            spans,
            macrs_year_num=f"IF({in_recovery_period}, operating_year_num, NULL)",
            depreciation_tax_shield_monthly_usd=f"IF({in_recovery_period}, {monthly_shield}, 0)",
        )
    # Safe to broadcast: the schedule is a fixed-size lookup table with one row per recovery year (21 rows).
    schedule = F.broadcast(
        raw_tables["macrs_schedule"].withColumnRenamed("year_num", "operating_year_num")
    )
    return with_columns(
        spans.join(schedule, "operating_year_num", "left"),
        macrs_year_num="operating_year_num",
        depreciation_tax_shield_monthly_usd=round_half_up(f"{YEARLY_SHIELD} / 12", 4),
    )
