"""Mappings from model inputs to their locations in the workbook."""

from __future__ import annotations

from collections.abc import Sequence

from wattledger.functions.sql import case_when, is_in, literal
from wattledger.functions.text import parse_strict_number
from wattledger.operators.parts import Blocks, Field, Listing, Scope
from wattledger.technologies import GENERATING_TECHNOLOGIES, TECHNOLOGIES


def _number_field(label: str) -> Field:
    return Field(f"input_name = {literal(label)}", "value_num")


def _date_field(label: str) -> Field:
    return Field(f"input_name = {literal(label)}", "value_date")


def _text_field(label: str) -> Field:
    return Field(f"input_name = {literal(label)}", "value_raw")


def _section_predicate(
    name: str, first_row: int | None = None, last_row: int | None = None
) -> str:
    predicate = f"section = {literal(name)}"
    return (
        predicate
        if first_row is None
        else f"{predicate} AND source_row >= {first_row} AND source_row <= {last_row}"
    )


def _scope_by_labels(name: str, **labels: str) -> Scope:
    return Scope(
        name,
        is_in("input_name", labels.values()),
        {column: _number_field(label) for column, label in labels.items()},
    )


def _lifetime_totals_scope(name: str, row_types: Sequence[str], **labels: str) -> Scope:
    predicates = [
        is_in("row_type", row_types),
        is_in("row_label", labels.values()),
        is_in("technology", TECHNOLOGIES),
    ]
    total_expr = parse_strict_number("total_value")
    fields = {
        column: Field(f"row_label = {literal(label)}", total_expr)
        for column, label in labels.items()
    }
    return Scope(name, " AND ".join(predicates), fields, table="raw_opex")


# The section names, row numbers and labels below match the workbook template exactly, including its spelling.

ANY_INPUT = Scope("inputs", "true", {})

DISCOUNT_RATE = _scope_by_labels("discount_rate", discount_rate="Discount Rate")

SWITCHES = _scope_by_labels(
    "switches",
    on_switch="Technology Switch (1=On; 0=Off)",
    itc_ptc_switch="Monetization Switch (ITC=0, PTC=1)",
    bonus_switch="100% Bonus Depreciation",
)

TIMELINE = Scope(
    "project_timeline",
    _section_predicate("Dates"),
    {
        "dev_start_date": _date_field("Development Start Date"),
        "construction_start_date": _date_field("Construction Start Date"),
        "substantial_completion_date": _date_field("Substantial Completion"),
        "end_of_useful_life_date": _date_field("End of Useful Life"),
        "placed_in_service_date": _date_field("Placed in Service Date"),
        "useful_life_years": _number_field("Useful Life in Years"),
        "tech_switch": _number_field("Technology Switch (1=On; 0=Off)"),
    },
)

CAPACITY = Scope(
    "project_capacity",
    _section_predicate("Capacities & Performance", 24, 31),
    {
        "installed_capacity_mw": _number_field("Installed Capacity"),
        "capacity_at_poi_mw": _number_field("Capacity at POI"),
        "turbine_count": _number_field("Number of Turbines"),
        "y1_generation_mwh": _number_field("Y1 Generation"),
        "specific_production": _number_field("Specific Production"),
        "storage_duration_hrs": _number_field("Storage Duration"),
        "dtc_reliability": _number_field("DTC Reliability"),
        "dtc_cfe_pct": _number_field("DTC Carbon-free Energy %"),
    },
)

DEGRADATION = _scope_by_labels(
    "degradation",
    cumulative_degradation_at_ul="Cumulative Deg. at UL",
    first_year_bess_degradation="First Year BESS Deg.",
)

SEASONALITY = Listing(
    "generation_seasonality",
    " AND ".join(
        [
            _section_predicate("Capacities & Performance", 34, 45),
            is_in("technology", GENERATING_TECHNOLOGIES),
            r"value_num IS NOT NULL AND input_name RLIKE r'^0*([1-9]|1[0-2])\z'",
        ]
    ),
    {"month_number": "bigint(input_name)", "seasonality_factor": "value_num"},
)

TAX_ATTRIBUTES = Scope(
    "tax_attributes",
    _section_predicate("Tax Attributes"),
    {
        "itc_eligibility_pct": _number_field("ITC Eligibility %"),
        "itc_rate": _number_field("ITC Rate"),
        "effective_tax_rate": _number_field("Effective Tax Rate"),
        "itc_ptc_transferred": _number_field("ITCs or PTCs Transferred"),
        "itc_ptc_transfer_price": _number_field("ITC or PTC Transfer Price"),
        "bonus_dep_switch": _number_field("100% Bonus Depreciation"),
        "five_yr_macrs_basis": _number_field("5-Yr MACRS Basis"),
        "twenty_yr_macrs_basis": _number_field("20-Yr MACRS Basis"),
        "ptc_end_date": _date_field("PTC End Date"),
        "ptc_index_year": _number_field("PTC Index Year"),
        "ptc_cpi": _number_field("CPI"),
        "ptc_base_rate": _number_field("PTC Base Rate"),
        "ptc_eligibility": _number_field("PTC Eligibility"),
        "ptc_per_mwh": _number_field("PTC / MWh Generation"),
        "ptc_transfer_price": _number_field("PTC Transfer Price"),
    },
)

FINANCING_FEES = Scope(
    "financing_fees",
    _section_predicate("Underwriting & Financing Fees"),
    {
        "underwriting_fee_usd": _number_field("Underwriting Fee"),
        "transfer_transaction_cost_usd": _number_field(
            "Transfer Transaction Cost (incl. Legal)"
        ),
        "transfer_upfront_fee_pct": _number_field("Transfer Upfront Fee"),
        "transfer_itc_insurance_pct": _number_field("Transfer ITC Insurance"),
    },
)

CONTINGENCY = Scope(
    "contingency",
    "source_row >= 124 AND source_row <= 127",
    {
        "capex_contingency_date": _date_field("Date of CAPEX Contingency Adder"),
        "capex_contingency_usd": _number_field("CAPEX Contingency Amount"),
        "opex_contingency_pct": _number_field("Opex Contingency"),
    },
)

_UNIT_COST_CAPTIONS = (
    "$/W Baseline Input in CAPEX Tool",
    "Latest Actuals Date",
    "Placeholders",
    "CAPEX",
)

UNIT_COSTS = Listing(
    "capex_unit_cost",
    f"{_section_predicate('CAPEX', 133, 152)} AND value_num IS NOT NULL AND NOT {is_in('input_name', _UNIT_COST_CAPTIONS)}",
    {"component": "input_name", "dollar_per_w": "value_num"},
)

ANY_UNIT_COST = Scope("unit_costs", UNIT_COSTS.rows, {})

CAPEX_TOTAL = Scope(
    "capex_total",
    "row_type = 'total'",
    {"total_capex_usd": Field("true", parse_strict_number("total_usd"))},
    table="raw_capex",
)

OPEX_RATES = Scope(
    "opex_rates",
    _section_predicate("OPEX"),
    {"sleeve_fee_dollar_per_mwh": _number_field("$/MWh")},
)

LAND_LEASE = Scope(
    "land_lease",
    _section_predicate("OPEX", 157, 161),
    {
        "land_lease_toggle": _number_field("Toggle (Scheduled=1; Calculated=0)"),
        "dollar_per_acre": _number_field("Average $ / Acre"),
        "total_acres": _number_field("Total Acres"),
        "land_lease_escalator": _number_field("Annual Escalator"),
    },
)

INSURANCE = Scope(
    "insurance",
    _section_predicate("OPEX", 163, 166),
    {
        "replacement_cost_usd": _number_field("Replacement Cost"),
        "yr1_revenue_usd": _number_field("Estimated Yr1 Revenues"),
        "premium_rate": _number_field("Premium Per Replacement Cost + Revenues"),
        "annual_premium_usd": _number_field("Annual Premium"),
    },
)

PROPERTY_TAX = Scope(
    "property_tax",
    _section_predicate("OPEX", 169, 176),
    {
        "cod_year": _number_field("COD Year"),
        "abatement_start_year": _number_field("Abatement Start Year (Accruals)"),
        "abatement_tenor_years": _number_field("Abatement Tenor (Years)"),
        "project_basis_at_sc_usd": _number_field("Project Basis at SC"),
        "total_millage_rate": _number_field("Total Millage Rate"),
        "millage_rate_abatement": _number_field("Millage Rate during Abatement"),
        "annual_abatement_payment_usd": _number_field("Annual Abatement Payment"),
        "annual_ag_value_lost_usd": _number_field("Annual AG Value Lost Payment"),
    },
)

FRANCHISE_TAX = Scope(
    "franchise_tax",
    _section_predicate("OPEX", 179, 179),
    {"franchise_tax_pct_revenue": Field("true", "value_num")},
)

OPERATING_LCS = Blocks(
    "operating_lcs",
    _section_predicate("OPEX", 184, 214),
    is_header="startswith(input_name, 'Operating LC')",
    header={"lc_label": "value_raw"},
    fields={
        "start_period": _date_field("Start Period"),
        "end_period": _date_field("End Period"),
        "escalation": _number_field("Escalation"),
        "lc_amount_usd": _number_field("LC Amount"),
        "lc_rate": _number_field("LC Rate"),
    },
)

_EXPENSE_TYPES = {
    "Useful Life Expense": "useful_life",
    "Fixed-term Expense": "fixed_term",
    "Expense": "other",
}

_EXPENSE_TERMS = {
    "yr1_rate": _number_field("Year 1 Rate"),
    "unit": _text_field("Unit"),
    "annual_escalation": _number_field("Annual Escalation"),
    "hardcode_override": _number_field("Hardcode Override = 0"),
}

OTHER_EXPENSES = Blocks(
    "other_expenses",
    _section_predicate("Other Expenses"),
    is_header=is_in("input_name", _EXPENSE_TYPES),
    header={
        "expense_name": "value_raw",
        "expense_type": case_when(
            (f"input_name = {literal(label)}", literal(expense_type))
            for label, expense_type in _EXPENSE_TYPES.items()
        ),
    },
    fields={
        **_EXPENSE_TERMS,
        "start_date": _date_field("Start Date"),
        "end_date": _date_field("End Date"),
        "fixed_amount_flag": _number_field("Fixed Amount=1; Monthly=0"),
    },
)

GAS_OPEX = Scope(
    "gas_opex",
    f"{_section_predicate('Gas-Specific OPEX')} AND technology = 'Gas' AND value_num IS NOT NULL",
    {
        "use_generic_fuel_price": _number_field("Use Generic Fuel Price (No=0, Yes=1)"),
        "generic_fuel_price_per_mmbtu": _number_field("Generic Fuel Price / MMBTU"),
        "fuel_price_escalation": _number_field(
            "Generic Fuel Price / MMBTU Annual Escalation"
        ),
        "mmbtu_per_mwh": _number_field("MMBTU per MWh"),
        "fuel_adder": _number_field("Fuel Adder"),
        "fuel_price_adder": _number_field("Fuel Price Adder (Commodity + ACA)"),
        "trunk_ft_volume_mmbtu_day": _number_field("Trunk Line FT Volume - MMBTU/Day"),
        "lateral_ft_volume_mmbtu_day": _number_field("Lateral FT Volume - MMBTU/Day"),
        "trunk_reservation_rate": _number_field("Trunk Line Reservation $/MMBTU/Day"),
        "lateral_reservation_rate": _number_field("Lateral Reservation $/MMBTU/Day"),
        "trunk_escalator": _number_field("Trunk Line Escalator (%)"),
        "lateral_escalator": _number_field("Lateral Escalator (%)"),
    },
)

DTC_OPEX = Blocks(
    "dtc_opex",
    f"{_section_predicate('DTC-Specific OPEX')} AND technology = 'DTC'",
    is_header="input_name = 'Expense'",
    header={"expense_name": "value_raw"},
    fields=_EXPENSE_TERMS,
)

OM_SCHEDULES = _lifetime_totals_scope(
    "om_schedules",
    ["calculated"],
    covered_om_lifetime_usd="Covered O&M",
    non_covered_om_lifetime_usd="Non-Covered O&M",
    asset_mgmt_lifetime_usd="Asset Management",
    major_maintenance_lifetime_usd="Major Maintenance",
    total_om_lifetime_usd="O&M & Asset Management",
    gas_fixed_om_lifetime_usd="Generator Fixed O&M",
    gas_variable_om_lifetime_usd="Generator Variable O&M",
)

OPEX_LIFETIME_TOTALS = _lifetime_totals_scope(
    "opex_lifetime_totals",
    ["calculated", "schedule_input", "total"],
    land_lease_lifetime_usd="Utilized Land Lease Costs",
    insurance_lifetime_usd="Insurance",
    property_tax_lifetime_usd="Property Taxes",
    other_exp_lifetime_usd="Total Other Expenses",
    gas_fuel_lifetime_usd="Fuel OpEx",
    wake_losses_lifetime_usd="Inputted Wake Losses",
    operating_lcs_lifetime_usd="Total Operating LCs",
)

# Parts sourced from the opex tab. A plant can have these without having any row in the inputs tab.
OPEX_TAB_PARTS = (OM_SCHEDULES, OPEX_LIFETIME_TOTALS)

INPUT_TAB_PARTS = (
    ANY_INPUT,
    DISCOUNT_RATE,
    SWITCHES,
    TIMELINE,
    CAPACITY,
    DEGRADATION,
    SEASONALITY,
    TAX_ATTRIBUTES,
    FINANCING_FEES,
    CONTINGENCY,
    UNIT_COSTS,
    ANY_UNIT_COST,
    OPEX_RATES,
    LAND_LEASE,
    INSURANCE,
    PROPERTY_TAX,
    FRANCHISE_TAX,
    OPERATING_LCS,
    OTHER_EXPENSES,
    GAS_OPEX,
    DTC_OPEX,
)
