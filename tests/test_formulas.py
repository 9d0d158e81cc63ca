"""Test formulas against hand-calculated values. The plants operate from July 2027 to July 2029."""

from __future__ import annotations

from datetime import date

import pytest

from tests.tables import (
    Run,
    make_forecast_line,
    lineage,
    rows_of,
    small_facility,
    write_runs,
    write_table,
)
from wattledger.queries import facts, forecast, history, lcoe, quality


def make_plant_run(technology: str, run_id: str = "plant") -> Run:
    """Build a run for a 10 MW plant that generates 2,000 MWh per month."""
    run, start = Run(run_id), date(2027, 1, 31)
    dates = {
        "Development Start Date": start,
        "Construction Start Date": start,
        "Substantial Completion": date(2027, 7, 31),
        "End of Useful Life": date(2029, 7, 31),
        "Useful Life in Years": 2,
    }
    run.inputs(technology, 15, dates)
    run.inputs(technology, 24, {"Installed Capacity": 10, "Y1 Generation": 24_000})
    run.input(technology, 134, "Equipment", 1.0)
    run.input(technology, 179, "% of Revenue", 0)
    return run


def collect_by_month(rows, *columns: str) -> dict[str, float | tuple]:
    values = {
        f"{row.calendar_month_end:%Y-%m}": tuple(row[name] for name in columns)
        for row in rows
    }
    return {
        month: value if len(columns) > 1 else value[0]
        for month, value in sorted(values.items())
    }


def test_fuel_reservation_cost_includes_leap_day(spark, tmp_path):
    terms = {
        "Generic Fuel Price / MMBTU": 3.0,
        "Fuel Adder": 0.5,
        "Generic Fuel Price / MMBTU Annual Escalation": 0.1,
        "MMBTU per MWh": 7_000,
        "Trunk Line FT Volume - MMBTU/Day": 1_000,
        "Trunk Line Reservation $/MMBTU/Day": 0.2,
        "Trunk Line Escalator (%)": 0.5,
        "Lateral FT Volume - MMBTU/Day": 100,
    }
    complete_run = make_plant_run("Gas")
    incomplete_run = make_plant_run("Gas", "incomplete")
    complete_run.inputs("Gas", 340, {**terms, "Lateral Reservation $/MMBTU/Day": 0.1})
    incomplete_run.inputs("Gas", 340, terms)
    rows = facts.opex_fuel_buildup(
        spark, write_runs(tmp_path, [complete_run, incomplete_run])
    ).collect()

    # Generating 2,000 MWh uses 14,000 MMBTU at $3.50, and reservations cost $210 per day. In year 2: $3.85 and $310.
    fuel_costs = collect_by_month(
        [row for row in rows if row.run_id == "plant"], "gas_fuel_monthly_usd"
    )
    assert (fuel_costs["2028-01"], fuel_costs["2028-02"], fuel_costs["2029-02"]) == (
        55_510,
        55_090,
        62_580,
    )
    assert {row.gas_fuel_monthly_usd for row in rows if row.run_id == "incomplete"} == {
        0
    }


def test_abatement_uses_calendar_years_and_escalation_uses_operating_years(
    spark, tmp_path
):
    run = make_plant_run("Solar")
    run.inputs(
        "Solar",
        159,
        {"Average $ / Acre": 600, "Total Acres": 100, "Annual Escalator": 0.02},
    )
    run.inputs(
        "Solar",
        165,
        {"Premium Per Replacement Cost + Revenues": 0.01, "Annual Premium": 24_000},
    )
    abatement = {
        "Abatement Start Year (Accruals)": 2027.5,
        "Abatement Tenor (Years)": 1.4,
    }
    payments = {
        "Annual Abatement Payment": 60_000,
        "Annual AG Value Lost Payment": 1_200,
    }
    run.inputs(
        "Solar",
        170,
        {
            **abatement,
            "Project Basis at SC": 6e6,
            "Total Millage Rate": 0.01,
            **payments,
        },
    )
    rows = facts.opex_site_costs(spark, write_runs(tmp_path, [run])).collect()
    costs = collect_by_month(
        rows,
        "land_lease_monthly_usd",
        "insurance_monthly_usd",
        "property_tax_monthly_usd",
    )
    assert [
        costs[month]
        for month in ("2027-12", "2028-01", "2028-12", "2029-01", "2029-07")
    ] == [
        (5_000, 2_000, 5_000),
        (5_000, 2_000, -100),
        (5_100, 2_020, -100),
        (5_100, 2_020, 5_000),
        (5_202, 2_040.2, 5_000),
    ]


def test_letter_of_credit_is_charged_when_active_at_month_end(spark, tmp_path):
    run = make_plant_run("Solar")
    letters_of_credit = [
        {
            "Start Period": date(2027, 9, 30),
            "End Period": date(2027, 11, 29),
            "LC Amount": 1_200,
        },
        {
            "Start Period": date(2028, 6, 1),
            "End Period": date(2028, 7, 31),
            "LC Amount": 2_400,
            "Escalation": 0.05,
        },
        {"Start Period": date(2027, 9, 30), "LC Amount": 9_999},
    ]
    for i, terms in enumerate(letters_of_credit):
        run.inputs(
            "Solar", 185 + 6 * i, {f"Operating LC {i}": "Bond", **terms}, line=i + 1
        )
    schedule_df = facts.opex_lc_schedule(spark, write_runs(tmp_path, [run]))
    charges = {
        month: usd
        for month, usd in collect_by_month(
            schedule_df.collect(), schedule_df.columns[-1]
        ).items()
        if usd
    }
    assert charges == {"2027-09": 100, "2027-10": 100, "2028-06": 200, "2028-07": 210}


def test_opex_line_item_amounts_for_each_unit(spark, tmp_path):
    # Operating year 1 ends in June 2028, so July is escalated by 10%.
    expected = {
        "$/Yr": (1, 1.1),
        "$/Month": (12, 13.2),
        "$/kW-mo": (120_000, 132_000),
        "$/MWh": (24_000, 26_400),
        "$": (12, 0),
        "per visit": (0, 0),
    }
    run = make_plant_run("Solar")
    term = {"Start Date": date(2028, 6, 15), "End Date": date(2028, 7, 1)}
    for i, unit in enumerate(expected):
        item = {
            "Fixed-term Expense": unit,
            "Year 1 Rate": 12,
            "Unit": unit,
            "Annual Escalation": 0.1,
            **term,
        }
        run.inputs("Solar", 217 + 8 * i, item, line=i + 1)
    rows = facts.opex_line_items(spark, write_runs(tmp_path, [run])).collect()
    for unit, (june, july) in expected.items():
        assert collect_by_month(
            [row for row in rows if row.unit == unit], "amount_usd"
        ) == {"2028-06": june, "2028-07": july}


def test_production_credit_applies_indexation_transfer_price_and_end_date(
    spark, tmp_path
):
    run = make_plant_run("Wind")
    run.input("Wind", 6, "Monetization Switch (ITC=0, PTC=1)", 1)
    rate_terms = {
        "PTC Base Rate": 20,
        "CPI": 0.1,
        "PTC Index Year": 2026,
        "PTC Eligibility": 0.5,
    }
    transfer_terms = {"ITCs or PTCs Transferred": 1, "PTC Transfer Price": 0.9}
    run.inputs(
        "Wind", 50, {**rate_terms, **transfer_terms, "PTC End Date": date(2028, 1, 10)}
    )
    rows = facts.production_credit_monthly(spark, write_runs(tmp_path, [run])).collect()
    first_year = {f"2027-{month:02d}": (22_000, -19_800) for month in range(7, 13)}
    assert collect_by_month(rows, "gross_ptc_usd", "ptc_benefit_usd") == {
        **first_year,
        "2028-01": (24_200, -21_780),
    }


def test_lcoe_sensitivity_for_gas_plant(spark, tmp_path):
    shocks_df = lcoe.lcoe_sensitivity(
        spark, write_runs(tmp_path, [small_facility("example")])
    ).filter("technology = 'Gas'")
    # Capex net of the tax shield is $3,922,491.95 and opex is $125,000, over 120,000 kW-months.
    assert {
        (row.driver, row.change_pct): round(row.shocked_lcoe, 4)
        for row in shocks_df.collect()
    } == {
        ("capex", -10): 30.4604,
        ("capex", 10): 36.9978,
        ("opex", -10): 33.6249,
        ("opex", 10): 33.8333,
        ("output", -10): 37.4768,
        ("output", 10): 30.6628,
    }


def test_scorecard_compares_latest_run_per_type(spark, tmp_path):
    # The facility costs $14,176,786.28 in every run; only the consumption differs.
    current = "current_forecast"
    scenarios = [
        ("budget", 1, 70_000),
        (current, 2, 1e6),
        (current, 3, 140_000),
        ("test", 4, 1e7),
    ]
    runs = [
        small_facility(f"run-{day}", day=day, run_type=run_type)
        for run_type, day, _ in scenarios
    ]
    for run, (*_, mwh) in zip(runs, scenarios):
        run.consumption(mwh)
    scorecard_df = history.scenario_scorecard(spark, write_runs(tmp_path, runs)).filter(
        "technology = 'Facility'"
    )
    assert rows_of(scorecard_df) == [
        (
            "mesa",
            "Facility",
            202.5255,
            101.2628,
            None,
            pytest.approx(0.5, abs=1e-6),
            None,
        )
    ]


def test_annual_results_are_reconciled_by_metric_and_year(spark, tmp_path):
    run = small_facility("example")
    workbook_values = [
        ("Facility", "Capex", 2024, 16.1e6),
        ("Gas", "Opex", 2025, 500_000),
        ("Gas", "Opex", 2030, 0.4),
    ]
    run.tables["raw_lcoe_calcs"] += [
        {
            **run.lineage,
            "technology": technology,
            "metric": metric,
            "year": year,
            "annual_value": value,
        }
        for technology, metric, year, value in workbook_values
    ]
    assert rows_of(
        quality.reconcile_annual_results(spark, write_runs(tmp_path, [run])).drop(
            "run_id"
        )
    ) == [
        ("Facility", "Capex", 2024, 16.1e6, 16e6, True),
        ("Facility", "Capex", 2025, None, 0, True),
        ("Facility", "Capex", 2026, None, 0, True),
        ("Gas", "Opex", 2024, None, 270_000, False),
        ("Gas", "Opex", 2025, 500_000, 540_000, False),
        ("Gas", "Opex", 2026, None, 315_000, False),
        ("Gas", "Opex", 2030, 0.4, None, True),
    ]


def test_forecast_drift_reports_cost_increase_and_schedule_slip(spark, tmp_path):
    november = date(2025, 11, 30)
    february = date(2026, 2, 28)
    before = lineage("before")
    after = lineage("after", day=2)
    lines = [
        make_forecast_line(before, 1, "15.10", {november: 100.0}),
        make_forecast_line(before, 2, "14.10", {november: 7.0}),
        make_forecast_line(after, 1, "15.10", {november: 80.0, february: 45.0}),
    ]
    write_table(tmp_path, "raw_forecast", lines)
    drift_df = forecast.forecast_drift(spark, str(tmp_path))
    assert rows_of(
        drift_df.select(
            "previous_run_id",
            "spend_usd",
            "previous_spend_usd",
            "last_month",
            "slip_months",
        )
    ) == [("before", 0, 7, None, None), ("before", 125, 100, february, 3)]


def test_input_changes_list_added_removed_and_changed_cells(spark, tmp_path):
    before, after = Run("before"), Run("after", day=2)
    before.inputs(
        "Solar", 24, {"Removed": 1, "Same": 2, "Edited": 3, "Cleared": 4, "Blank": None}
    )
    after.inputs(
        "Solar",
        25,
        {"Same": 2, "Edited": 3.5, "Cleared": None, "Blank": None, "Added": 5},
    )
    changes_df = history.input_changes(
        spark, write_runs(tmp_path, [before, after, after])
    )
    assert rows_of(
        changes_df.select("source_row", "change", "previous_value_raw", "value_raw")
    ) == [
        (24, "removed", "1", None),
        (26, "changed", "3", "3.5"),
        (27, "changed", "4", None),
        (29, "added", None, "5"),
    ]
