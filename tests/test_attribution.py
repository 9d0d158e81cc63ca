"""Tests for attributing the gap between computed and workbook LCOE, using hand-calculated expected values."""

from __future__ import annotations

import pytest

from wattledger.operators.attribution import CAUSES, explain_lcoe_gap

RESULTS_DDL = """
    run_id string, technology string, lcoe_usd_per_unit double, total_capex_usd double, total_opex_usd double,
    total_itc_usd double, total_dep_shield_usd double, lcoe_denominator double
"""
FIGURES_DDL = "run_id string, technology string, lcoe_value double, metric string, lifetime_total double"
# The computed LCOE for every run is (1000 + 500 - 300 - 200) / 100 = 10.
COMPUTED_RESULTS = (10.0, 1000.0, 500.0, 300.0, 200.0, 100.0)
MATCHING_TOTALS = {
    "Capex": 1000.0,
    "Opex_ex_Fuel": 500.0,
    "Credit_Monetization": -300.0,
    "Depreciation": -200.0,
}

# run_id -> (workbook LCOE, workbook total overrides, expected non-zero effects, expected main cause)
CASES = {
    "equal": (10.0, {"Fuel_Opex": 9000.0}, {}, None),
    "within tolerance": (10.005, {"Capex": 1000.5}, {"capex": -0.005}, None),
    "cheaper": (
        8.5,
        {"Capex": 800.0, "Opex_ex_Fuel": 550.0},
        {"capex": 2, "opex": -0.5},
        "capex",
    ),
    "tied": (
        12.0,
        {"Opex_ex_Fuel": 600.0, "Depreciation": -100.0},
        {"opex": -1, "depreciation": -1},
        "opex",
    ),
    "no credit": (13.0, {"Credit_Monetization": None}, {"credit": -3}, "credit"),
    "larger": (
        5.5,
        {"Capacity": 200.0, "Capex": 1100.0},
        {"capex": -0.5, "denominator": 5},
        "denominator",
    ),
    "typed over": (7.0, {}, {"unexplained": 3}, "unexplained"),
}


def collect_attributions(
    spark, workbooks: dict[str, tuple], computed: tuple = COMPUTED_RESULTS
) -> dict:
    result_rows = [
        (run_id, "Gas", *computed) for run_id in (*workbooks, "never stated")
    ]
    workbook_rows = [
        (run_id, "Gas", lcoe, metric, total)
        for run_id, (lcoe, overrides, *_) in workbooks.items()
        for metric, total in {**MATCHING_TOTALS, "Capacity": 100.0, **overrides}.items()
    ]
    # Duplicate the rows because the source repeats each total on every yearly row.
    attribution_df = explain_lcoe_gap(
        spark.createDataFrame(result_rows, RESULTS_DDL),
        spark.createDataFrame(workbook_rows * 3, FIGURES_DDL),
    )
    return {row.run_id: row for row in attribution_df.collect()}


def test_decomposes_lcoe_gap_by_cause(spark):
    rows = collect_attributions(spark, CASES)
    assert rows.keys() == CASES.keys()
    for run_id, (_, _, effects, main_cause) in CASES.items():
        actual = {cause: rows[run_id][f"{cause}_effect"] for cause in CAUSES}
        assert actual == pytest.approx(dict.fromkeys(CAUSES, 0) | effects, abs=1e-9)
        assert (rows[run_id].gap, rows[run_id].main_cause) == (
            pytest.approx(sum(effects.values())),
            main_cause,
        )


@pytest.mark.parametrize(
    ("stated", "computed"), [(0.0, 100.0), (None, 100.0), (100.0, 0.0)]
)
def test_attribution_is_null_when_a_denominator_is_zero_or_null(
    spark, stated, computed
):
    (row,) = collect_attributions(
        spark, {"run": (7.0, {"Capacity": stated})}, (*COMPUTED_RESULTS[:-1], computed)
    ).values()
    assert row.gap == 3 and {
        row.main_cause,
        *(row[f"{cause}_effect"] for cause in CAUSES),
    } == {None}
