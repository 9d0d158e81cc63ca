"""Check an example facility against results calculated by hand in decimal arithmetic."""

from __future__ import annotations

from dataclasses import replace

import pytest

from tests.messy import generate_messy_runs
from tests.tables import rows_of, small_facility, write_runs
from wattledger import STANDARD, Portfolio, facility_lcoe
from wattledger.operators import facts
from wattledger.operators.method import Depreciation, FacilityUnit
from wattledger.operators.selection import Selection
from wattledger.sources.tables import InputTables


@pytest.fixture(scope="module")
def portfolio(spark, tmp_path_factory) -> Portfolio:
    return Portfolio.load(
        spark,
        write_runs(tmp_path_factory.mktemp("example"), [small_facility("example")]),
    )


@pytest.fixture(scope="module")
def results(portfolio) -> list:
    return facility_lcoe(portfolio).collect()


def collect_by_year(fact_df, year_col: str, amount_col: str) -> dict[str, list[float]]:
    amounts: dict[str, list[float]] = {}
    for technology, _, value in sorted(
        fact_df.select("technology", year_col, amount_col).distinct().collect()
    ):
        amounts.setdefault(technology, []).append(value)
    return amounts


def test_levelized_costs(results):
    columns = (
        "total_opex_usd",
        "total_itc_usd",
        "total_dep_shield_usd",
        "lcoe_numerator_usd",
        "lcoe_denominator",
    )
    assert {
        row.technology: (*(row[name] for name in columns), row.lcoe_usd_per_unit)
        for row in results
    } == {
        "Solar": (551_822.90, 2_603_475, 831_000.80, 7_117_347.10, 49_720.20, 143.1480),
        "Gas": (125_000, 0, 77_508.05, 4_047_491.95, 120_000, 33.7291),
        "DTC": (50_701.25, 0, 38_754.02, 2_011_947.23, 192_000, 10.4789),
        "Facility": (
            1_727_524.15,
            2_603_475,
            947_262.87,
            14_176_786.28,
            70_000,
            202.5255,
        ),
    }


def test_operation_phase_includes_start_and_end_months(portfolio):
    phases_df = facts.timeline_monthly(portfolio).filter("technology = 'Solar'")
    counts_df = phases_df.selectExpr(
        "count_if(is_development)",
        "count_if(is_construction)",
        "count_if(is_operation)",
    )
    assert tuple(counts_df.first()) == (3, 3, 25)


def test_monthly_opex_escalates_each_operating_year(portfolio):
    assert collect_by_year(
        facts.opex_monthly(portfolio), "operating_year_num", "total_opex_monthly_usd"
    ) == {
        "Solar": [22_000, 22_130, 22_262.90],
        "Gas": [45_000] * 3,
        "DTC": [2_000, 2_050, 2_101.25],
    }


def test_monthly_tax_shield_follows_macrs_schedule(portfolio):
    assert collect_by_year(
        facts.depreciation_monthly(portfolio),
        "macrs_year_num",
        "depreciation_tax_shield_monthly_usd",
    ) == {
        "Solar": [10_065.4167, 56_366.3333, 33_819.8],
        "Gas": [875, 5_184.375, 4_795.5469],
        "DTC": [437.5, 2_592.1875, 2_397.7734],
    }


def test_method_options_can_be_combined(portfolio):
    method = replace(
        STANDARD,
        depreciation=Depreciation.STRAIGHT_LINE,
        facility_unit=FacilityUnit.CAPACITY,
    )
    rows = {row.technology: row for row in facility_lcoe(portfolio, method).collect()}
    assert rows["Gas"].total_dep_shield_usd == 4_000_000 * 0.21 * 25 / 240
    assert (
        rows["Facility"].lcoe_denominator,
        rows["Facility"].lcoe_denominator_unit,
    ) == (192_000, "kW-mo")
    assert rows["Facility"].total_opex_usd == 1_727_524.15


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**20])
def test_selection_is_exact_with_and_without_broadcast(
    spark, tmp_path, max_broadcast_bytes
):
    raw_tables = InputTables(spark, write_runs(tmp_path, map(small_facility, "abcd")))
    selection = Selection(
        spark.sql("SELECT explode(array('a', 'c')) AS run_id"), max_broadcast_bytes
    )
    facility_df = facility_lcoe(Portfolio(raw_tables, only=selection)).filter(
        "technology = 'Facility'"
    )
    assert rows_of(facility_df.select("run_id", "lcoe_usd_per_unit")) == [
        ("a", 202.5255),
        ("c", 202.5255),
    ]


def test_run_results_are_unaffected_by_other_runs_and_duplicate_loads(
    spark, tmp_path, results
):
    raw_dir = write_runs(
        tmp_path, [*generate_messy_runs(5, seed=4), *[small_facility("example")] * 40]
    )
    actual_df = facility_lcoe(Portfolio.load(spark, raw_dir)).filter(
        "run_id = 'example'"
    )
    assert rows_of(actual_df) == sorted(map(tuple, results), key=repr)
