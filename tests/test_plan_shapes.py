"""Test the physical plan properties that determine whether queries scale to large tables."""

from __future__ import annotations

import re

import pytest

from wattledger import Portfolio, facility_lcoe
from wattledger.operators import facts
from wattledger.queries.catalog import all_queries

LAZY_QUERIES = (
    "check_tabs",
    "sign_off_coverage",
    "project_inputs",
    "opex_monthly_from_rates",
    "annual_cost_statement",
    "forecast_drift",
    "portfolio_liquidity",
    "check_workbook_lcoe",
    "lcoe_run_changes",
    "input_changes",
    "snapshot_fingerprints",
    "last_push",
    "check_run_inputs",
)


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan with automatic broadcast joins disabled."""

    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    yield get_physical_plan
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def get_shuffle_keys(plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    ]


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_has_no_single_partition_python_udf_or_nested_loop_join(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(all_queries()[name](spark, sample_dir))
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop|EvalPython", plan)


def test_lcoe_shuffles_only_by_plant_or_run_and_broadcasts_only_the_schedule(
    spark, sample_dir, plan_of
):
    plan = plan_of(facility_lcoe(Portfolio.load(spark, sample_dir)))
    assert all(
        keys in (["run_id"], ["run_id", "technology"])
        for keys in get_shuffle_keys(plan)
    )
    # Each scan needs one shuffle to aggregate by plant or run. The other three shuffle only plant-level rows.
    assert len(get_shuffle_keys(plan)) == 6 + 3
    assert plan.count("BroadcastExchange") == 1


@pytest.mark.parametrize(
    "fact", [facts.timeline_monthly, facts.opex_monthly, facts.depreciation_monthly]
)
def test_monthly_rows_are_never_shuffled(spark, sample_dir, plan_of, fact):
    plan = plan_of(fact(Portfolio.load(spark, sample_dir, lineage=["run_label"])))
    assert plan.index("Generate explode(sequence(") < plan.index("Exchange")


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    (scan,) = re.findall(
        "FileScan.*", plan_of(facts.timeline_monthly(Portfolio.load(spark, sample_dir)))
    )
    assert "EqualTo(section,Dates)" in scan
    assert scan.endswith(
        "struct<run_id:string,section:string,input_name:string,technology:string,value_date:date>"
    )
