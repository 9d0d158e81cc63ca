"""Queries that compare runs within a project and across the portfolio."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators import families, history, lcoe
from wattledger.operators.portfolio import Portfolio
from wattledger.operators.runs import link_consecutive_runs
from wattledger.operators.selection import Selection
from wattledger.sources.scratch import ScratchFolder
from wattledger.sources.tables import InputTables, read_table


def scenario_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each project's budget, current and proposed LCOE."""
    raw = InputTables(spark, data_dir)
    scenario_runs = ScratchFolder(spark).keep(
        history.get_latest_scenario_runs(raw["raw_inputs"])
    )
    portfolio = Portfolio(raw, only=Selection(scenario_runs.select("run_id")))
    return history.build_scenario_scorecard(
        lcoe.facility_lcoe(portfolio), scenario_runs
    )


def lcoe_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute LCOE changes between consecutive pushes of a project and identify the cost that changed most."""
    portfolio = Portfolio.load(spark, data_dir)
    return history.compute_lcoe_changes(
        lcoe.facility_lcoe(portfolio),
        link_consecutive_runs(portfolio.raw["raw_inputs"]),
    )


def input_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the input cells that changed between consecutive pushes of a project."""
    return history.input_changes(read_table(spark, data_dir, "raw_inputs"))


def snapshot_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a content hash of each run's inputs to detect pushes with no changes."""
    return history.snapshot_fingerprints(
        read_table(spark, data_dir, "raw_inputs"), ScratchFolder(spark)
    )


def scenario_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each project's runs into families: connected components linked by single-row edits."""
    return families.find_scenario_families(
        read_table(spark, data_dir, "raw_inputs"), ScratchFolder(spark)
    )


def input_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute portfolio-wide percentiles for every numeric input."""
    return history.compute_input_benchmarks(read_table(spark, data_dir, "raw_inputs"))
