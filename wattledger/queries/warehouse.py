"""Queries that build the full warehouse or a single layer and report on the tables written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators import lcoe, runs
from wattledger.operators.portfolio import FACT_LINEAGE, Portfolio
from wattledger.operators.quality import count_rows_per_run
from wattledger.plans import model
from wattledger.plans.health import check_health
from wattledger.sources.tables import read_table
from wattledger.sources.warehouse import Warehouse


def pending_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs the next incremental build would process, and whether each was previously started."""
    statuses = runs.get_run_statuses(
        read_table(spark, data_dir, "raw_inputs"),
        read_table(spark, data_dir, "run_log"),
    )
    pending = statuses.filter("status <> 'skipped'")
    return pending.selectExpr(
        "run_id", "first_pushed_at", "status = 'restarted' AS was_started"
    )


def build_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the twenty staging tables and return row counts per run."""
    tables = model.build_staging(
        Portfolio.load(spark, data_dir), Warehouse.fresh(spark)
    )
    return count_rows_per_run(tables, tables["stg_model_controls"].select("run_id"))


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the six silver tables and return row and technology counts per run."""
    portfolio = Portfolio.load(spark, data_dir)
    tables = model.build_silver(portfolio, Warehouse.fresh(spark))
    return count_rows_per_run(
        tables,
        portfolio.runs(),
        ["technology"],
        technology_count="count(DISTINCT technology)",
    )


def process_new_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all unfinished runs into the warehouse and return each run's status."""
    return model.process_new_runs(spark, data_dir, Warehouse.fresh(spark).location).runs


def refresh_latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse for each project's latest run and return its technology and facility LCOE."""
    results = model.refresh_latest_runs(
        spark, data_dir, Warehouse.fresh(spark).location
    )
    return results.selectExpr(
        "project_id", "technology", "run_id", *FACT_LINEAGE, *lcoe.LCOE_COLUMNS
    )


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all runs and return row counts per run and warehouse table."""
    audit = model.build_runs(Portfolio.load(spark, data_dir), Warehouse.fresh(spark))[
        model.AUDIT_TABLE
    ]
    return audit.selectExpr(
        "run_id",
        "table_name",
        "run_label",
        "run_type",
        "layer",
        "row_count",
        "has_data",
    )


def health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all runs, then check warehouse health and that the latest run's label propagated to the fact tables."""
    portfolio = Portfolio.load(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    controls = model.build_runs(portfolio, warehouse)["stg_model_controls"]
    latest_run = runs.get_latest_runs(
        controls.select("run_id", "pushed_at", "run_label"), by=[]
    ).first()
    return check_health(
        spark,
        warehouse.location,
        latest_run.run_label if latest_run else "",
        raw_location=data_dir,
    )
