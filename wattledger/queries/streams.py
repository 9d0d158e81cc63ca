"""Queries that run a streaming job over a table and return the result once all available data is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators.lcoe import LCOE_COLUMNS
from wattledger.sources.tables import stream_table
from wattledger.sources.warehouse import Warehouse
from wattledger.streaming import drain, forecast, lcoe, runs, snapshots
from wattledger.technologies import PLANT_KEYS


def stream_snapshot_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed JSON lines as a stream and return valid and invalid record counts per file."""
    warehouse = Warehouse.fresh(spark)
    drain(
        snapshots.load_landed_lines(
            stream_table(spark, data_dir, "landed_lines"), warehouse, "raw_opex"
        )
    )
    return warehouse.read(snapshots.get_file_counts_table_name("raw_opex"))


def stream_lcoe_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update LCOE from streamed inputs, recomputing runs with late-arriving rows."""
    warehouse = Warehouse.fresh(spark)
    drain(
        lcoe.maintain_lcoe(
            stream_table(spark, data_dir, "raw_inputs"), warehouse, data_dir
        )
    )
    return warehouse.read(lcoe.RESULT_TABLE).selectExpr(*PLANT_KEYS, *LCOE_COLUMNS)


def stream_forecast_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the forecast category rollup as forecast rows arrive."""
    warehouse = Warehouse.fresh(spark)
    drain(
        forecast.maintain_forecast_rollup(
            stream_table(spark, data_dir, "raw_forecast"), warehouse
        )
    )
    return warehouse.read(forecast.RESULT_TABLE)


def stream_latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest run per project and run type, handling out-of-order pushes."""
    warehouse = Warehouse.fresh(spark)
    drain(
        runs.maintain_latest_runs(
            stream_table(spark, data_dir, "raw_inputs"), warehouse
        )
    )
    return warehouse.read(runs.RESULT_TABLE)
