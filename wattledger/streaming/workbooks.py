"""Incrementally update each workbook's LCOE as pushes append to the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wattledger.functions.sql import with_columns, aggregate_by
from wattledger.operators.method import STANDARD, Method
from wattledger.operators.quality import MODEL_TABLES
from wattledger.plans.ingest import compute_lcoe_by_workbook_id
from wattledger.plans.model import enforce_consistent_method
from wattledger.sources.clustering import Clustering
from wattledger.sources.scratch import ScratchFolder
from wattledger.sources.tables import (
    stream_warehouse_tables,
    read_table,
    read_stored_or_empty,
)
from wattledger.sources.warehouse import Warehouse
from wattledger.streaming.batches import create_merge_writer, get_affected_keys

RESULT_TABLE = "live_workbook_lcoe"


def maintain_workbook_lcoe(
    spark: SparkSession,
    push_location: str,
    result_location: str,
    method: Method = STANDARD,
    schedule_location: str | None = None,
) -> DataStreamWriter:
    """Recompute LCOE for each workbook with new rows in any of the four raw tables and replace its stored results.

    Other workbooks are not recomputed. Results include the workbook's ``run_id`` and ``project_id``, and the ID of the
    micro-batch that computed them. ``macrs_schedule`` is read from ``schedule_location`` (default: ``push_location``).
    """
    push_warehouse = Warehouse(spark, push_location)
    result_warehouse = Warehouse(spark, result_location)
    enforce_consistent_method(result_warehouse, method)
    result_table = result_warehouse.table(
        RESULT_TABLE, Clustering(["workbook_id", "technology"]), staged=True
    )

    def merge_batch(batch_df: DataFrame, batch_id: str, scratch: ScratchFolder) -> None:
        affected_workbooks = get_affected_keys(batch_df, "workbook_id", scratch)
        raw = {
            name: affected_workbooks.keep(read_stored_or_empty(push_warehouse, name))
            for name in MODEL_TABLES
        }
        schedule_df = read_table(
            spark, schedule_location or push_location, "macrs_schedule"
        )
        runs_df = aggregate_by(
            raw["raw_inputs"],
            ["workbook_id"],
            run_id="min(run_id)",
            project_id="min(project_id)",
        )
        lcoe_df = compute_lcoe_by_workbook_id(raw, schedule_df, method).join(
            runs_df, "workbook_id"
        )
        result_table.replace_keys(
            affected_workbooks,
            with_columns(lcoe_df, published_in_batch=f"{batch_id}L"),
            batch_id,
        )

    return create_merge_writer(
        stream_warehouse_tables(push_warehouse, MODEL_TABLES), result_table, merge_batch
    )
