"""Incrementally update LCOE results from streaming input rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wattledger.operators.lcoe import facility_lcoe
from wattledger.operators.method import STANDARD, Method
from wattledger.operators.portfolio import Portfolio
from wattledger.plans.model import enforce_consistent_method
from wattledger.sources.scratch import ScratchFolder
from wattledger.sources.tables import StreamSource, InputTables
from wattledger.sources.warehouse import Warehouse
from wattledger.streaming.batches import create_merge_writer, get_affected_keys
from wattledger.technologies import PLANT_KEYS

RESULT_TABLE = "live_lcoe"
RECEIVED_INPUTS_TABLE = "live_lcoe_inputs"

_MODEL_COLUMNS = [
    *PLANT_KEYS,
    "section",
    "source_row",
    "input_name",
    "line_item_num",
    "value_raw",
    "value_num",
    "value_date",
]


def maintain_lcoe(
    raw_inputs: StreamSource,
    warehouse: Warehouse,
    raw_location: str,
    method: Method = STANDARD,
) -> DataStreamWriter:
    """Recompute each run in a micro-batch from all its input rows received so far and replace its stored results.

    The other raw tables are reread from ``raw_location`` for each micro-batch. If late-arriving rows leave a
    run without a timeline, its results are deleted.
    """
    enforce_consistent_method(warehouse, method)
    result_table = warehouse.table(RESULT_TABLE)
    inputs_table = warehouse.table(RECEIVED_INPUTS_TABLE)

    def merge_batch(batch_df: DataFrame, batch_id: str, scratch: ScratchFolder) -> None:
        if inputs_table.version().batch != batch_id:
            inputs_table.append(batch_df, batch_id)
        affected_runs = get_affected_keys(batch_df, "run_id", scratch)
        raw = InputTables(warehouse.spark, raw_location, raw_inputs=inputs_table.read())
        result_table.replace_keys(
            affected_runs,
            facility_lcoe(Portfolio(raw, only=affected_runs), method),
            batch_id,
        )

    return create_merge_writer(
        raw_inputs.select(*_MODEL_COLUMNS), result_table, merge_batch, inputs_table
    )
