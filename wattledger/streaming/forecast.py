"""Incrementally update the forecast category rollup from streaming budget lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wattledger.functions.sql import aggregate_by
from wattledger.operators import forecast
from wattledger.sources.scratch import ScratchFolder
from wattledger.sources.tables import StreamSource
from wattledger.sources.warehouse import Warehouse
from wattledger.streaming.batches import (
    create_merge_writer,
    get_affected_keys,
    union_with_stored,
)
from wattledger.technologies import PLANT_KEYS

RESULT_TABLE = "live_forecast_rollup"

_GROUP_KEYS = [*PLANT_KEYS, "forecast_date", "major_category"]


def maintain_forecast_rollup(
    raw_forecast: StreamSource, warehouse: Warehouse
) -> DataStreamWriter:
    """Add each micro-batch's spend and line counts to the stored aggregates of the affected runs."""
    result_table = warehouse.table(RESULT_TABLE)

    def merge_batch(batch_df: DataFrame, batch_id: str, scratch: ScratchFolder) -> None:
        lines_df = forecast.with_category(forecast.unpivot_forecast(batch_df))
        batch_totals_df = scratch.keep(
            aggregate_by(
                lines_df,
                _GROUP_KEYS,
                monthly_spend_usd="sum(monthly_spend_usd)",
                source_line_count="count(*)",
            )
        )
        affected_runs = get_affected_keys(batch_totals_df, "run_id", scratch)
        totals_df = aggregate_by(
            union_with_stored(batch_totals_df, result_table, affected_runs),
            _GROUP_KEYS,
            monthly_spend_usd="sum(monthly_spend_usd)",
            source_line_count="sum(source_line_count)",
        )
        result_table.replace_keys(affected_runs, totals_df, batch_id)

    return create_merge_writer(raw_forecast, result_table, merge_batch)
