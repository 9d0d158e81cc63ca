"""Maintain the latest run per project and run type from pushes that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wattledger.operators.runs import get_latest_runs
from wattledger.sources.clustering import Clustering
from wattledger.sources.scratch import ScratchFolder
from wattledger.sources.tables import StreamSource
from wattledger.sources.warehouse import Warehouse
from wattledger.streaming.batches import (
    create_merge_writer,
    get_affected_keys,
    union_with_stored,
)

RESULT_TABLE = "live_latest_runs"

_SCENARIO_KEYS = ["project_id", "run_type"]
_RESULT_COLUMNS = [*_SCENARIO_KEYS, "run_id", "run_label", "pushed_by", "pushed_at"]


def maintain_latest_runs(
    raw_inputs: StreamSource, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert each micro-batch's latest runs. A late-arriving older run never overwrites a newer one."""
    result_table = warehouse.table(RESULT_TABLE, Clustering(_SCENARIO_KEYS))

    def merge_batch(batch_df: DataFrame, batch_id: str, scratch: ScratchFolder) -> None:
        candidates_df = scratch.keep(
            get_latest_runs(batch_df.distinct(), _SCENARIO_KEYS)
        )
        affected_projects = get_affected_keys(candidates_df, "project_id", scratch)
        latest_df = get_latest_runs(
            union_with_stored(candidates_df, result_table, affected_projects),
            _SCENARIO_KEYS,
        )
        result_table.replace_keys(
            affected_projects, latest_df.select(*_RESULT_COLUMNS), batch_id
        )

    return create_merge_writer(
        raw_inputs.select(*_RESULT_COLUMNS), result_table, merge_batch
    )
