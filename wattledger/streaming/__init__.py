"""Structured Streaming jobs that incrementally update warehouse tables.

Each job reads a ``StreamSource`` and returns a writer, so the caller chooses the trigger; ``drain`` processes all
available data and stops. Rows may arrive out of order and arbitrarily late, so watermarks cannot safely evict state.
State is therefore kept in the warehouse tables, and each micro-batch upserts only the affected keys.
"""

from wattledger.streaming.batches import drain
from wattledger.streaming.forecast import maintain_forecast_rollup
from wattledger.streaming.lcoe import maintain_lcoe
from wattledger.streaming.runs import maintain_latest_runs
from wattledger.streaming.snapshots import load_landed_lines
from wattledger.streaming.workbooks import maintain_workbook_lcoe

__all__ = [
    "drain",
    "load_landed_lines",
    "maintain_forecast_rollup",
    "maintain_latest_runs",
    "maintain_lcoe",
    "maintain_workbook_lcoe",
]
