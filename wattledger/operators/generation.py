"""Energy generation over a plant's lifetime."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattledger.functions.sql import with_columns, is_in
from wattledger.operators import inputs
from wattledger.operators.silver import DEGRADATION_RATE
from wattledger.technologies import GENERATING_TECHNOLOGIES

PARTS = (inputs.TIMELINE, inputs.CAPACITY, inputs.DEGRADATION)

GENERATES = is_in("technology", GENERATING_TECHNOLOGIES)


def with_generation(spans: DataFrame) -> DataFrame:
    """Add monthly generation: first-year output / 12 with annual degradation. Null for non-generating technologies."""
    spans_with_degradation = with_columns(
        spans, degradation_factor=f"pow(1 - {DEGRADATION_RATE}, operating_year_num - 1)"
    )
    return with_columns(
        spans_with_degradation,
        monthly_generation_mwh=f"IF({GENERATES}, y1_generation_mwh / 12 * degradation_factor, NULL)",
    )
