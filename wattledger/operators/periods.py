"""Unpivot sheets with one column per month into rows.

Months come from a sheet's ``periods`` array if present, and otherwise from its ``period_yyyy_MM_dd`` columns.
The data is very sparse, so months are first batched into blocks and only blocks with spend are processed further.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame

from wattledger.functions.sql import union_all
from wattledger.functions.text import parse_strict_number
from wattledger.sources.tables import parse_period_columns

_MONTHS_PER_SLICE = 120
_MONTHS_PER_BLOCK = 24
_HAS_SPEND = "array_max(amounts) <> 0 OR array_min(amounts) <> 0"


def build_spend_blocks(sheet: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Return ``id_columns`` and the parallel arrays ``dates`` and ``amounts`` for each block with spend.

    The first block of each sheet row is always emitted, with null arrays if empty, so that no row is lost.
    """
    dtypes = dict(sheet.dtypes)
    if "periods" in dtypes:
        dated_periods = sheet.selectExpr(
            *id_columns,
            "filter(periods, period -> period.period_date IS NOT NULL) AS dated",
        )
        return dated_periods.selectExpr(
            *id_columns, "dated.period_date AS dates", "dated.amount AS amounts"
        )

    # Reading a very wide sheet in column slices increases parallelism, and all tasks share the same small generated code.
    months = [
        (_as_double(name, dtypes[name]), date)
        for name, date in parse_period_columns(dtypes).items()
    ]
    num_slices = max(1, round(len(months) / _MONTHS_PER_SLICE))
    width = math.ceil(len(months) / num_slices)
    return union_all(
        _pack_month_blocks(
            sheet, id_columns, months[i * width : (i + 1) * width], is_first=i == 0
        )
        for i in range(num_slices)
    )


def explode_spend_blocks(blocks: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Explode ``build_spend_blocks`` output into ``id_columns``, ``period_date`` and ``amount`` per month with spend."""
    months = blocks.selectExpr(
        *id_columns, "inline_outer(arrays_zip(dates, amounts)) AS (period_date, amount)"
    )
    return months.filter("amount <> 0")


def _pack_month_blocks(
    sheet: DataFrame,
    id_columns: Sequence[str],
    months: Sequence[tuple[str, str]],
    is_first: bool,
) -> DataFrame:
    """Pack month columns into blocks. Nested arrays need one projection, whereas ``unpivot`` plans one per month."""
    blocks = list(batched(months, _MONTHS_PER_BLOCK))
    amounts = ", ".join(
        f"array({', '.join(amount for amount, _ in block)})" for block in blocks
    )
    dates = ", ".join(
        f"split('{' '.join(date for _, date in block)}', ' ')" for block in blocks
    )
    return (
        sheet.selectExpr(
            *id_columns, f"CAST(array({amounts}) AS array<array<double>>) AS blocks"
        )
        .selectExpr(*id_columns, "posexplode_outer(blocks) AS (block, amounts)")
        .filter(f"nvl(block, 0) = 0 OR {_HAS_SPEND}" if is_first else _HAS_SPEND)
        .selectExpr(
            *id_columns,
            f"IF({_HAS_SPEND}, try_cast(array({dates}) AS array<array<date>>)[block], NULL) AS dates",
            f"IF({_HAS_SPEND}, amounts, NULL) AS amounts",
        )
    )


def _as_double(column: str, dtype: str) -> str:
    if dtype == "double":
        return column
    return parse_strict_number(column) if dtype == "string" else f"double({column})"
