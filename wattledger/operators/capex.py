"""Capital spend from the workbook's capex tab."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattledger.functions.numbers import round_to_cents
from wattledger.functions.sql import with_columns, let, aggregate_by
from wattledger.functions.text import parse_strict_number
from wattledger.operators.periods import build_spend_blocks
from wattledger.technologies import PLANT_KEYS

_IS_COMPONENT = f"""
    row_type = 'forecast' AND technology IS NOT NULL AND dollar_per_unit IS NOT NULL
    AND {parse_strict_number("total_usd")} > 0 AND {parse_strict_number("row_label")} IS NULL
"""


def select_component_lines(raw_capex: DataFrame) -> DataFrame:
    """Return the first sheet row for each cost component.

    The tab repeats its components in a lower block, so rows are deduplicated by plant and label. Rows without a
    unit cost or a positive total, and rows with a numeric label, are not components.
    """
    first_lines = aggregate_by(
        raw_capex.filter(_IS_COMPONENT),
        [*PLANT_KEYS, "row_label"],
        line="min(struct(source_row, dollar_per_unit, total_usd))",
    )
    return first_lines.selectExpr(
        *PLANT_KEYS,
        "row_label",
        "line.source_row",
        "line.dollar_per_unit",
        "double(line.total_usd) AS total_usd",
    )


def monthly_spend(raw_capex: DataFrame) -> DataFrame:
    """Sum spend per plant and month over the rows of ``select_component_lines``, even outside the project's timeline.

    Empty months are dropped before any shuffle, so the work scales with the non-empty cells, not the sheet's width.
    Blocks are collected, deduplicated and summed one plant at a time, so no task holds all its plants' cells in memory.
    """
    lines = raw_capex.filter(f"{_IS_COMPONENT} AND source_row IS NOT NULL")
    plants = aggregate_by(
        build_spend_blocks(lines, [*PLANT_KEYS, "row_label", "source_row"]),
        PLANT_KEYS,
        blocks="sort_array(collect_set(struct(row_label, source_row, dates, amounts)))",
    )
    months = plants.selectExpr(
        *PLANT_KEYS,
        f"explode({_group_by_month_expr(_first_row_cells_expr('blocks'))}) AS spend",
    )
    return with_columns(
        months, total="aggregate(spend.amount, 0D, (total, amount) -> total + amount)"
    ).selectExpr(
        *PLANT_KEYS,
        "spend[0].month AS calendar_month_end",
        f"{round_to_cents('total')} AS monthly_capex_usd",
        "bigint(size(array_compact(array_distinct(spend.label)))) AS component_count",
    )


def _first_row_cells_expr(blocks: str) -> str:
    """Build SQL for the ``month``, ``label`` and ``amount`` of the non-zero cells in each label's first row.

    ``blocks`` must be sorted by label and source row.
    """
    first_row = (
        f"{blocks}[array_position(labels, array(block.row_label)) - 1].source_row"
    )
    first_row_blocks = let(
        f"filter({blocks}, block -> block.amounts IS NOT NULL AND block.source_row = {first_row})",
        labels=f"transform({blocks}, block -> array(block.row_label))",
    )
    cell = "IF(usd <> 0, struct(last_day(day) AS month, block.row_label AS label, usd AS amount), NULL)"
    cells = f"array_compact(zip_with(block.dates, block.amounts, (day, usd) -> {cell}))"
    return f"flatten(transform({first_row_blocks}, block -> {cells}))"


def _group_by_month_expr(cells: str) -> str:
    """Build SQL that groups the cells into one array per ``month``."""
    starts_new_month = "at = 0 OR NOT cells[at].month <=> cells[at - 1].month"
    return let(
        "transform(starts, (start, n) -> slice(cells, start + 1, coalesce(get(starts, n + 1), size(cells)) - start))",
        cells=f"sort_array({cells})",
        starts=f"filter(transform(cells, (cell, at) -> at), at -> {starts_new_month})",
    )
