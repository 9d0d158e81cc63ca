"""Parse cells, pivot them into sheet rows and join monthly values to their period headers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from wattledger.functions.sql import (
    any_of,
    array_literal,
    with_columns,
    is_in,
    literal,
    aggregate_by,
)
from wattledger.functions.text import (
    parse_leading_number,
    parse_strict_number,
    strip_whitespace,
    trim_to_null,
)
from wattledger.operators.partitioning import (
    deduplicate_and_repartition,
    repartition_by_key,
    estimate_tasks_for_cells,
)
from wattledger.operators.workbook.layout import CAPEX_TAB, EXPECTED_TABS, OPEX_TAB

# Index of the first period column in each monthly tab, and the number of header rows.
FIRST_PERIOD_COLUMN = {CAPEX_TAB: 5, OPEX_TAB: 7}
HEADER_ROWS = 3


def plain_value(cell: str) -> str:
    """Return an expression for a cell's untrimmed text, or null if it is empty or exactly ``N/A``."""
    return f"IF({cell} IN ('', 'N/A'), NULL, {cell})"


def input_value(text: str) -> str:
    """Return an expression for a trimmed cell's model input value, or null for ``N/A`` (case-insensitive)."""
    return f"IF({text} IN ('N/A', 'N/a', 'n/A', 'n/a'), NULL, {text})"


DATE_VALUE = "IF(kind = 'date', try_cast(cell_text AS date), NULL)"


def column_number(letters: str) -> int:
    """Convert sheet column letters to a 1-based index: A is 1 and AA is 27."""
    return sum(
        (ord(letter) - ord("A") + 1) * 26**exponent
        for exponent, letter in enumerate(reversed(letters))
    )


def column_letters(number: int) -> str:
    """Convert a 1-based index to sheet column letters."""
    quotient, remainder = divmod(number - 1, 26)
    return (column_letters(quotient) if quotient else "") + chr(ord("A") + remainder)


def normalize(cells: DataFrame) -> DataFrame:
    """Deduplicate cells and parse each into trimmed text, plain value, input value, leading number and date.

    Deduplication runs after the shuffle, where the task count scales with the cell count. Before the shuffle, a
    single task would have to hold every cell of a highly compressed input split.
    """
    cell_keys = ("workbook_id", "tab", "row_num", "col_num")
    repartitioned = repartition_by_key(
        cells.selectExpr(*cell_keys, "kind", "cell_text"),
        "workbook_id",
        estimate_tasks_for_cells(cells),
    )
    deduplicated = with_columns(
        repartitioned.distinct(), trimmed=trim_to_null("cell_text")
    )
    return deduplicated.selectExpr(
        *cell_keys,
        "trimmed",
        f"{plain_value('cell_text')} AS plain_value",
        f"{input_value('trimmed')} AS value_raw",
        f"IF(kind = 'date', NULL, {parse_leading_number('trimmed')}) AS value_num",
        f"{DATE_VALUE} AS value_date",
    )


def sheet_rows(
    cells: DataFrame, tabs: Sequence[str], columns: Iterable[str]
) -> DataFrame:
    """Pivot cells into one row per workbook, tab and ``source_row``, collapsing duplicate cells.

    Each column letter X produces ``cell_X`` (raw), ``text_X`` (trimmed), ``plain_X``, ``number_X`` and
    ``date_X``; Spark prunes the unused columns. ``is_filled`` is true if any cell in the entire sheet row
    contains non-whitespace text.
    """
    columns = sorted(set(columns))
    pivoted = aggregate_by(
        with_columns(cells.filter(is_in("tab", tabs)), source_row="bigint(row_num)"),
        ["workbook_id", "tab", "source_row"],
        is_filled=f"bool_or({strip_whitespace('cell_text')} <> '')",
        **{
            f"cell_{x}": f"max(IF(col_num = {column_number(x)}, cell_text, NULL))"
            for x in columns
        },
        **{
            f"date_{x}": f"max(IF(col_num = {column_number(x)}, {DATE_VALUE}, NULL))"
            for x in columns
        },
    )
    return with_columns(
        pivoted,
        **{f"text_{x}": trim_to_null(f"cell_{x}") for x in columns},
        **{f"plain_{x}": plain_value(f"cell_{x}") for x in columns},
        **{
            f"number_{x}": f"IF(date_{x} IS NULL, {parse_leading_number(f'cell_{x}')}, NULL)"
            for x in columns
        },
    )


def extract_period_headers(
    cells: DataFrame, tabs: Sequence[str] = (CAPEX_TAB, OPEX_TAB)
) -> DataFrame:
    """Extract each period column's key and date from row 1 of each workbook's monthly tabs.

    Date headers become ``period_yyyy_MM_dd`` and other text is slugified. Columns without a header are dropped,
    and duplicate keys resolve to the rightmost column.
    """
    slug = "left(btrim(regexp_replace(lower(cell_text), '[^a-z0-9]+', '_'), '_'), 60)"
    headers = with_columns(
        _filter_period_cells(cells, tabs).filter(
            f"row_num = 1 AND {strip_whitespace('cell_text')} <> ''"
        ),
        period_key=f"IF(kind = 'date', concat('period_', replace(cell_text, '-', '_')), {slug})",
    )
    return aggregate_by(
        headers,
        ["workbook_id", "tab", "period_key"],
        period_date=f"max_by({DATE_VALUE}, col_num)",
        col_num="max(col_num)",
    )


def extract_period_values(
    cells: DataFrame, tabs: Sequence[str] = (CAPEX_TAB, OPEX_TAB)
) -> DataFrame:
    """Extract distinct, non-empty period cells below the headers. ``amount`` is set only for fully numeric text."""
    data_cells = _filter_period_cells(cells, tabs).filter(
        f"row_num > {HEADER_ROWS} AND {plain_value('cell_text')} IS NOT NULL"
    )
    join_keys = ["workbook_id", "tab", "col_num"]
    deduplicated = deduplicate_and_repartition(
        data_cells.select(*join_keys, "row_num", "cell_text"), join_keys
    )
    return deduplicated.join(extract_period_headers(cells, tabs), join_keys).selectExpr(
        "workbook_id",
        "tab",
        "bigint(row_num) AS source_row",
        "period_key",
        "period_date",
        "cell_text AS value_text",
        f"{parse_strict_number(strip_whitespace('cell_text'))} AS amount",
    )


def compute_tab_extents(
    cells: DataFrame, pushes: DataFrame, tabs: Sequence[str] = EXPECTED_TABS
) -> DataFrame:
    """Return each tab's presence, last row and last column per pushed workbook, and whether all tabs are present."""
    keys = ["workbook_id", "tab"]
    extents = aggregate_by(
        cells.filter(is_in("tab", tabs)),
        keys,
        last_row="max(row_num)",
        last_col="max(col_num)",
    )
    expected_tabs = pushes.selectExpr(
        "workbook_id", f"explode({array_literal(tabs)}) AS tab"
    )
    return expected_tabs.join(extents, keys, "left").selectExpr(
        *keys,
        "last_row IS NOT NULL AS is_present",
        "last_row",
        "last_col",
        "bool_and(last_row IS NOT NULL) OVER (PARTITION BY workbook_id) AS is_ready",
    )


def _filter_period_cells(cells: DataFrame, tabs: Sequence[str]) -> DataFrame:
    return cells.filter(
        any_of(
            f"tab = {literal(tab)} AND col_num >= {FIRST_PERIOD_COLUMN[tab]}"
            for tab in tabs
        )
    )
