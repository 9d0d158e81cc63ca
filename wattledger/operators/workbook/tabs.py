"""Record extractors for each tab type. All outputs include ``workbook_id``, ``source_tab`` and ``source_row``.

SQL expressions reference sheet columns by letter, as returned by ``cells.sheet_rows``.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from wattledger.functions.sql import (
    array_literal,
    with_columns,
    forward_fill,
    case_when,
    literal,
    aggregate_by,
)
from wattledger.functions.text import (
    WHITE_SPACE,
    parse_leading_number,
    strip_whitespace,
    trim_to_null,
)
from wattledger.operators.workbook.cells import (
    HEADER_ROWS,
    column_letters,
    column_number,
    input_value,
    extract_period_values,
    sheet_rows,
)
from wattledger.operators.workbook.layout import (
    ANNUAL_RESULTS_TAB,
    CAPEX_TAB,
    INPUTS_TAB,
    OPEX_TAB,
    PRO_FORMA_TABS,
    SIGN_OFF_TAB,
    SUMMARY_TAB,
    Layout,
)
from wattledger.technologies import TECHNOLOGIES

# Fixed positions in the workbook template. Ranges are inclusive.
TECHNOLOGY_COLUMNS = dict(zip(TECHNOLOGIES, "EFGHI"))
LCOE_COLUMN = 3
LIFETIME_COLUMN = 4
YEAR_HEADER_ROW = 5
YEAR_COLUMNS = (7, 52)
PRO_FORMA_ROWS = (3, 13)
SCORECARD_ROWS = (2, 14)
SCORECARD_SECTION = "RLR_Table"
BLOCK_COLUMNS = "BCDEFGHIJKLMNO"
BLOCK_WITHOUT_NAME_FIELD = "Capex_Detail"

_ADDRESS_COLUMNS = ("workbook_id", "tab AS source_tab", "source_row")
_SPACE = f"[{WHITE_SPACE}]"


def input_records(cells: DataFrame, layout: Layout) -> DataFrame:
    """Unpivot each labelled row of the inputs tab into five records, one per technology, including blank values.

    Rows whose owner cell starts with KILL are flagged for removal but not dropped.
    """
    rows = _classify_rows(cells, layout, INPUTS_TAB, "ABCDEFGHI")
    rows = rows.filter(
        f"text_D IS NOT NULL AND {layout.lookup(INPUTS_TAB, 'skip')} IS NULL"
    )
    kill_owner_expr = trim_to_null(
        f"regexp_replace(text_A, r'(?i)^KILL{_SPACE}*[-–]?', '')"
    )
    stack_args = ", ".join(
        f"'{name}', {input_value(f'text_{col}')}, number_{col}, date_{col}"
        for name, col in TECHNOLOGY_COLUMNS.items()
    )
    labelled_df = with_columns(
        with_columns(rows, is_kill="nvl(text_A RLIKE '(?i)^KILL', false)"),
        section=f"nvl({layout.lookup(INPUTS_TAB, 'section')}, 'Unknown')",
        data_owner=f"IF(is_kill, nvl({kill_owner_expr}, 'KILL'), text_A)",
        row_type="IF(is_kill, 'kill', nvl(rule_type, 'input'))",
    )
    return labelled_df.selectExpr(
        *_ADDRESS_COLUMNS,
        "section",
        "text_D AS input_name",
        "data_owner",
        "text_B AS notes",
        "is_kill",
        "row_type",
        "number_C AS line_item_num",
        f"stack({len(TECHNOLOGY_COLUMNS)}, {stack_args}) AS (technology, value_raw, value_num, value_date)",
    )


def capex_records(cells: DataFrame, layout: Layout) -> DataFrame:
    """Extract one classified record per non-empty row of the capex tab, with monthly values in ``periods``."""
    return _extract_monthly_rows(cells, layout, CAPEX_TAB, "ABCD").selectExpr(
        *_ADDRESS_COLUMNS,
        "technology",
        "nvl(rule_type, IF(text_B IS NOT NULL AND cell_D <> '', 'forecast', 'header')) AS row_type",
        "text_B AS row_label",
        "text_A AS row_category",
        "double(NULL) AS adder_value",
        "plain_C AS dollar_per_unit",
        "plain_D AS total_usd",
        "periods",
    )


def opex_records(cells: DataFrame, layout: Layout) -> DataFrame:
    """Extract one classified record per non-empty row of the opex tab, with monthly values in ``periods``."""
    row_type_expr = case_when(
        [
            ("rule_type <> 'calculated'", "rule_type"),
            ("number_B IS NOT NULL AND text_C IS NOT NULL", "'line_item'"),
            ("rule_type IS NOT NULL", "rule_type"),
            (
                "text_C IS NOT NULL AND (cell_E <> '' OR cell_F <> '')",
                "'schedule_input'",
            ),
        ],
        otherwise="'other'",
    )
    return _extract_monthly_rows(cells, layout, OPEX_TAB, "BCDEF").selectExpr(
        *_ADDRESS_COLUMNS,
        "technology",
        f"{row_type_expr} AS row_type",
        "text_C AS row_label",
        "IF(number_B IS NULL, text_B, NULL) AS unit_label",
        "number_B AS line_item_num",
        "plain_D AS flag_value",
        "plain_E AS pre_cod_value",
        "plain_F AS total_value",
        "periods",
    )


def annual_result_records(cells: DataFrame, layout: Layout) -> DataFrame:
    """Extract the workbook's precomputed results, one record per metric row and year column, including blank cells.

    Each record includes the LCOE from column C of its technology's first row and the lifetime total from column D.
    """
    metrics = _get_metric_rows(layout)
    metric_rows = [metric.source_row for metric in metrics]
    sheet_df = cells.filter(f"tab = {literal(ANNUAL_RESULTS_TAB)} AND kind <> 'date'")
    parsed_df = with_columns(sheet_df, number=parse_leading_number("cell_text"))

    year_expr = f"nullif(try_cast(regexp_substr({strip_whitespace('cell_text')}, '^[+-]?[0-9]+') AS bigint), 0)"
    annual_df = aggregate_by(
        parsed_df.filter(
            f"col_num >= {YEAR_COLUMNS[0]} AND col_num <= {YEAR_COLUMNS[1]}"
        ),
        ["workbook_id", "tab", "col_num"],
        year=f"max(IF(row_num = {YEAR_HEADER_ROW}, {year_expr}, NULL))",
        annual=_collect_numbers_expr(metric_rows),
    )
    summary_df = aggregate_by(
        parsed_df.filter(f"col_num IN ({LCOE_COLUMN}, {LIFETIME_COLUMN})"),
        ["workbook_id"],
        headline=_collect_numbers_expr(
            [metric.lcoe_row for metric in metrics], f"col_num = {LCOE_COLUMN}"
        ),
        lifetime=_collect_numbers_expr(metric_rows, f"col_num = {LIFETIME_COLUMN}"),
    )
    joined_df = annual_df.filter("year IS NOT NULL").join(
        summary_df, "workbook_id", "left"
    )
    return joined_df.selectExpr(
        "*", f"posexplode({array_literal(metric_rows)}) AS (position, row_num)"
    ).selectExpr(
        "workbook_id",
        "tab AS source_tab",
        "bigint(row_num) AS source_row",
        "bigint(col_num) AS source_col",
        f"string({array_literal(metric.technology for metric in metrics)}[position]) AS technology",
        f"string({array_literal(metric.name for metric in metrics)}[position]) AS metric",
        "headline[position] AS lcoe_value",
        "lifetime[position] AS lifetime_total",
        "year",
        "annual[position] AS annual_value",
    )


def pro_forma_records(cells: DataFrame, layout: Layout) -> DataFrame:
    """Extract the labelled summary metrics at the top of the four pro forma tabs, with a snake_case key per label."""
    summary_cells = cells.filter(
        f"row_num >= {PRO_FORMA_ROWS[0]} AND row_num <= {PRO_FORMA_ROWS[1]}"
    )
    rows = with_columns(
        sheet_rows(summary_cells, PRO_FORMA_TABS, "DE").filter("text_D IS NOT NULL"),
        is_ctg="text_D RLIKE '(?i)^CTG'",
    )
    clean_label_expr = strip_whitespace(
        rf"regexp_replace(text_D, r'(?i)^CTG{_SPACE}+|{_SPACE}*\([^)]*\){_SPACE}*', '')"
    )
    key_expr = f"regexp_replace(regexp_replace(lower({clean_label_expr}), r'{_SPACE}+', '_'), '[^a-z0-9_]', '')"
    return rows.selectExpr(
        *_ADDRESS_COLUMNS,
        "substring_index(tab, '_', 1) AS technology",
        "text_D AS metric_label",
        f"concat(IF(is_ctg, 'ctg_', ''), {key_expr}) AS metric_key",
        "is_ctg",
        "number_E AS value",
    )


def scorecard_records(cells: DataFrame, layout: Layout) -> DataFrame:
    """Extract the fixed scorecard rows, including blank ones, for every workbook with a summary tab."""
    workbooks_df = (
        cells.filter(f"tab = {literal(SUMMARY_TAB)}")
        .select("workbook_id", "tab")
        .distinct()
    )
    expected_df = workbooks_df.selectExpr(
        "*",
        f"explode(sequence({SCORECARD_ROWS[0]}L, {SCORECARD_ROWS[1]}L)) AS source_row",
    )
    actual_df = sheet_rows(
        cells.filter(f"row_num <= {SCORECARD_ROWS[1]}"), [SUMMARY_TAB], "DEF"
    )
    return expected_df.join(
        actual_df, ["workbook_id", "tab", "source_row"], "left"
    ).selectExpr(
        *_ADDRESS_COLUMNS,
        f"{literal(SCORECARD_SECTION)} AS section",
        f"string({layout.lookup(SUMMARY_TAB, 'category')}) AS category",
        f"string({layout.lookup(SUMMARY_TAB, 'metric')}) AS metric",
        "plain_D AS budget",
        "plain_E AS current_forecast",
        "plain_F AS proposed_forecast",
    )


def summary_block_records(cells: DataFrame, layout: Layout) -> DataFrame:
    """Unpivot the summary tab's capex and liquidity blocks into one record per named row and header.

    Blank headers default to ``col_<number>``. For duplicate headers, only the rightmost column is kept.
    """
    texts_expr, values_expr = (
        f"array({', '.join(f'{prefix}_{col}' for col in BLOCK_COLUMNS)})"
        for prefix in ("text", "plain")
    )
    rows = with_columns(
        sheet_rows(cells, [SUMMARY_TAB], BLOCK_COLUMNS),
        section=f"string({layout.lookup(SUMMARY_TAB, 'block')})",
        is_header=f"source_row = {layout.lookup(SUMMARY_TAB, 'block', 'first_row')}",
        row_values=values_expr,
    ).filter("section IS NOT NULL")
    with_headers_df = with_columns(
        rows,
        headers=f"max(IF(is_header, {texts_expr}, NULL)) OVER (PARTITION BY workbook_id, section)",
    )

    field_names_sql = ", ".join(
        f"nvl(headers[{position}], 'col_{column_number(col)}')"
        for position, col in enumerate(BLOCK_COLUMNS)
    )
    data_rows = with_columns(
        with_headers_df.filter("NOT is_header AND plain_B IS NOT NULL"),
        fields=f"array({field_names_sql})",
    )
    is_field = f"(position > 0 OR section <> {literal(BLOCK_WITHOUT_NAME_FIELD)})"
    is_rightmost = (
        "NOT array_contains(slice(fields, position + 2, size(fields)), field)"
    )
    exploded_df = data_rows.selectExpr(
        "*", "posexplode(fields) AS (position, field)"
    ).filter(f"{is_field} AND {is_rightmost}")
    return exploded_df.selectExpr(
        *_ADDRESS_COLUMNS,
        "section",
        "plain_B AS tech",
        "field",
        "row_values[position] AS value",
    )


def sign_off_records(cells: DataFrame, layout: Layout) -> DataFrame:
    """Extract input owners and approvals from the sign-off tab, forward-filling group headings onto each entry."""
    rows = with_columns(
        _classify_rows(cells, layout, SIGN_OFF_TAB, "BCDEFGHIJ"),
        is_heading="rule_type <=> 'group' AND plain_D IS NULL",
    )
    with_headings_df = with_columns(
        rows,
        heading=forward_fill(
            "IF(is_heading, text_C, NULL)", ["workbook_id"], "source_row"
        ),
    )
    entries_df = with_headings_df.filter(
        "NOT is_heading AND text_C IS NOT NULL AND nvl(plain_B, plain_D) IS NOT NULL"
    )
    detail_columns = (
        "project",
        "case_name",
        "date_of_input",
        "source_file",
        "department",
        "owner",
        "sign_off",
    )
    return entries_df.selectExpr(
        *_ADDRESS_COLUMNS,
        "nvl(heading, 'General') AS section_group",
        "plain_B AS input_id",
        "text_C AS input_name",
        *[f"plain_{col} AS {name}" for col, name in zip("DEFGHIJ", detail_columns)],
    )


class _Metric(NamedTuple):
    source_row: int
    name: str
    technology: str | None
    lcoe_row: int | None


def _get_metric_rows(layout: Layout) -> list[_Metric]:
    """Return the metric rows of the annual results tab, each with the technology of its enclosing block."""
    metrics = []
    for row_range in layout.ranges(ANNUAL_RESULTS_TAB, "metric"):
        for row in range(row_range.first_row, row_range.last_row + 1):
            block = layout.range_holding(ANNUAL_RESULTS_TAB, "technology", row)
            technology, lcoe_row = (
                (block.range_name, block.first_row) if block else (None, None)
            )
            metrics.append(_Metric(row, row_range.range_name, technology, lcoe_row))
    return metrics


def _collect_numbers_expr(rows: Sequence[int | None], condition: str = "true") -> str:
    """Build an aggregate expression that collects ``number`` from each of the given sheet rows into an array."""
    elements_sql = ", ".join(
        f"max(IF(row_num = {literal(row)} AND {condition}, number, NULL))"
        for row in rows
    )
    return f"CAST(array({elements_sql}) AS array<double>)"


def _classify_rows(
    cells: DataFrame, layout: Layout, tab: str, columns: str
) -> DataFrame:
    """Return the tab's rows with a ``rule_type`` column derived from the layout's label rules."""
    rows = sheet_rows(
        cells, [tab], [*columns, *map(column_letters, layout.rule_columns(tab))]
    )
    return with_columns(
        rows,
        rule_type=f"string({layout.row_type(tab, lambda col_num: f'text_{column_letters(col_num)}')})",
    )


def _extract_monthly_rows(
    cells: DataFrame, layout: Layout, tab: str, columns: str
) -> DataFrame:
    """Extract the non-empty rows below a monthly tab's headers. ``periods`` has at most one entry per sheet column."""
    periods_df = aggregate_by(
        extract_period_values(cells, [tab]),
        ["workbook_id", "source_row"],
        periods="sort_array(collect_set(struct(period_key, period_date, value_text, amount)))",
    )
    rows = _classify_rows(
        cells.filter(f"row_num > {HEADER_ROWS}"), layout, tab, columns
    ).filter("is_filled")
    return with_columns(
        rows.join(periods_df, ["workbook_id", "source_row"], "left"),
        technology=f"string({layout.lookup(tab, 'technology')})",
        periods="nvl(periods, array())",
    )
