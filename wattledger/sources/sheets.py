"""Read workbooks exported as grids of cell values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.functions.sql import with_columns, case_when
from wattledger.functions.text import format_plain_decimal
from wattledger.sources.schemas import SCHEMAS

_SHEET_ROW_SCHEMA = "workbook_id bigint, project_id string, tab string, row_num int, values array<variant>"
_DATE_CELL_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z\z"


def read_sheet_exports(spark: SparkSession, location: str) -> DataFrame:
    """Read the non-empty cells of exported workbooks into the ``sheet_cells`` schema.

    Exports are JSON Lines with one record per sheet row, as produced by serializing a spreadsheet's value range.
    ``values`` starts at column A. Date cells are ISO timestamps, which distinguishes them from dates entered as text::

        {"workbook_id": 7, "project_id": "mesa", "tab": "Inputs", "row_num": 17,
         "values": ["", null, "", "Substantial Completion", "2027-09-30T00:00:00.000Z", 12.5]}
    """
    raw_df = spark.read.schema(_SHEET_ROW_SCHEMA).json(
        location, mode="FAILFAST", recursiveFileLookup=True
    )
    cells_df = with_columns(
        raw_df.selectExpr("*", "posexplode(values) AS (position, value)"),
        text="string(value)",
    )
    kind_expr = case_when(
        [
            ("to_json(value) RLIKE '^[-0-9]'", "'number'"),
            (f"text RLIKE r'{_DATE_CELL_PATTERN}'", "'date'"),
        ],
        otherwise="'text'",
    )
    typed_df = with_columns(
        cells_df.filter("text <> ''"), col_num="position + 1", kind=kind_expr
    )
    parsed_df = with_columns(typed_df, number="IF(kind = 'number', double(text), NULL)")
    cell_text_expr = case_when(
        [
            ("kind = 'number'", format_plain_decimal("number")),
            ("kind = 'date'", "left(text, 10)"),
        ],
        "text",
    )
    return with_columns(parsed_df, cell_text=cell_text_expr).selectExpr(
        *SCHEMAS["sheet_cells"]
    )
