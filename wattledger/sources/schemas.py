"""Input table schemas, declared as mappings from column name to Spark SQL type."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]

# Lineage columns that every raw workbook table starts with.
LINEAGE_SCHEMA: Schema = {
    "run_id": "string",
    "run_type": "string",
    "run_label": "string",
    "run_notes": "string",
    "snapshot_id": "string",
    "project_id": "string",
    "model_name": "string",
    "source_tab": "string",
    "source_table": "string",
    "pushed_by": "string",
    "pushed_at": "timestamp",
    "workbook_name": "string",
    "workbook_url": "string",
}

# The monthly values of one sheet row. Unlike a column per month, an array supports any horizon and omits empty months.
PERIODS_TYPE = "array<struct<period_key: string, period_date: date, value_text: string, amount: double>>"


def _string_columns(*names: str) -> Schema:
    return dict.fromkeys(names, "string")


_BASE_RECORD_SCHEMA: Schema = {**LINEAGE_SCHEMA, "source_row": "bigint"}

SCHEMAS: Mapping[str, Schema] = {
    "pushes": {
        "workbook_id": "bigint",
        **_string_columns(
            "label",
            "run_type",
            "notes",
            "project_id",
            "model_name",
            "workbook_name",
            "workbook_url",
        ),
        "pushed_by": "string",
        "pushed_at": "timestamp",
    },
    "sheet_cells": {
        "workbook_id": "bigint",
        **_string_columns("project_id", "tab"),
        "row_num": "int",
        "col_num": "int",
        **_string_columns("kind", "cell_text"),
    },
    "landed_lines": {
        "file_path": "string",
        "line_num": "int",
        "landed_at": "timestamp",
        "line_text": "string",
    },
    "raw_inputs": {
        **_BASE_RECORD_SCHEMA,
        **_string_columns("section", "input_name", "data_owner", "notes"),
        "is_kill": "boolean",
        "row_type": "string",
        "line_item_num": "double",
        **_string_columns("technology", "value_raw"),
        "value_num": "double",
        "value_date": "date",
    },
    "raw_capex": {
        **_BASE_RECORD_SCHEMA,
        **_string_columns("technology", "row_type", "row_label", "row_category"),
        "adder_value": "double",
        **_string_columns("dollar_per_unit", "total_usd"),
    },
    "raw_opex": {
        **_BASE_RECORD_SCHEMA,
        **_string_columns("technology", "row_type", "row_label", "unit_label"),
        "line_item_num": "double",
        **_string_columns("flag_value", "pre_cod_value", "total_value"),
    },
    "raw_lcoe_calcs": {
        **_BASE_RECORD_SCHEMA,
        **_string_columns("technology", "metric"),
        "lcoe_value": "double",
        "lifetime_total": "double",
        "year": "bigint",
        "annual_value": "double",
    },
    "raw_pro_forma": {
        **_BASE_RECORD_SCHEMA,
        **_string_columns("technology", "metric_label", "metric_key"),
        "is_ctg": "boolean",
        "value": "double",
    },
    "raw_scorecard": {
        **_BASE_RECORD_SCHEMA,
        **_string_columns(
            "section",
            "category",
            "metric",
            "budget",
            "current_forecast",
            "proposed_forecast",
        ),
    },
    "raw_summary_blocks": {
        **_BASE_RECORD_SCHEMA,
        **_string_columns("section", "tech", "field", "value"),
    },
    "raw_sign_off": {
        **_BASE_RECORD_SCHEMA,
        **_string_columns(
            "section_group",
            "input_id",
            "input_name",
            "project",
            "case_name",
            "date_of_input",
        ),
        **_string_columns("source_file", "department", "owner", "sign_off"),
    },
    "raw_forecast": {
        **_string_columns("run_id", "run_label", "run_type", "project_id", "pushed_by"),
        "pushed_at": "timestamp",
        "technology": "string",
        "source_row": "bigint",
        **_string_columns("cat", "acct_code", "budget_item", "vendor", "cost_type"),
    },
    "run_log": {
        "logged_at": "timestamp",
        **_string_columns("event", "run_id", "detail"),
    },
    "sheet_layout": {
        "range_id": "bigint",
        **_string_columns("tab", "range_kind", "range_name"),
        "first_row": "int",
        "last_row": "int",
    },
    "label_rules": {
        "rule_id": "bigint",
        "tab": "string",
        "col_num": "int",
        **_string_columns("match_kind", "match_text", "row_type"),
    },
    "macrs_schedule": {
        "year_num": "bigint",
        "five_yr_pct": "double",
        "twenty_yr_pct": "double",
    },
}

# Tables that also have one ``period_yyyy_MM_dd`` column for each month present in their files.
MONTHLY_TABLES = ("raw_capex", "raw_forecast")

_EXTRA_STORED_COLUMNS: Mapping[str, Schema] = {
    "raw_capex": {"periods": PERIODS_TYPE},
    "raw_lcoe_calcs": {"source_col": "bigint"},
}


def get_stored_schema(table_name: str) -> Schema:
    """Return the storage schema of a raw workbook table, shared by pushes and landed-file loads."""
    return {
        "workbook_id": "bigint",
        **SCHEMAS[table_name],
        **_EXTRA_STORED_COLUMNS.get(table_name, {}),
    }


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
