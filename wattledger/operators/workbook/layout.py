"""Workbook template layout: tab names and the settings tables used to classify each tab's rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, Row

from wattledger.functions.sql import case_when, literal

# Tab names must match the template exactly. The leading space in the sign-off tab name is intentional.
INPUTS_TAB = "Inputs"
CAPEX_TAB = "CAPEX_Tool"
OPEX_TAB = "Opex_Tool"
ANNUAL_RESULTS_TAB = "20yrLCOECalc"
SUMMARY_TAB = "Output_Summary"
SIGN_OFF_TAB = " Sign Off Sheet"
PRO_FORMA_TABS = (
    "Solar_Pro_Forma",
    "Wind_Pro_Forma",
    "BESS_Pro_Forma",
    "Gas_Pro_Forma",
)

EXPECTED_TABS = (
    INPUTS_TAB,
    CAPEX_TAB,
    OPEX_TAB,
    ANNUAL_RESULTS_TAB,
    SUMMARY_TAB,
    SIGN_OFF_TAB,
    *PRO_FORMA_TABS,
)

# The settings describe one template and have about 100 rows. A much larger count means the wrong table was passed.
MAX_SETTINGS_ROWS = 5_000

_MATCHERS = {"equals": "equal_null", "starts": "startswith", "contains": "contains"}


class Layout:
    """Compiles the ``sheet_layout`` and ``label_rules`` settings into SQL to classify rows without a join."""

    def __init__(self, tables: Mapping[str, DataFrame]) -> None:
        self._tables = tables

    def ranges(self, tab: str, kind: str) -> list[Row]:
        """Return the tab's row ranges of the given kind, each with ``range_name``, ``first_row`` and ``last_row``."""
        return [
            row_range
            for row_range in self._ranges
            if row_range.tab == tab and row_range.range_kind == kind
        ]

    def range_holding(self, tab: str, kind: str, row_num: int) -> Row | None:
        return next(
            (
                row_range
                for row_range in self.ranges(tab, kind)
                if row_range.first_row <= row_num <= row_range.last_row
            ),
            None,
        )

    def lookup(self, tab: str, kind: str, column: str = "range_name") -> str:
        """Return an expression for ``column`` of the range containing ``source_row``, or null if none matches."""
        return case_when(
            (
                f"source_row >= {row_range.first_row} AND source_row <= {row_range.last_row}",
                literal(row_range[column]),
            )
            for row_range in self.ranges(tab, kind)
        )

    def rule_columns(self, tab: str) -> set[int]:
        """Return the sheet column numbers referenced by the tab's rules."""
        return {rule.col_num for rule in self._rules if rule.tab == tab}

    def row_type(self, tab: str, get_text_expr: Callable[[int], str]) -> str:
        """Return an expression for the row type assigned by the first matching rule, or null if none matches."""
        return case_when(
            (
                f"{_MATCHERS[rule.match_kind]}({get_text_expr(rule.col_num)}, {literal(rule.match_text)})",
                literal(rule.row_type),
            )
            for rule in self._rules
            if rule.tab == tab
        )

    @cached_property
    def _ranges(self) -> list[Row]:
        return self._settings("sheet_layout", "range_id")

    @cached_property
    def _rules(self) -> list[Row]:
        return self._settings("label_rules", "rule_id")

    def _settings(self, table_name: str, sort_column: str) -> list[Row]:
        rows = self._tables[table_name].take(MAX_SETTINGS_ROWS + 1)
        if len(rows) > MAX_SETTINGS_ROWS:
            raise ValueError(
                f"{table_name} has more than {MAX_SETTINGS_ROWS} rows, too many for a workbook template"
            )
        return sorted(rows, key=lambda row: row[sort_column])
