"""Specifications for aggregating workbook rows into one row per plant.

Three part types describe the workbook. ``Scope`` pivots each label into a column, ``Listing`` collects one
entry per sheet row, and ``Blocks`` assembles line items that span several rows. Listings and blocks become arrays,
which stay small because they come from a fixed range of sheet rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from wattledger.functions.sql import (
    any_of,
    with_columns,
    case_when,
    let,
    named_struct,
    aggregate_by,
)
from wattledger.technologies import PLANT_KEYS

_CONTENT = ("line_item_num", "value_raw", "value_num", "value_date")
_HAS_CONTENT = any_of(f"{column} IS NOT NULL" for column in _CONTENT)
# Line item number of ``item``, an array of sheet rows. Adding zero normalizes -0.0 to 0.0.
_ITEM_NUMBER = "item[0].line_item_num + 0"


class Field(NamedTuple):
    """The maximum ``value`` over rows matching ``when``, including rows marked for removal."""

    when: str
    value: str


@dataclass(frozen=True)
class Scope:
    """Rows pivoted into one column per label. The ``has_<name>`` flag indicates whether a plant has matching rows."""

    name: str
    rows: str
    fields: Mapping[str, Field]
    table: str = "raw_inputs"

    @property
    def flag(self) -> str:
        return f"has_{self.name}"

    @staticmethod
    def gather(scopes: Sequence[Scope], df: DataFrame) -> DataFrame:
        """Pivot all scopes in a single aggregation, which reduces each plant to one row before the shuffle."""
        agg_exprs = {}
        for scope in scopes:
            agg_exprs[scope.flag] = f"bool_or({scope.rows})"
            for name, field in scope.fields.items():
                agg_exprs[name] = (
                    f"max(IF({field.when} AND ({scope.rows}), {field.value}, NULL))"
                )
        return aggregate_by(
            df.filter(any_of(scope.rows for scope in scopes)), PLANT_KEYS, **agg_exprs
        )


@dataclass(frozen=True)
class Listing:
    """Rows collected into the array column ``name``, with one entry per row."""

    name: str
    rows: str
    columns: Mapping[str, str]
    table: str = "raw_inputs"

    @staticmethod
    def gather(listings: Sequence[Listing], df: DataFrame) -> DataFrame:
        """Collect all listings in a single aggregation, dropping duplicate rows."""
        agg_exprs = {}
        for listing in listings:
            entry = named_struct({"source_row": "source_row", **listing.columns})
            agg_exprs[listing.name] = f"collect_set(IF({listing.rows}, {entry}, NULL))"
        return aggregate_by(
            df.filter(any_of(listing.rows for listing in listings)),
            PLANT_KEYS,
            **agg_exprs,
        )


@dataclass(frozen=True)
class Blocks:
    """Multi-row line items: a numbered header row naming the item, then detail rows up to the next numbered row.

    Blocks with the same number are merged into one item. Each item produces one entry per distinct header, one entry
    with a null header if it has none, and no entries if it has no detail rows.
    """

    name: str
    rows: str
    is_header: str
    header: Mapping[str, str]
    fields: Mapping[str, Field]
    table: str = "raw_inputs"

    def filled(self) -> Blocks:
        """Return a copy that excludes blank detail rows, which make up half the rows and are not needed for pricing."""
        return replace(
            self, rows=f"{self.rows} AND ({_HAS_CONTENT} OR {self.is_header})"
        )

    @staticmethod
    def gather(specs: Sequence[Blocks], df: DataFrame) -> DataFrame:
        """Collect each plant's rows by block type and assemble its items in one row, so no task sorts all items.

        Duplicates are dropped before the shuffle, so a plant's size is bounded by its sheet row count.
        Plants without items are excluded.
        """
        kind_expr = case_when(
            (spec.rows, str(index)) for index, spec in enumerate(specs)
        )
        row_arrays = {
            f"{spec.name}_rows": f"sort_array(collect_set(IF(kind = {index}, {spec._sheet_row()}, NULL)))"
            for index, spec in enumerate(specs)
        }
        plants = aggregate_by(
            with_columns(
                df.filter(any_of(spec.rows for spec in specs)), kind=kind_expr
            ),
            PLANT_KEYS,
            **row_arrays,
        )
        items_struct = named_struct(
            {
                spec.name: spec._entries(column)
                for spec, column in zip(specs, row_arrays)
            }
        )
        has_items = any_of(f"size(plant.{spec.name}) > 0" for spec in specs)
        return plants.selectExpr(
            *PLANT_KEYS, f"inline(filter(array({items_struct}), plant -> {has_items}))"
        )

    def _sheet_row(self) -> str:
        """Build a struct expression with a row's position in the sheet, followed by its header and detail values."""
        fields = {
            name: f"IF({field.when}, {field.value}, NULL)"
            for name, field in self.fields.items()
        }
        header = {
            "is_header": self.is_header,
            "header": f"IF({self.is_header}, {named_struct(self.header)}, NULL)",
        }
        details = {"details": f"IF({_HAS_CONTENT}, {named_struct(fields)}, NULL)"}
        return named_struct(
            {name: name for name in ("source_row", "input_name", "line_item_num")}
            | header
            | details
        )

    def _entries(self, sheet_rows: str) -> str:
        """Build the expression for a plant's entries from its sorted array of ``_sheet_row`` structs."""
        entry = named_struct(
            {"line_item_num": _ITEM_NUMBER}
            | {name: f"header.{name}" for name in self.header}
            | {name: f"array_max(details.{name})" for name in self.fields}
        )
        entries = let(
            f"transform(IF(size(headers) > 0, headers, array(NULL)), header -> {entry})",
            headers="array_distinct(filter(item.header, header -> header IS NOT NULL))",
            details="item.details",
        )
        items_with_details = f"filter({_group_by_line_number(sheet_rows)}, item -> array_contains(item.is_header, false))"
        return f"flatten(transform({items_with_details}, item -> {entries}))"


def _group_by_line_number(sheet_rows: str) -> str:
    """Group a sorted array of sheet rows into one array per line number, dropping rows before the first number."""
    block_length = f"coalesce(get(starts, n + 1), size({sheet_rows})) - start"
    return let(
        f"transform(numbers, number -> flatten(filter(blocks, item -> {_ITEM_NUMBER} = number)))",
        starts=f"filter(transform({sheet_rows}, (line, at) -> IF(line.line_item_num IS NULL, -1, at)), at -> at >= 0)",
        blocks=f"transform(starts, (start, n) -> slice({sheet_rows}, start + 1, {block_length}))",
        numbers=f"sort_array(array_distinct(transform(blocks, item -> {_ITEM_NUMBER})))",
    )


Part = Scope | Listing | Blocks


def plan_scans(
    parts: Sequence[Part],
) -> list[tuple[str, Callable[[DataFrame], DataFrame]]]:
    """Return the scans needed for ``parts``, as pairs of raw table name and per-plant aggregation function.

    Parts with the same type and table share a scan. The first part's scan is returned first.
    """
    groups: dict[tuple[type, str], dict[str, Part]] = {}
    for part in parts:
        groups.setdefault((type(part), part.table), {})[part.name] = part
    return [
        (table, partial(part_type.gather, list(group.values())))
        for (part_type, table), group in groups.items()
    ]
