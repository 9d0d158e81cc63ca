"""Helpers for writing small test input tables. All projects, people and figures are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from pathlib import Path
from typing import Any
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from wattledger.sources.schemas import SCHEMAS
from wattledger.sources.tables import parse_period_columns

Record = dict[str, Any]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}

_MACRS_FIVE_YEAR_RATES = (
    0.06666666667,
    0.3733333333,
    0.224,
    0.1344,
    0.1344,
    0.0672,
    *[0.0] * 15,
)
_MACRS_TWENTY_YEAR_RATES = (
    0.0125,
    0.0740625,
    0.0685078125,
    0.06336972656,
    0.05861699707,
    0.05422072229,
    0.05015416812,
    0.04639260551,
    *[0.04577403744] * 12,
    0.02288701872,
)
MACRS_SCHEDULE = [
    {"year_num": year, "five_yr_pct": five_year_rate, "twenty_yr_pct": twenty_year_rate}
    for year, (five_year_rate, twenty_year_rate) in enumerate(
        zip(_MACRS_FIVE_YEAR_RATES, _MACRS_TWENTY_YEAR_RATES), start=1
    )
]

# Sections of the inputs tab, keyed by their last sheet row.
_SECTIONS = {
    10: "LCOE Drivers",
    21: "Dates",
    47: "Capacities & Performance",
    97: "Tax Attributes",
    103: "Underwriting & Financing Fees",
    152: "CAPEX",
    215: "OPEX",
    336: "Other Expenses",
    356: "Gas-Specific OPEX",
    368: "DTC-Specific OPEX",
}


def write_table(folder: Path, name: str, records: Iterable[Record]) -> None:
    """Append the records to a table as one Parquet file. Missing columns are filled with nulls."""
    records = list(records)
    period_columns = sorted(
        parse_period_columns({column for record in records for column in record})
    )
    column_types = {**SCHEMAS[name], **dict.fromkeys(period_columns, "double")}
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in column_types.items()]
    )
    (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        folder / f"{name}.parquet" / f"{uuid4().hex}.parquet",
    )


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order for comparison."""
    return sorted(map(tuple, df.collect()), key=repr)


def lineage(
    run_id: str, project: str = "mesa", day: int = 1, run_type: str = "current_forecast"
) -> Record:
    return {
        "run_id": run_id,
        "run_label": f"label-{run_id}",
        "run_type": run_type,
        "project_id": project,
        "snapshot_id": f"snapshot-{run_id}",
        "model_name": f"{project} model",
        "pushed_by": "analyst@example.test",
        "pushed_at": datetime(2025, 3, day, 9, 30, tzinfo=UTC),
    }


def make_period_columns(spend: Mapping[date, float | None]) -> Record:
    return {f"period_{month:%Y_%m_%d}": amount for month, amount in spend.items()}


class Run:
    """Builder for the raw table rows of one model run."""

    def __init__(self, run_id: str, **attributes: Any) -> None:
        self.lineage = lineage(run_id, **attributes)
        self.tables: dict[str, list[Record]] = {
            "raw_inputs": [],
            "raw_capex": [],
            "raw_opex": [],
            "raw_lcoe_calcs": [],
        }

    def input(
        self,
        technology: str,
        source_row: int,
        label: str,
        value: Any = None,
        line: float | None = None,
    ) -> None:
        self._add(
            "raw_inputs",
            source_row=source_row,
            technology=technology,
            section=next(
                name for last_row, name in _SECTIONS.items() if source_row <= last_row
            ),
            input_name=label,
            is_kill=False,
            row_type="input",
            line_item_num=line,
            value_raw=None if value is None else str(value),
            value_num=value if isinstance(value, int | float) else None,
            value_date=value if isinstance(value, date) else None,
        )

    def inputs(
        self,
        technology: str,
        first_row: int,
        values: Mapping[str, Any],
        line: float | None = None,
    ) -> None:
        """Add consecutive input rows, setting the ``line`` number on the first row only."""
        for offset, (label, value) in enumerate(values.items()):
            self.input(
                technology, first_row + offset, label, value, None if offset else line
            )

    def capex(
        self,
        technology: str | None,
        label: str | None,
        total: Any,
        spend: Mapping,
        **columns: Any,
    ) -> None:
        columns = {"row_type": "forecast", "dollar_per_unit": "1.0", **columns}
        self._add(
            "raw_capex",
            technology=technology,
            row_label=label,
            total_usd=str(total),
            **make_period_columns(spend),
            **columns,
        )

    def opex(
        self, technology: str, label: str, total: Any, row_type: str = "calculated"
    ) -> None:
        self._add(
            "raw_opex",
            technology=technology,
            row_label=label,
            total_value=str(total),
            row_type=row_type,
        )

    def consumption(self, mwh: float | None) -> None:
        self._add(
            "raw_lcoe_calcs",
            technology="Facility",
            metric="DTC_Consumption",
            lifetime_total=mwh,
            year=2025,
        )

    def _add(self, table: str, **columns: Any) -> None:
        self.tables[table].append(
            {**self.lineage, "source_row": len(self.tables[table]) + 4, **columns}
        )


def write_runs(folder: Path, runs: Iterable[Run]) -> str:
    """Append the runs to the raw tables in ``folder`` and return its path."""
    runs = list(runs)
    for name in runs[0].tables:
        write_table(
            folder, name, [record for run in runs for record in run.tables[name]]
        )
    if not (folder / "macrs_schedule.parquet").exists():
        write_table(folder, "macrs_schedule", MACRS_SCHEDULE)
    return str(folder)


def small_facility(run_id: str, **attributes: Any) -> Run:
    """Build a run small enough to verify by hand: solar, gas and a load, each with 25 operating months."""
    run = Run(run_id, **attributes)
    for technology, megawatts, mwh, capex in (
        ("Solar", 10, 24_000, 1e7),
        ("Gas", 5, 12_000, 4e6),
        ("DTC", 8, None, 2e6),
    ):
        dates = {
            "Development Start Date": date(2024, 1, 31),
            "Construction Start Date": date(2024, 4, 30),
            "Substantial Completion": date(2024, 7, 31),
            "End of Useful Life": date(2026, 7, 31),
            "Useful Life in Years": 2,
        }
        run.inputs(technology, 15, dates)
        run.inputs(
            technology, 24, {"Installed Capacity": megawatts, "Y1 Generation": mwh}
        )
        run.input(
            technology,
            56,
            "5-Yr MACRS Basis" if technology == "Solar" else "20-Yr MACRS Basis",
            1,
        )
        run.input(technology, 134, "Equipment", capex / megawatts / 1e6)
        run.capex(
            technology,
            "Equipment",
            capex,
            {date(2024, 4, 1): capex / 4, date(2024, 6, 1): capex * 3 / 4},
        )
        run.capex(technology, "Total CAPEX", capex, {}, row_type="total")

    run.input("Solar", 4, "Discount Rate", 0.08)
    run.input("Solar", 34, "1", 0.07)
    run.input("Solar", 46, "Cumulative Deg. at UL", 0.02)
    tax_credit_inputs = {
        "ITC Eligibility %": 0.9,
        "ITC Rate": 0.3,
        "ITCs or PTCs Transferred": 1,
        "ITC or PTC Transfer Price": 0.95,
    }
    run.inputs("Solar", 50, tax_credit_inputs)
    run.inputs(
        "Solar",
        100,
        {
            "Underwriting Fee": 100_000,
            "Transfer Transaction Cost (incl. Legal)": 50_000,
        },
    )
    run.input("Solar", 125, "CAPEX Contingency Amount", 400_000)
    run.inputs(
        "Solar",
        159,
        {"Average $ / Acre": 600, "Total Acres": 100, "Annual Escalator": 0.02},
    )
    run.input("Solar", 166, "Annual Premium", 24_000)
    run.inputs("Solar", 172, {"Project Basis at SC": 5e6, "Total Millage Rate": 0.01})
    run.input("DTC", 179, "% of Revenue", 0.005)
    run.inputs(
        "Solar", 185, {"Operating LC 1": "Grid bond", "LC Amount": 6_000}, line=1
    )
    expense = {
        "Useful Life Expense": "Mowing",
        "Year 1 Rate": 12_000,
        "Unit": "$/Yr",
        "Annual Escalation": 0.03,
    }
    run.inputs("Solar", 217, expense, line=1)
    run.input("Gas", 340, "Generic Fuel Price / MMBTU", 3.5)
    run.inputs(
        "DTC",
        359,
        {
            "Expense": "HV Maintenance",
            "Year 1 Rate": 24_000,
            "Annual Escalation": 0.025,
        },
        line=1,
    )

    for label, total in (
        ("O&M & Asset Management", 250_000),
        ("Insurance", 50_000),
        ("Property Taxes", 100_000),
    ):
        run.opex("Solar", label, total)
    for label, total in (
        ("Generator Fixed O&M", 100_000),
        ("Generator Variable O&M", 25_000),
        ("Fuel OpEx", 1e6),
    ):
        run.opex("Gas", label, total)
    run.consumption(70_000)
    return run


def make_forecast_line(
    run: Record,
    source_row: int,
    code: str | None,
    spend: Mapping,
    technology: str = "Solar",
    **columns: Any,
) -> Record:
    return {
        **run,
        "source_row": source_row,
        "technology": technology,
        "acct_code": code,
        **make_period_columns(spend),
        **columns,
    }
