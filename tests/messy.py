"""Generators for randomized dirty test data. All data is synthetic, and much of it is deliberately malformed."""

from __future__ import annotations

import calendar
from datetime import UTC, date, datetime
from random import Random
from typing import Any

from tests.tables import Record, Run, make_forecast_line, lineage
from wattledger.operators import inputs
from wattledger.operators.workbook.layout import EXPECTED_TABS
from wattledger.technologies import TECHNOLOGIES

RUN_TYPES = (
    "budget",
    "current_forecast",
    "current_forecast",
    "proposed_forecast",
    "test",
)

_NUMERIC_EDGE_CASES = (
    "12abc",
    "5F",
    "1,250",
    "NaN",
    "Infinity",
    "0x10",
    "",
    " 700 ",
    "1e5",
    "-300",
    ".5",
    "0",
    "+8.",
)
_OPEX_LABELS = (
    "O&M & Asset Management",
    "Generator Fixed O&M",
    "Generator Variable O&M",
    "Insurance",
    "Property Taxes",
    "Total Other Expenses",
    "Fuel OpEx",
    "Inputted Wake Losses",
    "Total Operating LCs",
    "Covered O&M",
)


def generate_messy_runs(count: int, seed: int) -> list[Run]:
    random = Random(seed)
    runs = []
    for run_number in range(count):
        run = Run(f"run-{run_number:02d}", **_random_run_attributes(random))
        for technology in random.sample(TECHNOLOGIES, random.randint(1, 5)):
            _add_inputs(run, technology, random)
            _add_costs(run, technology, random)
        if random.random() < 0.7:
            run.consumption(random.choice([None, 0.0, 81_234.567, 2e6]))
        for technology in ("Facility", "Solar"):
            lcoe_fields = {
                "technology": technology,
                "metric": "Capex",
                "lcoe_value": random.choice([None, 50.0, 50.005, 61.0]),
            }
            yearly_rows = [
                {**run.lineage, **lcoe_fields, "source_row": 7, "year": year}
                for year in range(2024, 2028)
            ]
            other_project_row = {**yearly_rows[0], "project_id": "elsewhere"}
            run.tables["raw_lcoe_calcs"] += random.choice(
                [[], yearly_rows, [*yearly_rows, other_project_row]]
            )
        for name, records in run.tables.items():
            sampled_records = [record for record in records if random.random() < 0.95]
            run.tables[name] = sampled_records + random.sample(
                sampled_records, len(sampled_records) // 5
            )
        runs.append(run)
    return runs


def generate_messy_forecasts(count: int, seed: int) -> list[Record]:
    random = Random(seed)
    codes = (
        *(
            None,
            "",
            " 1.10",
            "1",
            "07.20 - Works",
            "07.20 - works",
            "13.20",
            "13.205",
            "14.00 x",
            "14.10",
            "014.5",
        ),
        "6.",
        "9.99",
        "8.10",
        "22.80 - Firing",
        "11.15",
        "10.1",
        "99999999999999999999.1",
        "１.5",
    )
    lines = []
    for run_number in range(count):
        run = lineage(f"forecast-{run_number:02d}", **_random_run_attributes(random))
        for row in range(random.randint(1, 14)):
            spend = {
                _random_month_end(random, 2024, 2026): random.choice(
                    [None, 0.0, -250.5, 1e6, 7_345.678]
                )
                for _ in range(3)
            }
            extra_columns = {
                "cat": random.choice([None, "OPR", "opr", "CON"]),
                "vendor": random.choice([None, "", "Acme", " ACME "]),
            }
            line = make_forecast_line(
                run,
                row,
                random.choice(codes),
                spend,
                random.choice(TECHNOLOGIES),
                **extra_columns,
            )
            lines += [line] * random.choice([1, 1, 2])
    return lines


def generate_messy_workbooks(
    count: int, seed: int
) -> tuple[list[Record], list[Record]]:
    """Return push records and cell records. The first workbook has no cells and the last has no push."""
    random = Random(seed)
    texts = (
        *_NUMERIC_EDGE_CASES,
        " ",
        " ",
        "N/A",
        "n/a",
        " N/A",
        "\tUnit ",
        "Expense",
        "KILL",
        "kill – ops",
        "KILL - - x",
        "Killian",
        "Total CAPEX",
        "Total Attributable x",
        "Total x",
        "Insurance",
        "$/Wp",
        "$/Yr",
        "Static Inputs",
        "MW Plan",
        " Yes ",
        "CTG  Cost (real) Total (net)",
        "ctgx",
        "(only)",
        "FY26",
        "2025 (act.)",
        "2025-01-31",
        "col_4",
        "Solar",
        "Über #1",
        "period 2025 01 01",
        "###",
        'it\'s \\ "quoted"\n',
    )
    values = [
        *(("text", text) for text in texts if text),
        *(
            ("number", text)
            for text in ("0", "0.5", "2029.5", "2030", "-17", "1250000.25") * 2
        ),
        *(("date", text) for text in ("2025-01-01", "2025-01-15", "2090-06-01") * 2),
    ]
    labels = (
        None,
        "",
        " padded ",
        "wind 🌬 case",
        "a-very-long-label-that-is-cut-in-the-run-id",
        "same",
        "same",
    )
    pushes = [
        {
            "workbook_id": workbook_id,
            "label": labels[workbook_id % len(labels)],
            "notes": random.choice([None, "", "note"]),
            "pushed_by": random.choice([None, "", "analyst@example.test"]),
            # This wall-clock time falls in the DST gap of the test time zone.
            "pushed_at": datetime(2026, 3, 8, 2, 30, 5, 999_999, tzinfo=UTC),
            **dict.fromkeys(
                (
                    "run_type",
                    "project_id",
                    "model_name",
                    "workbook_name",
                    "workbook_url",
                ),
                "test",
            ),
        }
        for workbook_id in range(count - 1)
    ]
    cells = []
    for workbook_id in range(1, count):
        for tab in random.sample([*EXPECTED_TABS, "inputs"], 9):
            density = random.choice([0.002, 0.5, 0.5, 0.8])
            for row, column in (
                (row, column) for row in range(1, 57) for column in range(1, 17)
            ):
                if random.random() < density:
                    kind, text = random.choice(values)
                    address = {
                        "workbook_id": workbook_id,
                        "project_id": "test",
                        "tab": tab,
                        "row_num": row,
                        "col_num": column,
                    }
                    cells += [
                        {**address, "kind": kind, "cell_text": text}
                    ] * random.choice([1, 1, 1, 2])
    return pushes, cells


def _random_run_attributes(random: Random) -> Record:
    return {
        "project": random.choice("aaabcd"),
        "day": random.randint(1, 4),
        "run_type": random.choice(RUN_TYPES),
    }


def _random_month_end(random: Random, first_year: int, last_year: int) -> date:
    year = random.randint(first_year, last_year)
    month = random.randint(1, 12)
    return date(year, month, calendar.monthrange(year, month)[1])


def _add_inputs(run: Run, technology: str, random: Random) -> None:
    def pick_or_null(*values: Any) -> Any:
        return random.choice([None, *values, *values])

    def random_date(first_year: int, last_year: int) -> date | None:
        month_end = _random_month_end(random, first_year, last_year)
        return pick_or_null(
            month_end, month_end, month_end.replace(day=1), month_end.replace(day=15)
        )

    sections = {
        4: {
            "Discount Rate": pick_or_null(0.07, 0, -0.5, -1),
            "Monetization Switch (ITC=0, PTC=1)": pick_or_null(0, 1),
        },
        15: {
            "Development Start Date": random_date(2023, 2025),
            "Construction Start Date": random_date(2023, 2026),
            "Substantial Completion": random_date(2024, 2027),
            "End of Useful Life": random_date(
                *random.choice([(2024, 2028), (2030, 2034), (2046, 2050)])
            ),
            "Useful Life in Years": pick_or_null(0, -3, 6.5, 25),
        },
        24: {
            "Installed Capacity": pick_or_null(0, 12.5, 300),
            "Y1 Generation": pick_or_null(0, 51_234, 700_000),
        },
        34: {
            label: pick_or_null(0.08, 0.11)
            for label in ("1", "01", "12", "13", "1.5", "Jan")
        },
        46: {"Cumulative Deg. at UL": pick_or_null(0.12, 0.9)},
        50: {
            "ITC Eligibility %": pick_or_null(0.87, 1),
            "ITC Rate": pick_or_null(0.3, -0.1),
            "Effective Tax Rate": pick_or_null(0, 0.255),
            "ITCs or PTCs Transferred": pick_or_null(0, 1, 2),
            "ITC or PTC Transfer Price": pick_or_null(0.93),
            "5-Yr MACRS Basis": pick_or_null(0.95),
            "20-Yr MACRS Basis": pick_or_null(0.4),
            "PTC End Date": random_date(2024, 2036),
            "PTC Index Year": pick_or_null(2023),
            "CPI": pick_or_null(0.0237),
            "PTC Base Rate": pick_or_null(27.3),
            "PTC / MWh Generation": pick_or_null(31),
        },
        100: {
            "Underwriting Fee": pick_or_null(250_000.55),
            "Transfer Transaction Cost (incl. Legal)": pick_or_null(80_000),
        },
        125: {"CAPEX Contingency Amount": pick_or_null(1e6)},
        133: {"Placeholders": 1, "Equipment": pick_or_null(0, 0.8)},
        158: {
            "Toggle (Scheduled=1; Calculated=0)": pick_or_null(0, 1),
            "Average $ / Acre": pick_or_null(-5, 617.37),
            "Total Acres": pick_or_null(-9, 93),
            "Annual Escalator": pick_or_null(0.0213),
        },
        165: {
            "Premium Per Replacement Cost + Revenues": pick_or_null(0.0031),
            "Annual Premium": pick_or_null(461_003),
        },
        170: {
            "Abatement Start Year (Accruals)": pick_or_null(2026.5, 2027.49, 2020),
            "Abatement Tenor (Years)": pick_or_null(2.5, 10, -1),
            "Project Basis at SC": pick_or_null(82_000_001),
            "Total Millage Rate": pick_or_null(0.0123),
            "Annual Abatement Payment": pick_or_null(2e6),
        },
    }
    if technology == "Gas":
        labels = [field.when.split("'")[1] for field in inputs.GAS_OPEX.fields.values()]
        sections[339] = {
            label: (
                0.0171 if "Escalat" in label else pick_or_null(*[0.37, 4.21, 8_300] * 4)
            )
            for label in labels
        }
    for first_row, values in sections.items():
        if random.random() < 0.85:
            run.inputs(technology, first_row, values)

    for slot in range(random.randint(0, 2)):
        letter_of_credit = {
            f"Operating LC {slot}": pick_or_null("Bond"),
            "Start Period": random_date(2025, 2028),
            "End Period": random_date(2027, 2033),
        }
        terms = {
            "Escalation": pick_or_null(0.0111),
            "LC Amount": pick_or_null(0, 362_003),
            "LC Rate": pick_or_null(0, 0.0125),
        }
        run.inputs(
            technology,
            185 + 6 * slot,
            letter_of_credit | terms,
            line=pick_or_null(1, 2),
        )
    for slot in range(random.randint(0, 6)):
        header = random.choice(
            ["Useful Life Expense", "Fixed-term Expense", "Expense", "Remark"]
        )
        expense = {
            header: pick_or_null("Fixed O&M", "Water", "Guards"),
            "Year 1 Rate": pick_or_null(-4, 0.37, 15_203.11),
            "Unit": pick_or_null("$/Yr", "$/Month", "$/kW-mo", "$/MWh", "$", "$/yr"),
            "Annual Escalation": pick_or_null(0.0217, -0.0103),
            "Start Date": random_date(2024, 2030),
            "End Date": random_date(2027, 2040),
        }
        run.inputs(
            technology, 217 + 6 * slot, expense, line=pick_or_null(1, 2, 3, 4, 5, 6.5)
        )
    for slot in range(2):
        expense = {
            "Expense": pick_or_null("HV Maintenance", "Insurance"),
            "Year 1 Rate": pick_or_null(94_007),
            "Annual Escalation": pick_or_null(0.0219),
        }
        run.inputs(technology, 359 + 5 * slot, expense, line=pick_or_null(1, 2))


def _add_costs(run: Run, technology: str, random: Random) -> None:
    def random_total() -> str:
        return random.choice(
            [
                random.choice(_NUMERIC_EDGE_CASES),
                f"{random.uniform(1e5, 2e8):.2f}",
                "91000000",
            ]
        )

    for _ in range(random.randint(0, 7)):
        months = [
            _random_month_end(random, 2022, 2029).replace(day=1)
            for _ in range(random.randint(0, 4))
        ]
        spend = {
            month: random.choice([0.0, -1_000.004, 2_500_000.0, 731_234.567])
            for month in months
        }
        label = random.choice([None, "Modules", "modules", "Roads", "12", "12abc"])
        row_technology = random.choice([technology] * 9 + [None])
        unit_cost = random.choice(["0.3"] * 5 + [None])
        run.capex(
            row_technology, label, random_total(), spend, dollar_per_unit=unit_cost
        )
    for _ in range(random.choice([0, 1, 1, 2])):
        run.capex(
            technology,
            "Total CAPEX",
            random_total(),
            {date(2024, 1, 1): 5.0},
            row_type="total",
        )
    for label in random.choices(_OPEX_LABELS, k=8):
        run.opex(
            technology,
            label,
            random_total(),
            random.choice(["calculated", "calculated", "total", "flag"]),
        )
