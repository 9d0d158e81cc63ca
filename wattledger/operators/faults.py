"""Detect input faults that the model silently accepts, although they can distort or invalidate a run's LCOE.

* ``missing_date``: one of the four milestones is blank, so the plant has no timeline or never operates.
* ``disordered_date``: a milestone precedes one that should come before it.
* ``not_positive``: the useful life, the capacity or a generating plant's output is blank, zero or negative.
* ``unpriced_expense``: an expense item has a negative rate, or a positive rate with an unknown unit, and so adds no cost.
* ``killed_value``: a row that is marked for removal holds a number or date, which the model still uses.
* ``misread_number``: a number was parsed from only a prefix of the text, such as 1 from ``1,250``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from wattledger.functions.sql import any_of, is_in, literal, named_struct, aggregate_by
from wattledger.functions.text import parse_strict_number
from wattledger.operators import inputs
from wattledger.operators.opex.items import UNITS
from wattledger.operators.parts import Listing
from wattledger.operators.portfolio import Portfolio
from wattledger.technologies import GENERATING_TECHNOLOGIES, PLANT_KEYS, TECHNOLOGIES

MILESTONES = (
    "dev_start_date",
    "construction_start_date",
    "substantial_completion_date",
    "end_of_useful_life_date",
)

# Inputs that LCOE divides by, each mapped to a predicate that selects the plants requiring it.
_DIVISORS = {
    "useful_life_years": "true",
    "installed_capacity_mw": "true",
    "y1_generation_mwh": is_in("technology", GENERATING_TECHNOLOGIES),
}

_CELL_RULES = (
    Listing(
        "killed_value",
        "is_kill AND (value_num IS NOT NULL OR value_date IS NOT NULL)",
        {"label": "input_name"},
    ),
    Listing(
        "misread_number",
        f"value_num IS NOT NULL AND value_raw IS NOT NULL AND {parse_strict_number('value_raw')} IS NULL",
        {"label": "input_name"},
    ),
)


def find_input_faults(portfolio: Portfolio) -> DataFrame:
    """Return one row per plant, violated ``rule`` and ``subject``, with its ``occurrences``. Duplicate rows count once.

    The subject is the staged column, the expense name or the row label. Plants that are switched off are excluded.
    """
    expenses = inputs.OTHER_EXPENSES.filled()
    parts = (
        inputs.ANY_INPUT,
        inputs.SWITCHES,
        inputs.TIMELINE,
        inputs.CAPACITY,
        expenses,
        *_CELL_RULES,
    )
    plants = portfolio.plants(*parts).filter(
        f"NOT (on_switch <=> 0 AND {is_in('technology', TECHNOLOGIES)})"
    )

    is_unpriced = f"item.yr1_rate < 0 OR item.yr1_rate > 0 AND {is_in('item.unit', UNITS)} IS NOT TRUE"
    subject_exprs = {
        "missing_date": _failing_columns_expr(
            (name, f"{name} IS NULL") for name in MILESTONES
        ),
        "disordered_date": _failing_columns_expr(
            (name, any_of(f"{name} < {earlier}" for earlier in MILESTONES[:index]))
            for index, name in enumerate(MILESTONES[1:], start=1)
        ),
        "not_positive": _failing_columns_expr(
            (name, f"{required} AND nvl({name}, 0) <= 0")
            for name, required in _DIVISORS.items()
        ),
        "unpriced_expense": f"filter({expenses.name}, item -> {is_unpriced}).expense_name",
        **{cell_rule.name: f"{cell_rule.name}.label" for cell_rule in _CELL_RULES},
    }
    rule_structs = ", ".join(
        named_struct({"rule": literal(rule), "subjects": expr})
        for rule, expr in subject_exprs.items()
    )
    subjects_by_rule = plants.selectExpr(*PLANT_KEYS, f"inline(array({rule_structs}))")
    faults = subjects_by_rule.selectExpr(
        *PLANT_KEYS, "rule", "explode(subjects) AS subject"
    )
    return aggregate_by(faults, faults.columns, occurrences="count(*)")


def _failing_columns_expr(checks: Iterable[tuple[str, str]]) -> str:
    """Build a SQL array of the names of the columns whose failure condition is true."""
    return f"array_compact(array({', '.join(f'IF({condition}, {literal(name)}, NULL)' for name, condition in checks)}))"
