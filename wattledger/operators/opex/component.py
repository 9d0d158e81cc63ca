"""The opex component definition and helpers for pricing components over operating spans."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from wattledger.functions.numbers import round_to_cents, escalation_factor
from wattledger.functions.sql import with_columns
from wattledger.operators import generation
from wattledger.operators.parts import Part
from wattledger.operators.timeline import build_operating_spans


@dataclass(frozen=True)
class Component:
    """A single operating cost, defined by SQL expressions.

    Attributes:
        amount: Expression for the monthly cost in USD within a span, rounded to cents.
        parts: Workbook inputs that the expressions require, in addition to the generation inputs.
        per_plant: Intermediate columns that the expressions use, computed once per plant.
        changes: Array expressions of month indexes, other than anniversaries, at which the amount may change.
    """

    amount: str
    parts: Sequence[Part]
    per_plant: Mapping[str, str] = field(default_factory=dict)
    changes: Sequence[str] = ()


def escalated_monthly_amount(annual_usd: str, escalation_rate: str) -> str:
    """Return a SQL expression for 1/12 of a first-year amount with annual escalation. A null amount yields zero."""
    return round_to_cents(
        f"nvl({annual_usd}, 0) * {escalation_factor(escalation_rate)} / 12"
    )


def sum_rounded_amounts(amounts: str) -> str:
    """Return a SQL expression that rounds each array element to cents and sums them. A null array yields zero."""
    return f"nvl(aggregate({amounts}, 0D, (total, amount) -> total + {round_to_cents('amount')}, total -> {round_to_cents('total')}), 0)"


def parts_of(components: Mapping[str, Component]) -> list[Part]:
    """Return all workbook inputs that ``priced_spans`` requires for the given components."""
    return [
        *generation.PARTS,
        *(part for component in components.values() for part in component.parts),
    ]


def priced_spans(plants: DataFrame, components: Mapping[str, Component]) -> DataFrame:
    """Build operating spans for scheduled plants, with generation and one cost column per component."""
    plant_columns = {
        name: expr
        for component in components.values()
        for name, expr in component.per_plant.items()
    }
    change_months = [
        months for component in components.values() for months in component.changes
    ]
    spans = generation.with_generation(
        build_operating_spans(with_columns(plants, **plant_columns), change_months)
    )
    return with_columns(
        spans, **{name: component.amount for name, component in components.items()}
    )
