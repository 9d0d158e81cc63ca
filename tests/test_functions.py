"""Test the scalar SQL expressions against reference results computed in Python."""

from __future__ import annotations

import calendar
import math
import struct
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pyarrow as pa
import pytest

from wattledger.functions.months import (
    last_whole_month,
    month_end,
    month_index,
    calendar_months_between,
)
from wattledger.functions.numbers import round_to_cents, annuity_factor
from wattledger.functions.sql import literal
from wattledger.functions.text import (
    parse_leading_number,
    format_plain_decimal,
    parse_strict_number,
    trim_to_null,
)


@pytest.fixture
def evaluate(spark):
    def evaluate(expr: str, values: list) -> list:
        df = spark.createDataFrame(
            pa.table({"position": range(len(values)), "x": values})
        )
        return [
            result
            for _, result in sorted(
                df.selectExpr("position", f"{expr} AS result").collect()
            )
        ]

    return evaluate


def test_round_to_cents_rounds_half_away_from_zero(evaluate):
    assert evaluate(
        round_to_cents("x"), [0.125, -0.125, 0.375, 2.5, 0.124999, None]
    ) == [0.13, -0.13, 0.38, 2.5, 0.12, None]


def test_round_to_cents_matches_decimal_rounding_of_scaled_amount(evaluate):
    rng = Random(1)
    amounts = [
        rng.randrange(-(10**exponent), 10**exponent) / 1000
        for exponent in range(1, 16)
        for _ in range(200)
    ] + [1e22]
    expected = [
        float(Decimal(amount * 100).to_integral_value(ROUND_HALF_UP)) / 100
        for amount in amounts
    ]
    assert evaluate(round_to_cents("x"), amounts) == expected


def test_round_to_cents_normalizes_negative_zero(evaluate):
    assert [
        math.copysign(1, zero) for zero in evaluate(round_to_cents("x"), [-0.0, -0.001])
    ] == [1, 1]


def test_leading_and_strict_number_parsing(evaluate):
    cases = {
        "12abc": (12, None),
        "1,250": (1, None),
        "5F": (5, None),
        "1e": (1, None),
        "7\n": (7, None),
        ".5": (0.5, 0.5),
        " -1e3 ": (-1000, -1000),
        "$100": (None, None),
        "NaN": (None, None),
        "٣": (None, None),
        ".": (None, None),
        "": (None, None),
    }
    results = evaluate(
        f"struct({parse_leading_number('x')}, {parse_strict_number('x')})", list(cases)
    )
    assert dict(zip(cases, map(tuple, results))) == cases


def test_trim_to_null_strips_unicode_whitespace(evaluate):
    assert evaluate(trim_to_null("x"), ["\t a b 　\n", " ", None, "見積"]) == [
        "a b",
        None,
        None,
        "見積",
    ]


def test_format_plain_decimal_uses_shortest_round_trip_representation(evaluate):
    rng = Random(2)
    numbers = [
        0.1,
        5.0,
        1e7,
        12345678.9,
        1e-4,
        1.5e-7,
        1e15,
        1e21,
        2e23,
        2.82879384806159e17,
        0.1 + 0.2,
        -1 / 3,
        5e-324,
    ]
    numbers += [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(-3, 12), rng.randint(0, 9))
        for _ in range(1000)
    ]
    numbers += [rng.uniform(0.001, 1e7) for _ in range(1000)]
    expected = [f"{Decimal(repr(number + 0.0)).normalize():f}" for number in numbers]
    assert evaluate(format_plain_decimal("x"), numbers) == expected
    assert evaluate(format_plain_decimal("x"), [-0.0, None]) == ["0", None]


def test_format_plain_decimal_round_trips_finite_doubles(evaluate):
    rng = Random(3)
    numbers = [
        number
        for (number,) in struct.iter_unpack("d", rng.randbytes(8000))
        if math.isfinite(number)
    ]
    formatted = evaluate(format_plain_decimal("x"), numbers)
    assert list(map(float, formatted)) == numbers
    assert not any("e" in text.lower() for text in formatted)


def test_month_end_across_four_centuries(evaluate):
    days = [
        date(year, month, 15)
        for year in (1899, 1970, 2023, 2024, 2100, 2300)
        for month in range(1, 13)
    ]
    expected = [
        day.replace(day=calendar.monthrange(day.year, day.month)[1]) for day in days
    ]
    assert evaluate(month_end(month_index("x")), days) == expected


def test_month_arithmetic_uses_calendar_boundaries(evaluate):
    days = [date(2024, 2, 1), date(2024, 1, 1), date(2023, 12, 31)]
    assert evaluate(calendar_months_between("DATE '2024-01-31'", "x"), days) == [
        1,
        0,
        -1,
    ]
    end_dates = [date(2024, 2, 28), date(2024, 2, 29)]
    assert evaluate(month_end(last_whole_month("x")), end_dates) == [
        date(2024, 1, 31),
        date(2024, 2, 29),
    ]


def test_annuity_factor_equals_sum_of_monthly_discount_factors(evaluate):
    rates = [0.0, 1e-12, 0.075, 1.0, -0.5]
    expected = [
        sum((1 + rate) ** (-month / 12) for month in range(-3, 37)) for rate in rates
    ]
    assert evaluate(annuity_factor("x", "-3", "40"), rates) == pytest.approx(
        expected, rel=1e-13
    )


@pytest.mark.parametrize(
    "text",
    ["it's", "back\\slash\\n", "${spark.master}", '100% "_"', "line\nbreak", "–🌬"],
)
def test_sql_literal_preserves_special_characters(spark, text):
    assert spark.sql(f"SELECT {literal(text)}").first()[0] == text
    assert spark.range(1).selectExpr(literal(text)).first()[0] == text
