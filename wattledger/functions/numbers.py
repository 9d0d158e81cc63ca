"""Rounding, escalation and discounting."""

from __future__ import annotations

import math

_JUST_ABOVE_ONE = math.nextafter(1.0, 2.0)


def round_half_up(amount: str, places: int) -> str:
    """Round a double to ``places`` decimals, with ties rounded away from zero.

    Spark's ``round`` converts every value to a string to build a ``BigDecimal``, which is slower than the rest of a
    cost formula combined. ``rint`` is a single instruction but rounds half to even, so exact ties are first
    multiplied by the smallest double greater than one. Adding zero normalizes negative zero.
    """
    scaled = f"(({amount}) * 1E{places}D)"
    tie_factor = f"IF(abs({scaled} - rint({scaled})) = 0.5D, {_JUST_ABOVE_ONE!r}D, 1D)"
    return f"(rint({scaled} * {tie_factor}) / 1E{places}D + 0D)"


def round_to_cents(amount: str) -> str:
    """Round dollars to cents."""
    return round_half_up(amount, 2)


def escalation_factor(rate: str) -> str:
    """Return the compound growth factor since operating year 1 at the annual ``rate``. A null rate counts as zero."""
    return f"pow(1 + nvl({rate}, 0), operating_year_num - 1)"


def annuity_factor(rate: str, offset: str, months: str) -> str:
    """Return the present value of one dollar per month for ``months`` months, starting in ``offset`` months."""
    log_discount = f"(-log1p({rate}) / 12)"
    return f"(exp({log_discount} * ({offset})) * nvl(try_divide(expm1({log_discount} * {months}), expm1({log_discount})), {months}))"
