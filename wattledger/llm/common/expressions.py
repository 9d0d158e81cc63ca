"""SQL expressions over strings and arrays."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from wattledger.functions.sql import let


def ascii_lower(text: str) -> str:
    """Lowercase only A-Z in ``text``. ``lower`` is the fast path, but is equivalent only for ASCII input."""
    translate_expr = f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"IF(octet_length({text}) = length({text}), lower({text}), {translate_expr})"


def prefix_scan(values: str, combine: str) -> str:
    """Compute an inclusive prefix scan of an array. ``combine`` must be associative over ``earlier`` and ``own``.

    Doubling the stride at each step takes O(n log n) time, whereas appending to a growing array would take O(n^2).
    """
    step = f"transform(totals, (own, at) -> IF(at < reach, own, {let(combine, earlier='totals[at - reach]')}))"
    strides = "transform(sequence(0, int(log2(size(scanned) + 1))), power -> shiftleft(1, power))"
    return let(
        f"aggregate({strides}, scanned, (totals, reach) -> {step})", scanned=values
    )


def force_column_evaluation(df: DataFrame) -> DataFrame:
    """Force evaluation of every column at this point in the plan. Use before exploding a long array.

    Spark's codegen defers evaluating a column until its first use, which would repeat the work for each array element.
    """
    return df.selectExpr("inline(array(struct(*)))")
